"""Row rules, write audits, constraint checks and cascading purges.

Parquet enforces no keys, checks, references or row policies, so these jobs
state them over whole tables: which rows each user may read, which write
requests the ownership rules allow, which stored rows break a declared rule,
and what a cascading delete removes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.functions.text import strict_json, utrim
from tastegraph.operators.matching import match_edges


def visible_rows(users: DataFrame, swipes: DataFrame, matches: DataFrame, messages: DataFrame,
                 viewers: DataFrame | None = None) -> DataFrame:
    """(viewer_id, table_name, row_id) every users row may read (items are public).

    ``viewers`` (a ``viewer_id`` column) optionally restricts the extract to
    some users; it is applied as a semi-join before the per-table joins.
    """
    everyone = users.select(F.col("id").alias("viewer_id")).where(F.col("viewer_id").isNotNull())
    viewers = everyone if viewers is None else everyone.join(viewers.select("viewer_id"), "viewer_id", "left_semi")
    own = viewers.select("viewer_id", F.lit("users").alias("table_name"), F.col("viewer_id").alias("row_id"))
    sw = swipes.select(F.col("user_id").alias("viewer_id"), F.lit("swipes").alias("table_name"),
                       F.col("id").alias("row_id")).join(viewers, "viewer_id", "left_semi")
    e = match_edges(matches).select(F.col("user_id").alias("viewer_id"), "match_id").join(
        viewers, "viewer_id", "left_semi")
    ma = e.select("viewer_id", F.lit("matches").alias("table_name"), F.col("match_id").alias("row_id"))
    ms = (messages.select("match_id", F.col("id").alias("row_id")).join(e, "match_id")
          .select("viewer_id", F.lit("messages").alias("table_name"), "row_id"))
    return own.unionByName(sw).unionByName(ma).unionByName(ms).distinct()


def authorize_writes(message_attempts: DataFrame, matches: DataFrame, patches: DataFrame) -> DataFrame:
    """(kind, request_id, actor_id, allowed) for message sends and avatar paths."""
    m = matches.select(F.col("id").alias("match_id"), "user1_id", "user2_id")
    msg = message_attempts.dropDuplicates(["id"]).join(m, "match_id", "left")
    allowed = (F.col("match_id").isNotNull() & F.col("user1_id").isNotNull()
               & ((F.col("sender_id") == F.col("user1_id")) | (F.col("sender_id") == F.col("user2_id"))))
    messages = msg.select(F.lit("message").alias("kind"), F.col("id").alias("request_id"),
                          F.col("sender_id").alias("actor_id"), F.coalesce(allowed, F.lit(False)).alias("allowed"))
    v = strict_json(F.col("body"))
    av = F.try_variant_get(v, "$.avatar_url", "variant")
    url = F.when(F.schema_of_variant(av) == "STRING", F.try_variant_get(av, "$", "string"))
    is_obj = F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))
    p = (patches.dropDuplicates(["id"]).select("id", "user_id", url.alias("url"), is_obj.alias("obj"))
         .where(F.col("obj") & F.contains(F.col("url"), F.lit("/avatars/"))))
    after = F.substring(F.col("url"), F.locate("/avatars/", F.col("url")) + 9, 1 << 30)
    owner = F.substring_index(after, "/", 1)
    avatars = p.select(F.lit("avatar").alias("kind"), F.col("id").alias("request_id"),
                       F.col("user_id").alias("actor_id"), F.coalesce(owner == F.col("user_id"), F.lit(False)).alias("allowed"))
    return messages.unionByName(avatars)


def _hits(df: DataFrame, table: str, rules: list[tuple[str, object]]) -> DataFrame:
    arr = F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in rules]))
    return df.select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.explode(arr).alias("rule"))


def _not_null(cols: list[str]):
    return [("not_null", F.col(c).isNull()) for c in cols]


def _dupes(df: DataFrame, table: str, keys: list[str], rule: str) -> DataFrame:
    present = F.lit(True)
    for k in keys:
        present = present & F.col(k).isNotNull()
    d = df.where(present)
    many = d.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).drop("n")
    return d.join(many, keys, "left_semi").select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"),
                                                 F.lit(rule).alias("rule"))


def _missing(df: DataFrame, table: str, col: str, parent: DataFrame, rule: str) -> DataFrame:
    ids = parent.select(F.col("id").alias(col)).where(F.col(col).isNotNull())
    return (df.where(F.col(col).isNotNull()).join(ids, col, "left_anti")
            .select(F.lit(table).alias("table_name"), F.col("id").alias("row_id"), F.lit(rule).alias("rule")))


def audit_constraints(users: DataFrame, memes: DataFrame, swipes: DataFrame, matches: DataFrame,
                      messages: DataFrame) -> DataFrame:
    """(table_name, row_id, rule) for every stored row breaking a declared rule."""
    parts = [
        _hits(users, "users", _not_null(["id", "email", "gender", "profile_completed", "is_demo_profile", "created_at"])
              + [("gender", ~F.col("gender").isin("male", "female", "other")), ("age", F.col("age") < 18)]),
        _hits(memes, "memes", _not_null(memes.columns)),
        _hits(swipes, "swipes", _not_null(swipes.columns)
              + [("swipe_type", ~F.col("swipe_type").isin("like", "dislike"))]),
        _hits(matches, "matches", _not_null(matches.columns)
              + [("pair_order", ~(F.col("user1_id") < F.col("user2_id")))]),
        _hits(messages, "messages", _not_null(messages.columns)),
    ]
    for df, name in ((users, "users"), (memes, "memes"), (swipes, "swipes"), (matches, "matches"),
                     (messages, "messages")):
        parts.append(_dupes(df, name, ["id"], "unique_id"))
    parts += [
        _dupes(swipes, "swipes", ["user_id", "meme_id"], "unique_pair"),
        _missing(swipes, "swipes", "user_id", users, "fk_user"),
        _missing(swipes, "swipes", "meme_id", memes, "fk_meme"),
        _dupes(matches, "matches", ["user1_id", "user2_id"], "unique_pair"),
        _missing(matches, "matches", "user1_id", users, "fk_user"),
        _missing(matches, "matches", "user2_id", users, "fk_user"),
        _missing(messages, "messages", "match_id", matches, "fk_match"),
        _missing(messages, "messages", "sender_id", users, "fk_user"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct()


def purge_flags(users: DataFrame, swipes: DataFrame, matches: DataFrame, messages: DataFrame
                ) -> dict[str, DataFrame]:
    """Each table with a ``_removed`` flag for a purge of accounts whose trimmed email is empty.

    Removed: those accounts, their swipes, matches naming them on either
    side, and messages of a removed match or sent by a removed account.
    Flags come from left joins against the (deduplicated) removed keys, so
    each table is read once.
    """
    gone = users.where(F.coalesce(F.length(utrim("email")) == 0, F.lit(True))).select("id").distinct()

    def flag(df: DataFrame, col: str, keys: DataFrame, name: str) -> DataFrame:
        k = keys.select(F.col("id").alias(col), F.lit(True).alias(name))
        return df.join(k, col, "left")

    u = flag(users, "id", gone, "_g").withColumn("_removed", F.coalesce("_g", F.lit(False))).drop("_g")
    sw = flag(swipes, "user_id", gone, "_g").withColumn("_removed", F.coalesce("_g", F.lit(False))).drop("_g")
    m = (flag(flag(matches, "user1_id", gone, "_g1"), "user2_id", gone, "_g2")
         .withColumn("_removed", F.coalesce(F.col("_g1") | F.col("_g2"), F.col("_g1"), F.col("_g2"), F.lit(False)))
         .drop("_g1", "_g2"))
    removed_matches = m.where(F.col("_removed")).select("id").distinct()
    g = (flag(flag(messages, "match_id", removed_matches, "_gm"), "sender_id", gone, "_gs")
         .withColumn("_removed", F.coalesce("_gm", F.lit(False)) | F.coalesce("_gs", F.lit(False)))
         .drop("_gm", "_gs"))
    return {"users": u, "swipes": sw, "matches": m, "messages": g}


def cascade_delete(users: DataFrame, swipes: DataFrame, matches: DataFrame, messages: DataFrame
                   ) -> dict[str, DataFrame]:
    """The kept rows of users, swipes, matches and messages after the purge."""
    flagged = purge_flags(users, swipes, matches, messages)
    return {k: v.where(~F.col("_removed")).drop("_removed") for k, v in flagged.items()}


def purge_counts(flagged: dict[str, DataFrame]) -> DataFrame:
    """(table_name, removed, kept), one aggregation per flagged table."""
    rows = None
    for name in ("users", "swipes", "matches", "messages"):
        r = flagged[name].agg(F.count_if(F.col("_removed")).alias("removed"),
                              F.count_if(~F.col("_removed")).alias("kept"))
        r = r.select(F.lit(name).alias("table_name"), "removed", "kept")
        rows = r if rows is None else rows.unionByName(r)
    return rows


def erase_flags(tables: dict[str, DataFrame], requests: DataFrame) -> dict[str, DataFrame]:
    """Each table with a ``_removed`` flag for deletions by id.

    ``tables`` holds users, memes, swipes, matches and messages; ``requests``
    has ``table_name`` (users, memes or matches) and ``id``. A user takes their
    swipes, matches and sent messages along, an item its swipes, and a match
    all its messages. Ids that name no row remove nothing.
    """
    def gone(name: str) -> DataFrame:
        asked = requests.where(F.col("table_name") == name).select("id").distinct()
        return tables[name].select("id").distinct().join(asked, "id", "left_semi")

    def flagged(df: DataFrame, *references: tuple[str, DataFrame]) -> DataFrame:
        columns, marks = df.columns, [f"_by{i}" for i in range(len(references))]
        for mark, (column, ids) in zip(marks, references):
            df = df.join(ids.select(F.col("id").alias(column), F.lit(True).alias(mark)), column, "left")
        return df.select(*columns, F.coalesce(*marks, F.lit(False)).alias("_removed"))

    users, items = gone("users"), gone("memes")
    matches = flagged(tables["matches"], ("id", gone("matches")), ("user1_id", users), ("user2_id", users))
    ended = matches.where("_removed").select("id").distinct()
    return {"users": flagged(tables["users"], ("id", users)), "memes": flagged(tables["memes"], ("id", items)),
            "swipes": flagged(tables["swipes"], ("user_id", users), ("meme_id", items)), "matches": matches,
            "messages": flagged(tables["messages"], ("match_id", ended), ("sender_id", users))}


def removed_rows(flagged: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id) of every flagged row, once."""
    parts = [df.where("_removed").select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"))
             for name, df in flagged.items()]
    return reduce(DataFrame.unionByName, parts).distinct()
