"""Swipe requests: validation, first-wins acceptance per (user, item), and milestone refresh.

A request is 'invalid' without an item id or with a type other than exactly
'like' or 'dislike'; 'unknown' when its user or item does not exist;
'duplicate' when the pair is already stored or an earlier request of the
batch (smaller created_at, then id) was accepted for it; else 'accepted'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegraph.config import DEFAULT, Config
from tastegraph.functions.text import stable_uuid
from tastegraph.operators import milestones as MS
from tastegraph.sources.sinks import written


def swipe_status(attempts: DataFrame, swipes: DataFrame, users: DataFrame, memes: DataFrame) -> DataFrame:
    """Status of every distinct request id; columns echo the request plus ``status``."""
    a = attempts.dropDuplicates(["id"])
    valid = F.col("meme_id").isNotNull() & F.coalesce(F.col("swipe_type").isin("like", "dislike"), F.lit(False))
    u = users.select(F.col("id").alias("user_id"), F.lit(True).alias("_u"))
    m = memes.select(F.col("id").alias("meme_id"), F.lit(True).alias("_m"))
    # The first valid request of each unstored pair wins; its user and item are known or unknown for all of the pair's
    # requests alike. A grouped min is combined map-side, so a pair with very many requests never lands whole in one
    # task; the winning ids are joined back by id, by which the requests are dealt out already.
    winners = (a.where(valid).groupBy("user_id", "meme_id").agg(F.min(F.struct("created_at", "id")).alias("w"))
               .join(swipes.select("user_id", "meme_id"), ["user_id", "meme_id"], "left_anti")
               .select(F.col("w.id").alias("id"), F.lit(True).alias("_win")))
    j = a.join(winners, "id", "left").join(u, "user_id", "left").join(m, "meme_id", "left").withColumn("_v", valid)
    j = j.withColumn("_ok", F.col("_v") & F.col("_u").isNotNull() & F.col("_m").isNotNull())
    status = (F.when(~F.col("_v"), "invalid")
              .when(~F.col("_ok"), "unknown")
              .when(F.col("_win").isNull(), "duplicate")
              .otherwise("accepted"))
    return j.select("id", "user_id", "meme_id", "swipe_type", "created_at", status.alias("status"))


def accepted_swipes(statuses: DataFrame) -> DataFrame:
    """Accepted requests in the swipes table layout."""
    return statuses.where(F.col("status") == "accepted").select("id", "user_id", "meme_id", "swipe_type", "created_at")


def refresh_after_batch(statuses: DataFrame, swipes: DataFrame, users: DataFrame, memes: DataFrame,
                        matches: DataFrame, cfg: Config = DEFAULT) -> dict[str, DataFrame]:
    """Profile and match changes caused by a batch of accepted swipes.

    Users whose milestone number rises (floor(N1/20) > floor(N0/20)) get the
    vector and archetype of their new last milestone; regular users of a
    matchable gender walk the newly crossed milestones as the backfill does,
    starting from their stored matches. Returns ``new_matches`` (user_id,
    milestone, peer_id, score), ``match_rows`` (rows to append to matches),
    ``latest`` (user_id, milestone, vector) and ``swipes`` (stored + accepted).
    The accepted swipes, the users who reached a milestone with their swipes, the milestone
    vectors and the picks, which are all used several times, are written to the shared work area first.
    """
    e = cfg.milestone_every
    new = written(accepted_swipes(statuses), "accepted-swipes")
    all_swipes = swipes.select(*new.columns).unionByName(new)
    n0 = swipes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n0"))
    n1 = new.groupBy("user_id").agg(F.count(F.lit(1)).alias("added"))
    crossed = (n1.join(n0, "user_id", "left")
               .select("user_id", F.floor(F.coalesce("n0", F.lit(0)) / e).cast("long").alias("k0"),
                       F.floor((F.coalesce("n0", F.lit(0)) + F.col("added")) / e).cast("long").alias("k1"))
               .where(F.col("k1") > F.col("k0")))
    crossed = written(crossed.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi"), "crossed-users")
    histories = written(all_swipes.join(crossed, "user_id", "left_semi").select(*new.columns), "crossed-histories")
    mv = written(MS.milestone_vectors(histories, memes, cfg).join(
        crossed, "user_id").where(F.col("milestone") > F.col("k0")), "crossed-milestones")
    latest = mv.where(F.col("milestone") == F.col("k1")).select("user_id", "milestone", "vector")
    start = mv.select("user_id", (F.col("k0") + 1).alias("from_milestone")).distinct()
    picks = written(MS.milestone_matches(users, mv.select("user_id", "milestone", "fired_at", "vector", "archetype"),
                                 matches, cfg, start=start), "milestone-picks")
    rows = picks.join(mv.select("user_id", "milestone", "fired_at"), ["user_id", "milestone"]).select(
        stable_uuid(F.lit("match"), F.least("user_id", "peer_id"), F.greatest("user_id", "peer_id")).alias("id"),
        F.least("user_id", "peer_id").alias("user1_id"), F.greatest("user_id", "peer_id").alias("user2_id"),
        F.col("score").alias("compatibility_score"), F.col("fired_at").alias("created_at"))
    return {"new_matches": picks, "match_rows": rows, "latest": latest, "swipes": all_swipes}
