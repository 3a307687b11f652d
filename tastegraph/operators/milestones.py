"""Milestones: the profile is recomputed every 20th swipe.

A user's swipes are ordered by created_at, then id. Swipe number n reaches
milestone floor(n / 20); milestone k's vector uses the first 20k swipes, so a
trailing partial block never counts. Matches are added at milestones too: at
each milestone a user still owed a match (fewer stored matches than the
milestone number) gains the best pool candidate not matched before.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.config import DEFAULT, Config
from tastegraph.functions.archetype import archetype_id
from tastegraph.operators import matching as M
from tastegraph.operators.taste import meme_tag_lists, pack_vectors
from tastegraph.sources.sinks import written
from tastegraph.sources.tables import empty_vector


def swipe_ordinals(swipes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Stored swipes with ``n``, the 1-based ordinal within the user's history.

    A user's swipes are numbered in one place; only long histories are cut into slices of time.
    """
    s = swipes.where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    order = Window.partitionBy("user_id", "start").orderBy("created_at", "id")
    n = (F.col("before") + F.row_number().over(order)).cast("long")
    return _in_slices(s, _history_slices(s, cfg)).withColumn("n", n).drop("start", "before")


def swipe_milestones(swipes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(id, user_id, n, milestone, fires, ready) for every stored swipe."""
    e = cfg.milestone_every
    o = swipe_ordinals(swipes.select("id", "user_id", "created_at"), cfg)
    return o.select("id", "user_id", "n",
                    F.floor(F.col("n") / e).cast("long").alias("milestone"),
                    ((F.col("n") % e) == 0).alias("fires"),
                    (F.col("n") >= e).alias("ready"))


def milestone_counts(swipes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, swipes, top): stored swipes per user and the last milestone reached."""
    c = swipes.groupBy("user_id").agg(F.count(F.lit(1)).alias("swipes"))
    return c.withColumn("top", F.floor(F.col("swipes") / cfg.milestone_every).cast("long"))


def _history_slices(swipes: DataFrame, cfg: Config) -> DataFrame | None:
    """(user_id, slices): where long histories are cut, or None if no user has more than a slice.

    A slice starts with an hour and holds about ``history_slice`` swipes; ``before`` counts the
    user's earlier ones. There is at most one slice for so many swipes stored, so the result is small.
    It is used several times and written first, so that the swipes are counted once.
    """
    long = swipes.groupBy("user_id").agg(F.count("*").alias("n")).where(F.col("n") > cfg.history_slice).select("user_id")
    hours = (swipes.join(F.broadcast(long), "user_id", "left_semi")
             .groupBy("user_id", F.date_trunc(cfg.ordinal_bucket, "created_at").alias("start")).agg(F.count("*").alias("n")))
    earlier = Window.partitionBy("user_id").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    hours = hours.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    cuts = (hours.groupBy("user_id", F.floor(F.col("before") / cfg.history_slice).alias("slice"))
            .agg(F.min(F.struct("start", "before")).alias("cut")))
    slices = written(cuts.groupBy("user_id").agg(F.array_sort(F.collect_list("cut")).alias("slices")), "history-slices")
    return None if slices.isEmpty() else slices


def _in_slices(swipes: DataFrame, slices: DataFrame | None) -> DataFrame:
    """Swipes with the ``start`` of their slice and the user's number of swipes ``before`` it; null and 0 if not cut."""
    if slices is None:
        return swipes.withColumns({"start": F.lit(None).cast("timestamp"), "before": F.lit(0).cast("long")})
    own = F.element_at(F.filter("slices", lambda x: x["start"] <= F.col("created_at")), -1)
    cut = swipes.join(F.broadcast(slices), "user_id", "left").withColumn("own", own)
    return cut.withColumns({"start": F.col("own.start"), "before": F.coalesce("own.before", F.lit(0))}).drop("slices", "own")


def _tagged(swipes: DataFrame, memes: DataFrame) -> DataFrame:
    """Swipes with the tags they count for, none if the item has none, and 1 as their likes or dislikes."""
    tags = meme_tag_lists(memes).where(F.size("tags") > 0)
    counts = F.col("swipe_type").isin("like", "dislike") & F.col("tags").isNotNull()
    return swipes.join(tags, "meme_id", "left").select(
        "user_id", "start", "before", "after", "created_at", "id", F.when(counts, F.col("tags")).otherwise(F.array().cast("array<string>")).alias("tags"),
        (F.col("swipe_type") == "like").cast("long").alias("likes"), (F.col("swipe_type") == "dislike").cast("long").alias("dislikes"))


def _carried(tagged: DataFrame, slices: DataFrame) -> DataFrame:
    """Rows that open each slice of a long history with what its earlier slices add up to, one per tag."""
    sums = (tagged.where(F.col("start").isNotNull()).select("user_id", "start", "likes", "dislikes", F.explode("tags").alias("tag"))
            .groupBy("user_id", "tag", "start").agg(F.sum("likes").alias("likes"), F.sum("dislikes").alias("dislikes"))
            .groupBy("user_id", "tag").agg(F.collect_list(F.struct("start", "likes", "dislikes")).alias("sums")))
    opened = sums.join(F.broadcast(slices), "user_id").select("user_id", "tag", "sums", F.inline("slices"))
    opened = opened.withColumn("sums", F.filter("sums", lambda x: x["start"] < F.col("start"))).where(F.size("sums") > 0)

    def total(name: str) -> Column:
        return F.aggregate("sums", F.lit(0).cast("long"), lambda acc, x: acc + x[name]).alias(name)

    return opened.select("user_id", "start", "before", F.array("tag").alias("tags"), total("likes"), total("dislikes"))


def milestone_vectors(swipes: DataFrame, memes: DataFrame, cfg: Config = DEFAULT,
                      users: DataFrame | None = None) -> DataFrame:
    """(user_id, milestone, fired_at, vector, archetype) at every milestone reached.

    A user's swipes are brought together once, with their tags; all later steps work where
    the rows then are. Tag counts are summed per 20-swipe block and made cumulative,
    and each cumulative value is repeated for the milestones up
    to the tag's next block, so a tag seen only in block 1 is still in vector
    2 and a tag first seen in block 2 is absent from vector 1. Long histories are cut into
    slices of time, each opened with the sums of those before. ``users``, when
    given, restricts the job to those user ids; with a column ``after``, which needs each
    id once, to their milestones above that number.
    """
    e = cfg.milestone_every
    s = swipes.select("id", "user_id", "meme_id", "swipe_type", "created_at").where(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())
    if users is not None and "after" in users.columns:
        s = s.join(users.select(F.col("id").alias("user_id"), "after"), "user_id")
    else:
        if users is not None:
            s = s.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
        s = s.withColumn("after", F.lit(0).cast("long"))
    slices = _history_slices(s, cfg)
    cut = _in_slices(s, slices)
    rows = _tagged(cut, memes)
    if slices is not None:
        long = _tagged(cut.join(F.broadcast(slices.select("user_id")), "user_id", "left_semi"), memes)
        rows = rows.unionByName(_carried(long, slices), allowMissingColumns=True)
        rows = rows.repartition("user_id", "start")  # else rows joined by user would keep a user's slices in one task

    # Rows that open a slice have no time: they come first and aren't counted.
    part = ["user_id", "start"]
    upto = Window.partitionBy(*part).orderBy("created_at", "id").rowsBetween(Window.unboundedPreceding, 0)
    n = F.col("before") + F.greatest(F.count("created_at").over(upto), F.lit(1))
    x = rows.withColumn("n", n).withColumn("fired_at", F.when(F.col("n") % e == 0, F.col("created_at")))
    # A milestone's own time goes along under no tag.
    tags = F.when(F.col("fired_at").isNotNull(), F.array_append("tags", F.lit(None).cast("string"))).otherwise(F.col("tags"))
    x = x.select(*part, (F.floor((F.col("n") - 1) / e) + 1).cast("long").alias("block"), "after", "likes", "dislikes", "fired_at", F.explode(tags).alias("tag"))
    blocks = x.groupBy(*part, "tag", "block").agg(
        F.sum("likes").alias("likes"), F.sum("dislikes").alias("dislikes"), F.max("after").alias("after"),
        F.max(F.when(F.col("tag").isNull(), F.col("fired_at"))).alias("fired_at"))
    by_block = Window.partitionBy(*part, "tag").orderBy("block")
    so_far = by_block.rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*part)
    top = F.max(F.when(F.col("tag").isNull(), F.col("block"))).over(whole)
    until = F.when(F.col("tag").isNull(), F.col("block")).otherwise(F.coalesce(F.lead("block").over(by_block) - 1, F.col("top")))
    cum = blocks.withColumns({"top": top, "after": F.max("after").over(whole)}).where(F.col("block") <= F.col("top")).select(
        *part, "tag", F.greatest("block", F.col("after") + 1).alias("block"), "fired_at", F.sum("likes").over(so_far).alias("likes"), F.sum("dislikes").over(so_far).alias("dislikes"), until.alias("last"))
    per_k = cum.where(F.col("block") <= F.col("last")).select(*part, "tag", "likes", "dislikes", "fired_at", F.explode(F.sequence("block", "last")).alias("milestone"))
    out = pack_vectors(per_k, (*part, "milestone"), cfg, F.max("fired_at").alias("fired_at"))
    return out.select("user_id", "milestone", "fired_at", "vector", archetype_id("vector").alias("archetype"))


def latest_vectors(swipes: DataFrame, memes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, milestone, vector) at each user's last reached milestone only.

    Only the first 20 x top swipes count, so later swipes wait for the next
    milestone; cheaper than all milestones when only the current one matters.
    """
    e = cfg.milestone_every
    s = swipes.select("id", "user_id", "meme_id", "swipe_type", "created_at")
    tops = milestone_counts(s, cfg).where(F.col("top") > 0).select("user_id", "top")
    o = swipe_ordinals(s, cfg).join(tops, "user_id").where(F.col("n") <= F.col("top") * e)
    t = (o.where(F.col("swipe_type").isin("like", "dislike"))
         .join(meme_tag_lists(memes).where(F.size("tags") > 0), "meme_id"))
    x = t.select("user_id", "swipe_type", F.explode("tags").alias("tag"))
    counts = x.groupBy("user_id", "tag").agg(
        F.count_if(F.col("swipe_type") == "like").alias("likes"),
        F.count_if(F.col("swipe_type") == "dislike").alias("dislikes"))
    vec = pack_vectors(counts, cfg=cfg)
    return (tops.join(vec, "user_id", "left")
            .select("user_id", F.col("top").alias("milestone"),
                    F.coalesce("vector", empty_vector()).alias("vector")))


def due_for_match(users: DataFrame, swipes: DataFrame, matches: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, milestone, match_count) for milestones still owed a match."""
    regular = users.where(~F.col("is_demo_profile")).select(F.col("id").alias("user_id"))
    tops = milestone_counts(swipes, cfg).where(F.col("top") > 0).join(regular, "user_id", "left_semi")
    mc = M.match_edges(matches).groupBy("user_id").agg(F.count(F.lit(1)).alias("match_count"))
    x = tops.join(mc, "user_id", "left").withColumn("match_count", F.coalesce("match_count", F.lit(0)).cast("long"))
    # Milestones above the match count: match_count + 1 .. top.
    k = F.explode(F.sequence(F.col("match_count") + 1, F.col("top")))
    return x.where(F.col("top") > F.col("match_count")).select("user_id", k.alias("milestone"), "match_count")


def milestone_matches(users: DataFrame, milestone_vecs: DataFrame, matches: DataFrame,
                      cfg: Config = DEFAULT, start: DataFrame | None = None) -> DataFrame:
    """(user_id, milestone, peer_id, score): the match each milestone adds.

    Walks a user's milestones in order starting from its stored peers P and
    count c. Milestone k picks when c < k and the vector is non-empty: the
    best pool candidate not in P. Because c rises by at most one per
    milestone, picks happen exactly at milestones k > c0 (the stored count)
    with a non-empty vector and a candidate left, and before milestone k at
    most k - first picks were made (first = the first such milestone). So the
    top (k - first + 1) candidates of milestone k always contain its pick.

    With a pool small enough to broadcast, users are walked step by step
    (``matching.walked_choices``), which keeps no lists. With a larger one those
    candidates are kept, and each user's lists are folded in milestone order. As the lists
    grow with the square of a user's milestones, users with more than ``listed_steps``
    of them are walked among the members within their reach (``matching.long_walks``).

    ``start`` optionally gives (user_id, from_milestone): only milestones from
    that number on are walked (the batch job walks the newly crossed ones).
    """
    seekers = users.where(~F.col("is_demo_profile") & F.col("gender").isin("male", "female")).select(
        F.col("id").alias("user_id"), "gender")
    stored = M.match_edges(matches).groupBy("user_id").agg(F.count("*").alias("stored"))
    mv = (milestone_vecs.where(F.size("vector") > 0).select("user_id", "milestone", "vector")
          .join(seekers, "user_id").join(stored, "user_id", "left"))
    first = F.coalesce("stored", F.lit(0)) + 1
    if start is not None:
        mv = mv.join(start.select("user_id", "from_milestone"), "user_id")
        first = F.greatest(first, F.col("from_milestone"))
    mv = (mv.withColumn("first", first).where(F.col("milestone") >= F.col("first"))
          .select("user_id", "gender", "milestone", "first", "vector", M.vector_norm("vector").alias("norm")))

    pool = M.pool_members(users)
    if M.walk_size(pool) <= cfg.broadcast_pool_bytes:
        return M.walked_choices(mv, seekers, pool, matches, cfg)
    mv = written(mv, "milestone-steps")
    picks = (F.max("milestone") - F.min("first") + 1).alias("picks")
    long = F.broadcast(mv.groupBy("user_id").agg(picks).where(F.col("picks") > cfg.listed_steps))
    walked = M.long_walks(mv.join(long, "user_id"), pool, matches, cfg)
    mv = mv.join(long, "user_id", "left_anti")
    scored = M.best_candidates(mv, pool, matches, cfg, F.col("milestone") - F.col("first") + 1).select("user_id", "milestone", "first", "peer_id", "score")
    rank_w = Window.partitionBy("user_id", "milestone").orderBy(
        F.round("score", cfg.score_decimals).desc(), F.col("peer_id"))
    short = (scored.withColumn("r", F.row_number().over(rank_w))
             .where(F.col("r") <= F.col("milestone") - F.col("first") + 1))
    lists = (short.groupBy("user_id", "milestone")
             .agg(F.array_sort(F.collect_list(F.struct("r", "peer_id", "score"))).alias("cands")))
    per_user = lists.groupBy("user_id").agg(
        F.array_sort(F.collect_list(F.struct("milestone", "cands"))).alias("ms"))

    init = F.struct(F.array().cast("array<string>").alias("picked"),
                    F.array().cast("array<struct<milestone:bigint,peer_id:string,score:double>>").alias("out"))

    def step(acc, m):
        # array_except hashes the picked ids, so each milestone costs the length of its lists.
        free = F.array_except(F.transform(m["cands"], lambda c: c["peer_id"]), acc["picked"])
        pick_id = F.try_element_at(free, F.lit(1))
        pick = F.try_element_at(F.filter(m["cands"], lambda c: c["peer_id"] == pick_id), F.lit(1))
        return F.when(pick_id.isNull(), acc).otherwise(F.struct(
            F.array_append(acc["picked"], pick_id).alias("picked"),
            F.array_append(acc["out"], F.struct(m["milestone"].alias("milestone"), pick_id.alias("peer_id"),
                                                pick["score"].alias("score"))).alias("out")))

    folded = per_user.select("user_id", F.aggregate("ms", init, step)["out"].alias("out"))
    return folded.select("user_id", F.inline("out")).unionByName(walked)
