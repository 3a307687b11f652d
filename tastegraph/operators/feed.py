"""Feeds: the newest items, minus what a user has swiped, in a seeded random order.

The newest-items limit applies before swiped items are removed, so a user who
has swiped all of them gets an empty feed even if older items exist. The
order is the MD5 of seed, user and item, so a feed is repeatable for a seed,
survives task retries, and needs no shuffle of the catalogue.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.config import DEFAULT, FEED_DEFAULT, FEED_MAX, FEED_MIN, Config
from tastegraph.sources.sinks import written


def recent_items(memes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(meme_id, pos, created_at): the newest items, 1 = newest, ties by smaller id.

    Planned as a take-ordered top-n: each task keeps its own best n and only
    those are merged, so the bound holds however large the catalogue is.
    """
    top = memes.select(F.col("id").alias("meme_id"), "created_at").orderBy(
        F.col("created_at").desc(), F.col("meme_id")).limit(cfg.recent_items)
    # At most cfg.recent_items rows here, so one ordered window is cheap.
    w = Window.orderBy(F.col("created_at").desc(), F.col("meme_id"))
    return top.select("meme_id", F.row_number().over(w).alias("pos"), "created_at")


def unseen_lists(users: DataFrame, memes: DataFrame, swipes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, unseen): each user's array of recent items not swiped yet.

    The recent list is bounded by the configured limit, so it is broadcast.
    Swipes are first cut to recent items, then gathered to one short list per
    user, and what the list lacks is the user's feed: no (user, item) row is shuffled.
    """
    recent = recent_items(memes, cfg).select("meme_id")
    seen = swipes.select("user_id", "meme_id").join(F.broadcast(recent), "meme_id", "left_semi")
    seen = seen.groupBy("user_id").agg(F.collect_set("meme_id").alias("seen"))
    # One row holding the bounded list of recent ids, attached to every user.
    ids = recent.agg(F.collect_list("meme_id").alias("recent_ids"))
    u = users.select(F.col("id").alias("user_id")).join(F.broadcast(ids), how="left")
    unseen = F.array_except("recent_ids", F.coalesce("seen", F.array().cast("array<string>")))
    return u.join(seen, "user_id", "left").select("user_id", unseen.alias("unseen"))


def unseen_items(users: DataFrame, memes: DataFrame, swipes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, meme_id): recent items each user has not swiped."""
    return unseen_lists(users, memes, swipes, cfg).select("user_id", F.explode("unseen").alias("meme_id"))


def clamp_limit(limit: int) -> int:
    """Feed size clamped to 1..20."""
    return max(FEED_MIN, min(FEED_MAX, int(limit)))


def feed_key(seed: str, meme_id: Column | str = "meme_id") -> Column:
    """Lower-case hex MD5 of seed:user_id:meme_id."""
    return F.md5(F.concat_ws(":", F.lit(seed), F.col("user_id"), meme_id))


def sample_feed(users: DataFrame, memes: DataFrame, swipes: DataFrame, seed: str = "feed",
                limit: int = FEED_DEFAULT, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, pos, meme_id): each user's first ``limit`` unseen items by seeded hash.

    A user's bounded list is put in order within its row, so only what the feed holds becomes rows.
    """
    keyed = F.sort_array(F.transform("unseen", lambda m: F.struct(feed_key(seed, m).alias("key"), m.alias("meme_id"))))
    feed = unseen_lists(users, memes, swipes, cfg).select("user_id", F.posexplode(F.slice(keyed, 1, clamp_limit(limit))).alias("pos", "item"))
    return feed.select("user_id", (F.col("pos") + 1).alias("pos"), "item.meme_id")


def refill_queues(queue: DataFrame, fresh: DataFrame, short_max: int = 4) -> DataFrame:
    """(user_id, pos, meme_id, origin): short queues topped up with fresh items.

    ``queue`` and ``fresh`` are (user_id, pos, meme_id). An empty queue takes
    the fresh items in order; a queue of 1..``short_max`` items keeps its order
    and gains the fresh items it lacks; a longer queue is unchanged. The queues are
    written to the shared work area first, since they are read three times.
    """
    queue = written(queue, "queues")
    sizes = queue.groupBy("user_id").agg(F.count(F.lit(1)).alias("qn"))
    f = (fresh.join(sizes, "user_id", "left").where(F.coalesce("qn", F.lit(0)) <= short_max)
         .join(queue.select("user_id", "meme_id"), ["user_id", "meme_id"], "left_anti")
         .select("user_id", "pos", "meme_id", F.lit("fresh").alias("origin"), F.lit(1).alias("o")))
    q = queue.select("user_id", "pos", "meme_id", F.lit("queue").alias("origin"), F.lit(0).alias("o"))
    w = Window.partitionBy("user_id").orderBy("o", "pos")
    return (q.unionByName(f).withColumn("pos", F.row_number().over(w))
            .select("user_id", "pos", "meme_id", "origin"))


def feed_exhaustion(users: DataFrame, memes: DataFrame, swipes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, unseen_recent, unseen_older, starved) per users row.

    Because the recent-items limit applies before swiped items are removed, a
    user can get an empty feed while older items remain unseen; ``starved``
    flags exactly that. Counts come from two aggregates over the user's
    swipes (split by a broadcast of the bounded recent list) and one catalogue
    count; no user-by-item product is formed.
    """
    recent = recent_items(memes, cfg).select("meme_id", F.lit(True).alias("_recent"))
    n_recent = recent.agg(F.count(F.lit(1)).alias("nr"))
    n_all = memes.agg(F.count(F.lit(1)).alias("na"))
    known = swipes.select("user_id", "meme_id").distinct().join(
        memes.select(F.col("id").alias("meme_id")), "meme_id", "left_semi")
    per = (known.join(F.broadcast(recent), "meme_id", "left").groupBy("user_id")
           .agg(F.count_if(F.col("_recent").isNotNull()).alias("sr"), F.count_if(F.col("_recent").isNull()).alias("so")))
    u = (users.select(F.col("id").alias("user_id")).join(per, "user_id", "left")
         .join(F.broadcast(n_recent.join(n_all)), how="left"))  # one row of two counts
    unseen_recent = (F.col("nr") - F.coalesce("sr", F.lit(0))).cast("long")
    unseen_older = (F.col("na") - F.col("nr") - F.coalesce("so", F.lit(0))).cast("long")
    return u.select("user_id", unseen_recent.alias("unseen_recent"), unseen_older.alias("unseen_older"),
                    ((unseen_recent == 0) & (unseen_older > 0)).alias("starved"))
