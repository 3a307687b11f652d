"""Taste vectors: from swipes on tagged items to per-user tag weights.

raw(user, tag) = likes - 0.35 x dislikes, counting every occurrence of the tag
on the items the user swiped. Weights scale each user's raw scores to [0, 1]
by that user's minimum and maximum (a zero span reads as 1), so the lowest tag
always has weight 0 and stays in the vector.

Scores are summed as integer hundredths (+100 per like, -35 per dislike) and
divided once, so the result does not depend on the order rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.config import DEFAULT, Config
from tastegraph.functions.archetype import archetype_id, archetype_title
from tastegraph.functions.tags import clean_tags
from tastegraph.sources.tables import empty_vector


def meme_tag_lists(memes: DataFrame) -> DataFrame:
    """(meme_id, tags): each item's cleaned tag list."""
    return memes.select(F.col("id").alias("meme_id"), clean_tags("tags").alias("tags"))


def item_tags(memes: DataFrame) -> DataFrame:
    """(meme_id, pos, tag): one row per kept tag occurrence, pos in array order."""
    return meme_tag_lists(memes).select("meme_id", F.posexplode("tags").alias("pos", "tag"))


def swipes_with_tags(swipes: DataFrame, memes: DataFrame) -> DataFrame:
    """Each swipe with its item's cleaned tags; an unknown item gives []."""
    tagged = swipes.join(meme_tag_lists(memes), "meme_id", "left")
    return tagged.select("id", "user_id", "meme_id", "swipe_type", "created_at",
                         F.coalesce("tags", F.array().cast("array<string>")).alias("tags"))


def tag_counts(swipes: DataFrame, memes: DataFrame, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """(keys..., tag, likes, dislikes): tag occurrences on liked and disliked items.

    The join carries one tag list per swipe; tags are exploded after the join
    and summed with a map-side partial aggregate, so a heavy user's rows are
    combined before the shuffle.
    """
    s = swipes.where(F.col("swipe_type").isin("like", "dislike")).select(*keys, "meme_id", "swipe_type")
    t = s.join(meme_tag_lists(memes).where(F.size("tags") > 0), "meme_id", "inner")
    e = t.select(*keys, F.col("swipe_type"), F.explode("tags").alias("tag"))
    return e.groupBy(*keys, "tag").agg(
        F.count_if(F.col("swipe_type") == "like").alias("likes"),
        F.count_if(F.col("swipe_type") == "dislike").alias("dislikes"),
    )


def raw_cents(cfg: Config = DEFAULT):
    """Raw score in integer hundredths from ``likes`` and ``dislikes`` columns."""
    return F.col("likes") * F.lit(cfg.like_cents) + F.col("dislikes") * F.lit(cfg.dislike_cents)


def tag_scores(swipes: DataFrame, memes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, tag, likes, dislikes, raw) over all stored swipes."""
    c = tag_counts(swipes, memes)
    return c.select("user_id", "tag", "likes", "dislikes",
                    (raw_cents(cfg) / F.lit(100.0)).alias("raw"))


def normalize_scores(swipes: DataFrame, memes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, tag, weight): raw scores scaled to [0, 1] per user.

    A user's window holds one row per distinct tag the user has seen, so it
    stays small however many swipes the user has.
    """
    c = tag_counts(swipes, memes).withColumn("raw_c", raw_cents(cfg))
    w = Window.partitionBy("user_id")
    lo = F.min("raw_c").over(w)
    hi = F.max("raw_c").over(w)
    return c.select("user_id", "tag", _scaled(F.col("raw_c"), lo, hi).alias("weight"))


def _scaled(raw, lo, hi):
    span = hi - lo
    w = (raw - lo).cast("double") / F.when(span == 0, F.lit(1)).otherwise(span).cast("double")
    return F.least(F.greatest(w, F.lit(0.0)), F.lit(1.0))


def pack_vectors(counts: DataFrame, keys: tuple[str, ...] = ("user_id",), cfg: Config = DEFAULT, *also: Column) -> DataFrame:
    """(keys..., vector) from (keys..., tag, likes, dislikes) rows, and ``also`` further aggregates of them.

    Gathers each key's tags (one entry per distinct tag), scales them by the
    key's own minimum and maximum and packs a map sorted by tag. Rows without a tag
    add nothing to the vector.
    """
    entry = F.when(F.col("tag").isNotNull(), F.struct(F.col("tag"), raw_cents(cfg).alias("r")))
    g = counts.groupBy(*keys).agg(F.array_sort(F.collect_list(entry)).alias("e"), *also)
    more = g.columns[len(keys) + 1:]
    lo = F.array_min(F.transform("e", lambda x: x["r"]))
    hi = F.array_max(F.transform("e", lambda x: x["r"]))
    g = g.select(*keys, *more, "e", lo.alias("lo"), hi.alias("hi"))
    vec = F.map_from_entries(F.transform(
        "e", lambda x: F.struct(x["tag"].alias("key"), _scaled(x["r"], F.col("lo"), F.col("hi")).alias("value"))))
    return g.select(*keys, *more, vec.alias("vector"))


def user_vectors(swipes: DataFrame, memes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, vector) for every user with at least one tagged swipe."""
    return pack_vectors(tag_counts(swipes, memes), cfg=cfg)


def taste_vectors(users: DataFrame, swipes: DataFrame, memes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, vector) for every users row; no tagged swipe gives an empty map."""
    v = user_vectors(swipes, memes, cfg)
    u = users.select(F.col("id").alias("user_id"))
    return u.join(v, "user_id", "left").select(
        "user_id", F.coalesce("vector", empty_vector()).alias("vector"))


def assign_archetypes(users: DataFrame, swipes: DataFrame, memes: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, archetype, title) from the taste vector of all stored swipes."""
    v = taste_vectors(users, swipes, memes, cfg)
    a = archetype_id("vector")
    return v.select("user_id", a.alias("archetype"), archetype_title(a).alias("title"))
