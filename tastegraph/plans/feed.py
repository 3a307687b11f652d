"""Feed jobs over a folder of tables: recent items, unseen items and seeded feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.config import FEED_DEFAULT
from tastegraph.operators import feed as FD
from tastegraph.operators import likes as LK
from tastegraph.plans.loader import Tables
from tastegraph.session import work_dir
from tastegraph.sources.sinks import write_snapshot


def recent_items(spark: SparkSession, base: str) -> DataFrame:
    """The newest catalogue items overall."""
    return FD.recent_items(Tables(spark, base).memes("id", "created_at"))


def unseen_items(spark: SparkSession, base: str) -> DataFrame:
    """Recent items each user has not swiped."""
    t = Tables(spark, base)
    return FD.unseen_items(t.users("id"), t.memes("id", "created_at"), t.swipes("user_id", "meme_id"))


def sample_feed(spark: SparkSession, base: str, seed: str = "feed", limit: int = FEED_DEFAULT) -> DataFrame:
    """Repeatable random feed of unseen recent items for every user."""
    t = Tables(spark, base)
    return FD.sample_feed(t.users("id"), t.memes("id", "created_at"), t.swipes("user_id", "meme_id"), seed, limit)


def run_predict_likes(spark: SparkSession, base: str, out: str, share: float = 0.8) -> DataFrame:
    """Learn likes from the first ``share`` of all swipes and order every feed by them; returns the report.

    Writes under ``out``: ``model``, to be loaded with ``LikeModel.load``; ``held_out``, the later
    swipes with their predicted chance; and ``feeds``, each user's unseen recent items, likeliest
    first. The report sets the log loss on the later swipes against that of one chance for all.
    """
    t = Tables(spark, base)
    swipes, memes = t.swipes("id", "user_id", "meme_id", "swipe_type", "created_at"), t.memes("id", "tags", "created_at")
    learning = LK.learning_swipes(swipes, share)
    LK.fit_likes(swipes.where(learning), memes).save(f"{out}/model")
    model = LK.LikeModel.load(spark, f"{out}/model")
    later = swipes.where(~learning)
    held_out = model.predict(later.select(F.col("id").alias("swipe_id"), "user_id", "meme_id"))
    write_snapshot(held_out.select("swipe_id", "user_id", "meme_id", "like_chance"), f"{out}/held_out")
    write_snapshot(model.feeds(FD.unseen_lists(t.users("id"), memes, swipes), FD.recent_items(memes)), f"{out}/feeds")
    found = spark.read.parquet(f"{out}/held_out")
    report = [(found.count(), LK.log_loss(found, later), LK.log_loss(found.withColumn("like_chance", F.lit(model.base)), later))]
    return spark.createDataFrame(report, "held_out long, log_loss double, constant_log_loss double")


def predict_likes(spark: SparkSession, base: str) -> DataFrame:
    """Chance of a like for the latest fifth of all swipes, learnt from those before."""
    out = work_dir(spark, "likes")
    run_predict_likes(spark, base, out)
    return spark.read.parquet(f"{out}/held_out")


RECENT_ITEMS_SQL = """SELECT meme_id, CAST(pos AS INTEGER) AS pos, created_at FROM (
  SELECT id AS meme_id, created_at, row_number() OVER (ORDER BY created_at DESC, id) AS pos FROM memes)
WHERE pos <= 200"""

_UNSEEN_CTE = f"""recent AS ({RECENT_ITEMS_SQL}),
unseen AS (
  SELECT u.id AS user_id, r.meme_id FROM users u, recent r
  WHERE NOT EXISTS (SELECT 1 FROM swipes s WHERE s.user_id = u.id AND s.meme_id = r.meme_id))"""

UNSEEN_ITEMS_SQL = f"WITH {_UNSEEN_CTE} SELECT user_id, meme_id FROM unseen"

SAMPLE_FEED_SQL = f"""WITH {_UNSEEN_CTE}
SELECT user_id, CAST(pos AS INTEGER) AS pos, meme_id FROM (
  SELECT user_id, meme_id,
         row_number() OVER (PARTITION BY user_id ORDER BY md5('feed:' || user_id || ':' || meme_id), meme_id) AS pos
  FROM unseen)
WHERE pos <= 10"""


def feed_exhaustion(spark: SparkSession, base: str) -> DataFrame:
    """Per user: unseen recent and older items, and whether the feed is starved."""
    t = Tables(spark, base)
    return FD.feed_exhaustion(t.users("id"), t.memes("id", "created_at"), t.swipes("user_id", "meme_id"))


FEED_EXHAUSTION_SQL = f"""WITH recent AS ({RECENT_ITEMS_SQL}),
k AS (SELECT DISTINCT s.user_id, s.meme_id FROM swipes s WHERE s.meme_id IN (SELECT id FROM memes)),
per AS (SELECT u.id AS user_id,
               (SELECT count(*) FROM recent) - count(k.meme_id) FILTER (WHERE k.meme_id IN (SELECT meme_id FROM recent)) AS ur,
               (SELECT count(*) FROM memes) - (SELECT count(*) FROM recent)
                 - count(k.meme_id) FILTER (WHERE k.meme_id NOT IN (SELECT meme_id FROM recent)) AS uo
        FROM users u LEFT JOIN k ON k.user_id = u.id GROUP BY u.id)
SELECT user_id, CAST(ur AS BIGINT) AS unseen_recent, CAST(uo AS BIGINT) AS unseen_older, ur = 0 AND uo > 0 AS starved
FROM per"""
