"""Milestone jobs over a folder of tables: ordinals, vectors, owed matches, profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.config import DEFAULT, Config
from tastegraph.functions.archetype import archetype_id, archetype_title
from tastegraph.functions.profile_fields import progress_fields
from tastegraph.operators import milestones as MS
from tastegraph.plans.loader import Tables

_SWIPE_COLS = ("id", "user_id", "meme_id", "swipe_type", "created_at")


def swipe_milestones(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Running swipe count and milestone flags per stored swipe."""
    return MS.swipe_milestones(Tables(spark, base).swipes("id", "user_id", "created_at"), cfg)


def milestone_vectors(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Taste vector and archetype at every milestone of every user."""
    t = Tables(spark, base)
    return MS.milestone_vectors(t.swipes(*_SWIPE_COLS), t.memes("id", "tags"), cfg)


def due_for_match(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Milestones at which a regular user is still owed a match."""
    t = Tables(spark, base)
    return MS.due_for_match(t.users("id", "is_demo_profile"), t.swipes("user_id"), t.matches(), cfg)


def milestone_matches(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Backfilled match history: at most one new pool peer per milestone."""
    t = Tables(spark, base)
    users = t.users("id", "gender", "is_demo_profile", "personality_vector")
    regular = users.where(~F.col("is_demo_profile") & F.col("gender").isin("male", "female"))
    mv = MS.milestone_vectors(t.swipes(*_SWIPE_COLS), t.memes("id", "tags"), cfg, users=regular)
    return MS.milestone_matches(users, mv, t.matches(), cfg)


def store_profiles(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Next users snapshot with the latest milestone vector and archetype title."""
    t = Tables(spark, base)
    return store_latest(t.users(), MS.latest_vectors(t.swipes(*_SWIPE_COLS), t.memes("id", "tags"), cfg))


def store_latest(users: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace vector and archetype title of users that have a latest milestone vector."""
    lv = latest.select(F.col("user_id").alias("id"), F.col("vector").alias("_v"))
    j = users.join(lv, "id", "left")
    has = F.col("_v").isNotNull()
    cols = []
    for c in users.columns:
        if c == "personality_vector":
            cols.append(F.when(has, F.col("_v")).otherwise(F.col(c)).alias(c))
        elif c == "archetype":
            cols.append(F.when(has, archetype_title(archetype_id("_v"))).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return j.select(*cols)


def stale_profiles(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Profiles whose cached vector or title differs from their latest milestone."""
    t = Tables(spark, base)
    latest = MS.latest_vectors(t.swipes(*_SWIPE_COLS), t.memes("id", "tags"), cfg)
    u = t.users("id", "personality_vector", "archetype").withColumnRenamed("id", "user_id")
    j = u.join(latest, "user_id")
    cur_title = archetype_title(archetype_id("vector"))
    stored = F.col("personality_vector")
    same_keys = F.array_sort(F.map_keys(stored)) == F.array_sort(F.map_keys("vector"))
    close = F.forall(F.map_keys("vector"),
                     lambda k: F.abs(F.try_element_at(stored, k) - F.try_element_at(F.col("vector"), k)) <= 1e-9)
    vector_stale = F.when(stored.isNull(), True).otherwise(~(same_keys & F.coalesce(close, F.lit(False))))
    return j.select("user_id", F.col("archetype").alias("stored_title"), cur_title.alias("current_title"),
                    F.coalesce(F.col("archetype") != cur_title, F.lit(True)).alias("title_stale"),
                    vector_stale.alias("vector_stale"))


def calibration_progress(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Per-user progress toward the next milestone."""
    t = Tables(spark, base)
    c = t.swipes("user_id").groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    x = (t.users("id").withColumnRenamed("id", "user_id").join(c, "user_id", "left")
         .withColumn("swipes", F.coalesce("n", F.lit(0)).cast("long")))
    p = progress_fields("swipes", cfg.milestone_every)
    return x.select("user_id", "swipes", p["progress"].alias("progress"),
                    p["next_milestone"].cast("long").alias("next_milestone"), p["phase"].alias("phase"))


# DuckDB SQL stating what each job returns, over the tables registered as views under their names.
SWIPE_MILESTONES_SQL = """SELECT id, user_id, n, CAST(floor(n / 20) AS BIGINT) AS milestone, n % 20 = 0 AS fires, n >= 20 AS ready
FROM (SELECT id, user_id, row_number() OVER (PARTITION BY user_id ORDER BY created_at, id) AS n FROM swipes)"""

DUE_FOR_MATCH_SQL = """WITH c AS (SELECT user_id, count(*) // 20 AS top FROM swipes GROUP BY user_id),
e AS (SELECT user1_id AS user_id FROM matches UNION ALL SELECT user2_id FROM matches),
mc AS (SELECT user_id, count(*) AS n FROM e GROUP BY user_id),
r AS (SELECT u.id AS user_id, c.top, CAST(coalesce(mc.n, 0) AS BIGINT) AS match_count
      FROM users u JOIN c ON c.user_id = u.id LEFT JOIN mc ON mc.user_id = u.id WHERE NOT u.is_demo_profile)
SELECT user_id, CAST(k AS BIGINT) AS milestone, match_count
FROM r, range(1, r.top + 1) t(k) WHERE k > match_count"""

CALIBRATION_PROGRESS_SQL = """SELECT user_id, swipes,
  CASE WHEN swipes > 0 AND swipes % 20 = 0 THEN 100.0 ELSE (swipes % 20) / 20.0 * 100.0 END AS progress,
  CAST((swipes // 20 + 1) * 20 AS BIGINT) AS next_milestone,
  CASE WHEN swipes < 20 THEN 'Calibration 1' ELSE 'Refinement ' || CAST(swipes // 20 AS VARCHAR) END AS phase
FROM (SELECT u.id AS user_id, CAST(count(s.id) AS BIGINT) AS swipes FROM users u LEFT JOIN swipes s ON s.user_id = u.id
      GROUP BY u.id)"""


def run_store_profiles(spark: SparkSession, base: str, users_out: str, cfg: Config = DEFAULT) -> None:
    """Write the next users snapshot, with latest milestone vectors and titles, to ``users_out``."""
    from tastegraph.sources.sinks import write_snapshot

    write_snapshot(store_profiles(spark, base, cfg), users_out)
