"""Swipe request jobs over a folder of tables: acceptance and milestone refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.config import DEFAULT, Config
from tastegraph.operators import swipes as SW
from tastegraph.plans.loader import Tables
from tastegraph.plans.milestones import store_latest
from tastegraph.sources.sinks import append_rows, write_snapshot
from tastegraph.sources.tables import SWIPES


def record_swipes(spark: SparkSession, base: str) -> DataFrame:
    """Status of every distinct swipe request of the batch."""
    t = Tables(spark, base)
    return SW.swipe_status(t("swipe_attempts"), t.swipes("user_id", "meme_id"), t.users("id"), t.memes("id"))


def run_record_swipes(spark: SparkSession, base: str, swipes_path: str, status_path: str) -> DataFrame:
    """Append accepted requests to the swipes table at ``swipes_path``.

    ``swipes_path`` holds the stored swipes (a copy the job may append to).
    Every request's status is first written to ``status_path`` (partitioned
    by status, so rejected requests are quarantined there); the accepted
    partition is then appended to the swipes. Writing the statuses first cuts
    the lineage to the swipes table, so the append cannot change them, and
    rerunning the same batch finds its pairs stored and accepts nothing.
    """
    t = Tables(spark, base)
    stored = spark.read.schema(SWIPES).parquet(swipes_path)
    statuses = SW.swipe_status(t("swipe_attempts"), stored.select("user_id", "meme_id"), t.users("id"),
                               t.memes("id"))
    write_snapshot(statuses, status_path, partition_by=["status"])
    written = spark.read.parquet(status_path)
    append_rows(SW.accepted_swipes(written), swipes_path)
    return written


def milestone_refresh(spark: SparkSession, base: str, cfg: Config = DEFAULT) -> DataFrame:
    """Matches the swipe batch adds at newly crossed milestones."""
    t = Tables(spark, base)
    users, memes, matches, swipes = t.users(), t.memes("id", "tags"), t.matches(), t.swipes()
    statuses = SW.swipe_status(t("swipe_attempts"), swipes.select("user_id", "meme_id"), users.select("id"),
                               memes.select("id"))
    out = SW.refresh_after_batch(statuses, swipes, users, memes, matches, cfg)
    return out["new_matches"].select("user_id", "milestone", "peer_id", "score")


def run_milestone_refresh(spark: SparkSession, base: str, attempts_path: str, out_base: str,
                          memes_base: str | None = None, cfg: Config = DEFAULT) -> DataFrame:
    """Run the swipe job on the request batch at ``attempts_path``.

    Reads users, swipes and matches under ``base`` (the catalogue under
    ``memes_base``, default ``base``) and writes the next swipes, users and
    matches tables and the request statuses under ``out_base``. Because the
    next swipes hold every accepted request, rerunning the batch against
    ``out_base`` accepts nothing and changes nothing. Returns the new matches.
    """
    t = Tables(spark, base)
    users, matches, swipes = t.users(), t.matches(), t.swipes()
    memes = Tables(spark, memes_base or base).memes("id", "tags")
    attempts = spark.read.schema(SWIPES).parquet(attempts_path)
    statuses = SW.swipe_status(attempts, swipes.select("user_id", "meme_id"), users.select("id"),
                               memes.select("id")).cache()
    out = SW.refresh_after_batch(statuses, swipes, users, memes, matches, cfg)
    o = out_base.rstrip("/")
    write_snapshot(out["swipes"], f"{o}/swipes.parquet")
    write_snapshot(store_latest(users, out["latest"]), f"{o}/users.parquet")
    write_snapshot(matches.unionByName(out["match_rows"]), f"{o}/matches.parquet")
    write_snapshot(statuses, f"{o}/swipe_status.parquet")
    return spark.read.parquet(f"{o}/matches.parquet").join(matches.select("id"), "id", "left_anti")


RECORD_SWIPES_SQL = """WITH a AS (SELECT DISTINCT ON (id) * FROM swipe_attempts),
j AS (SELECT a.*, a.meme_id IS NOT NULL AND coalesce(a.swipe_type IN ('like', 'dislike'), false) AS valid,
             a.user_id IN (SELECT id FROM users WHERE id IS NOT NULL) AND a.meme_id IN (SELECT id FROM memes WHERE id IS NOT NULL) AS known,
             EXISTS (SELECT 1 FROM swipes s WHERE s.user_id = a.user_id AND s.meme_id = a.meme_id) AS stored
      FROM a),
k AS (SELECT *, row_number() OVER (PARTITION BY user_id, meme_id, valid AND known ORDER BY created_at, id) AS r FROM j)
SELECT id, user_id, meme_id, swipe_type, created_at,
  CASE WHEN NOT valid THEN 'invalid' WHEN NOT coalesce(known, false) THEN 'unknown'
       WHEN stored OR r > 1 THEN 'duplicate' ELSE 'accepted' END AS status
FROM k"""
