"""Consistent snapshots of several tables under one folder, switched all at once.

A load writes its tables to a new folder and then commits by adding one row, in one small file, to
the list of loads. Readers follow the newest row, so they see all tables of a load or none: a load
that stops halfway leaves the earlier snapshot in use, and its unlisted folder is never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

LOADS = "number long, load_id string, folder string, committed_at timestamp"


def loads(spark: SparkSession, root: str) -> DataFrame:
    """All committed loads (number, load_id, folder, committed_at)."""
    return spark.read.schema(LOADS).parquet(f"{root.rstrip('/')}/loads")


def current_load(spark: SparkSession, root: str) -> Row:
    """The newest committed load."""
    return loads(spark, root).orderBy(F.desc("number")).first()


def commit_load(spark: SparkSession, root: str, number: int, load_id: str, folder: str) -> None:
    """Make the tables in ``folder`` the snapshot in use."""
    row = spark.createDataFrame([(number, load_id, folder)], "number long, load_id string, folder string")
    row.withColumn("committed_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/loads")


def start_snapshots(spark: SparkSession, root: str, base: str) -> None:
    """Begin a series of snapshots with the tables that lie in ``base``, which stay where they are."""
    commit_load(spark, root, 0, "start", base)
