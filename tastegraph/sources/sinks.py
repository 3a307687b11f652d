"""Writers for the snapshots and appends the mutating jobs produce.

Parquet has no row-level updates, so a job that changes a table returns the
next snapshot and writes it to a new folder; appends add files to a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tastegraph.session import work_dir


def write_snapshot(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as a complete new snapshot at ``path`` (fails if it exists)."""
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def append_rows(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Append ``df`` to the table at ``path``."""
    w = df.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def written(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder of the shared work area and read it back.

    Whatever uses the result several times shares one computation, which also survives lost executors.
    """
    path = work_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
