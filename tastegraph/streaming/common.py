"""Stream sources, run helpers and idempotent micro-batch writers.

Streams read Parquet files as they land, with the table's declared schema.
Every sink writes a micro-batch under its batch id with overwrite, so a batch
retried after a failure replaces its own output instead of adding to it, and
the checkpoint records which files each batch consumed, so a restart neither
loses nor repeats input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tastegraph.sources.tables import SCHEMAS


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def stream_table(spark: SparkSession, path: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` at ``path``.

    ``path`` is a folder of landed files, or a single file, which is then
    read from its folder with a name filter.
    """
    r = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if _is_dir(spark, path):
        return r.parquet(path)
    folder, _, leaf = path.rstrip("/").rpartition("/")
    return r.option("pathGlobFilter", leaf).parquet(folder)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name} failed: {query.exception()}")


def batch_path(folder: str, batch_id: int) -> str:
    """Folder of one micro-batch's output under ``folder``."""
    return f"{folder.rstrip('/')}/batch={batch_id}"


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one micro-batch under its id, replacing a partial earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(batch_path(folder, batch_id))


def read_batches(spark: SparkSession, folder: str, schema=None) -> DataFrame | None:
    """All micro-batches written under ``folder`` (with a ``batch`` column), or None."""
    if not _is_dir(spark, folder):
        return None
    r = spark.read
    if schema is not None:
        r = r.schema(schema)
    return r.parquet(folder)
