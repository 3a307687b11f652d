"""Streaming catalogue ingest of landed feed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegraph.operators.catalog import as_catalogue_rows, ingest_rows
from tastegraph.streaming.common import read_batches, stream_table, write_batch


def start_listing_ingest(spark: SparkSession, listings_path: str, out: str,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each micro-batch's image posts to the catalogue sink ``out/memes``.

    Ids hash the stream's output folder, the batch id and the post's place in
    its page, so a retried batch rewrites the same rows, while a new stream
    (a rerun) inserts fresh copies. ``out/report`` holds attempted and
    inserted counts per batch.
    """
    s = stream_table(spark, listings_path, "listings", max_files_per_trigger)

    def sink(df: DataFrame, batch_id: int) -> None:
        rows = ingest_rows(df, run_id=f"{out}#{batch_id}").persist()
        write_batch(as_catalogue_rows(rows), f"{out}/memes", batch_id)
        n = spark.read.parquet(f"{out}/memes/batch={batch_id}").count()
        attempted = rows.count()
        spark.createDataFrame([(batch_id, attempted, n)], "batch_id long, attempted long, inserted long") \
            .write.mode("overwrite").parquet(f"{out}/report/batch={batch_id}")
        rows.unpersist()

    return (s.writeStream.queryName("stream_listing_ingest").foreachBatch(sink)
            .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())


def listing_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    """Appended catalogue rows with their tags as arrays."""
    m = read_batches(spark, f"{out}/memes")
    if m is None:
        return spark.createDataFrame([], "id string, image_url string, tags array<string>, category string, "
                                         "created_at timestamp")
    return m.select("id", "image_url", F.from_json("tags", "array<string>").alias("tags"), "category", "created_at")
