"""Streaming provisioning of new accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegraph.operators.profiles import provision_users, provisioned_rows
from tastegraph.streaming.common import read_batches, stream_table, write_batch


def start_signups(spark: SparkSession, signups_path: str, users: DataFrame, out: str,
                  max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the earliest signup per id (a streaming aggregate) and provision from it.

    Each micro-batch writes the ids whose earliest signup changed, with their
    status against the users snapshot taken at start, and the created users
    rows; on read the latest batch per id wins.
    """
    s = stream_table(spark, signups_path, "signups", max_files_per_trigger)
    first = s.groupBy("id").agg(
        F.min_by(F.struct("email", "raw_user_meta_data", "created_at"), F.struct("created_at", "email")).alias("s"))
    known = users.select("id")

    def sink(df: DataFrame, batch_id: int) -> None:
        signups = df.select("id", "s.*")
        p = provision_users(signups, known).persist()
        write_batch(p, f"{out}/status", batch_id)
        write_batch(provisioned_rows(p), f"{out}/users", batch_id)
        p.unpersist()

    return (first.writeStream.queryName("stream_signups").outputMode("update").foreachBatch(sink)
            .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())


def signups_result(spark: SparkSession, out: str) -> DataFrame:
    """(id, email, gender, status) per signup id, from its latest written batch."""
    s = read_batches(spark, f"{out}/status")
    if s is None:
        return spark.createDataFrame([], "id string, email string, gender string, status string")
    last = s.groupBy("id").agg(F.max_by(F.struct("email", "gender", "status"), "batch").alias("r"))
    return last.select("id", "r.email", "r.gender", "r.status")


def created_users(spark: SparkSession, out: str) -> DataFrame:
    """The users rows to append: one per created id, from the latest batch that decided on the id.

    A late, earlier signup replaces the row written before, or takes it away if it is rejected.
    """
    latest = read_batches(spark, f"{out}/status").groupBy("id").agg(F.max("batch").alias("batch"))
    return read_batches(spark, f"{out}/users").join(latest, ["id", "batch"], "left_semi").drop("batch")
