"""Streaming message jobs: moderation routing, live threads and live inbox.

Message requests arrive as landed Parquet files. Each request id is handled
once: a repeated id in a later micro-batch is dropped by streaming
deduplication, and late rows are never dropped (no watermark), so the
deduplication state holds every id seen; on a cluster use the RocksDB state
store provider to keep that state off the JVM heap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegraph.operators.messaging import accepted_messages, last_messages, message_status, threads
from tastegraph.streaming.common import read_batches, stream_table, write_batch


_MESSAGE = "id string, match_id string, sender_id string, content string, created_at timestamp"


def _start(df: DataFrame, sink, out: str, name: str, mode: str = "append") -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())


def start_moderation(spark: SparkSession, attempts_path: str, matches: DataFrame, out: str,
                     max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route arriving requests: accepted rows to ``out/messages``, the rest to ``out/quarantine``.

    The quarantine is partitioned by status. Statuses, reasons and trimmed
    content are those of the batch job.

    A micro-batch meets the matches in the sink: the stream's own frame can't be
    cached once it is sorted for a join, as it is with too many matches to broadcast.
    """
    s = stream_table(spark, attempts_path, "message_attempts", max_files_per_trigger).dropDuplicates(["id"])

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        st = message_status(df, matches.select("id", "user1_id", "user2_id")).persist()
        write_batch(accepted_messages(st), f"{out}/messages", batch_id)
        write_batch(st.where(F.col("status") != "accepted"), f"{out}/quarantine", batch_id, ["status"])
        st.unpersist()
        df.unpersist()

    return _start(s, sink, out, "stream_moderation")


def moderation_result(spark: SparkSession, out: str) -> DataFrame:
    """All routed requests: (id, match_id, sender_id, status, reason, content, created_at)."""
    cols = ["id", "match_id", "sender_id", "status", "reason", "content", "created_at"]
    parts = []
    acc = read_batches(spark, f"{out}/messages", f"{_MESSAGE}, batch int")
    if acc is not None:
        parts.append(acc.select("id", "match_id", "sender_id", F.lit("accepted").alias("status"),
                                F.lit(None).cast("string").alias("reason"), "content", "created_at"))
    rej = read_batches(spark, f"{out}/quarantine", f"{_MESSAGE}, reason string, batch int, status string")
    if rej is not None:
        parts.append(rej.select(*cols))
    if not parts:
        return spark.createDataFrame([], "id string, match_id string, sender_id string, status string, "
                                         "reason string, content string, created_at timestamp")
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


def accepted_inserts(spark: SparkSession, attempts_path: str, matches: DataFrame, stored: DataFrame,
                     max_files_per_trigger: int | None = None, only_matches: DataFrame | None = None) -> DataFrame:
    """Streaming accepted message inserts: each id once, stored ids excluded, content trimmed.

    ``only_matches``, if given, limits the stream to requests of these matches.
    """
    s = stream_table(spark, attempts_path, "message_attempts", max_files_per_trigger)
    if only_matches is not None:
        s = s.join(only_matches.select(F.col("id").alias("match_id")), "match_id", "left_semi")
    st = message_status(s.dropDuplicates(["id"]), matches.select("id", "user1_id", "user2_id"))
    acc = accepted_messages(st)
    return acc.join(stored.select("id"), "id", "left_anti")


def start_open_chats(spark: SparkSession, attempts_path: str, chats: DataFrame, matches: DataFrame, stored: DataFrame,
                     out: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Follow new messages of chosen matches only: those in ``chats`` (viewer_id, match_id).

    Requests of other matches are dropped first, so neither state nor output holds them.
    """
    followed = matches.join(chats.select(F.col("match_id").alias("id")), "id", "left_semi")
    return start_inserts(spark, attempts_path, followed, stored, out, max_files_per_trigger, only_matches=followed)


def open_chats_result(spark: SparkSession, out: str, chats: DataFrame, stored: DataFrame, matches: DataFrame) -> DataFrame:
    """The followed chats' threads, stored messages included, for those who have them open."""
    followed = chats.select("match_id").distinct()
    found = threads_result(spark, out, stored.join(followed, "match_id", "left_semi"), matches.join(
        followed.withColumnRenamed("match_id", "id"), "id", "left_semi"))
    return found.join(chats, ["viewer_id", "match_id"], "left_semi")


def start_inserts(spark: SparkSession, attempts_path: str, matches: DataFrame, stored: DataFrame, out: str,
                  max_files_per_trigger: int | None = None, only_matches: DataFrame | None = None) -> StreamingQuery:
    """Append accepted inserts to ``out/inserts`` (threads are ordered on read)."""
    ins = accepted_inserts(spark, attempts_path, matches, stored, max_files_per_trigger, only_matches)

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out}/inserts", batch_id)

    return _start(ins, sink, out, "stream_threads")


def threads_result(spark: SparkSession, out: str, stored: DataFrame, matches: DataFrame) -> DataFrame:
    """Threads over the stored messages plus the streamed inserts; late rows take their place by time."""
    ins = read_batches(spark, f"{out}/inserts")
    msgs = stored.select("id", "match_id", "sender_id", "content", "created_at")
    if ins is not None:
        msgs = msgs.unionByName(ins.select(*msgs.columns).join(msgs.select("id"), "id", "left_anti"))
    return threads(msgs, matches)


def start_inbox(spark: SparkSession, attempts_path: str, matches: DataFrame, stored: DataFrame, out: str,
                max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the latest inserted message per match; each micro-batch writes the matches it changed."""
    ins = accepted_inserts(spark, attempts_path, matches, stored, max_files_per_trigger)
    latest = ins.groupBy("match_id").agg(
        F.max_by(F.struct(F.col("id").alias("message_id"), "sender_id", "content", "created_at"),
                 F.struct("created_at", "id")).alias("m")).select("match_id", "m.*")

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out}/latest", batch_id)

    return _start(latest, sink, out, "stream_inbox", mode="update")


def inbox_result(spark: SparkSession, out: str, stored: DataFrame) -> DataFrame:
    """Last message per match over the stored messages and the streamed inserts."""
    base = last_messages(stored)
    upd = read_batches(spark, f"{out}/latest")
    if upd is None:
        return base
    both = base.unionByName(upd.select(*base.columns))
    pick = F.max_by(F.struct("message_id", "sender_id", "content", "created_at"),
                    F.struct("created_at", "message_id"))
    return both.groupBy("match_id").agg(pick.alias("m")).select("match_id", "m.*")
