"""Typing sessions from streamed typing signals.

A user counts as typing until 2 seconds after their last signal, so signals
at most 2 seconds apart belong to one session (session windows merge windows
that touch). Every signal counts once, late ones included, so streaming
deduplication without a watermark passes on each new signal. A micro-batch
merges its signals into the stored sessions of the keys it touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from tastegraph.streaming.common import read_batches, stream_table
from tastegraph.streaming.state import KeyedState


def session_rows(events: DataFrame, gap: str = "2 seconds") -> DataFrame:
    """(match_id, user_id, session_start, session_end, signals) for a stream or a table of signals."""
    g = events.groupBy("match_id", "user_id", F.session_window("ts", gap).alias("w")).agg(
        F.size(F.collect_set("ts")).cast("long").alias("signals"))
    return g.select("match_id", "user_id", F.col("w.start").alias("session_start"),
                    F.col("w.end").alias("session_end"), "signals")


_SESSION = "match_id string, user_id string, session_start timestamp, session_end timestamp, signals long"
_KEY = ["match_id", "user_id"]


def merged_sessions(sessions: DataFrame) -> DataFrame:
    """Join sessions of a key that touch or overlap, adding up their signals."""
    order = Window.partitionBy(*_KEY).orderBy("session_start", "session_end")
    ended = F.max("session_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (ended.isNull() | (F.col("session_start") > ended)).cast("int")
    return (sessions.withColumn("_opens", opens).withColumn("_nr", F.sum("_opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*_KEY, "_nr").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                       F.sum("signals").alias("signals")).drop("_nr"))


def start_typing_sessions(spark: SparkSession, events_path: str, out: str, gap: str = "2 seconds",
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep all sessions current under ``out/sessions``, each micro-batch writing the keys it touched.

    Every signal counts, however late; of a key's sessions those of its latest batch hold.
    """
    ev = stream_table(spark, events_path, "typing_events", max_files_per_trigger).dropDuplicates([*_KEY, "ts"])
    state = KeyedState(spark, f"{out}/sessions", f"{_SESSION}, version int", "match_id")

    def sink(df: DataFrame, batch_id: int) -> None:
        new = session_rows(df, gap).persist()
        stored = state.read(state.touched(new), batch_id).join(new.select(*_KEY).distinct(), _KEY, "left_semi")
        state.add(merged_sessions(new.unionByName(_latest(stored))).withColumn("version", F.lit(batch_id)), batch_id)
        new.unpersist()

    return (ev.writeStream.queryName("typing_sessions").foreachBatch(sink).option("checkpointLocation", f"{out}/_checkpoint")
            .trigger(availableNow=True).start())


def _latest(sessions: DataFrame) -> DataFrame:
    """The sessions that each key's latest version holds."""
    last = sessions.groupBy(*_KEY).agg(F.max("version").alias("version"))
    return sessions.join(last, [*_KEY, "version"], "left_semi").drop("version")


def sessions_result(spark: SparkSession, out: str) -> DataFrame:
    """All current sessions."""
    s = read_batches(spark, f"{out}/sessions/added")
    return spark.createDataFrame([], _SESSION) if s is None else _latest(s.drop("batch", "part"))
