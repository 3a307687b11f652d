"""Streaming swipe jobs: ingest with first-arrival wins, running counts, profile refresh.

Stateful work that needs joins against evolving tables (the stored swipes,
refreshed profiles, new matches) keeps its state in tables divided by user
(``streaming.state``): a micro-batch reads the parts of the users it touches, not
the whole history. It writes under its batch id and reads only earlier ids, so
a retried batch is harmless and a restart resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegraph.config import DEFAULT, Config
from tastegraph.operators.swipes import accepted_swipes, refresh_after_batch, swipe_status
from tastegraph.plans.milestones import store_latest
from tastegraph.streaming.common import read_batches, stream_table, write_batch
from tastegraph.streaming.state import KeyedState


_SWIPE = "id string, user_id string, meme_id string, swipe_type string, created_at timestamp"
_MATCH = "id string, user1_id string, user2_id string, compatibility_score double, created_at timestamp"


def _start(df: DataFrame, sink, out: str, name: str, mode: str = "append") -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(mode).foreachBatch(sink)
            .option("checkpointLocation", f"{out}/_checkpoint").trigger(availableNow=True).start())


def start_swipe_ingest(spark: SparkSession, attempts_path: str, swipes: DataFrame, users: DataFrame,
                       memes: DataFrame, out: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Accept streamed requests into ``out/accepted``; every request's status to ``out/status``.

    A pair accepted in an earlier micro-batch (or stored before the stream
    started) makes later requests on it duplicates; within a micro-batch the
    earliest request by created_at, then id, wins.
    """
    s = stream_table(spark, attempts_path, "swipe_attempts", max_files_per_trigger).dropDuplicates(["id"])
    pairs = KeyedState(spark, f"{out}/pairs", "user_id string, meme_id string", "user_id").begin(swipes.select("user_id", "meme_id"))

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        stored = pairs.read(pairs.touched(df), batch_id)
        st = swipe_status(df, stored, users.select("id"), memes.select("id")).persist()
        write_batch(st, f"{out}/status", batch_id)
        write_batch(accepted_swipes(st), f"{out}/accepted", batch_id)
        pairs.add(accepted_swipes(st).select("user_id", "meme_id"), batch_id)
        st.unpersist()
        df.unpersist()

    return _start(s, sink, out, "stream_swipe_ingest")


def swipe_ingest_result(spark: SparkSession, out: str) -> DataFrame:
    """Status of every streamed request."""
    return read_batches(spark, f"{out}/status").drop("batch")


def start_swipe_counts(spark: SparkSession, attempts_path: str, swipes: DataFrame, users: DataFrame,
                       memes: DataFrame, out: str, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Running count of newly accepted pairs per user.

    A request counts once per new (user, item) pair when it is valid, its user
    and item exist and the pair was not stored: stream-static joins filter,
    streaming deduplication keeps each pair once, and a streaming aggregate
    counts per user; each micro-batch writes the users whose count changed.
    """
    s = stream_table(spark, attempts_path, "swipe_attempts", max_files_per_trigger)
    ok = s.where(F.col("meme_id").isNotNull() & F.col("swipe_type").isin("like", "dislike"))
    ok = (ok.join(users.select(F.col("id").alias("user_id")), "user_id", "left_semi")
          .join(memes.select(F.col("id").alias("meme_id")), "meme_id", "left_semi")
          .join(swipes.select("user_id", "meme_id"), ["user_id", "meme_id"], "left_anti"))
    counts = ok.dropDuplicates(["user_id", "meme_id"]).groupBy("user_id").agg(F.count(F.lit(1)).alias("added"))

    def sink(df: DataFrame, batch_id: int) -> None:
        write_batch(df, f"{out}/added", batch_id)

    return _start(counts, sink, out, "stream_swipe_counts", mode="update")


def swipe_counts_result(spark: SparkSession, out: str, swipes: DataFrame, users: DataFrame,
                        every: int = 20) -> DataFrame:
    """(user_id, swipe_count, milestone): stored plus streamed accepted swipes per users row."""
    stored = swipes.groupBy("user_id").agg(F.count(F.lit(1)).alias("n0"))
    added = read_batches(spark, f"{out}/added")
    u = users.select(F.col("id").alias("user_id")).join(stored, "user_id", "left")
    if added is not None:
        latest = added.groupBy("user_id").agg(F.max_by("added", "batch").alias("added"))
        u = u.join(latest, "user_id", "left")
    else:
        u = u.withColumn("added", F.lit(0))
    n = (F.coalesce("n0", F.lit(0)) + F.coalesce("added", F.lit(0))).cast("long")
    return u.select("user_id", n.alias("swipe_count"), F.floor(n / every).cast("long").alias("milestone"))


def start_profiles(spark: SparkSession, attempts_path: str, swipes: DataFrame, users: DataFrame,
                   memes: DataFrame, matches: DataFrame, out: str, cfg: Config = DEFAULT,
                   max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Count-triggered profile refresh over streamed swipe requests.

    Each micro-batch accepts its requests against the swipes stored so far,
    and for users whose count crosses a multiple of 20 refreshes the vector
    and archetype and walks the crossed milestones for new pool matches.
    State under ``out``: swipes by user, matches by each of their two users, and
    refreshed vectors of pool members, who are candidates for everybody.
    Results: refreshed vectors and the new matches, one folder per batch id.
    """
    s = stream_table(spark, attempts_path, "swipe_attempts", max_files_per_trigger).dropDuplicates(["id"])

    def by_user(rows: DataFrame) -> DataFrame:
        return rows.select(*matches.columns, F.explode(F.array("user1_id", "user2_id")).alias("user_id"))

    history = KeyedState(spark, f"{out}/swipes", _SWIPE, "user_id").begin(swipes)
    known = KeyedState(spark, f"{out}/match_rows", f"{_MATCH}, user_id string", "user_id").begin(by_user(matches))
    pool = users.where("is_demo_profile").select(F.col("id").alias("user_id"))

    def sink(df: DataFrame, batch_id: int) -> None:
        df = df.persist()
        touched = history.touched(df)
        cur_sw = history.read(touched, batch_id)
        cur_m = known.read(touched, batch_id).drop("user_id").dropDuplicates(["id"])
        cur_u = users
        prior = read_batches(spark, f"{out}/pool_vectors")
        if prior is not None:
            lv = prior.where(F.col("batch") < batch_id).groupBy("user_id").agg(F.max_by(F.struct("milestone", "vector"), "milestone").alias("l"))
            cur_u = store_latest(users, lv.select("user_id", "l.milestone", "l.vector"))
        st = swipe_status(df, cur_sw.select("user_id", "meme_id"), cur_u.select("id"), memes.select("id")).persist()
        res = refresh_after_batch(st, cur_sw, cur_u, memes, cur_m, cfg)
        history.add(accepted_swipes(st), batch_id)
        known.add(by_user(res["match_rows"].select(*matches.columns)), batch_id)
        write_batch(res["new_matches"], f"{out}/new_matches", batch_id)
        write_batch(res["latest"], f"{out}/latest", batch_id)
        write_batch(res["latest"].join(pool, "user_id", "left_semi"), f"{out}/pool_vectors", batch_id)
        st.unpersist()
        df.unpersist()

    return _start(s, sink, out, "stream_profiles")


def profiles_result(spark: SparkSession, out: str) -> DataFrame:
    """(user_id, milestone, peer_id, score) of every match the stream added."""
    df = read_batches(spark, f"{out}/new_matches")
    if df is None:
        return spark.createDataFrame([], "user_id string, milestone bigint, peer_id string, score double")
    return df.select("user_id", "milestone", "peer_id", "score")
