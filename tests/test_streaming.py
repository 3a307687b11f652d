"""Streams equal their batch jobs across micro-batch splits and a stop and restart.

Input tables are split into several landed files; the first run sees half of
them one file per micro-batch, stops, and a second run of the same query
(restarted from its checkpoint) sees the rest.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tastegraph.plans import profiles
from tastegraph.plans.loader import Tables
from tastegraph.operators.swipes import swipe_status
from tastegraph.streaming import messages as SM
from tastegraph.streaming import profiles as SP
from tastegraph.streaming import swipes as SS
from tastegraph.streaming import typing as ST
from tastegraph.streaming.common import run_until_caught_up
from tastegraph.streaming.state import KeyedState
from tests.compare import assert_same, duck_rows
from tests.conftest import DATA_DIR

BASE = os.path.join(DATA_DIR, "odd")
PARTS = 4


def land(spark, scratch, name, order_col):
    """Split a table into PARTS files by ``order_col``; return (folder, file paths)."""
    df = Tables(spark, BASE)(name)
    w = F.ntile(PARTS).over(Window.orderBy(order_col))
    parts = df.withColumn("_part", w)
    paths = []
    for i in range(1, PARTS + 1):
        p = os.path.join(scratch, f"stage-{name}", f"part-{i}")
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(p)
        paths.append(p)
    landed = os.path.join(scratch, f"landed-{name}")
    os.makedirs(landed)
    return landed, paths


def move_in(landed, paths):
    for p in paths:
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landed, f"{os.path.basename(p)}-{f}"))


def run_twice(start, landed, paths):
    move_in(landed, paths[: PARTS // 2])
    run_until_caught_up(start(1))
    move_in(landed, paths[PARTS // 2:])
    run_until_caught_up(start(1))


def test_stream_moderation_joins_more_matches_than_can_be_broadcast(spark, scratch):
    # Made-up chat turns.
    at = dt.datetime(2026, 1, 1)
    rows = [("a", "m1", "u1", " hello ", at), ("b", "m2", "u1", "hi", at), ("c", "m1", "u2", "", at), ("c", "m1", "u2", "", at), ("d", None, "u1", "hi", at)]
    landed, out = os.path.join(scratch, "landed"), os.path.join(scratch, "out")
    spark.createDataFrame(rows, SM._MESSAGE).coalesce(1).write.parquet(landed)
    stored = os.path.join(scratch, "matches")
    spark.createDataFrame([("m1", "u1", "u2"), ("m2", "u2", "u3")], "id string, user1_id string, user2_id string").write.parquet(stored)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run_until_caught_up(SM.start_moderation(spark, landed, spark.read.parquet(stored), out))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    got = {(r.id, r.status, r.content) for r in SM.moderation_result(spark, out).collect()}
    assert got == {("a", "accepted", "hello"), ("b", "forbidden", None), ("c", "blocked", None), ("d", "missing_match", None)}


def test_stream_inbox_equals_batch(spark, scratch):
    landed, paths = land(spark, scratch, "message_attempts", "created_at")
    out = os.path.join(scratch, "out")
    t = Tables(spark, BASE)
    stored, matches = t.messages(), t.matches()
    run_twice(lambda m: SM.start_inbox(spark, landed, matches, stored, out, m), landed, paths)
    from tastegraph.operators.messaging import accepted_messages, last_messages, record_messages
    acc = accepted_messages(record_messages(t("message_attempts"), matches)).join(stored.select("id"), "id", "left_anti")
    want = last_messages(stored.unionByName(acc)).collect()
    assert_same(SM.inbox_result(spark, out, stored), [tuple(r) for r in want])


def test_stream_threads_equals_batch(spark, scratch):
    landed, paths = land(spark, scratch, "message_attempts", "created_at")
    out = os.path.join(scratch, "out")
    t = Tables(spark, BASE)
    stored, matches = t.messages(), t.matches()
    run_twice(lambda m: SM.start_inserts(spark, landed, matches, stored, out, m), landed, paths)
    from tastegraph.operators.messaging import accepted_messages, record_messages, threads
    acc = accepted_messages(record_messages(t("message_attempts"), matches)).join(stored.select("id"), "id", "left_anti")
    want = threads(stored.unionByName(acc), matches).collect()
    assert_same(SM.threads_result(spark, out, stored, matches), [tuple(r) for r in want])


def test_open_chats_follow_chosen_matches_only(spark, scratch):
    from tastegraph.operators.messaging import open_chats
    from tastegraph.plans.streams import STREAM_OPEN_CHATS_SQL
    landed, paths = land(spark, scratch, "message_attempts", "id")
    out = os.path.join(scratch, "out")
    t = Tables(spark, BASE)
    stored, matches, chats = t.messages(), t.matches(), open_chats(t("typing_events"), t.matches())
    run_twice(lambda m: SM.start_open_chats(spark, landed, chats, matches, stored, out, m), landed, paths)
    assert_same(SM.open_chats_result(spark, out, chats, stored, matches), duck_rows(BASE, STREAM_OPEN_CHATS_SQL))
    followed = {r.match_id for r in chats.collect()}
    assert {r.match_id for r in spark.read.parquet(f"{out}/inserts").collect()} <= followed


def test_late_typing_signals_join_stored_sessions(spark, scratch):
    t0 = dt.datetime(2026, 1, 1)
    landed, out = os.path.join(scratch, "landed"), os.path.join(scratch, "out")
    # Made-up signals, in seconds: the second file closes the gap of the first and repeats a signal.
    for seconds in ([("a", 0), ("a", 4), ("a", 20), ("b", 1)], [("a", 2), ("a", 4), ("a", 30)], [("a", 0), ("a", 21)]):
        spark.createDataFrame([("m", u, t0 + dt.timedelta(seconds=x)) for u, x in seconds], "match_id string, user_id string, ts timestamp"
                              ).coalesce(1).write.mode("append").parquet(landed)
        run_until_caught_up(ST.start_typing_sessions(spark, landed, out))
    got = sorted((r.user_id, (r.session_start - t0).seconds, (r.session_end - t0).seconds, r.signals) for r in ST.sessions_result(spark, out).collect())
    assert got == [("a", 0, 6, 3), ("a", 20, 23, 2), ("a", 30, 32, 1), ("b", 1, 3, 1)]
    assert spark.read.parquet(f"{out}/sessions/added/batch=2").select("user_id").distinct().count() == 1


def test_state_reads_only_the_parts_of_the_keys_it_is_asked_for(spark, scratch):
    rows = spark.range(4000).selectExpr("concat('u', id % 500) as user_id", "id as n")
    state = KeyedState(spark, scratch, "user_id string, n long", "user_id").begin(rows)
    state.begin(rows.limit(1))  # a later start leaves the state as it is
    state.add(spark.createDataFrame([("u7", -1)], state.schema), 0)
    state.add(spark.createDataFrame([("u7", -2)], state.schema), 1)
    parts = state.touched(spark.createDataFrame([("u7",)], "user_id string"))
    found = state.read(parts, before=1)
    assert len(parts) == 1 and {r.n for r in found.where("user_id = 'u7'").collect()} == {-1, *range(7, 4000, 500)}
    assert found.count() < 4000 / 10
    filters = [line for line in found._jdf.queryExecution().toString().split("\n") if "PartitionFilters: [" in line]
    assert len(filters) == 2 and all("(part#" in line.split("PartitionFilters: ")[1] for line in filters)  # other parts' files stay closed


def test_typing_sessions_equal_batch(spark, scratch):
    landed, paths = land(spark, scratch, "typing_events", "ts")
    out = os.path.join(scratch, "out")
    run_twice(lambda m: ST.start_typing_sessions(spark, landed, out, max_files_per_trigger=m), landed, paths)
    want = ST.session_rows(Tables(spark, BASE)("typing_events")).collect()
    assert_same(ST.sessions_result(spark, out), [tuple(r) for r in want])


def test_typing_session_gap_rule(spark):
    t0 = dt.datetime(2026, 1, 1, 0, 0, 0)
    rows = [("m", "u", t0), ("m", "u", t0 + dt.timedelta(seconds=1)), ("m", "u", t0 + dt.timedelta(seconds=6)),
            ("m", "u", t0 + dt.timedelta(seconds=8)), ("m", "u", t0 + dt.timedelta(seconds=8))]
    df = spark.createDataFrame(rows, "match_id string, user_id string, ts timestamp")
    got = sorted((r.session_start, r.session_end, r.signals) for r in ST.session_rows(df).collect())
    # Made-up signals: 0 s and 1 s form one session; 6 s and 8 s (exactly 2 s apart) another; the repeat counts once.
    assert got == [(t0, t0 + dt.timedelta(seconds=3), 2),
                   (t0 + dt.timedelta(seconds=6), t0 + dt.timedelta(seconds=10), 2)]


def test_stream_swipe_counts_equal_batch(spark, scratch):
    landed, paths = land(spark, scratch, "swipe_attempts", "created_at")
    out = os.path.join(scratch, "out")
    t = Tables(spark, BASE)
    run_twice(lambda m: SS.start_swipe_counts(spark, landed, t.swipes(), t.users("id"), t.memes("id"), out, m),
              landed, paths)
    st = swipe_status(t("swipe_attempts"), t.swipes(), t.users("id"), t.memes("id"))
    added = st.where(F.col("status") == "accepted").groupBy("user_id").agg(F.count(F.lit(1)).alias("a"))
    stored = t.swipes().groupBy("user_id").agg(F.count(F.lit(1)).alias("s"))
    n = F.coalesce("a", F.lit(0)) + F.coalesce("s", F.lit(0))
    want = (t.users("id").withColumnRenamed("id", "user_id").join(added, "user_id", "left").join(stored, "user_id", "left")
            .select("user_id", n.cast("long").alias("swipe_count"), F.floor(n / 20).cast("long").alias("milestone")))
    assert_same(SS.swipe_counts_result(spark, out, t.swipes(), t.users("id")), [tuple(r) for r in want.collect()])


def test_stream_swipe_ingest_keeps_pairs_unique(spark, scratch):
    landed, paths = land(spark, scratch, "swipe_attempts", "created_at")
    out = os.path.join(scratch, "out")
    t = Tables(spark, BASE)
    run_twice(lambda m: SS.start_swipe_ingest(spark, landed, t.swipes(), t.users("id"), t.memes("id"), out, m),
              landed, paths)
    res = SS.swipe_ingest_result(spark, out)
    assert res.count() == t("swipe_attempts").select("id").distinct().count()
    acc = res.where(F.col("status") == "accepted")
    assert acc.groupBy("user_id", "meme_id").count().where("count > 1").count() == 0
    assert acc.join(t.swipes(), ["user_id", "meme_id"], "left_semi").count() == 0
    # In-order landing accepts the same number of pairs as the batch job.
    batch = swipe_status(t("swipe_attempts"), t.swipes(), t.users("id"), t.memes("id"))
    assert acc.count() == batch.where(F.col("status") == "accepted").count()


def test_stream_signups_equal_batch(spark, scratch):
    landed, paths = land(spark, scratch, "signups", "id")
    out = os.path.join(scratch, "out")
    users = Tables(spark, BASE).users("id")
    run_twice(lambda m: SP.start_signups(spark, landed, users, out, m), landed, paths)
    want = profiles.provision_users(spark, BASE).collect()
    assert_same(SP.signups_result(spark, out), [tuple(r) for r in want])


def test_stream_profiles_single_batch_equals_batch_job(spark, scratch):
    from tastegraph.plans import swipes as batch_swipes
    out = os.path.join(scratch, "out")
    t = Tables(spark, BASE)
    q = SS.start_profiles(spark, os.path.join(BASE, "swipe_attempts.parquet"), t.swipes(), t.users(),
                          t.memes("id", "tags"), t.matches(), out)
    run_until_caught_up(q)
    want = [tuple(r) for r in batch_swipes.milestone_refresh(spark, BASE).collect()]
    assert_same(SS.profiles_result(spark, out), want)


def test_stream_profiles_restart_keeps_match_laws(spark, scratch):
    landed, paths = land(spark, scratch, "swipe_attempts", "created_at")
    out = os.path.join(scratch, "out")
    t = Tables(spark, BASE)
    run_twice(lambda m: SS.start_profiles(spark, landed, t.swipes(), t.users(), t.memes("id", "tags"), t.matches(),
                                          out, max_files_per_trigger=m), landed, paths)
    res = SS.profiles_result(spark, out)
    assert res.count() > 0
    assert res.groupBy("user_id", "milestone").count().where("count > 1").count() == 0
    assert res.groupBy("user_id", "peer_id").count().where("count > 1").count() == 0
    stored = t.matches()
    edges = stored.select(F.col("user1_id").alias("user_id"), F.col("user2_id").alias("peer_id")).unionByName(
        stored.select(F.col("user2_id").alias("user_id"), F.col("user1_id").alias("peer_id")))
    assert res.join(edges, ["user_id", "peer_id"], "left_semi").count() == 0
