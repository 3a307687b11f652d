"""Feeds and queues over rows made up here, and the work they take."""

from __future__ import annotations

import datetime as dt
import hashlib

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import feed as FD


@pytest.fixture(scope="module")
def tables(spark):
    at = dt.datetime(2026, 1, 1)
    users = spark.createDataFrame([(f"u{i}",) for i in range(5)], "id string")
    memes = spark.createDataFrame([(f"m{i:03d}", at + dt.timedelta(hours=i)) for i in range(230)], "id string, created_at timestamp")
    swipes = spark.createDataFrame([(f"u{i}", f"m{j:03d}") for i in range(1, 5) for j in range(230) if i == 4 or j % (i + 1) == 0], "user_id string, meme_id string")
    return users, memes, swipes


def test_feed_is_put_in_order_within_a_users_row(tables):
    got = FD.sample_feed(*tables, seed="x", limit=7)
    want = set()
    for i in range(4):
        left = [f"m{j:03d}" for j in range(30, 230) if i == 0 or j % (i + 1)]
        left.sort(key=lambda m: hashlib.md5(f"x:u{i}:{m}".encode()).hexdigest())
        want |= {(f"u{i}", pos, m) for pos, m in enumerate(left[:7], 1)}
    assert {tuple(r) for r in got.collect()} == want
    assert "row_number" not in got._jdf.queryExecution().optimizedPlan().toString()


def test_queues_are_computed_once(spark, tables):
    counted = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            counted.add(batch.num_rows)
            yield batch

    queue = FD.sample_feed(*tables, seed="queue", limit=3).where("user_id <> 'u1'")
    rows = queue.count()
    queue = queue.mapInArrow(count, queue.schema)
    got = FD.refill_queues(queue, FD.sample_feed(*tables)).groupBy("user_id").agg(F.count_if(F.col("origin") == "queue").alias("n")).collect()
    assert {r.user_id: r.n for r in got} == {"u0": 3, "u1": 0, "u2": 3, "u3": 3}
    assert counted.value == rows
