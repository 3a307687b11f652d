"""The large-scale code paths give the same answers as the default ones.

Small tables never exceed the broadcast or dense-vocabulary caps, so these
tests lower the caps to force the blocked pool join and sparse scoring.
"""

from __future__ import annotations

import dataclasses
import os
import random

import pytest
from pyspark.sql import functions as F

from tastegraph.config import DEFAULT
from tastegraph.plans import milestones
from tastegraph.plans.loader import Tables
from tastegraph.operators import matching as M
from tastegraph.operators import milestones as MS
from tests.compare import assert_same
from tests.conftest import DATA_DIR

BLOCKED = dataclasses.replace(DEFAULT, broadcast_pool_bytes=1000, pool_block_rows=7)
SPARSE = dataclasses.replace(DEFAULT, dense_vocab_max=0)
BOTH = dataclasses.replace(DEFAULT, broadcast_pool_bytes=1000, pool_block_rows=7, dense_vocab_max=0)


@pytest.mark.parametrize("cfg", [BLOCKED, SPARSE], ids=["blocked", "sparse"])
def test_milestone_matches_paths_agree(spark, cfg):
    base = os.path.join(DATA_DIR, "odd")
    want = [tuple(r) for r in milestones.milestone_matches(spark, base).collect()]
    assert_same(milestones.milestone_matches(spark, base, cfg), want, tol=1e-12)


@pytest.mark.parametrize("bucket", ["minute", "day", "month"])
def test_running_ordinal_does_not_depend_on_bucket(spark, bucket):
    base = os.path.join(DATA_DIR, "odd")
    cfg = dataclasses.replace(DEFAULT, ordinal_bucket=bucket)
    sw = Tables(spark, base).swipes("id", "user_id", "created_at")
    want = [tuple(r) for r in MS.swipe_milestones(sw).collect()]
    assert_same(MS.swipe_milestones(sw, cfg), want)


@pytest.mark.parametrize("span", [1, 2, 3, 1000])
def test_running_totals_do_not_depend_on_span(spark, span):
    from tastegraph.operators.ordering import running_totals
    rows = [("a", "t", b, b % 3, 1) for b in (1, 2, 3, 5, 8, 9, 10, 40)] + [("b", "t", 7, 2, 0), ("a", "u", 2, 1, 1)]
    df = spark.createDataFrame(rows, "user_id string, tag string, block long, likes long, dislikes long")
    got = sorted(tuple(r) for r in running_totals(df, ["user_id", "tag"], "block", ["likes", "dislikes"], span=span,
                                                  next_name="nxt").select("user_id", "tag", "block", "likes",
                                                                          "dislikes", "nxt").collect())
    want = []
    for key in sorted({(u, t) for u, t, *_ in rows}):
        seq = sorted(r for r in rows if (r[0], r[1]) == key)
        cl = cd = 0
        for i, (u, t, b, l_, d) in enumerate(seq):
            cl, cd = cl + l_, cd + d
            want.append((u, t, b, cl, cd, seq[i + 1][2] if i + 1 < len(seq) else None))
    assert got == sorted(want)


@pytest.mark.parametrize("bucket", ["second", "hour", "year"])
def test_running_last_does_not_depend_on_bucket(spark, bucket):
    import datetime as dt
    from tastegraph.operators.ordering import running_last
    t0 = dt.datetime(2026, 1, 1)
    vals = [("a", 0, "x"), ("a", 1, None), ("a", 3600, None), ("a", 3601, "y"), ("a", 7300, None),
            ("a", 90000, None), ("b", 5, None), ("b", 6, "z"), ("a", 90000, "w")]
    rows = [(u, t0 + dt.timedelta(seconds=s), f"{i:02d}", v) for i, (u, s, v) in enumerate(vals)]
    df = spark.createDataFrame(rows, "user_id string, ts timestamp, id string, v string")
    got = {r.id: r.v for r in running_last(df, ["user_id"], "ts", "id", ["v"], bucket=bucket).collect()}
    want, last = {}, {}
    for u, ts, i, v in sorted(rows, key=lambda r: (r[0], r[1], r[2])):
        if v is not None:
            last[u] = v
        want[i] = last.get(u)
    assert got == want


def test_long_walks_through_a_pool_in_blocks_equal_the_whole_pool(spark):
    rng = random.Random(3)
    tags = ["cats", "dogs", "news", "sport", "tech"]

    def vector(weights):
        return {t: w for t, w in zip(tags, weights) if w is not None}

    users = [(f"s{i}", g, None, False) for i, g in enumerate(["male", "female", "male", "male"])]
    users += [(f"p{i:03}", rng.choice(["male", "female"]), vector([rng.choice([None, 0.0, 0.25, rng.random(), 1.0]) for _ in tags]), True) for i in range(600)]
    users = spark.createDataFrame(users, "id string, gender string, personality_vector map<string,double>, is_demo_profile boolean")
    rows = []
    for u, steps in (("s0", 400), ("s1", 90), ("s2", 4), ("s3", 40)):
        likes = [rng.random() * 30 for _ in tags]
        for k in range(1, steps + 1):
            likes = [n + rng.random() for n in likes]
            flat = u == "s3" and k < 9  # no weights at all: every member scores 0
            rows.append((u, k, vector([0.0 if flat else (n - min(likes)) / (max(likes) - min(likes)) for n in likes])))
    vectors = spark.createDataFrame(rows, "user_id string, milestone long, vector map<string,double>")
    matches = spark.createDataFrame([(f"m{i}", f"p{i:03}", "s1", 0.5, None) for i in range(0, 60, 7)],
                                    "id string, user1_id string, user2_id string, compatibility_score double, created_at timestamp")
    want = [tuple(r) for r in MS.milestone_matches(users, vectors, matches).collect()]
    assert len(want) > 200
    cfg = dataclasses.replace(DEFAULT, broadcast_pool_bytes=0, pool_block_rows=300, listed_steps=20)
    assert_same(MS.milestone_matches(users, vectors, matches, cfg), want, tol=1e-12)


@pytest.mark.parametrize("cfg", [DEFAULT, dataclasses.replace(DEFAULT, broadcast_pool_bytes=0)], ids=["broadcast", "blocked"])
def test_pairs_with_a_large_pool_are_stored_in_few_bytes(spark, scratch, cfg):
    def named(column, prefix):
        return F.sha2(F.concat(F.lit(prefix), F.col("id").cast("string")), 256).substr(1, 36).alias(column)

    seekers = spark.range(60).select(named("user_id", "s"), F.lit("male").alias("gender"))
    pool = spark.range(30_000).select(named("peer_id", "p"), F.lit("female").alias("peer_gender"),
                                      F.create_map(F.lit("cats"), F.lit(1.0)).alias("peer_vector"), F.lit(1.0).alias("peer_norm"))
    out = os.path.join(scratch, "pairs")
    M.pool_pairs(seekers, pool, cfg).select("user_id", "peer_id").write.parquet(out)
    assert spark.read.parquet(out).distinct().count() == 60 * 30_000
    # Both ids in full take 80 bytes a pair, one of them 40.
    assert sum(os.path.getsize(os.path.join(out, f)) for f in os.listdir(out)) < 10 * 60 * 30_000
