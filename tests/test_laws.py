"""Laws that hold for any input: feeds, repartitioning, symmetry."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import feed as FD
from tastegraph.operators import matching as M
from tastegraph.operators import taste
from tastegraph.plans.loader import Tables
from tests.compare import assert_same
from tests.conftest import DATA_DIR


@pytest.mark.parametrize("limit", [0, 1, 10, 25])
def test_feed_laws(spark, limit):
    t = Tables(spark, os.path.join(DATA_DIR, "odd"))
    users, memes, swipes = t.users("id"), t.memes("id", "created_at"), t.swipes("user_id", "meme_id")
    f = FD.sample_feed(users, memes, swipes, seed="s", limit=limit)
    assert f.join(swipes, ["user_id", "meme_id"], "left_semi").count() == 0
    k = FD.clamp_limit(limit)
    unseen = FD.unseen_items(users, memes, swipes).groupBy("user_id").agg(F.count(F.lit(1)).alias("u"))
    sizes = f.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"), F.max("pos").alias("m"))
    bad = unseen.join(sizes, "user_id", "left").where(
        F.coalesce("n", F.lit(0)) != F.least(F.col("u"), F.lit(k)))
    assert bad.count() == 0
    assert sizes.where(F.col("n") != F.col("m")).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    t = Tables(spark, os.path.join(DATA_DIR, "odd"))
    sw, memes = t.swipes("user_id", "meme_id", "swipe_type"), t.memes("id", "tags")
    want = [tuple(r) for r in taste.user_vectors(sw, memes).collect()]
    shuffled = sw.repartition(7, "meme_id").sortWithinPartitions(F.rand(3))
    assert_same(taste.user_vectors(shuffled, memes.repartition(3)), want, tol=0.0)


def test_cosine_is_symmetric_and_bounded(spark):
    # Made-up vectors, including empty, all-zero and disjoint ones.
    rows = [({"a": 1.0, "b": 0.5}, {"b": 0.2, "c": 0.9}), ({}, {"a": 1.0}), ({"a": 0.0}, {"a": 0.0}),
            ({"x": 0.3}, {"y": 0.7}), ({"a": 0.25, "b": 1.0, "c": 0.0}, {"a": 0.8, "b": 0.4, "d": 0.3})]
    df = spark.createDataFrame(rows, "p map<string,double>, q map<string,double>").select(
        "p", "q", M.vector_norm("p").alias("np"), M.vector_norm("q").alias("nq"))
    r = df.select(M.cosine("p", "q", "np", "nq").alias("pq"), M.cosine("q", "p", "nq", "np").alias("qp")).collect()
    for x in r:
        assert abs(x.pq - x.qp) < 1e-15 and -1e-15 <= x.pq <= 1 + 1e-15
    assert r[1].pq == 0.0 and r[2].pq == 0.0 and r[3].pq == 0.0
