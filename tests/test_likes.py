"""Predicted likes: the learning part is exact, later outcomes change nothing, and predictions beat a constant."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import feed as FD
from tastegraph.operators import likes
from tastegraph.plans import feed
from tastegraph.plans.loader import Tables
from tests.conftest import DATA_DIR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_later_outcomes_change_no_prediction(spark, folder, scratch):
    base = os.path.join(DATA_DIR, folder)
    report = feed.run_predict_likes(spark, base, f"{scratch}/one").first()
    swipes = Tables(spark, base).swipes()
    order = [r.id for r in swipes.orderBy("created_at", "id").collect()]
    later = set(order[len(order) * 8 // 10:])
    got = {r.swipe_id: r.like_chance for r in spark.read.parquet(f"{scratch}/one/held_out").collect()}
    assert set(got) == later and report.held_out == len(later) and all(0 < x < 1 for x in got.values())
    if len(later) >= 2000:
        assert report.log_loss < 0.99 * report.constant_log_loss
    # The same tables, but for the outcomes of the later swipes.
    other = f"{scratch}/tables"
    marked = swipes.join(spark.createDataFrame([(i,) for i in later], "id string").withColumn("later", F.lit(True)), "id", "left")
    marked.withColumn("swipe_type", F.when(F.col("later"), "dislike").otherwise(F.col("swipe_type"))).drop("later").write.parquet(f"{other}/swipes.parquet")
    for name in ("users", "memes"):
        Tables(spark, base)(name).write.parquet(f"{other}/{name}.parquet")
    again = {r.swipe_id: r.like_chance for r in feed.predict_likes(spark, other).collect()}
    assert again == pytest.approx(got, abs=1e-9)


def test_feeds_hold_all_unseen_items_likeliest_first(spark, odd, scratch):
    feed.run_predict_likes(spark, odd, scratch)
    feeds = spark.read.parquet(f"{scratch}/feeds")
    want = feed.unseen_items(spark, odd)
    assert feeds.count() == want.count() and feeds.join(want, ["user_id", "meme_id"], "left_anti").count() == 0
    both = feeds.alias("a").join(feeds.alias("b"), F.expr("a.user_id = b.user_id and b.pos = a.pos + 1"))
    assert both.where("a.like_chance < b.like_chance").count() == 0


def test_without_swipes_every_pair_gets_one_half(spark, odd):
    t = Tables(spark, odd)
    model = likes.fit_likes(t.swipes().limit(0), t.memes())
    assert {r.like_chance for r in model.predict(spark.createDataFrame([("u", "m"), (None, None)], "user_id string, meme_id string")).collect()} == {0.5}
    assert likes.learning_swipes(t.swipes().limit(0)) is not None


def test_feeds_give_the_chances_of_single_pairs(spark, odd):
    t = Tables(spark, odd)
    model = likes.fit_likes(t.swipes(), t.memes())
    unseen = FD.unseen_lists(t.users(), t.memes(), t.swipes())
    got = {(r.user_id, r.meme_id): r.like_chance for r in model.feeds(unseen, FD.recent_items(t.memes())).collect()}
    pairs = FD.unseen_items(t.users(), t.memes(), t.swipes())
    assert got == pytest.approx({(r.user_id, r.meme_id): r.like_chance for r in model.predict(pairs).collect()}, abs=1e-15)
