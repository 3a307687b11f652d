"""How matches and taste vectors hold up later. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import re

from tastegraph.operators import analytics
from tastegraph.plans import catalog
from tastegraph.plans.loader import Tables
from tests.conftest import DATA_DIR

T0 = dt.datetime(2026, 1, 1)


def day(n: float) -> dt.datetime:
    return T0 + dt.timedelta(days=n)


def test_match_conversion(spark):
    users = spark.createDataFrame([("u", False, None), ("v", False, None), ("p", True, {"wholesome": 1.0}), ("q", True, None)],
                                  "id string, is_demo_profile boolean, personality_vector map<string,double>")
    vectors = spark.createDataFrame([("u", 1, day(1), "soft_meme_lord"), ("u", 2, day(5), "chaos_goblin")],
                                    "user_id string, milestone long, fired_at timestamp, archetype string")
    matches = spark.createDataFrame([("early", "p", "u", 0.5, day(0)), ("first", "p", "u", 0.5, day(1)), ("second", "q", "u", 0.5, day(6)),
                                     ("none", "p", "v", 0.5, day(6))],
                                    "id string, user1_id string, user2_id string, compatibility_score double, created_at timestamp")
    messages = spark.createDataFrame([("first", "u", day(1)), ("first", "p", day(8)), ("second", "u", day(6)), ("second", "q", day(13.001))],
                                     "match_id string, sender_id string, created_at timestamp")
    result = analytics.match_conversion(users, vectors, matches, messages)
    got = {(r.user_archetype, r.matches, r.converted, r.share) for r in result.collect()}
    assert got == {("soft_meme_lord", 1, 1, 1.0), ("chaos_goblin", 1, 0, 0.0)}
    # No match is joined with all of its user's earlier milestones.
    assert not re.search("Join.*fired_at", result._jdf.queryExecution().optimizedPlan().toString())


def test_taste_backtest_judges_by_the_milestone_before(spark):
    swipes = spark.createDataFrame([("u", "a", "like", 20), ("u", "a", "like", 21), ("u", "b", "dislike", 40), ("u", "a", "like", 41),
                                    ("u", "untagged", "like", 42)], "user_id string, meme_id string, swipe_type string, n long")
    vectors = spark.createDataFrame([("u", 1, {"x": 0.3, "y": 1.0}), ("u", 2, {"x": 0.0})], "user_id string, milestone long, vector map<string,double>")
    memes = spark.createDataFrame([("a", '["x"]'), ("b", '["y", "y", "z"]'), ("untagged", "[]")], "id string, tags string")
    got = sorted(map(tuple, analytics.taste_backtest(swipes, vectors, memes).collect()))
    assert got == [(0, 1, 1, 1.0), (3, 1, 1, 1.0), (6, 1, 0, 0.0)]


def test_merged_items_have_one_copy_and_a_rerun_changes_nothing(spark, scratch):
    changes = catalog.run_merge_items(spark, os.path.join(DATA_DIR, "sf0.001"), scratch)
    after = Tables(spark, scratch)
    before = Tables(spark, os.path.join(DATA_DIR, "sf0.001")).swipes().count()
    assert changes.count() > 0
    assert after.memes().groupBy("image_url").count().where("count > 1").count() == 0
    assert after.swipes().count() == before - changes.where("action = 'removed'").count()
    assert catalog.merge_items(spark, scratch).count() == 0
