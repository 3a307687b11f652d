"""Request-handling jobs against the Python model, and their rerun laws."""

from __future__ import annotations

import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from tastegraph.operators import profiles as PR
from tastegraph.operators import swipes as SW
from tastegraph.plans import swipes
from tastegraph.plans.loader import Tables
from tastegraph.sources.tables import SWIPES
from tests import model
from tests.conftest import DATA_DIR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_record_swipes_equal_model(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    want = model.record_swipes(base)
    got = {r.id: r.status for r in swipes.record_swipes(spark, base).collect()}
    assert got == want


def test_status_of_requests_with_missing_or_repeated_values(spark):
    def at(minute):
        return datetime.datetime(2025, 1, 1, 0, minute)

    rows = [("1", "u", "m", "love", at(0), "invalid"), ("2", "u", "m", "like", at(2), "duplicate"), ("3", "u", "m", "like", at(1), "accepted"),
            ("4", None, "m", "like", at(0), "unknown"), ("5", "u", None, "like", at(0), "invalid"), ("6", "x", "m", "like", at(0), "unknown"),
            ("7", "u", "stored", "like", at(0), "duplicate"), ("8", "u", "x", "like", at(0), "unknown"), ("9", "v", "m", None, at(0), "invalid"),
            ("10", "v", "m", "dislike", None, "accepted"), ("11", "v", "m", "like", at(0), "duplicate"), (None, "v", "stored", "like", at(0), "duplicate")]
    asked = spark.createDataFrame([r[:5] for r in rows + rows[:4]], SWIPES)
    ids = "id string"
    stored = spark.createDataFrame([("u", "stored"), ("u", "stored"), (None, "m"), ("u", None)], "user_id string, meme_id string")
    got = SW.swipe_status(asked, stored, spark.createDataFrame([("u",), ("v",), (None,)], ids), spark.createDataFrame([("m",), ("stored",), (None,)], ids))
    assert {r.id: r.status for r in got.collect()} == {r[0]: r[5] for r in rows} and got.count() == len(rows)


def test_record_swipes_joins_the_requests_with_each_table_once(spark):
    plan = swipes.record_swipes(spark, os.path.join(DATA_DIR, "sf0.01"))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation ") == 5  # the requests also for their first ones


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_milestone_refresh_equal_model(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    want = model.milestone_refresh(base)
    got = {(r.user_id, r.milestone): (r.peer_id, r.score) for r in swipes.milestone_refresh(spark, base).collect()}
    assert set(got) == set(want)
    for k, (peer, score) in want.items():
        assert got[k][0] == peer and math.isclose(got[k][1], score, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_patch_profiles_equal_model(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    want_status, want_users = model.patch_profiles(base)
    t = Tables(spark, base)
    statuses, users = PR.patch_profiles(t("profile_patches"), t.users())
    got = {r.id: (r.status, r.can_complete) for r in statuses.collect()}
    assert got == want_status
    for r in users.collect():
        w = want_users[r.id]
        for c in ("gender", "age", "display_name", "avatar_url", "profile_completed"):
            assert getattr(r, c) == w[c], (r.id, c)


def test_record_swipes_rerun_accepts_nothing(spark, scratch):
    base = os.path.join(DATA_DIR, "odd")
    store = os.path.join(scratch, "swipes.parquet")
    spark.read.parquet(os.path.join(base, "swipes.parquet")).write.parquet(store)
    first = swipes.run_record_swipes(spark, base, store, os.path.join(scratch, "status1"))
    n_acc = first.where(F.col("status") == "accepted").count()
    assert n_acc > 0
    second = swipes.run_record_swipes(spark, base, store, os.path.join(scratch, "status2"))
    assert second.where(F.col("status") == "accepted").count() == 0
    stored = spark.read.parquet(store)
    assert stored.groupBy("user_id", "meme_id").count().where("count > 1").count() == 0


def test_cascade_delete_leaves_no_orphans(spark, scratch):
    from tastegraph.plans import governance
    base = os.path.join(DATA_DIR, "odd")
    out = os.path.join(scratch, "purged")
    counts = {r.table_name: (r.removed, r.kept) for r in governance.run_cascade_delete(spark, base, out).collect()}
    t = Tables(spark, out)
    users, swipes_, matches, messages = t.users(), t.swipes(), t.matches(), t.messages()
    for name, df in (("users", users), ("swipes", swipes_), ("matches", matches), ("messages", messages)):
        assert df.count() == counts[name][1]
    gone = Tables(spark, base).users().join(users.select("id"), "id", "left_anti").select("id")
    assert swipes_.join(gone.withColumnRenamed("id", "user_id"), "user_id", "left_semi").count() == 0
    assert matches.join(gone.withColumnRenamed("id", "user1_id"), "user1_id", "left_semi").count() == 0
    assert matches.join(gone.withColumnRenamed("id", "user2_id"), "user2_id", "left_semi").count() == 0
    assert messages.join(gone.withColumnRenamed("id", "sender_id"), "sender_id", "left_semi").count() == 0
    removed_m = Tables(spark, base).matches().join(matches.select("id"), "id", "left_anti").select(F.col("id").alias("match_id"))
    assert messages.join(removed_m, "match_id", "left_semi").count() == 0
