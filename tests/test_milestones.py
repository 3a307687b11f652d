"""Milestone jobs against the row-by-row Python model."""

from __future__ import annotations

import dataclasses
import datetime
import math
import os

import pytest
from pyspark.sql import functions as F

from tastegraph.config import DEFAULT
from tastegraph.operators import milestones as MS
from tastegraph.operators import swipes as SW
from tastegraph.plans import milestones
from tastegraph.plans.loader import Tables
from tastegraph.sources.tables import MATCHES, SWIPES, empty_vector
from tests import model
from tests.conftest import DATA_DIR


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_milestone_vectors_equal_model(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    want = model.milestone_vectors(base)
    got = {(r.user_id, r.milestone): r for r in milestones.milestone_vectors(spark, base).collect()}
    assert set(got) == set(want)
    for key, (fired, vec, arch) in want.items():
        r = got[key]
        assert r.fired_at.replace(tzinfo=None) == fired.replace(tzinfo=None)
        assert set(r.vector) == set(vec), key
        assert all(math.isclose(r.vector[k], vec[k], abs_tol=1e-12) for k in vec)
        assert r.archetype == arch, key


def test_long_histories_in_slices_give_the_same_vectors(spark):
    base = os.path.join(DATA_DIR, "sf0.01")
    want = model.milestone_vectors(base)
    got = milestones.milestone_vectors(spark, base, dataclasses.replace(DEFAULT, history_slice=50)).collect()
    assert len(got) == len(want)
    for r in got:
        fired, vec, arch = want[r.user_id, r.milestone]
        assert (r.fired_at.replace(tzinfo=None), r.archetype) == (fired.replace(tzinfo=None), arch)
        assert r.vector == pytest.approx(vec, abs=1e-12)


def test_vectors_above_a_milestone(spark):
    t = Tables(spark, os.path.join(DATA_DIR, "sf0.01"))
    every = {(r.user_id, r.milestone): r for r in MS.milestone_vectors(t.swipes(), t.memes()).collect()}
    after = spark.createDataFrame([(u, 2) for u in sorted({u for u, _ in every})[::2]], "id string, after long")
    asked = {r.id for r in after.collect()}
    for cfg in (DEFAULT, dataclasses.replace(DEFAULT, history_slice=50)):
        got = {(r.user_id, r.milestone): r for r in MS.milestone_vectors(t.swipes(), t.memes(), cfg, users=after).collect()}
        assert got and got == {k: r for k, r in every.items() if k[0] in asked and k[1] > 2}


def test_milestone_vectors_bring_a_users_swipes_together_once(spark):
    t = Tables(spark, os.path.join(DATA_DIR, "sf0.01"))
    plan = MS.milestone_vectors(t.swipes(), t.memes())._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_swipes_are_numbered_where_a_users_swipes_are(spark):
    def at(hour):
        return None if hour is None else datetime.datetime(2025, 1, 1, hour)

    rows = [("b", "u", 3), ("a", "u", 3), ("c", "u", 1), ("c", "u", 1), ("d", "u", 9), ("e", "u", None), ("f", None, 1), ("g", "v", 2)]
    s = spark.createDataFrame([(i, u, "m", "like", at(h)) for i, u, h in rows], SWIPES)
    for cfg in (DEFAULT, dataclasses.replace(DEFAULT, history_slice=2)):  # whole and cut; without a user or time there is no number
        numbered = MS.swipe_ordinals(s, cfg)
        assert sorted((r.user_id, r.n, r.id) for r in numbered.collect()) == [
            ("u", 1, "c"), ("u", 2, "c"), ("u", 3, "a"), ("u", 4, "b"), ("u", 5, "d"), ("v", 1, "g")]
    plan = MS.swipe_ordinals(s)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(user_id") == 1


def test_long_histories_are_looked_for_once(spark):
    t = Tables(spark, os.path.join(DATA_DIR, "sf0.01"))
    slices = MS._history_slices(t.swipes(), dataclasses.replace(DEFAULT, history_slice=50))
    assert slices.count() and not [f for f in slices.inputFiles() if "swipes.parquet" in f]
    assert MS._history_slices(t.swipes(), DEFAULT) is None


def test_a_batch_refreshes_from_the_histories_of_users_who_reach_a_milestone(spark, monkeypatch):
    def swipes(user, first, last):
        return [(f"{user}{i:02d}", user, "m", "like", datetime.datetime(2025, 1, 1, 0, i)) for i in range(first, last)]

    def table(rows):
        return spark.createDataFrame(rows, SWIPES)

    users = spark.createDataFrame([(u, "male", False) for u in ("a", "b", "c")], "id string, gender string, is_demo_profile boolean").withColumn("personality_vector", empty_vector())
    memes = spark.createDataFrame([("m", '["x"]')], "id string, tags string")
    matches = spark.createDataFrame([], MATCHES)
    given = []
    vectors = MS.milestone_vectors
    monkeypatch.setattr(MS, "milestone_vectors", lambda swipes, *rest, **more: given.append(swipes) or vectors(swipes, *rest, **more))
    # a reaches its first milestone, b stays below it, c has no new swipe, and null and unknown users reach none.
    new = table(swipes("a", 15, 22) + swipes("b", 3, 5) + [("n1", None, "m", "like", None)] + swipes("unknown", 0, 20)).withColumn("status", F.lit("accepted"))
    out = SW.refresh_after_batch(new, table(swipes("a", 0, 15) + swipes("b", 0, 3) + swipes("c", 0, 25) + [("n0", None, "m", "like", None)]), users, memes, matches)
    assert [(r.user_id, r.milestone, r.vector) for r in out["latest"].collect()] == [("a", 1, {"x": 0.0})]
    assert out["swipes"].count() == 74
    assert {(r.user_id, r["count"]) for r in given[0].groupBy("user_id").count().collect()} == {("a", 22)}
    assert given[0].inputFiles()  # written once, not joined again for each use


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_milestone_matches_equal_model(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    want = model.milestone_matches(base)
    got = {(r.user_id, r.milestone): (r.peer_id, r.score) for r in milestones.milestone_matches(spark, base).collect()}
    assert set(got) == set(want)
    for key, (peer, score) in want.items():
        assert got[key][0] == peer, key
        assert math.isclose(got[key][1], score, abs_tol=1e-9)


def test_milestone_match_laws(spark):
    base = os.path.join(DATA_DIR, "sf0.01")
    rows = milestones.milestone_matches(spark, base).collect()
    by_user = {}
    for r in rows:
        by_user.setdefault(r.user_id, []).append(r)
    for user, rs in by_user.items():
        peers = [r.peer_id for r in rs]
        assert len(peers) == len(set(peers)), user


TITLES = {"chaos_goblin": "Chaos Goblin", "soft_meme_lord": "Soft Meme Lord",
          "dark_humor_wizard": "Dark Humor Wizard", "wholesome_bean": "Wholesome Bean"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_store_and_stale_profiles_equal_model(spark, folder):
    base = os.path.join(DATA_DIR, folder)
    mv = model.milestone_vectors(base)
    latest = {}
    for (user, k), (_, vec, arch) in mv.items():
        if k > latest.get(user, (0,))[0]:
            latest[user] = (k, vec, arch)
    stored = {u["id"]: u for u in model.load(base, "users")}
    for r in milestones.store_profiles(spark, base).collect():
        if r.id in latest:
            _, vec, arch = latest[r.id]
            assert set(r.personality_vector) == set(vec)
            assert all(math.isclose(r.personality_vector[k], vec[k], abs_tol=1e-12) for k in vec)
            assert r.archetype == TITLES[arch]
        else:
            assert r.archetype == stored[r.id]["archetype"]
    got = {r.user_id: r for r in milestones.stale_profiles(spark, base).collect()}
    assert set(got) == {u for u in latest if u in stored}
    for u, r in got.items():
        _, vec, arch = latest[u]
        assert r.current_title == TITLES[arch]
        assert r.title_stale == (stored[u]["archetype"] != TITLES[arch])
        sv = stored[u]["personality_vector"]
        sv = dict(sv) if sv is not None else None
        want_stale = sv is None or set(sv) != set(vec) or any(abs(sv[k] - vec[k]) > 1e-9 for k in vec)
        assert r.vector_stale == want_stale, u


def test_one_user_walks_more_milestones_than_the_pool_has_members(spark):
    from tastegraph.operators import matching as M
    users = [("s", "male", False, None)] + [(f"p{i:03d}", "female", True, {"a": 0.1 + i % 7 / 10, "b": 0.1 + i % 11 / 10}) for i in range(90)]
    users = spark.createDataFrame(users, "id string, gender string, is_demo_profile boolean, personality_vector map<string,double>")
    steps = {k: {"a": 1.0, "b": k / 120} for k in range(1, 121)}
    vecs = spark.createDataFrame([("s", k, v) for k, v in steps.items()], "user_id string, milestone long, vector map<string,double>")
    matches = spark.createDataFrame([("m", "p004", "s", 0.5, None)], "id string, user1_id string, user2_id string, compatibility_score double, created_at timestamp")
    got = {r.milestone: r.peer_id for r in MS.milestone_matches(users, vecs, matches).collect()}
    rest = {r.peer_id: r.peer_vector for r in M.pool_members(users).collect() if r.peer_id != "p004"}
    for k in range(2, 121):
        near = min(rest, key=lambda p: (-round(sum(steps[k][t] * w for t, w in rest[p].items()) / math.hypot(*steps[k].values()) / math.hypot(*rest[p].values()), 9), p), default=None)
        assert got.get(k) == near
        rest.pop(near, None)
    plan = MS.milestone_matches(users, vecs, matches)._jdf.queryExecution().toString()
    assert "collect_list" not in plan  # no row holds the candidates of all of a user's milestones
