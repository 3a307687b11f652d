"""The nightly load: same result as its steps run one by one, all or nothing, and applied once."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tastegraph.plans import catalog, nightly, profiles, swipes
from tastegraph.plans.loader import Tables
from tastegraph.sources.snapshots import current_load, start_snapshots
from tests.compare import assert_same
from tests.conftest import DATA_DIR


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    base, root = os.path.join(DATA_DIR, "odd"), str(tmp_path_factory.mktemp("nightly"))
    start_snapshots(spark, root, base)
    return base, root, nightly.run_nightly_load(spark, root, base, "monday")


def test_each_step_sees_the_tables_of_the_steps_before(spark, loaded, tmp_path):
    base, _, folder = loaded
    t, new = Tables(spark, folder), Tables(spark, base)
    step = str(tmp_path)
    # The same steps, each run as a job of its own on the tables that the one before wrote.
    profiles.run_provision_users(spark, base, f"{step}/1/users.parquet")
    new("pool_profiles").write.parquet(f"{step}/1/pool_profiles.parquet")
    profiles.run_upsert_pool(spark, f"{step}/1", f"{step}/2/users.parquet")
    new("profile_patches").write.parquet(f"{step}/2/profile_patches.parquet")
    profiles.run_patch_profiles(spark, f"{step}/2", f"{step}/3/users.parquet")
    for name in ("swipes", "matches"):
        new(name).write.parquet(f"{step}/3/{name}.parquet")
    new("memes").write.parquet(f"{step}/3/memes.parquet")
    catalog.run_ingest(spark, base, f"{step}/3/memes.parquet")
    swipes.run_milestone_refresh(spark, f"{step}/3", f"{base}/swipe_attempts.parquet", f"{step}/4")
    want = Tables(spark, f"{step}/4")
    for name in ("users", "swipes", "matches"):
        assert_same(t(name), rows(want(name)), tol=1e-12)
    assert t.memes().count() == spark.read.parquet(f"{step}/3/memes.parquet").count()


def test_no_stored_row_disappears_and_counts_add_up(spark, loaded):
    base, _, folder = loaded
    before, after = Tables(spark, base), Tables(spark, folder)
    for name in ("swipes", "matches", "messages"):
        assert before(name).join(after(name), "id", "left_anti").count() == 0
    report = {r.table_name: (r.rows_before, r.rows_after) for r in spark.read.parquet(f"{folder}/report").collect()}
    assert report == {name: (before(name).count(), after(name).count()) for name in nightly.STORED}
    activity = nightly.account_activity(spark, folder)
    assert activity.count() == after.users().where("not is_demo_profile").count()
    assert activity.agg(F.sum("swipes")).first()[0] == after.swipes().join(
        after.users().where("not is_demo_profile").select(F.col("id").alias("user_id")), "user_id", "left_semi").count()
    asked = spark.read.parquet(f"{folder}/requests/message_attempts")
    assert asked.where("status <> 'accepted'").count() > 0


def test_a_load_is_applied_once_and_a_stopped_one_changes_nothing(spark, loaded, monkeypatch):
    base, root, folder = loaded
    assert nightly.run_nightly_load(spark, root, base, "monday") == folder == current_load(spark, root).folder

    def stopped(*_):
        raise RuntimeError("stopped")

    monkeypatch.setattr(nightly, "commit_load", stopped)
    with pytest.raises(RuntimeError):
        nightly.run_nightly_load(spark, root, base, "tuesday")
    assert current_load(spark, root).folder == folder
