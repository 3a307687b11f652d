"""Jobs that write the next table snapshots: round trips and idempotent reruns."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tastegraph.plans import catalog, milestones, profiles, swipes
from tastegraph.plans.loader import Tables
from tests.conftest import DATA_DIR

ODD = os.path.join(DATA_DIR, "odd")


def copy_tables(spark, names, dest):
    for n in names:
        spark.read.parquet(os.path.join(ODD, f"{n}.parquet")).write.parquet(os.path.join(dest, f"{n}.parquet"))


def test_store_profiles_snapshot(spark, scratch):
    out = os.path.join(scratch, "users.parquet")
    milestones.run_store_profiles(spark, ODD, out)
    snap = spark.read.parquet(out)
    assert snap.count() == Tables(spark, ODD).users().count()
    copy_tables(spark, ["swipes", "memes"], scratch)
    stale = milestones.stale_profiles(spark, scratch)
    assert stale.where("title_stale OR vector_stale").count() == 0


def test_provision_and_pool_upsert_reruns(spark, scratch):
    first = os.path.join(scratch, "a", "users.parquet")
    st = profiles.run_provision_users(spark, ODD, first)
    assert st.where(F.col("status") == "created").count() > 0
    b = os.path.join(scratch, "a")
    for n in ("signups", "pool_profiles"):
        spark.read.parquet(os.path.join(ODD, f"{n}.parquet")).write.parquet(os.path.join(b, f"{n}.parquet"))
    again = profiles.provision_users(spark, b)
    assert again.where(F.col("status") == "created").count() == 0

    second = os.path.join(scratch, "b", "users.parquet")
    report = profiles.run_upsert_pool(spark, b, second)
    assert report.where(F.col("action") == "created").count() > 0
    c = os.path.join(scratch, "b")
    spark.read.parquet(os.path.join(ODD, "pool_profiles.parquet")).write.parquet(os.path.join(c, "pool_profiles.parquet"))
    rerun = profiles.upsert_pool(spark, c)
    assert rerun.where(F.col("action") != "updated").count() == 0
    snap = spark.read.parquet(second)
    assert snap.select("id").distinct().count() == snap.count()


def test_patch_profiles_snapshot_keeps_rows(spark, scratch):
    out = os.path.join(scratch, "users.parquet")
    profiles.run_patch_profiles(spark, ODD, out)
    before = Tables(spark, ODD).users()
    after = spark.read.parquet(out)
    assert after.count() == before.count()
    # The completion flag only ever turns on.
    j = before.select("id", F.col("profile_completed").alias("b")).join(after.select("id", "profile_completed"), "id")
    assert j.where(F.col("b") & ~F.col("profile_completed")).count() == 0


def test_milestone_refresh_rerun_changes_nothing(spark, scratch):
    out1 = os.path.join(scratch, "run1")
    new = swipes.run_milestone_refresh(spark, ODD, os.path.join(ODD, "swipe_attempts.parquet"), out1, memes_base=ODD)
    n_new = new.count()
    assert n_new > 0
    out2 = os.path.join(scratch, "run2")
    again = swipes.run_milestone_refresh(spark, out1, os.path.join(ODD, "swipe_attempts.parquet"), out2,
                                         memes_base=ODD)
    assert again.count() == 0
    st = spark.read.parquet(os.path.join(out2, "swipe_status.parquet"))
    assert st.where(F.col("status") == "accepted").count() == 0
    m = spark.read.parquet(os.path.join(out2, "matches.parquet"))
    assert m.groupBy("user1_id", "user2_id").count().where("count > 1").count() == 0


def test_ingest_runs_append_fresh_copies(spark, scratch):
    memes = os.path.join(scratch, "memes.parquet")
    spark.read.parquet(os.path.join(ODD, "memes.parquet")).write.parquet(memes)
    before = spark.read.parquet(memes).count()
    r1 = catalog.run_ingest(spark, ODD, memes, run_id="first").first()
    assert r1.attempted == r1.inserted > 0
    r2 = catalog.run_ingest(spark, ODD, memes, run_id="second").first()
    after = spark.read.parquet(memes)
    assert after.count() == before + r1.inserted + r2.inserted
    assert after.select("id").distinct().count() == after.count()


def test_ingest_curated_appends_accepted(spark, scratch):
    memes = os.path.join(scratch, "memes.parquet")
    spark.read.parquet(os.path.join(ODD, "memes.parquet")).write.parquet(memes)
    # Made-up curated uploads, including blank and padded values.
    uploads = spark.createDataFrame([
        ("u1", " https://x/a.png ", "Cat, dog ,, ", " ", None),
        ("u2", "   ", "x", "memes", None),
        ("u3", "https://x/b.png", None, None, None),
    ], "id string, url string, tags_csv string, category string, created_at timestamp")
    v = {r.id: r for r in catalog.run_ingest_curated(spark, uploads, memes).collect()}
    assert v["u1"].image_url == "https://x/a.png" and v["u1"].tags == ["cat", "dog"] and v["u1"].category == "general"
    assert v["u2"].status == "rejected" and v["u3"].tags == [] and v["u3"].category == "general"
    added = spark.read.parquet(memes).where(F.col("image_url").isin("https://x/a.png", "https://x/b.png"))
    assert added.count() == 2


def test_ingest_with_url_dedupe_adds_each_new_url_once(spark, scratch):
    memes = os.path.join(scratch, "memes.parquet")
    spark.read.parquet(os.path.join(ODD, "memes.parquet")).write.parquet(memes)
    before = spark.read.parquet(memes)
    r1 = catalog.run_ingest(spark, ODD, memes, run_id="a", dedupe_urls=True).first()
    after = spark.read.parquet(memes)
    assert after.count() == before.count() + r1.inserted
    assert after.groupBy("image_url").count().where("count > 1").count() == \
        before.groupBy("image_url").count().where("count > 1").count()
    r2 = catalog.run_ingest(spark, ODD, memes, run_id="b", dedupe_urls=True).first()
    assert r2.inserted == 0


def test_visible_rows_for_some_viewers(spark):
    from tastegraph.operators import governance as G
    t = Tables(spark, ODD)
    one = t.users("id").limit(3).select(F.col("id").alias("viewer_id"))
    full = G.visible_rows(t.users("id"), t.swipes("id", "user_id"), t.matches(), t.messages("id", "match_id"))
    part = G.visible_rows(t.users("id"), t.swipes("id", "user_id"), t.matches(), t.messages("id", "match_id"), one)
    want = full.join(one, "viewer_id", "left_semi")
    assert part.exceptAll(want).count() == 0 and want.exceptAll(part).count() == 0
