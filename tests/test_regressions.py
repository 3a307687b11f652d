"""Valid input that the stored test tables happen not to hold. All rows are made up for the tests."""

from __future__ import annotations

import dataclasses
import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from tastegraph.config import DEFAULT
from tastegraph.functions.tags import clean_tags
from tastegraph.operators import matching, profiles
from tastegraph.plans import catalog
from tastegraph.sources.tables import JSON_PAGES, USERS
from tastegraph.streaming import messages as SM
from tastegraph.streaming.common import run_until_caught_up
from tastegraph.streaming.profiles import created_users, start_signups
from tests.compare import assert_same

NOW = dt.datetime(2026, 1, 1)


@pytest.mark.parametrize("text,tags", [
    ('["a"]', ["a"]), (' ["a"] ', ["a"]), ('"[\\"a\\"]"', ["a"]), ('["a"] x', []), ('["a"]]', []), ('["a"],["b"]', []),
    ('["a"]}', []), ('["a"', []), ("", []), (None, []),
    ('["x",{"a":1,"a":2}]', ["x"]), ('1,"x":["a"]', [])])
def test_tags_need_one_json_value_and_nothing_else(spark, text, tags):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(clean_tags("t").alias("x")).first().x == tags


def test_patches_take_one_object_and_text_avatars(spark):
    users = spark.createDataFrame([("u", "e", "male", None, None, 30, "n", False, False, None, NOW)], USERS)
    bodies = ['{"age":31} x', '{"avatar_url":5}', '{"avatar_url":"a.png"}', '{"avatar_url":null}']
    patches = spark.createDataFrame([(str(i), "u", b, NOW + dt.timedelta(seconds=i)) for i, b in enumerate(bodies)],
                                    "id string, user_id string, body string, created_at timestamp")
    status, after = profiles.patch_profiles(patches, users)
    got = {r.id: (r.status, r.can_complete) for r in status.collect()}
    assert got == {"0": ("rejected", None), "1": ("applied", False), "2": ("applied", True), "3": ("applied", False)}
    assert after.select("age", "avatar_url").first() == (30, None)


def test_last_value_of_a_repeated_key_counts(spark):
    users = spark.createDataFrame([("u", "e", "male", None, None, 30, "n", False, False, None, NOW)], USERS)
    patches = spark.createDataFrame([("1", "u", '{"age":31,"age":32}', NOW)], "id string, user_id string, body string, created_at timestamp")
    status, after = profiles.patch_profiles(patches, users)
    assert status.first().status == "applied" and after.first().age == 32


def test_damaged_json_pages_are_set_aside(spark, scratch):
    post = '{"data":{"title":"My dog","subreddit":"pics","url_overridden_by_dest":"https://example.org/%s.png","new_field":[1]}}'
    page = '{"kind":"Listing","extra":{"a":1},"data":{"children":[%s]}}'
    bodies = [page % f"{post % 1},{post % 2}", (page % (post % 3))[:60], page % (post % 4) + " x", "[]", "null", None, "", '{"kind":"Listing"}',
              '{"data":{"children":{"a":1}}}', page % '{"data":{"title":5,"url_overridden_by_dest":"https://example.org/5.png"}}', page % (post % 1)]
    landed = os.path.join(scratch, "landed")
    spark.createDataFrame([(NOW, b) for b in bodies], JSON_PAGES).write.parquet(landed)
    report = catalog.run_ingest_json_pages(spark, landed, f"{scratch}/memes", f"{scratch}/damaged").first()
    assert tuple(report) == (4, 4, 6)
    rows = spark.read.parquet(f"{scratch}/memes").collect()
    assert sorted(r.image_url[-5:] for r in rows) == ["1.png", "1.png", "2.png", "5.png"] and len({r.id for r in rows}) == 4
    assert {r.tags for r in rows if not r.image_url.endswith("5.png")} == {'["wholesome","pics"]'}
    assert {r.body for r in spark.read.parquet(f"{scratch}/damaged").collect()} == {*bodies[1:7]}


def test_members_without_weight_score_zero(spark):
    pool = spark.createDataFrame([("z", "female", {"a": 0.0}, 0.0), ("p", "female", {"a": 1.0, "b": 0.0}, 1.0)],
                                 "peer_id string, peer_gender string, peer_vector map<string,double>, peer_norm double")
    seekers = spark.createDataFrame([("s", "male", {"a": 1.0}, 1.0), ("t", "male", {"c": 1.0}, 1.0), ("u", "male", {"a": 0.0}, 0.0)],
                                    "user_id string, gender string, vector map<string,double>, norm double")
    best = matching.best_per_seeker(matching.best_candidates(seekers, pool)).collect()
    assert sorted(map(tuple, best)) == [("s", "p", 1.0), ("t", "p", 0.0), ("u", "p", 0.0)]


@pytest.mark.parametrize("cfg", [DEFAULT, dataclasses.replace(DEFAULT, broadcast_pool_bytes=1000, pool_block_rows=100)], ids=["whole", "blocks"])
def test_pruned_matching_equals_all_pairs_on_many_tags(spark, cfg):
    draw = random.Random(5)

    def people(prefix, n, tags):
        return [(f"{prefix}{i:03d}", {f"t{draw.randrange(1500)}" if draw.random() < 0.5 else f"t{draw.randrange(12)}": draw.random()
                                      for _ in range(tags)}) for i in range(n)]

    seekers = spark.createDataFrame([(i, "male", v) for i, v in people("s", 60, 30)], "user_id string, gender string, vector map<string,double>")
    seekers = seekers.withColumn("norm", matching.vector_norm("vector"))
    pool = spark.createDataFrame([(i, "female", v) for i, v in people("p", 900, 4)], "peer_id string, peer_gender string, peer_vector map<string,double>")
    pool = pool.withColumn("peer_norm", matching.vector_norm("peer_vector"))
    want = matching.best_per_seeker(matching.score(matching.pool_pairs(seekers, pool))).collect()
    assert_same(matching.best_per_seeker(matching.best_candidates(seekers, pool, cfg=cfg), cfg), [tuple(r) for r in want], tol=1e-12)


@pytest.mark.parametrize("contents", [["hello"], [" "], ["hello", " "]])
def test_moderation_stream_with_one_outcome_only(spark, scratch, contents):
    landed = os.path.join(scratch, "landed")
    spark.createDataFrame([(str(i), "m", "a", c, NOW) for i, c in enumerate(contents)],
                          "id string, match_id string, sender_id string, content string, created_at timestamp").write.parquet(landed)
    matches = os.path.join(scratch, "matches")
    spark.createDataFrame([("m", "a", "b")], "id string, user1_id string, user2_id string").write.parquet(matches)
    out = os.path.join(scratch, "out")
    run_until_caught_up(SM.start_moderation(spark, landed, spark.read.parquet(matches), out))
    got = SM.moderation_result(spark, out)
    assert got.count() == len(contents)
    assert got.where(F.col("status") == "accepted").count() == contents.count("hello")


def test_each_ingest_run_makes_new_ids(spark, odd):
    one, two = (catalog.ingest_listings(spark, odd).select("id") for _ in range(2))
    assert one.count() > 0 and one.join(two, "id").count() == 0


def test_deletions_by_id_leave_nothing_behind(spark, odd, scratch):
    from tastegraph.plans import governance
    from tastegraph.plans.loader import Tables
    t = Tables(spark, odd)
    asked = [("users", r.id) for r in t.users("id").limit(5).collect()] + [("memes", t.memes("id").first().id), ("matches", "none")]
    requests = spark.createDataFrame(asked, "table_name string, id string")
    assert governance.run_erase_by_id(spark, odd, requests, scratch).where("table_name = 'users'").count() == 5
    assert governance.run_erase_by_id(spark, scratch, requests).count() == 0


def test_late_earlier_signup_leaves_one_user(spark, scratch):
    landed, out = os.path.join(scratch, "signups"), os.path.join(scratch, "out")
    users = spark.createDataFrame([], USERS)
    for email, days in (("late@example.org", 2), ("early@example.org", 1)):
        spark.createDataFrame([("u", email, None, NOW + dt.timedelta(days=days))],
                              "id string, email string, raw_user_meta_data string, created_at timestamp").coalesce(1).write.mode("append").parquet(landed)
        run_until_caught_up(start_signups(spark, landed, users, out))
    assert [r.email for r in created_users(spark, out).collect()] == ["early@example.org"]
