"""Column rules on small rows built here, including odd ones."""

from __future__ import annotations

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tastegraph.functions.archetype import archetype_id, archetype_title
from tastegraph.functions.profile_fields import confidence, masked_email, overlap_pct, progress_fields
from tastegraph.functions.tags import clean_tags
from tastegraph.functions.text import utrim
from tastegraph.operators.taste import user_vectors
from tests import model


def one_col(spark, values, expr, typ="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {typ}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_unicode_trim(spark):
    vals = ["  a b\t\n", "﻿x　", "  ", None, " ​ "]
    # U+200B (zero width space) is not white space and stays.
    assert one_col(spark, vals, utrim) == ["a b", "x", "", None, "​"]


def test_clean_tags_loose_json(spark):
    vals = [
        '["Wholesome", " dark_humor ", 7, null, "", "  ", "wholesome"]',
        '"[\\"sarcasm\\", 3]"',
        '{"anime": 1}', "null", "[]", "oops", '"just text"', '"\\"[\\\\\\"x\\\\\\"]\\""',
        '[" Gaming ", "ＡＢ", "Été"]', '[["nested"], {"k": "v"}, true]', None,
    ]
    got = one_col(spark, vals, clean_tags)
    assert got == [
        ["wholesome", "dark_humor", "wholesome"], ["sarcasm"], [], [], [], [], [], [],
        ["gaming", "ａｂ", "été"], [], [],
    ]


@pytest.mark.parametrize("vec,arch", [
    ({}, "soft_meme_lord"),
    ({"x": 0.0}, "chaos_goblin"),
    ({"wholesome": 1.0, "animals": 0.5, "anime": 0.0}, "wholesome_bean"),
    ({"dark_humor": 0.9, "sarcasm": 1.0}, "dark_humor_wizard"),
    ({"dark_humor": 0.3, "sarcasm": 0.6, "gaming": 0.5}, "chaos_goblin"),
    ({"wholesome": 0.4, "sarcasm": 0.4}, "soft_meme_lord"),
    ({"politics": 1.0}, "chaos_goblin"),
    ({"animals": 0.9, "anime": 0.3}, "wholesome_bean"),
    # Fallback tie between soft (0.1) and dark + 0.5 x sarcasm (0.1): the earlier one wins.
    ({"sarcasm": 0.2}, "soft_meme_lord"),
    ({"sarcasm": 0.2, "dark_humor": 0.05}, "dark_humor_wizard"),
])
def test_archetype_rules(spark, vec, arch):
    df = spark.createDataFrame([(vec,)], "v map<string,double>")
    r = df.select(archetype_id("v").alias("a"), archetype_title(archetype_id("v")).alias("t")).first()
    assert r.a == arch == model.archetype(vec)
    assert r.t == " ".join(w.capitalize() for w in arch.split("_"))


def test_archetype_of_null_vector(spark):
    df = spark.createDataFrame([(None,)], "v map<string,double>")
    assert df.select(archetype_id("v", empty_as=None)).first()[0] is None
    assert df.select(archetype_id("v")).first()[0] == "soft_meme_lord"


def test_masked_email(spark):
    # Made-up addresses.
    vals = ["ab@x.com", "abc@x.com", "@x.com", "abc", "abc@", "a@b@c", "", None, "élève@x.fr"]
    assert one_col(spark, vals, masked_email) == [
        "a*@x.com", "ab···@x.com", "*@x.com", "abc", "abc@", "a*@b", "", None,
        "él···@x.fr"]


def test_grades_and_overlap(spark):
    vals = [0.285, 0.5, 0.82, 0.8199999, 0.68, 0.0, None, 0.995, 1.0]
    # 0.995 * 100 is exactly 99.5 in double precision, so it rounds up; 0.285 * 100 is 28.4999...
    assert one_col(spark, vals, overlap_pct, "double") == [28, 50, 82, 82, 68, 0, None, 100, 100]
    assert one_col(spark, vals, confidence, "double") == [
        "Exploratory", "Exploratory", "High", "Medium", "Medium", "Exploratory", "Unknown", "High", "High"]


def test_progress(spark):
    df = spark.createDataFrame([(n,) for n in (0, 1, 19, 20, 39, 40, 41)], "n long")
    p = progress_fields("n")
    got = [tuple(r) for r in df.select(p["progress"], p["next_milestone"], p["phase"]).collect()]
    assert got == [(0.0, 20, "Calibration 1"), (5.0, 20, "Calibration 1"), (95.0, 20, "Calibration 1"),
                   (100.0, 40, "Refinement 1"), (95.0, 40, "Refinement 1"), (100.0, 60, "Refinement 2"),
                   (5.0, 60, "Refinement 2")]


TAGS = st.lists(st.sampled_from(["a", "b", "c", " A", "d", "e"]), max_size=4)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.sampled_from(["like", "dislike"]), TAGS), min_size=1, max_size=12))
def test_taste_vector_laws(spark, swipes):
    import json
    memes = [(f"m{i}", json.dumps(tags)) for i, (_, tags) in enumerate(swipes)]
    sw = [("u", f"m{i}", kind) for i, (kind, _) in enumerate(swipes)]
    mdf = spark.createDataFrame(memes, "id string, tags string")
    sdf = spark.createDataFrame(sw, "user_id string, meme_id string, swipe_type string")
    got = {r.user_id: r.vector for r in user_vectors(sdf, mdf).collect()}
    want = model.vector([(k, [t.strip().lower() for t in tags if t.strip()]) for k, tags in swipes])
    if not want:
        assert got == {}
        return
    v = got["u"]
    assert set(v) == set(want)
    assert all(math.isclose(v[k], want[k], abs_tol=1e-12) for k in want)
    assert all(0.0 <= x <= 1.0 for x in v.values()) and min(v.values()) == 0.0
