"""The tag index finds the same candidates as scoring everybody, and scores few. All vectors are made up for the tests."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pytest

from tastegraph.operators import tag_index
from tastegraph.operators.tag_index import TagIndex

RNG = np.random.default_rng(11)


def norm(vector):
    return math.sqrt(sum(w * w for _, w in sorted(vector.items())))


def index_of(pool):
    entries = [sorted(p.items()) for p in pool]
    return TagIndex(np.concatenate(([0], np.cumsum([len(e) for e in entries]))), np.array([t for e in entries for t, _ in e], str),
                    np.array([w for e in entries for _, w in e], float), np.array([norm(p) for p in pool]))


def best(pool, seeker, wanted):
    size = norm(seeker)

    def score(p):
        total = 0.0
        for tag, w in sorted(p.items()):
            total += seeker.get(tag, 0.0) * w
        return total / (size * norm(p)) if size and norm(p) else 0.0

    return sorted((-round(score(p), 9), i) for i, p in enumerate(pool))[:wanted]


def vectors(n, tags, low, high, least=0.2):
    return [{f"t{t:03d}": float(RNG.uniform(least, 0.92)) for t in RNG.choice(tags, RNG.integers(low, high + 1), replace=False)} for _ in range(n)]


@pytest.mark.parametrize("wanted", [1, 4, 60])
def test_search_equals_scoring_all(wanted):
    pool = vectors(700, 40, 1, 9) + vectors(50, 40, 2, 5, least=-0.9) + [{}, {"t001": 0.0}, {"z": 1.0}] + [{"t002": 0.5, "t003": 0.5}] * 90
    index = index_of(pool)
    seekers = vectors(40, 40, 1, 12) + vectors(10, 40, 3, 8, least=-0.9) + [{}, {"t002": 0.0}, {"none": 1.0}, {"z": 2.0}, {"t002": 1.0, "t003": 1.0}]
    for seeker in seekers:
        found, scores, _ = index.search(seeker, norm(seeker), wanted)
        assert sorted((-round(s, 9), int(i)) for i, s in zip(found, scores))[:wanted] == best(pool, seeker, wanted)
        near, about, _ = index.search(seeker, norm(seeker), wanted, tolerance=0.05)
        assert sorted(-about)[wanted - 1] <= best(pool, seeker, wanted)[-1][0] + 0.05 + 1e-9


def test_a_small_part_of_a_varied_pool_is_scored():
    index = index_of(vectors(5000, 200, 4, 4))
    met = [index.search(s, norm(s), 1)[2] for s in vectors(100, 200, 5, 15)]
    assert np.mean(met) < 0.15 * 5000


def test_empty_pool_has_no_candidates():
    found, scores, met = index_of([]).search({"a": 1.0}, 1.0, 3)
    assert len(found) == len(scores) == met == 0


@pytest.mark.parametrize("tags", [9, 200])
@pytest.mark.parametrize("most", [1, 40])
def test_best_of_many_seekers_equals_scoring_all(tags, most):
    pool = vectors(900, tags, 1, 6) + vectors(50, tags, 2, 5, least=-0.9) + [{}, {"t001": 0.0}] + [{"t002": 0.5, "t003": 0.5}] * 90
    seekers = vectors(40, tags, 1, 9) + vectors(10, tags, 3, 8, least=-0.9) + [{}, {"t002": 0.0}, {"none": 1.0}, {"t002": 1.0, "t003": 1.0}]
    wanted = RNG.integers(1, most + 1, len(seekers))
    own, found, scores = index_of(pool).best(pa.array([list(s.items()) for s in seekers], pa.map_(pa.string(), pa.float64())), np.array([norm(s) for s in seekers]), wanted)
    for i, seeker in enumerate(seekers):
        got = sorted((-round(s, 9), int(m)) for m, s in zip(found[own == i], scores[own == i]))
        assert got[:wanted[i]] == best(pool, seeker, wanted[i])
        assert len(got) < len(pool) / 2


def test_a_long_walk_takes_the_best_that_is_left(monkeypatch):
    monkeypatch.setattr(tag_index, "_NEAR", 20)
    pool = vectors(250, 9, 2, 5) + [{"t002": 0.5, "t003": 0.5}] * 30 + [{}]
    index, seeker, taken = index_of(pool), vectors(1, 9, 9, 9)[0], {3, 7}
    walk = tag_index.Walk(index, 9)
    for member in taken:
        walk.take(member)
    for _ in range(len(pool)):
        seeker = {t: max(0.0, w + float(RNG.normal(0, 0.002))) for t, w in seeker.items()}
        picked = walk.choose(index.weights(pa.array([list(seeker.items())], pa.map_(pa.string(), pa.float64())))[0], norm(seeker))
        left = [b for b in best(pool, seeker, len(pool)) if b[1] not in taken]
        if left:
            assert (-round(picked[1], 9), picked[0]) == left[0]
            taken.add(picked[0])
        else:
            assert picked is None
