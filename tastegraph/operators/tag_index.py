"""An index of pool vectors by tag that finds a seeker's best candidates without scoring the whole pool.

Every tag has a list of the vectors that hold it, ordered by their weight there. A seeker's tags are
taken from heavy to light. Whatever is first met in the list of one tag has no weight on the tags
before, so its weight there bounds its cosine with the seeker: only a range of the list can
still reach the best scores found so far, and once no weight can, the search ends.

With few different tags a matrix product over many seekers at once is faster than ranges: it gives
about every score, and those near the best are then computed exactly.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: More than rounding can shift a bound, and than scores compared as equal differ by.
MARGIN = 1e-8
#: Up to so many different tags, the members are also held as a matrix.
_MATRIX_TAGS = 64
#: Scores of a matrix product held at a time.
_SCORES = 1_000_000
#: Places that the scores of a seeker are dealt to; their maxima bound what the best ones reach.
_PLACES = 512
#: Members that a walk scores again at every step.
_NEAR = 2048


class _Lists:
    """Vectors with about as many tags each: their entries in tag order, and per tag who holds it."""

    def __init__(self, members: np.ndarray, tags: np.ndarray, weights: np.ndarray, norms: np.ndarray, vocabulary: int):
        self.members, self.tags, self.weights, self.norms = members, tags, weights, norms
        row, column = np.nonzero(tags < vocabulary)
        tag, unit = tags[row, column], weights[row, column] / norms[row]
        order = np.lexsort((unit, tag))
        self.rows, self.units = row[order], unit[order]
        self.starts = np.searchsorted(tag[order], np.arange(vocabulary + 1))


class TagIndex:
    """Pool members, in the order of their ids, and the lists of their tags."""

    def __init__(self, offsets: np.ndarray, tags: np.ndarray | pa.Array, weights: np.ndarray, norms: np.ndarray):
        """``tags`` and ``weights`` hold the members' entries, each member's sorted by tag, cut at ``offsets``."""
        coded = (tags if isinstance(tags, pa.Array) else pa.array(tags, pa.string())).dictionary_encode()
        self.vocabulary, codes = coded.dictionary, coded.indices.to_numpy()
        self.places = {t: i for i, t in enumerate(self.vocabulary.to_pylist())}
        self.size, n = len(norms), np.diff(offsets)
        self.dense = np.zeros(len(self.places) + 1)  # the seeker's weights; the last place stays 0
        self.groups = []
        width = np.where(norms > 0, np.ceil(np.log2(np.maximum(n, 1))), -1).astype(int)
        for own in np.unique(width[width >= 0]):
            members = np.flatnonzero(width == own)
            longest = int(n[members].max())
            column = np.arange(longest)
            held = column < n[members, None]
            at = np.where(held, offsets[members, None] + column, 0)
            self.groups.append(_Lists(members, np.where(held, codes[at], len(self.places)), np.where(held, weights[at], 0.0),
                                      norms[members], len(self.places)))
        self.group, self.row = np.full(self.size, -1), np.zeros(self.size, int)
        for g, lists in enumerate(self.groups):
            self.group[lists.members], self.row[lists.members] = g, np.arange(len(lists.members))
        self.matrix = None
        if len(self.places) <= _MATRIX_TAGS:
            self.matrix = np.zeros((len(self.places) + 1, self.size))
            for lists in self.groups:
                self.matrix[lists.tags, lists.members[:, None]] = lists.weights / lists.norms[:, None]

    def weights(self, vectors: pa.MapArray) -> np.ndarray:
        """The seekers' vectors as rows over the members' tags; the last column stays 0."""
        offsets = vectors.offsets.to_numpy()
        out = np.zeros((len(vectors), len(self.places) + 1))
        own = slice(offsets[0], offsets[-1])
        codes = pc.fill_null(pc.index_in(vectors.keys, value_set=self.vocabulary), len(self.places)).to_numpy()[own]
        out[np.repeat(np.arange(len(vectors)), np.diff(offsets)), codes] = pc.fill_null(vectors.items, 0.0).to_numpy()[own]
        out[:, -1] = 0.0
        return out

    def exact(self, weights: np.ndarray, norms: np.ndarray, seekers: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Cosines of pairs of a seeker, a row of ``weights``, and a member, added up in tag order."""
        total = np.zeros(len(members))
        for g, lists in enumerate(self.groups):
            at = np.flatnonzero((self.group[members] == g) & (norms[seekers] > 0))
            own, rows, part = seekers[at], self.row[members[at]], np.zeros(len(at))
            for tags, values in zip(lists.tags[rows].T, lists.weights[rows].T):
                part += weights[own, tags] * values
            total[at] = part / (norms[own] * lists.norms[rows])
        return total

    def best(self, vectors: pa.MapArray, norms: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(seekers, members, scores), in the order of seekers: what :meth:`search` gives for each of many."""
        found = []
        alone = np.ones(len(norms), bool)
        if self.matrix is not None and self.size:
            weights, places = self.weights(vectors), min(self.size, _PLACES)
            many = np.flatnonzero((norms > 0) & (wanted <= places))
            step = max(1, _SCORES // self.size)
            for at in range(0, len(many), step):
                own = many[at:at + step]
                about = weights[own] / norms[own, None] @ self.matrix
                dealt = about[:, :self.size // places * places].reshape(len(own), -1, places).max(axis=1)
                if (wanted[own] == 1).all():
                    least = dealt.max(axis=1)
                else:
                    least = np.sort(dealt, axis=1)[np.arange(len(own)), places - wanted[own]]
                sure = least > 2 * MARGIN  # else members that share no tag may be among the best
                own, least, about = own[sure], least[sure], about[sure] if not sure.all() else about
                row, members = np.divmod(np.flatnonzero(about >= (least - MARGIN)[:, None]), self.size)
                scores = self.exact(weights, norms, own[row], members)
                order = np.lexsort((members, -scores, row))
                row, members, scores = row[order], members[order], scores[order]
                # Of equal scores only the smallest ids can win.
                new = np.append(True, (row[1:] != row[:-1]) | (scores[1:] != scores[:-1]))[:len(row)]
                keep = np.arange(len(row)) - np.maximum.accumulate(np.where(new, np.arange(len(row)), 0)) < wanted[own[row]]
                found.append((own[row[keep]], members[keep], scores[keep]))
                alone[own] = False
        for i in np.flatnonzero(alone).tolist():
            members, scores, _ = self.search(dict(vectors[i].as_py() or ()), float(norms[i]), int(wanted[i]))
            found.append((np.full(len(members), i), members, scores))
        if not found:
            return np.zeros(0, int), np.zeros(0, int), np.zeros(0)
        seekers, members, scores = (np.concatenate(x) for x in zip(*found))
        order = np.argsort(seekers, kind="stable")
        return seekers[order], members[order], scores[order]

    def _scores(self, lists: _Lists, rows: np.ndarray, norm: float) -> np.ndarray:
        """Cosines with the seeker, added up in tag order."""
        total = np.zeros(len(rows))
        for tags, weights in zip(lists.tags[rows].T, lists.weights[rows].T):
            total += self.dense[tags] * weights
        return total / (norm * lists.norms[rows])

    def search(self, seeker: dict[str, float], norm: float, wanted: int, tolerance: float = 0.0) -> tuple[np.ndarray, np.ndarray, int]:
        """Members among which the ``wanted`` best are, by score and then by id, their scores, and how many were scored.

        With a ``tolerance`` the best members given may score that much less than the best there are.
        """
        known = [(self.places[t], w) for t, w in seeker.items() if w and t in self.places] if norm > 0 else []
        if not known:  # all score 0
            return np.arange(min(wanted, self.size)), np.zeros(min(wanted, self.size)), self.size
        found, scores = [np.zeros(0, int)], [np.zeros(0)]
        least, met = -math.inf, 0
        place, weight = np.array([p for p, _ in known]), np.array([w for _, w in known])
        self.dense[place] = weight
        unit = weight / norm
        order = np.argsort(-np.abs(unit), kind="stable")
        place, unit = place[order], unit[order]
        squares = np.concatenate(([0.0], np.cumsum(unit ** 2)))
        for lists in self.groups:
            fresh = np.ones(len(lists.members), bool)
            # The most that a vector's other tags add, if all of its tags come later in the order.
            later = np.minimum(np.arange(len(unit)) + lists.tags.shape[1], len(unit))
            rest = np.sqrt(np.maximum(0.0, squares[later] - squares[1:len(unit) + 1]))
            reach = np.hypot(unit, rest)
            for tag, own, others, most in zip(place.tolist(), unit.tolist(), rest.tolist(), reach.tolist()):
                if most < least + tolerance - MARGIN:
                    break
                rows = self._possible(lists, tag, own, others, most, least + tolerance - MARGIN)
                rows = rows[fresh[rows]]
                if not len(rows):
                    continue
                fresh[rows] = False
                met += len(rows)
                new = self._scores(lists, rows, norm)
                near = new >= least - MARGIN
                found.append(lists.members[rows[near]])
                scores.append(new[near])
                least = self._least(scores, wanted, least)
        if least <= MARGIN:  # members that share no tag score 0 and may be among the best
            every = np.zeros(self.size)
            for lists in self.groups:
                every[lists.members] = self._scores(lists, np.arange(len(lists.members)), norm)
            found, scores, met = [np.arange(self.size)], [every], self.size
        self.dense[place] = 0.0
        found, scores = np.concatenate(found), np.concatenate(scores)
        if len(found) > wanted:
            near = scores >= np.partition(scores, len(scores) - wanted)[len(scores) - wanted] - MARGIN
            found, scores = found[near], scores[near]
        order = np.lexsort((found, -scores))
        found, scores = found[order], scores[order]
        # Of equal scores only the smallest ids can win.
        first = np.maximum.accumulate(np.where(np.append(True, scores[1:] != scores[:-1]), np.arange(len(scores)), 0)) if len(scores) else order
        keep = np.arange(len(scores)) - first < wanted
        return found[keep], scores[keep], met

    @staticmethod
    def _possible(lists: _Lists, tag: int, own: float, others: float, most: float, target: float) -> np.ndarray:
        """All holders of the tag that can reach ``target``, if they hold none of the tags before."""
        a, b = lists.starts[tag], lists.starts[tag + 1]
        if target <= 0:
            return lists.rows[a:b]
        best, off = math.atan2(others, own), math.acos(min(1.0, target / most))
        low, high = math.cos(min(math.pi, best + off)) - MARGIN, math.cos(max(0.0, best - off)) + MARGIN
        return lists.rows[a + np.searchsorted(lists.units[a:b], low):a + np.searchsorted(lists.units[a:b], high, side="right")]

    @staticmethod
    def _least(scores: list[np.ndarray], wanted: int, least: float) -> float:
        """The score that ``wanted`` members reach for certain."""
        if sum(map(len, scores)) < wanted:
            return least
        scores[:] = [np.concatenate(scores)]
        return max(least, float(np.partition(scores[0], len(scores[0]) - wanted)[len(scores[0]) - wanted]))


class Walk:
    """One seeker's choices, one after another: each time the best member that is not taken yet.

    The best members of a full pass are kept and scored again at the next steps. No other member's
    score has grown by more than the seeker's unit vector has moved, so the kept ones
    give the next choice until that could lift another above it; then a new pass is made.
    """

    def __init__(self, index: TagIndex, decimals: int):
        self.index, self.decimals = index, decimals
        self.free, self.left = np.ones(index.size, bool), index.size
        self.near, self.outside, self.at = np.zeros(0, int), math.inf, None

    def take(self, member: int) -> None:
        """Leave a member out of all later choices."""
        if self.free[member]:
            self.free[member] = False
            self.left -= 1

    def first(self, members: np.ndarray, scores: np.ndarray) -> tuple[int, float] | None:
        """Take the best free one of some members: highest rounded score, then smaller id."""
        open_ = self.free[members]
        if not open_.any():
            return None
        members, scores = members[open_], scores[open_]
        close = np.flatnonzero(scores >= scores.max() - MARGIN)
        unit = Decimal(1).scaleb(-self.decimals)
        i = close[0] if len(close) == 1 else min(close.tolist(), key=lambda i: (-Decimal(repr(float(scores[i]))).quantize(unit, ROUND_HALF_UP), members[i]))
        self.take(members[i])
        return int(members[i]), float(scores[i])

    def choose(self, weights: np.ndarray, norm: float) -> tuple[int, float] | None:
        """Take the best free member for a seeker with these weights, a row of :meth:`TagIndex.weights`."""
        if not self.left:
            return None
        weights, norms = weights[None], np.array([norm])
        unit = weights[0] / norm if norm > 0 else weights[0] * 0.0
        moved = math.inf if self.at is None else float(np.linalg.norm(unit - self.at))
        self.near = self.near[self.free[self.near]]
        scores = self.index.exact(weights, norms, np.zeros(len(self.near), int), self.near)
        if not len(scores) or scores.max() <= self.outside + moved + MARGIN:
            members = np.flatnonzero(self.free)
            scores = self.index.exact(weights, norms, np.zeros(len(members), int), members)
            least = np.partition(scores, len(scores) - _NEAR)[len(scores) - _NEAR] - MARGIN if len(scores) > _NEAR else -math.inf
            keep = scores >= least
            self.outside = float(scores[~keep].max(initial=-math.inf))
            self.near, self.at, scores = members[keep], unit, scores[keep]
        return self.first(self.near, scores)
