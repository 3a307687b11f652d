"""Exact search for the highest inner products, pruned by statistics of vector segments.

Both vectors are cut into a few segments. From a segment's mean and deviation alone follows
a lower bound of the distance between two vectors, and with it an upper bound of their inner
product. Bounds are taken from coarse to fine segments; only candidates whose bound still
reaches the k-th best score found so far are computed in full.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tastegraph.llm.vectors import Block, search_tiles, usable

def scaled(matrix: np.ndarray, scale: int) -> np.ndarray:
    """Components as whole numbers, floor(scale * x), still held as doubles."""
    whole = np.floor(matrix * scale)
    if not np.isfinite(whole).all():
        raise OverflowError("a component is too large to be scaled")
    return whole


def products(x: np.ndarray, q: np.ndarray) -> np.ndarray:
    """Inner products of the rows of ``x`` with ``q``, exact: in doubles where all sums fit, else in Python's integers."""
    if np.abs(x).max(initial=0) * np.abs(q).max(initial=0) * len(q) < 2**53:
        return (x @ q).astype(np.int64)
    own = [int(c) for c in q]
    return np.array([sum(int(a) * b for a, b in zip(row, own)) for row in x] + [None], object)[:-1]


def segment_statistics(matrix: np.ndarray, segments: int) -> np.ndarray:
    """Per vector and segment: the mean times the root of the length, then the deviation's norm.

    The inner product of two rows of this table is at least that of the two vectors.
    """
    first = np.unique(np.linspace(0, matrix.shape[1], segments, endpoint=False).astype(int))
    length = np.diff(np.append(first, matrix.shape[1]))
    mean = np.add.reduceat(matrix, first, axis=1) / length
    square = np.add.reduceat((matrix - np.repeat(mean, length, axis=1)) ** 2, first, axis=1)
    return np.hstack([mean * np.sqrt(length), np.sqrt(square)])


def exact_tile(queries: Block, candidates: Block, reached: np.ndarray, k: int, scale: int,
               levels: tuple[int, ...] = (4, 16)) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best candidates of every query in one tile: query and candidate positions, scores.

    Candidates below the score that a query has ``reached`` elsewhere may be left out.
    """
    (q_ids, q), (ids, x) = queries, candidates
    q, x = scaled(q, scale), scaled(x, scale)
    q_levels = [segment_statistics(q, n) for n in levels]
    x_levels = [segment_statistics(x, n) for n in levels]
    x_slack = 1e-9 * np.linalg.norm(x, axis=1)
    out = []
    for i in range(len(q)):
        slack = 1 + np.linalg.norm(q[i]) * x_slack
        bound = x_levels[0] @ q_levels[0][i] + slack
        left = np.flatnonzero(ids != q_ids[i])
        least = reached[i]
        if len(left) > k and least == -np.inf:
            start = left[np.argpartition(-bound[left], k - 1)[:k]]
            least = float(products(x[start], q[i]).min())
        if least > -np.inf:
            left = left[~(bound[left] < least)]
            for fine, own in zip(x_levels[1:], q_levels[1:]):
                left = left[~(fine[left] @ own[i] + slack[left] < least)]
        scores = products(x[left], q[i])
        best = np.lexsort((ids[left], -scores))[:k]
        if len(best) and max(abs(scores[best[0]]), abs(scores[best[-1]])) >= 2**63:
            raise OverflowError("a score doesn't fit 64 bits")
        out.append((np.full(len(best), i), left[best], scores[best].astype(np.int64)))
    return tuple(np.concatenate(part) for part in zip(*out))


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = 10, scale: int = 1024, id_col: str = "vec_id",
                vector_col: str = "embedding", block_rows: int = 4096) -> DataFrame:
    """Each query's k highest inner products over all rows of ``vectors`` but its own.

    Components count as ``floor(scale * x)``. Returns ``query_id, rank, vec_id, score``; ties go
    to the smaller id, and a query with fewer candidates gets them all. Rows without an id,
    without a vector, or with a null or non-finite component take no part; vectors of other
    lengths are not compared; of rows that repeat an id one counts. Empty tables give no rows. Large
    components are exact too; a score that doesn't fit 64 bits raises an error.
    """
    def search(q: Block, x: Block, reached: np.ndarray):
        return exact_tile(q, x, reached, k, scale)

    found = search_tiles(usable(queries, id_col, vector_col), usable(vectors, id_col, vector_col), search,
                         pa.int64(), block_rows, k)
    best = found.groupBy("dim", "query_id").agg(F.slice(F.array_sort(F.transform(
        F.flatten(F.collect_list("found")), lambda x: F.struct((-x.score).alias("less"), x.vec_id.alias("vec_id")))),
        1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("at", "x")).select(
        "query_id", (F.col("at") + 1).alias("rank"), "x.vec_id", (-F.col("x.less")).alias("score"))
