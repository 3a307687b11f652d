"""Nearest neighbours by inner product from int8 tiles with error bounds.

Vectors are rounded to int8 with a scale of their own. The product of two int8 blocks gives
all inner products of a tile with a known largest error each. Candidates that the error
leaves in reach of a query's k-th best are computed again from the original vectors, and
the tiles' short lists are merged with a heap. The bounds lose no neighbour.
"""

from __future__ import annotations

import heapq
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from tastegraph.llm.vectors import Block, best_of_each, search_tiles, usable

#: Queries multiplied at a time; bounds a task's memory.
QUERY_ROWS = 256


def rounded(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """int8 form of each vector, its scale, the norm of the rounded vector and of the rest."""
    scale = np.abs(matrix).max(axis=1) / 127
    small = np.rint(matrix / scale[:, None]).astype(np.int8)
    back = small * scale[:, None]
    return small, scale, np.linalg.norm(back, axis=1), np.linalg.norm(matrix - back, axis=1)


def nearest_tile(queries: Block, candidates: Block, reached: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k nearest candidates of every query in one tile: query and candidate positions, scores.

    Candidates below the score that a query has ``reached`` elsewhere may be left out.
    """
    (q_ids, q), (ids, x) = queries, candidates
    small_x, scale_x, norm_x, rest_x = rounded(x)
    exact_type = np.float32 if x.shape[1] <= 1024 else np.float64  # holds sums of int8 products exactly
    small_x = small_x.astype(exact_type).T
    out = []
    for a in range(0, len(q), QUERY_ROWS):
        own = q[a:a + QUERY_ROWS]
        small, scale, norm, rest = rounded(own)
        about = (small.astype(exact_type) @ small_x) * scale[:, None] * scale_x
        error = 1.000001 * (np.outer(rest, norm_x + rest_x) + np.outer(norm, rest_x)) + 1e-12 * np.outer(norm, norm_x)
        self_at = np.searchsorted(ids, q_ids[a:a + QUERY_ROWS]).clip(0, len(ids) - 1)
        same = ids[self_at] == q_ids[a:a + QUERY_ROWS]
        about[np.flatnonzero(same), self_at[same]] = -np.inf
        least = reached[a:a + QUERY_ROWS, None]
        if len(ids) > k:
            least = np.maximum(least, np.partition(about - error, len(ids) - k, axis=1)[:, len(ids) - k, None])
        at, near = np.nonzero((about + error >= least) & (about > -np.inf))
        scores = np.einsum("ij,ij->i", own[at], x[near])
        best = best_of_each(at, near, scores, ids, k)
        out.append((at[best] + a, near[best], scores[best]))
    return tuple(np.concatenate(part) for part in zip(*out))


def nearest_neighbours(queries: DataFrame, vectors: DataFrame, k: int = 20, id_col: str = "vec_id",
                       vector_col: str = "embedding", block_rows: int = 4096) -> DataFrame:
    """Each query's k nearest rows of ``vectors`` but its own, by largest inner product.

    Returns ``query_id, rank, vec_id, score``; ties go to the smaller id, and a query with fewer
    candidates gets them all. Rows without an id or a vector, zero vectors and vectors with a
    null or non-finite component take no part; vectors of other lengths are not compared; of
    rows that repeat an id one counts. Empty tables give no rows.
    """
    def search(q: Block, x: Block, reached: np.ndarray):
        return nearest_tile(q, x, reached, k)

    def merged(key: tuple, table: pa.Table) -> pa.Table:
        lists = ([(-f["score"], f["vec_id"]) for f in found] for found in table.column("found").to_pylist())
        best = list(islice(heapq.merge(*lists), k))
        return pa.table({"query_id": pa.array([key[1].as_py()] * len(best), pa.int64()),
                         "rank": pa.array(range(1, len(best) + 1), pa.int32()),
                         "vec_id": pa.array([i for _, i in best], pa.int64()),
                         "score": pa.array([-s for s, _ in best], pa.float64())})

    def nonzero(df: DataFrame) -> DataFrame:
        return usable(df, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))

    return (search_tiles(nonzero(queries), nonzero(vectors), search, pa.float64(), block_rows, k)
            .groupBy("dim", "query_id").applyInArrow(merged, "query_id long, rank int, vec_id long, score double"))
