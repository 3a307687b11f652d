"""Search of a query set against a whole table of vectors, block by block.

Vectors are packed into blocks. Queries form large groups and blocks of candidates large slabs;
a task holds one group and streams the blocks of one slab past it, keeping only the best found
so far. So vectors are shuffled once for each group of queries, not for each block of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

Block = tuple[np.ndarray, np.ndarray]
#: Given queries, candidates and the least score still of use to each query: positions of queries and candidates, and their scores.
TileSearch = Callable[[Block, Block, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]
#: Most queries that a task holds, and most candidates that it streams past them.
GROUP_ROWS, SLAB_ROWS = 1 << 16, 1 << 19


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of the rows with an id and a vector of finite components only."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) > 0) & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")))


def _pack(table: pa.Table) -> pa.Table:
    """One row for all vectors of a block, by id; of rows that repeat an id the least vector stays."""
    ids = table.column("vec_id").to_numpy()
    values = table.column("vector").combine_chunks()
    matrix = (values.chunk(0) if isinstance(values, pa.ChunkedArray) else values).flatten().to_numpy().reshape(len(ids), -1)
    order = np.argsort(ids, kind="stable")
    if len(np.unique(ids)) < len(ids):
        order = np.lexsort((*matrix.T[::-1], ids))
    ids, matrix = ids[order], matrix[order]
    first = np.concatenate(([True], ids[1:] != ids[:-1]))
    ids, matrix = ids[first], np.ascontiguousarray(matrix[first])
    if (np.abs(matrix) < 1e38).all() and (matrix == matrix.astype(np.float32)).all():
        matrix = matrix.astype(np.float32)  # half the size, the same numbers
    return pa.table({"dim": pa.array([matrix.shape[1]], pa.int32()), "block": table.column("block")[:1],
                     "kind": [matrix.dtype.str], "ids": [ids.tobytes()], "matrix": [matrix.tobytes()]})


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Vectors dealt by their ids to blocks of about ``rows`` vectors of equal length."""
    n = 1 + vectors.count() // rows
    dealt = vectors.select("vec_id", "vector", F.size("vector").alias("dim"),
                           F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias("block"))
    return dealt.groupBy("dim", "block").applyInArrow(_pack, "dim int, block int, kind string, ids binary, matrix binary"), n


def _unpacked(row: dict) -> Block:
    ids = np.frombuffer(row["ids"], np.int64)
    return ids, np.frombuffer(row["matrix"], row["kind"]).astype(np.float64).reshape(len(ids), -1)


class BestFound:
    """The k best candidates of each query so far, and the score that a further one must reach."""

    def __init__(self, queries: Block, k: int, score_type: type):
        self.queries, self.k = queries, k
        self.at, self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, score_type)
        self.least = np.full(len(queries[0]), -np.inf)

    def add(self, candidates: Block, search: TileSearch) -> None:
        at, near, scores = search(self.queries, candidates, self.least)
        touched = np.zeros(len(self.least), bool)
        touched[at] = True
        old = touched[self.at]
        at, ids, scores = (np.concatenate(x) for x in ((self.at[old], at), (self.ids[old], candidates[0][near]), (self.scores[old], scores)))
        best = best_of_each(at, np.arange(len(at)), scores, ids, self.k)
        at, ids, scores = at[best], ids[best], scores[best]
        full = np.flatnonzero(np.bincount(at, minlength=len(self.least)) == self.k)
        self.least[full] = scores[np.searchsorted(at, full, side="right") - 1]
        self.at, self.ids, self.scores = (np.concatenate(x) for x in ((self.at[~old], at), (self.ids[~old], ids), (self.scores[~old], scores)))

    def rows(self, dim: int, score_type: pa.DataType) -> pa.RecordBatch:
        """``dim, query_id, found`` of every query with candidates, best first."""
        order = np.argsort(self.at, kind="stable")
        at = self.at[order]
        own = np.unique(at)
        offsets = np.append(np.searchsorted(at, own), len(at)).astype(np.int32)
        found = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(
            [pa.array(self.scores[order], score_type), pa.array(self.ids[order])], ["score", "vec_id"]))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(own), dim, np.int32)), pa.array(self.queries[0][own]), found],
                                          ["dim", "query_id", "found"])


def search_tiles(queries: DataFrame, candidates: DataFrame, search: TileSearch, score_type: pa.DataType, rows: int, k: int) -> DataFrame:
    """Meet every query with every candidate of equal vector length.

    ``search`` gives the candidates of one block that may be among a query's ``k`` best. Returns
    ``dim, query_id, found`` with one array of ``score, vec_id``, best first, per query and slab.
    """
    asked, n_asked = _blocks(queries, rows)
    held, n = _blocks(candidates, rows)
    per_group = max(1, GROUP_ROWS // rows)
    groups = -(-n_asked // per_group)
    cores = candidates.sparkSession.sparkContext.defaultParallelism
    slabs = min(n, max(-(-n * rows // SLAB_ROWS), -(-2 * cores // groups)))

    def every(count: int) -> F.Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    data = ["block", "kind", "ids", "matrix"]
    asked = asked.select("dim", F.floor(F.col("block") / per_group).cast("int").alias("group"), every(slabs).alias("slab"), F.lit(0).alias("role"), *data)
    held = held.select("dim", every(groups).alias("group"), (F.col("block") % slabs).alias("slab"), F.lit(1).alias("role"), *data)

    def tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, own, best = None, [], None
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                if tile != (row["dim"], row["group"], row["slab"]):
                    if best:
                        yield best.rows(tile[0], score_type)
                    tile, own, best = (row["dim"], row["group"], row["slab"]), [], None
                if row["role"] == 0:
                    own.append(_unpacked(row))
                elif own:
                    best = best or BestFound(tuple(np.concatenate(x) for x in zip(*own)), k, score_type.to_pandas_dtype())
                    best.add(_unpacked(row), search)
        if best:
            yield best.rows(tile[0], score_type)

    kind = "long" if score_type == pa.int64() else "double"
    return (asked.unionByName(held).repartition("dim", "group", "slab").sortWithinPartitions("dim", "group", "slab", "role", "block")
            .mapInArrow(tiles, f"dim int, query_id long, found array<struct<score:{kind},vec_id:long>>"))


def best_of_each(at: np.ndarray, near: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of each query's k highest scores, ties to smaller ids."""
    order = np.lexsort((ids[near], -scores, at))
    sorted_at = at[order]
    rank = np.arange(len(order)) - np.searchsorted(sorted_at, sorted_at)
    return order[rank < k]
