"""Lloyd's clustering with the dimensions dealt to shards, exact on whole numbers.

Vectors lie in pieces: the rows of a block, a few columns each. In a round every piece gives the
partial distances of its rows to the centroids' slices of the same columns; the partial
distances of a block are added up by its key, and the nearest centroids go back to the block's
pieces. There each shard of columns sums up its rows per cluster and moves its own slices.
Neither a task nor the driver ever holds whole vectors of more than one block.
"""

from __future__ import annotations

import dataclasses
import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tastegraph.session import work_dir

#: Scaled components stay within this, so that squared distances of up to 64 columns fit 64 bits.
LARGEST = 2**27
PIECES = "block string, shard int, ids binary, kind string, data binary"
RESULT = "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"


@dataclasses.dataclass(frozen=True)
class ClusteringConfig:
    """``dimension`` of the vectors, factor of their whole-number form, clusters, rounds, and the seed of the start.

    ``columns`` is the width of a shard and ``block_rows`` the most rows of a piece.
    """

    dimension: int = 64
    scale: int = 64
    clusters: int = 16
    rounds: int = 3
    seed: int = 1
    columns: int = 32
    block_rows: int = 8192


def _scaled(matrix: np.ndarray, scale: int) -> np.ndarray:
    whole = np.floor(matrix * scale)
    if whole.size and np.abs(whole).max() > LARGEST:
        raise OverflowError(f"components beyond {LARGEST} after scaling don't give exact distances")
    return whole.astype(np.int64)


def _narrow(values: np.ndarray) -> tuple[str, bytes]:
    """Whole numbers in the shortest type that holds them all, and that type's name."""
    kind = np.result_type(np.min_scalar_type(values.min()), np.min_scalar_type(values.max())) if values.size else np.dtype(np.int8)
    return kind.str, values.astype(kind).tobytes()


def _wide(kind: str, data: bytes, width: int) -> np.ndarray:
    return np.frombuffer(data, kind).astype(np.int64).reshape(-1, width)


def usable_vectors(vectors: DataFrame, cfg: ClusteringConfig, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id, vector`` of rows with an id and a vector of the right length without null or non-finite components."""
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(F.col(id_col).isNotNull() & (F.size(vector_col) == cfg.dimension) & finite)
            .select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector")))


def _write_pieces(vectors: DataFrame, cfg: ClusteringConfig, folder: str) -> None:
    """Cut the vectors into pieces of one block and one shard. The first shard also keeps the ids."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, cfg.block_rows):
                batch = whole.slice(at, cfg.block_rows)
                matrix = _scaled(batch.column("vector").flatten().to_numpy().reshape(batch.num_rows, -1), cfg.scale)
                pieces = [_narrow(matrix[:, a:a + cfg.columns]) for a in range(0, cfg.dimension, cfg.columns)]
                ids = batch.column("vec_id").to_numpy().tobytes()
                yield pa.table({"block": [uuid.uuid4().hex] * len(pieces), "shard": pa.array(range(len(pieces)), pa.int32()),
                                "ids": pa.array([ids] + [None] * (len(pieces) - 1), pa.binary()), "kind": [kind for kind, _ in pieces],
                                "data": pa.array([data for _, data in pieces], pa.binary())}).to_batches()[0]

    vectors.mapInArrow(cut, PIECES).write.parquet(folder)


def _partial_distances(pieces: DataFrame, centroids: np.ndarray, cfg: ClusteringConfig) -> DataFrame:
    """Replace each piece's columns by its rows' squared distances to all centroids in these columns."""
    slices = [centroids[:, a:a + cfg.columns] for a in range(0, cfg.dimension, cfg.columns)]

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                c = slices[row["shard"]]
                x = _wide(row["kind"], row["data"], c.shape[1])
                kind, data = _narrow((x ** 2).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c ** 2).sum(axis=1))
                yield pa.RecordBatch.from_pylist([row | {"kind": kind, "data": data}], batch.schema)

    return pieces.mapInArrow(measured, PIECES)


def _added_up(table: pa.Table, clusters: int) -> np.ndarray:
    """Whole distances of a block's rows, from the partial ones of all shards."""
    return sum(_wide(kind.as_py(), data.as_py(), clusters) for kind, data in zip(table.column("kind"), table.column("data")))


def _moved(pieces: DataFrame, centroids: np.ndarray, cfg: ClusteringConfig) -> np.ndarray:
    """One round: assign every row to its nearest centroid, then move each centroid to the floored mean of its rows."""
    clusters = len(centroids)

    def nearest(table: pa.Table) -> pa.Table:
        own = _added_up(table, clusters).argmin(axis=1).astype(np.int32)
        return pa.table({"block": table.column("block")[:1], "own": pa.array([own.tobytes()], pa.binary())})

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, count = np.zeros((clusters, cfg.dimension), np.int64), np.zeros((clusters, cfg.dimension), np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                columns = slice(row["shard"] * cfg.columns, (row["shard"] + 1) * cfg.columns)
                own = np.frombuffer(row["own"], np.int32)
                np.add.at(total[:, columns], own, _wide(row["kind"], row["data"], total[:, columns].shape[1]))
                count[:, columns] += np.bincount(own, minlength=clusters)[:, None]
        cluster, column = np.nonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(cluster), pa.array(column), pa.array(total[cluster, column]), pa.array(count[cluster, column])],
                                         ["cluster", "column", "total", "n"])

    assigned = _partial_distances(pieces, centroids, cfg).groupBy("block").applyInArrow(nearest, "block string, own binary")
    sums = (pieces.drop("ids").join(assigned, "block").mapInArrow(summed, "cluster long, column long, total long, n long")
            .groupBy("cluster", "column").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
    out = centroids.copy()
    for cluster, column, total, n in sums.collect():  # clusters times dimension values, whatever the input
        out[cluster, column] = total // n
    return out


def starting_centroids(vectors: DataFrame, cfg: ClusteringConfig) -> np.ndarray:
    """The vectors whose seeded id hashes are smallest, in that order."""
    first = (vectors.withColumn("hash", F.sha2(F.concat(F.lit(f"{cfg.seed}:"), F.col("vec_id").cast("string")), 256))
             .orderBy("hash", "vector").limit(cfg.clusters).collect())
    return _scaled(np.array([r.vector for r in first]).reshape(len(first), cfg.dimension), cfg.scale)


def cluster_vectors(vectors: DataFrame, cfg: ClusteringConfig = ClusteringConfig(), id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """Assign every vector to one of a few clusters by Lloyd's rounds, all in whole numbers.

    Components count as ``floor(scale * x)``. Returns ``vec_id, cluster, distance`` (squared),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, a digest of the centroid's comma-joined components. Ties go to the smaller
    cluster number and an empty cluster keeps its centroid. Rows without an id, vectors of another
    length and those with a null or non-finite component take no part; rows that repeat an id each
    count. With fewer vectors than clusters each starts one. An empty table gives no rows.
    Components too large for exact distances raise an error.
    """
    spark = vectors.sparkSession
    kept = usable_vectors(vectors, cfg, id_col, vector_col)
    centroids = starting_centroids(kept, cfg)
    if not len(centroids):
        return spark.createDataFrame([], RESULT)
    folder = work_dir(spark, "clustering")
    _write_pieces(kept, cfg, f"{folder}/pieces")
    pieces = spark.read.schema(PIECES).parquet(f"{folder}/pieces")
    for _ in range(cfg.rounds):
        centroids = _moved(pieces, centroids, cfg)
    clusters = len(centroids)

    def labelled(table: pa.Table) -> pa.Table:
        whole = _added_up(table, clusters)
        own = whole.argmin(axis=1)
        ids = next(x.as_py() for x in table.column("ids") if x.is_valid)
        return pa.table({"vec_id": np.frombuffer(ids, np.int64), "cluster": own.astype(np.int32), "distance": whole[np.arange(len(own)), own]})

    _partial_distances(pieces, centroids, cfg).groupBy("block").applyInArrow(
        labelled, "vec_id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    assigned = spark.read.parquet(f"{folder}/assigned")
    digests = spark.createDataFrame([(i, hashlib.sha256(",".join(map(str, c)).encode()).hexdigest()) for i, c in enumerate(centroids.tolist())],
                                    "cluster int, centroid_sha256 string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).withColumn(
        "inertia", F.sum("cluster_inertia").over(Window.partitionBy()))
    return assigned.join(F.broadcast(inertia.join(digests, "cluster")), "cluster").select(*[c.split()[0] for c in RESULT.split(", ")])
