"""Removal of lines that many documents share, kept reversible as documents come and go.

The index holds the exact number of documents for every line key, and per shard of keys a
cuckoo filter of the frequent ones. Inserting or deleting documents changes the counts and
moves only those keys in and out of the filters that cross the threshold. To clean
documents, their distinct keys are probed in the filters; only hits are looked up in the
counts.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from tastegraph.llm.cuckoo import CuckooFilter
from tastegraph.session import work_dir

_BLANK = b" \t\n\x0b\x0c\r"


def line_key(line: bytes) -> bytes:
    """16-byte key of a line: blanks stripped at both ends, A-Z lower-cased; empty for a blank line."""
    line = line.strip(_BLANK).lower()
    return xxhash.xxh3_128_digest(line) if line else b""


def _texts(column: pa.Array):
    return ((x or b"") for x in column.cast(pa.large_binary()).to_pylist())


def _document_keys(docs: DataFrame) -> DataFrame:
    """``doc_id, key`` for every distinct line key of every document."""
    def keys(batches):
        for batch in batches:
            found = [list({k for k in map(line_key, text.split(b"\n")) if k}) for text in _texts(batch.column("text"))]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)),
                                              pa.array([k for x in found for k in x], pa.binary())], ["doc_id", "key"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        keys, "doc_id long, key binary")


def _hashes(column: pa.ChunkedArray) -> np.ndarray:
    """First half of each key."""
    return np.frombuffer(b"".join(column.to_pylist()), np.uint64)[::2]


def _shard(shards: int) -> F.Column:
    return F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")


@dataclasses.dataclass(frozen=True)
class LineIndex:
    """Line keys of a set of documents: exact counts and filters of the frequent keys.

    ``counts`` has ``key, n_docs``; ``filters`` has ``shard, packed``. An index is never changed
    in place: ``insert`` and ``delete`` write the next one to the shared work folder. Once there
    are twice the keys that ``shards`` were made for, or more frequent keys than the filters have
    ``room`` for, the filters are built anew from the counts.
    """

    counts: DataFrame
    filters: DataFrame
    min_docs: int
    shard_keys: int
    shards: int = 0
    room: int = 0

    @classmethod
    def empty(cls, spark: SparkSession, min_docs: int = 10, shard_keys: int = 1_000_000) -> "LineIndex":
        """Index of no documents; ``shard_keys`` is about how many distinct lines a task looks up at a time."""
        return cls(spark.createDataFrame([], "key binary, n_docs long"),
                   spark.createDataFrame([], "shard int, packed binary"), min_docs, shard_keys)

    def insert(self, docs: DataFrame) -> "LineIndex":
        """Index with these documents added. Takes ``doc_id, text``; each row is a document."""
        return self._moved(docs, 1)

    def delete(self, docs: DataFrame) -> "LineIndex":
        """Index without these documents, which must have been inserted with the same texts."""
        return self._moved(docs, -1)

    def _moved(self, docs: DataFrame, sign: int) -> "LineIndex":
        spark, folder = docs.sparkSession, work_dir(docs.sparkSession, "line-index")
        delta = _document_keys(docs).groupBy("key").agg((sign * F.count("*")).alias("delta"))
        both = (self.counts.withColumn("delta", F.lit(0).cast("long"))
                .unionByName(delta.withColumn("n_docs", F.lit(0).cast("long")))
                .groupBy("key").agg(F.sum("n_docs").alias("before"), F.sum("delta").alias("delta")))
        (both.select("key", (F.col("before") + F.col("delta")).alias("n_docs"), "before")
         .where("n_docs > 0 or before > 0").write.parquet(f"{folder}/counts"))
        moved = spark.read.parquet(f"{folder}/counts")
        present, frequent = F.col("n_docs") > 0, F.col("n_docs") >= self.min_docs
        n_keys, n_frequent = moved.agg(F.count_if(present), F.count_if(frequent)).first()
        shards, room, held = self.shards, self.room, self.filters
        if n_keys > 2 * shards * self.shard_keys or n_frequent > room or not shards:
            cores = spark.sparkContext.defaultParallelism
            shards, room, held = max(cores, 1 + n_keys // self.shard_keys), 2 * n_frequent, self.filters.limit(0)
            moved_before = F.lit(0)
        else:
            moved_before = F.col("before")
        change = (moved.withColumn("change", (F.col("n_docs") >= self.min_docs).cast("int")
                                   - (moved_before >= self.min_docs).cast("int"))
                  .where("change <> 0").select(_shard(shards), "key", "change"))

        def update(key: tuple, held: pa.Table, changes: pa.Table) -> pa.Table:
            hashes, signs = _hashes(changes.column("key")), changes.column("change").to_numpy()
            packed = held.column("packed").to_pylist()
            own = CuckooFilter.loads(packed[0]) if packed else CuckooFilter.sized(2 * len(hashes))
            own.delete(hashes[signs < 0])
            own.insert(hashes[signs > 0])
            return pa.table({"shard": pa.array([key[0].as_py()], pa.int32()), "packed": [own.dumps()]})

        (held.groupBy("shard").cogroup(change.groupBy("shard"))
         .applyInArrow(update, "shard int, packed binary").write.parquet(f"{folder}/filters"))
        return dataclasses.replace(self, counts=moved.where(present).select("key", "n_docs"),
                                   filters=spark.read.parquet(f"{folder}/filters"), shards=shards, room=room)

    def frequent(self, keys: DataFrame) -> DataFrame:
        """Those of the keys (column ``key``) that at least ``min_docs`` documents hold, each once."""
        def probe(key: tuple, asked: pa.Table, held: pa.Table) -> pa.Table:
            packed = held.column("packed").to_pylist()
            if not packed or not asked.num_rows:
                return asked.select(["key"])[:0]
            return asked.select(["key"]).filter(pa.array(CuckooFilter.loads(packed[0]).contains(_hashes(asked.column("key")))))

        hits = (keys.select("key").distinct().select("key", _shard(max(1, self.shards))).groupBy("shard")
                .cogroup(self.filters.groupBy("shard")).applyInArrow(probe, "key binary"))
        return hits.join(self.counts.where(F.col("n_docs") >= self.min_docs), "key").select("key")

    def clean(self, docs: DataFrame) -> DataFrame:
        """Documents without their frequent lines.

        All columns stay; ``text`` holds the other lines joined by newlines, and ``n_lines``
        (before) and ``n_dropped`` are added, replacing columns of those names. A null or empty
        text is one empty line and becomes an empty text; blank lines are never frequent. Rows
        that repeat or lack a doc_id are cleaned by their own lines.
        """
        keys = _document_keys(docs)
        dropped = (keys.join(self.frequent(keys), "key").groupBy(F.col("doc_id").alias("__id"))
                   .agg(F.collect_set("key").alias("__keys")))
        docs = docs.drop("n_lines", "n_dropped").withColumn("text", F.col("text").cast("string"))
        schema = T.StructType(docs.schema.fields + [T.StructField("n_lines", T.LongType()),
                                                    T.StructField("n_dropped", T.LongType())])

        def cleaned(batches):
            for batch in batches:
                texts, lines, gone = [], [], []
                for text, drop in zip(_texts(batch.column("text")), batch.column("__keys").to_pylist()):
                    own = text.split(b"\n")
                    drop = set(drop or ())
                    kept = [x for x in own if line_key(x) not in drop] if drop else own
                    texts.append(b"\n".join(kept))
                    lines.append(len(own))
                    gone.append(len(own) - len(kept))
                new = {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(lines, pa.int64()),
                       "n_dropped": pa.array(gone, pa.int64())}
                yield pa.RecordBatch.from_arrays(
                    [new[n] if n in new else batch.column(n) for n in schema.names], schema.names)

        return docs.join(dropped, F.col("doc_id").cast("long").eqNullSafe(F.col("__id")), "left").drop("__id").mapInArrow(
            cleaned, schema)
