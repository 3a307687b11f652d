"""Tables that streams keep as state, divided by key so that a micro-batch reads only what it touches.

Rows lie in folders by the part of their key. What was stored before the stream began is divided
once; each micro-batch adds its rows under its batch id and reads those of earlier ids, so a
retried batch replaces its own output and never sees it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegraph.streaming.common import _exists, write_batch

#: Parts of a state table. At best a part fills one file, and a micro-batch has fewer keys than parts.
PARTS = 32


class KeyedState:
    """A state table under ``folder`` with rows of ``schema``, divided by the column ``key``."""

    def __init__(self, spark: SparkSession, folder: str, schema: str, key: str, parts: int = PARTS):
        self.spark, self.folder, self.schema, self.key, self.parts = spark, folder.rstrip("/"), schema, key, parts

    def part(self, key: Column | str | None = None) -> Column:
        """The part that a key belongs to."""
        return F.pmod(F.xxhash64(key if key is not None else self.key), F.lit(self.parts)).cast("int")

    def touched(self, rows: DataFrame) -> list[int]:
        """The parts that hold the keys of ``rows``; at most all of them."""
        return sorted(r[0] for r in rows.select(self.part()).distinct().collect())

    def begin(self, stored: DataFrame) -> KeyedState:
        """Divide the rows stored before the stream began, unless an earlier start has done so."""
        if not _exists(self.spark, f"{self.folder}/stored/_SUCCESS"):
            self._divided(stored).write.mode("overwrite").partitionBy("part").parquet(f"{self.folder}/stored")
        return self

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's rows."""
        write_batch(self._divided(rows), f"{self.folder}/added", batch_id, ["part"])

    def _divided(self, rows: DataFrame) -> DataFrame:
        """Rows with their part, brought together by it: few files each, but a busy part is split over tasks."""
        return rows.withColumn("part", self.part()).hint("rebalance", "part")

    def read(self, parts: list[int], before: int) -> DataFrame:
        """Rows of some parts, as stored and as added by batches before ``before``."""
        out = self.spark.createDataFrame([], self.schema)
        for folder, extra in (("stored", "part int"), ("added", "batch int, part int")):
            if _exists(self.spark, f"{self.folder}/{folder}"):
                found = self.spark.read.schema(f"{self.schema}, {extra}").parquet(f"{self.folder}/{folder}").where(F.col("part").isin(parts))
                out = out.unionByName((found.where(F.col("batch") < before) if folder == "added" else found).select(out.columns))
        return out
