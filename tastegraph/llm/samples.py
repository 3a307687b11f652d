"""Bounded samples of labelled documents to fit classifiers on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from tastegraph.session import work_dir


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one in five, by the CRC-32 of its id as text."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def labelled_sample(documents: DataFrame, labels: DataFrame, label: str, rows: int) -> DataFrame:
    """``doc_id, text, label`` of at most ``rows`` labelled documents that are not held out.

    Which rows are taken depends on a hash of their ids only. The ids are broadcast to the
    scan of ``documents``, their number being bounded by ``rows``; the sample is written to
    the shared work folder.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
              .select("doc_id", F.col(label).cast("double").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(rows))
    folder = work_dir(documents.sparkSession, "labelled-sample")
    (documents.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
     .join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "label").write.parquet(folder))
    return documents.sparkSession.read.parquet(folder)
