"""From raw documents to training sequences: each stage works on all that the one before kept.

``STAGES`` lists the stages in order. A stage takes the session, the documents so far and the
folder of tables, and returns documents with the same columns; the last returns packed
sequences. ``run`` applies them to the table ``documents`` of a folder.

Every stage takes extra columns of any name and hands them on unchanged. A null text counts as an
empty one; rows that repeat or lack a doc_id are judged by their own texts, and an empty table
stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from tastegraph.llm.jaccard_join import jaccard_join, text_key
from tastegraph.llm.line_dedup import LineIndex
from tastegraph.llm.packing import pack
from tastegraph.llm.quality import fit_quality, score_quality
from tastegraph.llm.secret_scan import redact_secrets
from tastegraph.session import work_dir


def _on_texts(docs: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Change texts by ``step``, which sees ``doc_id, text`` and all other columns as one, so that no name clashes.

    All columns come back as they were, but for ``n_chars``: where there is one, it follows the text.
    """
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    done = step(docs.select("doc_id", "text", F.struct(F.lit(0).alias("__row"), *[F.col(f"`{c}`") for c in others]).alias("other_columns")))

    def column(name: str) -> Column:
        if name in ("doc_id", "text"):
            return F.col(name)
        if name == "n_chars":
            return F.length("text").cast(docs.schema[name].dataType).alias(name)
        return F.col("other_columns").getField(name).alias(name)

    return done.select([column(c) for c in docs.columns])


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects: those scored under 0.3."""
    raw = spark.read.parquet(f"{sf_dir}/documents.parquet")
    model = fit_quality(raw, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, model, "__score").where("__score >= 0.3").select(docs.columns)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines that ten or more documents hold."""
    return _on_texts(docs, lambda d: LineIndex.empty(spark, min_docs=10).insert(d).clean(d))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each group of near duplicates: one with the least id.

    Rows are told apart by id and text, so an id may repeat. Rows without a doc_id or without
    words stay, being compared with none.
    """
    own = F.struct(F.col("doc_id").alias("__id"), F.col("text_key").alias("__key"))
    texts = (jaccard_join(docs).rows.where("component is not null")
             .groupBy("component", own.alias("own")).agg(F.count("*").alias("n")))
    first = texts.groupBy("component").agg(F.min("own").alias("first"))
    judged = (texts.join(first, "component").withColumn("__kept", F.col("own") == F.col("first"))
              .where("n > 1 or not __kept").select("own.*", "__kept"))
    rows = docs.withColumn("__text", text_key())
    copy = F.row_number().over(Window.partitionBy("doc_id", "__text").orderBy(*[c for c in docs.columns if c not in ("doc_id", "text")]))
    return (rows.join(judged, (F.col("doc_id") == F.col("__id")) & (F.col("__text") == F.col("__key")), "left")
            .withColumn("__copy", copy).where("__kept is null or (__kept and __copy = 1)").select(docs.columns))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts by their kind."""
    return _on_texts(docs, redact_secrets)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign the texts, one token a byte, to training sequences."""
    return pack(docs)


STAGES = [
    ("quality", keep_good_texts),
    ("shared lines", drop_shared_lines),
    ("near duplicates", keep_one_of_each),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Apply all stages to the documents of a folder, each result written as Parquet and read again.

    The results stay under ``out``, a new folder, by name of the stage: ``secrets`` has the texts that
    the returned sequences point into. By default that folder is made in the shared work area.
    """
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), out or work_dir(spark, "corpus")
    for name, stage in STAGES:
        path = f"{folder}/{name.replace(' ', '_')}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
