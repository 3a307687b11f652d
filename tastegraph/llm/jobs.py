"""The operators of this subpackage wired to a folder of tables: ``job(spark, base)``."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from tastegraph.llm import warc
from tastegraph.llm.bpe import decode, encode
from tastegraph.llm.clustering import cluster_vectors
from tastegraph.llm.exact_topk import exact_top_k
from tastegraph.llm.jaccard_join import jaccard_components
from tastegraph.llm.line_dedup import LineIndex
from tastegraph.llm.neighbours import nearest_neighbours
from tastegraph.llm.packing import pack
from tastegraph.llm.quality import fit_quality, score_quality
from tastegraph.llm.resampling import resample
from tastegraph.llm.samples import held_out
from tastegraph.llm.secret_scan import BASE_RULES, find_secrets, span_list
from tastegraph.llm.toxicity import fit_toxicity, score_toxicity
from tastegraph.session import work_dir


def _table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base}/{name}.parquet")


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Component of near-duplicate documents that each document belongs to."""
    return jaccard_components(_table(spark, base, "documents"))


def top_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The ten highest inner products of every hundredth embedding, exact on whole numbers."""
    vectors = _table(spark, base, "embeddings")
    return exact_top_k(vectors.where("vec_id % 100 = 0"), vectors, k=10, scale=1024)


def nearest_embeddings(spark: SparkSession, base: str) -> DataFrame:
    """The twenty nearest embeddings of every twentieth embedding."""
    vectors = _table(spark, base, "embeddings")
    return nearest_neighbours(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def token_round_trip(spark: SparkSession, base: str, rank_file: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them.

    ``rank_file`` defaults to ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names.
    """
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    tokens = encode(_table(spark, base, "documents").select("doc_id", "text"), rank_file).drop("text")
    return decode(tokens, rank_file).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def shared_lines_removed(spark: SparkSession, base: str) -> DataFrame:
    """What stays of every document without the lines that ten or more documents hold."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return LineIndex.empty(spark, min_docs=10).insert(docs).clean(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def secret_spans(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document: counts of the basic kinds, their digest and all spans."""
    found = find_secrets(_table(spark, base, "documents").select("doc_id", "text"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    basic = F.filter("secrets", lambda s: s["rank"] < len(BASE_RULES))
    return found.select("doc_id", *[count(r.kind) for r in BASE_RULES], F.sha2(span_list(basic), 256).alias("base_sha256"), span_list(F.col("secrets")).alias("spans"))


def _verdicts(scored: DataFrame, least: float) -> DataFrame:
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= least).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Chance of good quality for every document, learnt from the labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return _verdicts(score_quality(docs, fit_quality(docs, _table(spark, base, "labels"))), 0.3)


def toxicity_scores(spark: SparkSession, base: str) -> DataFrame:
    """Chance of toxic content for every document, learnt from the labelled ones."""
    docs = _table(spark, base, "documents").select("doc_id", "text")
    return _verdicts(score_toxicity(docs, fit_toxicity(docs, _table(spark, base, "labels"))), 0.5)


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """All documents packed into sequences of 512 to 4096 tokens, one token a byte."""
    return pack(_table(spark, base, "documents"))


def resampled_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its rank if it is among the quarter drawn."""
    return resample(_table(spark, base, "documents"), _table(spark, base, "benchmark"))


def embedding_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Cluster of every embedding after three rounds from sixteen seeded starts."""
    return cluster_vectors(_table(spark, base, "embeddings"))


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Write all pages to web archives that keep each payload once, and report what is read back."""
    folder = work_dir(spark, "web-archive")
    warc.write_archives(warc.mark_revisits(warc.page_records(_table(spark, base, "pages"))), f"{folder}/archives")
    (warc.read_archives(spark, f"{folder}/archives")
     .select("record_id", "record_type", "refers_to", F.octet_length("payload").cast("long").alias("payload_bytes"),
             F.sha1("payload").alias("payload_digest")).write.parquet(f"{folder}/headers"))

    def page(record: str) -> Column:
        return F.expr(f"try_cast(regexp_extract({record}, '(-?[0-9]+)>$', 1) as long)")

    return warc.resolve_revisits(spark.read.parquet(f"{folder}/headers"), ["payload_bytes", "payload_digest"]).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to"))
