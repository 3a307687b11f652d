"""Toxicity by compression: windows that a dictionary of toxic text shortens more than one of ordinary text.

Two zstandard dictionaries are trained on labelled documents: one holds the commonest words of
ordinary text, the other the same words after passages that toxic documents repeat and ordinary
ones hardly use. Such a passage is a stretch of characters, so a root in many words or a phrase
of several counts as well as a word. Every text is cut into windows of a few words, each
compressed with both dictionaries; how often and how far the lengths differ gives the score,
with weights calibrated on the labelled documents.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, functions as F, types as T

from tastegraph.llm.jaccard_join import jaccard_components
from tastegraph.llm.samples import labelled_sample
from tastegraph.session import work_dir

#: Bytes of the shortest stretch that dictionaries are searched for.
GRAM = 6
#: Words of a window, and words from one window's start to the next; windows share one word.
WINDOW, STEP = 6, 5
#: Both dictionaries end with this and every window starts with it, so that both pay for a first match.
MARK = b"\n0123456789abcdef\n"
_MEASURES = 8


def plain(text: str | None) -> bytes:
    """Lower-case text with single spaces, also around it."""
    return b" " + b" ".join((text or "").lower().encode().split()) + b" "


def grams(text: bytes) -> np.ndarray:
    """Every stretch of GRAM bytes, as a number."""
    data = np.frombuffer(text, np.uint8).astype(np.int64)
    return sum(data[i:len(data) - GRAM + 1 + i] << 8 * i for i in range(GRAM)) if len(data) >= GRAM else np.zeros(0, np.int64)


def _compressor(passages: list[bytes]) -> zstandard.ZstdCompressor:
    content = zstandard.ZstdCompressionDict(b"\n".join([b"", *passages, MARK]), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=content, compression_params=zstandard.ZstdCompressionParameters(
        window_log=18, chain_log=16, hash_log=16, search_log=3, min_match=GRAM, target_length=64,
        strategy=zstandard.STRATEGY_GREEDY, write_content_size=False, write_dict_id=False))


@dataclasses.dataclass
class ToxicityModel:
    """Contents of both dictionaries, most useful last, and the calibration of the score."""

    toxic: list[bytes]
    ordinary: list[bytes]
    weights: np.ndarray = dataclasses.field(default_factory=lambda: np.zeros(_MEASURES + 1))

    def measures(self):
        """A function from texts to a row of numbers each."""
        toxic, ordinary = _compressor(self.toxic), _compressor(self.ordinary)

        def lengths(compressor: zstandard.ZstdCompressor, windows: list[bytes]) -> np.ndarray:
            out = compressor.multi_compress_to_buffer(windows)
            return np.fromiter((len(out[i]) for i in range(len(windows))), np.int64, len(windows))

        def measure(text: str | None) -> np.ndarray:
            words, saved = plain(text).split(), []
            for at in range(0, max(1, len(words)), 10_000 * STEP):
                part = [MARK + b" " + b" ".join(words[a:a + WINDOW]) + b" " for a in range(at, max(at + 1, min(len(words), at + 10_000 * STEP)), STEP)]
                saved.append(lengths(ordinary, part) - lengths(toxic, part))
            saved = np.concatenate(saved)
            hits = np.sort(saved[saved > 0])[::-1]
            return np.array([min(16, saved.max()) / 4, hits[:3].sum() / 12, np.log1p(len(hits)), min(1, 5 * len(hits) / len(saved)),
                             np.log1p(len(saved)) / 4, len(hits) > 0, saved.mean(), min(1, 20 * hits.sum() / 16 / len(saved))])

        return measure

    def score(self, measured: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(measured @ self.weights[1:] + self.weights[0], -30, 30)))


def _one_of_each(sample: DataFrame) -> DataFrame:
    """The sample with one document of each group of near duplicates: the one with the least id."""
    folder = work_dir(sample.sparkSession, "toxicity")
    least = jaccard_components(sample).where("doc_id = component_id").select("doc_id").distinct()
    sample.join(least, "doc_id").dropDuplicates(["doc_id"]).write.parquet(folder)
    return sample.sparkSession.read.parquet(folder)


def _gram_uses(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """``gram, docs, uses``: documents with each gram and its uses, of which one document adds 50 at most."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text").to_pylist():
                own, uses = np.unique(grams(plain(text)), return_counts=True)
                if wanted is not None:
                    known = np.isin(own, wanted, assume_unique=True)
                    own, uses = own[known], uses[known]
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.array(np.minimum(uses, 50))], ["gram", "uses"])

    return (texts.select("text").mapInArrow(counted, "gram long, uses long")
            .groupBy("gram").agg(F.count("*").alias("docs"), F.sum("uses").alias("uses")))


def telling_passages(toxic: DataFrame, ordinary: DataFrame, passages: int, ratio: float) -> list[bytes]:
    """Stretches of toxic text whose grams are ``ratio`` times as frequent there as in ordinary text, rarest first.

    A gram must occur in one in a hundred toxic documents, and in three. What reaches the driver
    is at most a hundred times the grams of a document, and ``passages`` stretches.
    """
    def size(texts: DataFrame) -> tuple[int, int]:
        n, total = texts.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
        return n, total or 0

    (n_toxic, toxic_bytes), (_, ordinary_bytes) = size(toxic), size(ordinary)
    often = {r.gram: r.uses for r in _gram_uses(toxic).where(F.col("docs") >= max(3, 0.01 * n_toxic)).collect()}
    plainly = {r.gram: r.uses for r in _gram_uses(ordinary, np.array(sorted(often), np.int64)).collect()}
    telling = np.array(sorted(g for g, n in often.items() if n * (ordinary_bytes + 1) > ratio * (plainly.get(g, 0) + 1) * toxic_bytes), np.int64)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in map(plain, batch.column("text").to_pylist()):
                edge = np.flatnonzero(np.diff(np.concatenate(([False], np.isin(grams(text), telling), [False]))))
                found = sorted({text[a:b + GRAM - 1] for a, b in zip(edge[::2], edge[1::2])})
                yield pa.RecordBatch.from_arrays([pa.array(found, pa.binary())], ["passage"])

    rows = (toxic.select("text").mapInArrow(stretches, "passage binary").groupBy("passage").count()
            .orderBy(F.desc("count"), "passage").limit(passages).collect())
    chosen, held = [], b""
    for passage in (bytes(r.passage) for r in rows):
        if passage not in held:
            chosen.append(passage)
            held += b"\n" + passage
    return chosen[::-1]


def common_words(texts: DataFrame, words: int) -> list[bytes]:
    """The words that most documents hold, commonest last."""
    held = texts.select(F.explode(F.array_distinct(F.split(F.lower("text"), r"\s+"))).alias("word")).where("word <> ''")
    return [b" " + r.word.encode() for r in held.groupBy("word").count().orderBy(F.desc("count"), "word").limit(words).collect()][::-1]


def fit_toxicity(documents: DataFrame, labels: DataFrame, label: str = "toxic", rows: int = 20_000, passages: int = 500,
                 words: int = 1500, ratio: float = 10) -> ToxicityModel:
    """Train both dictionaries and calibrate the score on at most ``rows`` labelled documents.

    Near duplicates in the sample count once. Without labels every text scores one half.
    """
    sample = _one_of_each(labelled_sample(documents, labels, label, rows))
    toxic, ordinary = sample.where("label > 0.5"), sample.where("label <= 0.5")
    common = common_words(ordinary, words)
    model = ToxicityModel(telling_passages(toxic, ordinary, passages, ratio) + common, common)

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.measures()
        for batch in batches:
            found = [measure(t).tolist() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(found, pa.list_(pa.float64())), batch.column("label")], ["found", "label"])

    found = sorted((r.found, r.label) for r in sample.select("text", "label").mapInArrow(measured, "found array<double>, label double").collect())
    if found:
        x = np.column_stack([np.ones(len(found)), np.array([m for m, _ in found])])
        y = np.array([label for _, label in found])
        for _ in range(30):  # Newton steps of a logistic regression with a small ridge
            p = 1 / (1 + np.exp(-np.clip(x @ model.weights, -30, 30)))
            slope = x.T @ (p - y) + 0.1 * model.weights
            model.weights -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(x.shape[1]), slope)
    return model


def score_toxicity(documents: DataFrame, model: ToxicityModel, score_col: str = "score") -> DataFrame:
    """Add the chance that a whole text is toxic.

    Only ``text`` is looked at. All columns stay, but one named ``score_col`` is replaced; a
    null or empty text gets a score too, and an empty table stays empty.
    """
    source = documents.withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([f for f in source.schema.fields if f.name != score_col] + [T.StructField(score_col, T.DoubleType())])

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        measure = model.measures()
        for batch in batches:
            found = np.array([measure(t) for t in batch.column("text").to_pylist()]).reshape(-1, _MEASURES)
            new = pa.array(model.score(found))
            yield pa.RecordBatch.from_arrays([new if n == score_col else batch.column(n) for n in schema.names], schema.names)

    return source.mapInArrow(scored, schema)
