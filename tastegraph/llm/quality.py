"""Text quality by a factorisation machine over hashed words and statistics of a text's structure.

Besides a weight, every feature has a short vector; the product of two vectors weighs the
pair of features. The sum over all pairs comes from sums and sums of squares, so a text is
scored in time linear in its number of distinct features.
"""

from __future__ import annotations

import dataclasses

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F, types as T

from tastegraph.llm.samples import labelled_sample
from tastegraph.llm.shingles import text_chunks, word_hashes

WORDS = 1 << 12
_KINDS = ("upper", "lower", "digit", "blank", "newline", "mark")


def _kind_table() -> np.ndarray:
    table = np.zeros((256, len(_KINDS)))
    for b in range(256):
        c = chr(b)
        kind = ("newline" if c == "\n" else "blank" if c.isspace() else "digit" if "0" <= c <= "9" else
                "upper" if "A" <= c <= "Z" else "lower" if b >= 128 or "a" <= c <= "z" else "mark")
        table[b, _KINDS.index(kind)] = 1
    return table


_KIND_OF = _kind_table()
#: Shares of six kinds of characters, of the commonest mark, of distinct and of repeated words; word and text length.
STATISTICS = len(_KINDS) + 5


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Features of texts laid end to end.

    Returns word features as (text, bucket, value), the values of a text having a norm of 1,
    and a row of structure statistics for each text.
    """
    words, first = word_hashes(data, offsets)
    n = np.diff(first)
    text = np.repeat(np.arange(len(n)), n)
    pairs, counts = np.unique(text * WORDS + (words >> np.uint64(52)).astype(np.int64), return_counts=True)
    rows, buckets, values = pairs // WORDS, pairs % WORDS, np.log1p(counts)
    values = values / np.sqrt(np.bincount(rows, values**2, len(n)))[rows]
    same = np.concatenate((words[1:] == words[:-1], [False])) if len(words) else np.zeros(0, bool)
    repeated = np.bincount(text, same, len(n)) / np.maximum(n, 1)
    histogram = np.stack([np.bincount(data[a:b], minlength=256) for a, b in zip(offsets[:-1], offsets[1:])])
    size = np.maximum(np.diff(offsets), 1)
    marks = (histogram * _KIND_OF[:, _KINDS.index("mark")]).max(axis=1) / size
    distinct = np.bincount(rows, minlength=len(n)) / np.maximum(np.minimum(n, WORDS), 1)
    return rows, buckets, values, np.column_stack([histogram @ _KIND_OF / size[:, None], marks, distinct, repeated,
                                                   np.log1p(size / np.maximum(n, 1)), np.log1p(size)])


@dataclasses.dataclass
class FactorisationMachine:
    """Weights of word buckets and statistics, ``factors`` numbers each for their pairs."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray
    mean: np.ndarray
    deviation: np.ndarray

    def _inputs(self, rows, buckets, values, statistics):
        """All features as (text, feature, value), in order of text."""
        scaled = np.clip((statistics - self.mean) / self.deviation, -4, 4) / np.sqrt(STATISTICS)
        n = len(statistics)
        at = np.concatenate((rows, np.repeat(np.arange(n), STATISTICS)))
        order = np.argsort(at, kind="stable")
        return (at[order], np.concatenate((buckets, np.tile(np.arange(WORDS, WORDS + STATISTICS), n)))[order],
                np.concatenate((values, scaled.ravel()))[order])

    def _sums(self, at, feature, value):
        """Per text: the linear sum, the sum of value times vector, and the score."""
        first = np.searchsorted(at, np.arange(at[-1] + 1))
        part = self.vectors[feature] * value[:, None]
        linear = np.add.reduceat(self.weights[feature] * value, first)
        total = np.add.reduceat(part, first)
        return part, total, self.bias + linear + 0.5 * (total**2 - np.add.reduceat(part**2, first)).sum(axis=1)

    def score(self, rows, buckets, values, statistics) -> np.ndarray:
        """Chance of label 1 for each text."""
        return 1 / (1 + np.exp(-np.clip(self._sums(*self._inputs(rows, buckets, values, statistics))[2], -30, 30)))

    @classmethod
    def fit(cls, texts: list[tuple[np.ndarray, np.ndarray, np.ndarray]], labels: np.ndarray, factors: int = 4,
            epochs: int = 12, batch: int = 256, rate: float = 0.02, shrink: float = 1e-5) -> "FactorisationMachine":
        """Fit by Adam on (buckets, values, statistics) of each text."""
        draw = np.random.default_rng(7)
        table = np.stack([s for _, _, s in texts])
        size = WORDS + STATISTICS
        share = np.clip(labels.mean(), 0.01, 0.99)
        fm = cls(float(np.log(share / (1 - share))), np.zeros(size), draw.normal(0, 0.05, (size, factors)),
                 table.mean(axis=0), table.std(axis=0) + 1e-6)
        moments = [np.zeros((size, factors + 1)), np.zeros((size, factors + 1))]
        step = 0
        for _ in range(epochs):
            order = draw.permutation(len(texts))
            for chosen in (order[i:i + batch] for i in range(0, len(order), batch)):
                own = [texts[i] for i in chosen]
                at, feature, value = fm._inputs(np.repeat(np.arange(len(own)), [len(b) for b, _, _ in own]),
                                                np.concatenate([b for b, _, _ in own]).astype(np.int64),
                                                np.concatenate([v for _, v, _ in own]), table[chosen])
                part, total, score = fm._sums(at, feature, value)
                wrong = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - labels[chosen]) / len(chosen)
                slope = np.column_stack([wrong[at] * value, (wrong[at] * value)[:, None] * (total[at] - part)])
                slope = np.column_stack([np.bincount(feature, s, size) for s in slope.T])
                slope += shrink * np.column_stack([fm.weights, fm.vectors])
                step += 1
                moments[0] += 0.1 * (slope - moments[0])
                moments[1] += 0.01 * (slope**2 - moments[1])
                move = rate * (moments[0] / (1 - 0.9**step)) / (np.sqrt(moments[1] / (1 - 0.99**step)) + 1e-8)
                fm.weights -= move[:, 0]
                fm.vectors -= move[:, 1:]
                fm.bias -= rate * wrong.sum()
        return fm


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", rows: int = 10_000) -> FactorisationMachine:
    """Fit on at most ``rows`` labelled documents; without labels every text scores one half."""
    def extract(batches):
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                own, buckets, values, statistics = features(data, offsets)
                cuts = np.searchsorted(own, np.arange(len(statistics) + 1))
                packed = [(buckets[a:b].astype(np.uint16).tobytes(), values[a:b].astype(np.float32).tobytes(), s.tobytes())
                          for a, b, s in zip(cuts[:-1], cuts[1:], statistics)]
                yield pa.RecordBatch.from_arrays([*(pa.array(x, pa.binary()) for x in zip(*packed)),
                                                  batch.column("label").slice(at, len(packed))], ["b", "v", "s", "label"])

    sample = labelled_sample(documents, labels, label, rows).select("text", "label")
    found = sample.mapInArrow(extract, "b binary, v binary, s binary, label double").toArrow().to_pydict()
    if not found["label"]:
        size = WORDS + STATISTICS
        return FactorisationMachine(0.0, np.zeros(size), np.zeros((size, 1)), np.zeros(STATISTICS), np.ones(STATISTICS))
    texts = sorted(zip(found["b"], found["v"], found["s"], found["label"]))
    return FactorisationMachine.fit([(np.frombuffer(b, np.uint16), np.frombuffer(v, np.float32).astype(float), np.frombuffer(s))
                                     for b, v, s, _ in texts], np.array([x[3] for x in texts]))


def score_quality(documents: DataFrame, model: FactorisationMachine, score_col: str = "score") -> DataFrame:
    """Add the chance that a whole text is of good quality.

    Only ``text`` is looked at. All columns stay, but one named ``score_col`` is replaced; a
    null or empty text gets a score too, and an empty table stays empty.
    """
    source = documents.withColumn("text", F.col("text").cast("string"))
    schema = T.StructType([f for f in source.schema.fields if f.name != score_col] + [T.StructField(score_col, T.DoubleType())])

    def scored(batches):
        for batch in batches:
            scores = [model.score(*features(data, offsets)) for _, data, offsets in text_chunks(batch.column("text"))]
            new = pa.array(np.concatenate(scores) if scores else np.zeros(0))
            yield pa.RecordBatch.from_arrays([new if n == score_col else batch.column(n) for n in schema.names], schema.names)

    return source.mapInArrow(scored, schema)
