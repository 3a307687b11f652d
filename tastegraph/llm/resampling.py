"""Importance resampling: draw documents whose words and word pairs resemble those of target texts.

Features are all runs of one or two consecutive words, hashed to buckets by CRC-32. A bucket's
gain says how much likelier the target texts use it than the documents do; a document's weight is
the mean gain of its features. Adding Gumbel noise to the weights and taking the highest sums
draws without replacement in proportion to the exponential weights.

The CRC-32 of every feature comes from one table: what a byte adds to the checksum depends only
on its value and on its distance from the feature's end. The entries of a feature's bytes are
combined by exclusive or over its span, then with a constant for its length.
"""

from __future__ import annotations

import dataclasses
import math
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from tastegraph.session import work_dir

#: Distances from the end that the table covers; longer features are folded from blocks of this many bytes.
BLOCK = 64
#: Bytes of text hashed at a time; bounds a task's memory, but for a single longer text.
PIECE_BYTES = 1 << 20


@dataclasses.dataclass(frozen=True)
class ResamplingConfig:
    """``buckets`` of the feature hash, the share to draw, the least words of a drawn document, the noise's seed."""

    buckets: int = 10_000
    percent: int = 25
    least_words: int = 20
    seed: int = 7


@cache
def position_table() -> np.ndarray:
    """What each byte value adds to a CRC-32, by distance from the end: ``table[distance, byte]``."""
    return np.array([[zlib.crc32(bytes([b]) + bytes(d)) ^ zlib.crc32(bytes(d + 1)) for b in range(256)]
                     for d in range(BLOCK)], np.uint32)


@cache
def _shift_table(level: int) -> np.ndarray:
    """Where ``BLOCK * 2**level`` more bytes move each byte of a checksum: ``table[place, byte]``."""
    if level:
        half = _shift_table(level - 1)
        return _shifted(_shifted(np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None], half), half)
    # A checksum moves on like the four bytes whose own checksum it is, so those past the table's end are taken bit by bit.
    state = np.arange(256, dtype=np.uint32) << np.arange(0, 32, 8, dtype=np.uint32)[:, None]
    for _ in range(8 * BLOCK):
        state = (state >> 1) ^ np.where(state & 1, np.uint32(0xEDB88320), np.uint32(0))
    return state


def _shifted(state: np.ndarray, table: np.ndarray) -> np.ndarray:
    return (table[0][state & 255] ^ table[1][state >> 8 & 255] ^ table[2][state >> 16 & 255] ^ table[3][state >> 24])


@cache
def _length_constant(length: int) -> int:
    return zlib.crc32(bytes(length))


def span_checksums(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of each span of ``data``, a byte array. Spans may overlap, but none is empty."""
    if not len(starts):
        return np.zeros(0, np.uint32)
    lengths = ends - starts
    blocks = -(-lengths // BLOCK)
    owner = np.repeat(np.arange(len(starts)), blocks)
    from_end = np.repeat(np.cumsum(blocks), blocks) - 1 - np.arange(len(owner))  # 0 is a span's last block
    block_ends = ends[owner] - BLOCK * from_end
    sizes = np.minimum(BLOCK, block_ends - starts[owner])
    stops = np.cumsum(sizes)
    distance = np.repeat(stops, sizes) - 1 - np.arange(stops[-1])
    own = position_table()[distance, data[np.repeat(block_ends, sizes) - 1 - distance]]
    state = np.bitwise_xor.reduceat(own, stops - sizes)
    level = 0
    while len(state) > len(starts):  # neighbouring blocks of a span merge, the earlier one moved past the later
        odd = from_end % 2 == 1
        state[odd] = _shifted(state[odd], _shift_table(level))
        from_end //= 2
        first = np.flatnonzero(np.append(True, (owner[1:] != owner[:-1]) | (from_end[1:] != from_end[:-1])))
        state, owner, from_end = np.bitwise_xor.reduceat(state, first), owner[first], from_end[first]
        level += 1
    different, which = np.unique(lengths, return_inverse=True)
    return state ^ np.array([_length_constant(int(n)) if n < 4096 else zlib.crc32(bytes(n)) for n in different], np.uint32)[which]


#: Bytes that belong to words once A-Z are lower-case: digits, letters and all of other alphabets.
_IN_WORD = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def feature_buckets(texts: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every feature, the number of the text it is from, and the number of words of each text."""
    data = _LOWER[np.frombuffer(b" ".join([b"", *texts, b""]), np.uint8)]
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    edge = np.flatnonzero(np.diff(_IN_WORD[data])) + 1
    starts, ends = edge[::2], edge[1::2]
    text = np.searchsorted(text_ends, starts, side="right")
    # The words again with single spaces between, so that a pair of words is one span.
    lengths = ends - starts
    new_starts = np.cumsum(lengths + 1) - lengths - 1
    joined = np.full(int((lengths + 1).sum()), 32, np.uint8)
    joined[np.repeat(new_starts - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())] = data[_IN_WORD[data]]
    new_ends = new_starts + lengths
    pair = np.flatnonzero(text[1:] == text[:-1])
    found = span_checksums(joined, np.append(new_starts, new_starts[pair]), np.append(new_ends, new_ends[pair + 1]))
    return (found % np.uint32(buckets)).astype(np.int64), np.append(text, text[pair]), np.bincount(text, minlength=len(texts))


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Rows with their texts, about PIECE_BYTES at a time."""
    for batch in batches:
        texts = [t or b"" for t in batch.column("text").to_pylist()]
        at, size = 0, 0
        for i, text in enumerate(texts):
            size += len(text)
            if size >= PIECE_BYTES or i == len(texts) - 1:
                yield batch.slice(at, i + 1 - at), texts[at:i + 1]
                at, size = i + 1, 0


def bucket_counts(texts: DataFrame, buckets: int) -> np.ndarray:
    """How many features of all texts fall in each bucket. Only these ``buckets`` sums reach the driver."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for _, own in _pieces(batches):
            total += np.bincount(feature_buckets(own, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    rows = texts.select(F.col("text").cast("binary").alias("text")).mapInArrow(counted, "bucket long, n long")
    for bucket, n in rows.groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's share in the target to that in the source, both smoothed by one."""
    n_source, n_target = float(source.sum() + len(source)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1.0) * n_source / ((s + 1.0) * n_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def importance_weights(documents: DataFrame, gains: np.ndarray, id_col: str = "doc_id") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of each document; the weight is the floored mean gain of its features."""
    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in _pieces(batches):
            bucket, text, n_words = feature_buckets(texts, len(gains))
            n = np.bincount(text, minlength=len(texts))
            total = np.zeros(len(texts), np.int64)
            np.add.at(total, text, gains[bucket])
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.array(n_words), pa.array(n), pa.array(total // np.maximum(n, 1))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    return (documents.select(F.col(id_col).cast("long").alias(id_col), F.col("text").cast("binary").alias("text"))
            .mapInArrow(weighed, "doc_id long, n_words long, n_features long, weight long"))


def noisy_score(weight: str, id_col: str, seed: int) -> F.Column:
    """The weight plus Gumbel noise in thousandths, drawn from a hash of seed and id, so that a rerun draws the same."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.col(weight) + F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))


def _ranked(scored: DataFrame, eligible: F.Column, percent: int) -> DataFrame:
    """Add ``rank`` to the highest scores among eligible rows, ties to smaller ids.

    Scores are whole numbers in a narrow range, so a count of rows for each score, a small table,
    tells where the draw ends and how many rows stand before each score. Only rows of one score
    are then put in order together.
    """
    per_score = scored.where(eligible).groupBy("score").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    draw = F.floor(percent * F.sum("n").over(Window.partitionBy()) / 100)
    limits = per_score.select(F.col("score").alias("own"), before.alias("before"), draw.cast("long").alias("draw")).where("before < draw")
    near = scored.join(F.broadcast(limits), eligible & (F.col("score") == F.col("own")), "left").drop("own")
    in_reach = near.where("before is not null")
    place = F.col("before") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    return (in_reach.withColumn("rank", F.when(place <= F.col("draw"), place))
            .unionByName(near.where("before is null").withColumn("rank", F.lit(None).cast("long"))).drop("before", "draw"))


def resample(documents: DataFrame, target: DataFrame, cfg: ResamplingConfig = ResamplingConfig()) -> DataFrame:
    """Draw a share of the documents by their likeness to the texts of ``target``.

    Returns ``doc_id, n_features, weight, score, rank`` for every row of ``documents``; ``rank`` is
    null where a row isn't drawn. Null and empty texts have no features and weight 0. Rows without
    an id have no score and are never drawn; of rows that repeat an id each counts. Only ``doc_id``
    and ``text`` are looked at. Empty tables are allowed.
    """
    gains = bucket_gains(bucket_counts(documents, cfg.buckets), bucket_counts(target, cfg.buckets))
    folder = work_dir(documents.sparkSession, "resampling")
    (importance_weights(documents, gains).withColumn("score", noisy_score("weight", "doc_id", cfg.seed)).write.parquet(folder))
    scored = documents.sparkSession.read.parquet(folder)
    eligible = F.col("score").isNotNull() & (F.col("n_words") >= cfg.least_words)
    return _ranked(scored, eligible, cfg.percent).select("doc_id", "n_features", "weight", "score", "rank")
