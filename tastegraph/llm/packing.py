"""Packing of documents into training sequences of several permitted lengths.

Documents longer than the longest sequence are cut into full sequences and a rest. The pieces
are dealt at random to shards of bounded size, and each shard is packed by best fit: longest
piece first, into the open bin that it fills best. Where no bin has room, a new one opens
with the length whose cost per token is least, given how well the shard's remaining pieces
can fill it. At the end each bin shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

import bisect
import dataclasses
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F


@dataclasses.dataclass(frozen=True)
class Lengths:
    """Permitted sequence lengths in tokens, and what a sequence costs besides its tokens."""

    permitted: tuple[int, ...] = (512, 1024, 2048, 4096)
    #: Cost of a sequence in tokens, on top of its length.
    per_sequence: int = 16

    def cost(self, length: int) -> int:
        return length + self.per_sequence


class _Remaining:
    """Counts of the piece lengths still to pack, and the largest present up to a limit."""

    def __init__(self, lengths: np.ndarray):
        self.sizes, counts = np.unique(lengths, return_counts=True)
        self.counts, self.sizes = counts.tolist(), self.sizes.tolist()

    def take(self, length: int) -> None:
        at = bisect.bisect_left(self.sizes, length)
        self.counts[at] -= 1
        if not self.counts[at]:
            del self.counts[at], self.sizes[at]

    def filled(self, room: int) -> int:
        """Tokens that the largest remaining pieces put into the room, each length at most as often as present."""
        used, at = 0, bisect.bisect_right(self.sizes, room)
        while at and room >= self.sizes[0]:
            at = bisect.bisect_right(self.sizes, room, 0, at)
            if not at:
                break
            n = min(self.counts[at - 1], room // self.sizes[at - 1])
            used, room, at = used + n * self.sizes[at - 1], room - n * self.sizes[at - 1], at - 1
        return used


def best_fit(pieces: np.ndarray, lengths: Lengths) -> tuple[np.ndarray, np.ndarray]:
    """Bin of each piece, and each bin's length. No piece may exceed the longest permitted length."""
    order = np.argsort(-pieces, kind="stable")
    permitted = sorted(lengths.permitted)
    remaining = _Remaining(pieces)
    bins, capacity, used = np.zeros(len(pieces), np.int64), [], []
    rooms: list[tuple[int, int]] = []  # room and bin of every bin that isn't full
    for i in order.tolist():
        piece = int(pieces[i])
        remaining.take(piece)
        at = bisect.bisect_left(rooms, (piece, -1))
        if at < len(rooms):
            room, chosen = rooms.pop(at)
        else:
            room = min((size for size in permitted if size >= piece),
                       key=lambda size: (lengths.cost(size) / (piece + remaining.filled(size - piece)), size))
            chosen = len(capacity)
            capacity.append(room)
            used.append(0)
        bins[i] = chosen
        used[chosen] += piece
        if room > piece:
            bisect.insort(rooms, (room - piece, chosen))
    return bins, np.array([permitted[bisect.bisect_left(permitted, u)] for u in used], np.int64)


def utf8_length(text: F.Column) -> F.Column:
    """Length of a text in bytes, which is its token count for byte-level models."""
    return F.octet_length(text)


def pack(documents: DataFrame, lengths: Lengths = Lengths(), n_tokens: Callable[[F.Column], F.Column] = utf8_length,
         shard_pieces: int = 50_000) -> DataFrame:
    """Assign all tokens of all documents to sequences.

    Takes ``doc_id, text``; ``n_tokens`` turns the text column into its length in tokens.
    Returns a row per sequence: ``shard, bin, length`` (permitted length), ``used`` (tokens in
    it) and ``pieces``, an array of ``doc_id, start, tokens`` in order of place. Null and empty
    texts have no tokens and are in no sequence. Rows that repeat or lack a doc_id are packed
    like others; an empty table gives no sequences. Equal input gives equal sequences.
    """
    longest = max(lengths.permitted)
    sized = documents.select("doc_id", n_tokens(F.col("text").cast("string")).cast("long").alias("n")).where("n > 0")
    pieces = (sized.withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("n") - 1, F.lit(longest).cast("long"))))
              .select("doc_id", "start", F.least(F.col("n") - F.col("start"), F.lit(longest)).cast("long").alias("tokens")))
    full = pieces.where(F.col("tokens") == longest).select(
        F.lit(-1).alias("shard"), F.xxhash64("doc_id", "start").alias("bin"), F.lit(longest).cast("long").alias("length"),
        F.col("tokens").alias("used"), F.array(F.struct("doc_id", "start", "tokens")).alias("pieces"))
    rest = pieces.where(F.col("tokens") < longest)
    shards = 1 + rest.count() // shard_pieces
    id_type = documents.schema["doc_id"].dataType.simpleString()

    def packed(key: tuple, table: pa.Table) -> pa.Table:
        table = table.sort_by([("tokens", "descending"), ("doc_id", "ascending"), ("start", "ascending")])
        bins, length = best_fit(table.column("tokens").to_numpy(), lengths)
        order = np.argsort(bins, kind="stable")
        offsets = np.searchsorted(bins[order], np.arange(len(length) + 1)).astype(np.int32)
        held = table.select(["doc_id", "start", "tokens"]).take(pa.array(order)).to_struct_array().combine_chunks()
        used = np.bincount(bins, table.column("tokens").to_numpy(), len(length)).astype(np.int64)
        return pa.table({"shard": pa.array([key[0].as_py()] * len(length), pa.int32()), "bin": pa.array(np.arange(len(length))),
                         "length": pa.array(length), "used": pa.array(used),
                         "pieces": pa.ListArray.from_arrays(pa.array(offsets), held)})

    dealt = rest.withColumn("shard", F.pmod(F.xxhash64("doc_id", "start", "tokens"), F.lit(shards)).cast("int"))
    return full.unionByName(dealt.groupBy("shard").applyInArrow(
        packed, f"shard int, bin long, length long, used long, pieces array<struct<doc_id:{id_type},start:long,tokens:long>>"))
