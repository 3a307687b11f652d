"""Byte-level BPE encoding by replaying the merges over all words of a task at once.

Texts are split by a pattern and each distinct piece is encoded once. The pieces' tokens
lie in one array with links to their neighbours, and an index leads from every pair of
adjacent tokens to its positions. Merges are replayed in rank order: a merge visits only the
positions of its pair, all at once, and re-indexes only the neighbours it touched.
"""

from __future__ import annotations

import base64
import heapq
from collections import defaultdict
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, functions as F, types as T

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Distinct pieces whose tokens a task remembers before it starts anew.
REMEMBERED = 300_000
#: Characters whose pieces a task gathers before it encodes them; bounds its memory.
HELD = 1 << 23


def parse_ranks(text: str) -> dict[bytes, int]:
    """Ranks from the lines of a rank file: a base64 token, a blank, its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in (line.split() for line in text.splitlines() if line)}


class MergeTable:
    """Every pair of tokens that joins to a token, with the joined token's rank."""

    def __init__(self, ranks: dict[bytes, int]):
        pairs = sorted((left << 32 | right, rank) for token, rank in ranks.items() for i in range(1, len(token))
                       if (left := ranks.get(token[:i])) is not None and (right := ranks.get(token[i:])) is not None)
        self.pairs = np.array([p for p, _ in pairs], np.int64)
        self.ranks = np.array([r for _, r in pairs], np.int64)
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)], np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index of each pair in the table, or -1."""
        pair = left << 32 | right
        at = np.searchsorted(self.pairs, pair).clip(0, len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, at, -1)


def replay_merges(words: list[bytes], table: MergeTable) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all words end to end, and the offsets where each word's begin and end."""
    lengths = np.array([len(w) for w in words], np.int64)
    ends = np.cumsum(lengths)
    n = int(ends[-1]) if len(words) else 0
    tokens = np.append(table.bytes[np.frombuffer(b"".join(words), np.uint8)], -1)
    after, before = np.arange(1, n + 2), np.arange(-1, n)
    after[ends[lengths > 0] - 1] = n  # position n stands for no token
    before[(ends - lengths)[lengths > 0]] = n
    positions: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    queue: list[int] = []

    def enlist(left: np.ndarray, right: np.ndarray) -> None:
        """Index the pairs at these positions under their ranks."""
        pair = table.find(tokens[left], tokens[right])
        left, pair = left[pair >= 0], pair[pair >= 0]
        rank = table.ranks[pair]
        order = np.argsort(rank, kind="stable")
        left, pair, rank = left[order], pair[order], rank[order]
        cuts = np.flatnonzero(rank[1:] != rank[:-1]) + 1
        for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), len(rank)]):
            if a < b:
                r = int(rank[a])
                if r not in positions:
                    heapq.heappush(queue, r)
                positions[r].append((left[a:b], pair[a:b]))

    start = np.flatnonzero(after[:n] < n)
    enlist(start, after[start])
    while queue:
        rank = heapq.heappop(queue)
        left, pair = (np.concatenate(x) for x in zip(*positions.pop(rank)))
        right, wanted = after[left], table.pairs[pair]
        left = np.unique(left[(tokens[left] == wanted >> 32) & (tokens[right] == wanted & 0xFFFFFFFF)])
        if not len(left):
            continue  # earlier merges took one of the two everywhere
        right = after[left]
        if len(left) > 1 and (chained := np.concatenate(([False], right[:-1] == left[1:]))).any():
            # In a run of overlapping pairs every other one merges, from the left.
            at = np.arange(len(left))
            keep = (at - np.maximum.accumulate(np.where(chained, 0, at))) % 2 == 0
            left, right = left[keep], right[keep]
        tokens[left], tokens[right] = rank, -1
        follow = after[right]
        after[left] = follow
        before[follow] = left
        lead = before[left]
        has_next, has_lead = follow < n, lead < n
        enlist(np.concatenate((left[has_next], lead[has_lead])), np.concatenate((follow[has_next], left[has_lead])))
    kept = np.flatnonzero(tokens[:n] >= 0)
    return tokens[kept].astype(np.int32), np.concatenate(([0], np.searchsorted(kept, ends)))


def _spread(flat: np.ndarray, offsets: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The chosen items of a ragged array end to end, and where each begins and ends."""
    lengths = np.diff(offsets)[chosen]
    ends = np.concatenate(([0], np.cumsum(lengths)))
    return flat[np.repeat(offsets[:-1][chosen] - ends[:-1], lengths) + np.arange(ends[-1])], ends


def _with_column(df: DataFrame, name: str, kind: T.DataType) -> T.StructType:
    return T.StructType([f for f in df.schema.fields if f.name != name] + [T.StructField(name, kind)])


def encode(documents: DataFrame, rank_file: str, text_col: str = "text", tokens_col: str = "tokens",
           pattern: str = PATTERN) -> DataFrame:
    """Add the token ids of whole texts as an array of integers.

    ``rank_file`` is read once by the caller's process; its size is that of a vocabulary. All
    columns stay, but one named ``tokens_col`` is replaced. A null or empty text has no tokens;
    special tokens are ordinary text. An empty table stays empty.
    """
    with open(rank_file) as f:
        shared = documents.sparkSession.sparkContext.broadcast(f.read())
    source = documents.withColumn(text_col, F.col(text_col).cast("string"))
    schema = _with_column(source, tokens_col, T.ArrayType(T.IntegerType(), False))

    def encoded(batches):
        table, split = MergeTable(parse_ranks(shared.value)), regex.compile(pattern)
        known: dict[str, int] = {}
        flat, offsets = np.zeros(0, np.int32), np.zeros(1, np.int64)
        held, size = [], 0

        def results():
            nonlocal flat, offsets
            new = [p.encode() for p in islice(known, len(offsets) - 1, None)]
            more, ends = replay_merges(new, table)
            flat, offsets = np.concatenate((flat, more)), np.concatenate((offsets, ends[1:] + offsets[-1]))
            for batch, pieces, texts in held:
                ids, ends = _spread(flat, offsets, pieces)
                tokens = pa.ListArray.from_arrays(pa.array(ends[texts].astype(np.int32)), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [tokens if n == tokens_col else batch.column(n) for n in schema.names], schema.names)

        for whole in batches:
            for row in range(0, whole.num_rows, 256):
                batch = whole.slice(row, 256)
                pieces, texts = [], [0]
                for text in batch.column(text_col).to_pylist():
                    own = split.findall(text) if text else []
                    pieces.append(np.fromiter((known.setdefault(p, len(known)) for p in own), np.int32, len(own)))
                    texts.append(texts[-1] + len(own))
                    size += len(text or "")
                held.append((batch, np.concatenate(pieces), np.array(texts)))
                if size >= HELD:
                    yield from results()
                    held, size = [], 0
                    if len(known) > REMEMBERED:
                        known.clear()
                        flat, offsets = flat[:0], offsets[:1]
        yield from results()

    return source.mapInArrow(encoded, schema)


def decode(tokens: DataFrame, rank_file: str, tokens_col: str = "tokens", bytes_col: str = "decoded") -> DataFrame:
    """Add the bytes that arrays of token ids stand for.

    All columns stay, but one named ``bytes_col`` is replaced. A null or empty array gives no
    bytes, and null ids are passed over; an id outside the vocabulary is an error.
    """
    with open(rank_file) as f:
        shared = tokens.sparkSession.sparkContext.broadcast(f.read())
    schema = _with_column(tokens, bytes_col, T.BinaryType())

    def decoded(batches):
        token_of = {rank: token for token, rank in parse_ranks(shared.value).items()}
        table = [token_of.get(i, b"") for i in range(max(token_of) + 1)]
        flat = np.frombuffer(b"".join(table), np.uint8)
        offsets = np.concatenate(([0], np.cumsum([len(t) for t in table])))
        for whole in batches:
            for row in range(0, whole.num_rows, 256):
                batch = whole.slice(row, 256)
                ids = [x.values.drop_null().to_numpy() if x.is_valid else [] for x in batch.column(tokens_col)]
                data, ends = _spread(flat, offsets, np.concatenate(ids).astype(np.int64))
                cuts = ends[np.concatenate(([0], np.cumsum([len(x) for x in ids])))]
                texts = pa.Array.from_buffers(pa.large_binary(), len(ids), [None, pa.py_buffer(cuts), pa.py_buffer(data)])
                yield pa.RecordBatch.from_arrays([texts.cast(pa.binary()) if n == bytes_col else batch.column(n)
                                                  for n in schema.names], schema.names)

    return tokens.mapInArrow(decoded, schema)
