"""Exact near-duplicate join of whole texts by the Jaccard similarity of their word shingles.

Candidate groups come from a prefix filter, pairs from a T-occurrence search:

1. Each text becomes a set of shingle hashes. Texts with equal sets form a class, and
   only classes are compared.
2. Shingles below a fixed hash value are counted over all classes. A class with more
   shingles of its own than the similarity allows cannot link and leaves. The others keep
   their rarest shingles, of which linked classes must share one.
3. Classes that share a kept shingle meet in the group of the shingle's least class. Large
   groups are cut into tiles of blocks. Two classes that meet in several groups are compared
   in the first of them only, so every link is found once.
4. In a tile, inverted lists lead from shingles to classes. A class's short lists are merged
   and counted; classes found often enough are looked up in its long lists by binary search
   (DivideSkip). Those that reach the required overlap link.
5. All links are written as lists, one for each class and tile. They give the number of links
   of every document and, through a tile's connected sets, the components.
"""

from __future__ import annotations

import dataclasses
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from tastegraph.llm.components import connected_components
from tastegraph.llm.shingles import mix, shingle_sets, text_chunks
from tastegraph.session import work_dir


@dataclasses.dataclass(frozen=True)
class JoinConfig:
    """``width`` words a shingle; texts link at a Jaccard similarity of ``percent`` / 100."""

    width: int = 5
    percent: int = 80
    #: Share of the hash range whose shingles are counted over all classes.
    counted_share: float = 0.4
    #: Classes in one block of a large group.
    block_classes: int = 2048
    #: Shingles a task holds before it sends them on.
    held_shingles: int = 1 << 20

    @property
    def counted_below(self) -> np.uint64:
        return np.uint64(int(self.counted_share * 2**64))

    def spare(self, n):
        """Shingles that a set of n may have beyond those shared with a linked set."""
        return n - (-(-self.percent * n // 100))

    def overlap(self, a, b):
        """Shingles that linked sets of sizes a and b share at least."""
        return -(-self.percent * (a + b) // (100 + self.percent))


def set_key(shingles: np.ndarray) -> int:
    """64-bit key of a shingle set; equal sets have equal keys."""
    total = np.sum(mix(shingles ^ np.uint64(0x5851F42D4C957F2D)), dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(shingles))).view(np.int64)[0])


def text_key() -> Column:
    """64-bit key of the column ``text``, which tells apart rows that repeat a doc_id."""
    return F.xxhash64(F.col("text").cast("string"))


def _sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    for _, data, offsets in text_chunks(column):
        yield from shingle_sets(data, offsets, width)


def _profiles(docs: DataFrame, cfg: JoinConfig) -> DataFrame:
    """Text key, set size, set key and number of counted shingles of every document."""
    def profile(batches):
        for batch in batches:
            rows = [(len(s), set_key(s) if len(s) else None, int(np.searchsorted(s, cfg.counted_below)))
                    for s in _sets(batch.column("text"), cfg.width)]
            n, key, counted = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(n, pa.int64()),
                                              pa.array(key, pa.int64()), pa.array(counted, pa.int64())],
                                             ["doc_id", "text_key", "n_shingles", "set_key", "counted"])

    return docs.withColumn("text_key", text_key()).mapInArrow(
        profile, "doc_id long, text_key long, n_shingles long, set_key long, counted long")


def _common_shingles(docs: DataFrame, n_docs: int, cfg: JoinConfig) -> np.ndarray:
    """Shingles that so many texts hold that one task shouldn't count them all, judged by a sample.

    They only decide where work is done, so the sample has no influence on the result.
    """
    share = min(1.0, max(10_000 / max(1, n_docs), 20 / cfg.held_shingles))
    least = max(10, share * min(cfg.held_shingles / 2, n_docs / 100))

    def each(batches):
        for batch in batches:
            for s in _sets(batch.column("text"), cfg.width):
                yield pa.RecordBatch.from_arrays([pa.array(s.view(np.int64))], ["shingle"])

    found = (docs.select("text").sample(share, seed=1).distinct().mapInArrow(each, "shingle long").groupBy("shingle").count()
             .where(F.col("count") >= least).orderBy(F.desc("count"), "shingle").limit(100_000))
    return np.sort(np.array([r.shingle for r in found.collect()], np.int64).view(np.uint64))


def _cut(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """Binary rows that hold the values from one cut to the next."""
    return pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer((cuts * values.itemsize).astype(np.int32)), pa.py_buffer(values.tobytes())])


def _dealt(held: list[tuple[int, np.ndarray]], buckets: int, common: np.ndarray) -> pa.RecordBatch:
    """Held sets dealt to buckets by shingle, common shingles by class too: one row per bucket, sets laid end to end."""
    keys = np.array([k for k, _ in held], np.int64)
    shingles = np.concatenate([s for _, s in held])
    owner = np.repeat(np.arange(len(held)), [len(s) for _, s in held])
    place = np.where(np.isin(shingles, common), mix(shingles ^ keys.view(np.uint64)[owner]), shingles) % np.uint64(buckets)
    order = np.argsort(place, kind="stable")
    place, owner, shingles = place[order].astype(np.int32), owner[order], shingles[order]
    new = np.append(True, place[1:] != place[:-1])
    first = np.append(np.flatnonzero(new), len(place))
    runs = np.flatnonzero(new | np.append(True, owner[1:] != owner[:-1]))
    own = np.searchsorted(runs, first)
    return pa.RecordBatch.from_arrays(
        [pa.array(place[first[:-1]]), _cut(keys[owner[runs]], own), _cut(np.diff(np.append(runs, len(place))).astype(np.int32), own), _cut(shingles, first)],
        ["bucket", "keys", "counts", "shingles"])


def _shared(docs: DataFrame, buckets: int, common: np.ndarray, cfg: JoinConfig) -> DataFrame:
    """Counted and prefix shingles that several classes hold: ``set_key, rank_high, df, shingle``.

    Any order that all classes share will do for the prefixes, so common shingles aren't counted:
    they come last, with one and the same high count.
    """
    def postings(batches):
        seen, held, size = set(), [], 0
        for batch in batches:
            for s in _sets(batch.column("text"), cfg.width):
                if not len(s) or (key := set_key(s)) in seen:
                    continue
                seen.add(key)
                held.append((key, s[:max(int(np.searchsorted(s, cfg.counted_below)), cfg.spare(len(s)) + 1)]))
                size += len(held[-1][1])
                if size >= cfg.held_shingles:
                    yield _dealt(held, buckets, common)
                    held, size = [], 0
        if held:
            yield _dealt(held, buckets, common)

    def several(table: pa.Table) -> pa.Table:
        keys, counts, shingles = (np.concatenate([np.frombuffer(x, t) for x in table.column(c).to_pylist()])
                                  for c, t in (("keys", np.int64), ("counts", np.int32), ("shingles", np.uint64)))
        keys = np.repeat(keys, counts)
        order = np.lexsort((keys, shingles))
        keys, shingles = keys[order], shingles[order]
        new = np.ones(len(keys), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (keys[1:] != keys[:-1])
        keys, shingles = keys[new], shingles[new]
        first = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1])))
        df = np.diff(np.concatenate((first, [len(keys)])))
        df = np.repeat(df, df)
        df[np.isin(shingles, common)] = 2**62
        many = df > 1
        high = shingles[many] >= cfg.counted_below
        return pa.table({"set_key": keys[many], "rank_high": high, "df": np.where(high, 0, df[many]),
                         "shingle": shingles[many].view(np.int64)})

    return (docs.select("text").mapInArrow(postings, "bucket int, keys binary, counts binary, shingles binary")
            .groupBy("bucket").applyInArrow(several, "set_key long, rank_high boolean, df long, shingle long"))


def _tiles(shared: DataFrame, classes: DataFrame, cfg: JoinConfig) -> DataFrame:
    """Tiles each candidate class belongs to: ``set_key, doc_id, n_docs, tiles``."""
    spare = F.expr(f"n_shingles - cast(ceil({cfg.percent} * n_shingles / 100) as long)")
    own = F.col("counted") - F.col("shared")
    kept = (shared.groupBy("set_key")
            .agg(F.count_if(~F.col("rank_high")).alias("shared"),
                 F.sort_array(F.collect_list(F.struct("rank_high", "df", "shingle"))).alias("by_rank"))
            .join(classes, "set_key").where(own <= spare)
            .select("set_key", F.explode(F.slice("by_rank", F.lit(1), (spare + 1 - own).cast("int"))).alias("s"))
            .select("set_key", "s.shingle"))
    leaders = (kept.groupBy("shingle").agg(F.min("set_key").alias("leader"), F.max("set_key").alias("last"))
               .where("leader < last").drop("last"))
    groups = kept.join(leaders, "shingle").select("leader", "set_key").distinct()
    blocks = groups.groupBy("leader").agg(F.ceil(F.count("*") / cfg.block_classes).alias("blocks"))
    block = F.expr("pmod(xxhash64(set_key), blocks)")
    return (groups.join(blocks, "leader").withColumn("block", block)
            .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
            .select("set_key", F.struct("leader", F.least("block", "other").alias("low"),
                                        F.greatest("block", "other").alias("high"), "block").alias("tile"))
            .groupBy("set_key").agg(F.collect_list("tile").alias("tiles"))
            .join(classes.select("set_key", "doc_id", "n_docs"), "set_key"))


class OccurrenceIndex:
    """Inverted lists from shingle to sets, searched for sets that share enough shingles."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        shingles = np.concatenate(sets)
        owner = np.repeat(np.arange(len(sets)), self.sizes)
        order = np.argsort(shingles, kind="stable")
        self.owner = owner[order]
        self.shingles, self.first, self.length = np.unique(shingles[order], return_index=True, return_counts=True)

    def search(self, query: np.ndarray, cfg: JoinConfig, wanted: np.ndarray) -> np.ndarray:
        """Sets among ``wanted`` (a mask) that link with the query set."""
        at = np.searchsorted(self.shingles, query)
        at = at[at < len(self.shingles)]
        at = at[np.isin(self.shingles[at], query, assume_unique=True)]
        least = int(cfg.overlap(len(query), -(-cfg.percent * len(query) // 100)))
        if len(at) < least:
            return np.zeros(0, np.int64)
        at = at[np.argsort(self.length[at], kind="stable")]
        n_long = int(least / (0.01 * np.log2(max(2, int(self.length[at[-1]]))) + 1))
        n_long = min(n_long, least - 1)
        short, long = at[:len(at) - n_long], at[len(at) - n_long:]
        merged = np.sort(np.concatenate([self.owner[self.first[i]:self.first[i] + self.length[i]] for i in short]),
                         kind="stable")
        found, times = np.unique(merged, return_counts=True)
        need = cfg.overlap(len(query), self.sizes[found])
        keep = wanted[found] & (times >= need - n_long)
        found, times, need = found[keep], times[keep], need[keep]
        for left, i in zip(range(n_long, 0, -1), long):
            keep = times + left >= need
            found, times, need = found[keep], times[keep], need[keep]
            if not len(found):
                break
            own = self.owner[self.first[i]:self.first[i] + self.length[i]]
            times = times + (own[np.minimum(np.searchsorted(own, found), len(own) - 1)] == found)
        return found[times >= need]


def tile_links(blocks: np.ndarray, sets: list[np.ndarray], earlier: list[np.ndarray],
               cfg: JoinConfig) -> Iterator[tuple[int, np.ndarray]]:
    """All links of a tile, each once: positions of a set and of the sets it links with.

    Tiles of one block compare all its sets, tiles of two blocks compare the sets across.
    ``earlier`` names the earlier groups of each set; sets that share one are compared there.
    """
    index, position = OccurrenceIndex(sets), np.arange(len(sets))
    groups, owner = np.concatenate(earlier), np.repeat(position, [len(x) for x in earlier])
    order = np.argsort(groups, kind="stable")
    groups, owner = groups[order], owner[order]
    one = blocks.min() == blocks.max()
    for i in range(len(sets)):
        if one or blocks[i] == blocks.min():
            wanted = position > i if one else blocks != blocks[i]
            for start, end in zip(np.searchsorted(groups, earlier[i]), np.searchsorted(groups, earlier[i], "right")):
                wanted[owner[start:end]] = False
            if wanted.any() and len(found := index.search(sets[i], cfg, wanted)):
                yield i, found


def _links(docs: DataFrame, tiles: DataFrame, cfg: JoinConfig) -> DataFrame:
    """Links between classes, found tile by tile: ``set_key, first, linked, n_linked``.

    A row stands for a class with links in a tile. Each link is in the list ``linked`` of one of
    its two classes. ``n_linked`` counts the documents of all classes linked in the tile, and
    ``first`` is the first class that the tile's links lead to.
    """
    def members(batches):
        for batch in batches:
            rows = []
            for key, n_docs, tiles_, s in zip(*(batch.column(c).to_pylist() for c in ("set_key", "n_docs", "tiles")),
                                              _sets(batch.column("text"), cfg.width)):
                if len(s) and set_key(s) == key:
                    packed, leaders = s.tobytes(), np.unique(np.array([t["leader"] for t in tiles_], np.int64))
                    rows += [(t["leader"], t["low"], t["high"], t["block"], key, n_docs, packed,
                              leaders[:np.searchsorted(leaders, t["leader"])].tobytes()) for t in tiles_]
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, t) for x, t in zip(zip(*rows), [pa.int64()] * 6 + [pa.binary()] * 2)],
                    ["leader", "low", "high", "block", "set_key", "n_docs", "members", "earlier"])

    def search(table: pa.Table) -> pa.Table:
        keys, at = np.unique(table.column("set_key").to_numpy(), return_index=True)
        blocks, n_docs = (table.column(c).to_numpy()[at] for c in ("block", "n_docs"))
        sets, earlier = ([np.frombuffer(x, t) for x in table.column(c).take(pa.array(at)).to_pylist()]
                         for c, t in (("members", np.uint64), ("earlier", np.int64)))
        root, n_linked, linked = np.arange(len(keys)), np.zeros(len(keys), np.int64), [keys[:0]] * len(keys)
        for i, found in tile_links(blocks, sets, earlier, cfg):
            linked[i] = keys[found]
            n_linked[i] += n_docs[found].sum()
            n_linked[found] += n_docs[i]
            if (root[found] != root[i]).any():
                old = np.unique(root[np.append(found, i)])
                root[np.isin(root, old)] = old[0]
        some = np.flatnonzero(n_linked)
        return pa.table({"set_key": keys[some], "first": keys[root[some]],
                         "linked": pa.array([linked[i] for i in some], pa.list_(pa.int64())), "n_linked": n_linked[some]})

    return (docs.join(tiles, "doc_id").select("set_key", "n_docs", "tiles", "text")
            .mapInArrow(members, "leader long, low long, high long, block long, set_key long, n_docs long, members binary, "
                                 "earlier binary")
            .groupBy("leader", "low", "high").applyInArrow(search, "set_key long, first long, linked array<long>, n_linked long"))


@dataclasses.dataclass(frozen=True)
class JoinResult:
    """What the join finds.

    ``links`` has ``a, b``, the set keys of two linked classes, every link once. ``rows`` has a
    row per document row: ``doc_id, text_key, set_key, n_shingles, component`` (least set key of
    the component), ``component_id, n_links``. Texts with equal sets have one set key and link
    with each other; without words there is no set key.
    """

    links: DataFrame
    rows: DataFrame


def jaccard_join(documents: DataFrame, cfg: JoinConfig = JoinConfig()) -> JoinResult:
    """Find all pairs of texts linked by shingle similarity. Takes ``doc_id, text``."""
    spark, folder = documents.sparkSession, work_dir(documents.sparkSession, "jaccard-join")
    docs = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    _profiles(docs, cfg).write.parquet(f"{folder}/profiles")
    profiles = spark.read.parquet(f"{folder}/profiles")
    n_docs, total = profiles.agg(F.count("*"), F.coalesce(F.sum("counted"), F.lit(0))).first()
    known = docs.where("doc_id is not null")
    classes = (profiles.where("doc_id is not null and set_key is not null").groupBy("set_key")
               .agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"),
                    F.max("counted").alias("counted"), F.count("*").alias("n_docs")))
    common = _common_shingles(known, n_docs, cfg)
    tiles = _tiles(_shared(known, 1 + total // cfg.held_shingles, common, cfg), classes, cfg)
    _links(known, tiles, cfg).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")
    nodes = connected_components(links.select(F.col("set_key").alias("a"), F.col("first").alias("b")))
    linked = links.groupBy("set_key").agg(F.sum("n_linked").alias("n_linked"))
    merged = (nodes.withColumnRenamed("node", "set_key").join(classes, "set_key").join(linked, "set_key")
              .select("set_key", "component", "doc_id", "n_linked"))
    least = merged.groupBy("component").agg(F.min("doc_id").alias("linked_id"))
    named = (classes.select("set_key", F.col("doc_id").alias("own_id"), "n_docs")
             .join(merged.join(least, "component").select("set_key", "component", "linked_id", "n_linked"), "set_key", "left"))
    known_id = F.col("doc_id").isNotNull()
    return JoinResult(
        links.select(F.col("set_key").alias("a"), F.explode("linked").alias("b")),
        profiles.join(named, "set_key", "left").select(
            "doc_id", "text_key", "set_key", "n_shingles", F.when(known_id, F.coalesce("component", "set_key")).alias("component"),
            F.when(known_id, F.coalesce("linked_id", "own_id", "doc_id")).alias("component_id"),
            F.when(known_id & F.col("n_docs").isNotNull(), F.col("n_docs") - 1 + F.coalesce("n_linked", F.lit(0)))
            .otherwise(0).alias("n_links")))


def jaccard_components(documents: DataFrame, cfg: JoinConfig = JoinConfig()) -> DataFrame:
    """Components of texts linked by shingle similarity, one row per row of ``documents``.

    Takes ``doc_id, text``; other columns are ignored. Returns ``doc_id, n_shingles`` (set
    size), ``component_id`` (least doc_id reachable by links, itself included) and ``n_links``
    (other rows that the text links with). A null, empty or blank text has an empty set and
    links with nothing, so its component is its own id. Rows without a doc_id take part in no
    link and have a null component. Rows that repeat a doc_id are compared by their own texts.
    An empty table gives an empty result.
    """
    return jaccard_join(documents, cfg).rows.select("doc_id", "n_shingles", "component_id", "n_links")
