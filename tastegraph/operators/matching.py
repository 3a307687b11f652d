"""Matching seekers with the pool by cosine similarity.

Only pool profiles (``is_demo_profile``) are candidates, of the gender a
seeker may be paired with, with a non-empty stored vector and no stored match
with the seeker. Cosine runs over the union of both maps' keys, a missing key
counting 0; a zero norm gives 0, and a pair with no shared tag is still a
candidate with score 0. The best candidate has the highest score compared
after rounding to 9 decimals, ties going to the smaller peer id. The 0.7
threshold is only reported; it never changes the winner.

The best candidates are found without forming all pairs. Pool members are held in
blocks, each with an index of its vectors by tag (``operators.tag_index``), and
seekers pass by the blocks in batches. Bounds from the index leave a small part of a
block to be scored, and exact scores are computed for those.

What is shipped to every task as a broadcast is measured first, against
``Config.broadcast_pool_bytes``; beyond that size it is split into blocks and
joined block by block, so no task holds more than one block and one batch of seekers.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from tastegraph.config import DEFAULT, Config
from tastegraph.operators.tag_index import MARGIN, TagIndex, Walk

#: Seekers that pass by a block of the pool together.
_BATCH = 4096
#: Pool members that all pairs are formed with at a time. A Parquet file keeps so many ids in its dictionary; with tens
#: of thousands it gives that up and writes each pair's ids in full, some 20 times the bytes.
_PAIRED = 4096
#: A user's steps whose best candidates are looked up together with those of other users.
_SHORT = 32
#: How far a user's unit vector may move before the members in reach of a long walk are looked up anew.
_DRIFT = 0.01


def vector_norm(v: Column | str) -> Column:
    """Euclidean norm of a map's values, summed in key order."""
    v = F.col(v) if isinstance(v, str) else v
    entries = F.array_sort(F.map_entries(v))
    return F.sqrt(F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + e["value"] * e["value"]))


def dot(seeker: Column | str, peer: Column | str) -> Column:
    """Dot product of two sparse maps over the peer's keys, in key order."""
    s = F.col(seeker) if isinstance(seeker, str) else seeker
    p = F.col(peer) if isinstance(peer, str) else peer
    return _entries_dot(s, F.array_sort(F.map_entries(p)))


def _entries_dot(seeker: Column | str, entries: Column | str) -> Column:
    """Dot product of a sparse map with sorted map entries."""
    return F.aggregate(entries, F.lit(0.0), lambda acc, e: acc + F.coalesce(F.try_element_at(seeker, e["key"]), F.lit(0.0)) * e["value"])


def pool_vocabulary(pool: DataFrame, cfg: Config = DEFAULT) -> list[str] | None:
    """Sorted distinct tags of the pool's vectors, or None when there are more than the dense cap.

    At most ``dense_vocab_max + 1`` rows reach the driver.
    """
    keys = pool.select(F.explode(F.map_keys("peer_vector")).alias("k")).distinct()
    got = [r.k for r in keys.limit(cfg.dense_vocab_max + 1).collect()]
    return None if len(got) > cfg.dense_vocab_max else sorted(got)


def _dense(df: DataFrame, map_col: str, prefix: str, vocab: list[str]) -> DataFrame:
    return df.select("*", *[F.coalesce(F.try_element_at(F.col(map_col), F.lit(t)), F.lit(0.0)).alias(f"{prefix}{i}")
                            for i, t in enumerate(vocab)])


def _dense_dot(n: int) -> Column:
    acc = F.lit(0.0)
    for i in range(n):
        acc = acc + F.col(f"_s{i}") * F.col(f"_p{i}")
    return acc


def cosine(seeker: Column | str, peer: Column | str, seeker_norm: Column | str, peer_norm: Column | str) -> Column:
    """Cosine similarity from precomputed norms; 0 when either norm is 0."""
    ns = F.col(seeker_norm) if isinstance(seeker_norm, str) else seeker_norm
    np_ = F.col(peer_norm) if isinstance(peer_norm, str) else peer_norm
    return F.when((ns == 0) | (np_ == 0), F.lit(0.0)).otherwise(dot(seeker, peer) / (ns * np_))


def match_edges(matches: DataFrame) -> DataFrame:
    """Both directions of every stored match: (match_id, user_id, peer_id, score, created_at)."""
    both = F.array(
        F.struct(F.col("user1_id").alias("user_id"), F.col("user2_id").alias("peer_id")),
        F.struct(F.col("user2_id").alias("user_id"), F.col("user1_id").alias("peer_id")))
    return matches.select(F.col("id").alias("match_id"), F.inline(both),
                          "compatibility_score", "created_at")


def match_counts(users: DataFrame, matches: DataFrame) -> DataFrame:
    """(user_id, match_count, has_match) for every users row."""
    c = match_edges(matches).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    u = users.select(F.col("id").alias("user_id"))
    n = F.coalesce("n", F.lit(0)).cast("long")
    return u.join(c, "user_id", "left").select("user_id", n.alias("match_count"), (n > 0).alias("has_match"))


def pool_lookup(users: DataFrame) -> DataFrame:
    """Matchable pool: (id, gender, personality_vector, n_tags)."""
    p = users.where(F.col("is_demo_profile") & F.col("gender").isin("male", "female")
                    & (F.size("personality_vector") > 0))
    return p.select("id", "gender", "personality_vector", F.size("personality_vector").alias("n_tags"))


def pool_members(users: DataFrame) -> DataFrame:
    """(peer_id, peer_gender, peer_vector, peer_norm) of every matchable pool profile."""
    p = users.where(F.col("is_demo_profile") & F.col("gender").isNotNull()
                    & (F.size("personality_vector") > 0))
    return p.select(F.col("id").alias("peer_id"), F.col("gender").alias("peer_gender"),
                    F.col("personality_vector").alias("peer_vector"),
                    vector_norm("personality_vector").alias("peer_norm"))


def _wanted(spark: SparkSession, cfg: Config) -> DataFrame:
    return spark.createDataFrame(list(cfg.allowed_pairs), "gender string, peer_gender string")


def pool_size(pool: DataFrame, vocab: list[str] | None) -> tuple[int, int]:
    """(rows, estimated bytes) of the pool as shipped to the pair join, from one aggregate job."""
    r = pool.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("peer_vector")).alias("e")).first()
    rows, entries = int(r.n or 0), int(r.e or 0)
    # Per row: id, gender and norm (~80 bytes), map entries (~48 bytes each), dense weights.
    return rows, rows * (80 + 8 * len(vocab or ())) + entries * 48


def _meet(seekers: DataFrame, others: DataFrame, key: str, blocks: int, nbytes: int, cfg: Config) -> DataFrame:
    """Join every seeker with every row of ``others`` of a gender it may be paired with.

    ``others`` is dealt to ``blocks`` by its column ``key`` and the seekers are hashed into
    salts: each seeker row is replicated once per block. A task joins the seekers of one salt
    with one block, so that few ids recur in all of its rows. ``others`` is broadcast if it is
    small enough; otherwise each of its rows is replicated once per salt.
    """
    spark = seekers.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    salts = math.ceil(parts / min(blocks, 4))
    s = seekers.join(F.broadcast(_wanted(spark, cfg)), "gender")  # a handful of literal rows
    sb = (s.withColumn("salt", F.pmod(F.xxhash64("user_id"), F.lit(salts)).cast("int"))
          .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))))
    ob = others.withColumn("block", F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int"))
    if nbytes <= cfg.broadcast_pool_bytes:
        sb = sb.repartitionById(blocks * salts, F.col("block") * salts + F.col("salt"))
        return sb.join(F.broadcast(ob), ["peer_gender", "block"]).drop("block", "salt")
    ob = ob.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    keys = ["peer_gender", "block", "salt"]
    return sb.repartition(blocks * salts, *keys).join(ob.repartition(blocks * salts, *keys), keys).drop("block", "salt")


def pool_pairs(seekers: DataFrame, pool: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """All (seeker, pool member) rows of allowed genders, not the seeker itself.

    ``seekers`` has user_id and gender; ``pool`` is :func:`pool_members`. This is the
    full product, for reports on all pairs; :func:`best_candidates` finds the best ones
    without it. With a small pool vocabulary, both sides carry one weight column per pool
    tag (extracted once per row, not per pair), which :func:`score` multiplies inside
    generated code. Pairs come block by block of the pool, so columnar files hold their ids as short codes.
    """
    vocab = pool_vocabulary(pool, cfg)
    rows, nbytes = pool_size(pool, vocab)
    if vocab is not None and "vector" in seekers.columns:
        seekers = _dense(seekers, "vector", "_s", vocab)
        pool = _dense(pool, "peer_vector", "_p", vocab)
    pairs = _meet(seekers, pool, "peer_id", max(1, math.ceil(rows / min(cfg.pool_block_rows, _PAIRED))), nbytes, cfg)
    return pairs.where(F.col("user_id") != F.col("peer_id"))


def _packed(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def _pool_blocks(pool: DataFrame, blocks: int) -> DataFrame:
    """(peer_gender, block, members): the pool in blocks, the members of one packed in id order."""
    def pack(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"peer_gender": [key[0].as_py()], "block": pa.array([key[1].as_py()], pa.int32()),
                         "members": pa.array([_packed(table.select(["peer_id", "entries", "peer_norm"]).sort_by("peer_id"))], pa.binary())})

    return (pool.select("peer_gender", F.pmod(F.xxhash64("peer_id"), F.lit(blocks)).cast("int").alias("block"), "peer_id",
                        F.array_sort(F.map_entries("peer_vector")).alias("entries"), "peer_norm")
            .groupBy("peer_gender", "block").applyInArrow(pack, "peer_gender string, block int, members binary"))


def _index(members: bytes) -> tuple[TagIndex, pa.Array]:
    return _indexed(pa.ipc.open_stream(members).read_all())


def _indexed(members: pa.Table) -> tuple[TagIndex, pa.Array]:
    table = members.combine_chunks()
    entries = table.column("entries").combine_chunks()
    tags, weights = entries.flatten().flatten()
    return TagIndex(np.concatenate(([0], np.cumsum(entries.value_lengths().to_numpy()))), tags,
                    weights.to_numpy(zero_copy_only=False), table.column("peer_norm").to_numpy()), table.column("peer_id")


def best_candidates(seekers: DataFrame, pool: DataFrame, matches: DataFrame | None = None, cfg: Config = DEFAULT,
                    picks: Column | int = 1, tolerance: float = 0.0) -> DataFrame:
    """Scored pairs that hold each seeker's ``picks`` best candidates, and few others.

    ``seekers`` has user_id, gender, vector, norm and any further columns, which stay;
    ``pool`` is :func:`pool_members`, none of whom may be a seeker. Peers that ``matches``
    pairs a seeker with are no candidates. With a ``tolerance``, the best pairs returned may
    score that much less than the best there are. Adds peer_id and score.
    """
    spark = seekers.sparkSession
    rows, nbytes = pool_size(pool, None)
    blocks = max(1, math.ceil(rows / cfg.pool_block_rows))
    s = seekers.withColumn("_wanted", (F.lit(picks) if isinstance(picks, int) else picks).cast("long"))
    if matches is not None:
        edges = match_edges(matches).select("user_id", "peer_id")
        stored = edges.groupBy("user_id").agg(F.count("*").alias("_stored"))
        s = s.join(stored, "user_id", "left").withColumn("_wanted", F.col("_wanted") + F.coalesce("_stored", F.lit(0))).drop("_stored")
    # Searching is work, not data: the seekers' few bytes are spread over all tasks.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    s = s.join(F.broadcast(_wanted(spark, cfg)), "gender").repartition(parts, F.xxhash64("user_id"))
    own_columns = seekers.columns

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            whole = pa.Table.from_batches([batch])
            for gender in whole.column("peer_gender").unique():
                own = whole.filter(pa.compute.equal(whole.column("peer_gender"), gender))
                for at in range(0, own.num_rows, _BATCH):
                    yield pa.RecordBatch.from_arrays([pa.array([gender.as_py()]), pa.array([_packed(own.slice(at, _BATCH))], pa.binary())], ["peer_gender", "seekers"])

    result = T.StructType([*seekers.schema.fields, T.StructField("peer_id", T.StringType()), T.StructField("score", T.DoubleType())])

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, index, ids = None, None, None
        for batch in batches:
            for gender, block, members, packed in zip(*(batch.column(c) for c in ("peer_gender", "block", "members", "seekers"))):
                if at != (gender.as_py(), block.as_py()):
                    at, (index, ids) = (gender.as_py(), block.as_py()), _index(members.as_buffer())
                own = pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks()
                if tolerance:
                    found = [index.search(dict(v), n, k, tolerance)[:2] for v, n, k in zip(*(own.column(c).to_pylist() for c in ("vector", "norm", "_wanted")))]
                    rows = np.repeat(np.arange(len(found)), [len(m) for m, _ in found])
                    peers, scores = np.concatenate([m for m, _ in found]), np.concatenate([x for _, x in found])
                else:
                    rows, peers, scores = index.best(own.column("vector").chunk(0), own.column("norm").to_numpy(), own.column("_wanted").to_numpy())
                pairs = own.select(own_columns).take(rows).append_column("peer_id", ids.take(peers))
                yield from pairs.append_column("score", pa.array(scores)).combine_chunks().to_batches()

    held = _pool_blocks(pool, blocks)
    packed = s.mapInArrow(batched, "peer_gender string, seekers binary")
    if nbytes <= cfg.broadcast_pool_bytes:
        tiles = packed.join(F.broadcast(held), "peer_gender")
    else:
        tiles = packed.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).join(held, ["peer_gender", "block"])
    pairs = tiles.select("peer_gender", "block", "members", "seekers").mapInArrow(searched, result)
    return pairs if matches is None else pairs.join(edges, ["user_id", "peer_id"], "left_anti")


def walk_size(pool: DataFrame) -> int:
    """Estimated bytes of the pool as :func:`walked_choices` ships it to every task."""
    r = pool.agg(F.count(F.lit(1)).alias("n"), F.sum(F.size("peer_vector")).alias("e")).first()
    return int(r.n or 0) * 56 + int(r.e or 0) * 32


def walked_choices(steps: DataFrame, seekers: DataFrame, pool: DataFrame, matches: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """(user_id, milestone, peer_id, score): at each step a user gains the best pool member it has not been given.

    ``steps`` has user_id, gender, milestone (from 1), vector and norm; ``seekers`` has their users' user_id and
    gender. Peers that ``matches`` pairs a user
    with are never given. A user's steps depend on one another, so they stay in one task,
    which takes them in order and keeps only what the user has been given; the pool is
    broadcast, since a long walk may reach all of it.
    """
    spark = steps.sparkSession
    held = _pool_blocks(pool.join(F.broadcast(_wanted(spark, cfg)), "peer_gender").drop("peer_gender").withColumnRenamed("gender", "peer_gender"), 1)
    held = held.select(F.col("peer_gender").alias("side"), "members")
    given = (match_edges(matches).select("user_id", "peer_id").join(seekers, "user_id")
             .select("user_id", "gender", F.lit(0).cast("long").alias("milestone"), "peer_id"))
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    rows = (steps.select("user_id", "gender", "milestone", "vector", "norm").unionByName(given, allowMissingColumns=True)
            .repartition(parts, F.xxhash64("user_id")).sortWithinPartitions("gender", "user_id", "milestone"))

    def batched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None
        for batch in batches:
            whole = pa.Table.from_batches([batch])
            for gender in whole.column("gender").unique():
                own = whole.filter(pa.compute.equal(whole.column("gender"), gender))
                for at in range(0, own.num_rows, _BATCH):
                    # The members are joined to the first rows of a gender only.
                    side, last = None if gender.as_py() == last else gender.as_py(), gender.as_py()
                    yield pa.RecordBatch.from_arrays([pa.array([side], pa.string()), pa.array([_packed(own.slice(at, _BATCH))], pa.binary())], ["side", "steps"])

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, ids, user, walk, done = None, None, None, None, 0
        for batch in batches:
            for side, members, packed in zip(*(batch.column(c) for c in ("side", "members", "steps"))):
                if side.is_valid:
                    index, ids = _index(members.as_buffer()) if members.is_valid else (None, None)
                if index is None:  # no pool for this gender
                    continue
                own = pa.ipc.open_stream(packed.as_buffer()).read_all().combine_chunks()
                users, peers, numbers = (own.column(c).to_pylist() for c in ("user_id", "peer_id", "milestone"))
                norms = own.column("norm").fill_null(0.0).to_numpy()
                vectors = own.column("vector").chunk(0)
                weights = index.weights(vectors)
                taken = pa.compute.index_in(own.column("peer_id"), value_set=ids).to_pylist()
                # Of short walks each step's best are found together: one more than the user can have been given.
                wanted, before, at = np.zeros(own.num_rows, int), done, user
                for i, u in enumerate(users):
                    before, at = (before if u == at else 0) + 1, u
                    wanted[i] = before
                short = np.flatnonzero((wanted <= _SHORT) & (np.array(numbers) > 0))
                rows, found, scores = index.best(vectors.take(pa.array(short)), norms[short], wanted[short])
                cuts = np.zeros(own.num_rows + 1, int)
                cuts[short + 1] = np.bincount(rows, minlength=len(short))
                cuts = np.cumsum(cuts)
                picks = []
                for i, u in enumerate(users):
                    if u != user:
                        user, walk, done = u, Walk(index, cfg.score_decimals), 0
                    done += 1
                    if peers[i] is not None:
                        if taken[i] is not None:
                            walk.take(taken[i])
                        continue
                    a, b = cuts[i], cuts[i + 1]
                    pick = walk.first(found[a:b], scores[a:b]) if wanted[i] <= _SHORT else walk.choose(weights[i], norms[i])
                    if pick is not None:
                        picks.append((i, *pick))
                if picks:
                    at_, chosen, reached = zip(*picks)
                    yield pa.RecordBatch.from_arrays([own.column("user_id").take(pa.array(at_)).combine_chunks(), own.column("milestone").take(pa.array(at_)).combine_chunks(),
                                                      ids.take(pa.array(chosen)).combine_chunks(), pa.array(reached, pa.float64())], ["user_id", "milestone", "peer_id", "score"])

    return (rows.mapInArrow(batched, "side string, steps binary").join(F.broadcast(held), "side", "left")
            .select("side", "members", "steps").mapInArrow(walked, "user_id string, milestone long, peer_id string, score double"))


def _turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of each user's steps in order, those whose unit vector is further than ``_DRIFT`` from the last one kept."""
    user, at = None, {}
    for batch in batches:
        kept = []
        for i, (u, vector, norm) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("user_id", "vector", "norm")))):
            unit = {t: w / norm for t, w in vector} if norm else {}
            if u != user or math.hypot(*(unit.get(t, 0.0) - at.get(t, 0.0) for t in {**unit, **at})) > _DRIFT:
                user, at = u, unit
                kept.append(i)
        yield batch.take(pa.array(kept, pa.int64()))


def _in_reach(index: TagIndex, weights: np.ndarray, norm: float, wanted: int) -> np.ndarray:
    """Members that can be among the ``wanted`` best while the seeker's unit vector moves by up to ``_DRIFT``."""
    if wanted >= index.size or not norm:  # without a norm all score 0, and the smallest ids win
        return np.arange(min(wanted, index.size))
    scores = index.exact(weights[None], np.array([norm]), np.zeros(index.size, int), np.arange(index.size))
    # No score moves further than the vector: the best may fall by that much, and others rise.
    return np.flatnonzero(scores >= np.partition(scores, index.size - wanted)[index.size - wanted] - 2 * _DRIFT - MARGIN)


def long_walks(steps: DataFrame, pool: DataFrame, matches: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """What :func:`walked_choices` gives, for users with many steps and a pool too large to broadcast.

    ``steps`` has user_id, gender, milestone, vector, norm and ``picks``, the most members that its user can
    gain; it is read several times. A user's vector moves little from step to step, so the members within reach
    are found for a few of the steps, block by block, and only these members are brought to the user.
    """
    spark = steps.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    blocks = max(1, math.ceil(pool.count() / cfg.pool_block_rows))
    edges = match_edges(matches).select("user_id", "peer_id").join(steps.select("user_id").distinct(), "user_id", "left_semi")
    stored = edges.groupBy("user_id").agg(F.count("*").alias("stored"))
    ordered = steps.select("user_id", "gender", "milestone", "vector", "norm", "picks").repartition(parts, "user_id").sortWithinPartitions("user_id", "milestone")
    turns = (ordered.mapInArrow(_turns, ordered.schema).join(stored, "user_id", "left").join(F.broadcast(_wanted(spark, cfg)), "gender")
             .select("user_id", "peer_gender", "vector", "norm", (F.col("picks") + F.coalesce("stored", F.lit(0))).alias("wanted"),
                     F.pmod(F.xxhash64("user_id"), F.lit(max(1, parts // blocks))).alias("salt")))
    members = pool.select("peer_id", "peer_gender", F.array_sort(F.map_entries("peer_vector")).alias("entries"), "peer_norm",
                          F.pmod(F.xxhash64("peer_id"), F.lit(blocks)).alias("block"))
    # A block goes to each salt that has users of its side.
    dealt = members.join(F.broadcast(turns.select("peer_gender", F.col("salt").alias("goes_to")).distinct()), "peer_gender")

    def reached(turns: pa.Table, members: pa.Table) -> pa.Table:
        found = []
        if turns.num_rows and members.num_rows:
            index, ids = _indexed(members.sort_by("peer_id"))
            turns = turns.sort_by("user_id").combine_chunks()
            weights, norms, wanted = index.weights(turns.column("vector").chunk(0)), turns.column("norm").to_numpy(), turns.column("wanted").to_numpy()
            users = turns.column("user_id").to_pylist()
            for user, own in itertools.groupby(range(len(users)), users.__getitem__):
                near = np.zeros(index.size, bool)
                for i in own:
                    near[_in_reach(index, weights[i], norms[i], wanted[i])] = True
                near = ids.take(pa.array(np.flatnonzero(near)))
                found.append(pa.table({"user_id": pa.repeat(user, len(near)), "peer_id": near}))
        return pa.concat_tables(found or [pa.table({"user_id": pa.array([], pa.string()), "peer_id": pa.array([], pa.string())})])

    def walked(steps: pa.Table, members: pa.Table) -> pa.Table:
        picks = []
        if steps.num_rows and members.num_rows:
            index, ids = _indexed(members.sort_by("peer_id"))
            steps, walk = steps.sort_by("milestone"), Walk(index, cfg.score_decimals)
            for at in range(0, steps.num_rows, _BATCH):
                own = steps.slice(at, _BATCH).combine_chunks()
                for user, milestone, norm, weights in zip(*(own.column(c).to_pylist() for c in ("user_id", "milestone", "norm")), index.weights(own.column("vector").chunk(0))):
                    pick = walk.choose(weights, norm)
                    if pick is not None:
                        picks.append((user, milestone, ids[pick[0]].as_py(), pick[1]))
        columns = zip(*picks) if picks else [[]] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.string(), pa.float64()))], ["user_id", "milestone", "peer_id", "score"])

    turns = turns.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    near = turns.groupBy("peer_gender", "block", "salt").cogroup(dealt.groupBy("peer_gender", "block", "goes_to")).applyInArrow(reached, "user_id string, peer_id string")
    near = near.join(edges, ["user_id", "peer_id"], "left_anti").join(members.drop("peer_gender", "block"), "peer_id")
    return (steps.select("user_id", "milestone", "vector", "norm").groupBy("user_id").cogroup(near.groupBy("user_id"))
            .applyInArrow(walked, "user_id string, milestone long, peer_id string, score double"))


def with_matched_peers(seekers: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``matched``: the array of peers a seeker already has a stored match with.

    Attaching the (small) per-seeker set before the pool join lets the pair
    filter run inside the join's stage instead of shuffling every pair for an
    anti-join.
    """
    # Only seekers' edges are gathered: a popular pool member's long list is never built.
    m = (match_edges(matches).select("user_id", "peer_id")
         .join(seekers.select("user_id"), "user_id", "left_semi")
         .groupBy("user_id").agg(F.collect_set("peer_id").alias("matched")))
    return (seekers.join(m, "user_id", "left")
            .withColumn("matched", F.coalesce("matched", F.array().cast("array<string>"))))


def without_matched(pairs: DataFrame) -> DataFrame:
    """Drop pairs whose peer is in the seeker's ``matched`` array."""
    return pairs.where(~F.array_contains("matched", F.col("peer_id"))).drop("matched")


def best_per_seeker(scored: DataFrame, cfg: Config = DEFAULT, keys: tuple[str, ...] = ("user_id",)) -> DataFrame:
    """Top-1 candidate per key: highest rounded score, then smaller peer id.

    A grouped min over (-rounded score, peer id) is combined map-side, so the
    shuffle carries one row per key and task rather than every pair.
    """
    order = F.struct((-F.round("score", cfg.score_decimals)).alias("o"), F.col("peer_id"))
    pick = F.min_by(F.struct("peer_id", "score"), order)
    return scored.groupBy(*keys).agg(pick.alias("b")).select(*keys, "b.peer_id", "b.score")


def seekers_with_vectors(users: DataFrame, vectors: DataFrame) -> DataFrame:
    """Regular users of a matchable gender with a non-empty vector: (user_id, gender, vector, norm)."""
    u = users.where(~F.col("is_demo_profile") & F.col("gender").isin("male", "female")).select(
        F.col("id").alias("user_id"), "gender")
    v = vectors.where(F.size("vector") > 0)
    return u.join(v, "user_id").select("user_id", "gender", "vector", vector_norm("vector").alias("norm"))


def score(pairs: DataFrame) -> DataFrame:
    """Add ``score`` to (vector, norm, peer_vector, peer_norm) pairs.

    Uses the dense weight columns when :func:`pool_pairs` added them; both
    forms add the same products in tag order, so they give identical doubles.
    """
    n = sum(1 for c in pairs.columns if c.startswith("_p") and c[2:].isdigit())
    if n:
        d = _dense_dot(n)
        ns, np_ = F.col("norm"), F.col("peer_norm")
        sc = F.when((ns == 0) | (np_ == 0), F.lit(0.0)).otherwise(d / (ns * np_))
        tmp = [c for c in pairs.columns if (c.startswith("_p") or c.startswith("_s")) and c[2:].isdigit()]
        return pairs.withColumn("score", sc).drop(*tmp)
    return pairs.withColumn("score", cosine("vector", "peer_vector", "norm", "peer_norm"))


def with_threshold(df: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Add ``above_threshold``: the score is at least the match threshold (reported only)."""
    return df.withColumn("above_threshold", F.col("score") >= F.lit(cfg.match_threshold))


def record_matches(proposals: DataFrame, matches: DataFrame) -> DataFrame:
    """Get or create stored matches for proposed (user_id, peer_id, score) pairs.

    Pairs are ordered by string (user1_id < user2_id). A stored pair keeps its
    id and score (created = false); a new pair gets an id hashed from the pair
    and the proposal's score (created = true), so a rerun creates nothing.
    """
    from tastegraph.functions.text import stable_uuid

    p = proposals.select(F.least("user_id", "peer_id").alias("user1_id"),
                         F.greatest("user_id", "peer_id").alias("user2_id"), F.col("score").alias("_ps"))
    p = p.groupBy("user1_id", "user2_id").agg(F.max("_ps").alias("_ps"))
    s = matches.select("user1_id", "user2_id", F.col("id").alias("_id"), F.col("compatibility_score").alias("_ss"))
    s = s.groupBy("user1_id", "user2_id").agg(F.min_by(F.struct("_id", "_ss"), "_id").alias("_k")).select(
        "user1_id", "user2_id", "_k._id", "_k._ss")
    j = s.join(p, ["user1_id", "user2_id"], "full")
    created = F.col("_id").isNull()
    return j.select("user1_id", "user2_id",
                    F.when(created, stable_uuid(F.lit("match"), "user1_id", "user2_id")).otherwise(F.col("_id")).alias("match_id"),
                    F.when(created, F.col("_ps")).otherwise(F.col("_ss")).alias("compatibility_score"),
                    created.alias("created"))


def first_matches(users: DataFrame, matches: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """On-demand first match for every regular user from its stored vector.

    status: 'already' (any stored match), 'not_ready' (no stored vector),
    'no_candidate' (unmatchable gender or empty pool side), else 'matched'
    with the best pool peer and score.
    """
    regular = users.where(~F.col("is_demo_profile")).select(
        F.col("id").alias("user_id"), "gender", F.col("personality_vector").alias("vector"))
    has = match_edges(matches).select("user_id").distinct().withColumn("_m", F.lit(True))
    r = regular.join(has, "user_id", "left")
    ready = r.where(F.col("_m").isNull() & (F.size("vector") > 0) & F.col("gender").isin("male", "female"))
    seekers = ready.select("user_id", "gender", "vector", vector_norm("vector").alias("norm"))
    best = best_per_seeker(best_candidates(seekers, pool_members(users), cfg=cfg), cfg)
    j = r.join(best, "user_id", "left")
    status = (F.when(F.col("_m").isNotNull(), "already")
              .when(F.coalesce(F.size("vector") <= 0, F.lit(True)), "not_ready")
              .when(F.col("peer_id").isNull(), "no_candidate")
              .otherwise("matched"))
    j = j.withColumn("status", status)
    matched = F.col("status") == "matched"
    return j.select("user_id", "status", F.when(matched, F.col("peer_id")).alias("peer_id"),
                    F.when(matched, F.col("score")).alias("score"),
                    F.when(matched, F.col("score") >= F.lit(cfg.match_threshold)).alias("above_threshold"))


def pool_coverage(users: DataFrame, best: DataFrame) -> DataFrame:
    """(gender, tag, members, unused, seekers): how seekers' best matches cover the pool.

    ``best`` has one peer_id per seeker. Members are grouped by gender and their heaviest
    stored tag, ties to the smaller tag; '' stands for a null or empty vector.
    """
    heaviest = F.array_min(F.transform(F.map_entries("personality_vector"), lambda e: F.struct(
        (-F.coalesce(e["value"], F.lit(0.0))).alias("less"), e["key"].alias("tag"))))["tag"]
    pool = users.where("is_demo_profile").select(F.col("id").alias("peer_id"), "gender", F.coalesce(heaviest, F.lit("")).alias("tag"))
    load = best.groupBy("peer_id").agg(F.count("*").alias("n"))
    return pool.join(load, "peer_id", "left").groupBy("gender", "tag").agg(
        F.count("*").alias("members"), F.count_if(F.col("n").isNull()).alias("unused"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("seekers"))


def stale_matches(seekers: DataFrame, users: DataFrame, matches: DataFrame, cfg: Config = DEFAULT) -> DataFrame:
    """Stored matches that the current vectors would no longer choose, with the drop in score.

    A seeker with m stored pool peers would now get its m best candidates; a stored peer that
    is none of them is stale. ``seekers`` is :func:`seekers_with_vectors` output.
    """
    vector = F.col("personality_vector")
    peers = users.where("is_demo_profile").select(F.col("id").alias("peer_id"), vector.alias("peer_vector"), F.when(
        F.size(vector) > 0, vector_norm(vector)).otherwise(0.0).alias("peer_norm"))
    held = match_edges(matches).join(peers, "peer_id").join(seekers, "user_id")
    owed = held.groupBy("user_id").agg(F.count_distinct("peer_id").alias("owed"))
    near = best_candidates(seekers.join(owed, "user_id"), pool_members(users), cfg=cfg, picks=F.col("owed"))
    rank = F.row_number().over(Window.partitionBy("user_id").orderBy(F.round("score", cfg.score_decimals).desc(), "peer_id"))
    chosen = near.withColumn("rank", rank).where("rank <= owed").select("user_id", "peer_id")
    now = cosine("vector", "peer_vector", "norm", "peer_norm")
    return held.join(chosen, ["user_id", "peer_id"], "left_anti").select(
        "match_id", "user_id", "peer_id", F.col("compatibility_score").alias("stored_score"), now.alias("current_score"),
        (F.col("compatibility_score") - now).alias("score_drop"))
