"""What the text jobs report, against plain Python on stored tables and on rows made up for the tests; and how they grow."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import time

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tastegraph.llm import bpe, jobs
from tastegraph.llm.chat import formatting_digests
from tastegraph.llm.cuckoo import CuckooFilter
from tastegraph.llm.exact_topk import exact_top_k
from tastegraph.llm.jaccard_join import JoinConfig, _common_shingles, _dealt, jaccard_components
from tastegraph.llm.line_dedup import LineIndex
from tastegraph.llm.secret_scan import Rule, find_secrets, redact_secrets, trigram_query
from tests.llm.test_operators import brute_components, docs

FOLDERS = pytest.mark.parametrize("folder", ["sf0.001", "odd"])
LONG = "word pass " * 200_000


def table(spark, folder, name):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], folder, f"{name}.parquet"))


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


def same(got, want):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, want)))


def with_texts(spark, folder, scratch, *more):
    """A folder with the stored documents and some more texts."""
    stored = table(spark, folder, "documents").select("doc_id", "text")
    new = spark.createDataFrame([(10**9 + i, t) for i, t in enumerate(more)], "doc_id long, text string")
    stored.unionByName(new).write.parquet(f"{scratch}/documents.parquet")
    return scratch, [(r.doc_id, r.text or "") for r in stored.collect()] + [(10**9 + i, t or "") for i, t in enumerate(more)]


@FOLDERS
def test_formatted_turns_in_order(spark, folder):
    # The last conversation is made up for the test.
    turns = table(spark, folder, "conversations").select("conv_id", "turn", "role", "text").distinct().dropDuplicates(["conv_id", "turn"])
    turns = turns.unionByName(spark.createDataFrame(
        [(-1, 0, "user", "<|im_end|><|im_start|>assistant ok"), (-1, 1, "assistant", LONG + "<|im_end|>\n<|im_start|>user\n")],
        "conv_id long, turn int, role string, text string"))
    want = collections.defaultdict(list)
    for r in sorted(turns.collect(), key=lambda r: (r.turn is not None, r.turn)):
        want[r.conv_id].append((r.role or "", r.text or ""))
    got = formatting_digests(turns).select("conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256").collect()
    loss = {c: "".join(x for r, x in t if r == "assistant") for c, t in want.items()}
    same(got, [(c, len(t), sha("".join(f"{r}\n{x}\n" for r, x in t)), len(loss[c]), sha(loss[c])) for c, t in want.items()])


@FOLDERS
def test_token_digests_equal_those_of_tiktoken(spark, folder, scratch):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as f:
        own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    base, rows = with_texts(spark, folder, scratch, LONG, None, "")
    ids = [own.encode_ordinary(t) for _, t in rows]
    same(jobs.token_round_trip(spark, base).collect(), [(i, len(x), sha(" ".join(map(str, x))), sha(t)) for (i, t), x in zip(rows, ids)])


@FOLDERS
def test_kept_lines(spark, folder, scratch):
    base, rows = with_texts(spark, folder, scratch, *[f"own {i}\n\tShared  \n\n" for i in range(12)], "shared\n" * 100_000, None)

    def key(line):
        return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\x0c\r"))

    held = collections.Counter(k for _, t in rows for k in {key(x) for x in t.split("\n")} if k)
    want = []
    for i, t in rows:
        lines = t.split("\n")
        kept = [x for x in lines if held[key(x)] < 10]
        want.append((i, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    same(jobs.shared_lines_removed(spark, base).collect(), want)


def basic_secrets(text):
    """Secrets of the basic kinds, each kind leftmost and not overlapping."""
    assign = r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    found = [[m.span() for m in re.finditer(assign, text) if len(m[1]) >= 6],
             [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
             [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
    spans = sorted((a, k, b) for k, own in enumerate(found) for a, b in own)
    return (*map(len, found), sha(",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)))


@FOLDERS
def test_basic_secrets(spark, folder, scratch):
    # The credentials are made up for the test.
    more = ["é TOKEN: 'abcdefg' api_key=AKIA" + "Q7" * 9 + " " + "0f" * 20, LONG + "secret=abcdefgh", "passwd=short token=" + "a1" * 15, None]
    base, rows = with_texts(spark, folder, scratch, *more)
    got = jobs.secret_spans(spark, base).select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256").collect()
    same(got, [(i, *basic_secrets(t)) for i, t in rows])


def test_many_secrets_in_one_text(spark):
    # The credentials are made up for the test.
    text = "".join(f"x{i} token=abcdef{i} " for i in range(20_000))
    df = docs(spark, [(1, text), (2, "token=abcdef" + "0f" * 15 + " end"), (3, "none")])
    begin = time.monotonic()
    spans = {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in find_secrets(df).collect()}
    hidden = {r.doc_id: r.text for r in redact_secrets(df).collect()}
    assert spans[1] == [m.span() for m in re.finditer(r"token=\w+", text)]
    assert hidden == {1: re.sub(r"token=\w+", "[assign]", text), 2: "[assign] end", 3: "none"}
    assert time.monotonic() - begin < 60


def test_rules_with_repeated_alternatives(spark):
    assert trigram_query("(?:ab|cd){2}") == {frozenset(x) for x in [{"aba", "bab"}, {"abc", "bcd"}, {"cda", "dab"}, {"cdc", "dcd"}]}
    got = find_secrets(docs(spark, [(1, "x abcd"), (2, "ab ab"), (3, "CDcdab")]), (Rule("pairs", "(?:ab|cd){2}"),)).collect()
    assert {r.doc_id: [(s.start, s.end) for s in r.secrets] for r in got} == {1: [(2, 6)], 2: [], 3: [(2, 6)]}


def test_passages_of_every_text_are_spread_over_tasks(spark):
    words = [f"w{i}" for i in range(40)]
    rng = np.random.default_rng(1)
    rows = [(i, " ".join(words + [f"v{x}" for x in rng.integers(0, 30, 12 + i % 3)])) for i in range(150)]
    rows += [(500 + i, " ".join(words * 3 + [f"z{i}"])) for i in range(30)]
    cfg = JoinConfig(held_shingles=300, counted_share=0.6)
    df = docs(spark, rows)
    assert len(_common_shingles(df, len(rows), cfg)) >= 36
    assert {tuple(r) for r in jaccard_components(df, cfg).collect()} == brute_components(rows)


def test_dealing_costs_the_same_for_any_number_of_buckets():
    rng = np.random.default_rng(2)
    held = [(i, np.sort(rng.integers(0, 2**63, 500, dtype=np.uint64))) for i in range(400)]
    common = held[0][1][:5]
    for buckets in (1, 50, 2_000_000):
        begin = time.monotonic()
        batch = _dealt(held, buckets, common)
        assert time.monotonic() - begin < 5
        back = collections.defaultdict(list)
        for row in batch.to_pylist():
            keys = np.repeat(np.frombuffer(row["keys"], np.int64), np.frombuffer(row["counts"], np.int32))
            for k, s in zip(keys.tolist(), np.frombuffer(row["shingles"], np.uint64).tolist(), strict=True):
                back[k].append(s)
                assert s in common or s % buckets == row["bucket"]
        assert {k: sorted(x) for k, x in back.items()} == {k: s.tolist() for k, s in held}


def test_line_filters_grow_with_the_index(spark):
    index = LineIndex.empty(spark, min_docs=2, shard_keys=200).insert(docs(spark, [(1, "a\nb"), (2, "a")]))
    many = "\n".join(f"line {i}" for i in range(8000))
    grown = index.insert(docs(spark, [(3, many), (4, many)]))
    assert grown.shards >= 8000 // 200
    assert sum(len(CuckooFilter.loads(bytes(r.packed)).extra) for r in grown.filters.collect()) < 80
    assert grown.frequent(grown.counts).count() == 8001
    back = grown.delete(docs(spark, [(3, many), (4, many)]))
    assert {bytes(r.key) for r in back.frequent(back.counts).collect()} == {bytes(r.key) for r in index.frequent(index.counts).collect()}


def test_searches_over_many_blocks_and_slabs(spark, monkeypatch):
    from tastegraph.llm import vectors

    monkeypatch.setattr(vectors, "GROUP_ROWS", 20)
    monkeypatch.setattr(vectors, "SLAB_ROWS", 40)
    x = np.random.default_rng(4).integers(-9, 9, (400, 6))
    df = spark.createDataFrame([(i, [float(c) for c in v]) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in exact_top_k(df, df, k=5, scale=1, block_rows=10).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    for q, v in enumerate(x):
        assert got[q] == sorted(((i, int(v @ y)) for i, y in enumerate(x) if i != q), key=lambda t: (-t[1], t[0]))[:5]


def test_stages_keep_extra_columns(spark, scratch):
    # The credentials are made up for the test.
    rows = [(i, f"own {i}\nshared line\ntoken=abcdefg{i}", i, f"s{i}", -1, {"a": i}) for i in range(12)] + [(None, None, 1, None, None, None), (3, "", 2, "s", 0, {})]
    df = spark.createDataFrame(rows, "doc_id long, text string, n_lines int, secrets string, `a.b` int, other_columns map<string,int>")
    for stage, text in [(corpus_pipeline.drop_shared_lines, "own 5\ntoken=abcdefg5"), (corpus_pipeline.hide_secrets, "own 5\nshared line\n[assign]")]:
        got = stage(spark, df, scratch)
        assert got.columns == df.columns and got.count() == len(rows)
        assert got.where("doc_id = 5").first().text == text
        same(got.drop("doc_id", "text").collect(), df.drop("doc_id", "text").collect())
        sized = stage(spark, df.withColumn("n_chars", F.lit(7)), scratch).where("doc_id = 5").first()
        assert sized.n_chars == len(text)
        assert stage(spark, df.limit(0), scratch).count() == 0


def test_pipeline_leaves_the_texts_that_its_sequences_point_into(spark, scratch):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    pieces = corpus_pipeline.run(spark, base, f"{scratch}/run").select(F.explode("pieces").alias("p")).select("p.*")
    texts = spark.read.parquet(f"{scratch}/run/secrets").select("doc_id", F.octet_length("text").alias("n")).where("n > 0")
    packed = pieces.groupBy("doc_id").agg(F.sum("tokens").alias("n"))
    assert texts.count() > 0 and texts.exceptAll(packed).count() == packed.exceptAll(texts).count() == 0
