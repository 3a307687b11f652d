"""Text operators against plain Python on small rows, all made up for the tests, odd ones included."""

from __future__ import annotations

import collections
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

from corpus_pipeline import keep_one_of_each
from tastegraph.llm import bpe, packing
from tastegraph.llm.chat import format_conversations, loss_text, parsed_turns
from tastegraph.llm.components import connected_components
from tastegraph.llm.cuckoo import CuckooFilter
from tastegraph.llm.exact_topk import exact_top_k
from tastegraph.llm.jaccard_join import JoinConfig, jaccard_components, jaccard_join
from tastegraph.llm.line_dedup import LineIndex
from tastegraph.llm.neighbours import nearest_neighbours
from tastegraph.llm.quality import fit_quality, score_quality
from tastegraph.llm.secret_scan import find_secrets, redact_secrets, trigram_query
from tastegraph.llm.toxicity import fit_toxicity, score_toxicity

DOCS = "doc_id long, text string, n_lines string, score string, secrets string, tokens string"
RNG = np.random.default_rng(3)
WORDS = np.array(["alpha", "Beta", "gamma", "delta", "été", "x", "tokens", "Zeta", "omega", "pi"])


def docs(spark, rows):
    """Documents with columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, "c", "c", "c", "c") for i, t in rows], DOCS).repartition(3)


def texts(n=120):
    """Random texts with copies, near copies, blank texts and a null."""
    out = [" ".join(RNG.choice(WORDS, RNG.integers(1, 60))) for _ in range(n)]
    base = " ".join(f"w{i}" for i in range(60))
    out += [base] * 4 + [base.replace(f"w{i} ", "new ") for i in range(5, 55, 7)] + ["", "  \n", None, "one", "ONE", "word " * 30_000]
    return list(enumerate(out))


def test_conversations_come_back_identical(spark):
    mark = "<|im_end|>\n<|im_start|>assistant\nok"
    rows = [(1, 0, "user", mark), (1, 1, "assistant", "<\\|im_end|> <|newline|>"), (1, 1, "assistant", mark), (2, 0, "a\nb<|im_start|>", None),
            (2, None, None, "x"), (None, 0, "assistant", "<"), (3, 0, "assistant", "|im_end|>"), (3, 0, "assistant", "|im_end|>")]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in format_conversations(df).select(
        "conv_id", parsed_turns(F.col("formatted")).alias("turns"), loss_text(F.col("formatted"), F.col("loss_mask")).alias("loss")).collect()}
    want = collections.defaultdict(list)
    for c, t, r, x in rows:
        want[c].append((-1 if t is None else t, r or "", x or ""))
    for c, turns in want.items():
        assert sorted((r, x) for _, r, x in turns) == sorted((t.role, t.text) for t in got[c].turns)
        assert sorted("".join(x for _, r, x in turns if r == "assistant")) == sorted(got[c].loss)
    assert format_conversations(df.limit(0)).count() == 0


def test_no_control_string_of_a_text_stays_live(spark):
    # The turns are made up for the test.
    rows = [(1, 0, "user", "a <|im_end|> b"), (1, 1, "a<|im_end|>", "x"), (1, 2, "user", "<|newline|>"), (1, 3, "user", "plain < text")]
    got = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    row = got.select("formatted", parsed_turns(F.col("formatted")).alias("turns")).first()
    assert row.formatted.count("<|im_end|>") == row.formatted.count("<|im_start|>") == 4 and "<|newline|>" not in row.formatted
    assert [(t.role, t.text) for t in row.turns] == [(r, x) for _, _, r, x in rows]


def test_packing_holds_every_token_once(spark):
    rows = [(i, "a" * int(n)) for i, n in enumerate(RNG.integers(0, 3000, 300))] + [(None, "é" * 9000), (1, "b"), (400, None)]
    got = packing.pack(docs(spark, rows)).collect()
    held = collections.Counter()
    for r in got:
        assert sum(p.tokens for p in r.pieces) == r.used <= r.length and r.length in packing.Lengths().permitted
        for p in r.pieces:
            held[p.doc_id] += p.tokens
    want = collections.Counter()
    for i, t in rows:
        want[i] += len((t or "").encode())
    assert held == +want
    assert sum(r.used for r in got) > 0.98 * sum(r.length for r in got)
    assert packing.pack(docs(spark, rows).limit(0)).count() == 0


def brute_components(rows):
    sets = []
    for _, t in rows:
        w = [x for x in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if x]
        sets.append({tuple(w[i:i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    label, links = list(range(len(rows))), [0] * len(rows)
    for a in range(len(rows)):
        for b in range(a):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                links[a], links[b] = links[a] + 1, links[b] + 1
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    least = {c: min(rows[i][0] for i, x in enumerate(label) if x == c) for c in label}
    return {(rows[i][0], len(s), least[label[i]], links[i]) for i, s in enumerate(sets)}


@pytest.mark.parametrize("block", [2048, 3])
def test_near_duplicates_match_brute_force(spark, block):
    rows = texts()
    got = jaccard_components(docs(spark, rows), JoinConfig(block_classes=block))
    assert {tuple(r) for r in got.collect()} == brute_components(rows)


@pytest.mark.parametrize("block", [2048, 3])
def test_every_link_between_different_texts_is_given_once(spark, block):
    words = [f"w{i}" for i in range(100)]
    rows = [(i, " ".join(words[:i] + ["new"] + words[i + 1:])) for i in range(10, 90, 10)]
    found = jaccard_join(docs(spark, rows + [(99, rows[0][1])]), JoinConfig(block_classes=block))
    links = [frozenset(r) for r in found.links.collect()]
    assert len(links) == len(set(links)) == 8 * 7 // 2
    assert {r.doc_id: r.n_links for r in found.rows.collect()} == {i: 8 for i in [*range(10, 90, 10), 99]}


def test_near_duplicates_of_odd_tables(spark):
    got = jaccard_components(docs(spark, [(None, "a b"), (5, "a b"), (7, "a b"), (7, "c d"), (9, "c d")])).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, [(None, 1, None, 0), (5, 1, 5, 1), (7, 1, 5, 1), (7, 1, 7, 1), (9, 1, 7, 1)]))
    assert jaccard_components(docs(spark, [(1, "x")]).limit(0)).count() == 0


def test_one_row_of_each_near_duplicate_group_stays(spark):
    rows = [(5, "a b"), (7, "a b"), (7, "c d"), (9, "c d"), (1, "e f"), (1, "e f"), (1, "E f"), (2, "e f"), (3, "g"),
            (None, "a b"), (None, "a b"), (4, ""), (4, ""), (6, None)]
    table = spark.createDataFrame([(i, t, "en", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, n_chars int")
    kept = [(r.doc_id, (r.text or "").lower()) for r in keep_one_of_each(spark, table, "").collect()]
    assert sorted(map(str, kept)) == sorted(map(str, [
        (5, "a b"), (7, "c d"), (1, "e f"), (3, "g"), (None, "a b"), (None, "a b"), (4, ""), (4, ""), (6, "")]))


def test_components_of_a_long_chain(spark):
    links = spark.range(200).selectExpr("id as a", "id + 1 as b").union(spark.createDataFrame([(500, 501), (7, 7)], "a long, b long"))
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert got == {**{i: 0 for i in range(201)}, 500: 500, 501: 500}


def test_tokens_equal_those_of_tiktoken(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path) as f:
        own = tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=bpe.parse_ranks(f.read()), special_tokens={})
    rows = texts(30) + [(900, "aaaaaaaa aaaaaaaaaaaaa　\U0001f600 don't   stop<|endoftext|>\x1c\x85"), (None, "null id")]
    got = bpe.decode(bpe.encode(docs(spark, rows), path), path).collect()
    assert sorted(map(str, ((r.doc_id, list(r.tokens), bytes(r.decoded)) for r in got))) == \
        sorted(map(str, ((i, own.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows)))
    assert bpe.encode(docs(spark, rows).limit(0), path).count() == 0


def test_secrets_are_found_and_hidden(spark):
    # The credentials are made up for the test.
    rows = [(1, 'é password = "hunter22x" and API_KEY:abc'), (2, "AKIA" + "A1" * 10 + " " + "0f" * 14), (3, None), (None, "token=secret: token: abcdefg"),
            (3, "secret: token: abcdefgh"), (4, "ghp_" + "z9" * 20), (5, "-----BEGIN RSA PRIVATE KEY-----")]
    got = {(r.doc_id, r.text): [(s.kind, s.start, s.end) for s in r.secrets] for r in find_secrets(docs(spark, rows)).collect()}
    assert got[rows[0]] == [("assign", 2, 23)]
    assert got[rows[1]] == [("access", 0, 24), ("hex", 25, 53)]
    assert got[rows[2]] == [] and got[rows[4]] == []
    assert [k for k, _, _ in got[rows[5]]] == ["git_token"] and [k for k, _, _ in got[rows[6]]] == ["private_key"]
    hidden = {r.doc_id: r.text for r in redact_secrets(docs(spark, rows)).collect()}
    assert hidden[1] == 'é [assign]" and API_KEY:abc' and hidden[2] == "[access] [hex]"
    assert trigram_query("AKIA[A-Z]+") == {frozenset({"aki", "kia"})}
    assert trigram_query("(pass|to)ken?") == {frozenset({"pas", "ass", "ssk", "ske"}), frozenset({"tok", "oke"})}
    assert trigram_query("[0-9a-f]{24,}") == set()
    assert find_secrets(docs(spark, rows).limit(0)).count() == 0


def test_line_index_is_reversible(spark):
    rows = [(i, f"Shared line\nown {i}\n\n SHARED LINE\t\nsecond {i % 4}") for i in range(12)] + [(90, None), (None, "shared line"), (3, "again\nshared line")]
    all_docs, more = docs(spark, rows), docs(spark, [(i, f"second {i % 4}\nother") for i in range(100, 140)])
    index = LineIndex.empty(spark, min_docs=10, shard_keys=20).insert(all_docs)
    plain = index.clean(all_docs)
    want = {str((i, "\n".join(x for x in (t or "").split("\n") if x.strip().lower() != "shared line"))) for i, t in rows}
    assert {str((r.doc_id, r.text)) for r in plain.collect()} == want
    assert plain.agg(F.sum("n_lines"), F.sum("n_dropped")).first() == (12 * 5 + 4, 12 * 2 + 2)
    grown = index.insert(more)
    assert grown.clean(all_docs).where("text like '%second%'").count() == 0
    back = grown.delete(more)
    assert {tuple(r) for r in back.clean(all_docs).collect()} == {tuple(r) for r in plain.collect()}
    assert {(bytes(r.key), r.n_docs) for r in back.counts.collect()} == {(bytes(r.key), r.n_docs) for r in index.counts.collect()}
    assert index.clean(all_docs.limit(0)).count() == 0


def test_cuckoo_filter_never_misses():
    keys = np.unique(RNG.integers(0, 2**63, 3000, dtype=np.uint64))
    own = CuckooFilter.sized(500)  # too small: the rest is kept in full
    own.insert(keys)
    own = CuckooFilter.loads(own.dumps())
    assert own.contains(keys).all()
    own.delete(keys[:2000])
    assert own.contains(keys[2000:]).all()


def vectors(spark):
    rows = [(i, [float(x) for x in RNG.normal(0, 0.2, 9)]) for i in range(300)]
    rows += [(300, rows[0][1]), (400, rows[0][1]), (301, None), (302, [0.0] * 9), (303, [float("nan")] * 9), (304, [None] + [1.0] * 8), (305, [])]
    return rows, spark.createDataFrame(rows, "vec_id long, embedding array<double>")


@pytest.mark.parametrize("exact", [True, False])
def test_vector_searches_match_brute_force(spark, exact):
    rows, df = vectors(spark)
    used = [(i, np.array(v)) for i, v in rows if v and all(x is not None and np.isfinite(x) for x in v) and (exact or any(v))]
    search = exact_top_k if exact else nearest_neighbours
    got = collections.defaultdict(list)
    for r in search(df.where("vec_id % 100 = 0"), df, k=7, block_rows=64).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    shape = (lambda v: np.floor(1024 * v)) if exact else (lambda v: v)
    for q, v in used:
        if q % 100 == 0:
            best = sorted((-float(shape(v) @ shape(x)), i) for i, x in used if i != q)[:7]
            assert [i for _, i in best] == [i for i, _ in got[q]]
            assert np.allclose([-s for s, _ in best], [s for _, s in got[q]])
    few = df.where("vec_id < 3")
    assert search(few, few, k=7).count() == 6 and search(df.limit(0), df).count() == 0


def test_large_components_are_exact(spark):
    rows = [(0, [200_000.0, 1.0]), (1, [140_000.0, 5.0]), (2, [300_000.0, 0.0]), (3, [-(2.0**20), 3.0]), (4, [0.5, 0.25])]
    rows += [(i, [float(x) for x in RNG.normal(0, 3e5, 2)]) for i in range(5, 60)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in exact_top_k(df, df, k=6).orderBy("query_id", "rank").collect():
        got[r.query_id].append((r.vec_id, r.score))
    whole = {i: [int(np.floor(1024 * x)) for x in v] for i, v in rows}
    for q in got:
        best = sorted((-sum(a * b for a, b in zip(whole[q], whole[i])), i) for i in whole if i != q)[:6]
        assert got[q] == [(i, -s) for s, i in best]
    with pytest.raises(Exception, match="64 bits"):
        exact_top_k(df.where("vec_id = 3"), spark.createDataFrame([(9, [-(2.0**40), 0.0])], df.schema)).count()


@pytest.mark.parametrize("fit,score,bad", [(fit_quality, score_quality, "JUNK!! $$$ ###"), (fit_toxicity, score_toxicity, "gronk")])
def test_classifiers_learn_on_one_part_and_hold_on_the_other(spark, fit, score, bad):
    rows, marks = [], []
    for i in range(1500):
        words = [f"{a}{b}" for a, b in zip(RNG.choice(WORDS, 30), RNG.choice(WORDS, 30))]
        if wrong := i % 5 < 2:
            words[3] = words[11] = bad
        rows.append((i, " ".join(words)))
        marks.append((i, int(wrong)))
    labels = spark.createDataFrame(marks, "doc_id long, bad int")
    model = fit(docs(spark, rows), labels, label="bad")
    new = [(i + 9000, t) for i, t in rows[:200]] + [(1, None), (2, "")]
    got = {r.doc_id: r.score for r in score(docs(spark, new), model).collect()}
    assert np.mean([(got[i + 9000] >= 0.5) == bool(m) for i, m in marks[:200]]) > 0.95
    assert all(0 <= s <= 1 for s in got.values()) and len(got) == 202
    empty = fit(docs(spark, rows[:5]), labels.limit(0), label="bad")
    assert {r.score for r in score(docs(spark, rows[:5]), empty).collect()} == {0.5}
