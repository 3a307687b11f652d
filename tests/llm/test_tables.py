"""Resampling, clustering and web archives against plain Python, on stored tables and on small odd rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import math
import os
import re
import zlib

import numpy as np
import pytest

from tastegraph.llm import jobs, warc
from tastegraph.llm.clustering import ClusteringConfig, cluster_vectors
from tastegraph.llm.resampling import resample, span_checksums

RNG = np.random.default_rng(5)


def same(got, want):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, map(tuple, want)))


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def buckets_of(text):
    w = words_of(text)
    return [zlib.crc32(f.encode()) % 10_000 for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]


def resampled(docs, target):
    """Rows that resampling has to return, one document at a time."""
    source, aim = collections.Counter(), collections.Counter()
    for _, t in docs:
        source.update(buckets_of(t))
    for t in target:
        aim.update(buckets_of(t))
    n, m = source.total(), aim.total()
    out, drawn = {}, []
    for i, (doc, text) in enumerate(docs):
        own = buckets_of(text)
        gains = [math.floor(1000 * math.log((aim[b] + 1) * (n + 10_000) / ((source[b] + 1) * (m + 10_000)))) for b in own]
        weight = sum(gains) // len(own) if own else 0
        score = None
        if doc is not None:
            h = int(hashlib.sha256(f"7:{doc}".encode()).hexdigest()[:8], 16)
            score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
            if len(words_of(text)) >= 20:
                drawn.append((-score, doc, i))
        out[i] = [doc, len(own), weight, score, None]
    for rank, (_, _, i) in enumerate(sorted(drawn)[:25 * len(drawn) // 100], 1):
        out[i][4] = rank
    return out.values()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_resampling_equals_plain_python(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text").collect()
    target = [r.text for r in spark.read.parquet(f"{base}/benchmark.parquet").collect()]
    same(jobs.resampled_documents(spark, base).collect(), resampled(docs, target))


def test_resampling_of_odd_rows(spark):
    long_word = "漢" * 70_000
    rows = [(1, None), (2, ""), (3, "..."), (None, "a b " * 20), (4, "A-b_c É" * 30), (5, long_word), (6, "x y " * 100_000)]
    rows += [(i, "same words " * 12) for i in range(10, 40)] + [(9, "twice " * 20), (9, "twice " * 20)]
    df = spark.createDataFrame([(i, t, "c") for i, t in rows], "doc_id long, text string, weight string").repartition(3)
    target = spark.createDataFrame([("same words",), (None,), (long_word,)], "text string")
    same(resample(df, target).collect(), resampled(rows, ["same words", None, long_word]))
    same(resample(df, target.limit(0)).collect(), resampled(rows, []))
    assert resample(df.limit(0), target).count() == 0


def test_checksums_of_overlapping_and_long_spans():
    data = RNG.integers(0, 256, 300_000, dtype=np.uint8)
    starts = RNG.integers(0, 200_000, 2000)
    ends = starts + np.where(RNG.random(2000) < 0.1, RNG.integers(1, 100_000, 2000), RNG.integers(1, 200, 2000))
    assert span_checksums(data, starts, ends).tolist() == [zlib.crc32(data[a:b].tobytes()) for a, b in zip(starts, ends)]


def clustered(rows, dim=64, clusters=16):
    """Rows that clustering has to return, with Python integers."""
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if i is not None and v is not None and len(v) == dim and all(x is not None and math.isfinite(x) for x in v)]
    start = sorted(kept, key=lambda r: (hashlib.sha256(f"1:{r[0]}".encode()).hexdigest(), r[1]))[:clusters]
    centroids = [v for _, v in start]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), k) for k, c in enumerate(centroids))

    for _ in range(3):
        own = collections.defaultdict(list)
        for _, v in kept:
            own[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(own[k]) for x in zip(*own[k])] if own[k] else c for k, c in enumerate(centroids)]
    found = [(i, *nearest(v)) for i, v in kept]
    per = collections.Counter()
    for _, d, k in found:
        per[k] += d
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return [(i, k, d, per[k], per.total(), digest[k]) for i, d, k in found]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_clusters_equal_plain_python(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()]
    same(jobs.embedding_clusters(spark, base).collect(), clustered(rows))


def test_clusters_of_odd_rows(spark):
    rows = [(int(i % 250), [float(x) for x in v]) for i, v in enumerate(RNG.normal(0, 0.5, (300, 5)))] + [(900 + i, [9.0, -9.5, 0.0, 1.0, 70_000.0]) for i in range(200)]
    odd = [(None, [1.0] * 5), (1, None), (2, []), (3, [1.0] * 4), (4, [float("nan")] * 5), (5, [float("inf")] * 5), (6, [None] + [1.0] * 4)]
    df = spark.createDataFrame([(i, v, "c") for i, v in rows + odd], "vec_id long, embedding array<double>, cluster string").repartition(3)
    cfg = ClusteringConfig(dimension=5, columns=2, block_rows=16)
    same(cluster_vectors(df, cfg).collect(), clustered(rows, 5))
    same(cluster_vectors(df.where("vec_id between 7 and 9"), cfg).collect(), clustered([r for r in rows if 7 <= r[0] <= 9], 5))
    assert cluster_vectors(df.where("cluster = 'none'"), cfg).count() == 0
    with pytest.raises(Exception, match="exact distances"):
        cluster_vectors(spark.createDataFrame([(1, [1e30] * 5), (2, [0.0] * 5)], "vec_id long, embedding array<double>"), cfg).count()


def archived(rows):
    """Rows that the archive report has to return."""
    last = collections.defaultdict(list)
    for i, html in rows:
        last[html or ""].append(i)
    out = []
    for i, html in rows:
        payload, top = (html or "").encode(), max((x for x in last[html or ""] if x is not None), default=None)
        revisit = len(payload) >= 1000 and i is not None and i < top
        out.append((i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", top if revisit else None))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_archives_come_back_whole(spark, folder):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = [(r.page_id, r.html) for r in spark.read.parquet(f"{base}/pages.parquet").collect()]
    same(jobs.archived_pages(spark, base).collect(), archived(rows))


def test_archives_of_odd_pages(spark, scratch):
    trap = "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nWARC/1."
    rows = [(i, "é<p>" * 400) for i in range(40)] + [(50, trap), (51, trap * 60), (52, trap * 60), (53, None), (54, ""), (55, "a" * 999), (56, "a" * 999),
                                                    (None, "é<p>" * 400), (57, "b\r\n" * 900_000), (58, "c" * 1000), (58, "c" * 1000), (59, "\r\n\r\n")]
    df = spark.createDataFrame([(i, None if i == 53 else f"http://example.org/{i}\r\nX: y", h, "c") for i, h in rows],
                               "page_id long, url string, html string, payload string").repartition(3)
    df.write.parquet(f"{scratch}/pages.parquet")
    same(jobs.archived_pages(spark, scratch).collect(), archived(rows))
    back = warc.read_archives(spark, write(df, f"{scratch}/archives"))
    whole = warc.resolve_revisits(back, ["payload"])
    assert collections.Counter(bytes(r.payload) for r in whole.collect()) == collections.Counter((h or "").encode() for _, h in rows)
    assert {r.uri for r in back.where("record_id = '<urn:record:50>'").collect()} == {"http://example.org/50%20%20X:%20y"}
    assert warc.read_archives(spark, write(df.limit(0), f"{scratch}/none")).count() == 0


def write(pages, folder):
    warc.write_archives(warc.mark_revisits(warc.page_records(pages)), folder)
    return folder
