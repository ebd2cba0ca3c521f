"""Top-k search, URL rules and components against brute force, and the pipeline's stages."""

from __future__ import annotations

import math
import os
import re
from collections import defaultdict

import numpy as np
import pytest

import corpus_pipeline
from tierforge.llm import jobs, topk, url_rules
from tierforge.llm.components import connected
from tierforge.session import run_folder


def test_nearest_vectors(spark, sf_small):
    rows = {r.vec_id: np.floor(256 * np.array(r.embedding, np.float64)).astype(int)
            for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").collect()}
    want = []
    for q in (i for i in rows if i % 50 == 0):
        best = sorted((-int(rows[q] @ v), i) for i, v in rows.items() if i != q)[:5]
        want += [(q, n, i, -s) for n, (s, i) in enumerate(best, 1)]
    assert sorted(map(tuple, jobs.nearest_vectors(spark, sf_small).collect())) == sorted(want)


def test_odd_vectors_and_ties(spark, monkeypatch):
    monkeypatch.setattr(topk, "PIECE", (2, 3))
    nan = math.nan
    vectors = [[1.0, 1.0], [1.0, 1.0], [1.0], [], None, [nan, 1.0], [None, 1.0], [math.inf, 0.0], [-1.0, 0.0], [1.0, 1.0], [2.0, 0.0]]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    got = [tuple(r) for r in topk.exact_top_k(df.where("vec_id in (0, 4, 5)"), df, 4).orderBy("rank").collect()]
    assert got == [(0, 1, 1, 2.0), (0, 2, 9, 2.0), (0, 3, 10, 2.0), (0, 4, 2, 1.0)]
    assert topk.exact_top_k(df.limit(0), df).count() == topk.exact_top_k(df, df.limit(0)).count() == 0


# Web addresses made up for this test, some of them malformed.
URLS = [None, "", "no scheme", "http://", "http://EXAMPLE.org", "http://example.org/", "https://www.Example.org/es/1?x=/de/",
        "http://example.org/en/12#top", "http://badexample.org/es/1", "http://a.b.c.com/fr/1", "http://com/de/", "http://x.com:80/de/",
        "http://example.net/de/1", "ftp://q.org?x", "http://..org/", "http://.com/de/", "a://b://c.org/", "http://example.org/es/\nx", "http://été.org/"]


def verdict(url: str | None, rules) -> tuple:
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (re.sub("[A-Z]", lambda c: c[0].lower(), m[1]), m[2]) if m else ("", "")
    fits = [(len(h) + len(p), len(h), h + p, v) for v, h, p in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    return (host, path, *(max(fits)[2:] if fits else (None, "allow")))


@pytest.mark.parametrize("source", ["odd", "table", "empty"])
def test_url_verdicts(spark, sf_mid, source):
    pages = spark.createDataFrame(list(enumerate(URLS * 9)), "page_id long, url string")
    pages = {"odd": pages, "empty": pages.limit(0), "table": spark.read.parquet(f"{sf_mid}/pages.parquet")}[source]
    more = [*jobs.URL_RULES, ("block", "c.com", "/"), ("allow", "b.c.com", "/fr"), ("block", "www.example.org", "/es/1")]
    for rules in (jobs.URL_RULES, more):
        got = url_rules.judge_urls(pages, spark.createDataFrame(rules, "verdict string, host string, path string"))
        want = [(r.page_id, *verdict(r.url, rules)) for r in pages.collect()]
        assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_connected_long_chain_and_star(spark):
    rng = np.random.default_rng(3)
    names = rng.permutation(400).tolist()
    chain = list(zip(names[:200], names[1:200], strict=False))
    star = [(names[200], n) for n in names[201:]]
    got = {r.node: r.root for r in connected(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(names[:200], min(names[:200])), **dict.fromkeys(names[200:], min(names[200:]))}


def test_pipeline_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    ids, columns = {r.doc_id for r in docs.select("doc_id").collect()}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        out = f"{run_folder(spark, 'test')}/{len(ids)}"
        stage(spark, docs, sf_small).write.parquet(out)
        docs = spark.read.parquet(out)
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept and kept <= ids, name
        if name != "packing":
            assert docs.columns == columns and docs.count() == len(kept)
        if name in ("secret scan", "packing", "language identification"):
            assert kept == ids
        ids = kept


def test_pipeline_on_odd_tables(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    packed = corpus_pipeline.run(spark, folder).collect()
    fill = defaultdict(int)
    for r in packed:
        fill[r.sequence_id] += r.length
    assert packed and max(fill.values()) <= 2048
