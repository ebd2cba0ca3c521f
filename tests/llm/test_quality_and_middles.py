"""Quality ranking, fill-in-the-middle texts and centroid clustering against plain Python."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierforge.llm import centroids, fill_middle, jobs, quality
from tierforge.session import run_folder

# Texts made up for this test: odd characters, markers of the training format, lone spaces, and one long text.
TEXTS = [None, "", " ", "a", "é", "🙂🙂 á", "one two  three\n\nfour", "has <P> inside", "ends with <S", "<", "M> starts", "\n\n", "  lead",
         "zwölf Boxkämpfer jagen 🙂 Viktor\n" * 4000, "same", "same"]
DIGITS = 8


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def rearranged(doc_id, text: str | None) -> tuple:
    text = text or ""
    draws = [int(sha(f"1:{'' if doc_id is None else doc_id}")[i * DIGITS:][:DIGITS], 16) for i in range(4)]
    a, b = sorted(d % (len(text) + 1) for d in draws[:2])
    if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
        return doc_id, len(text), "plain", None, None, sha(text), sha(text)
    pre, mid, suf = text[:a], text[a:b], text[b:]
    spm = draws[3] % 100 < 20
    out = f"<S>{suf}<P>{pre}<M>{mid}" if spm else f"<P>{pre}<S>{suf}<M>{mid}"
    return doc_id, len(text), "spm" if spm else "psm", len(pre), len(mid), sha(out), sha(text)


@pytest.mark.parametrize("source", ["odd", "empty", "sample"])
def test_middle_filling_texts(spark, sf_small, source):
    folder = sf_small
    if source != "sample":
        rows = [(i, t, "x") for i, t in enumerate(TEXTS * 12)] + [(None, "null id", "x"), (1, "a", "x")]
        docs = spark.createDataFrame(rows, "doc_id long, text string, units string")
        folder = run_folder(spark, "test")
        (docs.limit(0) if source == "empty" else docs).write.parquet(f"{folder}/documents.parquet")
    want = [rearranged(r.doc_id, r.text) for r in spark.read.parquet(f"{folder}/documents.parquet").collect()]
    got = [tuple(r) for r in jobs.middle_filling_texts(spark, folder).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert source != "odd" or {r[2] for r in got} == {"plain", "psm", "spm"}


SPLIT = {"character": r"(?s).", "word": r"^\s+|\S+\s*", "line": r"[^\n]*\n|[^\n]+"}


@pytest.mark.parametrize("unit", SPLIT)
def test_cuts_fall_between_units(monkeypatch, unit):
    monkeypatch.setattr(fill_middle, "BLOCK", 7)
    for text in filter(None, TEXTS):
        text = text[:300]
        units = re.findall(SPLIT[unit], text)
        counts = fill_middle.BlockCounts(text.encode(), unit)
        assert counts.units == len(units)
        for n in range(len(units) + 1):
            head = "".join(units[:n])
            assert counts.cut_after(n) == (len(head.encode()), len(head))


def test_markers_that_could_run_together_are_refused():
    for marks in (("a", "a", "b"), ("<>", ">x", "y"), ("", "a", "b"), ("xyx", "a", "b")):
        with pytest.raises(ValueError):
            fill_middle.Markers(*marks)


def clustered(rows: list[tuple], k: int, rounds: int, width: int) -> list[tuple]:
    """Every distance of every vector to every centroid, in Python's whole numbers."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and len(v) == width and all(x is not None and math.isfinite(x) for x in v)]
    middles = [v for _, v in sorted(kept, key=lambda r: (sha(f"2:{r[0]}"), r[1]))[:k]]
    far = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c, strict=True))
    assign = lambda: [min((far(v, c), n) for n, c in enumerate(middles)) for _, v in kept]
    for _ in range(rounds):
        groups = defaultdict(list)
        for (_, n), (_, v) in zip(assign(), kept, strict=True):
            groups[n].append(v)
        for n, vs in groups.items():
            middles[n] = [sum(x) // len(vs) for x in zip(*vs, strict=True)]
    last = assign()
    inertia = defaultdict(int)
    for d, n in last:
        inertia[n] += d
    digest = [sha(",".join(map(str, c))) for c in middles]
    return [(i, n, d, inertia[n], sum(inertia.values()), digest[n]) for (i, _), (d, n) in zip(kept, last, strict=True)]


def test_vector_clusters(spark, sf_small):
    rows = [tuple(r) for r in spark.read.parquet(f"{sf_small}/embeddings.parquet").select("vec_id", "embedding").collect()]
    assert sorted(map(tuple, jobs.vector_clusters(spark, sf_small).collect())) == sorted(clustered(rows, 40, 5, 64))


@pytest.mark.parametrize("k", [1, 3, 50])
def test_odd_vectors_are_clustered(spark, k):
    nan, inf = math.nan, math.inf
    vectors = [None, [], [1.0], [1.0, None], [nan, 0.0], [inf, 0.0], [1.0, 2.0, 3.0], [0.0, 0.0], [0.0, 0.0], [1.0, 0.0], [-1.0, 0.0], [0.0, 2.5], [7.1, -3.3]]
    rows = list(enumerate(vectors * 3))
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<float>, cluster int").repartition(5)
    found, middles = centroids.cluster_vectors(table, k, 4, 2, 256)
    want = clustered([(i, v and [None if x is None else float(np.float32(x)) for x in v]) for i, v in rows], k, 4, 2)
    assert sorted(map(tuple, found.collect())) == [w[:3] for w in sorted(want)]
    assert {w[5] for w in want} <= set(centroids.centroid_digests(middles))
    none, _ = centroids.cluster_vectors(table.limit(0), k, 4, 2)
    assert none.count() == 0


def test_tournament_agrees_with_all_distances():
    rng = np.random.default_rng(5)
    middles, x = rng.integers(-3, 4, (30, 3)), rng.integers(-4, 5, (5000, 3))
    every = ((x[:, None] - middles[None]) ** 2).sum(2)
    winner, distance = centroids.Bisectors(middles).nearest(x)
    assert (winner == every.argmin(1)).all() and (distance == every.min(1)).all()


def test_quality_of_unseen_documents(spark, sf_mid):
    scored = jobs.document_quality(spark, sf_mid)
    assert scored.count() == spark.read.parquet(f"{sf_mid}/documents.parquet").count()
    assert scored.where("score is null or score < 0 or score > 1 or predicted <> int(score >= 0.3)").isEmpty()
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet")
    held = scored.join(labels, "doc_id").where("held_out").collect()
    assert all(zlib.crc32(str(r.doc_id).encode()) % 5 == 0 for r in held)
    good, poor = ([r.score for r in held if r.quality == q] for q in (1, 0))
    assert np.mean([g > p for g in good for p in poor]) > 0.97
    assert np.mean([r.predicted == r.quality for r in held]) > 0.95


def test_quality_of_odd_documents(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, "Plain words in a row.", "!!! ### $$$"])] + [(None, "x", "x")], "doc_id long, text string, label string")
    labels = [(i, int(i % 3 > 0), 0) for i in range(12)] + [(3, 1, 0), (4, None, 0), (None, 1, 0), (999, 0, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, quality int, text int")
    for marks in (labels, labels.where("quality = 1"), labels.limit(0)):
        model = quality.fit_quality_model(docs, marks)
        scores = [r[0] for r in docs.select(quality.quality_score(F.col("text"), model)).collect()]
        assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores)
        assert marks is labels or len(set(scores)) == 1
    assert docs.limit(0).select(quality.quality_score(F.col("text"), model)).count() == 0


def test_every_labelled_text_counts(spark, monkeypatch):
    # texts made up for this test, each with other numbers of letters and digits
    rows = [(i, "a" * (i % 100 + 1) + " " + "1" * (i // 100 + 1), int(i < 6000)) for i in range(7000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    met, real = [], quality.rank_pairs
    monkeypatch.setattr(quality, "rank_pairs", lambda pairs, spread: met.extend(pairs.select(side).distinct().count() for side in ("better", "worse")) or real(pairs, spread))
    quality.fit_quality_model(docs, docs.select("doc_id", "quality"))
    assert met == [6000, 1000]


def test_traits_do_not_depend_on_the_chunk(monkeypatch):
    whole = [quality.traits(t) for t in TEXTS]
    monkeypatch.setattr(quality, "CHUNK", 10)
    assert np.allclose(whole, [quality.traits(t) for t in TEXTS])
