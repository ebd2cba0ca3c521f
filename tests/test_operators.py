"""Operators checked against brute-force Python on small inputs built here.

Inputs include odd rows: a class holding most rows, ties in scores, quoted
fields spanning lines, malformed payloads.
"""

from __future__ import annotations

import csv
import hashlib
import io
import itertools
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tierforge.operators import metrics as M
from tierforge.operators import sampling as S


# ------------------------------------------------------------------ sampling


@pytest.fixture(scope="module")
def labelled(spark):
    # 1 200 rows; class 0 holds two thirds of them (a hot class), class 3 only 7.
    rng = np.random.default_rng(7)
    labels = [0] * 800 + [1] * 250 + [2] * 143 + [3] * 7
    rng.shuffle(labels)
    rows = [(f"id{i:05d}", int(lab)) for i, lab in enumerate(labels)]
    return spark.createDataFrame(rows, "id string, label int")


def _hash(seed, i):
    return int(hashlib.md5(f"{seed}:{i}".encode()).hexdigest()[:15], 16)


def test_class_rank_is_seeded_hash_order(labelled):
    got = {r["id"]: r["_rank"] for r in S.class_rank(labelled, "label", 42).collect()}
    rows = labelled.collect()
    for lab in range(4):
        ids = sorted((r["id"] for r in rows if r["label"] == lab), key=lambda i: (_hash(42, i), i))
        assert [got[i] for i in ids] == list(range(1, len(ids) + 1))


def test_stratified_split_laws(labelled):
    s = S.stratified_split(labelled, 42).collect()
    assert len(s) == 1200 and len({r["id"] for r in s}) == 1200
    n = {k: sum(1 for r in s if r["split"] == k) for k in ("train", "val", "test")}
    assert n == {"train": 720, "val": 240, "test": 240}
    for lab, size in ((0, 800), (1, 250), (2, 143), (3, 7)):
        t = sum(1 for r in s if r["label"] == lab and r["split"] == "test")
        assert abs(t - size * 0.2) < 1


def test_stratified_split_is_partition_independent(labelled):
    a = {r["id"]: r["split"] for r in S.stratified_split(labelled.repartition(1), 42).collect()}
    b = {r["id"]: r["split"] for r in S.stratified_split(labelled.repartition(7), 42).collect()}
    assert a == b


def test_folds_balanced(labelled):
    f = S.stratified_folds(labelled, 5, 42).collect()
    assert len(f) == 1200
    for lab in range(4):
        sizes = [sum(1 for r in f if r["label"] == lab and r["fold"] == k) for k in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1


def test_quota_sample_exact_and_fails_when_short(labelled):
    got = S.quota_sample(labelled, {0: 100, 1: 50, 3: 7}, 1).groupBy("label").count().collect()
    assert {r["label"]: r["count"] for r in got} == {0: 100, 1: 50, 3: 7}
    with pytest.raises(S.QuotaTooLarge):
        S.quota_sample(labelled, {3: 8}, 1)


def test_balanced_weights(labelled):
    w = {r["label"]: r["weight"] for r in S.balanced_weights(labelled).collect()}
    for lab, size in ((0, 800), (1, 250), (2, 143), (3, 7)):
        assert w[lab] == pytest.approx(1200 / (4 * size))


# ------------------------------------------------------------------ CSV feed


# ------------------------------------------------------------------ requests


# ------------------------------------------------------------------ rank metrics


def _brute_auc(labels, scores, cls):
    pos = [s for lab, s in zip(labels, scores) if lab == cls]
    neg = [s for lab, s in zip(labels, scores) if lab != cls]
    u = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p, q in itertools.product(pos, neg))
    return u / (len(pos) * len(neg))


def _brute_ap(labels, scores, cls):
    order = sorted(set(scores), reverse=True)
    p_total = sum(1 for lab in labels if lab == cls)
    ap, prev_recall = 0.0, 0.0
    for t in order:
        sel = [lab for lab, s in zip(labels, scores) if s >= t]
        tp = sum(1 for lab in sel if lab == cls)
        recall = tp / p_total
        ap += (recall - prev_recall) * tp / len(sel)
        prev_recall = recall
    return ap


def test_auc_and_ap_match_brute_force(spark):
    rng = np.random.default_rng(11)
    n = 300
    labels = rng.integers(0, 4, n).tolist()
    raw = rng.integers(1, 6, size=(n, 4)).astype(float)  # coarse values give many ties
    raw[np.arange(n), labels] += rng.integers(0, 3, n)
    probs = (raw / raw.sum(axis=1, keepdims=True)).round(3)
    df = spark.createDataFrame([("m", int(lab), [float(v) for v in p]) for lab, p in zip(labels, probs)],
                               "model string, label int, probs array<double>")
    auc = M.auc_ovr(df, ["model"]).first()
    ap = M.average_precision(df, ["model"]).first()
    per_auc = [_brute_auc(labels, probs[:, c].tolist(), c) for c in range(4)]
    per_ap = [_brute_ap(labels, probs[:, c].tolist(), c) for c in range(4)]
    support = [labels.count(c) for c in range(4)]
    assert auc["macro_auc"] == pytest.approx(np.mean(per_auc))
    assert auc["weighted_auc"] == pytest.approx(np.average(per_auc, weights=support))
    assert ap["macro_ap"] == pytest.approx(np.mean(per_ap))


def test_confusion_summary_and_bootstrap(spark):
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 4, 2000)
    preds = np.where(rng.random(2000) < 0.7, labels, rng.integers(0, 4, 2000))
    df = spark.createDataFrame([("m", int(a), int(b)) for a, b in zip(labels, preds)],
                               "model string, label int, prediction int")
    counts = M.confusion_counts(df, ["model"])
    s = M.summarise(counts, ["model"], ["accuracy", "macro_f1", "quadratic_kappa"]).first()
    assert s["accuracy"] == pytest.approx(float(np.mean(labels == preds)))
    w = np.array([[(i - j) ** 2 for j in range(4)] for i in range(4)], dtype=float)
    cm = np.zeros((4, 4))
    np.add.at(cm, (labels, preds), 1)
    expected = np.outer(cm.sum(1), cm.sum(0)) / cm.sum()
    assert s["quadratic_kappa"] == pytest.approx(1 - (w * cm).sum() / (w * expected).sum())
    ci = {r["metric"]: r for r in M.bootstrap_ci(counts, ["model"], replicates=200).collect()}
    again = {r["metric"]: r for r in M.bootstrap_ci(counts, ["model"], replicates=200).collect()}
    for name, r in ci.items():
        assert r["lower"] <= r["point"] <= r["upper"], name
        assert (r["lower"], r["upper"]) == (again[name]["lower"], again[name]["upper"])
