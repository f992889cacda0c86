"""Metrics, AUC, ROC points and model choice against hand cases and brute force."""

from __future__ import annotations

import random

from churnlens import config as C
from churnlens.operators import evaluation as EV


def test_auc_with_tie(spark):
    df = spark.createDataFrame([(0, 0.1), (0, 0.5), (1, 0.5), (1, 0.9)], "label int, score double")
    row = EV.roc_auc(df).first()
    assert (row.positives, row.negatives, row.roc_auc) == (2, 2, 0.875)


def test_auc_brute_force(spark):
    rnd = random.Random(3)
    rows = [(rnd.randint(0, 1), rnd.randint(0, 30) / 10) for _ in range(400)]
    df = spark.createDataFrame(rows, "label int, score double")
    pos = [s for y, s in rows if y == 1]
    neg = [s for y, s in rows if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    assert EV.roc_auc(df, digits=None).first().roc_auc == wins / (len(pos) * len(neg))


def test_auc_empty_class_is_null(spark):
    df = spark.createDataFrame([(1, 0.2), (1, 0.4)], "label int, score double")
    assert EV.roc_auc(df).first().roc_auc is None


def test_published_metrics(spark):
    rows = [(1, 1)] * 82 + [(0, 1)] * 66 + [(1, 0)] * 29 + [(0, 0)] * 323
    df = spark.createDataFrame(rows, "label int, predicted int")
    r = EV.classification_metrics(df).first()
    assert (r.accuracy, r.precision, r.recall, r.f1_score) == (0.81, 0.5541, 0.7387, 0.6332)
    cells = {(c.actual, c.predicted): c.rows for c in EV.confusion_matrix(df).collect()}
    assert cells == {(0, 0): 323, (0, 1): 66, (1, 0): 29, (1, 1): 82}


def test_zero_denominators(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "label int, predicted int")
    r = EV.classification_metrics(df).first()
    assert (r.precision, r.recall, r.f1_score, r.accuracy) == (0.0, 0.0, 0.0, 1.0)


def test_model_choice_on_rounded_tie(spark):
    df = spark.createDataFrame(
        [(C.MODEL_TREE, 0.8), (C.MODEL_BOOSTED, 0.8)], "model string, roc_auc double"
    )
    assert EV.choose_winner(df).first().winner == C.MODEL_BOOSTED
    flags = {r.model: r.is_winner for r in EV.with_winner_flag(df).collect()}
    assert flags == {C.MODEL_TREE: False, C.MODEL_BOOSTED: True}


def _roc_brute(rows):
    """Points from the definition: (0,0), one per distinct score, collinear interior ones dropped."""
    p = sum(1 for y, _ in rows if y == 1)
    n = len(rows) - p
    seq = [(float("inf"), 0, 0)]
    for t in sorted({s for _, s in rows}, reverse=True):
        seq.append((t, sum(1 for y, s in rows if y == 1 and s >= t), sum(1 for y, s in rows if y == 0 and s >= t)))
    kept = [
        seq[i]
        for i in range(len(seq))
        if i in (0, len(seq) - 1)
        or (seq[i][1] - seq[i - 1][1], seq[i][2] - seq[i - 1][2]) != (seq[i + 1][1] - seq[i][1], seq[i + 1][2] - seq[i][2])
    ]
    return [(t, fp / n, tp / p) for t, tp, fp in kept]


def test_roc_curve_brute_force(spark):
    rnd = random.Random(11)
    rows = [(rnd.randint(0, 1), rnd.randint(0, 12) / 4) for _ in range(300)]
    df = spark.createDataFrame([(C.MODEL_TREE, y, s) for y, s in rows], "model string, label int, score double")
    got = [(r.threshold, r.fpr, r.tpr) for r in EV.roc_curve(df, "label", "score", "model").orderBy("point").collect()]
    assert got == _roc_brute(rows)
