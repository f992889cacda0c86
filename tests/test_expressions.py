"""Scalar rules: quantile buckets, rounding, segment rules, tiers and actions."""

from __future__ import annotations

import itertools

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.functions import expressions as X


def test_qbucket_matches_interpolated_quantile_cut(spark):
    rows = [(n, r) for n in range(2, 61) for r in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, r long")
    got = {
        (row.n, row.r, k): row[f"b{k}"]
        for row in df.select("n", "r", *[X.qbucket("r", "n", k).alias(f"b{k}") for k in (4, 5)]).collect()
        for k in (4, 5)
    }
    for n in range(2, 61):
        ranks = pd.Series(range(1, n + 1), dtype=float)
        for k in (4, 5):
            want = pd.qcut(ranks, k, labels=False) + 1
            for r in range(1, n + 1):
                assert got[(n, r, k)] == want[r - 1], (n, r, k)


def test_qbucket_single_row_and_seven_rows(spark):
    df = spark.createDataFrame([(1, 1)], "n long, r long")
    assert df.select(X.qbucket("r", "n", 5)).first()[0] == 1
    seven = spark.createDataFrame([(7, r) for r in range(1, 8)], "n long, r long")
    got = [r[0] for r in seven.orderBy("r").select(X.qbucket("r", "n", 5)).collect()]
    assert got == [1, 1, 2, 3, 4, 5, 5]


@pytest.mark.parametrize("n", [2, 3, 7, 10, 101, 1000])
def test_qbucket_threshold_is_first_rank_of_bucket(spark, n):
    for b in range(1, 6):
        t = X.qbucket_threshold(n, 5, b)
        ranks = pd.Series(range(1, n + 1), dtype=float)
        buckets = list(pd.qcut(ranks, 5, labels=False) + 1)
        first = next((i + 1 for i, v in enumerate(buckets) if v >= b), n + 1)
        assert t == first


def test_round_binary_halves(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (0.545,), (2.5,), (-0.125,)], "x double")
    got = [r[0] for r in df.select(X.round_binary("x", 2)).collect()]
    assert got == [0.12, 1.01, 0.55, 2.5, -0.12]


def test_segment_rules_cover_all_cells(spark):
    cells = list(itertools.product(range(1, 6), repeat=3))
    df = spark.createDataFrame(cells, "R_score int, F_score int, M_score int")
    counts = {r[0]: r[1] for r in df.groupBy(X.segment_expr()).count().collect()}
    assert counts == {
        "Champions": 8,
        "Loyal Customers": 19,
        "New Customers": 20,
        "Promising": 4,
        "Needs Attention": 2,
        "At Risk": 18,
        "Hibernating": 8,
        "Lost": 12,
        "Others": 34,
    }
    assert "Cannot Lose Them" not in counts


def test_risk_tier_thresholds(spark):
    df = spark.createDataFrame(
        [(0.3299,), (0.33,), (0.6599,), (0.66,), (0.65996,), (None,), (float("nan"),)], "p double"
    )
    p = F.when(F.col("p").isNull() | F.isnan("p"), F.col("p")).otherwise(X.round_binary("p", 4))
    got = [r[0] for r in df.select(X.risk_tier_expr(p)).collect()]
    assert got == ["Low", "Medium", "Medium", "High", "High", "Low", "Low"]


def test_actions(spark):
    rows = [
        ("High", "Champions"),
        ("High", "Cannot Lose Them"),
        ("High", "Lost"),
        ("Medium", "Champions"),
        ("Low", "Champions"),
        ("Low", "Others"),
        ("Low", None),
    ]
    df = spark.createDataFrame(rows, "risk_tier string, segment string")
    got = [r[0] for r in df.select(X.action_expr()).collect()]
    assert got == [
        C.ACTION_PRIORITY_WIN_BACK,
        C.ACTION_PRIORITY_WIN_BACK,
        C.ACTION_TARGETED_DISCOUNT,
        C.ACTION_MONITOR,
        C.ACTION_UPSELL,
        C.ACTION_STANDARD,
        C.ACTION_STANDARD,
    ]


def test_utc_day_helpers(spark):
    df = spark.sql(
        "SELECT TIMESTAMP'2025-01-02 23:59:59.999999' AS ts, DATE'2024-12-31' AS d "
        "UNION ALL SELECT TIMESTAMP'2025-01-02 00:00:00', DATE'2024-12-31'"
    )
    got = df.select(X.utc_date("ts").alias("day"), X.at_or_after_utc_midnight("ts", "d", 2).alias("late")).collect()
    assert [str(r.day) for r in got] == ["2025-01-02", "2025-01-02"]
    assert [r.late for r in got] == [True, True]
