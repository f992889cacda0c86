"""The forward test and the model registry: nothing later is used, the better model stays."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest

from churnlens import config as C
from churnlens.plans import jobs, pipeline
from churnlens.sources import io, tables

CFG = replace(C.DEFAULT, boosting=replace(C.DEFAULT.boosting, rounds=3))  # few rounds keep the tests short
DAY = dt.date(2025, 10, 2)


def least_squares(points: list[tuple[float, int]]) -> dict[float, float]:
    """Best never-falling fit by pooling neighbours that fall."""
    pools: list[list] = []
    for x in sorted({x for x, _ in points}):
        labels = [y for at, y in points if at == x]
        pools.append([sum(labels), len(labels), [x]])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            total, n, xs = pools.pop()
            pools[-1] = [pools[-1][0] + total, pools[-1][1] + n, pools[-1][2] + xs]
    return {x: total / n for total, n, xs in pools for x in xs}


def test_calibrated_scores_fit_the_held_out_customers_best(spark, data_root):
    rows = jobs.calibrated_churn_scores(spark, f"{data_root}/sf0.001", CFG).collect()
    test = [r for r in rows if r["is_test"]]
    expected = least_squares([(r["raw_probability"], r["churned"]) for r in test])
    assert all(r["churn_probability"] == pytest.approx(expected[r["raw_probability"]], abs=1e-6) for r in test)
    ordered = [r["churn_probability"] for r in sorted(rows, key=lambda r: r["raw_probability"])]
    assert all(a <= b + 1e-12 for a, b in zip(ordered, ordered[1:])) and 0 <= ordered[0] <= ordered[-1] <= 1
    assert len(rows) == jobs.features(spark, f"{data_root}/sf0.001").count()
