"""Month-end history laws and the approximate scores' error bound."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import approx as AP
from churnlens.operators import history as HS
from churnlens.operators import rfm
from churnlens.plans import jobs
from churnlens.sources import io


def test_last_snapshot_equals_segmentation(spark, data_root):
    path = f"{data_root}/odd"
    purchases = io.read_purchases(spark, path)
    hist = HS.monthly_segment_history(rfm.valid_purchases(purchases))
    last = hist.where(F.col("snapshot_date") == F.lit(dt.date(2025, 12, 31))).drop("snapshot_date")
    direct = rfm.rfm_segments(purchases.where(F.col("transaction_date") <= F.lit(dt.date(2025, 12, 31))))
    cols = [c for c in last.columns]
    a = sorted(tuple(r) for r in last.select(*cols).collect())
    b = sorted(tuple(r) for r in direct.select(*cols).collect())
    assert a == b
    moves = HS.segment_migration(hist)
    per_snap = {r[0]: r[1] for r in moves.groupBy("snapshot_date").agg(F.sum("customers")).collect()}
    present = {r[0]: r[1] for r in hist.groupBy("snapshot_date").count().collect()}
    assert all(per_snap[s] == present[s] for s in per_snap)
    assert len(per_snap) == len(present) - 1


def test_approx_scores_within_bound(spark, data_root):
    purchases = io.read_purchases(spark, f"{data_root}/sf0.01")
    metrics = rfm.rfm_metrics(rfm.valid_purchases(purchases))
    exact = {r.customer_id: r for r in rfm.rfm_segments(purchases).collect()}
    approx = {r.customer_id: r for r in AP.approx_rfm_scores(metrics, C.DEFAULT).collect()}
    assert set(exact) == set(approx)
    n = len(exact)
    moved = 0
    for cid, e in exact.items():
        a = approx[cid]
        assert a.R_score == e.R_score
        for s in ("F_score", "M_score"):
            assert abs(a[s] - e[s]) <= 1
            moved += a[s] != e[s]
    # Only customers within 0.001 n ranks of an edge may move: 4 edges, 2 scores.
    assert moved <= 2 * 4 * 2 * max(1, int(0.001 * n))


def test_month_ends_of_a_customer_are_not_shuffled(spark, data_root):
    folder = f"{data_root}/sf0.001"
    plan = jobs.churn_rate_by_month_end(spark, folder)._jdf.queryExecution().optimizedPlan().toString().splitlines()
    months = next(i for i, line in enumerate(plan) if "Generate explode" in line)
    assert sum("Join" in line for line in plan[:months]) == 1  # that of the 24 counts with the month ends
    assert not any("Window" in line for line in plan)
