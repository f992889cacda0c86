"""The nine-customer fixture, end to end through segmentation and features."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from churnlens.operators import features as FT
from churnlens.operators import mart as MT
from churnlens.operators import rfm
from churnlens.sources import schemas

D = dt.date
SIGNUPS = {
    1: D(2024, 12, 31), 2: D(2025, 12, 1), 3: D(2024, 12, 31), 4: D(2024, 12, 31), 5: D(2024, 12, 31),
    6: D(2024, 12, 31), 7: D(2025, 10, 2), 8: D(2025, 12, 30), 9: D(2025, 10, 1),
}
BUYS = [
    (1, D(2025, 12, 31), "100"), (1, D(2025, 11, 1), "200"), (1, D(2025, 6, 1), "300"),
    (2, D(2025, 12, 21), "10"),
    (3, D(2025, 12, 1), "50"), (3, D(2025, 3, 1), "50"),
    (4, D(2025, 10, 2), "0.10"), (4, D(2025, 9, 1), "0.15"),
    (5, D(2025, 10, 1), "100"),
    (6, D(2025, 6, 14), "100"), (6, D(2025, 5, 1), "100"), (6, D(2025, 4, 1), "100"), (6, D(2025, 3, 1), "100"),
    (7, D(2024, 12, 31), "20"),
]
EXPECTED = {
    # id: tenure, recency, freq, monetary, aov, R, F, M, total, segment, churned, tier
    1: (365, 0, 3, 600.0, 200.0, 5, 5, 5, 15, "Champions", 0, "Platinum"),
    2: (30, 10, 1, 10.0, 10.0, 5, 1, 1, 7, "New Customers", 0, "Silver"),
    3: (365, 30, 2, 100.0, 50.0, 4, 3, 3, 10, "Loyal Customers", 0, "Gold"),
    4: (365, 90, 2, 0.25, 0.12, 3, 4, 1, 8, "Others", 0, "Bronze"),
    5: (365, 91, 1, 100.0, 100.0, 2, 1, 4, 7, "Others", 1, "Gold"),
    6: (365, 200, 4, 400.0, 100.0, 1, 5, 5, 11, "At Risk", 1, "Platinum"),
    7: (90, 365, 1, 20.0, 20.0, 1, 2, 2, 5, "Hibernating", 0, "Silver"),
    8: (1, 1, 0, 0.0, 0.0, 1, 1, 1, 1, "Hibernating", 0, "Bronze"),
    9: (91, 91, 0, 0.0, 0.0, 1, 1, 1, 1, "Hibernating", 1, "Bronze"),
}


def _inputs(spark, parts=3):
    ts = dt.datetime(2026, 1, 1)
    purchases = spark.createDataFrame(
        [(100 + i, c, d, Decimal(a), "Books", 0, ts) for i, (c, d, a) in enumerate(BUYS)]
        # A re-delivery and a guest row: neither may count.
        + [(100, 1, D(2025, 12, 31), Decimal("100"), "Books", 0, ts + dt.timedelta(days=3))]
        + [(999, None, D(2025, 12, 31), Decimal("5"), "Books", 0, ts)],
        schemas.PURCHASES,
    ).repartition(parts)
    profiles = spark.createDataFrame(
        [(c, s, 30, "Female", "Pacific", "Search", ts) for c, s in SIGNUPS.items()], schemas.CUSTOMER_PROFILES
    )
    engagement = spark.createDataFrame([(c, 0, 1, 0.5, None) for c in SIGNUPS], schemas.ENGAGEMENT)
    return purchases, profiles, engagement


def test_nine_customers(spark):
    purchases, profiles, engagement = _inputs(spark)
    segs = rfm.rfm_segments(purchases)
    feats = FT.churn_features(FT.current_profiles(profiles), segs, FT.current_engagement(engagement))
    tiers = FT.value_tiers(feats)
    got = {r.customer_id: r for r in feats.join(tiers.drop("monetary"), "customer_id").collect()}
    assert set(got) == set(EXPECTED)
    for c, e in EXPECTED.items():
        r = got[c]
        row = (
            r.tenure_days, r.recency_days, r.frequency, r.monetary, r.avg_order_value, r.R_score, r.F_score,
            r.M_score, r.RFM_total, r.segment, r.churned, r.customer_value_tier,
        )
        assert row == e, (c, row, e)
    assert got[8].RFM_score is None and got[1].RFM_score == "555"


def test_segments_do_not_depend_on_partitioning(spark):
    results = []
    for parts in (1, 4, 9):
        purchases, _, _ = _inputs(spark, parts)
        results.append(sorted(tuple(r) for r in rfm.rfm_segments(purchases).collect()))
    assert results[0] == results[1] == results[2]


def test_laws_on_score_counts(spark, data_root):
    segs = rfm.rfm_segments(spark.read.parquet(f"{data_root}/odd/purchases.parquet"))
    n = segs.count()
    for col in ("F_score", "M_score"):
        sizes = [r[1] for r in segs.groupBy(col).count().collect()]
        assert all(n // 5 <= s <= -(-n // 5) for s in sizes), sizes
    bad = segs.where(~F.col("RFM_total").between(3, 15)).count()
    assert bad == 0


def test_summary_and_mart_order(spark):
    purchases, profiles, engagement = _inputs(spark)
    segs = rfm.rfm_segments(purchases)
    feats = FT.churn_features(FT.current_profiles(profiles), segs, FT.current_engagement(engagement))
    scores = feats.select("customer_id", (F.col("customer_id") / 10.0).alias("churn_probability"))
    mart = MT.customer_mart(feats, scores)
    assert mart.columns[0] == "customer_id" and mart.columns[-1] == "churned" and len(mart.columns) == 23
    summary = {r.segment: r for r in MT.segment_summary(mart).collect()}
    assert summary["Hibernating"].customers == 3
    assert summary["Hibernating"].high_risk_count == 3
    assert summary["Hibernating"].avg_churn_probability == 0.8
