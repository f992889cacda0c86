"""Ingestion laws: deduplication, the profile upsert and the CSV round trip."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from churnlens.operators import ingest as IN
from churnlens.operators import rfm
from churnlens.plans import jobs
from churnlens.sources import io, schemas
from churnlens.streaming import purchases as ST

T = dt.datetime


def _profiles(spark, rows):
    return spark.createDataFrame(rows, schemas.CUSTOMER_PROFILES)


def test_profile_merge_order_and_replay(spark):
    d = dt.date(2020, 1, 1)
    v1 = (1, d, 30, "Female", "Pacific", "Search", T(2021, 1, 1))
    v2 = (1, d, 31, "Female", "Midwest", "Search", T(2022, 1, 1))
    other = (2, d, None, None, " pacific", "Email", T(2021, 5, 1))
    a = _profiles(spark, [v1, other])
    b = _profiles(spark, [v2, v1])
    log1, cur1 = IN.merge_profiles(None, a)
    log1, cur1 = IN.merge_profiles(log1, b)
    log2, cur2 = IN.merge_profiles(None, b)
    log2, cur2 = IN.merge_profiles(log2, a)
    log2, cur2 = IN.merge_profiles(log2, a)  # replayed batch
    t1 = sorted(tuple(r) for r in cur1.collect())
    t2 = sorted(tuple(r) for r in cur2.collect())
    assert t1 == t2
    by_id = {r[0]: r for r in t1}
    assert by_id[1][4] == "Midwest" and by_id[1][-1] == 2
    assert by_id[2][4] == " pacific" and by_id[2][2] is None


def test_clean_purchases_keep_values_and_count_deliveries(spark):
    rows = [
        (1, 10, dt.date(2025, 1, 1), Decimal("-5.00"), "Toys ", None, T(2025, 1, 2)),
        (1, 10, dt.date(2025, 1, 1), Decimal("-5.00"), "Toys ", None, T(2025, 1, 9)),
        (1, 10, dt.date(2025, 1, 1), Decimal("-5.00"), "Toys ", None, T(2025, 1, 9)),
        (2, None, dt.date(2025, 1, 1), Decimal("3.00"), "Books", 1, T(2025, 1, 2)),
    ]
    raw = spark.createDataFrame(rows, schemas.PURCHASES)
    clean = IN.clean_purchases(raw).collect()
    assert len(clean) == 1
    r = clean[0]
    assert (r.amount, r.category, r.discount_used, r.deliveries) == (Decimal("-5.00"), "Toys ", None, 3)
    assert r.first_ingested_at == T(2025, 1, 2)
    assert IN.guest_quarantine(raw).count() == 1


def test_earliest_known_value_counts(spark, tmp_path):
    """Made-up deliveries that differ, loaded in both orders, in batch and as a stream."""
    day = dt.date(2025, 1, 1)
    deliveries = [
        (1, 10, day, None, "Toys", None, T(2025, 1, 2)),
        (1, 10, day, Decimal("9.00"), None, 1, T(2025, 1, 3)),
        (1, 10, day, Decimal("5.00"), "Books", 0, T(2025, 1, 4)),
    ]
    for i, rows in enumerate((deliveries, deliveries[::-1])):
        folder = f"{tmp_path}/{i}"
        for row in rows:  # one load each
            load = spark.createDataFrame([row], schemas.PURCHASES).coalesce(1)
            load.write.mode("append").parquet(f"{folder}/purchases.parquet")
        raw = io.read_purchases(spark, folder)
        for table in (IN.clean_purchases(raw), ST.purchase_ingest_job(spark, folder)):
            r = table.first()
            assert (r.amount, r.category, r.discount_used, r.deliveries) == (Decimal("9.00"), "Toys", 1, 3)
        for table in (rfm.rfm_metrics(rfm.valid_purchases(raw)), ST.rfm_metrics_job(spark, folder)):
            assert table.first()["monetary"] == 9.0


def test_csv_round_trip_keeps_text_and_nulls(spark):
    # Made-up rows with awkward text for the round trip.
    base = [None] * len(schemas.MART_COLUMNS)
    odd_texts = ['a, "quoted" b', "  leading", "Beauté ＆ co", "", None, "line\nbreak"]
    rows = []
    for i, text in enumerate(odd_texts):
        r = list(base)
        r[0] = i
        r[1] = dt.date(2024, 2, 29)
        r[3] = text
        r[7] = 0.1 + i / 3
        r[10] = 1234567.89
        rows.append(tuple(r))
    df = spark.createDataFrame(rows, schemas.MART)
    path = tempfile.mkdtemp(prefix="run-csv-") + "/mart"
    io.write_csv(df, path)
    back = io.read_csv(spark, path, schemas.MART)
    assert sorted(map(tuple, back.collect()), key=lambda t: t[0]) == sorted(map(tuple, df.collect()), key=lambda t: t[0])


def test_quality_report_counts_purchases_before_joining_them(spark, data_root):
    plan = jobs.input_quality_report(spark, f"{data_root}/sf0.001")._jdf.queryExecution().optimizedPlan().toString().splitlines()
    join = next(i for i, line in enumerate(plan) if "Join LeftOuter" in line)
    assert "RepartitionByExpression" in plan[join + 1] and "Aggregate" in plan[join + 2]


def test_purchases_are_moved_as_they_are(spark):
    """Sums per partition would be wider than the rows, and about as many."""
    raw = spark.createDataFrame([], schemas.PURCHASES)
    for merged in (IN.clean_purchases(raw), rfm.valid_purchases(raw)):
        plan = merged._jdf.queryExecution().optimizedPlan().toString()
        assert plan.index("RepartitionByExpression [transaction_id") > plan.rindex("Aggregate [transaction_id")
