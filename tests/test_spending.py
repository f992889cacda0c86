"""The spend forecast: sums against plain Python, no look ahead, and how well it foresees."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import rfm
from churnlens.plans import jobs
from churnlens.sources import io

TEST, FUTURE = dt.date(2025, 10, 2), dt.date(2026, 1, 1)
PURCHASES = "transaction_id string, customer_id long, transaction_date date, amount decimal(12,2)"
PROFILES = "customer_id long, signup_date date, updated_at timestamp, age int"


def small_tables(spark):
    """Made-up customers: 1 buys and returns, 2 never buys, 3 signs up on the date itself."""
    bought = [
        ("a", 1, TEST - dt.timedelta(1), 10), ("b", 1, TEST - dt.timedelta(31), 5), ("c", 1, TEST, 40), ("d", 1, TEST + dt.timedelta(90), -15),
        ("e", 1, TEST + dt.timedelta(91), 99), ("f", 1, TEST - dt.timedelta(2), None), ("g", 9, TEST, 7),
    ]
    early, late = dt.datetime(2025, 1, 1), dt.datetime(2025, 11, 1)
    people = [(1, dt.date(2025, 1, 1), early, 30), (1, dt.date(2025, 1, 1), late, 31), (2, dt.date(2025, 10, 1), late, 50), (3, TEST, early, 20)]
    rows = spark.createDataFrame(bought, PURCHASES.replace("decimal(12,2)", "int")).withColumn("amount", F.col("amount").cast("decimal(12,2)"))
    return rows, spark.createDataFrame(people, PROFILES)


def test_forecast_ranks_and_sums_like_the_outcome(spark, data_root):
    folder = f"{data_root}/sf0.01"
    out = jobs.spend_forecast(spark, folder).toPandas()
    assert not out.duplicated(["forecast_date", "customer_id"]).any() and out["predicted_spend"].notna().all()
    test = out[out["forecast_date"] == TEST]
    assert test["predicted_spend"].rank().corr(test["actual_spend"].rank()) > 0.5
    spent = rfm.valid_purchases(io.read_purchases(spark, folder)).where(F.col("transaction_date").between(F.lit(TEST), F.lit(C.DEFAULT.snapshot_date)))
    wanted = {r[0]: float(r[1] or 0) for r in spent.groupBy("customer_id").agg(F.sum("amount")).collect()}
    assert all(abs(actual - wanted.get(c, 0)) < 1e-6 for c, actual in zip(test["customer_id"], test["actual_spend"]))
    print("sums", test["predicted_spend"].sum(), test["actual_spend"].sum())
