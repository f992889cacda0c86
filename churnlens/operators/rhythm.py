"""Customers who are later than their own buying rhythm.

A fixed churn window treats a weekly and a quarterly buyer alike. Here each customer is
measured by the median gap between its own purchase days, so that one who has gone
quiet stands out while the fixed rule still calls it active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X


def overdue_customers(valid: DataFrame, profiles: DataFrame, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Known customers who bought within the churn window but are silent for longer than
    their usual gap, most overdue first.

    ``valid`` has one row per purchase. Several purchases on one day count as one, which
    also keeps the busiest account at one row per day in the window.
    """
    snapshot = X.date_lit(cfg.snapshot_date)
    days = valid.where(F.col("transaction_date") <= snapshot).select("customer_id", "transaction_date").distinct()
    before = F.lag("transaction_date").over(Window.partitionBy("customer_id").orderBy("transaction_date"))
    rhythm = (
        days.withColumn("gap", F.datediff("transaction_date", before))
        .groupBy("customer_id")
        .agg(F.median("gap").alias("usual_gap_days"), F.max("transaction_date").alias("last"))
        .withColumn("days_since_purchase", X.days_between("last", snapshot))
        .withColumn("overdue_ratio", F.col("days_since_purchase") / F.col("usual_gap_days"))
    )
    return (
        rhythm.where((F.col("days_since_purchase") <= cfg.churn_window_days) & (F.col("overdue_ratio") > 1))
        .join(profiles.select("customer_id"), "customer_id", "left_semi")
        .select("customer_id", "usual_gap_days", "days_since_purchase", "overdue_ratio")
        .orderBy(F.desc("overdue_ratio"), "customer_id")
    )


# Reference SQL (DuckDB) over the input tables, used by the tests.
OVERDUE_CUSTOMERS_SQL = """
WITH days AS (
  SELECT DISTINCT customer_id, d FROM (
    SELECT arg_min(customer_id, ingested_at) AS customer_id, arg_min(transaction_date, ingested_at) AS d
    FROM purchases WHERE customer_id IS NOT NULL GROUP BY transaction_id
  ) WHERE d <= DATE '2025-12-31'
),
gaps AS (SELECT customer_id, d, d - lag(d) OVER (PARTITION BY customer_id ORDER BY d) AS gap FROM days),
r AS (
  SELECT customer_id, CAST(median(gap) AS DOUBLE) AS usual_gap_days,
         CAST(DATE '2025-12-31' - max(d) AS BIGINT) AS days_since_purchase
  FROM gaps GROUP BY customer_id HAVING count(*) > 1
)
SELECT *, days_since_purchase / usual_gap_days AS overdue_ratio FROM r
WHERE days_since_purchase <= 90 AND days_since_purchase > usual_gap_days
  AND customer_id IN (SELECT customer_id FROM customer_profiles)
ORDER BY overdue_ratio DESC, customer_id
"""
