"""RFM segments at every month end of the purchase history, and the flows of
customers between segments from one month end to the next.

All snapshots are computed in one pass rather than one job per month:
purchases are first reduced to one row per (customer, month) with map-side
partial aggregation, each customer then gets one row per month end from its
first purchase month on, running totals over those at most 24 rows per
customer give the metrics at each snapshot, and the scores rank within each
snapshot using the snapshot date as the group key of the distributed rank
helpers.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from . import ranking, rfm

HISTORY_COLUMNS = [
    "snapshot_date",
    "customer_id",
    "recency_days",
    "frequency",
    "monetary",
    "R_score",
    "F_score",
    "M_score",
    "RFM_total",
    "segment",
]


def month_ends(first: _dt.date, last: _dt.date) -> int:
    """Number of month ends from the end of ``first``'s month to ``last``'s."""
    return (last.year - first.year) * 12 + (last.month - first.month) + 1


def monthly_segment_history(
    valid: DataFrame,
    cfg: C.RetentionConfig = C.DEFAULT,
    first_month: _dt.date = _dt.date(2024, 1, 1),
    snapshots: list[_dt.date] | None = None,
) -> DataFrame:
    """One row per (month-end snapshot, customer with a purchase by then).

    ``valid`` has one row per purchase (see :func:`rfm.valid_purchases`).
    Snapshots run from the end of ``first_month`` to the configured snapshot
    month, or are those named in ``snapshots``; purchases dated after the last snapshot
    never count.
    """
    last = cfg.snapshot_date
    k_last = month_ends(first_month, last) - 1
    start = X.date_lit(first_month)
    idx = (F.year("transaction_date") - first_month.year) * 12 + (F.month("transaction_date") - first_month.month)
    monthly = (
        valid.where(F.col("transaction_date") <= X.date_lit(last))
        .withColumn("_k", F.greatest(idx, F.lit(0)))
        .groupBy("customer_id", "_k")
        .agg(
            F.count("transaction_id").alias("_cnt"),
            F.sum("amount").alias("_amt"),
            F.max("transaction_date").alias("_last"),
        )
    )
    # The totals after a month with purchases hold at every month end until the next such
    # month, so a customer has at most (number of snapshots) rows.
    by_month = Window.partitionBy("customer_id").orderBy("_k")
    w = by_month.rowsBetween(Window.unboundedPreceding, 0)
    totals = monthly.select(
        "customer_id",
        "_k",
        F.coalesce(F.lead("_k").over(by_month) - 1, F.lit(k_last)).alias("_until"),
        F.max("_last").over(w).alias("_last"),
        F.sum("_cnt").over(w).cast("long").alias("frequency"),
        F.coalesce(F.sum("_amt").over(w), F.lit(0).cast("decimal(28,2)")).alias("_money_exact"),
    )
    filled = totals.withColumn("_k", F.explode(F.sequence("_k", "_until")))
    snap = F.last_day(F.add_months(start, F.col("_k").cast("int")))
    metrics = filled.select(
        snap.alias("snapshot_date"),
        "customer_id",
        X.days_between("_last", snap).alias("recency_days"),
        "frequency",
        "_money_exact",
    )
    if snapshots is not None:
        metrics = metrics.where(F.col("snapshot_date").isin(snapshots))
    metrics = ranking.checkpoint(metrics)
    scored = rfm.frequency_monetary_scores(rfm.recency_scores(metrics, ["snapshot_date"]), ["snapshot_date"])
    scored = scored.withColumn("RFM_total", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int"))
    scored = scored.withColumn("segment", X.segment_expr(rules=cfg.segment_rules))
    scored = scored.withColumn("monetary", F.col("_money_exact").cast("double"))  # after the rows were moved
    return scored.select(*HISTORY_COLUMNS)


def segment_revenue_trend(history: DataFrame) -> DataFrame:
    """Customers and their total spend so far per month end and segment."""
    return history.groupBy("snapshot_date", "segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum(F.col("monetary").cast("decimal(28,2)")).cast("double").alias("total_monetary"),
    )


def churn_rate_by_month_end(
    valid: DataFrame,
    profiles: DataFrame,
    cfg: C.RetentionConfig = C.DEFAULT,
    first_month: _dt.date = _dt.date(2024, 1, 1),
) -> DataFrame:
    """Churned customers at each month end, by what was known on that day.

    A customer's purchases are reduced to the last one per month, and meet its profile as one
    row. Only then does it get a row per month end, which is counted without being moved.
    """
    spark = valid.sparkSession
    months = month_ends(first_month, cfg.snapshot_date)
    ends = spark.range(months).select(
        F.last_day(F.add_months(X.date_lit(first_month), F.col("id").cast("int"))).alias("snapshot_date")
    )
    last = (
        valid.groupBy("customer_id", F.last_day("transaction_date").alias("snapshot_date"))
        .agg(F.max("transaction_date").alias("last"))
    )
    first_end, last_end = F.last_day(X.date_lit(first_month)), F.last_day(X.date_lit(cfg.snapshot_date))
    last = last.withColumn("snapshot_date", F.greatest("snapshot_date", first_end))
    last = last.groupBy("customer_id", "snapshot_date").agg(F.max("last").alias("last"))
    bought = last.groupBy("customer_id").agg(F.collect_list("last").alias("bought"))  # one date per month
    known = profiles.select("customer_id", "signup_date").where(F.col("signup_date") <= last_end)
    steps = F.sequence(F.greatest(F.trunc("signup_date", "month"), X.date_lit(first_month)), last_end, F.expr("interval 1 month"))
    grid = known.join(bought, "customer_id", "left").withColumn("month", F.explode(steps))
    grid = grid.withColumn("snapshot_date", F.last_day("month"))
    so_far = F.array_max(F.filter("bought", lambda day: day <= F.col("snapshot_date")))
    tenure = F.datediff("snapshot_date", "signup_date")
    recency = F.coalesce(F.datediff("snapshot_date", so_far), tenure)
    states = grid.select(
        "snapshot_date", ((recency > cfg.churn_window_days) & (tenure > cfg.churn_window_days)).alias("churned")
    )
    counts = states.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("customers"), F.count_if("churned").alias("churned_customers")
    )
    return ends.join(counts, "snapshot_date", "left").select(
        "snapshot_date",
        F.coalesce("customers", F.lit(0)).cast("long").alias("customers"),
        F.coalesce("churned_customers", F.lit(0)).cast("long").alias("churned_customers"),
        (F.col("churned_customers") / F.col("customers")).alias("churn_rate"),
    )


def cohort_retention(
    valid: DataFrame,
    profiles: DataFrame,
    cfg: C.RetentionConfig = C.DEFAULT,
    first_month: _dt.date = _dt.date(2024, 1, 1),
) -> DataFrame:
    """Buyers of each signup cohort in every month since, months without any included.

    Purchases are reduced to one row per customer and month before they meet the profiles.
    """
    cohort = F.trunc("signup_date", "month").cast("date").alias("signup_month")
    members = profiles.select("customer_id", cohort)
    sizes = members.groupBy("signup_month").agg(F.count(F.lit(1)).alias("customers"))
    last_month = F.trunc(X.date_lit(cfg.snapshot_date), "month")
    months = F.sequence(F.greatest("signup_month", X.date_lit(first_month)), last_month, F.expr("interval 1 month"))
    grid = sizes.where(F.col("signup_month") <= last_month).withColumn("purchase_month", F.explode(months))
    bought = valid.select("customer_id", F.trunc("transaction_date", "month").cast("date").alias("purchase_month")).distinct()
    buyers = bought.join(members, "customer_id").groupBy("signup_month", "purchase_month").agg(F.count(F.lit(1)).alias("buyers"))
    found = F.coalesce("buyers", F.lit(0)).cast("long")
    return grid.join(buyers, ["signup_month", "purchase_month"], "left").select(
        "signup_month",
        "purchase_month",
        F.months_between("purchase_month", "signup_month").cast("int").alias("months_since_signup"),
        "customers",
        found.alias("buyers"),
        (found / F.col("customers")).alias("retention_rate"),
    )


def segment_migration(history: DataFrame) -> DataFrame:
    """Customers per (snapshot, segment a month earlier, segment now).

    Each snapshot's rows are matched to the previous month end's on
    (customer_id, snapshot): an equi-join on a near-unique key.
    """
    now = history.select("snapshot_date", "customer_id", F.col("segment").alias("to_segment"))
    before = history.select(
        F.last_day(F.add_months(F.col("snapshot_date"), 1)).alias("snapshot_date"),
        "customer_id",
        F.col("segment").alias("from_segment"),
    )
    first = history.agg(F.min("snapshot_date")).collect()[0][0]
    moves = now.join(before, ["snapshot_date", "customer_id"], "left")
    if first is not None:
        moves = moves.where(F.col("snapshot_date") > F.lit(first))
    return moves.groupBy("snapshot_date", "from_segment", "to_segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers")
    )


# Reference SQL (DuckDB) over the input tables, used by the tests: 24 month
# ends 2024-01-31 .. 2025-12-31, one full RFM scoring per snapshot.
MONTHLY_SEGMENT_HISTORY_SQL = f"""
WITH valid AS (
  SELECT transaction_id, arg_min(customer_id, ingested_at) AS customer_id,
         arg_min(transaction_date, ingested_at) AS transaction_date, arg_min(amount, ingested_at) AS amount
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY transaction_id
), snaps AS (
  SELECT last_day(DATE '2024-01-01' + to_months(CAST(range AS INTEGER))) AS snapshot_date FROM range(0, 24)
), m AS (
  SELECT s.snapshot_date, v.customer_id,
         CAST(s.snapshot_date - max(v.transaction_date) AS BIGINT) AS recency_days,
         CAST(count(*) AS BIGINT) AS frequency, coalesce(sum(v.amount), 0) AS money
  FROM snaps s JOIN valid v ON v.transaction_date <= s.snapshot_date
  GROUP BY s.snapshot_date, v.customer_id
), r AS (
  SELECT *, count(*) OVER (PARTITION BY snapshot_date) AS n,
         rank() OVER (PARTITION BY snapshot_date ORDER BY recency_days) AS rr,
         row_number() OVER (PARTITION BY snapshot_date ORDER BY frequency, customer_id) AS rf,
         row_number() OVER (PARTITION BY snapshot_date ORDER BY money, customer_id) AS rm
  FROM m
), s AS (
  SELECT snapshot_date, customer_id, recency_days, frequency, CAST(money AS DOUBLE) AS monetary,
    CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rr - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS R_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rf - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS F_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rm - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS M_score
  FROM r
)
SELECT *, CAST(R_score + F_score + M_score AS INTEGER) AS RFM_total, {rfm.SEGMENT_CASE_SQL} AS segment FROM s
"""

SEGMENT_MIGRATION_SQL = f"""
WITH h AS ({MONTHLY_SEGMENT_HISTORY_SQL})
SELECT a.snapshot_date, b.segment AS from_segment, a.segment AS to_segment, CAST(count(*) AS BIGINT) AS customers
FROM h a LEFT JOIN h b ON b.customer_id = a.customer_id
  AND b.snapshot_date = last_day(a.snapshot_date - INTERVAL 1 MONTH)
WHERE a.snapshot_date > DATE '2024-01-31'
GROUP BY 1, 2, 3
"""

SEGMENT_REVENUE_TREND_SQL = f"""
SELECT snapshot_date, segment, count(*) AS customers, CAST(sum(CAST(monetary AS DECIMAL(28, 2))) AS DOUBLE) AS total_monetary
FROM ({MONTHLY_SEGMENT_HISTORY_SQL}) GROUP BY ALL
"""

_CUSTOMERS_SQL = """
p AS (SELECT customer_id, any_value(signup_date) AS signup_date FROM customer_profiles GROUP BY customer_id),
v AS (SELECT transaction_id, arg_min(customer_id, ingested_at) AS customer_id,
             arg_min(transaction_date, ingested_at) AS day
      FROM purchases WHERE customer_id IS NOT NULL GROUP BY transaction_id)
"""

CHURN_RATE_BY_MONTH_END_SQL = f"""
WITH {_CUSTOMERS_SQL},
e AS (SELECT last_day(CAST(m AS DATE)) AS snapshot_date
      FROM (SELECT unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS m)),
b AS (SELECT e.snapshot_date, p.customer_id, date_diff('day', p.signup_date, e.snapshot_date) AS tenure,
             date_diff('day', max(v.day), e.snapshot_date) AS recency
      FROM e JOIN p ON p.signup_date <= e.snapshot_date
      LEFT JOIN v ON v.customer_id = p.customer_id AND v.day <= e.snapshot_date
      GROUP BY e.snapshot_date, p.customer_id, p.signup_date),
c AS (SELECT snapshot_date, count(*) AS customers,
             count(*) FILTER (WHERE coalesce(recency, tenure) > 90 AND tenure > 90) AS churned_customers
      FROM b GROUP BY snapshot_date)
SELECT snapshot_date, coalesce(customers, 0) AS customers, coalesce(churned_customers, 0) AS churned_customers,
       churned_customers / customers AS churn_rate
FROM e LEFT JOIN c USING (snapshot_date)
"""

COHORT_RETENTION_SQL = f"""
WITH {_CUSTOMERS_SQL},
s AS (SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month, customer_id FROM p),
m AS (SELECT CAST(unnest(generate_series(DATE '2024-01-01', DATE '2025-12-01', INTERVAL 1 MONTH)) AS DATE) AS purchase_month),
b AS (SELECT s.signup_month, CAST(date_trunc('month', v.day) AS DATE) AS purchase_month, count(DISTINCT customer_id) AS buyers
      FROM v JOIN s USING (customer_id) GROUP BY ALL),
n AS (SELECT signup_month, count(*) AS customers FROM s GROUP BY signup_month)
SELECT n.signup_month, m.purchase_month, date_diff('month', n.signup_month, m.purchase_month) AS months_since_signup,
       n.customers, coalesce(b.buyers, 0) AS buyers, coalesce(b.buyers, 0) / n.customers AS retention_rate
FROM n JOIN m ON m.purchase_month >= n.signup_month
LEFT JOIN b ON b.signup_month = n.signup_month AND b.purchase_month = m.purchase_month
"""
