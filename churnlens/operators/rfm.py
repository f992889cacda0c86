"""RFM metrics, scores and segments.

Each purchaser is described by recency (days since its last purchase),
frequency (number of purchases) and monetary value (total spend), scored 1-5
per dimension by quintile, and named by the first matching segment rule.

Plan shape: purchases are deduplicated on ``transaction_id`` (a shuffle on a
near-unique key, so the reseller account holding a tenth of all rows spreads
evenly), then aggregated per customer with a map-side partial aggregate (the
hot customer collapses to one row per task before the shuffle). Scores use
the distributed rank helpers of :mod:`churnlens.operators.ranking`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from . import ranking

RFM_METRICS_COLUMNS = ["customer_id", "recency_days", "frequency", "monetary", "avg_order_value"]
RFM_SEGMENT_COLUMNS = RFM_METRICS_COLUMNS + [
    "R_score",
    "F_score",
    "M_score",
    "RFM_score",
    "RFM_total",
    "segment",
]


def by_transaction(purchases: DataFrame) -> DataFrame:
    """Purchases with a customer, the deliveries of a transaction in one partition.

    Few transactions are delivered twice, so sums per partition would be as many as the rows,
    and wider: the rows themselves are moved. A stream brings its own state partitions.
    """
    known = purchases.where(F.col("customer_id").isNotNull())
    return known if known.isStreaming else known.repartition("transaction_id")


def valid_purchases(purchases: DataFrame) -> DataFrame:
    """One row per ``transaction_id`` among purchases with a customer.

    Each column takes its earliest delivered value, so a later delivery fills in what
    was missing but never changes what is known. Guest rows (no customer) never count.
    """
    return (
        by_transaction(purchases.select("transaction_id", "customer_id", "transaction_date", "amount", "ingested_at"))
        .groupBy("transaction_id")
        .agg(*[X.earliest_known(c) for c in ("customer_id", "transaction_date", "amount")])
    )


def rfm_metrics(valid: DataFrame, snapshot=C.DEFAULT.snapshot_date, by: list[str] | tuple = ()) -> DataFrame:
    """Per customer: recency_days, frequency, monetary and avg_order_value.

    ``valid`` holds one row per purchase (see :func:`valid_purchases`).
    Money is summed as an exact decimal so that the spend ranks never depend
    on the order of a floating point sum. ``by`` adds leading grouping
    columns (for example a snapshot date column, which then replaces
    ``snapshot``).
    """
    by = list(by)
    snap = F.col(by[0]) if by and snapshot is None else X.date_lit(snapshot)
    agg = valid.groupBy(*by, "customer_id").agg(
        F.max("transaction_date").alias("_last"),
        F.count("transaction_id").alias("frequency"),
        F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("_money"),
    )
    monetary = F.col("_money").cast("double")
    return agg.select(
        *by,
        "customer_id",
        X.days_between("_last", snap).alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        monetary.alias("monetary"),
        X.round_binary(X.safe_ratio(monetary, F.col("frequency")), 2).alias("avg_order_value"),
        F.col("_money").alias("_money_exact"),
    )


def recency_scores(metrics: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """R_score = 6 - qbucket(tie rank of recency, n, 5); equal recency shares a score."""
    ranked = ranking.with_tie_rank(metrics, "recency_days", by, rank="_r_rank", group_size="_n")
    return ranked.withColumn("R_score", (F.lit(6) - X.qbucket("_r_rank", "_n", 5)).cast("int")).drop(
        "_r_rank", "_n"
    )


def frequency_monetary_scores(metrics: DataFrame, by: list[str] | tuple = ()) -> DataFrame:
    """F_score and M_score: quintiles of unique ranks, ties broken by customer id."""
    by = list(by)
    keyed = ranking.with_positions(
        metrics, ["frequency", "customer_id"], by, position="_rf", group_size="_n"
    )
    keyed = keyed.withColumn("F_score", X.qbucket("_rf", "_n", 5)).drop("_rf", "_n")
    keyed = ranking.with_positions(keyed, ["_money_exact", "customer_id"], by, position="_rm", group_size="_n")
    return keyed.withColumn("M_score", X.qbucket("_rm", "_n", 5)).drop("_rm", "_n")


def add_codes(scored: DataFrame, rules=C.SEGMENT_RULES) -> DataFrame:
    """Add RFM_score (text such as '545'), RFM_total and segment."""
    return scored.withColumn("RFM_score", X.rfm_code("R_score", "F_score", "M_score")).withColumn(
        "RFM_total", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int")
    ).withColumn("segment", X.segment_expr(rules=rules))


def rfm_segments(
    purchases: DataFrame, snapshot=C.DEFAULT.snapshot_date, rules=C.SEGMENT_RULES
) -> DataFrame:
    """The segmentation job: raw purchases to scored, named RFM segments.

    The per-customer metrics are checkpointed once, so the three rank passes
    read one customer-sized table instead of re-aggregating the purchases.
    """
    metrics = ranking.checkpoint(rfm_metrics(valid_purchases(purchases), snapshot))
    return score_segments(metrics, rules)


def score_segments(metrics: DataFrame, rules=C.SEGMENT_RULES) -> DataFrame:
    """Scores, code, total and segment for per-customer metrics."""
    scored = frequency_monetary_scores(recency_scores(metrics))
    return add_codes(scored, rules).select(*RFM_SEGMENT_COLUMNS)


def segment_counts(segments: DataFrame) -> DataFrame:
    """Purchasers per segment, largest first (ties by name)."""
    return (
        segments.groupBy("segment")
        .agg(F.count(F.lit(1)).alias("customers"))
        .orderBy(F.desc("customers"), F.asc("segment"))
    )


# Reference SQL (DuckDB) for the segmentation job, used by the tests. The
# rank and quintile definitions are spelled out with window functions, which
# is fine for the small test tables. The snapshot is 2025-12-31.
RFM_METRICS_SQL = """
WITH valid AS (
  SELECT transaction_id, arg_min(customer_id, ingested_at) AS customer_id,
         arg_min(transaction_date, ingested_at) AS transaction_date, arg_min(amount, ingested_at) AS amount
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY transaction_id
)
SELECT customer_id,
       CAST(DATE '2025-12-31' - max(transaction_date) AS BIGINT) AS recency_days,
       CAST(count(transaction_id) AS BIGINT) AS frequency,
       CAST(coalesce(sum(amount), 0) AS DOUBLE) AS monetary,
       round_even(CAST(coalesce(sum(amount), 0) AS DOUBLE) / count(transaction_id) * 100, 0) / 100
         AS avg_order_value
FROM valid GROUP BY customer_id
"""

RFM_SEGMENTS_SQL = """
WITH valid AS (
  SELECT transaction_id, arg_min(customer_id, ingested_at) AS customer_id,
         arg_min(transaction_date, ingested_at) AS transaction_date, arg_min(amount, ingested_at) AS amount
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY transaction_id
), m AS (
  SELECT customer_id,
         CAST(DATE '2025-12-31' - max(transaction_date) AS BIGINT) AS recency_days,
         CAST(count(transaction_id) AS BIGINT) AS frequency,
         coalesce(sum(amount), 0) AS money
  FROM valid GROUP BY customer_id
), r AS (
  SELECT *, count(*) OVER () AS n,
         rank() OVER (ORDER BY recency_days) AS rr,
         row_number() OVER (ORDER BY frequency, customer_id) AS rf,
         row_number() OVER (ORDER BY money, customer_id) AS rm
  FROM m
), s AS (
  SELECT customer_id, recency_days, frequency, CAST(money AS DOUBLE) AS monetary,
    round_even(CAST(money AS DOUBLE) / frequency * 100, 0) / 100 AS avg_order_value,
    CAST(6 - CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rr - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS R_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rf - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS F_score,
    CAST(CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((rm - 1) * 5 + n - 2) // (n - 1)) END AS INTEGER) AS M_score
  FROM r
)
SELECT *, CAST(R_score AS VARCHAR) || CAST(F_score AS VARCHAR) || CAST(M_score AS VARCHAR) AS RFM_score,
  CAST(R_score + F_score + M_score AS INTEGER) AS RFM_total,
  CASE
    WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
    WHEN R_score >= 3 AND F_score >= 3 AND M_score >= 3 THEN 'Loyal Customers'
    WHEN R_score >= 4 AND F_score <= 2 THEN 'New Customers'
    WHEN R_score >= 3 AND F_score <= 2 AND M_score <= 2 THEN 'Promising'
    WHEN R_score = 3 AND F_score = 3 THEN 'Needs Attention'
    WHEN R_score <= 2 AND F_score >= 3 AND M_score >= 3 THEN 'At Risk'
    WHEN R_score <= 2 AND F_score >= 4 AND M_score >= 4 THEN 'Cannot Lose Them'
    WHEN R_score <= 2 AND F_score <= 2 AND M_score <= 2 THEN 'Hibernating'
    WHEN R_score = 1 THEN 'Lost'
    ELSE 'Others' END AS segment
FROM s
"""

RECENCY_SCORES_SQL = f"SELECT customer_id, recency_days, R_score FROM ({RFM_SEGMENTS_SQL})"

FREQUENCY_MONETARY_SCORES_SQL = (
    f"SELECT customer_id, frequency, monetary, F_score, M_score FROM ({RFM_SEGMENTS_SQL})"
)

RFM_SCORES_SQL = f"SELECT customer_id, R_score, F_score, M_score, RFM_score, RFM_total FROM ({RFM_SEGMENTS_SQL})"

SEGMENT_COUNTS_SQL = f"""
SELECT segment, CAST(count(*) AS BIGINT) AS customers FROM ({RFM_SEGMENTS_SQL})
GROUP BY segment ORDER BY customers DESC, segment
"""

# The segment rules as a SQL CASE over R_score, F_score, M_score.
SEGMENT_CASE_SQL = """CASE
    WHEN R_score >= 4 AND F_score >= 4 AND M_score >= 4 THEN 'Champions'
    WHEN R_score >= 3 AND F_score >= 3 AND M_score >= 3 THEN 'Loyal Customers'
    WHEN R_score >= 4 AND F_score <= 2 THEN 'New Customers'
    WHEN R_score >= 3 AND F_score <= 2 AND M_score <= 2 THEN 'Promising'
    WHEN R_score = 3 AND F_score = 3 THEN 'Needs Attention'
    WHEN R_score <= 2 AND F_score >= 3 AND M_score >= 3 THEN 'At Risk'
    WHEN R_score <= 2 AND F_score >= 4 AND M_score >= 4 THEN 'Cannot Lose Them'
    WHEN R_score <= 2 AND F_score <= 2 AND M_score <= 2 THEN 'Hibernating'
    WHEN R_score = 1 THEN 'Lost'
    ELSE 'Others' END"""
