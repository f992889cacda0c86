"""Revenue by where customers lived, and how they were won, at the time they bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from . import names as NM

PLACE = ["region", "acquisition_channel"]


def with_profile_in_force(daily: DataFrame, profiles: DataFrame) -> DataFrame:
    """``daily`` (customer_id, day, ...) with ``PLACE`` from the profile version in force.

    That is the customer's latest version written by the end of the day, or its earliest
    one when all were written later. Customers without a profile drop out. Versions and
    days are laid in one line per customer and the last version is carried forward, so
    no day is paired with versions other than its own.
    """
    place = F.struct(*PLACE)
    versions = profiles.groupBy("customer_id", X.utc_date("updated_at").alias("day")).agg(
        F.max_by(place, "updated_at").alias("latest"), F.min_by(place, "updated_at").alias("earliest")
    )
    line = Window.partitionBy("customer_id").orderBy("day", F.col("latest").isNull())
    whole = line.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    merged = daily.withColumn("bought", F.lit(True)).unionByName(versions, allowMissingColumns=True)
    in_force = F.coalesce(
        F.last("latest", ignorenulls=True).over(line.rowsBetween(Window.unboundedPreceding, 0)),
        F.first("earliest", ignorenulls=True).over(whole),
    )
    return (
        merged.withColumn("place", in_force)
        .where("bought and place is not null")
        .select(*daily.columns, *[F.col(f"place.{c}").alias(c) for c in PLACE])
    )


def regional_revenue_by_month(
    valid: DataFrame, profiles: DataFrame, names: DataFrame, cfg: C.RetentionConfig = C.DEFAULT
) -> DataFrame:
    """Purchases, buyers and revenue per month, region and acquisition channel.

    Purchases are summed per customer and day first; that leaves the busiest account with
    one row per day. ``names`` gives the standard names (:func:`names.spelling_names`).
    """
    daily = (
        valid.where(F.col("transaction_date") <= X.date_lit(cfg.snapshot_date))
        .groupBy("customer_id", F.col("transaction_date").alias("day"))
        .agg(F.count("*").alias("purchases"), F.sum("amount").alias("revenue"))
    )
    placed = NM.with_standard_names(with_profile_in_force(daily, profiles), names, PLACE)
    key = [F.trunc("day", "month").alias("purchase_month"), *PLACE]
    per_buyer = placed.groupBy(*key, "customer_id").agg(
        F.sum("purchases").alias("purchases"), F.sum("revenue").alias("revenue")
    )
    return per_buyer.groupBy("purchase_month", *PLACE).agg(
        F.sum("purchases").alias("purchases"),
        F.count("*").alias("buyers"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast("double").alias("revenue"),
    )


# Reference SQL (DuckDB) over the input tables and a view ``names`` (column_name, value,
# standard_name), used by the tests.
REGIONAL_REVENUE_SQL = """
WITH p AS (
  SELECT arg_min(customer_id, ingested_at) AS customer_id, arg_min(transaction_date, ingested_at) AS d,
         arg_min(amount, ingested_at) AS amount
  FROM purchases WHERE customer_id IS NOT NULL GROUP BY transaction_id
),
v AS (SELECT DISTINCT customer_id, updated_at, region, acquisition_channel FROM customer_profiles),
m AS (
  SELECT p.*, v.region, v.acquisition_channel,
         row_number() OVER (PARTITION BY transaction_id ORDER BY known DESC,
           CASE WHEN known THEN -epoch_us(updated_at) ELSE epoch_us(updated_at) END) AS choice
  FROM (SELECT row_number() OVER () AS transaction_id, * FROM p WHERE d <= DATE '2025-12-31') p
  JOIN (SELECT * FROM v) v USING (customer_id),
  LATERAL (SELECT epoch_us(v.updated_at) < (date_diff('day', DATE '1970-01-01', p.d) + 1) * 86400000000 AS known)
)
SELECT CAST(date_trunc('month', d) AS DATE) AS purchase_month, r.standard_name AS region,
       c.standard_name AS acquisition_channel, CAST(count(*) AS BIGINT) AS purchases,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS buyers, CAST(coalesce(sum(amount), 0) AS DOUBLE) AS revenue
FROM m
LEFT JOIN names r ON r.column_name = 'region' AND r.value = m.region
LEFT JOIN names c ON c.column_name = 'acquisition_channel' AND c.value = m.acquisition_channel
WHERE choice = 1 GROUP BY ALL
"""
