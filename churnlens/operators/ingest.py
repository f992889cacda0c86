"""Ingestion of the three raw feeds into clean tables, with quarantines and a
defect report.

* purchases: one row per ``transaction_id`` (re-deliveries and repeats
  collapse, with the first load time and the delivery count kept); guest rows
  go to a quarantine. The clean table is partitioned by purchase month and
  published by partition, so a rerun over the same input replaces the same
  partitions and nothing else.
* customer profiles: an upsert keyed by ``customer_id`` where the newest
  ``updated_at`` wins; a version log makes replays and reordered batches
  harmless.
* engagement: one row per known customer; rows of unknown customers are
  quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from ..session import shuffle_partitions
from . import features as FT
from . import rfm

CLEAN_PURCHASE_COLUMNS = [
    "transaction_id",
    "customer_id",
    "transaction_date",
    "amount",
    "category",
    "discount_used",
    "first_ingested_at",
    "deliveries",
]
PURCHASE_VALUES = CLEAN_PURCHASE_COLUMNS[1:6]
PROFILE_COLUMNS = ["customer_id", "signup_date", "age", "gender", "region", "acquisition_channel", "updated_at"]


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """One row per transaction among non-guest rows.

    Each column takes its earliest delivered value. The aggregate shuffles on
    ``transaction_id`` (nearly unique), so the reseller account's tenth of all rows
    spreads evenly. Also works on a stream.
    """
    return (
        rfm.by_transaction(purchases)
        .groupBy("transaction_id")
        .agg(
            *[X.earliest_known(c) for c in PURCHASE_VALUES],
            F.min("ingested_at").alias("first_ingested_at"),
            F.count(F.lit(1)).cast("long").alias("deliveries"),
        )
        .select(*CLEAN_PURCHASE_COLUMNS)
    )


def guest_quarantine(purchases: DataFrame) -> DataFrame:
    """Guest rows (no customer), tagged with the reason."""
    return purchases.where(F.col("customer_id").isNull()).withColumn("reason", F.lit("guest"))


def with_purchase_month(clean: DataFrame) -> DataFrame:
    return clean.withColumn("purchase_month", F.date_format("transaction_date", "yyyy-MM"))


# Profiles ------------------------------------------------------------------------


def profile_versions(profiles: DataFrame) -> DataFrame:
    """Distinct versions: one row per (customer_id, updated_at); repeats are copies."""
    return profiles.select(*PROFILE_COLUMNS).dropDuplicates(["customer_id", "updated_at"])


def merge_profiles(versions: DataFrame | None, batch: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert ``batch`` into the version log and return ``(log, current table)``.

    The log keeps one row per (customer_id, updated_at), so replaying a batch
    or applying batches in another order gives the same log. The current
    table is the newest version per customer plus its version count; a row
    older than the stored newest never replaces it.
    """
    incoming = profile_versions(batch)
    log = incoming if versions is None else profile_versions(versions.select(*PROFILE_COLUMNS).unionByName(incoming))
    current = FT.current_profiles(log)
    return log, current.select(*PROFILE_COLUMNS, "versions")


# Engagement ----------------------------------------------------------------------


def validated_engagement(engagement: DataFrame, profiles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(validated, quarantine)``: rows of known customers, repeats collapsed;
    rows of customers absent from the profiles, with the reason."""
    known = profiles.select("customer_id").distinct()
    good = FT.current_engagement(engagement.join(known, "customer_id", "left_semi"))
    bad = engagement.join(known, "customer_id", "left_anti").withColumn("reason", F.lit("unknown customer"))
    return good.select("customer_id", *FT.ENGAGEMENT_COLUMNS), bad


# Defect report --------------------------------------------------------------------


def _text_ok(column: str, allowed) -> F.Column:
    return F.col(column).isNull() | F.col(column).isin(*allowed)


def _stack(table: str, row: DataFrame, checks: list[str]) -> DataFrame:
    """Unpivot a one-row frame of counts into (table_name, check, bad_rows)."""
    args = ", ".join(f"'{c}', CAST(`{c}` AS BIGINT)" for c in checks)
    return row.selectExpr(f"'{table}' AS table_name", f"stack({len(checks)}, {args}) AS (check, bad_rows)")


def _spread(rows: DataFrame, key: str) -> DataFrame:
    """``rows`` by ``key`` in all shuffle partitions. Ids compress so well that Spark would
    otherwise merge partitions until a task holds far more rows than its memory suits."""
    return rows.repartition(shuffle_partitions(rows.sparkSession), key)


def quality_report(
    purchases: DataFrame,
    profiles: DataFrame,
    engagement: DataFrame,
    cfg: C.RetentionConfig = C.DEFAULT,
) -> DataFrame:
    """One row per (table_name, check) with the number of bad raw rows.

    Each table becomes a one-row aggregate. For the checks that need the profiles
    (unknown customers, purchases before signup), purchases are first counted by
    customer and day, so that an account with very many of them joins as few rows.
    """
    snap = X.date_lit(cfg.snapshot_date)
    signup = profiles.groupBy("customer_id").agg(F.min("signup_date").alias("_signup"))
    days = purchases.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "transaction_date")
    matched = _spread(days.agg(F.count(F.lit(1)).alias("_rows")), "customer_id").join(signup, "customer_id", "left")
    matched_row = matched.agg(
        F.sum(F.when(F.col("_signup").isNull(), F.col("_rows"))).alias("unknown_customer"),
        F.sum(F.when(F.col("transaction_date") < F.col("_signup"), F.col("_rows"))).alias("before_signup"),
    )
    purchase_row = purchases.agg(
        F.count_if(F.col("customer_id").isNull()).alias("guest"),
        F.count_if(F.col("amount").isNull()).alias("null_amount"),
        F.count_if(F.col("amount") < 0).alias("negative_amount"),
        F.count_if(F.col("transaction_date") > snap).alias("future_dated"),
        F.count_if(X.at_or_after_utc_midnight("ingested_at", "transaction_date", 2)).alias("late"),
    )
    deliveries = _spread(purchases.select("transaction_id"), "transaction_id").groupBy("transaction_id").count()
    repeated_row = deliveries.agg((F.sum("count") - F.count("transaction_id")).alias("repeated"))
    purchase_row = purchase_row.crossJoin(matched_row).crossJoin(repeated_row)
    lo, hi = C.VALID_AGE
    odd_text = ~(
        _text_ok("gender", C.KNOWN_GENDERS)
        & _text_ok("region", C.KNOWN_REGIONS)
        & _text_ok("acquisition_channel", C.KNOWN_CHANNELS)
    )
    versions = profiles.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("updated_at").alias("_versions"),
        F.count_if(F.col("age").isNull()).alias("_null_age"),
        F.count_if(F.col("age").isNotNull() & ~F.col("age").between(lo, hi)).alias("_bad_age"),
        F.count_if(odd_text).alias("_odd_text"),
    )
    profile_row = versions.agg(
        (F.sum("_rows") - F.sum("_versions")).alias("repeated"),
        (F.sum("_versions") - F.count(F.lit(1))).alias("superseded"),
        F.sum("_null_age").alias("null_age"),
        F.sum("_bad_age").alias("bad_age"),
        F.sum("_odd_text").alias("odd_text"),
    )
    fed = engagement.select("customer_id", F.lit(1).alias("_row"), F.lit(False).alias("_known"))
    seen = profiles.select("customer_id", F.lit(0).alias("_row"), F.lit(True).alias("_known"))
    both = _spread(fed.union(seen), "customer_id").groupBy("customer_id")
    both = both.agg(F.sum("_row").alias("_rows"), F.max("_known").alias("_known"))
    engagement_row = both.agg(
        F.sum(F.when(F.col("_rows") > 0, F.col("_rows") - 1)).alias("repeated"),
        F.sum(F.when(~F.col("_known"), F.col("_rows"))).alias("unknown_customer"),
        F.count_if(F.col("_rows") == 0).alias("missing"),
    )
    return (
        _stack(
            "purchases",
            purchase_row,
            ["guest", "repeated", "unknown_customer", "null_amount", "negative_amount", "future_dated", "before_signup", "late"],
        )
        .unionByName(_stack("customer_profiles", profile_row, ["repeated", "superseded", "null_age", "bad_age", "odd_text"]))
        .unionByName(_stack("engagement", engagement_row, ["repeated", "unknown_customer", "missing"]))
        .select("table_name", "check", F.coalesce(F.col("bad_rows"), F.lit(0).cast("long")).alias("bad_rows"))
    )


# Reference SQL (DuckDB) over the input tables, used by the tests.
PURCHASES_INGEST_SQL = """
SELECT transaction_id, arg_min(customer_id, ingested_at) AS customer_id,
       arg_min(transaction_date, ingested_at) AS transaction_date, arg_min(amount, ingested_at) AS amount,
       arg_min(category, ingested_at) AS category, arg_min(discount_used, ingested_at) AS discount_used,
       min(ingested_at) AS first_ingested_at, CAST(count(*) AS BIGINT) AS deliveries
FROM purchases WHERE customer_id IS NOT NULL GROUP BY transaction_id
"""

CUSTOMER_PROFILES_MERGE_SQL = """
SELECT customer_id, signup_date, age, gender, region, acquisition_channel, updated_at,
       CAST(count(DISTINCT updated_at) OVER (PARTITION BY customer_id) AS BIGINT) AS versions
FROM customer_profiles
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
"""

ENGAGEMENT_INGEST_SQL = """
SELECT DISTINCT e.customer_id, e.support_tickets_last_90d, e.app_logins_last_30d, e.email_open_rate,
       e.avg_support_csat
FROM engagement e WHERE e.customer_id IN (SELECT customer_id FROM customer_profiles)
"""

INPUT_QUALITY_REPORT_SQL = """
WITH signup AS (SELECT customer_id, min(signup_date) AS signup FROM customer_profiles GROUP BY customer_id),
p AS (
  SELECT
    count(*) FILTER (WHERE customer_id IS NULL) AS guest,
    count(*) - count(DISTINCT transaction_id) AS repeated,
    count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM signup)) AS unknown_customer,
    count(*) FILTER (WHERE amount IS NULL) AS null_amount,
    count(*) FILTER (WHERE amount < 0) AS negative_amount,
    count(*) FILTER (WHERE transaction_date > DATE '2025-12-31') AS future_dated,
    count(*) FILTER (WHERE transaction_date < s.signup) AS before_signup,
    count(*) FILTER (WHERE epoch_us(ingested_at) >=
        (date_diff('day', DATE '1970-01-01', transaction_date) + 2) * 86400000000) AS late
  FROM purchases LEFT JOIN signup s USING (customer_id)
),
c AS (
  SELECT
    count(*) - (SELECT count(*) FROM (SELECT DISTINCT customer_id, updated_at FROM customer_profiles)) AS repeated,
    (SELECT count(*) FROM (SELECT DISTINCT customer_id, updated_at FROM customer_profiles))
      - count(DISTINCT customer_id) AS superseded,
    count(*) FILTER (WHERE age IS NULL) AS null_age,
    count(*) FILTER (WHERE age IS NOT NULL AND (age < 18 OR age > 100)) AS bad_age,
    count(*) FILTER (WHERE NOT (
        (gender IS NULL OR gender IN ('Female', 'Male', 'Non-binary'))
        AND (region IS NULL OR region IN ('Northeast', 'Southeast', 'Midwest', 'Southwest', 'Pacific'))
        AND (acquisition_channel IS NULL OR acquisition_channel IN
             ('Search', 'Paid Social', 'Referral', 'Affiliate', 'Email', 'Direct')))) AS odd_text
  FROM customer_profiles
),
e AS (
  SELECT
    count(*) - count(DISTINCT customer_id) AS repeated,
    count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM signup)) AS unknown_customer,
    (SELECT count(*) FROM signup WHERE customer_id NOT IN (SELECT customer_id FROM engagement)) AS missing
  FROM engagement
)
SELECT table_name, "check", CAST(bad_rows AS BIGINT) AS bad_rows FROM (
  SELECT 'purchases' AS table_name, 'guest' AS "check", guest AS bad_rows FROM p
  UNION ALL SELECT 'purchases', 'repeated', repeated FROM p
  UNION ALL SELECT 'purchases', 'unknown_customer', unknown_customer FROM p
  UNION ALL SELECT 'purchases', 'null_amount', null_amount FROM p
  UNION ALL SELECT 'purchases', 'negative_amount', negative_amount FROM p
  UNION ALL SELECT 'purchases', 'future_dated', future_dated FROM p
  UNION ALL SELECT 'purchases', 'before_signup', before_signup FROM p
  UNION ALL SELECT 'purchases', 'late', late FROM p
  UNION ALL SELECT 'customer_profiles', 'repeated', repeated FROM c
  UNION ALL SELECT 'customer_profiles', 'superseded', superseded FROM c
  UNION ALL SELECT 'customer_profiles', 'null_age', null_age FROM c
  UNION ALL SELECT 'customer_profiles', 'bad_age', bad_age FROM c
  UNION ALL SELECT 'customer_profiles', 'odd_text', odd_text FROM c
  UNION ALL SELECT 'engagement', 'repeated', repeated FROM e
  UNION ALL SELECT 'engagement', 'unknown_customer', unknown_customer FROM e
  UNION ALL SELECT 'engagement', 'missing', missing FROM e
)
"""
