"""Churn feature table: every current customer with RFM, engagement, tenure
and the churn label, plus the spend rank and spend tiers derived from it.

All inputs are keyed by ``customer_id`` and come out of aggregates hashed on
that key, so the two left joins reuse that partitioning instead of
re-shuffling. Purchasers without a profile shape the RFM quintiles and are
dropped only at the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from . import ranking
from .rfm import RFM_SEGMENTS_SQL

PROFILE_COLUMNS = ["customer_id", "signup_date", "age", "gender", "region", "acquisition_channel"]
ENGAGEMENT_COLUMNS = [
    "support_tickets_last_90d",
    "app_logins_last_30d",
    "email_open_rate",
    "avg_support_csat",
]
FEATURE_COLUMNS = PROFILE_COLUMNS + [
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "R_score",
    "F_score",
    "M_score",
    "RFM_score",
    "RFM_total",
    "segment",
    *ENGAGEMENT_COLUMNS,
    "tenure_days",
    "churned",
]


def current_profiles(profiles: DataFrame) -> DataFrame:
    """One row per customer: the version with the latest ``updated_at``.

    ``versions`` counts the distinct ``updated_at`` values; exact repeats of a
    version collapse.
    """
    cols = [c for c in profiles.columns if c != "customer_id"]
    latest = F.max_by(F.struct(*cols), "updated_at")
    return (
        profiles.groupBy("customer_id")
        .agg(latest.alias("_p"), F.count_distinct("updated_at").alias("versions"))
        .select("customer_id", *[F.col("_p." + c).alias(c) for c in cols], "versions")
    )


def current_engagement(engagement: DataFrame) -> DataFrame:
    """One engagement row per customer (repeated rows are copies)."""
    return engagement.groupBy("customer_id").agg(
        *[F.max(c).alias(c) for c in ENGAGEMENT_COLUMNS]
    )


def churn_label(recency: str = "recency_days", tenure: str = "tenure_days", window: int = 90):
    """1 when both recency and tenure exceed ``window`` days (strictly)."""
    return F.when((F.col(recency) > window) & (F.col(tenure) > window), F.lit(1)).otherwise(F.lit(0)).cast("int")


def churn_features(
    profiles_now: DataFrame,
    segments: DataFrame,
    engagement_now: DataFrame,
    cfg: C.RetentionConfig = C.DEFAULT,
) -> DataFrame:
    """Labelled feature table, one row per current customer.

    ``profiles_now`` has one row per customer (:func:`current_profiles`),
    ``segments`` one row per purchaser (the segmentation job) and
    ``engagement_now`` one row per customer. Customers without purchases get
    recency = tenure, zero spend and frequency, scores and total 1, no RFM code
    and the Hibernating segment.
    """
    snap = X.date_lit(cfg.snapshot_date)
    seg = segments.select(
        "customer_id",
        "recency_days",
        "frequency",
        "monetary",
        "avg_order_value",
        "R_score",
        "F_score",
        "M_score",
        "RFM_score",
        "RFM_total",
        "segment",
    )
    eng = engagement_now.select("customer_id", *ENGAGEMENT_COLUMNS)
    joined = profiles_now.select(*PROFILE_COLUMNS).join(seg, "customer_id", "left").join(eng, "customer_id", "left")
    tenure = X.days_between("signup_date", snap)
    one = F.lit(1).cast("int")
    out = joined.select(
        *PROFILE_COLUMNS,
        F.coalesce(F.col("recency_days"), tenure).alias("recency_days"),
        F.coalesce(F.col("frequency"), F.lit(0).cast("long")).alias("frequency"),
        F.coalesce(F.col("monetary"), F.lit(0.0)).alias("monetary"),
        F.coalesce(F.col("avg_order_value"), F.lit(0.0)).alias("avg_order_value"),
        F.coalesce(F.col("R_score"), one).alias("R_score"),
        F.coalesce(F.col("F_score"), one).alias("F_score"),
        F.coalesce(F.col("M_score"), one).alias("M_score"),
        F.col("RFM_score"),
        F.coalesce(F.col("RFM_total"), one).alias("RFM_total"),
        F.coalesce(F.col("segment"), F.lit(C.NON_BUYER_SEGMENT)).alias("segment"),
        *ENGAGEMENT_COLUMNS,
        tenure.alias("tenure_days"),
    )
    return out.withColumn("churned", churn_label(window=cfg.churn_window_days))


def spend_rank(features: DataFrame) -> DataFrame:
    """Unique global spend rank 1..n (ties by customer id), distributed."""
    base = features.select("customer_id", "monetary", F.col("monetary").cast("decimal(28,2)").alias("_m"))
    ranked = ranking.with_positions(base, ["_m", "customer_id"], position="spend_rank", group_size="_n")
    return ranked.select("customer_id", "monetary", "spend_rank", "_n")


def value_tiers(features: DataFrame) -> DataFrame:
    """Spend quartile tier per customer: Bronze, Silver, Gold or Platinum."""
    ranked = spend_rank(features)
    return ranked.select(
        "customer_id",
        "monetary",
        X.value_tier_expr(X.qbucket("spend_rank", "_n", 4)).alias("customer_value_tier"),
    )


_CHURN_FEATURES_TEMPLATE = """
WITH cur AS (
  SELECT customer_id, signup_date, age, gender, region, acquisition_channel
  FROM customer_profiles
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1
), eng AS (
  SELECT DISTINCT * FROM engagement
), seg AS ({rfm_segments})
SELECT c.customer_id, c.signup_date, c.age, c.gender, c.region, c.acquisition_channel,
  coalesce(s.recency_days, CAST(DATE '2025-12-31' - c.signup_date AS BIGINT)) AS recency_days,
  coalesce(s.frequency, 0) AS frequency,
  coalesce(s.monetary, 0.0) AS monetary,
  coalesce(s.avg_order_value, 0.0) AS avg_order_value,
  coalesce(s.R_score, 1) AS R_score, coalesce(s.F_score, 1) AS F_score, coalesce(s.M_score, 1) AS M_score,
  s.RFM_score, coalesce(s.RFM_total, 1) AS RFM_total, coalesce(s.segment, 'Hibernating') AS segment,
  e.support_tickets_last_90d, e.app_logins_last_30d, e.email_open_rate, e.avg_support_csat,
  CAST(DATE '2025-12-31' - c.signup_date AS BIGINT) AS tenure_days,
  CAST(CASE WHEN coalesce(s.recency_days, CAST(DATE '2025-12-31' - c.signup_date AS BIGINT)) > 90
        AND DATE '2025-12-31' - c.signup_date > 90 THEN 1 ELSE 0 END AS INTEGER) AS churned
FROM cur c LEFT JOIN seg s USING (customer_id) LEFT JOIN eng e USING (customer_id)
"""

CHURN_FEATURES_SQL = _CHURN_FEATURES_TEMPLATE.format(rfm_segments=RFM_SEGMENTS_SQL)

CHURN_LABELS_SQL = f"SELECT customer_id, recency_days, tenure_days, churned FROM ({CHURN_FEATURES_SQL})"

SPEND_RANK_SQL = f"""
SELECT customer_id, monetary,
       CAST(row_number() OVER (ORDER BY CAST(monetary AS DECIMAL(28,2)), customer_id) AS BIGINT) AS spend_rank
FROM ({CHURN_FEATURES_SQL})
"""

CUSTOMER_VALUE_TIERS_SQL = f"""
WITH r AS (SELECT *, count(*) OVER () AS n FROM ({SPEND_RANK_SQL}))
SELECT customer_id, monetary,
  ['Bronze', 'Silver', 'Gold', 'Platinum'][
    CASE WHEN n = 1 THEN 1 ELSE greatest(1, ((spend_rank - 1) * 4 + n - 2) // (n - 1)) END
  ] AS customer_value_tier
FROM r
"""
