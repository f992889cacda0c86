"""Risk tiers, recommended actions, the wide reporting table (the mart) and
its segment summary.

The mart takes any churn score: a trained model's probabilities, or any other
``(customer_id, churn_probability)`` table. Tiers, actions and spend tiers are
computed on all customers before any dashboard filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from ..sources.schemas import MART_COLUMNS
from . import features as FT


def with_actions(scored: DataFrame, cfg: C.RetentionConfig = C.DEFAULT, p: str = "churn_probability") -> DataFrame:
    """Add risk_tier (from the probability) and recommended_action (from tier and segment)."""
    return scored.withColumn(
        "risk_tier", X.risk_tier_expr(p, cfg.high_risk_threshold, cfg.medium_risk_threshold)
    ).withColumn("recommended_action", X.action_expr("risk_tier", "segment"))


def customer_mart(features: DataFrame, scores: DataFrame, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """The reporting table: one row per current customer, columns in mart order.

    ``features`` is the churn feature table and ``scores`` holds
    ``customer_id, churn_probability``. Both are keyed by customer, so the
    joins are co-partitioned; the spend tier needs one distributed global rank.
    """
    tiers = FT.value_tiers(features).select("customer_id", "customer_value_tier")
    base = features.join(scores.select("customer_id", "churn_probability"), "customer_id", "left")
    base = base.join(tiers, "customer_id", "left")
    base = with_actions(base, cfg).withColumn(
        "tenure_months", X.round_binary(F.col("tenure_days").cast("double") / F.lit(30.0), 1)
    )
    return base.select(*MART_COLUMNS)


def segment_summary(mart: DataFrame) -> DataFrame:
    """Per segment: customers, mean spend, mean probability (2 decimals) and High count.

    Means are exact-decimal sums over counts, so they do not depend on the
    order in which partial sums meet.
    """
    return (
        mart.groupBy("segment")
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.sum(F.col("monetary").cast("decimal(28,2)")).alias("_m"),
            F.count("monetary").alias("_mc"),
            F.sum(F.col("churn_probability").cast("decimal(20,4)")).alias("_p"),
            F.count("churn_probability").alias("_pc"),
            F.count_if(F.col("risk_tier") == "High").alias("high_risk_count"),
        )
        .select(
            "segment",
            F.col("customers").cast("long"),
            X.round_binary(X.safe_ratio(F.col("_m").cast("double"), F.col("_mc")), 2).alias("avg_monetary"),
            X.round_binary(X.safe_ratio(F.col("_p").cast("double"), F.col("_pc")), 2).alias("avg_churn_probability"),
            F.col("high_risk_count").cast("long"),
        )
        .orderBy("segment")
    )
