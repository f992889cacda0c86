"""Dashboard measures and report queries over the mart and the feature table.

The seven measures are named aggregate expressions, so one ``agg`` evaluates
any set of them in a single pass with map-side partial aggregation. Money is
summed as exact decimals and means are exact sums over counts, so results do
not depend on partitioning.

Slicers follow the dashboard's rules: segment, region and channel slicers
filter rows, while the risk-tier slicer only enters the measures that respect
it (total customers, churn rate, average probability and lifetime value);
measures defined on the High tier ignore it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from .features import CHURN_FEATURES_SQL as _F
from .features import CUSTOMER_VALUE_TIERS_SQL as _TIERS


def _money(c: Column | str) -> Column:
    return X.col(c).cast("decimal(28,2)")


def _prob(c: Column | str) -> Column:
    return X.col(c).cast("decimal(24,8)")


def _mean(c: Column, exact) -> Column:
    """Exact-sum mean of the non-null values; null when there are none."""
    return X.safe_ratio(F.sum(exact(c)).cast("double"), F.count(c))


def measures(tier_filter: Column | None = None) -> dict[str, Column]:
    """The seven dashboard measures as aggregate columns.

    ``tier_filter`` is the risk-tier slicer condition; it applies to the
    measures that respect it.
    """
    keep = tier_filter if tier_filter is not None else F.lit(True)
    high = F.col("risk_tier") == "High"
    high_value = high & F.col("customer_value_tier").isin(*C.HIGH_VALUE_TIERS)

    def kept(c: Column) -> Column:
        return F.when(keep, c)

    return {
        "total_customers": F.count_if(keep).cast("long"),
        "high_risk_customers": F.count_if(high).cast("long"),
        "churn_rate": X.safe_ratio(F.count_if(keep & (F.col("churned") == 1)), F.count_if(keep)),
        "avg_churn_probability": _mean(kept(F.col("churn_probability")), _prob),
        "revenue_at_risk": F.sum(F.when(high, _money("monetary"))).cast("double"),
        "pct_high_value_at_risk": X.safe_ratio(F.count_if(high_value), F.count_if(high)),
        "avg_lifetime_value": _mean(kept(F.col("monetary")), _money),
    }


MEASURE_NAMES = (
    "total_customers",
    "high_risk_customers",
    "churn_rate",
    "avg_churn_probability",
    "revenue_at_risk",
    "pct_high_value_at_risk",
    "avg_lifetime_value",
)


def _in(column: str, values) -> Column:
    """Slicer condition; an empty list means no filter, null matches nothing."""
    if not values:
        return F.lit(True)
    return F.coalesce(F.col(column).isin(*values), F.lit(False))


def sliced_kpis(
    mart: DataFrame,
    segments=("At Risk", "Hibernating"),
    regions=("Pacific", "Midwest"),
    channels=(),
    risk_tiers=("Low",),
) -> DataFrame:
    """The seven measures under the four slicers (one row)."""
    m = measures(_in("risk_tier", risk_tiers))
    rows = mart.where(_in("segment", segments) & _in("region", regions) & _in("acquisition_channel", channels))
    return rows.agg(*[m[k].alias(k) for k in MEASURE_NAMES])


def dashboard_figures(mart: DataFrame, segments=(), regions=(), channels=(), risk_tiers=()) -> DataFrame:
    """All dashboard figures as ``chart, category, value``, under the four slicers.

    Chart ``measures`` has the seven measures of :func:`sliced_kpis`. The others have the
    customers per segment, risk tier, recommended action and signup month; every risk tier
    occurs, 0 when empty.
    """
    row = sliced_kpis(mart, segments, regions, channels, risk_tiers)
    cells = ", ".join(f"'{k}', CAST({k} AS DOUBLE)" for k in MEASURE_NAMES)
    figures = row.selectExpr("'measures' AS chart", f"stack({len(MEASURE_NAMES)}, {cells}) AS (category, value)")
    rows = mart.where(
        _in("segment", segments) & _in("region", regions)
        & _in("acquisition_channel", channels) & _in("risk_tier", risk_tiers)
    )
    tiers = risk_tier_counts(rows).selectExpr("'risk_tier'", "risk_tier", "CAST(customers AS DOUBLE)")
    charts = {
        "segment": F.col("segment"),
        "recommended_action": F.col("recommended_action"),
        "signup_month": F.date_format("signup_date", "yyyy-MM"),
    }
    # One pass: each customer counts once in every chart, and is added up before the shuffle.
    places = F.inline(F.array(*[F.struct(F.lit(k).alias("chart"), c.alias("category")) for k, c in charts.items()]))
    counts = rows.select(places).groupBy("chart", "category").agg(F.count("*").cast("double").alias("value"))
    return figures.union(tiers).union(counts)


def kpis_by_region_channel(mart: DataFrame) -> DataFrame:
    """The seven measures for every (region, acquisition_channel) pair."""
    m = measures()
    return mart.groupBy("region", "acquisition_channel").agg(*[m[k].alias(k) for k in MEASURE_NAMES])


def kpi_cards(mart: DataFrame) -> DataFrame:
    """Headline row: total, high-risk customers, churn rate, revenue at risk."""
    m = measures()
    return mart.agg(*[m[k].alias(k) for k in ("total_customers", "high_risk_customers", "churn_rate", "revenue_at_risk")])


def churn_gauge(mart: DataFrame, target: float = 0.5) -> DataFrame:
    """Mean churn probability against a fixed target."""
    return mart.agg(
        measures()["avg_churn_probability"].alias("avg_churn_probability"),
        F.lit(float(target)).alias("target"),
    )


def high_value_at_risk(mart: DataFrame) -> DataFrame:
    """Share of High-tier customers in the Gold or Platinum spend tiers."""
    high = F.col("risk_tier") == "High"
    hv = high & F.col("customer_value_tier").isin(*C.HIGH_VALUE_TIERS)
    return mart.agg(
        F.count_if(high).cast("long").alias("high_risk_customers"),
        F.count_if(hv).cast("long").alias("high_value_high_risk"),
        X.safe_ratio(F.count_if(hv), F.count_if(high)).alias("pct_high_value_at_risk"),
    )


def avg_lifetime_value(features: DataFrame) -> DataFrame:
    """Mean past spend over current customers (non-buyers count as zero)."""
    total = F.sum(_money("monetary"))
    return features.agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        total.cast("double").alias("total_monetary"),
        X.safe_ratio(total.cast("double"), F.count(F.lit(1))).alias("avg_lifetime_value"),
    )


def segment_share(features: DataFrame) -> DataFrame:
    """Customers and share of all current customers per segment."""
    counts = features.groupBy("segment").agg(F.count(F.lit(1)).cast("long").alias("customers"))
    # The total runs over the per-segment counts: one row per segment.
    total = F.sum("customers").over(Window.partitionBy(F.lit(0)))
    return counts.select("segment", "customers", X.safe_ratio(F.col("customers"), total).alias("share"))


def risk_tier_counts(mart: DataFrame) -> DataFrame:
    """Customers per risk tier; all three tiers appear, 0 when empty."""
    row = mart.agg(*[F.count_if(F.col("risk_tier") == t).cast("long").alias(t) for t in C.RISK_TIERS])
    stack = ", ".join(f"'{t}', `{t}`" for t in C.RISK_TIERS)
    return row.selectExpr(f"stack({len(C.RISK_TIERS)}, {stack}) AS (risk_tier, customers)")


def monthly_signups(profiles_now: DataFrame) -> DataFrame:
    """Current customers per signup month."""
    return profiles_now.groupBy(X.month_start("signup_date").alias("signup_month")).agg(
        F.count_distinct("customer_id").cast("long").alias("customers")
    )


def segment_matrix(mart: DataFrame) -> DataFrame:
    """Per segment: customers, mean spend and mean probability (unrounded)."""
    return mart.groupBy("segment").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        _mean(F.col("monetary"), _money).alias("avg_monetary"),
        _mean(F.col("churn_probability"), _prob).alias("avg_churn_probability"),
    )


def action_counts(mart: DataFrame) -> DataFrame:
    return mart.groupBy("recommended_action").agg(F.count(F.lit(1)).cast("long").alias("customers"))


def high_risk_list(mart: DataFrame) -> DataFrame:
    """All High-tier customers, most likely churners first (a global sort)."""
    return (
        mart.where(F.col("risk_tier") == "High")
        .select("customer_id", "segment", "churn_probability", "risk_tier", "recommended_action")
        .orderBy(F.desc("churn_probability"), F.asc("customer_id"))
    )


def revenue_at_risk_by_segment(mart: DataFrame) -> DataFrame:
    high = F.col("risk_tier") == "High"
    return mart.groupBy("segment").agg(
        F.count_if(high).cast("long").alias("high_risk_customers"),
        F.sum(F.when(high, _money("monetary"))).cast("double").alias("revenue_at_risk"),
    )


def churn_rate_by_signup_cohort(features: DataFrame) -> DataFrame:
    churned = F.col("churned") == 1
    return features.groupBy(X.month_start("signup_date").alias("signup_month")).agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.count_if(churned).cast("long").alias("churned_customers"),
        X.safe_ratio(F.count_if(churned), F.count(F.lit(1))).alias("churn_rate"),
    )


def value_tier_crosstab(rows: DataFrame) -> DataFrame:
    """Customers per spend tier and segment; pairs without customers count 0."""
    counts = [F.count_if(F.col("customer_value_tier") == t).cast("long").alias(t) for t in C.VALUE_TIERS]
    cells = ", ".join(f"'{t}', `{t}`" for t in C.VALUE_TIERS)
    return rows.groupBy("segment").agg(*counts).selectExpr(
        f"stack({len(C.VALUE_TIERS)}, {cells}) AS (customer_value_tier, customers)", "segment"
    ).select("customer_value_tier", "segment", "customers")


def segment_archetype_crosstab(features: DataFrame, archetypes: DataFrame) -> DataFrame:
    """Customers per (segment, hidden archetype) and share of the segment."""
    joined = features.select("customer_id", "segment").join(
        archetypes.select("customer_id", "archetype"), "customer_id", "left"
    )
    counts = joined.groupBy("segment", "archetype").agg(F.count(F.lit(1)).cast("long").alias("customers"))
    # The window runs over the (segment, archetype) counts: a few dozen rows.
    return counts.withColumn(
        "share_of_segment", X.safe_ratio(F.col("customers"), F.sum("customers").over(Window.partitionBy("segment")))
    )


def run_counts(segments: DataFrame, mart: DataFrame, summary: DataFrame) -> DataFrame:
    """Row counts of the three published tables."""
    parts = [
        segments.agg(F.lit("rfm_segments").alias("output"), F.count(F.lit(1)).cast("long").alias("rows")),
        mart.agg(F.lit("mart").alias("output"), F.count(F.lit(1)).cast("long").alias("rows")),
        summary.agg(F.lit("segment_summary").alias("output"), F.count(F.lit(1)).cast("long").alias("rows")),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# Reference SQL (DuckDB) over the input tables, used by the tests.

RFM_SCATTER_SQL = f"SELECT customer_id, recency_days, frequency, monetary, segment FROM ({_F})"

AVG_LIFETIME_VALUE_SQL = f"""
SELECT CAST(count(*) AS BIGINT) AS customers,
       CAST(sum(CAST(monetary AS DECIMAL(28,2))) AS DOUBLE) AS total_monetary,
       CAST(sum(CAST(monetary AS DECIMAL(28,2))) AS DOUBLE) / count(*) AS avg_lifetime_value
FROM ({_F})
"""

SEGMENT_SHARE_SQL = f"""
SELECT segment, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER () AS share
FROM ({_F}) GROUP BY segment
"""

MONTHLY_SIGNUPS_SQL = """
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month,
       CAST(count(DISTINCT customer_id) AS BIGINT) AS customers
FROM (SELECT customer_id, signup_date FROM customer_profiles
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC) = 1)
GROUP BY 1
"""

CHURN_RATE_BY_SIGNUP_COHORT_SQL = f"""
SELECT CAST(date_trunc('month', signup_date) AS DATE) AS signup_month,
       CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS BIGINT) AS churned_customers,
       CAST(count(*) FILTER (WHERE churned = 1) AS DOUBLE) / count(*) AS churn_rate
FROM ({_F}) GROUP BY 1
"""

SEGMENT_ARCHETYPE_CROSSTAB_SQL = f"""
SELECT f.segment, a.archetype, CAST(count(*) AS BIGINT) AS customers,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY f.segment) AS share_of_segment
FROM ({_F}) f LEFT JOIN customer_archetypes a USING (customer_id)
GROUP BY f.segment, a.archetype
"""

VALUE_TIER_CROSSTAB_SQL = f"""
WITH f AS ({_F}), t AS ({_TIERS}),
c AS (SELECT customer_value_tier, segment, count(*) AS customers FROM f JOIN t USING (customer_id) GROUP BY ALL),
k AS (SELECT unnest(['Bronze', 'Silver', 'Gold', 'Platinum']) AS customer_value_tier)
SELECT k.customer_value_tier, s.segment, coalesce(c.customers, 0) AS customers
FROM k CROSS JOIN (SELECT DISTINCT segment FROM f) s
LEFT JOIN c ON c.customer_value_tier = k.customer_value_tier AND c.segment = s.segment
"""
