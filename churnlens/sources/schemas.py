"""Explicit schemas of the raw inputs and of the tables the jobs publish."""

from __future__ import annotations

from pyspark.sql import types as T

PURCHASES = T.StructType(
    [
        T.StructField("transaction_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("transaction_date", T.DateType()),
        T.StructField("amount", T.DecimalType(18, 2)),
        T.StructField("category", T.StringType()),
        T.StructField("discount_used", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

CUSTOMER_PROFILES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)

ENGAGEMENT = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("support_tickets_last_90d", T.IntegerType()),
        T.StructField("app_logins_last_30d", T.IntegerType()),
        T.StructField("email_open_rate", T.DoubleType()),
        T.StructField("avg_support_csat", T.DoubleType()),
    ]
)

CUSTOMER_ARCHETYPES = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("archetype", T.StringType()),
    ]
)

# What users bring as CSV: one row per customer, and one per purchase.
CUSTOMERS_CSV = T.StructType(CUSTOMER_PROFILES.fields[:-1])
TRANSACTIONS_CSV = T.StructType(PURCHASES.fields[:-1])

INPUTS = {
    "purchases": PURCHASES,
    "customer_profiles": CUSTOMER_PROFILES,
    "engagement": ENGAGEMENT,
    "customer_archetypes": CUSTOMER_ARCHETYPES,
}

MART = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("signup_date", T.DateType()),
        T.StructField("age", T.IntegerType()),
        T.StructField("gender", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("acquisition_channel", T.StringType()),
        T.StructField("tenure_days", T.LongType()),
        T.StructField("tenure_months", T.DoubleType()),
        T.StructField("recency_days", T.LongType()),
        T.StructField("frequency", T.LongType()),
        T.StructField("monetary", T.DoubleType()),
        T.StructField("avg_order_value", T.DoubleType()),
        T.StructField("RFM_total", T.IntegerType()),
        T.StructField("segment", T.StringType()),
        T.StructField("customer_value_tier", T.StringType()),
        T.StructField("support_tickets_last_90d", T.IntegerType()),
        T.StructField("app_logins_last_30d", T.IntegerType()),
        T.StructField("email_open_rate", T.DoubleType()),
        T.StructField("avg_support_csat", T.DoubleType()),
        T.StructField("churn_probability", T.DoubleType()),
        T.StructField("risk_tier", T.StringType()),
        T.StructField("recommended_action", T.StringType()),
        T.StructField("churned", T.IntegerType()),
    ]
)

MART_COLUMNS = tuple(f.name for f in MART.fields)
