"""Jobs against their DuckDB reference SQL on the small tables and the odd tables."""

from __future__ import annotations

import pytest
from helpers import assert_same, duck

from churnlens.operators import features as FT
from churnlens.operators import history as HS
from churnlens.operators import ingest as IN
from churnlens.operators import models as MD
from churnlens.operators import reports as RP
from churnlens.operators import rfm
from churnlens.operators import sampling as SP
from churnlens.plans import jobs
from churnlens.streaming import purchases as ST

CASES = [
    ("rfm_metrics", jobs.rfm_metrics, rfm.RFM_METRICS_SQL),
    ("recency_scores", jobs.recency_scores, rfm.RECENCY_SCORES_SQL),
    ("frequency_monetary_scores", jobs.frequency_monetary_scores, rfm.FREQUENCY_MONETARY_SCORES_SQL),
    ("rfm_scores", jobs.rfm_scores, rfm.RFM_SCORES_SQL),
    ("rfm_segments", jobs.segments, rfm.RFM_SEGMENTS_SQL),
    ("churn_features", jobs.features, FT.CHURN_FEATURES_SQL),
    ("churn_labels", jobs.churn_labels, FT.CHURN_LABELS_SQL),
    ("spend_rank", jobs.spend_rank, FT.SPEND_RANK_SQL),
    ("customer_value_tiers", jobs.customer_value_tiers, FT.CUSTOMER_VALUE_TIERS_SQL),
    ("rfm_scatter", jobs.rfm_scatter, RP.RFM_SCATTER_SQL),
    ("avg_lifetime_value", jobs.avg_lifetime_value, RP.AVG_LIFETIME_VALUE_SQL),
    ("segment_share", jobs.segment_share, RP.SEGMENT_SHARE_SQL),
    ("monthly_signups", jobs.monthly_signups, RP.MONTHLY_SIGNUPS_SQL),
    ("churn_rate_by_signup_cohort", jobs.churn_rate_by_signup_cohort, RP.CHURN_RATE_BY_SIGNUP_COHORT_SQL),
    ("segment_archetype_crosstab", jobs.segment_archetype_crosstab, RP.SEGMENT_ARCHETYPE_CROSSTAB_SQL),
    ("purchases_ingest", jobs.purchases_ingest, IN.PURCHASES_INGEST_SQL),
    ("customer_profiles_merge", jobs.customer_profiles_merge, IN.CUSTOMER_PROFILES_MERGE_SQL),
    ("engagement_ingest", jobs.engagement_ingest, IN.ENGAGEMENT_INGEST_SQL),
    ("input_quality_report", jobs.input_quality_report, IN.INPUT_QUALITY_REPORT_SQL),
    ("label_encoding", jobs.label_encoding, MD.LABEL_ENCODING_SQL),
    ("feature_matrix", jobs.feature_matrix, MD.FEATURE_MATRIX_SQL),
    ("stratified_split", jobs.stratified_split, SP.STRATIFIED_SPLIT_SQL),
    ("class_weights", jobs.class_weights, SP.CLASS_WEIGHTS_SQL),
    ("monthly_segment_history", jobs.monthly_segment_history, HS.MONTHLY_SEGMENT_HISTORY_SQL),
    ("segment_migration", jobs.segment_migration, HS.SEGMENT_MIGRATION_SQL),
    ("segment_revenue_trend", jobs.segment_revenue_trend, HS.SEGMENT_REVENUE_TREND_SQL),
    ("churn_rate_by_month_end", jobs.churn_rate_by_month_end, HS.CHURN_RATE_BY_MONTH_END_SQL),
    ("cohort_retention", jobs.cohort_retention, HS.COHORT_RETENTION_SQL),
    ("value_tier_crosstab", jobs.value_tier_crosstab, RP.VALUE_TIER_CROSSTAB_SQL),
    ("streaming_purchase_ingest", ST.purchase_ingest_job, IN.PURCHASES_INGEST_SQL),
    ("streaming_rfm_metrics", ST.rfm_metrics_job, rfm.RFM_METRICS_SQL),
    ("streaming_ingest_lag_monitor", ST.ingest_lag_job, ST.INGEST_LAG_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, data_root, folder, name, job, sql):
    path = f"{data_root}/{folder}"
    assert_same(job(spark, path), duck(path), sql)


def test_segment_counts_order(spark, data_root):
    path = f"{data_root}/sf0.001"
    assert_same(jobs.segment_counts(spark, path), duck(path), rfm.SEGMENT_COUNTS_SQL, ordered=True)
