"""Runnable jobs: each takes a SparkSession and the folder holding the raw
input tables, and returns the job's result as a DataFrame.

Jobs that publish a table write it under its name in the input folder's :func:`home`
and return the written table, which also cuts the lineage for whoever reads the result
next. ``tables.current(spark, home(spark, folder), name)`` finds it later.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from ..operators import approx as AP
from ..operators import clusters as CL
from ..operators import evaluation as EV
from ..operators import explain as EX
from ..operators import features as FT
from ..operators import history as HS
from ..operators import ingest as IN
from ..operators import models as MD
from ..operators import names as NM
from ..operators import reports as RP
from ..operators import ranking, revenue, rfm, rhythm, spending
from ..operators import sampling as SP
from . import pipeline
from . import training as TR
from ..sources import io, schemas, tables
from ..session import output_root


def home(spark: SparkSession, data_dir: str) -> str:
    """Where the tables made from the inputs in ``data_dir`` are published."""
    return f"{output_root(spark)}/{hashlib.sha1(data_dir.rstrip('/').encode()).hexdigest()[:12]}"


# Segmentation ----------------------------------------------------------------


def rfm_metrics(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Recency, frequency, spend and order value per purchaser."""
    valid = rfm.valid_purchases(io.read_purchases(spark, data_dir))
    return rfm.rfm_metrics(valid, cfg.snapshot_date).select(*rfm.RFM_METRICS_COLUMNS)


def recency_scores(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Recency score per purchaser (equal recency, equal score)."""
    valid = rfm.valid_purchases(io.read_purchases(spark, data_dir))
    metrics = ranking.checkpoint(rfm.rfm_metrics(valid, cfg.snapshot_date))
    return rfm.recency_scores(metrics).select("customer_id", "recency_days", "R_score")


def frequency_monetary_scores(
    spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT
) -> DataFrame:
    """Frequency and spend scores per purchaser (unique ranks)."""
    valid = rfm.valid_purchases(io.read_purchases(spark, data_dir))
    metrics = ranking.checkpoint(rfm.rfm_metrics(valid, cfg.snapshot_date))
    return rfm.frequency_monetary_scores(metrics).select(
        "customer_id", "frequency", "monetary", "F_score", "M_score"
    )


def segments(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Scored, named RFM segments, written and read back."""
    table = rfm.rfm_segments(io.read_purchases(spark, data_dir), cfg.snapshot_date, cfg.segment_rules)
    return tables.publish(table, home(spark, data_dir), "rfm_segments")


def rfm_scores(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Three-digit RFM code and score total per purchaser."""
    return segments(spark, data_dir, cfg).select(
        "customer_id", "R_score", "F_score", "M_score", "RFM_score", "RFM_total"
    )


def segment_counts(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Purchasers per segment, largest first."""
    return rfm.segment_counts(segments(spark, data_dir, cfg))


# Customers and features -------------------------------------------------------


def features(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """The labelled churn feature table, written and read back."""
    segs = segments(spark, data_dir, cfg)
    table = FT.churn_features(
        FT.current_profiles(io.read_profiles(spark, data_dir)),
        segs,
        FT.current_engagement(io.read_engagement(spark, data_dir)),
        cfg,
    ).select(*FT.FEATURE_COLUMNS)
    return tables.publish(table, home(spark, data_dir), "churn_features")


def features_from_csv(
    spark: SparkSession, customers: str, transactions: str, engagement: str, cfg: C.RetentionConfig = C.DEFAULT
) -> DataFrame:
    """The churn feature table of three headed CSV files, written and read back.

    ``customers`` has one row per customer, ``transactions`` one per purchase. All three
    headers are checked before any work starts (:func:`churnlens.sources.io.read_csv`).
    """
    people = io.read_csv(spark, customers, schemas.CUSTOMERS_CSV)
    purchases = io.read_csv(spark, transactions, schemas.TRANSACTIONS_CSV).where(F.col("customer_id").isNotNull())
    engaged = io.read_csv(spark, engagement, schemas.ENGAGEMENT)
    metrics = ranking.checkpoint(rfm.rfm_metrics(purchases, cfg.snapshot_date))
    table = FT.churn_features(people, rfm.score_segments(metrics, cfg.segment_rules), FT.current_engagement(engaged), cfg)
    return tables.publish(table.select(*FT.FEATURE_COLUMNS), home(spark, transactions), "churn_features")


def churn_labels(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Churn flag per current customer with the two day counts behind it."""
    return features(spark, data_dir, cfg).select("customer_id", "recency_days", "tenure_days", "churned")


def spend_rank(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Unique global spend rank of every current customer."""
    return FT.spend_rank(features(spark, data_dir, cfg)).select("customer_id", "monetary", "spend_rank")


def customer_value_tiers(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Spend quartile tier of every current customer."""
    return FT.value_tiers(features(spark, data_dir, cfg))


def rfm_scatter(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """One point per current customer for the RFM scatter chart."""
    return features(spark, data_dir, cfg).select("customer_id", "recency_days", "frequency", "monetary", "segment")


def avg_lifetime_value(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Mean past spend per current customer (non-buyers count as zero)."""
    return RP.avg_lifetime_value(features(spark, data_dir, cfg))


def segment_share(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Customers and share per segment, non-buyers included."""
    return RP.segment_share(features(spark, data_dir, cfg))


def churn_rate_by_signup_cohort(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Historical churn rate per signup month."""
    return RP.churn_rate_by_signup_cohort(features(spark, data_dir, cfg))


def segment_archetype_crosstab(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Segments against the hidden behaviour type (validation only)."""
    return RP.segment_archetype_crosstab(features(spark, data_dir, cfg), io.read_archetypes(spark, data_dir))


def monthly_signups(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Current customers per signup month."""
    return RP.monthly_signups(FT.current_profiles(io.read_profiles(spark, data_dir)))


# Ingestion -------------------------------------------------------------------------


def purchases_ingest(
    spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT, months: list[str] | None = None
) -> DataFrame:
    """Clean purchase table (one row per transaction) plus a guest quarantine.

    The table is partitioned by purchase month; rows are brought together by month
    first, so that a task writes files for few months. With ``months`` (such as
    ``["2025-03"]``) only those are computed and replaced.
    """
    raw = io.read_purchases(spark, data_dir)
    clean = IN.with_purchase_month(IN.clean_purchases(raw))
    if months is not None:
        clean = clean.where(F.col("purchase_month").isin(months))
    clean = clean.repartitionByRange("purchase_month", "transaction_id")
    tables.publish(IN.guest_quarantine(raw), home(spark, data_dir), "purchases_quarantine")
    table = tables.publish(clean, home(spark, data_dir), "purchases_clean", "purchase_month", months)
    return table.select(*IN.CLEAN_PURCHASE_COLUMNS)


def customer_profiles_merge(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Merge the profile versions into the current-customer table (newest wins).

    The versions of earlier runs are kept as a table of their own, so it doesn't matter in
    which order, or how often, they arrive.
    """
    known = tables.current(spark, home(spark, data_dir), "profile_versions")
    log, _ = IN.merge_profiles(known, io.read_profiles(spark, data_dir))
    log = tables.publish(log, home(spark, data_dir), "profile_versions")
    current = FT.current_profiles(log).select(*IN.PROFILE_COLUMNS, "versions")
    return tables.publish(current, home(spark, data_dir), "customers_current")


def engagement_ingest(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Validated engagement (known customers only) plus a quarantine."""
    good, bad = IN.validated_engagement(io.read_engagement(spark, data_dir), io.read_profiles(spark, data_dir))
    tables.publish(bad, home(spark, data_dir), "engagement_quarantine")
    return tables.publish(good, home(spark, data_dir), "engagement_clean")


def input_quality_report(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Counts of each defect in the three raw inputs."""
    return IN.quality_report(
        io.read_purchases(spark, data_dir), io.read_profiles(spark, data_dir), io.read_engagement(spark, data_dir), cfg
    )


def _spelling_names(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Counts of all attribute values, and the published names of their spellings."""
    counts = NM.value_counts(io.read_profiles(spark, data_dir), NM.PROFILE_NAMES).unionByName(
        NM.value_counts(io.read_purchases(spark, data_dir), NM.PURCHASE_NAMES)
    )
    counts = tables.publish(counts, home(spark, data_dir), "attribute_values")
    return counts, tables.publish(NM.spelling_names(counts), home(spark, data_dir), "spelling_names")


def standard_names(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Standard name of every gender, region, channel and category. Also publishes the
    current customers and the clean purchases with standard names."""
    counts, names = _spelling_names(spark, data_dir)
    customers = FT.current_profiles(io.read_profiles(spark, data_dir)).select(*IN.PROFILE_COLUMNS, "versions")
    customers = NM.with_standard_names(customers, names, NM.PROFILE_NAMES)
    tables.publish(customers, home(spark, data_dir), "customers_standard")
    clean = NM.with_standard_names(IN.clean_purchases(io.read_purchases(spark, data_dir)), names, NM.PURCHASE_NAMES)
    clean = IN.with_purchase_month(clean).repartitionByRange("purchase_month", "transaction_id")
    tables.publish(clean, home(spark, data_dir), "purchases_standard", "purchase_month")
    return NM.standard_names(counts, names)


# Buying behaviour --------------------------------------------------------------------


def overdue_customers(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Active customers silent for longer than their own buying rhythm."""
    valid = rfm.valid_purchases(io.read_purchases(spark, data_dir))
    return rhythm.overdue_customers(valid, io.read_profiles(spark, data_dir), cfg)


def spend_forecast(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """What every customer will spend in the next 90 days, and how the last such forecast did."""
    valid = rfm.valid_purchases(io.read_purchases(spark, data_dir))
    forecast = spending.spend_forecast(valid, io.read_profiles(spark, data_dir), cfg)
    return tables.publish(forecast, home(spark, data_dir), "spend_forecast")


def regional_revenue_by_month(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Monthly revenue by the region and channel that customers had when they bought."""
    valid = rfm.valid_purchases(io.read_purchases(spark, data_dir))
    _, names = _spelling_names(spark, data_dir)
    return revenue.regional_revenue_by_month(valid, io.read_profiles(spark, data_dir), names, cfg)


# Model inputs ----------------------------------------------------------------------


def label_encoding(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Integer codes of gender, region and channel (code point order)."""
    return MD.label_codes(features(spark, data_dir, cfg))


def feature_matrix(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """The 14 model features and the label per current customer."""
    feats = features(spark, data_dir, cfg)
    return MD.feature_matrix(feats, MD.label_codes(feats))


def engagement_median_imputation(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Null counts and approximate medians of the imputed features."""
    return MD.imputation_report(feature_matrix(spark, data_dir, cfg))


def stratified_split(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Seeded 75/25 split with exact class quotas."""
    return SP.stratified_split(features(spark, data_dir, cfg), cfg=cfg)


def class_weights(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Class weights of the two learners from the training rows."""
    return SP.class_weights(stratified_split(spark, data_dir, cfg))


# Models ------------------------------------------------------------------------------



def _model_run(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig) -> str:
    """Folder with the models trained on exactly these input files and settings, and
    their results. Trains them when there is none, also if another application did."""
    runs = pipeline.run_home(spark, data_dir, cfg, "churn-models")
    if not pipeline.published_run(spark, runs):
        stage = f"{runs}/run-{uuid.uuid4().hex[:12]}"
        TR.train_and_score(spark, features(spark, data_dir, cfg), stage, cfg)
        pipeline.publish(spark, stage, runs)
    return pipeline.published_run(spark, runs)


def _held_out(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig, model: str) -> DataFrame:
    scores = spark.read.parquet(_model_run(spark, data_dir, cfg) + "/held_out_scores")
    return scores.where(F.col("model") == model).drop("model")


def train_decision_tree(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Held-out predictions of the decision tree."""
    return _held_out(spark, data_dir, cfg, C.MODEL_TREE)


def train_boosted_trees(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Held-out predictions of the gradient-boosted trees."""
    return _held_out(spark, data_dir, cfg, C.MODEL_BOOSTED)


def churn_predictions(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Train both models, keep the better, score, tier and advise every customer."""
    return spark.read.parquet(_model_run(spark, data_dir, cfg) + "/churn_predictions").select(*TR.PREDICTION_COLUMNS)


def model_comparison(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Held-out metrics of both models and the winner flag."""
    return spark.read.parquet(_model_run(spark, data_dir, cfg) + "/model_metrics")


def winner_confusion_matrix(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """The winning model's held-out confusion matrix."""
    return spark.read.parquet(_model_run(spark, data_dir, cfg) + "/confusion_matrix")


def winner_probability_calibration(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """The winning model's predicted against observed churn, per decile of the held-out rows."""
    winner = model_comparison(spark, data_dir, cfg).where("is_winner").first()["model"]
    return EV.calibration(_held_out(spark, data_dir, cfg, winner))


def calibrated_churn_scores(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """The winning model's scores as churn probabilities: of the customers given 0.7, about
    70% are churned. Corrected on the held-out customers, whom the model did not learn from."""
    run, feats = _model_run(spark, data_dir, cfg), features(spark, data_dir, cfg)
    held_out = SP.stratified_split(feats, cfg=cfg).select("customer_id", "is_test")
    raw = MD.with_probability(TR.load_model(spark, run), feats).select(
        "customer_id", "churned", F.col("churn_probability").alias("raw_probability")
    )
    scored = ranking.checkpoint(raw.join(held_out, "customer_id"))
    curve = EV.isotonic(scored.where("is_test"), score="raw_probability", output="churn_probability")
    tier = X.risk_tier_expr(X.round_binary(F.col("churn_probability"), 4), cfg.high_risk_threshold, cfg.medium_risk_threshold)
    return curve.transform(scored).select(
        "customer_id", "is_test", "churned", "raw_probability", "churn_probability", tier.alias("risk_tier")
    )


def churn_explanations(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """How much each feature raised or lowered every customer's churn score."""
    run = _model_run(spark, data_dir, cfg)
    rows = MD.with_codes(features(spark, data_dir, cfg), TR.load_model(spark, run).codes)
    return EX.churn_effects(spark, f"{run}/churn_model/pipeline", rows)


def kmeans_segments(
    spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT, clusters: int = 9
) -> DataFrame:
    """Purchasers grouped by k-means on their scores; writes the clusters' mean scores too."""
    scored = segments(spark, data_dir, cfg)
    points, means = CL.cluster_scores(scored, clusters)
    tables.publish(means, home(spark, data_dir), "segment_clusters")
    return tables.publish(CL.with_clusters(scored, points), home(spark, data_dir), "kmeans_segments")


def ranked_feature_importance(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """The winning model's feature importances, most important first."""
    return spark.read.parquet(_model_run(spark, data_dir, cfg) + "/feature_importance").orderBy("rank")


def saved_model_scoring(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Score current customers with the saved winning pipeline."""
    return TR.score_with_saved_model(features(spark, data_dir, cfg), _model_run(spark, data_dir, cfg), cfg)


# Approximate scores ---------------------------------------------------------------------


def approx_rfm_scores(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """RFM scores from approximate quantile edges (bounded rank error)."""
    valid = rfm.valid_purchases(io.read_purchases(spark, data_dir))
    metrics = ranking.checkpoint(rfm.rfm_metrics(valid, cfg.snapshot_date))
    return AP.approx_rfm_scores(metrics, cfg)


def approx_value_tier_edges(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Approximate spend values at the quartile edges."""
    return AP.approx_value_tier_edges(features(spark, data_dir, cfg), cfg)


# Segment history --------------------------------------------------------------------------


def monthly_segment_history(
    spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT, snapshots: list[dt.date] | None = None
) -> DataFrame:
    """RFM segments at every month end, written partitioned by snapshot.

    With ``snapshots`` only those month ends are computed and replaced.
    """
    hist = HS.monthly_segment_history(rfm.valid_purchases(io.read_purchases(spark, data_dir)), cfg, snapshots=snapshots)
    return tables.publish(hist, home(spark, data_dir), "segment_history", "snapshot_date", snapshots)


def segment_migration(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Customers moving between segments from one month end to the next."""
    return HS.segment_migration(monthly_segment_history(spark, data_dir, cfg))


def segment_revenue_trend(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Customers and their spend so far, per segment and month end."""
    return HS.segment_revenue_trend(monthly_segment_history(spark, data_dir, cfg))


def churn_rate_by_month_end(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Share of churned customers at every month end."""
    profiles = FT.current_profiles(io.read_profiles(spark, data_dir))
    return HS.churn_rate_by_month_end(rfm.valid_purchases(io.read_purchases(spark, data_dir)), profiles, cfg)


def cohort_retention(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Share of each signup cohort that bought, month by month."""
    profiles = FT.current_profiles(io.read_profiles(spark, data_dir))
    return HS.cohort_retention(rfm.valid_purchases(io.read_purchases(spark, data_dir)), profiles, cfg)


def value_tier_crosstab(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Customers of each segment by spend tier."""
    feats = features(spark, data_dir, cfg)
    tiers = FT.value_tiers(feats).select("customer_id", "customer_value_tier")
    return RP.value_tier_crosstab(feats.select("customer_id", "segment").join(tiers, "customer_id"))
