"""Churn model training, selection and scoring.

From the labelled feature table: hold out a stratified test split, train the
decision tree and the boosted trees on the rest, compare them on the held-out
rows, keep the better one (higher rounded ROC AUC, boosting on a tie), then
score every customer with it and attach risk tiers and actions. Writes the
predictions, per-model metrics (one JSON document), the winner's importances,
the confusion matrix and ROC points, and saves the winning pipeline.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import evaluation as EV
from ..operators import mart as MT
from ..operators import models as MD
from ..operators import sampling as SP
from ..session import output_root
from ..sources import io

PREDICTION_COLUMNS = [
    "customer_id",
    "segment",
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "RFM_total",
    "tenure_days",
    "churned",
    "churn_probability",
    "risk_tier",
    "recommended_action",
]


@dataclass
class TrainingResult:
    split: DataFrame
    weights: DataFrame
    test_scores: DataFrame  # model, customer_id, churned, churn_probability, predicted
    metrics: DataFrame  # model, five metrics, is_winner
    winner: str
    model: MD.ChurnModel
    importances: list
    predictions: DataFrame


def stored_codes(spark: SparkSession, features: DataFrame) -> DataFrame:
    """Category codes of ``features`` as a written table, so that joins know its size."""
    return io.write_and_reload(spark, MD.label_codes(features), f"{output_root(spark)}/category-codes/{uuid.uuid4().hex}")


def train_candidates(
    spark: SparkSession,
    features: DataFrame,
    cfg: C.RetentionConfig = C.DEFAULT,
    models=(C.MODEL_TREE, C.MODEL_BOOSTED),
):
    """Split, weigh and fit the candidates; returns split, weights and fitted models."""
    split = SP.stratified_split(features, cfg=cfg)
    split = split.checkpoint(eager=True)
    weights = SP.class_weights(split)
    wrows = weights.collect()
    by_model = {m: {int(r["label"]): float(r["weight"]) for r in wrows if r["model"] == m} for m in models}
    train = features.join(split.where(~F.col("is_test")).select("customer_id"), "customer_id", "left_semi")
    fitted = MD.fit_models(train, features, stored_codes(spark, features), by_model, cfg)
    return split, weights, fitted


def held_out_scores(features: DataFrame, split: DataFrame, fitted: dict) -> DataFrame:
    """Unrounded test-row probabilities of every candidate, with the predicted class."""
    test = features.join(split.where(F.col("is_test")).select("customer_id"), "customer_id", "left_semi")
    parts = None
    for name, model in fitted.items():
        part = MD.with_probability(model, test).withColumn("model", F.lit(name))
        parts = part if parts is None else parts.unionByName(part)
    return parts.select(
        "model", "customer_id", "churned", "churn_probability", EV.predicted("churn_probability").alias("predicted")
    )


def train_and_score(
    spark: SparkSession,
    features: DataFrame,
    out_dir: str | None = None,
    cfg: C.RetentionConfig = C.DEFAULT,
) -> TrainingResult:
    """Train the candidates, select one, score every customer and optionally write outputs."""
    split, weights, fitted = train_candidates(spark, features, cfg)
    test_scores = held_out_scores(features, split, fitted).checkpoint(eager=True)
    metrics = EV.model_metrics(test_scores, "churned", "churn_probability", "model")
    metrics = EV.with_winner_flag(metrics).checkpoint(eager=True)
    winner = metrics.where("is_winner").select("model").collect()[0][0]
    model = fitted[winner]
    preds = MT.with_actions(MD.with_probability(model, features, digits=4), cfg).select(*PREDICTION_COLUMNS)
    importances = MD.feature_importance(model)
    result = TrainingResult(split, weights, test_scores, metrics, winner, model, importances, preds)
    if out_dir:
        write_training_outputs(spark, result, out_dir)
    return result


def write_training_outputs(spark: SparkSession, r: TrainingResult, out_dir: str) -> None:
    """Predictions, metrics JSON, importances, confusion matrix, ROC points and the model."""
    io.write_table(r.predictions, f"{out_dir}/churn_predictions")
    io.write_table(r.test_scores, f"{out_dir}/held_out_scores")
    io.write_table(r.metrics, f"{out_dir}/model_metrics")
    io.write_metrics_json(r.metrics.drop("is_winner"), f"{out_dir}/model_comparison.json")
    io.write_table(MD.ranked_importance(spark, r.importances), f"{out_dir}/feature_importance")
    winner_rows = r.test_scores.where(F.col("model") == r.winner)
    io.write_table(EV.confusion_matrix(winner_rows, "churned", "predicted"), f"{out_dir}/confusion_matrix")
    io.write_table(EV.roc_curve(r.test_scores, "churned", "churn_probability", "model"), f"{out_dir}/roc_curve")
    r.model.save(f"{out_dir}/churn_model")
    meta = spark.createDataFrame(
        [(r.winner, list(C.FEATURES))], "winner string, feature_columns array<string>"
    )
    meta.coalesce(1).write.json(f"{out_dir}/churn_model_info")


def load_model(spark: SparkSession, out_dir: str) -> MD.ChurnModel:
    return MD.ChurnModel.load(spark, f"{out_dir}/churn_model")


def score_with_saved_model(
    features: DataFrame, out_dir: str, cfg: C.RetentionConfig = C.DEFAULT
) -> DataFrame:
    """Score current customers with the saved winning pipeline (no retraining)."""
    model = load_model(features.sparkSession, out_dir)
    return MT.with_actions(MD.with_probability(model, features, digits=4), cfg).select("customer_id", "churn_probability", "risk_tier", "recommended_action")
