"""Model evaluation on a scored, labelled table: confusion counts, the churn
class's precision, recall and F1, exact ROC AUC, ROC points and the choice
between two candidate models.

Everything works on ``(model, label, score)`` rows with ``model`` as a group
key, so any number of candidates is evaluated in one pass. AUC and the ROC
curve work on the per-score histogram, with distributed running totals over
the distinct scores; nothing is collected.
"""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from . import ranking

METRIC_NAMES = ("accuracy", "precision", "recall", "f1_score", "roc_auc")


def _ratio0(num: Column, den: Column) -> Column:
    """Ratio rounded to 4 decimals; 0 when the denominator is 0."""
    return F.when(den == 0, F.lit(0.0)).otherwise(X.round_binary(num.cast("double") / den.cast("double"), 4))


def predicted(score: str = "score", threshold: float = 0.5) -> Column:
    """Class 1 when the score is strictly above the threshold."""
    return F.when(F.col(score) > F.lit(threshold), F.lit(1)).otherwise(F.lit(0)).cast("int")


def confusion_counts(scored: DataFrame, label: str = "label", pred: str = "predicted", by=()) -> DataFrame:
    """tp, fp, fn, tn per group, in one aggregate."""
    y, p = F.col(label) == 1, F.col(pred) == 1
    return scored.groupBy(*by).agg(
        F.count_if(y & p).cast("long").alias("tp"),
        F.count_if(~y & p).cast("long").alias("fp"),
        F.count_if(y & ~p).cast("long").alias("fn"),
        F.count_if(~y & ~p).cast("long").alias("tn"),
    )


def with_rates(counts: DataFrame) -> DataFrame:
    """Add accuracy and the class-1 precision, recall and F1 (4 decimals, 0 on 0/0)."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    return counts.select(
        "*",
        _ratio0(tp + tn, tp + fp + fn + tn).alias("accuracy"),
        _ratio0(tp, tp + fp).alias("precision"),
        _ratio0(tp, tp + fn).alias("recall"),
        _ratio0(2 * tp, 2 * tp + fp + fn).alias("f1_score"),
    )


def classification_metrics(scored: DataFrame, label="label", pred="predicted", by=()) -> DataFrame:
    return with_rates(confusion_counts(scored, label, pred, by))


def confusion_matrix(scored: DataFrame, label="label", pred="predicted", by=()) -> DataFrame:
    """Four rows per group, one per (actual, predicted) cell, 0 when empty."""
    counts = confusion_counts(scored, label, pred, by)
    return counts.selectExpr(
        *by,
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, rows)",
    ).select(*by, F.col("actual").cast("int"), F.col("predicted").cast("int"), F.col("rows").cast("long"))


def score_histogram(scored: DataFrame, label="label", score="score", by=()) -> DataFrame:
    """Positives and negatives per distinct score (a partial aggregate)."""
    y = F.col(label) == 1
    return scored.groupBy(*by, score).agg(
        F.count_if(y).cast("long").alias("_pos"), F.count_if(~y).cast("long").alias("_neg")
    )


def roc_auc(scored: DataFrame, label="label", score="score", by=(), digits: int | None = 4) -> DataFrame:
    """Exact AUC per group: share of (positive, negative) pairs ranked right, ties half.

    Computed as sum over distinct scores s of pos(s) * (2 * neg(< s) + neg(s))
    over 2 P N, in exact decimal arithmetic.
    """
    by = list(by)
    hist = ranking.with_prefix_sums(score_histogram(scored, label, score, by), [score], ["_neg"], by)
    big = "decimal(38,0)"
    pairs = F.col("_pos").cast(big) * (F.col("_neg_before").cast(big) * 2 + F.col("_neg").cast(big))
    agg = hist.groupBy(*by).agg(
        F.sum("_pos").cast("long").alias("positives"),
        F.sum("_neg").cast("long").alias("negatives"),
        F.sum(pairs).alias("_num"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_num").cast("double")
        / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    if digits is not None:
        auc = X.round_binary(auc, digits)
    return agg.select(*by, "positives", "negatives", auc.alias("roc_auc"))


def roc_curve(scored: DataFrame, label="label", score="score", model: str = "model") -> DataFrame:
    """ROC points per model: (0, 0) at +Infinity, then one point per distinct
    score (descending), without interior points whose step in equals their
    step out. ``point`` numbers the kept points from 1.
    """
    hist = score_histogram(scored, label, score, [model]).withColumn("_desc", -F.col(score))
    hist = ranking.with_prefix_sums(hist, ["_desc"], ["_pos", "_neg"], [model])
    hist = ranking.with_positions(hist, ["_desc"], [model], position="_k")
    pts = hist.select(
        model,
        F.col("_k"),
        F.col(score).cast("double").alias("threshold"),
        (F.col("_pos_before") + F.col("_pos")).alias("_tp"),
        (F.col("_neg_before") + F.col("_neg")).alias("_fp"),
    )
    totals = pts.groupBy(model).agg(F.max("_tp").alias("_P"), F.max("_fp").alias("_N"), F.max("_k").alias("_last"))
    origin = totals.select(
        model,
        F.lit(0).cast("long").alias("_k"),
        F.lit(float("inf")).alias("threshold"),
        F.lit(0).cast("long").alias("_tp"),
        F.lit(0).cast("long").alias("_fp"),
    )
    pts = pts.unionByName(origin)
    prev = pts.select(model, (F.col("_k") + 1).alias("_k"), F.col("_tp").alias("_tp_prev"), F.col("_fp").alias("_fp_prev"))
    nxt = pts.select(model, (F.col("_k") - 1).alias("_k"), F.col("_tp").alias("_tp_next"), F.col("_fp").alias("_fp_next"))
    full = pts.join(prev, [model, "_k"], "left").join(nxt, [model, "_k"], "left")
    collinear = (
        (F.col("_tp") - F.col("_tp_prev") == F.col("_tp_next") - F.col("_tp"))
        & (F.col("_fp") - F.col("_fp_prev") == F.col("_fp_next") - F.col("_fp"))
    )
    kept = full.where(F.col("_tp_prev").isNull() | F.col("_tp_next").isNull() | ~collinear)
    kept = kept.join(F.broadcast(totals), model)
    kept = ranking.with_positions(kept, ["_k"], [model], position="_point")
    return kept.select(
        model,
        F.col("_point").cast("int").alias("point"),
        "threshold",
        X.safe_ratio(F.col("_fp"), F.col("_N")).alias("fpr"),
        X.safe_ratio(F.col("_tp"), F.col("_P")).alias("tpr"),
    )


def model_metrics(scored: DataFrame, label="label", score="score", model="model", threshold=0.5) -> DataFrame:
    """One row per model: accuracy, precision, recall, F1 and ROC AUC (4 decimals)."""
    with_pred = scored.withColumn("_pred", predicted(score, threshold))
    rates = classification_metrics(with_pred, label, "_pred", [model])
    aucs = roc_auc(scored, label, score, [model]).select(model, "roc_auc")
    return rates.join(aucs, model).select(model, *METRIC_NAMES)


def calibration(scored: DataFrame, label="churned", score="churn_probability", key="customer_id") -> DataFrame:
    """Predicted against observed churn per tenth of the rows, 10 being the likeliest churners."""
    ranked = ranking.with_positions(scored.select(key, label, score), [score, key], position="_r", group_size="_n")
    # Exact means, so that equal scores have equal means in every tenth.
    return ranked.groupBy(X.qbucket("_r", "_n", 10).alias("decile")).agg(
        F.count("*").alias("customers"),
        F.avg(F.col(score).cast("decimal(20,18)")).cast("double").alias("mean_probability"),
        F.count_if(F.col(label) == 1).alias("churned_customers"),
        F.avg((F.col(label) == 1).cast("double")).alias("churn_rate"),
    )


def isotonic(scored: DataFrame, label="churned", score="churn_probability", output="calibrated") -> IsotonicRegressionModel:
    """The never-falling function of ``score`` that fits ``label`` best by least squares.

    Between two scores it interpolates, beyond the lowest and highest it stays level. It
    learns from one row per distinct score, weighted by the rows behind it.
    """
    points = scored.groupBy(score).agg(F.avg(F.col(label).cast("double")).alias("_rate"), F.count("*").cast("double").alias("_rows"))
    fit = IsotonicRegression(featuresCol=score, labelCol="_rate", weightCol="_rows", predictionCol=output)
    return fit.fit(points)


def choose_winner(metrics: DataFrame, model="model") -> DataFrame:
    """Mark the better model: higher rounded AUC, boosted trees on a tie."""
    tree = F.max(F.when(F.col(model) == C.MODEL_TREE, F.col("roc_auc")))
    boosted = F.max(F.when(F.col(model) == C.MODEL_BOOSTED, F.col("roc_auc")))
    choice = metrics.agg(tree.alias("decision_tree_auc"), boosted.alias("boosted_trees_auc")).select(
        F.when(
            F.col("decision_tree_auc").isNull()
            | (F.coalesce(F.col("boosted_trees_auc"), F.lit(-1.0)) >= F.col("decision_tree_auc")),
            F.lit(C.MODEL_BOOSTED),
        )
        .otherwise(F.lit(C.MODEL_TREE))
        .alias("winner"),
        "decision_tree_auc",
        "boosted_trees_auc",
    )
    return choice


def with_winner_flag(metrics: DataFrame, model="model") -> DataFrame:
    """Add ``is_winner``; the window runs over the per-model rows (one per model)."""
    everyone = Window.partitionBy(F.lit(0))
    tree = F.max(F.when(F.col(model) == C.MODEL_TREE, F.col("roc_auc"))).over(everyone)
    boosted = F.max(F.when(F.col(model) == C.MODEL_BOOSTED, F.col("roc_auc"))).over(everyone)
    boosted_wins = tree.isNull() | (F.coalesce(boosted, F.lit(-1.0)) >= tree)
    winner = F.when(boosted_wins, F.lit(C.MODEL_BOOSTED)).otherwise(F.lit(C.MODEL_TREE))
    return metrics.withColumn("is_winner", F.col(model) == winner)
