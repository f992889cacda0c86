"""Why a customer's churn score is what it is: exact Shapley effects of a saved tree model.

What the model expects when only some features are known is found by walking its trees: a
split on a known feature follows the customer's branch, any other split averages both
branches by the training weight that reached them. A feature's effect is its mean
contribution over all orders in which the features can become known.

A leaf contributes ``value * product over its path's features``, where a known feature
gives 1 or 0 (the customer is on the path or not) and an unknown one the share of training
weight that stays on the path. The mean over all orders of such a product is the integral
over t in [0, 1] of the product with every other feature known with probability t: a
polynomial, so a few quadrature points give it exactly. Each leaf gets a small table of
effects, with a row for every way in which a customer can match its path.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C

Leaf = tuple[list[tuple[int, float, float]], np.ndarray]  # (feature, above, up to) per feature; table of effects


def leaf_effects(value: float, shares: list[float]) -> np.ndarray:
    """Effects of a leaf's features, one row per combination of features that match its
    path (bit i of the row's number: feature i matches)."""
    k = len(shares)
    share = np.array(shares)
    matches = (np.arange(2**k)[:, None] >> np.arange(k)) & 1
    nodes, weights = np.polynomial.legendre.leggauss(k // 2 + 1)
    effects = np.zeros((2**k, k))
    for t, weight in zip((nodes + 1) / 2, weights / 2):
        factors = t * matches + (1 - t) * share
        effects += weight * factors.prod(1, keepdims=True) / factors
    return value * (matches - share) * effects


def tree_leaves(nodes: dict[int, dict], scale: float) -> tuple[float, list[Leaf]]:
    """Expected value of a tree without any known feature, and the effects of its leaves.

    ``nodes`` maps ids to ``weight``, ``value`` and, unless the node is a leaf, ``left``,
    ``right``, ``feature`` and ``threshold`` (up to it, rows go left).
    """
    base, leaves = 0.0, []
    stack = [(0, {})]  # node, path: feature -> (above, up to, share)
    while stack:
        at, path = stack.pop()
        node = nodes[at]
        if node["left"] < 0:
            value = scale * node["value"]
            base += value * float(np.prod([share for _, _, share in path.values()]))
            if path:
                bounds = [(f, low, high) for f, (low, high, _) in path.items()]
                leaves.append((bounds, leaf_effects(value, [share for _, _, share in path.values()])))
            continue
        f, threshold = node["feature"], node["threshold"]
        low, high, share = path.get(f, (-np.inf, np.inf, 1.0))
        for child, bounds in ((node["left"], (low, min(high, threshold))), (node["right"], (max(low, threshold), high))):
            stack.append((child, path | {f: (*bounds, share * nodes[child]["weight"] / node["weight"])}))
    return base, leaves


def saved_leaves(spark: SparkSession, model_dir: str, model: PipelineModel) -> tuple[float, list[Leaf]]:
    """Base score and leaves of the saved pipeline's learner: gradient-boosted trees, on the
    scale of log-odds, or one decision tree, on that of probabilities."""
    learner = model.stages[-1]
    rows = spark.read.parquet(f"{model_dir}/stages/*_{learner.uid}/data")
    boosted = "nodeData" in rows.columns
    rows = rows.select("treeID", "nodeData.*") if boosted else rows.withColumn("treeID", F.lit(0))
    trees: dict[int, dict[int, dict]] = {}
    for r in rows.collect():  # as large as the model
        stats = r["impurityStats"]
        trees.setdefault(r["treeID"], {})[r["id"]] = {
            "weight": stats[0] if boosted else sum(stats),
            "value": r["prediction"] if boosted else stats[1] / sum(stats),
            "left": r["leftChild"],
            "right": r["rightChild"],
            "feature": r["split"]["featureIndex"],
            "threshold": next(iter(r["split"]["leftCategoriesOrThreshold"]), None),
        }
    # The margin of boosted trees is half the log-odds.
    scales = [2 * weight for weight in learner.treeWeights] if boosted else [1.0]
    base, leaves = 0.0, []
    for tree, nodes in sorted(trees.items()):
        start, found = tree_leaves(nodes, scales[tree])
        base += start
        leaves += found
    return base, leaves


def effects_column(features: Column | str, leaves: list[Leaf], width: int) -> Column:
    """The effect of each of ``width`` features, from an array column of their values."""

    def effects(values: pd.Series) -> pd.Series:
        known = np.stack(values.to_numpy()).T
        total = np.zeros((len(values), width))
        for bounds, table in leaves:
            row = np.zeros(len(values), np.int64)
            for i, (f, low, high) in enumerate(bounds):
                row |= ((known[f] > low) & (known[f] <= high)).astype(np.int64) << i
            total[:, [f for f, _, _ in bounds]] += table[row]
        return pd.Series(list(total))

    return F.pandas_udf(effects, "array<double>")(features)


def churn_effects(spark: SparkSession, model_dir: str, features: DataFrame) -> DataFrame:
    """Per customer: the model's score, and by how much every feature raised or lowered it
    from ``base_score``, the score expected of an unknown customer.

    ``model_dir`` holds a saved pipeline and ``features`` the feature table with its codes.
    """
    model = PipelineModel.load(model_dir)
    base, leaves = saved_leaves(spark, model_dir, model)
    boosted = hasattr(model.stages[-1], "treeWeights")
    score = vector_to_array("rawPrediction")[1] * 2 if boosted else vector_to_array("probability")[1]
    scored = model.transform(features).select(
        "customer_id", score.alias("model_score"), vector_to_array("features").alias("features")
    )
    scored = scored.withColumn("effects", effects_column("features", leaves, len(C.FEATURES)))
    columns = [F.col("effects")[i].alias(f"{name}_effect") for i, name in enumerate(C.FEATURES)]
    return scored.select("customer_id", F.lit(base).alias("base_score"), "model_score", *columns)
