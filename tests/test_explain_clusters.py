"""Explanations against all subsets of known features; clusters against their laws."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import clusters as CL
from churnlens.operators import explain as EX


def _tree(rng: random.Random, nodes: dict, depth: int, weight: float) -> int:
    """A random tree over three features, made up for the test; returns its root."""
    at = len(nodes)
    nodes[at] = {"weight": weight, "value": rng.uniform(-1, 1), "left": -1}
    if depth and rng.random() < 0.9:
        share = rng.uniform(0.1, 0.9)
        nodes[at] |= {"feature": rng.randrange(3), "threshold": rng.randrange(4)}
        nodes[at]["left"] = _tree(rng, nodes, depth - 1, weight * share)
        nodes[at]["right"] = _tree(rng, nodes, depth - 1, weight * (1 - share))
    return at


def _expected(nodes: dict, at: int, row, known) -> float:
    node = nodes[at]
    if node["left"] < 0:
        return node["value"]
    if node["feature"] in known:
        return _expected(nodes, node["left"] if row[node["feature"]] <= node["threshold"] else node["right"], row, known)
    return sum(nodes[c]["weight"] / node["weight"] * _expected(nodes, c, row, known) for c in (node["left"], node["right"]))


def _shapley(value, features: int) -> list[float]:
    total = [0.0] * features
    for order in itertools.permutations(range(features)):
        for i, f in enumerate(order):
            total[f] += value(set(order[: i + 1])) - value(set(order[:i]))
    return [t / math.factorial(features) for t in total]


@pytest.mark.parametrize("seed", range(12))
def test_effects_equal_the_mean_over_all_orders(seed):
    rng, nodes = random.Random(seed), {}
    _tree(rng, nodes, 5, 100.0)
    base, leaves = EX.tree_leaves(nodes, 1.0)
    rows = [[rng.randrange(5) for _ in range(3)] for _ in range(6)]
    assert abs(base - _expected(nodes, 0, None, set())) < 1e-9
    for row in rows:
        got = np.zeros(3)
        for bounds, table in leaves:
            match = sum((low < row[f] <= high) << i for i, (f, low, high) in enumerate(bounds))
            got[[f for f, _, _ in bounds]] += table[match]
        assert np.allclose(got, _shapley(lambda known: _expected(nodes, 0, row, known), 3))


@pytest.mark.parametrize("boosted", [True, False])
def test_effects_add_up_to_the_saved_models_score(spark, tmp_path, boosted):
    rng = random.Random(5)
    names = list(C.FEATURES)
    rows = [(i, *[float(rng.randrange(6)) for _ in names]) for i in range(400)]
    data = spark.createDataFrame(rows, "customer_id long, " + ", ".join(f"{n} double" for n in names))
    data = data.withColumn("label", ((F.col("age") + F.col("frequency") * F.col("monetary")) > 9).cast("double"))
    data = data.withColumn("w", F.col("label") + 1)
    stage = VectorAssembler(inputCols=names, outputCol="features")
    learner = GBTClassifier(maxIter=4, maxDepth=3, weightCol="w") if boosted else DecisionTreeClassifier(maxDepth=5, weightCol="w")
    PipelineModel(stages=[stage, learner.fit(stage.transform(data))]).save(f"{tmp_path}/m")
    out = EX.churn_effects(spark, f"{tmp_path}/m", data).toPandas()
    effects = out[[f"{n}_effect" for n in names]]
    assert np.allclose(out["base_score"] + effects.sum(axis=1), out["model_score"], atol=1e-6)
    assert out["base_score"].nunique() == 1 and effects["frequency_effect"].abs().max() > 0.01
    scored = PipelineModel.load(f"{tmp_path}/m").transform(data).orderBy("customer_id").select("probability").toPandas()
    p = scored["probability"].map(lambda v: v[1])
    want = np.log(p / (1 - p)) if boosted else p
    assert np.allclose(out.sort_values("customer_id")["model_score"], want)


def _cost(points, weights, labels) -> float:
    means = {g: np.average(points[labels == g], 0, weights[labels == g]) for g in set(labels)}
    return sum(w * ((p - means[g]) ** 2).sum() for p, w, g in zip(points, weights, labels))


@pytest.mark.parametrize("seed,k,groups", [(1, 9, 9), (2, 9, 4), (3, 3, 8), (4, 20, 1), (5, 1, 3)])
def test_clusters_are_stable_and_no_worse_than_their_start(seed, k, groups):
    rng = np.random.default_rng(seed)
    points = np.unique(rng.integers(1, 6, (40, 3)), axis=0).astype(float)
    weights = rng.integers(1, 1000, len(points)).astype(float)
    start = rng.integers(0, groups, len(points))
    labels = CL.kmeans(points, weights, start, k)
    assert len(set(labels)) == min(k, len(points))
    means = np.stack([np.average(points[labels == g], 0, weights[labels == g]) for g in range(labels.max() + 1)])
    distance = ((points[:, None] - means) ** 2).sum(2)
    assert (distance[np.arange(len(points)), labels] <= distance.min(1) + 1e-6).all()
    if groups <= k:
        assert _cost(points, weights, labels) <= _cost(points, weights, start) + 1e-6


def test_equal_scores_share_a_cluster(spark):
    rows = [(i, 1 + i % 5, 1 + i % 2, 1 + i % 3, "AB"[i % 2]) for i in range(60)]
    data = spark.createDataFrame(rows, "customer_id long, R_score int, F_score int, M_score int, segment string")
    tables = [CL.cluster_scores(df, 4) for df in (data, data.repartition(7))]
    results = [{tuple(r) for r in CL.with_clusters(data, points).collect()} for points, _ in tables]
    assert results[0] == results[1] and len(results[0]) == 60
    means = tables[0][1].orderBy("cluster").collect()
    totals = [m["mean_R"] + m["mean_F"] + m["mean_M"] for m in means]
    assert totals == sorted(totals, reverse=True) and sum(m["customers"] for m in means) == 60
    assert CL.with_clusters(data.limit(0), CL.cluster_scores(data.limit(0))[0]).count() == 0
