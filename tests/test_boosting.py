"""Boosting from histograms learns the trees that MLlib's learner does, however the rows lie."""

from __future__ import annotations

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array

from churnlens.operators import boosting


@pytest.fixture(scope="module")
def rows(spark):
    made_up = spark.range(3000).selectExpr(
        "id AS customer_id", *[f"CAST(pmod(hash(id, {i}), 90) AS double) AS x{i}" for i in range(4)], "pmod(hash(id, 9), 900) AS noise"
    )
    made_up = made_up.selectExpr("*", "CAST(x0 * x1 + 20 * x2 + noise > 3000 AS int) AS y")
    made_up = made_up.selectExpr("*", "IF(y = 1, 1.7D, 1D) AS w")
    return VectorAssembler(inputCols=[f"x{i}" for i in range(4)], outputCol="features").transform(made_up).persist()


def learner(**settings) -> GBTClassifier:
    return GBTClassifier(labelCol="y", weightCol="w", maxDepth=3, maxBins=256, stepSize=0.3, seed=42, **settings)


def scores(model, rows) -> dict[int, float]:
    return dict(model.transform(rows).select("customer_id", vector_to_array("probability")[1]).collect())


def test_same_trees_as_mllib(rows):
    settings = learner(maxIter=6)
    ours, theirs = boosting.fit(settings, rows), settings.fit(rows)
    expected = scores(theirs, rows)
    assert scores(ours, rows) == pytest.approx(expected, abs=1e-9) and len(set(expected.values())) > 10
    assert ours.featureImportances.toArray() == pytest.approx(theirs.featureImportances.toArray(), abs=1e-9)


def test_samples_do_not_depend_on_the_partitions(rows):
    settings = learner(maxIter=4, subsamplingRate=0.8, featureSubsetStrategy="0.7")
    one, many = (scores(boosting.fit(settings, rows.repartition(n)), rows) for n in (1, 5))
    assert one == pytest.approx(many, abs=1e-9)
    assert one != pytest.approx(scores(boosting.fit(learner(maxIter=4), rows), rows), abs=1e-6)


def test_rows_of_one_class_get_a_single_leaf(rows):
    model = boosting.fit(learner(maxIter=2), rows.where("y = 0"))
    assert {tree.numNodes for tree in model.trees} == {1} and max(scores(model, rows).values()) < 0.5


def test_sums_are_exact_and_no_blocks_stay_behind(spark, rows):
    settings = learner(maxIter=5, subsamplingRate=0.8)
    kept = set(spark.sparkContext._jsc.getPersistentRDDs())
    found = [scores(boosting.fit(settings, rows.repartition(n)), rows) for n in (1, 3, 7)]
    assert found[0] == found[1] == found[2]
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= kept


def test_a_worker_that_remembers_nothing_adds_all_trees(rows, monkeypatch):
    settings = learner(maxIter=5)
    expected = scores(boosting.fit(settings, rows), rows)
    monkeypatch.setattr(boosting, "remembered", lambda run: {})
    assert scores(boosting.fit(settings, rows), rows) == expected


def test_blocks_are_sent_only_to_workers_that_do_not_know_them(spark, rows, monkeypatch):
    settings, sums, run_job = learner(maxIter=20, subsamplingRate=0.8), boosting.level_sums, spark.sparkContext.runJob
    passes, sent = [], []
    monkeypatch.setattr(boosting, "level_sums", lambda *args: passes.append(1) or sums(*args))
    monkeypatch.setattr(spark.sparkContext, "runJob", lambda rdd, f, parts: sent.append(parts) or run_job(rdd, f, parts))
    expected = scores(boosting.fit(settings, rows), rows)
    assert 0 < len(sent) < len(passes) / 2
    # Very many rows are not kept by the workers: every pass sends all blocks.
    monkeypatch.setattr(boosting, "REMEMBERED_ROWS", 0)
    passes.clear(), sent.clear()
    assert scores(boosting.fit(settings, rows), rows) == expected and len(sent) == len(passes)
