"""Jobs side by side, and models that follow their input."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import approx as AP
from churnlens.operators import ingest as IN
from churnlens.plans import jobs, pipeline
from churnlens.plans import training as TR
from churnlens.sources import io

CFG = replace(C.DEFAULT, boosting=replace(C.DEFAULT.boosting, rounds=3))  # few rounds keep the test short


def _copy_inputs(spark, source: str, target: str) -> None:
    for name in ("purchases", "customer_profiles", "engagement"):
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{target}/{name}.parquet")


def test_results_survive_later_jobs(spark, data_root):
    first = jobs.segments(spark, f"{data_root}/sf0.001")
    jobs.churn_labels(spark, f"{data_root}/sf0.001").count()
    jobs.segments(spark, f"{data_root}/odd").count()
    assert first.count() == first.select("customer_id").distinct().count() > 0


def test_models_are_reused_until_the_input_changes(spark, data_root, tmp_path, monkeypatch):
    folder = str(tmp_path)
    _copy_inputs(spark, f"{data_root}/sf0.001", folder)
    before = jobs.churn_predictions(spark, folder, CFG)
    customers = before.count()
    assert jobs.model_comparison(spark, folder, CFG).where("is_winner").count() == 1
    assert jobs.ranked_feature_importance(spark, folder, CFG).count() == 14
    assert jobs.winner_confusion_matrix(spark, folder, CFG).agg(F.sum("rows")).first()[0] > 0
    assert jobs.train_decision_tree(spark, folder, CFG).count() == jobs.train_boosted_trees(spark, folder, CFG).count()

    trained = []
    train = TR.train_and_score
    monkeypatch.setattr(TR, "train_and_score", lambda *a: trained.append(1) or train(*a))
    assert jobs.saved_model_scoring(spark, folder, CFG).count() == customers
    assert not trained
    new = spark.read.parquet(f"{data_root}/sf0.001/customer_profiles.parquet").limit(1)
    new = new.withColumn("customer_id", F.lit(-5).cast("long"))  # a customer made up for the test
    new.write.mode("append").parquet(f"{folder}/customer_profiles.parquet")
    assert jobs.churn_predictions(spark, folder, CFG).count() == customers + 1
    assert trained and before.count() == customers


def test_full_run_leaves_only_complete_outputs(spark, data_root, tmp_path, monkeypatch):
    out = str(tmp_path / "out")
    monkeypatch.setattr(pipeline.MT, "segment_summary", lambda mart: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        pipeline.run(spark, f"{data_root}/sf0.001", out, CFG)
    assert pipeline.published_run(spark, out) is None and not list((tmp_path / "out").glob("run-*"))
    monkeypatch.undo()
    tables = pipeline.run(spark, f"{data_root}/sf0.001", out, CFG)
    stage = pipeline.published_run(spark, out)
    counts = {r["output"]: r["rows"] for r in tables["run_counts"].collect()}
    assert counts["rfm_segments"] == tables["rfm_segments"].count() and tables["mart"].count() in counts.values()
    for name in ("mart", "segment_summary", "rfm_segments", "churn_predictions", "feature_importance"):
        assert spark.read.option("header", True).csv(f"{stage}/{name}_csv").count() > 0
    metrics = io.read_metrics_json(spark, f"{stage}/model/model_comparison.json")
    assert set(metrics) == {C.MODEL_TREE, C.MODEL_BOOSTED}


def test_profile_batches_merge_in_any_order(spark, data_root):
    profiles = io.read_profiles(spark, f"{data_root}/odd")
    cut = F.lit(dt.datetime(2024, 6, 1))
    old, new = profiles.where(F.col("updated_at") < cut), profiles.where(F.col("updated_at") >= cut)
    tables = []
    for first, second in ((old, new), (new, old)):
        log, _ = IN.merge_profiles(None, first)
        tables.append({tuple(r) for r in IN.merge_profiles(log, second)[1].collect()})
    assert tables[0] == tables[1] == {tuple(r) for r in jobs.customer_profiles_merge(spark, f"{data_root}/odd").collect()}


def test_renamed_column_is_an_error(spark, data_root, tmp_path):
    purchases = spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet").withColumnRenamed("customer_id", "buyer")
    purchases.write.parquet(f"{tmp_path}/purchases.parquet")
    with pytest.raises(ValueError, match="customer_id"):
        io.read_purchases(spark, str(tmp_path))


@pytest.mark.parametrize("n", [1, 2, 5, 7, 90, 93, 333])
def test_approximate_edges_are_exact_on_few_customers(spark, n):
    rows = [(i, i // 3) for i in range(n)]
    metrics = spark.createDataFrame(rows, "customer_id long, frequency long")
    edges = AP.quintile_edges(metrics, "frequency", n, C.DEFAULT)
    got = {r[0]: r[1] for r in metrics.select("customer_id", AP.bucket_from_edges("frequency", edges)).collect()}
    exact = metrics.select("customer_id", AP.X.qbucket(F.col("customer_id") + 1, F.lit(n), 5)).collect()
    assert got == {r[0]: r[1] for r in exact}
