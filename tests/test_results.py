"""The dashboard, exports, explanations and calibration of a trained run."""

from __future__ import annotations

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from churnlens import config as C
from churnlens.operators import reports as RP
from churnlens.plans import jobs, pipeline, results
from churnlens.sources import io

CFG = replace(C.DEFAULT, boosting=replace(C.DEFAULT.boosting, rounds=3))  # few rounds keep the tests short


@pytest.fixture(scope="module")
def run(spark, data_root):
    return pipeline.results(spark, f"{data_root}/sf0.001", CFG)


def test_dashboard_follows_from_the_published_mart(spark, data_root, run, monkeypatch):
    folder = f"{data_root}/sf0.001"
    monkeypatch.setattr(pipeline, "run", lambda *a: 1 / 0)  # nothing is trained again
    figures = results.dashboard_refresh(spark, folder, CFG)
    mart = spark.read.parquet(f"{run}/mart")
    found = {(r["chart"], r["category"]): r["value"] for r in figures.collect()}
    assert found == {(r["chart"], r["category"]): r["value"] for r in results.dashboard_refresh(spark, folder, CFG).collect()}
    customers = mart.count()
    for chart in ("segment", "risk_tier", "recommended_action", "signup_month"):
        assert sum(v for (c, _), v in found.items() if c == chart) == customers == found["measures", "total_customers"]
    assert {k for c, k in found if c == "risk_tier"} == {"High", "Medium", "Low"}
    assert {k: v for (c, k), v in found.items() if c == "measures"} == RP.sliced_kpis(mart, (), (), (), ()).first().asDict()
    tables = pipeline.published_run(spark, pipeline.run_home(spark, folder, CFG) + "/dashboard")
    listed = spark.read.parquet(f"{tables}/high_risk_list").collect()
    assert listed == RP.high_risk_list(mart).collect() and len(listed) == found["risk_tier", "High"]
    tiers = spark.read.parquet(f"{tables}/value_tier_crosstab").agg(F.sum("customers")).first()[0]
    assert tiers == customers == spark.read.parquet(f"{tables}/rfm_scatter").count()


def test_slicers_filter_the_charts(spark, run):
    mart = spark.read.parquet(f"{run}/mart")
    sliced = RP.dashboard_figures(mart, regions=["Pacific"], risk_tiers=["Low"])
    found = {(r["chart"], r["category"]): r["value"] for r in sliced.collect()}
    rows = mart.where("region = 'Pacific' AND risk_tier = 'Low'").count()
    assert sum(v for (c, _), v in found.items() if c == "segment") == rows == found["risk_tier", "Low"]
    assert found["risk_tier", "High"] == 0
    empty = {(r["chart"], r["category"]): r["value"] for r in RP.dashboard_figures(mart, regions=["none"]).collect()}
    assert len(empty) == 10 and empty["measures", "total_customers"] == 0 and empty["measures", "churn_rate"] is None


def test_exports_read_back_equal(spark, data_root, run):
    rows = {r["output"]: r for r in results.results_csv_export(spark, f"{data_root}/sf0.001", CFG).collect()}
    tables = results.result_tables(spark, run)
    assert rows.keys() == tables.keys()
    for name, table in tables.items():
        assert (rows[name]["rows"], rows[name]["header"]) == (table.count(), ",".join(table.columns))
    assert rows["feature_importance"]["header"] == "feature,importance"


def test_damaged_export_is_not_published(spark, tmp_path, monkeypatch):
    table = spark.createDataFrame([(1, "a")], "id long, text string")
    other = spark.createDataFrame([(1, "b")], table.schema)
    monkeypatch.setattr(io, "read_csv", lambda *a: other)
    with pytest.raises(ValueError, match="some_table"):
        results.export_csv(spark, {"some_table": table}, str(tmp_path))
    assert pipeline.published_run(spark, str(tmp_path)) is None


def test_explanations_and_calibration(spark, data_root):
    folder = f"{data_root}/sf0.001"
    effects = jobs.churn_explanations(spark, folder, CFG)
    names = [c for c in effects.columns if c.endswith("_effect")]
    assert names == [f"{f}_effect" for f in C.FEATURES]
    gap = F.abs(F.col("base_score") + sum(F.col(c) for c in names) - F.col("model_score"))
    both = effects.join(jobs.churn_predictions(spark, folder, CFG), "customer_id").withColumn("gap", gap)
    rows = both.select("model_score", "churn_probability", "gap").orderBy("model_score").collect()
    assert len(rows) == jobs.features(spark, folder, CFG).count() and max(r["gap"] for r in rows) < 1e-6
    assert [r["churn_probability"] for r in rows] == sorted(r["churn_probability"] for r in rows)

    deciles = jobs.winner_probability_calibration(spark, folder, CFG).orderBy("decile").collect()
    means = [r["mean_probability"] for r in deciles]
    assert means == sorted(means) and [r["decile"] for r in deciles] == list(range(1, 11))
    held_out = jobs.stratified_split(spark, folder, CFG).where("is_test")
    assert sum(r["customers"] for r in deciles) == held_out.count()
    assert sum(r["churned_customers"] for r in deciles) == held_out.where("churned = 1").count()
