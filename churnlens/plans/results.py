"""What people take from a full run: the dashboard's figures and tables, and CSV files.

Both start from the newest published run on the same inputs and settings
(:func:`churnlens.plans.pipeline.results`); nothing is trained or scored here. Like a run,
a refresh and an export each fill a folder of their own, which replaces the earlier one
only when it is complete.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import reports as RP
from ..sources import io
from . import pipeline


def refresh_dashboard(mart: DataFrame, out_dir: str, **slicers) -> DataFrame:
    """Write every dashboard table from ``mart`` and return the figures.

    ``slicers`` are those of :func:`churnlens.operators.reports.dashboard_figures`, and
    apply to the figures. The folder of the newest refresh
    (:func:`churnlens.plans.pipeline.published_run`) holds ``figures``,
    ``high_risk_list``, ``rfm_scatter``, ``segment_matrix`` and ``value_tier_crosstab``.
    """
    spark = mart.sparkSession
    stage = f"{out_dir}/run-{uuid.uuid4().hex[:12]}"
    figures = io.write_and_reload(spark, RP.dashboard_figures(mart, **slicers), f"{stage}/figures")
    io.write_table(RP.high_risk_list(mart), f"{stage}/high_risk_list")
    io.write_table(mart.select("customer_id", "recency_days", "frequency", "monetary", "segment"), f"{stage}/rfm_scatter")
    io.write_table(RP.segment_matrix(mart), f"{stage}/segment_matrix")
    io.write_table(RP.value_tier_crosstab(mart), f"{stage}/value_tier_crosstab")
    pipeline.publish(spark, stage, out_dir)
    return figures


def dashboard_refresh(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT, **slicers) -> DataFrame:
    """Refresh the dashboard from the published mart: one row per figure."""
    mart = spark.read.parquet(pipeline.results(spark, data_dir, cfg) + "/mart")
    return refresh_dashboard(mart, pipeline.run_home(spark, data_dir, cfg) + "/dashboard", **slicers)


def result_tables(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    """The tables of a full run that are exported, by name of the export."""
    importance = spark.read.parquet(f"{run}/model/feature_importance")
    return {
        "rfm_segments": spark.read.parquet(f"{run}/rfm_segments"),
        "churn_predictions": spark.read.parquet(f"{run}/model/churn_predictions"),
        "feature_importance": importance.orderBy("rank").select("feature", "importance"),
        "powerbi_dataset": spark.read.parquet(f"{run}/mart"),
        "segment_summary": spark.read.parquet(f"{run}/segment_summary"),
    }


SMALL_EXPORTS = ("feature_importance", "segment_summary")  # one file each, in order


def export_csv(spark: SparkSession, exports: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write tables as headed CSV, read each back and compare it with its table.

    Returns the data rows and the header of every export, as read back. A difference is an
    error, and the export is then not published.
    """
    stage = f"{out_dir}/run-{uuid.uuid4().hex[:12]}"
    written = []
    for name, table in exports.items():
        path = f"{stage}/{name}"
        io.write_csv(table, path, single_file=name in SMALL_EXPORTS)
        back = io.read_csv(spark, path, table.schema)
        if io.differing_rows(table, back).limit(1).count():
            raise ValueError(f"{path} reads back other rows than its table has")
        written.append((name, back.count(), ",".join(io.csv_header(spark, path))))
    pipeline.publish(spark, stage, out_dir)
    return spark.createDataFrame(written, "output string, rows long, header string")


def results_csv_export(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Export the five result tables of the published run as headed CSV."""
    exports = result_tables(spark, pipeline.results(spark, data_dir, cfg))
    return export_csv(spark, exports, pipeline.run_home(spark, data_dir, cfg) + "/csv")
