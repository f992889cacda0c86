"""The end-to-end retention run.

Reads the three raw inputs with explicit schemas, cleans them (purchases to
one row per transaction with a guest quarantine, profiles to the newest
version per customer, engagement to known customers with a quarantine),
segments purchasers, builds the labelled features, trains and selects the
churn model, scores every customer, and publishes the mart and its segment
summary.

Every run writes all of its tables into a fresh folder of its own and
publishes that folder with a marker only when every table is complete.
Readers follow the newest marker, so a stopped run is never read, the last
good outputs stay intact, and a rerun replaces every output as a whole.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import config as C
from ..operators import features as FT
from ..operators import ingest as IN
from ..operators import mart as MT
from ..operators import reports as RP
from ..operators import rfm
from ..sources import io
from ..session import output_root
from . import training as TR


def run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    cfg: C.RetentionConfig = C.DEFAULT,
) -> dict[str, DataFrame]:
    """Run everything and publish into ``out_dir``; returns the published tables."""
    stage = f"{out_dir.rstrip('/')}/run-{uuid.uuid4().hex[:12]}"
    try:
        winner = _write_all(spark, data_dir, stage, cfg)
    except BaseException:
        fs, folder = io.file_system(spark, stage)  # made by this run, and never published
        fs.delete(folder, True)
        raise
    publish(spark, stage, out_dir)
    current = published_run(spark, out_dir)
    published = {
        name: spark.read.parquet(f"{current}/{name}")
        for name in ("rfm_segments", "churn_features", "mart", "segment_summary", "run_counts")
    }
    published["winner"] = spark.createDataFrame([(winner,)], "winner string")
    return published


def _write_all(spark: SparkSession, data_dir: str, stage: str, cfg: C.RetentionConfig) -> str:
    """Write every table of a run into ``stage``; returns the winning model's name."""
    raw_purchases = io.read_purchases(spark, data_dir)
    raw_profiles = io.read_profiles(spark, data_dir)
    raw_engagement = io.read_engagement(spark, data_dir)

    # Ingestion: clean tables and quarantines.
    clean = IN.with_purchase_month(IN.clean_purchases(raw_purchases))
    clean = clean.repartitionByRange("purchase_month", "transaction_id")  # few months, so few files, per task
    io.write_table(clean, f"{stage}/purchases_clean", ["purchase_month"])
    io.write_table(IN.guest_quarantine(raw_purchases), f"{stage}/purchases_quarantine")
    log, current = IN.merge_profiles(None, raw_profiles)
    io.write_table(log, f"{stage}/profile_versions")
    profiles_now = io.write_and_reload(spark, current, f"{stage}/customers_current")
    good_eng, bad_eng = IN.validated_engagement(raw_engagement, raw_profiles)
    engagement_now = io.write_and_reload(spark, good_eng, f"{stage}/engagement_clean")
    io.write_table(bad_eng, f"{stage}/engagement_quarantine")

    # Segmentation over the clean purchases (one row per transaction already).
    clean = spark.read.parquet(f"{stage}/purchases_clean")
    valid = clean.select("transaction_id", "customer_id", "transaction_date", "amount")
    metrics = io.write_and_reload(spark, rfm.rfm_metrics(valid, cfg.snapshot_date), f"{stage}/rfm_metrics")
    segments = rfm.score_segments(metrics, cfg.segment_rules)
    segments = io.write_and_reload(spark, segments, f"{stage}/rfm_segments")

    features = FT.churn_features(profiles_now, segments, engagement_now, cfg).select(*FT.FEATURE_COLUMNS)
    features = io.write_and_reload(spark, features, f"{stage}/churn_features")

    result = TR.train_and_score(spark, features, f"{stage}/model", cfg)
    scores = spark.read.parquet(f"{stage}/model/churn_predictions").select("customer_id", "churn_probability")
    mart = io.write_and_reload(spark, MT.customer_mart(features, scores, cfg), f"{stage}/mart")
    summary = io.write_and_reload(spark, MT.segment_summary(mart), f"{stage}/segment_summary")
    counts = RP.run_counts(segments, mart, summary)
    io.write_table(counts, f"{stage}/run_counts")
    io.write_csv(mart, f"{stage}/mart_csv")
    io.write_csv(summary, f"{stage}/segment_summary_csv", single_file=True)
    io.write_csv(segments, f"{stage}/rfm_segments_csv")
    io.write_csv(spark.read.parquet(f"{stage}/model/churn_predictions"), f"{stage}/churn_predictions_csv")
    io.write_csv(spark.read.parquet(f"{stage}/model/feature_importance"), f"{stage}/feature_importance_csv", single_file=True)
    return result.winner


def publish(spark: SparkSession, stage: str, out_dir: str) -> None:
    """Mark the complete run folder as the current outputs.

    A marker named ``<time>-<run folder>`` is created under ``out_dir/_published``
    only after every table of the run is written; readers follow the newest
    marker, so a stopped run is never read and earlier runs stay untouched.
    """
    fs, _ = io.file_system(spark, out_dir)
    jvm = spark.sparkContext._jvm
    name = stage.rstrip("/").rsplit("/", 1)[1]
    stamp = f"{int(time.time() * 1000):015d}"
    marker = jvm.org.apache.hadoop.fs.Path(f"{out_dir.rstrip('/')}/_published/{stamp}-{name}")
    fs.create(marker, False).close()


def published_run(spark: SparkSession, out_dir: str) -> str | None:
    """Folder of the newest completely written run in ``out_dir``, if any."""
    fs, marks = io.file_system(spark, f"{out_dir.rstrip('/')}/_published")
    if not fs.exists(marks):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(marks))
    if not names:
        return None
    return f"{out_dir.rstrip('/')}/{names[-1].split('-', 1)[1]}"


INPUTS = ("purchases", "customer_profiles", "engagement")


def run_home(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT, kind: str = "full-run") -> str:
    """Folder for the runs on exactly these input files and settings."""
    settings = hashlib.sha1(repr(cfg).encode()).hexdigest()[:8]
    return f"{output_root(spark)}/{kind}/{io.input_version(spark, data_dir, INPUTS)}-{settings}"


def results(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> str:
    """Folder of the newest full run on these inputs and settings; runs it if there is none."""
    home = run_home(spark, data_dir, cfg)
    if not published_run(spark, home):
        run(spark, data_dir, home, cfg)
    return published_run(spark, home)


def retention_full_run(spark: SparkSession, data_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """End-to-end run into the session's output folder; returns the mart."""
    tables = run(spark, data_dir, run_home(spark, data_dir, cfg), cfg)
    return tables["mart"].select(*[F.col(c) for c in tables["mart"].columns])
