"""Spark session helpers: session settings and the shared checkpoint folder.

Jobs cut long lineages with reliable checkpoints and write their tables under
the folder named by ``spark.checkpoint.dir``. On a cluster that folder must be
shared storage set by whoever launches the application; only a local-mode
session without one gets a fresh private folder.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession


def build_session(app_name: str = "churnlens", master: str | None = None, extra: dict | None = None) -> SparkSession:
    """Session with the settings the jobs rely on (UTC, AQE, no UI)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        # Checkpoints go when nothing refers to them any more.
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for checkpoints and written tables.

    Uses ``spark.checkpoint.dir`` (or a directory already set on the
    SparkContext). A local-mode session without one gets a new private folder;
    a cluster session without one is an error, because executors cannot share
    a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext.getCheckpointDir()
        if current:
            # The SparkContext adds a unique child folder; use its parent.
            root = current.rstrip("/").rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage so that "
                "checkpoints and job outputs survive executor loss"
            )
        root = tempfile.mkdtemp(prefix="churnlens-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Default folder for tables the jobs write."""
    return checkpoint_root(spark) + "/churnlens-tables"


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
