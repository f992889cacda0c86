"""Streams over several loads, with a restart: the result equals the batch job."""

from __future__ import annotations

import shutil
import tempfile

from helpers import assert_same, duck

from churnlens.operators import ingest as IN
from churnlens.operators import rfm
from churnlens.streaming import purchases as ST


def _split_loads(spark, data_root, folder):
    """Copy the purchases as three load files, in load order."""
    raw = spark.read.parquet(f"{data_root}/sf0.001/purchases.parquet")
    bounds = raw.selectExpr("percentile_approx(ingested_at, array(0.33, 0.66))").first()[0]
    cuts = [
        raw.where(raw.ingested_at < bounds[0]),
        raw.where((raw.ingested_at >= bounds[0]) & (raw.ingested_at < bounds[1])),
        raw.where(raw.ingested_at >= bounds[1]),
    ]
    paths = []
    for i, part in enumerate(cuts):
        p = f"{folder}/staging/load{i}"
        part.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def _deliver(paths, i, inbox):
    src = [f for f in __import__("os").listdir(paths[i]) if f.endswith(".parquet")][0]
    shutil.copyfile(f"{paths[i]}/{src}", f"{inbox}/purchases-{i}.parquet")


def test_streams_survive_restart(spark, data_root):
    import os

    root = tempfile.mkdtemp(prefix="run-stream-")
    inbox = f"{root}/inbox"
    os.makedirs(inbox)
    paths = _split_loads(spark, data_root, root)
    out, ck = f"{root}/out", f"{root}/ck"
    _deliver(paths, 0, inbox)
    for start in (ST.start_purchase_ingest, ST.start_rfm_metrics, ST.start_ingest_lag):
        ST._run(start(spark, ST.purchase_stream(spark, inbox), out, ck))
    # A restart after more loads arrived, then a restart with nothing new.
    _deliver(paths, 1, inbox)
    _deliver(paths, 2, inbox)
    for _ in range(2):
        for start in (ST.start_purchase_ingest, ST.start_rfm_metrics, ST.start_ingest_lag):
            ST._run(start(spark, ST.purchase_stream(spark, inbox), out, ck))
    con = duck(f"{data_root}/sf0.001")
    assert_same(ST.clean_purchase_table(spark, out), con, IN.PURCHASES_INGEST_SQL)
    assert_same(ST.rfm_metrics_table(spark, out), con, rfm.RFM_METRICS_SQL)
    assert_same(ST.ingest_lag_table(spark, out), con, ST.INGEST_LAG_SQL)


def test_tables_may_be_folders_of_part_files(spark, data_root, tmp_path):
    raw = spark.read.parquet(f"{data_root}/odd/purchases.parquet")
    raw.repartition(3).write.parquet(f"{tmp_path}/purchases.parquet")
    assert_same(ST.rfm_metrics_job(spark, str(tmp_path)), duck(f"{data_root}/odd"), rfm.RFM_METRICS_SQL)


def test_a_new_export_replaces_the_old_one(spark, data_root, tmp_path):
    shutil.copyfile(f"{data_root}/odd/purchases.parquet", f"{tmp_path}/purchases.parquet")
    ST.purchase_ingest_job(spark, str(tmp_path))
    # More files continue the same tables; a replaced one starts them anew.
    shutil.copyfile(f"{data_root}/sf0.001/purchases.parquet", f"{tmp_path}/purchases-2.parquet")
    both = ST.purchase_ingest_job(spark, str(tmp_path))
    raw = spark.read.parquet(f"{data_root}/odd/purchases.parquet", f"{data_root}/sf0.001/purchases.parquet")
    assert both.selectExpr("sum(deliveries)").first()[0] == raw.where("customer_id is not null").count()
    shutil.copyfile(f"{data_root}/sf0.001/purchases.parquet", f"{tmp_path}/purchases.parquet")
    (tmp_path / "purchases-2.parquet").unlink()
    assert_same(ST.purchase_ingest_job(spark, str(tmp_path)), duck(f"{data_root}/sf0.001"), IN.PURCHASES_INGEST_SQL)


def test_metrics_stream_keeps_only_what_it_needs(spark, data_root, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(ST, "_metrics_batch", lambda out: lambda batch, batch_id: seen.append((batch.columns, batch.count() > 0)))
    source = ST.purchase_stream(spark, f"{data_root}/sf0.001")
    ST._run(ST.start_rfm_metrics(spark, source, f"{tmp_path}/out", f"{tmp_path}/checkpoint"))
    assert seen == [(["transaction_id", "customer_id", "transaction_date", "amount"], True)]
