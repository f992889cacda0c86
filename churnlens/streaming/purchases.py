"""Streaming ingestion of purchase deliveries with Structured Streaming.

Purchase files arrive as loads land. Three streaming jobs keep derived tables
current:

* :func:`start_purchase_ingest` keeps one row per transaction: a stateful
  aggregation on ``transaction_id`` (earliest load time, delivery count) whose
  updated rows are written per micro-batch; guest rows go to a quarantine.
* :func:`start_rfm_metrics` merges deliveries in the same way, then writes new
  recency, frequency and spend totals for the customers that a batch touched.
* :func:`start_ingest_lag` records per load day the rows and late rows, and
  per transaction its earliest load in each batch; the report takes the
  earliest over all batches, so file order does not matter.

State and progress live in the checkpoint folder, so a restarted query
resumes where it stopped. Each micro-batch's output is written to its own
``batch_id`` partition in overwrite mode, so a batch replayed after a failure
replaces its own output instead of adding to it. Readers take, per key, the
row of the latest batch (:func:`latest_per_key`).
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from .. import config as C
from ..functions import expressions as X
from ..operators import ingest as IN
from ..operators import rfm
from ..sources import io, schemas, tables
from ..session import checkpoint_root


PURCHASE_FILES = "purchases*.parquet"


def purchase_stream(
    spark: SparkSession, folder: str, file_pattern: str = PURCHASE_FILES, max_files: int | None = None
) -> DataFrame:
    """Stream of the purchase loads in ``folder``, each a file or a folder of part files.

    ``max_files`` limits the files of one micro-batch; by default a batch takes all
    that have arrived.
    """
    reader = spark.readStream.schema(schemas.PURCHASES)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{folder.rstrip('/')}/{file_pattern}")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``path/batch_id=<id>``, replacing a replay."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _latest(changes: DataFrame, keys: list[str]) -> DataFrame:
    cols = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*cols), "batch_id")
    return changes.groupBy(*keys).agg(latest.alias("_r")).select(*keys, *[F.col("_r." + c).alias(c) for c in cols])


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """Current table: per key, the row written by the latest micro-batch."""
    return _latest(spark.read.parquet(path), keys)


# Purchase ingest ---------------------------------------------------------------------


def start_purchase_ingest(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint_dir: str, trigger=None):
    """Start the clean-purchase stream and the guest quarantine stream."""
    trig = trigger or {"availableNow": True}
    q1 = (
        IN.clean_purchases(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/clean")
        .foreachBatch(lambda df, bid: _write_batch(df, f"{out_dir}/purchase_changes", bid))
        .trigger(**trig)
        .start()
    )
    guests = IN.guest_quarantine(source)
    q2 = (
        guests.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .foreachBatch(lambda df, bid: _write_batch(df, f"{out_dir}/purchase_quarantine", bid))
        .trigger(**trig)
        .start()
    )
    return [q1, q2]


def clean_purchase_table(spark: SparkSession, out_dir: str) -> DataFrame:
    return latest_per_key(spark, f"{out_dir}/purchase_changes", ["transaction_id"]).select(
        *IN.CLEAN_PURCHASE_COLUMNS
    )


# Per-customer RFM metrics ---------------------------------------------------------------


def _metrics_batch(out_dir: str):
    """foreachBatch body: new totals of every customer that the batch touches.

    The batch holds the merged state of each transaction it changed, so a later
    delivery that fills in a missing amount replaces the earlier row. Batches after
    this one are left out, which makes a replay give the same totals.
    """

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select("transaction_id", "customer_id", "transaction_date", "amount")
        _write_batch(rows, f"{out_dir}/rfm_transactions", batch_id)
        merged = spark.read.parquet(f"{out_dir}/rfm_transactions/batch_id={batch_id}")
        if batch_id:  # the first batch has nothing before it to merge with
            so_far = spark.read.parquet(f"{out_dir}/rfm_transactions").where(F.col("batch_id") <= batch_id)
            touched = merged.select("customer_id").distinct()
            merged = _latest(so_far.join(touched, "customer_id", "left_semi"), ["transaction_id"])
        totals = merged.groupBy("customer_id").agg(
            F.max("transaction_date").alias("last_purchase"),
            F.count("transaction_id").cast("long").alias("frequency"),
            F.coalesce(F.sum("amount"), F.lit(0).cast("decimal(28,2)")).alias("spend"),
        )
        _write_batch(totals, f"{out_dir}/rfm_changes", batch_id)

    return run


def start_rfm_metrics(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint_dir: str, trigger=None):
    """Start the per-customer metrics stream (re-deliveries counted once). Its state holds
    only what the metrics need."""
    return [
        rfm.valid_purchases(source)
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{checkpoint_dir}/rfm")
        .foreachBatch(_metrics_batch(out_dir))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    ]


def rfm_metrics_table(spark: SparkSession, out_dir: str, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    cur = latest_per_key(spark, f"{out_dir}/rfm_changes", ["customer_id"])
    monetary = F.col("spend").cast("double")
    return cur.select(
        "customer_id",
        X.days_between("last_purchase", X.date_lit(cfg.snapshot_date)).alias("recency_days"),
        "frequency",
        monetary.alias("monetary"),
        X.round_binary(X.safe_ratio(monetary, F.col("frequency")), 2).alias("avg_order_value"),
    )


# Ingest lag monitor --------------------------------------------------------------------


def _lag_batch(spark: SparkSession, out_dir: str):
    """foreachBatch body: per-day row counts and each transaction's earliest load in this batch."""

    def run(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumn("load_date", X.utc_date("ingested_at"))
        late = F.datediff(F.col("load_date"), F.col("transaction_date")) >= 2
        daily = rows.groupBy("load_date").agg(
            F.count(F.lit(1)).cast("long").alias("rows"), F.count_if(late).cast("long").alias("late_rows")
        )
        _write_batch(daily, f"{out_dir}/lag_daily", batch_id)
        firsts = rows.groupBy("transaction_id").agg(F.min("ingested_at").alias("first_ingested_at"))
        _write_batch(firsts, f"{out_dir}/lag_first_delivery", batch_id)

    return run


def start_ingest_lag(spark: SparkSession, source: DataFrame, out_dir: str, checkpoint_dir: str, trigger=None):
    return [
        source.writeStream.outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/lag")
        .foreachBatch(_lag_batch(spark, out_dir))
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    ]


def ingest_lag_table(spark: SparkSession, out_dir: str) -> DataFrame:
    daily = spark.read.parquet(f"{out_dir}/lag_daily").groupBy("load_date").agg(
        F.sum("rows").cast("long").alias("rows"), F.sum("late_rows").cast("long").alias("late_rows")
    )
    # Earliest load per transaction over all batches, so the count does not
    # depend on the order in which load files were processed.
    first = (
        spark.read.parquet(f"{out_dir}/lag_first_delivery")
        .groupBy("transaction_id")
        .agg(F.min("first_ingested_at").alias("first_ingested_at"))
        .groupBy(X.utc_date("first_ingested_at").alias("load_date"))
        .agg(F.count(F.lit(1)).cast("long").alias("new_transactions"))
    )
    out = daily.join(first, "load_date", "left").fillna(0, ["new_transactions"])
    return out.select(
        "load_date",
        "rows",
        "new_transactions",
        "late_rows",
        (F.col("rows") - F.col("new_transactions")).alias("redelivered_rows"),
    )


# Jobs ------------------------------------------------------------------------------------


def _run(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _read_all(spark: SparkSession, data_dir: str, name: str, start) -> str:
    """Run the streams that ``start`` begins over every purchase file not read yet; returns
    the folder of their tables.

    Progress belongs to the files read so far. When one of them was replaced or has gone,
    the purchases are a new export: they are read from the start into new tables, so that
    nothing counts twice. State is kept on disk, because it holds every transaction.
    """
    pattern = f"{data_dir.rstrip('/')}/{PURCHASE_FILES}"
    tag = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:12]
    base = f"{checkpoint_root(spark)}/churnlens-streams/{tag}/{name}"
    known = tables.current(spark, base, "files_read")
    rows = known.collect() if known else []
    read, files = {r["file"]: r["state"] for r in rows}, io.matching_files(spark, pattern)
    same = rows and all(files.get(file) == state for file, state in read.items())
    export = rows[0]["export"] if same else uuid.uuid4().hex[:12]
    while True:
        if files != read:
            noted = [(export, file, state) for file, state in files.items()]
            noted = spark.createDataFrame(noted, "export string, file string, state string")
            tables.publish(noted.coalesce(1), base, "files_read")
        before = spark.conf.get(STATE_STORE)
        spark.conf.set(STATE_STORE, ON_DISK)
        try:
            _run(start(spark, purchase_stream(spark, data_dir), f"{base}/{export}/tables", f"{base}/{export}/checkpoints"))
        finally:
            spark.conf.set(STATE_STORE, before)
        read, files = files, io.matching_files(spark, pattern)
        if files == read:  # otherwise more arrived meanwhile
            break
    return f"{base}/{export}/tables"


def purchase_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the purchase stream over every file present, then return the clean table."""
    return clean_purchase_table(spark, _read_all(spark, data_dir, "purchase_ingest", start_purchase_ingest))


def rfm_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return rfm_metrics_table(spark, _read_all(spark, data_dir, "customer_metrics", start_rfm_metrics))


def ingest_lag_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ingest_lag_table(spark, _read_all(spark, data_dir, "ingest_lag", start_ingest_lag))


# Reference SQL (DuckDB) over the whole purchases table, used by the tests.
INGEST_LAG_SQL = """
WITH r AS (SELECT *, CAST(timezone('UTC', ingested_at) AS DATE) AS load_date FROM purchases),
f AS (SELECT transaction_id, CAST(timezone('UTC', min(ingested_at)) AS DATE) AS first_day
      FROM purchases GROUP BY transaction_id),
d AS (SELECT load_date, CAST(count(*) AS BIGINT) AS rows,
             CAST(count(*) FILTER (WHERE date_diff('day', transaction_date, load_date) >= 2) AS BIGINT) AS late_rows
      FROM r GROUP BY load_date),
n AS (SELECT first_day AS load_date, CAST(count(*) AS BIGINT) AS new_transactions FROM f GROUP BY first_day)
SELECT d.load_date, d.rows, coalesce(n.new_transactions, 0) AS new_transactions, d.late_rows,
       d.rows - coalesce(n.new_transactions, 0) AS redelivered_rows
FROM d LEFT JOIN n USING (load_date)
"""
