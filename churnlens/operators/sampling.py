"""Seeded stratified train/test split with exact class quotas, the class
weights the two learners use, and the order of the rows they learn from.

The split is a function of the data only: within each class rows are ordered
by ``md5(seed || ':' || customer_id)`` and the first ``quota`` rows are test
rows, so neither row order nor partitioning changes it. The per-class ranks
come from the distributed rank helper; only the two class counts reach the
driver, to fix the quotas.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from . import ranking
from .features import CHURN_FEATURES_SQL as _F


def class_quotas(counts: dict[int, int], test_share: float) -> dict[int, int]:
    """Test rows per class: ceil(share * n) in all, split by largest remainder,
    the lower label first on equal remainders."""
    n = sum(counts.values())
    if n == 0:
        return {c: 0 for c in counts}
    t = math.ceil(round(test_share * n, 9))
    base = {c: (t * k) // n for c, k in counts.items()}
    remainders = sorted(counts, key=lambda c: (-((t * counts[c]) % n), c))
    left = t - sum(base.values())
    for c in remainders[:left]:
        base[c] += 1
    return base


def split_hash(seed: int, key: str = "customer_id"):
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def stratified_split(
    rows: DataFrame, label: str = "churned", key: str = "customer_id", cfg: C.RetentionConfig = C.DEFAULT
) -> DataFrame:
    """``key, label, is_test``: exact per-class test quotas, fixed by the seed."""
    counts = {int(r[0]): int(r[1]) for r in rows.groupBy(label).count().collect()}
    quotas = class_quotas(counts, cfg.test_share)
    base = rows.select(key, F.col(label).cast("int").alias(label), split_hash(cfg.seed, key).alias("_h"))
    ranked = ranking.with_positions(base, ["_h", key], [label], position="_pos")
    quota = F.lit(0)
    for c, q in quotas.items():
        quota = F.when(F.col(label) == c, F.lit(q)).otherwise(quota)
    return ranked.select(key, label, (F.col("_pos") <= quota).alias("is_test"))


def class_weights(split: DataFrame, label: str = "churned") -> DataFrame:
    """Balanced tree weights m / (2 m_c); boosting weighs positives m0 / max(m1, 1)."""
    train = split.where(~F.col("is_test"))
    m = train.agg(
        F.count(F.lit(1)).alias("m"),
        F.count_if(F.col(label) == 0).alias("m0"),
        F.count_if(F.col(label) == 1).alias("m1"),
    )
    return m.selectExpr(
        f"stack(4, '{C.MODEL_TREE}', 0, m0, try_divide(CAST(m AS DOUBLE), 2.0D * m0), "
        f"'{C.MODEL_TREE}', 1, m1, try_divide(CAST(m AS DOUBLE), 2.0D * m1), "
        f"'{C.MODEL_BOOSTED}', 0, m0, 1.0D, "
        f"'{C.MODEL_BOOSTED}', 1, m1, CAST(m0 AS DOUBLE) / greatest(m1, 1)) AS (model, label, training_rows, weight)"
    ).select(
        "model",
        F.col("label").cast("int"),
        F.col("training_rows").cast("long"),
        F.col("weight").cast("double"),
    )


def weight_column(label: str, weights: dict[int, float]):
    """Per-row weight expression from a class -> weight mapping."""
    expr = F.lit(1.0)
    for c, w in weights.items():
        expr = F.when(F.col(label) == c, F.lit(float(w))).otherwise(expr)
    return expr


SMALL_PARTITION, LARGE_PARTITION = 20_000, 1_000_000  # rows


def training_partitions(rows: int, cores: int) -> int:
    """One partition per core, fewer if they would be small, a multiple if they would be large."""
    return max(1, min(math.ceil(rows / SMALL_PARTITION), cores * math.ceil(rows / (cores * LARGE_PARTITION))))


def in_training_order(rows: DataFrame, key: str = "customer_id") -> DataFrame:
    """``rows`` ordered by ``key``, in as few partitions as keep all cores busy.

    Tree learners sample by partition, so the order makes them repeatable. For every level of
    every tree they start a task per partition, and shuffle its statistics of all open nodes.
    With many small partitions that would take far longer than the learning itself.
    """
    parts = training_partitions(rows.count(), rows.sparkSession.sparkContext.defaultParallelism)
    return rows.repartition(parts, key).sortWithinPartitions(key)


# Reference SQL (DuckDB) over the input tables, used by the tests (seed 42).

STRATIFIED_SPLIT_SQL = f"""
WITH f AS ({_F}),
c AS (SELECT churned, count(*) AS n_c FROM f GROUP BY churned),
t AS (SELECT sum(n_c) AS n, CAST(ceil(0.25 * sum(n_c)) AS BIGINT) AS t FROM c),
q0 AS (SELECT c.churned, (t.t * c.n_c) // t.n AS base, (t.t * c.n_c) % t.n AS rem, t.t FROM c, t),
q AS (
  SELECT churned, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, churned) <= t - sum(base) OVER ()
                              THEN 1 ELSE 0 END AS quota
  FROM q0
)
SELECT f.customer_id, f.churned,
       row_number() OVER (PARTITION BY f.churned ORDER BY md5('42:' || CAST(f.customer_id AS VARCHAR)),
                          f.customer_id) <= q.quota AS is_test
FROM f JOIN q USING (churned)
"""

CLASS_WEIGHTS_SQL = f"""
WITH s AS ({STRATIFIED_SPLIT_SQL}),
m AS (SELECT count(*) AS m, count(*) FILTER (WHERE churned = 0) AS m0,
             count(*) FILTER (WHERE churned = 1) AS m1 FROM s WHERE NOT is_test)
SELECT 'decision_tree' AS model, 0 AS label, CAST(m0 AS BIGINT) AS training_rows,
       CAST(m AS DOUBLE) / (2 * m0) AS weight FROM m
UNION ALL SELECT 'decision_tree', 1, m1, CAST(m AS DOUBLE) / (2 * m1) FROM m
UNION ALL SELECT 'boosted_trees', 0, m0, 1.0 FROM m
UNION ALL SELECT 'boosted_trees', 1, m1, CAST(m0 AS DOUBLE) / greatest(m1, 1) FROM m
"""
