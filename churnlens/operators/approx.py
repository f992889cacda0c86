"""Approximate RFM scores and spend-tier edges from quantile sketches.

Exact frequency and spend scores need a global sort (a range shuffle of every
customer and a checkpoint). These variants replace it with a few global
aggregates over the per-customer metrics: ``percentile_approx`` sketches merge
map-side, so no customer row is shuffled. The price is a bounded error in the
rank each score is based on (``cfg.approx_rank_error`` times n, well inside
0.001 n).

Quintile edges are found on the (value, customer_id) order used by the exact
scores: a sketch finds the value at each edge rank, exact counts tell how many
customers lie below and at that value, and a second sketch over the ids of
the tied customers splits the tie, so a value held by a third of all
customers still splits where the exact ranks would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import config as C
from ..functions import expressions as X
from . import ranking, rfm


def _accuracy(cfg: C.RetentionConfig) -> int:
    return max(int(round(1.0 / cfg.approx_rank_error)), 1000)


def quintile_edges(metrics: DataFrame, value: str, n: int, cfg: C.RetentionConfig, buckets: int = 5):
    """Approximate (value, customer_id) edges where the quantile bucket steps up.

    Returns a list of ``(bucket, value_edge, id_edge)``; a row is in bucket
    ``b`` or higher when ``(value, id) >= (value_edge, id_edge)``. ``id_edge``
    None means every id at ``value_edge`` qualifies; +inf none does.
    """
    if n == 0:
        return []
    acc = _accuracy(cfg)
    targets = {b: X.qbucket_threshold(n, buckets, b) for b in range(2, buckets + 1)}
    # Half a row below the rank: rounding never lifts the sketch to the next row.
    fracs = [min(max((t - 0.5) / n, 0.0), 1.0) for t in targets.values()]
    edges = metrics.agg(F.percentile_approx(F.col(value).cast("double"), fracs, acc).alias("e")).collect()[0]["e"]
    counts = metrics.agg(
        *[F.count_if(F.col(value).cast("double") < F.lit(e)).alias(f"lt{i}") for i, e in enumerate(edges)],
        *[F.count_if(F.col(value).cast("double") == F.lit(e)).alias(f"eq{i}") for i, e in enumerate(edges)],
    ).collect()[0]
    result, tie_aggs = [], []
    for i, (b, t) in enumerate(targets.items()):
        lt, eq = counts[f"lt{i}"], counts[f"eq{i}"]
        if t <= lt:
            result.append([b, edges[i], None])
        elif t > lt + eq:
            result.append([b, edges[i], float("inf")])
        else:
            frac = (t - lt - 0.5) / eq
            result.append([b, edges[i], ("tie", i)])
            tie_aggs.append(
                F.percentile_approx(
                    F.when(F.col(value).cast("double") == F.lit(edges[i]), F.col("customer_id").cast("double")),
                    min(max(frac, 0.0), 1.0),
                    acc,
                ).alias(f"id{i}")
            )
    if tie_aggs:
        ids = metrics.agg(*tie_aggs).collect()[0]
        for r in result:
            if isinstance(r[2], tuple):
                r[2] = ids[f"id{r[2][1]}"]
    return [tuple(r) for r in result]


def bucket_from_edges(value: str, edges) -> F.Column:
    """1 + number of edges at or below (value, customer_id)."""
    v = F.col(value).cast("double")
    cid = F.col("customer_id").cast("double")
    total = F.lit(1)
    for _, ve, ie in edges:
        if ie is None:
            above = v >= F.lit(ve)
        elif ie == float("inf"):
            above = v > F.lit(ve)
        else:
            above = (v > F.lit(ve)) | ((v == F.lit(ve)) & (cid >= F.lit(ie)))
        total = total + above.cast("int")
    return total.cast("int")


def approx_rfm_scores(metrics: DataFrame, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """customer_id, R_score, F_score, M_score, segment with approximate F and M.

    Recency keeps its exact tie-sharing score: it works on the histogram of
    day counts, which is already small.
    """
    metrics = ranking.checkpoint(rfm.recency_scores(metrics))
    n = metrics.count()
    f_edges = quintile_edges(metrics, "frequency", n, cfg)
    m_edges = quintile_edges(metrics, "_money_exact", n, cfg)
    scored = metrics.withColumn("F_score", bucket_from_edges("frequency", f_edges)).withColumn(
        "M_score", bucket_from_edges("_money_exact", m_edges)
    )
    return scored.select(
        "customer_id", "R_score", "F_score", "M_score", X.segment_expr(rules=cfg.segment_rules).alias("segment")
    )


def approx_value_tier_edges(features: DataFrame, cfg: C.RetentionConfig = C.DEFAULT) -> DataFrame:
    """Spend at the 0.25, 0.5 and 0.75 quantiles (values that occur)."""
    qs = [0.25, 0.5, 0.75]
    row = features.agg(
        F.percentile_approx(F.col("monetary"), qs, _accuracy(cfg)).alias("e")
    )
    return row.select(F.posexplode("e").alias("i", "monetary_edge")).select(
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("i") + 1).alias("quantile"), "monetary_edge"
    )
