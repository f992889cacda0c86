"""Exact global ranks and running totals without a single-task window.

``Window.orderBy(...)`` with no partition key moves every row into one task,
which does not survive customer-sized data. The helpers here rank in three
distributed steps:

1. range-partition the rows on the full sort key and sort each partition, so
   partition ``i`` holds a contiguous run of the total order;
2. number rows inside each partition (``monotonically_increasing_id`` packs
   the partition index and the row's position in the partition), and
   checkpoint that tagging so that every later use sees the same range bounds
   (the bounds come from a sample and could change on recomputation);
3. add to each row the number of rows in earlier partitions, taken from a
   table with one row per partition (and group), which is tiny and broadcast.

The sort key must be unique within a group (callers append the customer id),
so ties never depend on the partitioning. A key that holds a third of all
rows is spread over many range partitions by the id that follows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint_root, shuffle_partitions

_POS_BITS = 33
_POS_MASK = (1 << _POS_BITS) - 1
BROADCAST_OFFSETS = 100_000  # rows


def _order_cols(cols) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def checkpoint(df: DataFrame) -> DataFrame:
    """Reliable checkpoint into the session's checkpoint folder (cuts lineage)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


_checkpoint = checkpoint


def _join_offsets(big: DataFrame, offsets: DataFrame, on: list[str], grouped: bool) -> DataFrame:
    """Join the offsets, without moving ``big`` where they are few. Without groups they are
    one row per partition; with groups they are counted first, as there may be many."""
    if grouped:
        offsets = _checkpoint(offsets)
        if offsets.count() > BROADCAST_OFFSETS:
            return big.join(offsets, on)
    return big.join(F.broadcast(offsets), on)


def with_positions(
    df: DataFrame,
    order_by: list,
    group_by: list[str] | tuple = (),
    position: str = "position",
    group_size: str | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``position`` = 1..n within each group in the order ``order_by``.

    ``order_by`` (ascending columns or ``Column`` sort expressions) must make
    rows unique within a group. With ``group_size`` the number of rows of the
    row's group is added as well. The result is checkpointed data joined with
    a table of at most (partitions + groups) rows.
    """
    spark = df.sparkSession
    group_by = list(group_by)
    parts = num_partitions or max(shuffle_partitions(spark), 1)
    keys = _order_cols(group_by) + _order_cols(order_by)
    tagged = (
        df.repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__rk_mid", F.monotonically_increasing_id())
        .withColumn("__rk_part", F.shiftright("__rk_mid", _POS_BITS))
        .withColumn("__rk_pos", F.col("__rk_mid").bitwiseAND(F.lit(_POS_MASK)))
        .drop("__rk_mid")
    )
    tagged = _checkpoint(tagged)

    per_part = tagged.groupBy("__rk_part", *group_by).agg(
        F.count(F.lit(1)).alias("__rk_n"), F.min("__rk_pos").alias("__rk_first")
    )
    w = Window.partitionBy(*[F.col(g) for g in group_by] or [F.lit(0)]).orderBy("__rk_part")
    offsets = per_part.withColumn(
        "__rk_before", F.coalesce(F.sum("__rk_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    if group_size:
        offsets = offsets.withColumn(
            group_size, F.sum("__rk_n").over(Window.partitionBy(*[F.col(g) for g in group_by] or [F.lit(0)]))
        )
    small_cols = ["__rk_part", *group_by, "__rk_before", "__rk_first"] + ([group_size] if group_size else [])
    joined = _join_offsets(tagged, offsets.select(*small_cols), ["__rk_part", *group_by], bool(group_by))
    out = joined.withColumn(position, (F.col("__rk_before") + F.col("__rk_pos") - F.col("__rk_first") + 1).cast("long"))
    return out.drop("__rk_part", "__rk_pos", "__rk_before", "__rk_first")


def with_prefix_sums(
    df: DataFrame,
    order_by: list,
    weights: list[str],
    group_by: list[str] | tuple = (),
    suffix: str = "_before",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add, for each weight column ``w``, ``w + suffix`` = the sum of ``w`` over
    rows strictly earlier in the order ``order_by`` within the group.

    Rows must be unique on ``group_by + order_by``. They are range-partitioned,
    and each partition adds the totals of the partitions before it.
    """
    spark = df.sparkSession
    group_by = list(group_by)
    keys = _order_cols(group_by) + _order_cols(order_by)
    parts = num_partitions or max(shuffle_partitions(spark), 1)
    tagged = _checkpoint(
        df.repartitionByRange(parts, *keys).withColumn("__rk_part", F.spark_partition_id())
    )
    local_w = (
        Window.partitionBy("__rk_part", *group_by)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local = tagged
    for wc in weights:
        local = local.withColumn("__rk_l_" + wc, F.coalesce(F.sum(wc).over(local_w), F.lit(0)))
    totals = tagged.groupBy("__rk_part", *group_by).agg(*[F.sum(wc).alias("__rk_t_" + wc) for wc in weights])
    gw = Window.partitionBy(*[F.col(g) for g in group_by] or [F.lit(0)]).orderBy("__rk_part").rowsBetween(
        Window.unboundedPreceding, -1
    )
    for wc in weights:
        totals = totals.withColumn("__rk_o_" + wc, F.coalesce(F.sum("__rk_t_" + wc).over(gw), F.lit(0)))
    totals = totals.select("__rk_part", *group_by, *["__rk_o_" + wc for wc in weights])
    joined = _join_offsets(local, totals, ["__rk_part", *group_by], bool(group_by))
    for wc in weights:
        joined = joined.withColumn(wc + suffix, F.col("__rk_o_" + wc) + F.col("__rk_l_" + wc))
    return joined.drop("__rk_part", *["__rk_o_" + wc for wc in weights], *["__rk_l_" + wc for wc in weights])


def with_tie_rank(
    df: DataFrame,
    value: str,
    group_by: list[str] | tuple = (),
    rank: str = "rank",
    group_size: str | None = None,
) -> DataFrame:
    """Add ``rank`` = 1 + number of rows of the group with a strictly smaller
    ``value`` (equal values share a rank), and optionally the group size.

    For values from a bounded range, such as day counts: their histogram has at
    most one row per possible value, so a window over it and a broadcast back to
    the rows are safe at any number of rows. Hot values are combined map-side.
    """
    group_by = list(group_by)
    whole = Window.partitionBy(*[F.col(g) for g in group_by] or [F.lit(0)])
    before = whole.orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    hist = df.groupBy(*group_by, value).agg(F.count(F.lit(1)).alias("__rk_cnt"))
    ranked = hist.withColumn(rank, (F.coalesce(F.sum("__rk_cnt").over(before), F.lit(0)) + 1).cast("long"))
    if group_size:
        ranked = ranked.withColumn(group_size, F.sum("__rk_cnt").over(whole))
    return df.join(F.broadcast(ranked.drop("__rk_cnt")), [*group_by, value])
