"""Distributed ranks against a brute-force sort, with heavy ties and any partitioning."""

from __future__ import annotations

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from churnlens.operators import ranking


def _frame(spark, n=3000, seed=7, parts=5):
    rnd = random.Random(seed)
    # A third of all rows share one value, as a hot key would.
    rows = [(i * 7 + 3, 1 if rnd.random() < 0.34 else rnd.randint(0, 40), rnd.choice(["a", "b", "c"])) for i in range(n)]
    return spark.createDataFrame(rows, "id long, v long, g string").repartition(parts), pd.DataFrame(
        rows, columns=["id", "v", "g"]
    )


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_positions_equal_sorted_order(spark, parts):
    df, pdf = _frame(spark)
    got = ranking.with_positions(df, ["v", "id"], position="pos", group_size="n", num_partitions=parts)
    got = got.toPandas().set_index("id")
    want = pdf.sort_values(["v", "id"]).reset_index(drop=True)
    want["pos"] = range(1, len(want) + 1)
    assert (got.loc[want["id"], "pos"].values == want["pos"].values).all()
    assert set(got["n"]) == {len(pdf)}


def test_positions_within_groups(spark):
    df, pdf = _frame(spark)
    got = ranking.with_positions(df, ["v", "id"], ["g"], position="pos", group_size="n").toPandas()
    pdf = pdf.sort_values(["g", "v", "id"])
    pdf["pos"] = pdf.groupby("g").cumcount() + 1
    pdf["n"] = pdf.groupby("g")["id"].transform("count")
    merged = got.merge(pdf, on="id", suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged["pos"] == merged["pos_want"]).all()
    assert (merged["n"] == merged["n_want"]).all()


def test_tie_rank(spark):
    df, pdf = _frame(spark)
    got = ranking.with_tie_rank(df, "v", rank="r", group_size="n").toPandas().set_index("id")
    want = pdf.set_index("id")["v"].rank(method="min").astype(int)
    assert (got.loc[want.index, "r"] == want).all()
    assert set(got["n"]) == {len(pdf)}


def test_prefix_sums(spark):
    rows = [(g, v, v % 7) for g in ("x", "y") for v in range(500)]
    df = spark.createDataFrame(rows, "g string, v long, w long")
    got = ranking.with_prefix_sums(df, ["v"], ["w"], ["g"]).toPandas()
    pdf = pd.DataFrame(rows, columns=["g", "v", "w"]).sort_values(["g", "v"])
    pdf["w_before"] = pdf.groupby("g")["w"].cumsum() - pdf["w"]
    merged = got.merge(pdf, on=["g", "v"], suffixes=("", "_want"))
    assert len(merged) == len(rows)
    assert (merged["w_before"] == merged["w_before_want"]).all()


def test_plan_broadcasts_offsets_and_has_no_python(spark):
    df, _ = _frame(spark)
    plan = ranking.with_positions(df, ["v", "id"], position="pos")._jdf.queryExecution().executedPlan().toString()
    # Rows meet the per-partition offsets in a broadcast join; no Python runs.
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_few_groups_do_not_move_the_rows_again(spark):
    rows = spark.range(1000).selectExpr("id", "id % 3 AS part_of")
    ranked = ranking.with_positions(rows, ["id"], ["part_of"])
    assert {(r.id, r.position) for r in ranked.collect()} == {(i, i // 3 + 1) for i in range(1000)}
    plan = ranked._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
