"""The stratified split: exact quotas, fixed by the seed, independent of partitioning."""

from __future__ import annotations

import math

import pytest

from churnlens.operators import sampling as SP


def test_quotas_largest_remainder():
    assert SP.class_quotas({0: 389, 1: 111}, 0.25) == {0: 97, 1: 28}
    q = SP.class_quotas({0: 3, 1: 3}, 0.25)
    assert sum(q.values()) == 2 and q == {0: 1, 1: 1}
    q = SP.class_quotas({0: 1, 1: 2}, 0.25)
    assert q == {0: 0, 1: 1}


@pytest.mark.parametrize("parts", [1, 5])
def test_split_quotas_and_stability(spark, parts):
    rows = [(i * 13 + 5, int(i % 7 == 0)) for i in range(2000)]
    df = spark.createDataFrame(rows, "customer_id long, churned int").repartition(parts)
    split = SP.stratified_split(df).collect()
    assert len(split) == 2000
    test = [r for r in split if r.is_test]
    assert len(test) == math.ceil(0.25 * 2000)
    n1 = sum(1 for _, y in rows if y == 1)
    assert sum(1 for r in test if r.churned == 1) in (500 * n1 // 2000, 500 * n1 // 2000 + 1)
    again = SP.stratified_split(df.repartition(3)).collect()
    assert {r.customer_id for r in again if r.is_test} == {r.customer_id for r in test}


def test_class_weights(spark):
    rows = [(i, int(i < 30), i >= 100) for i in range(120)]
    split = spark.createDataFrame(rows, "customer_id long, churned int, is_test boolean")
    w = {(r.model, r.label): (r.training_rows, r.weight) for r in SP.class_weights(split).collect()}
    assert w[("decision_tree", 0)] == (70, 100 / 140)
    assert w[("decision_tree", 1)] == (30, 100 / 60)
    assert w[("boosted_trees", 0)] == (70, 1.0)
    assert w[("boosted_trees", 1)] == (30, 70 / 30)


def test_learners_get_few_partitions(spark):
    assert [SP.training_partitions(n, 12) for n in (0, 100, 50_000, 400_000, 12_000_000, 23_000_000)] == [1, 1, 3, 12, 12, 24]
    rows = spark.range(100).withColumnRenamed("id", "customer_id")
    few = SP.in_training_order(rows).rdd.glom().collect()  # the session's shuffles have 4 partitions
    assert [[r.customer_id for r in part] for part in few] == [list(range(100))]
