"""The factorisation machine learns made-up marks, and its linear-time score
equals the sum over all pairs."""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pytest
import rows as R
from pyspark.sql import functions as F

from churnlens.llm import quality


def test_score_equals_the_sum_over_pairs():
    rng = np.random.default_rng(0)
    size = quality.BUCKETS + quality.STATISTICS
    model = quality.FactorisationMachine(rng.normal(size=size), rng.normal(size=(size, quality.RANK)), 0.3)
    numbers, values = quality.features("Some words, some MORE words 12", 30.0)
    linear = model.weights[numbers] @ values
    pairs = sum(
        model.factors[numbers[i]] @ model.factors[numbers[j]] * values[i] * values[j]
        for i, j in combinations(range(len(numbers)), 2)
    )
    assert model.margins(numbers, values, np.array([0]))[0][0] == pytest.approx(0.3 + linear + pairs, rel=1e-4)


def test_held_out_documents_are_told_apart(spark):
    good = [" ".join(R.words(60, i)) + "." for i in range(300)]
    bad = [" ".join(w.upper() + "!!" for w in R.words(60, i)) for i in range(300, 600)]
    docs = R.table(spark, [t for pair in zip(good, bad) for t in pair] + R.odd_texts(), extra=True)
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(600)], "doc_id long, quality int")
    held_out = F.col("doc_id") % 3 == 0
    scores = quality.scored(docs, quality.train(docs, labels, held_out)).collect()
    assert len(scores) == docs.count() and all(0 <= r["score"] <= 1 for r in scores)
    unseen = [r for r in scores if r["doc_id"] < 600 and r["doc_id"] % 3 == 0]
    assert np.mean([(r["score"] >= 0.5) == (r["doc_id"] % 2 == 0) for r in unseen]) > 0.95
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns and 250 < kept.count() < 350


def test_without_labels_everything_stays(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    docs = R.table(spark, R.odd_texts())
    assert quality.good_documents(docs, labels).count() == docs.count()
    assert quality.good_documents(R.table(spark, []), labels).count() == 0
