"""The toxicity model learns made-up insults and tells unseen documents apart."""

from __future__ import annotations

import random

import rows as R
from pyspark.sql import functions as F

from churnlens.llm import toxicity


def test_held_out_documents_are_told_apart(spark):
    rng = random.Random(6)
    texts = []
    for i in range(900):
        found = R.words(80, i)
        if i % 5 == 0:
            for _ in range(3):
                found[rng.randrange(80)] = rng.choice(["zorgul", "zorgulen", "mifpak", "idiot"])  # insults
        texts.append(" ".join(found))
    docs = R.table(spark, texts + R.odd_texts(), extra=True)
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)], "doc_id long, toxic int")
    held_out = F.col("doc_id") % 4 == 1
    scores = {r["doc_id"]: r["score"] for r in toxicity.scored(docs, labels, held_out).collect()}
    assert len(scores) == docs.count() and all(0 <= s <= 1 for s in scores.values())
    unseen = [(scores[i] >= 0.3) == (i % 5 == 0) for i in range(1, 900, 4)]
    assert sum(unseen) / len(unseen) > 0.97


def test_one_class_or_no_rows(spark):
    labels = spark.createDataFrame([(1, 0)], "doc_id long, toxic int")
    docs = R.table(spark, R.odd_texts())
    assert {r["score"] for r in toxicity.scored(docs, labels, F.lit(False)).collect()} == {0.0}
    assert toxicity.scored(R.table(spark, []), labels, F.lit(False)).count() == 0
