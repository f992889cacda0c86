"""Exact deduplication against a dictionary of texts, and its filter against sets."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
import rows as R
from pyspark.sql import functions as F

from churnlens.llm import exact_dedup, fuse_filter


def expected(docs: list[tuple[int, str | None]]) -> set[tuple]:
    same: dict[str, list[int]] = {}
    for i, text in docs:
        same.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    return {
        (i, min(ids), len(ids), i == min(ids), hashlib.sha256(text.encode()).hexdigest())
        for text, ids in same.items()
        for i in ids
    }


def test_every_document_gets_its_group(spark):
    texts = R.odd_texts() * 3 + [" ".join(R.words(4, i % 40)) for i in range(400)]
    got = exact_dedup.deduplicate(R.table(spark, texts, extra=True)).collect()
    assert len(got) == len(texts)
    assert {tuple(r) for r in got} == expected(list(enumerate(texts)))


def test_distinct_documents_keep_their_columns(spark):
    docs = R.table(spark, ["a b", "a  b", None, "", "c"], extra=True)
    kept = exact_dedup.distinct_documents(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]


def test_documents_that_share_an_id_or_have_none(spark):
    texts = ["a", "b", "c", "a", "d", "e", "e", "f"]
    ids = "case when doc_id < 2 then 1 when doc_id in (2, 3) then 9 when doc_id < 7 then null else 10 end"
    docs = R.table(spark, texts).withColumn("doc_id", F.expr(ids))
    got = {r["text_sha256"]: (r["keep_id"], r["group_size"]) for r in exact_dedup.deduplicate(docs).collect()}
    expected = {"a": (1, 2), "b": (1, 1), "c": (9, 1), "d": (None, 1), "e": (None, 2), "f": (10, 1)}
    assert got == {hashlib.sha256(t.encode()).hexdigest(): found for t, found in expected.items()}
    assert sorted(r["text"] for r in exact_dedup.distinct_documents(docs).collect()) == sorted(set(texts))


def test_only_the_named_documents_are_compared(spark):
    docs = R.table(spark, ["a  b", "c", None, "a b"]).withColumn("doc_id", F.expr("nullif(doc_id, 3)"))
    copies = docs.where("doc_id is null or doc_id = 0").select("doc_id", exact_dedup.content_hash().alias("content"))
    found = exact_dedup.texts_of(copies.withColumn("text_sha256", F.lit("x")), docs)
    assert [tuple(r) for r in found.collect()] == [("x", "a b")] * 2


def test_empty_table(spark):
    assert exact_dedup.deduplicate(R.table(spark, [])).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 3, 10, 1_000, 60_000])
def test_filter_knows_all_its_keys_and_few_others(n):
    rng = np.random.default_rng(n)
    keys = rng.integers(-(2**63), 2**63 - 1, n)
    made = fuse_filter.build(keys)
    assert made.contains(keys).all()
    assert made.contains(rng.integers(-(2**63), 2**63 - 1, 20_000)).mean() < 0.02
