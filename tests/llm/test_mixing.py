"""Targets, flow and choice of documents for a mix of sources."""

from __future__ import annotations

import random

import pytest
import rows as R

from churnlens.llm import mixing


def test_targets_share_the_excess_of_small_sources():
    targets = mixing.source_targets({"b": 10, "a": 1000, None: 500, "c": 0})
    assert targets["b"] == 30 and targets["c"] == 0
    assert sum(targets.values()) == pytest.approx(1510)
    assert targets["a"] == pytest.approx(targets[None])  # both weigh 1


def test_flow_moves_shared_documents_to_the_source_in_need():
    words = {"a": 100, "ab": 100, "b": 10}
    given = mixing.route(words, {"a": ["a"], "ab": ["a", "b"], "b": ["b"]}, {"a": 100, "b": 110})
    assert given == {"a": 100, "ab": 100, "b": 10}  # nothing is read twice


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    names = ["a", "b", "c", "d", None, "a", "a", "a"]
    sources = [rng.choice(names) for _ in range(900)]
    texts = [None if i % 50 == 0 else " ".join(["w"] * int(rng.paretovariate(1.1))) for i in range(900)]
    docs = R.table(spark, texts, sources, extra=True)
    sized = mixing._sized(docs)
    rows = mixing.mixed(sized, mixing.source_targets).collect()
    assert sorted(r["doc_id"] for r in rows) == list(range(900))
    sizes: dict = {}
    taken: dict = {}
    for r in rows:
        source = r["sources"][0]
        sizes[source] = sizes.get(source, 0) + r["size"]
        taken[source] = taken.get(source, 0) + r["size"] * r["repeats"]
        assert 0 <= r["repeats"] <= 3
    for source, target in mixing.source_targets(sizes).items():
        assert taken[source] == pytest.approx(target, abs=0.01 * target + 2)
    again = mixing.mixed(mixing._sized(docs.repartition(7)), mixing.source_targets).collect()
    assert {(r["doc_id"], r["repeats"]) for r in again} == {(r["doc_id"], r["repeats"]) for r in rows}


def test_large_sources_are_narrowed_in_steps(spark, monkeypatch):
    monkeypatch.setattr(mixing, "FINE_DOCS", 5)
    docs = R.table(spark, ["w " * (i % 9 + 1) for i in range(2000)], ["a" if i % 3 else "b" for i in range(2000)])
    rows = mixing.mixed(mixing._sized(docs), mixing.source_targets).collect()
    sizes = {s: sum(r["size"] for r in rows if r["sources"][0] == s) for s in "ab"}
    for source, target in mixing.source_targets(sizes).items():
        assert sum(r["size"] * r["repeats"] for r in rows if r["sources"][0] == source) == pytest.approx(target, abs=10)


def test_mixed_documents_repeat_with_their_columns(spark):
    docs = R.table(spark, ["w w w"] * 3 + [None], ["a", "b", "b", "c"], extra=True)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert mixed.where("source = 'a'").count() == 1 and mixed.where("source = 'b'").count() == 2


def test_empty_table(spark):
    assert mixing.mixed_documents(R.table(spark, [])).count() == 0
