"""SimHash fingerprints and components against comparing all pairs."""

from __future__ import annotations

import random

import numpy as np
import rows as R
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from churnlens.llm import simhash


def plain_fingerprint(text: str | None) -> int:
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for blank in "\t\n\x0b\x0c\r":
        lowered = lowered.replace(blank, " ")
    found = [w for w in lowered.split(" ") if w]
    shingles = [" ".join(found[i : i + 3]) for i in range(max(len(found) - 2, 1))] if found else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)) if hashes else 0


def plain_components(prints: list[int]) -> list[int]:
    """Smallest index that steps of at most two bits lead to."""
    names, queue = [None] * len(prints), []
    for start in range(len(prints)):
        if names[start] is None:
            names[start], queue = start, [start]
        while queue:
            at = queue.pop()
            for other, value in enumerate(prints):
                if names[other] is None and (prints[at] ^ value).bit_count() <= 2:
                    names[other] = start
                    queue.append(other)
    return names


def test_documents(spark):
    base = R.words(400, 1)
    near = [" ".join(base[:i] + ["edit"] + base[i + 1 :]) for i in range(0, 400, 8)]
    texts = R.odd_texts() + near + [" ".join(R.words(5, i % 30)) for i in range(100)]
    got = {r["doc_id"]: r for r in simhash.near_duplicates(R.table(spark, texts, extra=True)).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[i]["fingerprint"] for i in range(len(texts))] == [f"{p:016x}" for p in prints]
    assert [got[i]["component_id"] for i in range(len(texts))] == plain_components(prints)


def test_links_reach_everything_within_two_bits(spark):
    """Dense clusters overfill the keys, sparse values do not."""
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(12)]
    prints = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 4))) for c in centres for _ in range(60)})
    prints += [centres[0] ^ (1 << a) ^ (1 << b) for a in range(20) for b in range(a) if a % 3]
    prints = sorted(set(prints))
    signed = np.array(prints, np.uint64).astype(np.int64).tolist()
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"))
    names = {r["node"]: r["component"] for r in simhash.components(edges).collect()}
    first: dict[int, int] = {}
    assert [first.setdefault(names.get(p, p), i) for i, p in enumerate(signed)] == plain_components(prints)


def test_one_document_of_each_group_stays(spark):
    docs = R.table(spark, ["a b c d", "A b c d", None, "", "other words here"], extra=True)
    kept = simhash.one_of_each(docs.unionByName(docs))
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [0, 2, 4]


def test_documents_that_share_an_id_or_have_none(spark):
    texts = ["a b c d", "e f g h i", "a b c d", "j k l m n o", "a b c d", "p q r s t"]
    docs = R.table(spark, texts).withColumn("doc_id", F.expr("case when doc_id < 3 then 7 when doc_id < 5 then null else 9 end"))
    assert sorted(r["text"] for r in simhash.one_of_each(docs).collect()) == sorted(set(texts))


def test_empty_table(spark):
    assert simhash.near_duplicates(R.table(spark, [])).count() == 0
