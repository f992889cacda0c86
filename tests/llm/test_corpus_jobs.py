"""The corpus jobs over whole tables with nulls, repeated rows and repeated ids: columns,
folds, thresholds and totals, and the pipeline from documents to tokens."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from churnlens.llm import exact_dedup, mixing, pii, quality, simhash, toxicity
from churnlens.llm.common import read


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/odd"


@pytest.fixture(scope="module")
def docs(spark, folder) -> list:
    return read(spark, folder, "documents").collect()


def plain(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def size(text: str | None) -> int:
    return len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def test_exact_duplicates(spark, folder, docs):
    groups = defaultdict(list)
    for d in docs:
        groups[plain(d["text"])].append(d["doc_id"])
    expected = Counter(
        (i, min(ids), len(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for i in ids
    )
    got = exact_dedup.exact_duplicates(spark, folder).select("doc_id", "keep_id", "group_size", "text_sha256", "kept").collect()
    assert Counter(tuple(r)[:4] for r in got) == expected
    assert all(not r["kept"] or r["doc_id"] == r["keep_id"] for r in got)


@pytest.mark.parametrize(
    "job,parts,fold,threshold", [(quality.quality_scores, 3, 1, 0.5), (toxicity.toxicity_scores, 4, 2, 0.3)], ids=["quality", "toxicity"]
)
def test_scores(spark, folder, docs, job, parts, fold, threshold):
    rows = job(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d["doc_id"] for d in docs)
    for r in rows:
        assert r["held_out"] == (zlib.crc32(str(r["doc_id"]).encode()) % parts == fold)
        assert 0 <= r["score"] <= 1 and r["predicted"] == int(r["score"] >= threshold)


def test_near_duplicate_components(spark, folder, docs):
    rows = simhash.near_duplicate_components(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d["doc_id"] for d in docs)
    prints = [(r["component_id"], int(r["fingerprint"], 16)) for r in rows]
    distinct = sorted(set(prints))
    for n, (component, a) in enumerate(distinct):
        assert all(component == other for other, b in distinct[n + 1 :] if (a ^ b).bit_count() <= 2)
    members = defaultdict(list)
    for r in rows:
        members[r["component_id"]].append(r["doc_id"])
    assert all(component == min(ids) for component, ids in members.items())


def test_source_mix(spark, folder, docs):
    rows = mixing.source_mix(spark, folder).collect()
    assert Counter((r["doc_id"], r["size"]) for r in rows) == Counter((d["doc_id"], size(d["text"])) for d in docs)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in rows)
    targets = {(r["source_size"], r["target"]) for r in rows}
    assert all(target <= 3 * total + 1e-6 for total, target in targets)


def test_personal_data(spark, folder, docs):
    rows = pii.personal_data(spark, folder).collect()
    assert Counter(r["doc_id"] for r in rows) == Counter(d["doc_id"] for d in docs)
    for r in rows:
        kinds = Counter(span.split(":")[0] for span in r["spans"].split(",") if span)
        assert [kinds[k] for k in ("email", "ip", "card", "phone")] == [r["n_email"], r["n_ip"], r["n_card"], r["n_phone"]]


def test_pipeline_stages(spark, folder):
    kept = read(spark, folder, "documents")
    columns = kept.columns
    for _, stage in corpus_pipeline.STAGES[:3]:
        before, kept = kept, stage(spark, kept, folder).checkpoint()
        assert kept.columns == columns and 0 < kept.count() <= before.count()
    texts = [plain(r["text"]) for r in kept.collect()]
    assert len(texts) == len(set(texts))


def test_pipeline_gives_tokens_of_known_documents(spark, folder, docs):
    rows = corpus_pipeline.run(spark, folder)
    assert 0 < rows.count() and {r["doc_id"] for r in rows.select("doc_id").collect()} <= {d["doc_id"] for d in docs}
