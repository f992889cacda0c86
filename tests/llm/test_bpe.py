"""Byte-level BPE against the tiktoken library, and back to the text."""

from __future__ import annotations

import hashlib
import random

import pytest
import rows as R
import tiktoken

from churnlens.llm import bpe

SIGNS = list("ab cde't's\x1c\x85　 \n\t\"llre12٣!?日本語   \xa0.—\U0001f600́Σς")


@pytest.fixture(scope="module")
def library():
    ranks = bpe.load_ranks(bpe.vocabulary_path())
    return tiktoken.Encoding("own", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_ids_equal_the_library(library):
    rng = random.Random(1)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 50))) for _ in range(4_000)]
    texts += ["a" * 20_000, "ab" * 9_999 + "b", " " * 5_000 + "x", "".join(rng.choices("abcd", k=30_000))]
    coder = bpe.ByteBpe(bpe.load_ranks(bpe.vocabulary_path()))
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_documents_survive_the_round_trip(spark, library):
    texts = R.odd_texts()
    docs = R.table(spark, texts, extra=True)
    rows = {r["doc_id"]: r for r in bpe.round_trip(docs, bpe.vocabulary_path()).collect()}
    tokens = bpe.encoded(docs, bpe.vocabulary_path())
    back = {r["doc_id"]: bytes(r["data"]) for r in bpe.decoded(tokens, bpe.vocabulary_path()).collect()}
    for i, text in enumerate(texts):
        ids = library.encode_ordinary(text or "")
        assert back[i] == (text or "").encode()
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256(back[i]).hexdigest()


def test_empty_table(spark):
    assert bpe.round_trip(R.table(spark, []), bpe.vocabulary_path()).count() == 0
