"""SentencePiece ids against the library on whole texts, and back to the text."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
import rows as R
from sentencepiece import SentencePieceProcessor

from churnlens.llm import piece_bpe

SIGNS = list("ab cde't's\x1c\x85\x00　 \n\t\r▁\"lre12٣!?日本   \xa0.—\U0001f600́ﬁ") + ["<s>", "</s>", "<unk>", "<0x0A>"]


@pytest.fixture(scope="module")
def path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], piece_bpe.MODEL)


@pytest.fixture(scope="module")
def library(path):
    return SentencePieceProcessor(model_file=path, add_bos=True, add_eos=True)


def test_ids_equal_the_library(path, library, monkeypatch):
    monkeypatch.setattr(piece_bpe, "MEMORY", 3_000)  # so that the table turns over
    rng = random.Random(1)
    texts = ["".join(rng.choices(SIGNS, k=rng.randint(0, 50))) for _ in range(4_000)]
    texts += ["a" * 20_000, " " * 5_000 + "x", " ", "", "".join(rng.choices("abcd", k=30_000))]
    with open(path, "rb") as file:
        coder = piece_bpe.PieceCoder(file.read())
    for text, ids in zip(texts, coder.encode(texts), strict=True):
        assert ids.tolist() == library.encode(text)
        assert coder.decode(ids) == library.decode(library.encode(text))


def test_documents_survive_the_round_trip(spark, path, library):
    texts = R.odd_texts() * 2
    docs = R.table(spark, texts, extra=True)
    rows = {r["doc_id"]: r for r in piece_bpe.round_trip(docs, path).collect()}
    back = {r["doc_id"]: r["text"] for r in piece_bpe.decoded(piece_bpe.encoded(docs, path), path).collect()}
    assert len(rows) == len(back) == len(texts)
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert back[i] == (text or "")
        assert rows[i]["n_tokens"] == len(ids)
        assert rows[i]["ids_sha256"] == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert rows[i]["decoded_sha256"] == hashlib.sha256(back[i].encode()).hexdigest()


def test_models_whose_pieces_cross_words_are_refused():
    class Crossing:
        def get_piece_size(self):
            return 1

        def id_to_piece(self, _):
            return "▁of▁the"

    assert not piece_bpe.cuts_by_word(Crossing())


def test_job_and_empty_table(spark, data_root, path):
    assert piece_bpe.round_trip(R.table(spark, []), path).count() == 0
    rows = piece_bpe.piece_digests(spark, f"{data_root}/odd")
    assert set(rows.columns) == {"doc_id", "n_tokens", "ids_sha256", "decoded_sha256"}
    assert rows.count() == spark.read.parquet(f"{data_root}/odd/documents.parquet").count()
