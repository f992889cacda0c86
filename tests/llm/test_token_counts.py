"""Token counts against the tokenizers library on whole texts, cached and not."""

from __future__ import annotations

import os
import random

import rows as R
from tokenizers import Tokenizer

from churnlens.llm import token_counts


def definition() -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], token_counts.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def test_words_add_up_to_the_library_count():
    rng = random.Random(2)
    signs = list("ab Cd'S \x1c\x85　\n\t12٣!?日本 \u0301e\xa0.—\U0001f600ΣΑς") + ["<|endoftext|>", "'re", "  "]
    texts = ["".join(rng.choices(signs, k=rng.randint(0, 40))) for _ in range(3_000)]
    library = Tokenizer.from_str(definition())
    counter = token_counts.TokenCounter(definition())
    assert counter.by_word
    assert counter(texts) == [len(library.encode(t, add_special_tokens=False).ids) for t in texts]


def test_documents_and_cache(spark, tmp_path, monkeypatch):
    texts = R.odd_texts()
    docs = R.table(spark, texts, extra=True)
    library = Tokenizer.from_str(definition())
    expected = {
        (i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(texts)
    }
    cache = str(tmp_path / "cache")
    first = {tuple(r) for r in token_counts.counted(docs, definition(), cache).collect()}
    stored = spark.read.parquet(cache).count()
    second = {tuple(r) for r in token_counts.counted(docs.unionByName(docs), definition(), cache).collect()}
    assert first == second == expected
    assert spark.read.parquet(cache).count() == stored < len(texts)  # copies share an entry, nothing is counted again


def test_empty_table(spark, tmp_path):
    assert token_counts.counted(R.table(spark, []), definition(), str(tmp_path / "cache")).count() == 0
