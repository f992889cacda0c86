"""Token counts of documents through a cache keyed by content.

A text's count depends only on its content and the tokenizer, so the cache stores one
count per digest of both. Documents are reduced to distinct contents, those that the
cache knows are looked up, and only the rest are encoded and appended to it.

Contents that differ only in runs of ASCII white space share an entry where the
tokenizer drops white space. Such a tokenizer also counts a text as the sum of its
words, and tasks remember the words they have met.

Null texts count as empty and have no tokens. Repeated rows get a row each; other
columns are ignored.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ..session import checkpoint_root
from .common import attach, collapsed_text, read, stored, text_or_empty

VOCABULARY = "word_bpe_49k.json"
CACHE = "content binary, tokenizer string, n_tokens long"
LONG_TEXT = 2048
# Words that one half of a task's memory holds.
MEMORY = 400_000

_WORDS = re.compile(r"[^ \t-\r]+")
_COUNTERS: dict[str, "TokenCounter"] = {}


def drops_white_space(tokenizer: Tokenizer) -> bool:
    """Whether words may be encoded one by one: white space makes no tokens,
    however long it is, and no token spans it."""
    samples = ("ab  c, d", "ab\t\n c ,d!", " \n ", "1 2\x0b3 'S 's")
    return all(
        tokenizer.encode(s, add_special_tokens=False).ids
        == [i for w in _WORDS.findall(s) for i in tokenizer.encode(w, add_special_tokens=False).ids]
        for s in samples
    )


class TokenCounter:
    """Counts the tokens that the tokenizers library gives for a text."""

    def __init__(self, definition: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = drops_white_space(self.tokenizer)
        self.recent: dict[str, int] = {}
        self.older: dict[str, int] = {}

    def _counts(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def __call__(self, texts: list[str]) -> list[int]:
        if not self.by_word:
            return self._counts(texts)
        words = [_WORDS.findall(t) for t in texts]
        if len(self.recent) > MEMORY:
            self.older, self.recent = self.recent, {}
        new = []
        for word in {w for found in words for w in found if w not in self.recent}:
            if word in self.older:
                self.recent[word] = self.older[word]
            else:
                new.append(word)
        self.recent.update(zip(new, self._counts(new), strict=True))
        return [sum(map(self.recent.__getitem__, found)) for found in words]


def counted(docs: DataFrame, definition: str, cache: str) -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every document.

    ``definition`` is the tokenizer's JSON, ``cache`` a folder on shared storage; it
    is created when it is missing.
    """
    spark = docs.sparkSession
    version = hashlib.sha256(definition.encode()).hexdigest()
    text = collapsed_text() if drops_white_space(Tokenizer.from_str(definition)) else text_or_empty()
    content = F.unhex(F.sha2(text, 256)).alias("content")
    rows = stored(docs.select("doc_id", F.octet_length(text_or_empty()).cast("long").alias("n_bytes"), content), "contents")
    distinct = stored(
        rows.groupBy("content").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "distinct-contents"
    )

    spark.createDataFrame([], CACHE).write.mode("append").parquet(cache)  # so that it can be read
    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    missing = distinct.join(known, "content", "left_anti").hint("shuffle_hash")
    sent = spark.sparkContext.broadcast(definition)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        if version not in _COUNTERS:
            _COUNTERS[version] = TokenCounter(sent.value)
        for part in batches:
            for at in range(0, len(part), 500):
                some = part.iloc[at : at + 500]
                yield pd.DataFrame({"content": some["content"], "n_tokens": _COUNTERS[version](some["text"].tolist())})

    texts = docs.select("doc_id", text_or_empty().alias("text"), content)
    new = (
        texts.join(missing, (texts["content"] == missing["content"]) & texts["doc_id"].eqNullSafe(missing["first_id"]))
        .select(texts["content"], "text")
        .mapInPandas(count, "content binary, n_tokens long")
        .groupBy("content")  # a repeated row is counted twice
        .agg(F.max("n_tokens").alias("n_tokens"))
    )
    new.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache)

    known = spark.read.schema(CACHE).parquet(cache).where(F.col("tokenizer") == version)
    known = known.groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))  # two runs may append the same text
    counts = stored(distinct.join(known, "content").select("content", "copies", "n_tokens"), "content-counts")
    return attach(rows, counts, ["content"], "copies").select("doc_id", "n_bytes", "n_tokens")


def token_counts(spark: SparkSession, folder: str, tokenizer: str | None = None, cache: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed ``LONG_TEXT``. Without
    ``cache`` the run starts a new one in the shared checkpoint folder."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    with open(path, encoding="utf-8") as file:
        definition = file.read()
    cache = cache or f"{checkpoint_root(spark)}/token-cache-{uuid.uuid4().hex}"
    return counted(read(spark, folder, "documents"), definition, cache).withColumn(
        "over_limit", F.col("n_tokens") > LONG_TEXT
    )
