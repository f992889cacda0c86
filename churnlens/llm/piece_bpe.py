"""SentencePiece encoding and decoding through a table of distinct words.

A model whose pieces never reach from a visible character over a white-space marker
cuts every marked word (its markers and the characters up to the next ones) on its own.
So each task segments every distinct marked word that it meets once, keeps the ids in a
table, and builds a text's ids by joining those of its words in order of position. Other
models are refused. The result is what the sentencepiece library gives for whole texts,
with begin and end ids and without sampling.

Null texts count as empty; those have only the begin and end id. Rows are encoded one by
one: repeated rows, other columns and the order of rows make no difference.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from .common import read, text_or_empty

MODEL = "piece_bpe_32k.model"
MARKER = "▁"
ID = np.dtype("<u4")
# Texts whose new words are segmented together, and words that one half of the table
# holds. A full half replaces the older one; words seen again move to the new half.
TEXTS = 200
MEMORY = 400_000

_MARKED_WORDS = re.compile(" +[^ ]*")


def cuts_by_word(model: SentencePieceProcessor) -> bool:
    """Whether marked words may be segmented one by one: no piece holds a marker after
    another character, and white space is kept as it is, with one marker put first."""
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    samples = ("ab  c, d ", " \n x", "ﬁ\tx")
    return not any(MARKER in piece.lstrip(MARKER) for piece in pieces) and all(
        model.decode(model.encode(s)) == s and model.encode(s, out_type=str)[0].startswith(MARKER) for s in samples
    )


class PieceCoder:
    """Encoder and decoder for one model."""

    def __init__(self, model: bytes) -> None:
        self.model = SentencePieceProcessor(model_proto=model)
        if not cuts_by_word(self.model):
            raise ValueError("this model's pieces can cross white space, so words cannot be segmented apart")
        self.begin, self.end = (np.array([i], ID).tobytes() for i in (self.model.bos_id(), self.model.eos_id()))
        self.marker = np.array([self.model.piece_to_id(MARKER)], ID).tobytes()
        self.recent: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: set[str]) -> None:
        """Segment those of the marked words that the table lacks."""
        new = [w for w in words if w not in self.recent]
        if len(self.recent) + len(new) > MEMORY:
            self.older, self.recent, new = self.recent, {}, list(words)
        missing = []
        for word in new:
            if word in self.older:
                self.recent[word] = self.older[word]
            else:
                missing.append(word)
        # The library puts the first marker itself, but none before an empty text.
        found = self.model.encode([w[1:] for w in missing], num_threads=1)
        self.recent.update((w, np.array(ids, ID).tobytes()) for w, ids in zip(missing, found, strict=True))
        if " " in words:
            self.recent[" "] = self.marker

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Ids of each text, begin and end included."""
        for at in range(0, len(texts), TEXTS):
            marked = [t and _MARKED_WORDS.findall(" " + t.replace(MARKER, " ")) for t in texts[at : at + TEXTS]]
            self._learn(set().union(*marked))
            for words in marked:
                yield np.frombuffer(self.begin + b"".join(map(self.recent.__getitem__, words)) + self.end, ID)

    def decode(self, ids: np.ndarray) -> str:
        return self.model.decode(ids.tolist())


_CODERS: dict[str, PieceCoder] = {}


def shared_coder(spark: SparkSession, path: str) -> Callable[[], PieceCoder]:
    """A function that gives tasks the coder of the model at ``path``. The driver sends
    the file's bytes once; each worker process builds one coder and keeps its table."""
    with open(path, "rb") as file:
        model = file.read()
    digest = hashlib.sha256(model).hexdigest()
    PieceCoder(model)  # a model of another kind fails here, before any task starts
    sent = spark.sparkContext.broadcast(model)

    def coder() -> PieceCoder:
        if digest not in _CODERS:
            _CODERS[digest] = PieceCoder(sent.value)
        return _CODERS[digest]

    return coder


def _parts(batches: Iterator[pd.DataFrame], rows: int = 500) -> Iterator[pd.DataFrame]:
    """Smaller pieces of the batches, so that results of few texts wait in memory."""
    for batch in batches:
        for at in range(0, len(batch), rows):
            yield batch.iloc[at : at + rows]


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every document."""
    coder = shared_coder(docs.sparkSession, path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            ids = [i.astype(np.int32) for i in coder().encode(part["text"].tolist())]
            yield pd.DataFrame({"doc_id": part["doc_id"], "ids": ids})

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the text that the token ``ids`` stand for."""
    coder = shared_coder(tokens.sparkSession, path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in _parts(batches):
            yield pd.DataFrame({"doc_id": part["doc_id"], "text": [coder().decode(i) for i in part["ids"]]})

    return tokens.select("doc_id", "ids").mapInPandas(decode, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Token counts with digests of the ids and of the decoded text, so that two runs,
    or a run and another library, compare without keeping the ids."""
    coder = shared_coder(docs.sparkSession, path)

    def summarised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = coder()
        for part in _parts(batches):
            made = [
                (len(ids), hashlib.sha256(ids).hexdigest(), hashlib.sha256(pieces.decode(ids).encode()).hexdigest())
                for ids in pieces.encode(part["text"].tolist())
            ]
            yield pd.DataFrame(made, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(
                doc_id=part["doc_id"].to_numpy()
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        summarised, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def piece_digests(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Encode and decode every document with a SentencePiece model."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
    return round_trip(read(spark, folder, "documents"), path)
