"""Document quality by a factorisation machine.

A text becomes a sparse vector: its hashed words, the hashed shapes of its words
(letter case, digits and signs without the letters themselves), statistics of
its structure, and the recorded length. The machine adds low-rank interactions
between all pairs of features to a linear score. With the identity
``2 * sum_{i<j} <v_i, v_j> x_i x_j = |sum_i v_i x_i|^2 - sum_i |v_i x_i|^2``
a text is scored in time linear in its features.

Null and empty texts have structure statistics only, and get a score like any
other. Without labelled rows every score is 0.5. Only ``doc_id``, ``text`` and
``n_chars`` are read; a missing ``n_chars`` is counted from the text.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, text_or_empty
from .labelled import fold, training_sample

# Labelled documents that a model learns from, at most (in expectation).
TRAINING_ROWS = 8_000
BUCKETS = 2**15
RANK = 6
EPOCHS = 6
BATCH_DOCS = 256


# Bytes of a text to their shape: a and A for letters, 0 for digits, all else as
# it is. The bytes of letters beyond ASCII count as small letters.
_SHAPES = bytes(
    ord("a") if 97 <= b <= 122 or b > 127 else ord("A") if 65 <= b <= 90 else ord("0") if 48 <= b <= 57 else b
    for b in range(256)
)
_RUNS = re.compile(rb"(.)\1+", re.S)
STATISTICS = 10


def structure(data: bytes, words: list[bytes], distinct: int, shape: bytes, n_chars: float) -> list[float]:
    """Statistics of how a text is built, each of order one."""
    size, n = max(len(data), 1), max(len(words), 1)
    lower, upper, digits = shape.count(b"a"), shape.count(b"A"), shape.count(b"0")
    inside = sum(map(len, words))
    return [
        1.0,
        upper / max(lower + upper, 1),
        digits / size,
        4 * (inside - lower - upper - digits) / size,
        sum(map(eq, words, words[1:])) / n,
        distinct / n,
        min(inside / n / 10, 3.0),
        min(data.count(b"\n") / n * 5, 3.0),
        math.log1p(len(words)) / 10,
        math.log1p(n_chars) / 10,
    ]


def features(text: str, n_chars: float) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers and values of one text. The first ``STATISTICS`` numbers
    are the structure statistics, the others are hash buckets."""
    data = text.encode()
    words, shape = data.split(), data.translate(_SHAPES)
    counts, shapes = Counter(words), Counter()
    for word, count in Counter(shape.split()).items():
        shapes[_RUNS.sub(rb"\1", word)] += count
    numbers = [*range(STATISTICS)]
    numbers += [crc32(w) % BUCKETS + STATISTICS for w in counts]
    numbers += [crc32(w, 1) % BUCKETS + STATISTICS for w in shapes]
    values = np.empty(len(numbers), np.float32)
    values[:STATISTICS] = structure(data, words, len(counts), shape, n_chars)
    for at, found in ((STATISTICS, counts), (STATISTICS + len(counts), shapes)):
        part = np.fromiter(found.values(), np.float32, len(found))
        values[at : at + len(found)] = part / max(np.sqrt(part @ part), 1)
    return np.array(numbers, np.int32), values


@dataclass
class FactorisationMachine:
    weights: np.ndarray  # one per feature
    factors: np.ndarray  # feature x RANK
    bias: float

    def margins(self, numbers: np.ndarray, values: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Scores before the sigmoid, and each text's summed factors.
        ``starts`` has the position of each text's first feature."""
        scaled = self.factors[numbers] * values[:, None]
        summed = np.add.reduceat(scaled, starts)
        own = np.add.reduceat((scaled * scaled).sum(1), starts)
        linear = np.add.reduceat(self.weights[numbers] * values, starts)
        return self.bias + linear + 0.5 * ((summed * summed).sum(1) - own), summed


def _flat(rows: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    sizes = np.array([len(n) for n, _ in rows])
    return np.concatenate([n for n, _ in rows]), np.concatenate([v for _, v in rows]), np.cumsum(sizes) - sizes


def fit(rows: list[tuple[np.ndarray, np.ndarray]], target: np.ndarray, seed: int = 7) -> FactorisationMachine:
    """Logistic loss, AdaGrad steps over small batches, L2 on what a batch touches."""
    rng = np.random.default_rng(seed)
    size = BUCKETS + STATISTICS
    model = FactorisationMachine(
        np.zeros(size, np.float32), rng.normal(0, 0.05, (size, RANK)).astype(np.float32), 0.0
    )
    if not len(rows):
        model.factors[:] = 0
        return model
    share = np.clip(target.mean(), 0.01, 0.99)
    model.bias = float(np.log(share / (1 - share)))
    seen = np.full((size, RANK + 1), 1e-3, np.float32)
    for _ in range(EPOCHS):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), BATCH_DOCS):
            batch = order[at : at + BATCH_DOCS]
            numbers, values, starts = _flat([rows[i] for i in batch])
            margin, summed = model.margins(numbers, values, starts)
            error = (1 / (1 + np.exp(-margin)) - target[batch]) / len(batch)
            owner = np.repeat(np.arange(len(batch)), np.diff(np.append(starts, len(numbers))))
            slope = (error[owner] * values)[:, None]
            by_factor = slope * (summed[owner] - self_part(model, numbers, values))
            touched, where = np.unique(numbers, return_inverse=True)
            gradient = np.stack(
                [np.bincount(where, column, len(touched)) for column in np.hstack([slope, by_factor]).T], 1
            )
            gradient += 1e-5 * np.hstack([model.weights[touched, None], model.factors[touched]])
            seen[touched] += gradient**2
            step = 0.1 * gradient / np.sqrt(seen[touched])
            model.weights[touched] -= step[:, 0]
            model.factors[touched] -= step[:, 1:]
    return model


def self_part(model: FactorisationMachine, numbers: np.ndarray, values: np.ndarray) -> np.ndarray:
    return model.factors[numbers] * values[:, None]


def _packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        made = [features(t, c) for t, c in zip(rows["text"], rows["n_chars"], strict=True)]
        yield pd.DataFrame(
            {"numbers": [n.tobytes() for n, _ in made], "values": [v.tobytes() for _, v in made], "target": rows["target"]}
        )


def _inputs(docs: DataFrame, *more: str) -> DataFrame:
    counted = F.coalesce(F.col("n_chars"), F.length(text_or_empty())) if "n_chars" in docs.columns else F.length(text_or_empty())
    return docs.select("doc_id", *more, text_or_empty().alias("text"), F.greatest(counted, F.lit(0)).cast("double").alias("n_chars"))


def train(docs: DataFrame, labels: DataFrame, held_out, rows: int = TRAINING_ROWS) -> FactorisationMachine:
    """Model of ``labels.quality``, learned from about ``rows`` documents at most."""
    sample = training_sample(_inputs(docs), labels, "quality", held_out, rows)
    found = sample.mapInPandas(_packed, "numbers binary, values binary, target double").collect()
    found.sort(key=lambda r: (crc32(r["numbers"]), r["numbers"]))  # the same order whatever the partitions
    return fit(
        [(np.frombuffer(r["numbers"], np.int32), np.frombuffer(r["values"], np.float32)) for r in found],
        np.array([r["target"] for r in found]),
    )


def scored(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``doc_id`` and the ``score`` of every document, 0 to 1."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            parts = []
            for at in range(0, len(rows), BATCH_DOCS):
                part = rows.iloc[at : at + BATCH_DOCS]
                made = [features(t, c) for t, c in zip(part["text"], part["n_chars"], strict=True)]
                parts.append(1 / (1 + np.exp(-shared.value.margins(*_flat(made))[0].astype(float))))
            yield pd.DataFrame({"doc_id": rows["doc_id"], "score": np.concatenate(parts) if parts else []})

    return _inputs(docs).mapInPandas(score, "doc_id long, score double")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a third of the ids is held out of training."""
    docs, held_out = read(spark, folder, "documents"), fold(3) == 1
    model = train(docs, read(spark, folder, "labels"), held_out)
    return scored(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier does not reject, with their own columns."""
    model = docs.sparkSession.sparkContext.broadcast(train(docs, labels, fold(3) == 1))

    @F.pandas_udf("double")
    def score(text: pd.Series, n_chars: pd.Series) -> pd.Series:
        parts = []
        for at in range(0, len(text), BATCH_DOCS):
            made = [features(t, c) for t, c in zip(text[at : at + BATCH_DOCS], n_chars[at : at + BATCH_DOCS], strict=True)]
            parts.append(model.value.margins(*_flat(made))[0])
        return pd.Series(np.concatenate(parts) if parts else [], dtype=float)

    counted = F.coalesce(F.col("n_chars"), F.length(text_or_empty())) if "n_chars" in docs.columns else F.length(text_or_empty())
    return docs.where(score(text_or_empty(), F.greatest(counted, F.lit(0)).cast("double")) >= 0)
