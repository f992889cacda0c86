"""Toxicity by gradient-boosted trees over a few dense features.

The features are densities of insults, how often insults stand near words that
address the reader, and rates of capitals, punctuation and obfuscated words. Insults
come from a short starting lexicon in four languages and from the labelled
documents: words and word beginnings that toxic documents have far more often. The
trees' probabilities are calibrated by isotonic regression on documents that the trees
have not seen.

Null and empty texts have no insults and get a score like any other. Labels of one
class only, or none, give every document that class's share as its score. Only
``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored, text_or_empty
from .labelled import fold, training_sample

# Labelled documents that a model learns from, at most (in expectation).
TRAINING_ROWS = 12_000
# Learned insults, at most, and what makes one: toxic documents with it, and how much
# more common it is in toxic documents than in others.
LEXICON_SIZE = 5_000
LEAST_DOCUMENTS = 4
LEAST_RATIO = 20
# Lengths of word beginnings that may be learned, for inflected and joined words.
STEMS = (4, 5, 6)
# Words between an insult and the address that still count as near.
NEAR = 6

INSULTS = frozenset(
    "idiot idiots moron morons stupid dumb loser losers pathetic worthless scum trash disgusting clown imbecile retard "
    "bastard asshole bitch dumbass scumbag dummkopf arschloch blödmann abschaum trottel connard salope crétin ordure "
    "débile imbécile gilipollas estúpido estúpida basura cabrón".split()
)
ADDRESSES = frozenset("you your yours you're u ur du dich dir dein deine ihr euch tu te toi ton vous votre tú ti usted ustedes".split())

_WORDS = re.compile(r"[^\W_]+(?:['*@$!0-9_-]+[^\W_]+)*")
_CAPITALS = re.compile(r"\b[A-Z]{2,}\b")
_MASKED = re.compile(r"[^\W\d_][*@$!0-9]+[^\W\d_]")
FEATURES = 12


def terms(text: str) -> set[str]:
    """The words of a text and their beginnings (marked by a star)."""
    words = set(_WORDS.findall(text.lower()))
    return words | {w[:n] + "*" for w in words for n in STEMS if len(w) > n}


def features(text: str, lexicon: dict[str, float]) -> list[float]:
    """``lexicon`` has the log ratio of each learned term."""
    words = _WORDS.findall(text.lower())
    n = max(len(words), 1)
    starting, learned, weights = [], [], []
    for i, word in enumerate(words):
        if word in INSULTS:
            starting.append(i)
        weight = max([lexicon.get(word, 0.0), *(lexicon.get(word[:k] + "*", 0.0) for k in STEMS if len(word) > k)])
        if weight:
            learned.append(i)
            weights.append(weight)
    hits = sorted({*starting, *learned})
    near = sum(any(w in ADDRESSES for w in words[max(i - NEAR, 0) : i + NEAR + 1]) for i in hits)
    size = max(len(text), 1)
    letters = sum(map(len, words))
    return [
        len(starting) / n,
        float(min(len(starting), 20)),
        len(learned) / n,
        float(min(len(learned), 20)),
        max(weights, default=0.0),
        min(sum(weights), 100.0),
        float(min(near, 20)),
        near / n,
        len(_CAPITALS.findall(text)) / n,
        max(size - letters - text.count(" "), 0) / size,
        (text.count("!") + text.count("?")) / n,
        len(_MASKED.findall(text)) / n,
    ]


def learn_lexicon(sample: DataFrame) -> dict[str, float]:
    """Terms that the sample's toxic documents have far more often, with log ratios."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            toxic, other = Counter(), Counter()
            for text, target in zip(rows["text"], rows["target"], strict=True):
                (toxic if target else other).update(terms(text))
            found = list(toxic | other)
            yield pd.DataFrame({"term": found, "toxic": [toxic[t] for t in found], "other": [other[t] for t in found]})

    sizes = sample.agg(F.sum("target"), F.sum(1 - F.col("target"))).first()
    ratio = (F.col("toxic") + 0.5) / (sizes[0] + 1) / ((F.col("other") + 0.5) / (sizes[1] + 1))
    best = (
        sample.mapInPandas(count, "term string, toxic long, other long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
        .where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO))
        .select("term", F.log(ratio).alias("weight"))
        .orderBy(F.desc("weight"), "term")
        .limit(LEXICON_SIZE)
    )
    return {r["term"]: r["weight"] for r in best.collect()}


def described(docs: DataFrame, lexicon: dict[str, float], *more: str) -> DataFrame:
    """``doc_id``, the columns ``more`` and the feature vector of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)

    @F.pandas_udf("array<double>")
    def made(text: pd.Series) -> pd.Series:
        return pd.Series([features(t, shared.value) for t in text])

    return docs.select("doc_id", *more, array_to_vector(made(text_or_empty())).alias("features"))


def scored(docs: DataFrame, labels: DataFrame, held_out, rows: int = TRAINING_ROWS) -> DataFrame:
    """``doc_id`` and the ``score`` of every document, 0 to 1."""
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sample = stored(training_sample(texts, labels, "toxic", held_out, rows), "toxicity-sample")
    share = sample.agg(F.avg("target")).first()[0]
    if share in (None, 0.0, 1.0):
        return docs.select("doc_id", F.lit(share or 0.0).alias("score"))
    lexicon = learn_lexicon(sample)
    known = stored(described(sample, lexicon, "target"), "toxicity-features")
    calibration = F.pmod(F.xxhash64("doc_id", F.lit(23)), F.lit(4)) == 0
    trees = GBTClassifier(
        featuresCol="features", labelCol="target", maxIter=15, maxDepth=3, stepSize=0.3, maxBins=32, seed=5
    ).fit(known.where(~calibration))
    probability = vector_to_array("probability")[1].alias("raw")
    unseen = trees.transform(known.where(calibration)).select(probability, "target")
    if unseen.isEmpty():
        unseen = trees.transform(known).select(probability, "target")
    isotonic = IsotonicRegression(featuresCol="raw", labelCol="target", predictionCol="calibrated").fit(unseen)
    found = isotonic.transform(trees.transform(described(docs, lexicon)).select("doc_id", probability))
    # The calibrated score is a staircase; a little of the raw one keeps the order on its steps.
    return found.select("doc_id", (0.98 * F.col("calibrated") + 0.02 * F.col("raw")).alias("score"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the ids is held out of training."""
    held_out = fold(4) == 2
    return scored(read(spark, folder, "documents"), read(spark, folder, "labels"), held_out).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted")
    )
