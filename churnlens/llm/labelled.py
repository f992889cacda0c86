"""Bounded training samples for the text classifiers.

A model needs only so many examples, so it learns from a sample of the labelled
documents with a fixed expected size; the sample is small enough to broadcast,
which keeps the texts of all other documents out of the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(parts: int) -> Column:
    """Fold of a document: CRC-32 of its id as text, modulo ``parts``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def training_sample(docs: DataFrame, labels: DataFrame, label: str, held_out: Column, rows: int) -> DataFrame:
    """Labelled documents outside the held-out fold: the columns of ``docs``
    and ``target``. About ``rows`` of them, chosen by a hash of the id."""
    known = (
        labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out)
        .groupBy("doc_id")
        .agg(F.max(label).cast("double").alias("target"))
    )
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64("doc_id", F.lit(17)), F.lit(1_000_000)) < int(share * 1_000_000))
    return docs.join(F.broadcast(chosen), "doc_id")
