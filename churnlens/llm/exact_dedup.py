"""Exact deduplication of incoming documents against immutable snapshots.

Two texts are equal when they are identical after each run of white space is
replaced by one space. A snapshot keeps one entry per distinct text (SHA-256 of
the collapsed text, the document that stays, number of copies) and, per shard of
digests, a static binary-fuse filter. An incoming batch is first grouped by
digest, so its own duplicates meet once. The filters then discard the groups
that the snapshot cannot hold; only the rest joins the snapshot's entries, and
the texts of both sides are compared byte by byte before they count as equal.

Null texts count as empty. Of equal texts the smallest ``doc_id`` stays; rows
that repeat the kept ``doc_id`` are all marked as kept. Null ids stay only where
the whole group has none. Different texts may share an id. Other columns of the
input are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import fuse_filter
from .common import attach, collapsed_text, content_hash, only_kept, read, stored, text_or_empty

# Digests that share one filter; a shard must fit in a task.
SHARD_KEYS = 50_000
MIN_SHARDS = 16
# Remainders of content hashes that a comparison of texts broadcasts, at most.
SLOTS = 1 << 20
FILTER_SCHEMA = "shard long, seed long, segment long, segments long, table binary"


@dataclass
class Snapshot:
    """Distinct texts already accepted: ``entries`` (text_sha256, keep_id, content,
    copies), ``filters`` (one row per shard) and the documents behind them."""

    entries: DataFrame
    filters: DataFrame
    documents: DataFrame
    shards: int


def digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, the SHA-256 of the collapsed text in lower-case hex, and ``content``,
    a quick hash of the text as it is, which tells documents with the same id apart."""
    return docs.select("doc_id", F.sha2(collapsed_text(), 256).alias("text_sha256"), content_hash().alias("content"))


def groups(digested: DataFrame) -> DataFrame:
    """One row per distinct digest: the document that stays and the copies."""
    return digested.groupBy("text_sha256").agg(
        F.min("doc_id").alias("keep_id"),
        F.coalesce(F.min_by("content", "doc_id"), F.min("content")).alias("content"),
        F.count("*").alias("copies"),
    )


def _with_shard(entries: DataFrame, shards: int) -> DataFrame:
    key = F.xxhash64("text_sha256")
    return entries.withColumn("key", key).withColumn("shard", F.pmod(key, F.lit(shards)))


def _shard_filter(rows: pd.DataFrame) -> pd.DataFrame:
    made = fuse_filter.build(rows["key"].to_numpy())
    return pd.DataFrame(
        {
            "shard": [rows["shard"].iloc[0]],
            "seed": [made.seed],
            "segment": [made.segment],
            "segments": [made.segments],
            "table": [made.table.tobytes()],
        }
    )


def build_snapshot(documents: DataFrame, entries: DataFrame, shards: int) -> Snapshot:
    """Snapshot over stored ``entries`` with its filters written once."""
    keyed = _with_shard(entries, shards).select("shard", "key")
    filters = stored(keyed.groupBy("shard").applyInPandas(_shard_filter, FILTER_SCHEMA), "fuse-filters")
    return Snapshot(entries, filters, documents, shards)


GROUP = ["text_sha256", "keep_id", "content", "copies"]


def _possible(incoming: pd.DataFrame, filters: pd.DataFrame) -> pd.DataFrame:
    if incoming.empty or filters.empty:
        return incoming.iloc[:0][GROUP]
    f = filters.iloc[0]
    seed, segment, segments = (int(f[c]) for c in ("seed", "segment", "segments"))
    known = fuse_filter.FuseFilter(seed, segment, segments, np.frombuffer(f["table"], np.uint8))
    return incoming[known.contains(incoming["key"].to_numpy())][GROUP]


def screened(incoming: DataFrame, snapshot: Snapshot) -> DataFrame:
    """The incoming groups that the snapshot's filters cannot rule out."""
    keyed = _with_shard(incoming, snapshot.shards)
    return (
        keyed.groupBy("shard")
        .cogroup(snapshot.filters.groupBy("shard"))
        .applyInPandas(_possible, "text_sha256 string, keep_id long, content long, copies long")
    )


def texts_of(copies: DataFrame, documents: DataFrame) -> DataFrame:
    """``text_sha256`` and the collapsed text of the documents that ``copies`` names by
    ``doc_id`` and ``content``. Others leave during the scan, unless their hash has a
    remainder in common with a copy's, so few texts are ever shuffled."""
    slots = copies.select(F.pmod("content", F.lit(SLOTS)).alias("slot")).distinct()
    texts = documents.select(F.col("doc_id").alias("id"), content_hash().alias("hash"), text_or_empty().alias("text"))
    likely = texts.withColumn("slot", F.pmod("hash", F.lit(SLOTS))).join(F.broadcast(slots), "slot", "left_semi")
    return likely.join(copies, F.expr("hash = content and id <=> doc_id")).select("text_sha256", collapsed_text().alias("text"))


def known_texts(incoming: DataFrame, documents: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Incoming groups whose text the snapshot holds, compared byte by byte:
    text_sha256, keep_id and content (the snapshot's document), stored and new copies."""
    pairs = stored(
        screened(incoming, snapshot)
        .withColumnsRenamed({"keep_id": "new_id", "content": "new_content", "copies": "new_copies"})
        .join(snapshot.entries, "text_sha256"),
        "candidate-copies",
    )
    new = pairs.select(F.col("new_id").alias("doc_id"), F.col("new_content").alias("content"), "text_sha256")
    old = pairs.select(F.col("keep_id").alias("doc_id"), "content", "text_sha256")
    equal = (
        texts_of(new, documents)
        .unionByName(texts_of(old, snapshot.documents))
        .groupBy("text_sha256")
        .agg(F.min("text").alias("low"), F.max("text").alias("high"))
        .where("low = high")
        .select("text_sha256")
    )
    return pairs.join(equal, "text_sha256")


def merged_groups(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The digests of all documents, and for each digest in the snapshot and in the
    batch the document that stays (keep_id, content) and the size of the whole group.

    The older half of the documents by id forms the snapshot, the newer half
    arrives as a batch, so a text in both keeps its older document.
    """
    middle = docs.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    incoming = F.coalesce(F.col("doc_id") > F.lit(middle), F.lit(True))
    rows = stored(digests(docs).withColumn("incoming", incoming), "text-digests")
    old = stored(groups(rows.where("not incoming")), "snapshot-entries")
    new = stored(groups(rows.where("incoming")), "incoming-groups")
    shards = max(MIN_SHARDS, -(-max(old.count(), new.count()) // SHARD_KEYS))
    both = stored(
        known_texts(new, docs, build_snapshot(docs, old, shards)).select(
            "text_sha256",
            F.struct("keep_id", "content").alias("known"),
            (F.col("copies") + F.col("new_copies")).alias("all_copies"),
        ),
        "known-texts",
    )
    merged = stored(
        old.withColumn("incoming", F.lit(False))
        .unionByName(new.withColumn("incoming", F.lit(True)))
        .join(both, "text_sha256", "left")
        .withColumn("stays", F.coalesce("known", F.struct("keep_id", "content")))
        .select("text_sha256", "incoming", "copies", "stays.*", F.coalesce("all_copies", "copies").alias("group_size")),
        "text-groups",
    )
    return rows, merged


def deduplicate(docs: DataFrame) -> DataFrame:
    """Which documents stay: doc_id, keep_id, group_size, kept, text_sha256."""
    rows, merged = merged_groups(docs)
    return attach(rows.drop("content"), merged, ["text_sha256", "incoming"], "copies").select(
        "doc_id",
        "keep_id",
        "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def distinct_documents(docs: DataFrame) -> DataFrame:
    """One document of each group with the same text, with its own columns."""
    return only_kept(docs, merged_groups(docs)[1].withColumnRenamed("keep_id", "doc_id"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents, one row per document."""
    return deduplicate(read(spark, folder, "documents"))
