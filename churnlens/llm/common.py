"""Helpers shared by the corpus operators: text columns, written intermediate
tables, joins that survive a hot key, and connected components."""

from __future__ import annotations

import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_root

# ASCII white space: the characters that separate words.
SPACE_RUN = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"

# A key counts as hot when it holds more than 1 / HOT_SHARE of all rows, so at
# most HOT_SHARE keys can be hot, however large the table is.
HOT_SHARE = 1000


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this package to the executors, once per application, so that its Python
    functions run there without being installed."""
    context = spark.sparkContext
    if context.applicationId not in _SHIPPED:
        package = Path(__file__).parents[1]
        archive = f"{tempfile.mkdtemp(prefix='package-')}/{package.name}.zip"  # Spark serves it from the driver
        with zipfile.ZipFile(archive, "w") as target:
            for file in sorted(package.rglob("*.py")):
                target.write(file, file.relative_to(package.parent))
        context.addPyFile(archive)
        _SHIPPED.add(context.applicationId)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """An input table. Also makes this package known to the tasks that work on it."""
    ship_package(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def collapsed_text(column: str = "text") -> Column:
    """The text with every run of white space replaced by one space."""
    return F.regexp_replace(text_or_empty(column), SPACE_RUN, " ")


def content_hash(column: str = "text") -> Column:
    """A 64-bit hash of the text as it is."""
    return F.xxhash64(text_or_empty(column))


def word_count(column: str = "text") -> Column:
    return F.regexp_count(text_or_empty(column), F.lit(WORD)).cast("long")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then start from the written rows: nothing is computed twice and
    a lost executor costs a re-read.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def attach(rows: DataFrame, groups: DataFrame, keys: list[str], size: str) -> DataFrame:
    """Inner join of ``rows`` with ``groups``, which is unique on ``keys`` and
    holds in ``size`` how many rows each key has.

    The keys too large for one task are joined by broadcast: there are at most
    ``HOT_SHARE`` of them. All others take an ordinary join. ``rows`` is read
    twice, so it should be a stored table.
    """
    limit = max(rows.count() // HOT_SHARE, 1)
    hot = F.broadcast(groups.where(F.col(size) > limit))
    return (
        rows.join(hot, keys)
        .unionByName(
            rows.join(F.broadcast(groups.where(F.col(size) > limit).select(*keys)), keys, "left_anti")
            .join(groups.where(F.col(size) <= limit), keys)
        )
    )


def only_kept(docs: DataFrame, kept: DataFrame) -> DataFrame:
    """The documents that ``kept`` names by ``doc_id`` and ``content`` (their
    ``content_hash``), each once. The hash tells documents apart that share an id or
    have none."""
    kept = kept.select(F.col("doc_id").alias("__kept_id"), F.col("content").alias("__kept_content"))
    rows = docs.withColumn("__content", content_hash())
    same = rows["doc_id"].eqNullSafe(kept["__kept_id"]) & (rows["__content"] == kept["__kept_content"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "__content"]).drop("__content")


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph given as edges ``a``, ``b``.

    Returns ``node`` and ``component``, the smallest node of its component, for
    every node that has an edge to another one. Alternates two steps until no
    edge changes: every node passes the smallest neighbour to its larger
    neighbours, then to its smaller ones. Components become stars around their
    smallest node in a number of rounds that grows with the logarithm of the
    longest path. Each step's minima are checkpointed, so a node with very many
    edges is only a skewed side of a join, which Spark splits.
    """
    edges = checkpointed(
        edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = checkpointed(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low")))
        edges = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        edges = checkpointed(edges)
        low = checkpointed(edges.groupBy("a").agg(F.min("b").alias("low")))
        edges = (
            edges.join(low, "a")
            .where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
            .unionByName(low.select("a", F.col("low").alias("b")))
            .distinct()
        )
        edges = checkpointed(edges)
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if tuple(row) == state:
            break
        state = tuple(row)
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    )
