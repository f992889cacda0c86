"""Near-duplicate embeddings by randomly rotated binary codes.

Vectors with the same label are linked when their cosine is at least ``THRESHOLD``.
A vector is rotated at random and reduced to the signs of its coordinates. Groups of
these bits are hash keys: similar vectors agree on most bits, so with enough groups
linked vectors share a key in one of them (all but ``MISSED`` of those right at the
threshold; closer ones more surely).

Two passes go over the keys. The first moves bits only: the share of bits in which two
vectors differ estimates their angle, and a vector stays under a key when its confidence
bound leaves a possible partner there. The second fetches the vectors that stay. The
code of one and the rotated other give an unbiased estimate of their cosine, once
divided by the stored correction factor (the inner product of the vector with its own
code). Pairs whose confidence bound stays below the threshold are dropped; the rest are
computed again exactly, in double precision.

Equal vectors are compared once. Keys with very many vectors are cut into blocks and
each pair of blocks is a separate piece of work. Pairs never leave their task: it
returns a link count per vector and a spanning forest of the links.

A vector that is null, zero or has null or non-finite parts, or whose label is null,
has no links. Repeated rows link with each other like any other equal vectors. So do
rows without a ``vec_id``; a component where no row has one has no id either, and all its
rows are kept.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import attach, components, read, stored

THRESHOLD = 0.93
MISSED = 0.001
# Vectors that a key holds on average, and at most in one block.
KEY_VECTORS = 32
BLOCK = 512
# Standard deviations of the estimate that the confidence bound covers.
SURE = 4.5
SEED = 11

LINKS = "id long, n long, other long"


def rotation(size: int, number: int) -> np.ndarray:
    """Random rotation ``number`` of vectors with ``size`` parts."""
    made, upper = np.linalg.qr(np.random.default_rng([SEED, size, number]).normal(size=(size, size)))
    return made * np.sign(np.diag(upper))


def tables_for(vectors: int) -> tuple[int, int]:
    """Bits of a key and number of keys for so many vectors with one label."""
    bits = max(4, math.ceil(math.log2(max(vectors, 1) / KEY_VECTORS + 1)))
    agree = (1 - math.acos(THRESHOLD) / math.pi) ** bits
    return bits, math.ceil(math.log(MISSED) / math.log(1 - agree))


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    wide = wide / np.abs(wide).max(1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def coded(vectors: np.ndarray, bits: int, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Signs under all rotations, correction factors, and the keys (vector x table)."""
    size, unit = vectors.shape[1], _unit(vectors)
    signs = np.hstack([unit @ rotation(size, i).T > 0 for i in range(-(-bits * tables // size))])
    code = np.where(signs[:, :size], 1, -1) / math.sqrt(size)
    factor = (code * (unit @ rotation(size, 0).T)).sum(1)
    keys = signs[:, : bits * tables].reshape(len(vectors), tables, bits) @ (1 << np.arange(bits, dtype=np.int64))
    return signs, factor, keys


def _parts(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[int, pd.DataFrame, np.ndarray]]:
    """Rows with vectors of one size, a thousand at a time, and these vectors."""
    for rows in batches:
        for size, same in rows.groupby(rows["embedding"].map(len)):
            for at in range(0, len(same), 1000):
                part = same.iloc[at : at + 1000]
                yield size, part, np.stack(part["embedding"].to_numpy())


def _bits_by_key(bits: int, tables: int):
    """One row per vector and table, with the signs under all rotations."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, part, vectors in _parts(batches):
            signs, _, keys = coded(vectors, bits, tables)
            once = pd.DataFrame(
                {"id": part["id"].to_numpy(), "label": part["label"].to_numpy(), "signs": [s.tobytes() for s in np.packbits(signs, axis=1)]}
            )
            yield once.loc[np.repeat(np.arange(len(part)), tables)].assign(
                size=size, table=np.tile(np.arange(tables), len(part)), key=keys.ravel()
            )

    return work


def _vectors_by_key(bits: int, tables: int):
    """One row per vector and each of its ``stays`` tables, with all that comparing it needs."""

    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for size, part, vectors in _parts(batches):
            signs, factors, keys = coded(vectors, bits, tables)
            once = pd.DataFrame(
                {
                    "id": part["id"].to_numpy(),
                    "label": part["label"].to_numpy(),
                    "copies": part["copies"].to_numpy(),
                    "vector": [v.astype(np.float32).tobytes() for v in vectors],
                    "code": [c.tobytes() for c in np.packbits(signs[:, :size], axis=1)],
                    "factor": factors,
                    "keys": [k.tobytes() for k in keys],
                }
            )
            row = np.repeat(np.arange(len(part)), part["stays"].map(len))
            table = np.concatenate(part["stays"].to_numpy())
            yield once.loc[row].assign(size=size, table=table, key=keys[row, table])

    return work


def _whole_groups(batches: Iterator[pd.DataFrame], by: list[str]) -> Iterator[pd.DataFrame]:
    """The sorted rows again, no group cut in two."""
    rest = None
    for rows in batches:
        rows = rows if rest is None else pd.concat([rest, rows], ignore_index=True)
        last = np.ones(len(rows), bool)
        for column in by:
            last &= rows[column].to_numpy() == rows[column].iloc[-1] if len(rows) else last
        if not last.all():
            yield rows[~last]
        rest = rows[last]
    if rest is not None and len(rest):
        yield rest


GROUP = ["label", "size", "table", "key", "low", "high"]


def _compared(compare):
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in _whole_groups(batches, GROUP):
            for _, same in rows.groupby("size"):
                yield compare(same)

    return work


def _pairs(rows: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of all pairs within each group of sorted rows, in turns of at most one pair a row."""
    columns = rows[GROUP].to_numpy()
    group = np.append(0, np.cumsum((columns[1:] != columns[:-1]).any(1)))
    block, single = rows["block"].to_numpy(), (rows["low"] == rows["high"]).to_numpy()
    for gap in range(1, int(np.bincount(group).max())):
        a = np.flatnonzero(group[:-gap] == group[gap:])
        a = a[single[a] | (block[a] != block[a + gap])]
        yield a, a + gap


def _possible(rows: pd.DataFrame) -> pd.DataFrame:
    """The rows that may be linked with another one of their group, judged by signs alone."""
    signs = np.frombuffer(b"".join(rows["signs"]), np.uint8).reshape(len(rows), -1)
    size, apart = 8 * signs.shape[1], math.acos(THRESHOLD) / math.pi
    most = size * apart + SURE * math.sqrt(size * apart * (1 - apart))
    stays = np.zeros(len(rows), bool)
    for a, b in _pairs(rows):
        near = np.bitwise_count(signs[a] ^ signs[b]).sum(1) <= most
        stays[a[near]] = stays[b[near]] = True
    return rows.loc[stays, ["id", "table"]]


def _links(rows: pd.DataFrame) -> pd.DataFrame:
    """Links between the vectors of each group of sorted rows."""
    size = int(rows["size"].iloc[0])
    exact = _unit(np.frombuffer(b"".join(rows["vector"]), np.float32).reshape(-1, size))
    codes = np.frombuffer(b"".join(rows["code"]), np.uint8).reshape(len(rows), -1)
    code = np.where(np.unpackbits(codes, axis=1, count=size), 1, -1).astype(np.float32)
    rotated = (exact @ rotation(size, 0).T).astype(np.float32)
    factor = rows["factor"].to_numpy()
    keys = np.frombuffer(b"".join(rows["keys"]), np.int64).reshape(len(rows), -1)
    table = rows["table"].to_numpy()
    # How far an estimate may fall short of the threshold for a pair right at it.
    short = SURE * math.sqrt(1 - THRESHOLD**2) * np.sqrt(np.maximum(1 - factor**2, 0)) / factor / math.sqrt(max(size - 1, 1))
    found = []
    for a, b in _pairs(rows):
        estimate = np.einsum("ij,ij->i", rotated[a], code[b]) / (factor[b] * math.sqrt(size))
        near = estimate >= THRESHOLD - short[b]
        a, b = a[near], b[near]
        linked = np.einsum("ij,ij->i", exact[a], exact[b]) >= THRESHOLD
        a, b = a[linked], b[linked]
        # A pair counts in the first table where its keys agree.
        earlier = np.arange(keys.shape[1]) < table[a][:, None]
        first = ~((keys[a] == keys[b]) & earlier).any(1)
        found.append((a[first], b[first]))
    a = np.concatenate([x for x, _ in found]) if found else np.array([], int)
    b = np.concatenate([x for _, x in found]) if found else np.array([], int)
    ids, copies = rows["id"].to_numpy(), rows["copies"].to_numpy()
    counts = np.bincount(a, copies[b], len(rows)) + np.bincount(b, copies[a], len(rows))
    root = np.arange(len(rows))
    while (root[a] != root[b]).any():
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        root = root[root]
    some = counts > 0
    return pd.DataFrame({"id": ids[some], "n": counts[some].astype(np.int64), "other": ids[root[some]]})


def _within_keys(keyed: DataFrame, compare, schema: str) -> DataFrame:
    """``compare`` applied to the rows of each key, or of each pair of blocks of a large one."""
    key = ["label", "size", "table", "key"]
    large = stored(keyed.groupBy(*key).count().where(F.col("count") > BLOCK), "large-keys")
    blocks = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
    pieces = (
        keyed.join(large, key, "left")
        .withColumn("blocks", blocks)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")))
        .withColumn("with", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .withColumn("low", F.least("block", "with"))
        .withColumn("high", F.greatest("block", "with"))
        .drop("count", "blocks", "with")
    )
    return pieces.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInPandas(_compared(compare), schema)


def links(distinct: DataFrame, most: int) -> DataFrame:
    """Partial link counts ``n`` of vectors ``id``, each with another vector of its component.

    ``distinct`` has id, label, embedding and copies; no label has more than ``most`` rows.
    """
    bits, tables = tables_for(most)
    signs = "id long, label long, signs binary, size long, table long, key long"
    keyed = stored(distinct.select("id", "label", "embedding").mapInPandas(_bits_by_key(bits, tables), signs), "binary-codes")
    possible = _within_keys(keyed, _possible, "id long, table long").groupBy("id").agg(F.collect_set("table").alias("stays"))
    near = distinct.join(stored(possible, "possible-links"), "id")
    vectors = "id long, label long, copies long, vector binary, code binary, factor double, keys binary, size long, table long, key long"
    return _within_keys(stored(near.mapInPandas(_vectors_by_key(bits, tables), vectors), "near-vectors"), _links, LINKS)


def linked(vectors: DataFrame) -> DataFrame:
    """vec_id, n_links, component_id and kept of every vector."""
    usable = F.coalesce(
        F.expr(
            "label is not null and exists(embedding, x -> x != 0) and "
            "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
        ),
        F.lit(False),
    )
    hashes = (F.xxhash64("embedding").alias("h1"), F.xxhash64("embedding", F.lit(SEED)).alias("h2"))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), "embedding", usable.alias("usable"), *hashes)
    classes = stored(
        rows.where("usable")
        .groupBy("label", "h1", "h2")
        .agg(F.min("vec_id").alias("vec_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
        # Vectors are compared under numbers of their own: a vec_id may be missing or repeated.
        .withColumn("id", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    most = classes.groupBy("label").count().agg(F.max("count")).first()[0] or 0
    found = stored(links(classes.select("id", "label", "embedding", "copies"), most), "vector-links")
    joined = components(found.select(F.col("id").alias("a"), F.col("other").alias("b")))
    counts = found.groupBy("id").agg(F.sum("n").alias("n"))
    members = stored(
        classes.drop("embedding")
        .join(counts, "id", "left")
        .join(joined.withColumnRenamed("node", "id"), "id", "left")
        .select(
            "label",
            "h1",
            "h2",
            "copies",
            (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            "vec_id",
            F.coalesce("component", "id").alias("component"),
        ),
        "linked-vectors",
    )
    named = stored(
        members.groupBy("component").agg(F.min("vec_id").alias("component_id"), F.count("*").alias("members")), "vector-components"
    )
    told = stored(attach(members.drop("vec_id"), named, ["component"], "members").drop("component", "members"), "named-vectors")
    keyed = stored(rows.drop("embedding"), "vector-keys")
    alone = keyed.where("not usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return (
        attach(keyed.where("usable"), told, ["label", "h1", "h2"], "copies")
        .select("vec_id", "n_links", "component_id")
        .unionByName(alone)
        .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
    )


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates among all embeddings."""
    return linked(read(spark, folder, "embeddings"))
