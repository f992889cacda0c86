"""Prefix trie of rebuilt conversations, without building their texts.

A conversation is rebuilt as the first turns of its group's first conversation, followed
by its own turns after as many. Conversations that start with the same turns share a node
of the trie, which tells how much text a cache of shared prefixes would save.

A sequence of turns has a fingerprint that composes like a monoid: the sum of each turn's
print times a power for its position, modulo four primes. Prefix sums over every stored
conversation give the products of all its heads; the product of a rebuilt prefix is that
of the group's head plus the shifted difference of two own ones. So only numbers move,
and long conversations are summed over many tasks. Prefixes with equal fingerprints are
one node only if they also agree in the prefix before the last turn, and turns with equal
prints only if their stored role and text are equal; otherwise everything is repeated with
other prints.

Sums over a subtree take one pass, however deep the trie is. A conversation owns the nodes
of which it is the smallest member, and these are always the last ones on its path. Each
member of a node therefore adds the bytes of its turns from there to its first own node,
which are those that others also hold, and a leaf if it owns one.

Turns are ordered by ``turn``, null first, and then by print. Null roles and texts count as
empty, repeated rows as turns of their own. Rows without a ``conv_id`` belong to no
conversation and are left out; other columns are ignored. An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import with_positions, with_prefix_sums
from .common import attach, read, stored

GROUP = 5  # conversations that may start with the same stored turns
HEADS = 9  # numbers of turns, from 0, that a rebuilt conversation may take from the group's first

# Primes below 2**31, so that products fit in 64 bits, and the base whose powers weigh the turns.
PRIMES = (2147483647, 2147483629, 2147483587, 2147483579)
BASE = 1_000_003
PRINTS = [f"print{i}" for i in range(len(PRIMES))]
NODE = ["depth", "low", "high"]


def _power(position: str, prime: int) -> Column:
    """``BASE`` to the power of a position below 2**36, looked up by its digits to base 64."""
    factors = []
    for digit in range(6):
        table = ", ".join(f"{pow(BASE, i << 6 * digit, prime)}L" for i in range(64))
        factors.append(f"array({table})[cast((shiftright({position}, {6 * digit}) & 63) as int)]")
    product = factors[0]
    for factor in factors[1:]:
        product = f"({product} * {factor} % {prime})"
    return F.expr(product)


def printed_turns(conversations: DataFrame, seed: int) -> DataFrame:
    """Every turn with its print, four numbers of 30 bits, beside role and text."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    hashes = [F.xxhash64(F.lit(2 * seed + i), role, text) for i in range(2)]
    return conversations.where("conv_id is not null").select(
        "conv_id",
        "turn",
        role.alias("role"),
        text.alias("text"),
        *[F.shiftright(hashes[i // 2], i % 2 * 32).bitwiseAND((1 << 30) - 1).alias(p) for i, p in enumerate(PRINTS)],
    )


def prints_differ(turns: DataFrame) -> bool:
    """Whether two stored turns share a print but not the role and text."""
    repeated = turns.groupBy(*PRINTS).count().where("count > 1")
    same = turns.join(repeated, PRINTS, "left_semi").groupBy(*PRINTS)
    stored_turn = F.struct("role", "text")
    return not same.agg(F.min(stored_turn).alias("low"), F.max(stored_turn).alias("high")).where("low != high").isEmpty()


def head_products(turns: DataFrame) -> DataFrame:
    """Per turn its ``position`` in the conversation and the products of the turns before it
    (``up``) and up to it (``at``): four sums and the bytes of text."""
    rows = turns.select("conv_id", "turn", *PRINTS, F.octet_length("text").cast("long").alias("bytes"))
    rows = with_positions(rows, ["turn", *PRINTS], ["conv_id"], "position", "turns")
    rows = rows.withColumns({p: F.col(p) * _power("position", prime) % prime for p, prime in zip(PRINTS, PRIMES)})
    rows = with_prefix_sums(rows, ["position"], [*PRINTS, "bytes"], ["conv_id"])
    up = [(F.col(f"{p}_before") % prime).alias(p) for p, prime in zip(PRINTS, PRIMES)]
    at = [((F.col(f"{p}_before") + F.col(p)) % prime).alias(p) for p, prime in zip(PRINTS, PRIMES)]
    return rows.select(
        "conv_id",
        "position",
        "turns",
        F.struct(*up, F.col("bytes_before").alias("bytes")).alias("up"),
        F.struct(*at, (F.col("bytes_before") + F.col("bytes")).alias("bytes")).alias("at"),
    )


def _composed(own: str) -> Column:
    """The product of the head ``start`` and the own turns after ``skipped`` up to ``own``,
    which move ``shift`` positions forward."""
    parts = []
    for p, prime in zip(PRINTS, PRIMES):
        back = ", ".join(f"{pow(BASE, -i, prime)}L" for i in range(HEADS))
        suffix = f"({own}.{p} - skipped.{p} + {prime}) % {prime} * array({back})[shift]"
        parts.append(F.expr(f"(start.{p} + {suffix}) % {prime}").alias(p))
    return F.struct(*parts, F.expr(f"start.bytes + {own}.bytes - skipped.bytes").alias("bytes"))


def rebuilt_prefixes(products: DataFrame) -> DataFrame:
    """A row for each rebuilt conversation and number of its first turns (``depth``), with
    the fingerprint of these turns (``low``, ``high``), that of all but the last, and the
    bytes of text before the last one (``before``). ``total`` has the bytes of all turns."""
    nothing = F.struct(*[F.lit(0).cast("long").alias(c) for c in (*PRINTS, "bytes")])
    first = F.when(F.col("position") < HEADS, F.struct("position", "at"))
    heads = products.groupBy("conv_id").agg(
        F.max("turns").alias("turns"),
        F.max("at.bytes").alias("bytes"),
        F.concat(F.array(nothing), F.sort_array(F.collect_list(first))["at"]).alias("head"),
    )
    group = heads.select(F.col("conv_id").alias("group"), F.col("turns").alias("stored"), F.col("head").alias("shared"))
    plans = stored(
        heads.withColumn("group", F.expr(f"conv_id - conv_id % {GROUP}"))
        .join(group, "group", "left")
        .withColumn("own", F.crc32(F.col("conv_id").cast("string").cast("binary")) % HEADS)
        .withColumn("taken", F.expr("cast(least(own, coalesce(stored, 0)) as int)"))
        .withColumn("shared", F.coalesce("shared", F.array(nothing)))
        .select(
            "conv_id",
            "own",
            "taken",
            (F.col("own") - F.col("taken")).cast("int").alias("shift"),
            F.expr("taken + greatest(turns - own, 0)").alias("length"),
            F.expr("shared[taken]").alias("start"),
            F.expr("get(head, cast(own as int))").alias("skipped"),
            F.expr("shared[taken].bytes + coalesce(bytes - get(head, cast(own as int)).bytes, 0)").alias("total"),
            "shared",
        ),
        "rebuilding-plans",
    )
    taken = plans.selectExpr(
        "conv_id", "length", "total",
        "inline(transform(sequence(0, taken), d -> struct(cast(d as long) as depth, shared[d] as at, shared[greatest(d - 1, 0)] as up)))",
    )
    own = (
        products.join(plans.drop("shared"), "conv_id")
        .where("position > own")
        .select("conv_id", "length", "total", F.expr("position - shift").alias("depth"), _composed("at").alias("at"), _composed("up").alias("up"))
    )
    halves = {
        name: F.expr(f"{side}.{a} * {1 << 31} + {side}.{b}")
        for side, names in (("at", ("low", "high")), ("up", ("low_before", "high_before")))
        for name, (a, b) in zip(names, (PRINTS[:2], PRINTS[2:]))
    }
    rows = taken.unionByName(own).withColumns(halves)
    return rows.select("conv_id", "length", "total", *NODE, "low_before", "high_before", F.col("up.bytes").alias("before"))


def _pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The sorted ids of each node, joined by commas, in pieces of a batch."""
    for rows in batches:
        ids = rows.assign(ids=rows["conv_id"].astype(str)).groupby(NODE, sort=False)
        yield ids.agg(conv_id=("conv_id", "first"), ids=("ids", ",".join)).reset_index()


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """SHA-256 of each node's pieces in order; holds one batch at a time."""
    node, digest = None, None
    for rows in batches:
        done = []
        for *key, ids in rows[[*NODE, "ids"]].itertuples(index=False):
            if key == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = key, hashlib.sha256(ids.encode())
        yield pd.DataFrame(done, columns=[*NODE, "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=[*NODE, "ends_sha256"])


def end_digests(rows: DataFrame) -> DataFrame:
    """Per node the SHA-256 of the ids of the conversations that end there. The ids of a
    popular node are joined in many tasks; one task then reads their few long pieces."""
    node = "depth long, low long, high long, "
    ends = rows.where("depth = length").select(*NODE, "conv_id")
    pieces = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    pieces = pieces.mapInPandas(_pieces, node + "conv_id long, ids string")
    return pieces.repartition(*NODE).sortWithinPartitions(*NODE, "conv_id").mapInPandas(_hashed, node + "ends_sha256 string")


def prefix_trie(conversations: DataFrame, seed: int = 0) -> DataFrame:
    """One row per node: its smallest member ``conv_id``, ``depth``, the parent's smallest
    member, members, children, leaves below, bytes saved below, and a digest of its ends."""
    turns = printed_turns(conversations, seed)
    rows = stored(rebuilt_prefixes(stored(head_products(turns), "turn-products")), "rebuilt-prefixes")
    nodes = stored(
        rows.groupBy(*NODE).agg(
            F.min("conv_id").alias("conv_id"),
            F.count("*").alias("n_convs"),
            F.count_if(F.col("depth") == F.col("length")).alias("n_ends"),
            F.min("before").alias("before"),
            F.min(F.struct("low_before", "high_before")).alias("up"),
            F.max(F.struct("low_before", "high_before")).alias("other_up"),
        ),
        "prefix-nodes",
    )
    if prints_differ(turns) or not nodes.where("up != other_up").isEmpty():
        return prefix_trie(conversations, seed + 1)

    owners = nodes.groupBy("conv_id").agg(
        F.min("depth").alias("first_own"),
        F.min_by("before", "depth").alias("shared_bytes"),
        F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).alias("leaf"),
    )
    below = (
        rows.join(owners, "conv_id", "left")
        .withColumn("saved", F.expr("coalesce(shared_bytes, total) - before"))
        .groupBy(*NODE)
        .agg(
            F.sum(F.coalesce("leaf", F.lit(0).cast("long"))).alias("n_leaves"),
            F.sum(F.expr("if(depth < coalesce(first_own, length + 1), saved, 0)")).alias("saved_tokens"),
        )
    )
    upwards = nodes.where("depth > 0").select(
        (F.col("depth") - 1).alias("depth"), F.col("up.low_before").alias("low"), F.col("up.high_before").alias("high"),
        F.struct(*NODE).alias("child"),
    )
    children = upwards.groupBy(*NODE).agg(F.count("*").alias("n_children"))
    parents = attach(upwards, nodes.select(*NODE, "conv_id").join(children, NODE), NODE, "n_children")
    parents = parents.select("child.*", F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(below, NODE)
        .join(children, NODE, "left")
        .join(parents, NODE, "left")
        .join(end_digests(rows), NODE, "left")
        .select(
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            F.coalesce("n_children", F.lit(0).cast("long")).alias("n_children"),
            "n_leaves",
            "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )


def shared_prefixes(spark: SparkSession, folder: str) -> DataFrame:
    """The prefix trie of all rebuilt conversations."""
    return prefix_trie(read(spark, folder, "conversations"))
