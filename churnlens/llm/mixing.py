"""Mixing document sources to target weights by min-cost flow.

A document may belong to several sources. Documents are summed by membership
pattern, and a small flow network routes each pattern's words to the quotas of its
sources. Reading a pattern once is free, a second and a third time cost more and
more, so texts repeat only where a quota cannot be met otherwise. The flow says how
many words a pattern gives; whole documents are then chosen by a seeded hash: all of
the pattern as often as it fits, and one more time the documents that come first in
hash order, up to the words still missing.

The network has one node per pattern and source: its size is that of the list of
sources, not of the documents, and only its sums reach the driver.

Null texts have size 0 and are never taken; null sources form a source of their own.
Repeated rows count as further documents. Runs on the same rows give the same mix,
however they are partitioned.
"""

from __future__ import annotations

import json
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, stored, word_count

MAX_REPEATS = 3
# Cost per word of the first, second and third reading.
REPEAT_COSTS = (0, 1, 3)
SEED = 2025
# Documents of one pattern among which the last words are sought one by one.
FINE_DOCS = 4_000
# Bits of the hash order, and bits by which one pass narrows the place where a quota is met.
HASH_BITS, STEP_BITS = 56, 8


def source_targets(sizes: dict[str | None, int], weights: tuple[int, ...] = (1, 2, 3)) -> dict[str | None, float]:
    """Words wanted from each source: the sources in code point order, null last,
    share the sum of all sizes by the repeating weights. None gets more than
    ``MAX_REPEATS`` times its size; what exceeds that is shared again by weight."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    left, open_sources, targets = float(sum(sizes.values())), set(order), {}
    while open_sources:
        unit = left / sum(weight[s] for s in open_sources)
        full = {s for s in open_sources if unit * weight[s] > MAX_REPEATS * sizes[s]}
        if not full:
            return targets | {s: unit * weight[s] for s in open_sources}
        targets |= {s: float(MAX_REPEATS * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_sources -= full
    return targets


def route(patterns: dict[str, int], members: dict[str, list], quotas: dict[str | None, int]) -> dict[str, int]:
    """Words that each pattern gives, at the least cost of repetition, so that the
    quotas are met as far as the patterns of each source allow.

    Successive cheapest paths: one that raises a pattern's reading, and may move
    words of other patterns between their sources to make room for it.
    """
    given = dict.fromkeys(patterns, 0)
    flow = {(p, s): 0 for p in patterns for s in members[p]}
    open_quota = dict(quotas)
    for cost in range(MAX_REPEATS):  # costs rise with each reading, so the readings fill up in turn
        for start in patterns:
            while (spare := (cost + 1) * patterns[start] - given[start]) > 0:
                came: dict = {("pattern", start): None}
                queue, end = [("pattern", start)], None
                for kind, node in queue:
                    if kind == "source" and open_quota[node] > 0:
                        end = (kind, node)
                        break
                    following = (
                        [("source", s) for s in members[node]]
                        if kind == "pattern"
                        else [("pattern", p) for (p, s), words in flow.items() if s == node and words > 0]
                    )
                    for step in following:
                        if step not in came:
                            came[step] = (kind, node)
                            queue.append(step)
                if end is None:
                    break
                path = [end]
                while came[path[-1]] is not None:
                    path.append(came[path[-1]])
                path.reverse()  # pattern, source, pattern, source ...
                back = [(path[i + 1][1], path[i][1]) for i in range(1, len(path) - 1, 2)]
                words = min([spare, open_quota[end[1]], *(flow[edge] for edge in back)])
                for i in range(0, len(path), 2):
                    flow[path[i][1], path[i + 1][1]] += words
                for edge in back:
                    flow[edge] -= words
                given[start] += words
                open_quota[end[1]] -= words
    return given


@dataclass
class _Place:
    """Where a pattern's extra reading stops: documents whose hash lies before
    ``low`` are taken, those up to ``high`` are tried one by one for ``missing`` words."""

    repeats: int
    missing: int
    slack: int  # words that may stay missing rather than repeat a document for them
    low: int = 0
    bits: int = 0  # leading bits of ``low`` that are settled

    @property
    def high(self) -> int:
        return self.low + (1 << (HASH_BITS - self.bits))


def _narrow(sized: DataFrame, places: dict[str, _Place], counts: dict[str, int]) -> None:
    """Settle more bits of each place until few documents are left around it."""
    wide = {p for p, n in counts.items() if n > FINE_DOCS and places[p].missing > 0}
    while wide:
        now = _place_table(sized.sparkSession, {p: places[p] for p in wide})
        inside = sized.join(F.broadcast(now), "pattern").where("place >= low and place < high")
        step = F.expr(f"shiftright(place - low, cast({HASH_BITS - STEP_BITS} - bits as int))")
        sums = inside.groupBy("pattern", step.alias("step")).agg(F.sum("size").alias("words"), F.count("*").alias("docs"))
        found = sums.orderBy("pattern", "step").collect()  # at most 2^STEP_BITS rows for each pattern
        for pattern in list(wide):
            place = places[pattern]
            start, bits = place.low, place.bits + STEP_BITS
            for row in (r for r in found if r["pattern"] == pattern):
                place.low = start + (row["step"] << (HASH_BITS - bits))
                if row["words"] > place.missing:
                    break
                place.missing -= row["words"]
            place.bits = bits
            if row["docs"] <= FINE_DOCS or bits >= HASH_BITS:
                wide.discard(pattern)


def _place_table(spark: SparkSession, places: dict[str, _Place]) -> DataFrame:
    rows = [(p, x.repeats, x.missing, x.slack, x.low, x.high, x.bits) for p, x in places.items()]
    return spark.createDataFrame(rows, "pattern string, repeats long, missing long, slack long, low long, high long, bits long")


def _first_fit(docs: pd.DataFrame) -> pd.DataFrame:
    """Take each document, in hash order, that still fits, and again if much is
    still missing; then one more if that comes closer to the words wanted."""
    docs = docs.sort_values(["place", "doc_id", "size"], ignore_index=True)
    missing, slack = int(docs["missing"].iloc[0]), int(docs["slack"].iloc[0])
    repeats, sizes = docs["repeats"].tolist(), docs["size"].tolist()
    for _ in range(MAX_REPEATS - repeats[0]):
        for i, size in enumerate(sizes):
            if 0 < size <= missing:
                missing -= size
                repeats[i] += 1
        if missing <= slack:
            break
    rest = [(size, i) for i, size in enumerate(sizes) if size and repeats[i] < MAX_REPEATS]
    if rest and abs(min(rest)[0] - missing) < missing:
        repeats[min(rest)[1]] += 1
    return docs.assign(repeats=repeats)


def mixed(sized: DataFrame, targets) -> DataFrame:
    """How often the mix takes each document.

    ``sized`` is a stored table with doc_id, size (words) and sources (array).
    ``targets`` maps the size of every source to the words wanted from it. Returns
    doc_id, size, sources and ``repeats``.
    """
    pattern = F.to_json(F.array_sort("sources"), {"ignoreNullFields": "false"}).alias("pattern")
    place = F.shiftrightunsigned(F.xxhash64("doc_id", "size", F.lit(SEED)), 64 - HASH_BITS).alias("place")
    placed = sized.select("*", pattern, place)
    sums = placed.groupBy("pattern").agg(F.sum("size").alias("size"), F.count("*").alias("docs")).collect()
    words = {r["pattern"]: r["size"] for r in sorted(sums, key=lambda r: r["pattern"])}
    members = {p: json.loads(p) for p in words}
    sizes: dict = {}
    for p, size in words.items():
        for s in members[p]:
            sizes[s] = sizes.get(s, 0) + size
    given = route(words, members, {s: round(t) for s, t in targets(sizes).items()})
    places = {p: _Place(*(divmod(given[p], words[p]) if words[p] else (0, 0)), given[p] // 500) for p in words}
    _narrow(placed, places, {r["pattern"]: r["docs"] for r in sums})
    told = placed.join(F.broadcast(_place_table(sized.sparkSession, places)), "pattern")
    fine = "missing > 0 and place >= low and place < high"
    columns = [*sized.columns, "repeats"]
    tried = told.where(fine).groupBy("pattern").applyInPandas(_first_fit, told.schema)
    taken = F.expr("repeats + if(place < low, 1, 0)").alias("repeats")
    return told.where(f"not ({fine})").select(*sized.columns, taken).unionByName(tried.select(*columns))


def _sized(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", word_count().alias("size"), F.array("source").alias("sources")), "document-sizes")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: how many words each document gives, and its
    source's size and target."""
    sized = _sized(read(spark, folder, "documents"))
    totals = sized.groupBy(F.col("sources")[0].alias("source")).agg(F.sum("size").alias("size")).collect()
    sizes = {r["source"]: r["size"] for r in totals}
    targets = source_targets(sizes)
    table = spark.createDataFrame([(s, sizes[s], targets[s]) for s in sizes], "source string, source_size long, target double")
    mix = mixed(sized, source_targets)
    return mix.join(F.broadcast(table), F.col("sources")[0].eqNullSafe(table["source"])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("repeats")).alias("taken")
    )


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix with their own columns, as many rows as the mix
    reads each document."""
    repeats = mixed(_sized(docs), source_targets).where("repeats > 0")
    repeats = repeats.groupBy(F.col("doc_id").alias("__id")).agg(F.max("repeats").alias("__n"))
    rows = docs.join(repeats, docs["doc_id"].eqNullSafe(repeats["__id"]))
    return rows.withColumn("__copy", F.explode(F.expr("sequence(1L, __n)"))).select(*[docs[c] for c in docs.columns])
