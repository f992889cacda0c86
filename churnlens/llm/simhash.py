"""Near-duplicate documents by SimHash fingerprints and Golay-code fuzzy keys.

A text's fingerprint has one bit for each bit of its shingles' 64-bit hashes,
set where more than half of the hashes have it set. Two documents are linked
when their fingerprints differ in at most ``MAX_BITS`` (2) bits.

Links are found without comparing all pairs. A fingerprint is cut into three
segments of up to 23 bits. Two differing bits leave at least one segment
untouched, and the segment after it has at most two of them. The perfect binary
Golay code of length 23 gives that neighbour several keys: the code words nearest
to it and to its one-bit variants. Segments two bits apart have such a variant in
common, hence also a key. So linked fingerprints share an exact segment together
with a fuzzy key of the next; what shares one is verified by counting bits.

Keys shared by very many fingerprints are resolved without pairs: two values at
most two bits apart have a common value at most one bit from both, and everything
within one bit of a value is linked anyway.

Null texts count as empty; a text without words has fingerprint zero and is linked
like any other. Documents without ``doc_id`` are linked too, and a component of such
documents alone has a null id. Repeated rows stay repeated; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from .common import attach, components, content_hash, only_kept, read, stored, text_or_empty

SHINGLE_WORDS = 3
HASH_SEED = 42
MAX_BITS = 2
# Keys with more distinct fingerprints than this are resolved by one-bit variants.
CROWD = 32

# (lowest bit, bits) of the three segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
# Generator polynomial of the Golay code: x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR = 0b110001110101


def fingerprint(text: str, width: int = SHINGLE_WORDS) -> bytes:
    """The eight bytes of a text's fingerprint, highest bit first."""
    words = text.encode().lower().split()
    if not words:
        return bytes(8)
    joined = b" ".join(words)
    ends = list(accumulate((len(w) + 1 for w in words), initial=0))
    last = ends[width:] or ends[-1:]
    hashes = np.array([xxh64_intdigest(joined[a : b - 1], HASH_SEED) for a, b in zip(ends, last)], ">u8")
    bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(hashes)).tobytes()


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, a hash of the text (``content``) and the fingerprint as a signed 64-bit number."""

    def made(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            prints = b"".join(fingerprint(t, width) for t in rows["text"])
            yield rows[["doc_id", "content"]].assign(print=np.frombuffer(prints, ">i8").astype(np.int64))

    texts = docs.select("doc_id", content_hash().alias("content"), text_or_empty().alias("text"))
    return texts.mapInPandas(made, "doc_id long, content long, print long")


def _remainder(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit polynomials by the generator, 11 bits."""
    words = words.copy()
    for bit in range(22, 10, -1):
        words ^= ((words >> bit) & 1) * (GENERATOR << (bit - 11))
    return words


def _nearest_errors() -> np.ndarray:
    """By remainder, the up to three wrong bits that separate a word from its code word."""
    one = 1 << np.arange(23)
    errors = np.unique((np.append(one, 0)[:, None, None] | np.append(one, 0)[:, None] | np.append(one, 0)).ravel())
    table = np.zeros(2048, np.int64)
    table[_remainder(errors)] = errors
    return table


_ERRORS = _nearest_errors()


def fuzzy_indexes(segments: np.ndarray) -> np.ndarray:
    """For each 23-bit segment, the numbers (12 bits) of the code words nearest to
    it and to its 23 one-bit variants: one or six different ones."""
    near = segments[:, None] ^ np.append(0, 1 << np.arange(23))
    return (near ^ _ERRORS[_remainder(near)]) >> 11


def keys(prints: np.ndarray) -> list[np.ndarray]:
    """The join keys of each fingerprint."""
    unsigned = prints.astype(np.int64).view(np.uint64)
    parts = [((unsigned >> np.uint64(low)) & np.uint64((1 << bits) - 1)).astype(np.int64) for low, bits in SEGMENTS]
    every = [
        (exact[:, None] << 14) | (fuzzy_indexes(parts[(n + 1) % 3]) << 2) | n for n, exact in enumerate(parts)
    ]
    every = np.sort(np.hstack(every), axis=1)
    fresh = np.diff(every, axis=1, prepend=-1) != 0
    return [row[new] for row, new in zip(every, fresh)]


def _keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        found = keys(rows["print"].to_numpy())
        yield rows.loc[rows.index.repeat([len(k) for k in found])].assign(key=np.concatenate([*found, np.array([], int)]))


def links(distinct: DataFrame) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints at most two bits apart.

    ``distinct`` has each fingerprint once, in ``print``.
    """
    keyed = stored(distinct.select("print").mapInPandas(_keyed, "print long, key long"), "fuzzy-keys")
    sizes = stored(keyed.groupBy("key").count().where("count > 1"), "fuzzy-key-sizes")
    near = F.expr(
        f"flatten(transform(l, x -> transform(filter(l, y -> y < x and bit_count(x ^ y) <= {MAX_BITS}), "
        "y -> struct(x as a, y as b))))"
    )
    small = (
        keyed.join(sizes.where(f"count <= {CROWD}").select("key"), "key")
        .groupBy("key")
        .agg(F.collect_list("print").alias("l"))
        .select(F.explode(near).alias("edge"))
        .select("edge.a", "edge.b")
    )
    crowded = keyed.join(sizes.where(f"count > {CROWD}").select("key"), "key", "left_semi").select("print").distinct()
    centre = F.expr("explode(concat(array(print), transform(sequence(0, 63), i -> print ^ shiftleft(1L, i))))")
    large = (
        crowded.select("print", centre.alias("centre"))
        .groupBy("centre")
        .agg(F.array_sort(F.collect_list("print")).alias("l"))  # at most 65 are so near to one value
        .where("size(l) > 1")
        .select(F.explode(F.expr("slice(l, 2, size(l))")).alias("a"), F.col("l")[0].alias("b"))
    )
    return small.unionByName(large).distinct()


def _with_components(rows: DataFrame) -> DataFrame:
    """Stored ``rows`` with their component: its smallest fingerprint (``root``) and
    smallest ``doc_id`` (``component_id``)."""
    distinct = stored(rows.groupBy("print").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies")), "distinct-fingerprints")
    joined = components(links(distinct)).withColumnsRenamed({"node": "print", "component": "root"})
    rooted = stored(
        distinct.join(joined, "print", "left").withColumn("root", F.coalesce("root", "print")), "fingerprint-components"
    )
    smallest = stored(
        rooted.groupBy("root").agg(F.min("id").alias("component_id"), F.count("*").alias("prints")), "component-ids"
    )
    named = stored(attach(rooted.drop("id"), smallest, ["root"], "prints").drop("prints"), "named-fingerprints")
    return attach(rows, named, ["print"], "copies").drop("copies")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Component of every document: doc_id, fingerprint (hex) and component_id,
    the smallest ``doc_id`` that links lead to."""
    return _with_components(stored(fingerprints(docs), "fingerprints")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame) -> DataFrame:
    """One document of every group of near duplicates, with its own columns."""
    rows = _with_components(stored(fingerprints(docs), "fingerprints"))
    first = rows.where(F.col("doc_id").eqNullSafe(F.col("component_id")))
    kept = first.groupBy("root").agg(F.min(F.struct("doc_id", "content")).alias("row")).select("row.*")
    return only_kept(docs, kept)


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(read(spark, folder, "documents"))
