"""Byte-level BPE encoding and decoding with given merge ranks.

A text is cut into pre-tokens by the vocabulary's split pattern; each one is
merged on its own, always the pair of lowest rank, the leftmost first. The pairs
wait in a queue with one bucket of positions per rank. A two-level bitmap marks the
buckets in use, so the next rank is found by two find-first-set steps however many
pairs wait, and a merge changes only its neighbours in a linked list. Pairs that a
merge has made stale stay in their bucket and are skipped. The new pre-tokens of many
texts share one queue, and one of a hundred thousand characters costs no more per
character than short ones.

Null texts count as empty and have no tokens. Rows are encoded one by one: repeated
rows, other columns and the order of rows make no difference.
"""

from __future__ import annotations

import base64
import hashlib
import os
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, text_or_empty

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts encoded together, and parts of texts that one half of the memory holds. A
# full half replaces the older one; parts seen again move to the new half.
TEXTS = 200
MEMORY = 250_000

# White space as Unicode defines it; `re` would add the four separators \x1c-\x1f.
_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# No pre-token reaches from a visible character over a space, so a text falls into
# words with at most one space before them and white space, each of which the split
# pattern cuts as it would in the text.
_PARTS = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


# Ranks in one word of the bitmap's lower level.
GROUP = 256


class RankQueue:
    """Positions in buckets by merge rank; gives the bucket of the lowest rank."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.groups = 0  # bit g: group g has a bucket in use
        self.used: dict[int, int] = {}  # group -> bit r: its bucket r is in use

    def add(self, rank: int, positions: list[int]) -> None:
        """Open a bucket, or add to an open one."""
        if rank in self.buckets:
            self.buckets[rank] += positions
            return
        self.buckets[rank] = positions
        group = rank // GROUP
        self.used[group] = self.used.get(group, 0) | 1 << rank % GROUP
        self.groups |= 1 << group

    def take(self) -> tuple[int, list[int]]:
        """Remove the bucket of the lowest rank; only while ``groups`` is not zero."""
        group = (self.groups & -self.groups).bit_length() - 1
        bits = self.used[group]
        rank = group * GROUP + (bits & -bits).bit_length() - 1
        self.used[group] = bits & (bits - 1)
        if not self.used[group]:
            self.groups &= self.groups - 1
        return rank, sorted(self.buckets.pop(rank))


class ByteBpe:
    """Encoder and decoder for one vocabulary."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN) -> None:
        self.ranks = ranks
        self.tokens = {number: token for token, number in ranks.items()}
        self.names = {number: str(number) for number in self.tokens}
        self.pattern = regex.compile(pattern)
        self.pairs = np.full(65536, -1, np.int64)  # rank of two bytes
        for token, rank in ranks.items():
            if len(token) == 2:
                self.pairs[token[0] * 256 + token[1]] = rank
        # For each token, the ranks of what it makes with the tokens after and before it.
        self.after: defaultdict[int, dict[int, int]] = defaultdict(dict)
        self.before: defaultdict[int, dict[int, int]] = defaultdict(dict)
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    self.after[left][right] = self.before[right][left] = rank
        self.bytes = np.array([ranks[bytes([b])] for b in range(256)])
        self.recent: dict[str, tuple[int, ...]] = {}
        self.older: dict[str, tuple[int, ...]] = {}

    def merged(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Token ids of each of the pre-tokens, none of them empty."""
        data = np.frombuffer(b"".join(pieces), np.uint8).astype(np.int64)
        ends = np.cumsum([len(p) for p in pieces])
        first = self.pairs[data * 256 + np.append(data[1:], 0)]
        first[ends - 1] = -1
        after, before = np.arange(1, len(data) + 1), np.arange(-1, len(data) - 1)
        after[ends - 1] = before[ends - np.array([len(p) for p in pieces])] = -1
        waiting, after, before = first.tolist(), after.tolist(), before.tolist()
        parts = self.bytes[data].tolist()  # by position; -1 once merged into the left neighbour

        queue = RankQueue()
        order = np.argsort(first, kind="stable")
        order = order[np.searchsorted(first[order], 0) :]
        ranks, starts = np.unique(first[order], return_index=True)
        for rank, positions in zip(ranks.tolist(), np.split(order, starts[1:]), strict=False):
            queue.add(rank, positions.tolist())

        buckets, add = queue.buckets, queue.add
        while queue.groups:
            rank, positions = queue.take()
            with_next, with_previous = self.after[rank].get, self.before[rank].get
            for done, left in enumerate(positions, 1):
                if waiting[left] != rank:
                    continue
                right, previous, lowest = after[left], before[left], rank
                parts[left], parts[right] = rank, -1
                waiting[left] = waiting[right] = -1
                after[left] = following = after[right]
                if following >= 0:
                    before[following] = left
                    fresh = with_next(parts[following])
                    if fresh is not None:
                        waiting[left] = fresh
                        if fresh in buckets:
                            buckets[fresh].append(left)
                        else:
                            add(fresh, [left])
                        if fresh < lowest:
                            lowest = fresh
                if previous >= 0:
                    fresh = with_previous(parts[previous])
                    waiting[previous] = -1
                    if fresh is not None:
                        waiting[previous] = fresh
                        if fresh in buckets:
                            buckets[fresh].append(previous)
                        else:
                            add(fresh, [previous])
                        if fresh < lowest:
                            lowest = fresh
                if lowest < rank:  # a pair that comes before the rest of this bucket
                    if done < len(positions):
                        add(rank, positions[done:])
                    break
        starts = [0, *ends.tolist()]
        return [tuple([p for p in parts[a:b] if p >= 0]) for a, b in pairwise(starts)]

    def _learn(self, texts: list[list[str]]) -> None:
        """Encode those parts of the texts that the memory lacks."""
        new = {p for parts in texts for p in parts if p not in self.recent}
        if len(self.recent) + len(new) > MEMORY:
            self.older, self.recent = self.recent, {}
            new = {p for parts in texts for p in parts}
        for part in [p for p in new if p in self.older]:
            self.recent[part] = self.older[part]
            new.discard(part)
        cut = {part: self.pattern.findall(part) for part in new}
        pieces = list({p for pieces in cut.values() for p in pieces})
        ids = {}
        longer = []
        for piece in pieces:
            data = piece.encode()
            if data in self.ranks:
                ids[piece] = (self.ranks[data],)
            else:
                longer.append((piece, data))
        if longer:
            ids.update(zip([p for p, _ in longer], self.merged([d for _, d in longer]), strict=True))
        for part, pieces in cut.items():
            self.recent[part] = ids[pieces[0]] if len(pieces) == 1 else tuple(chain.from_iterable(ids[p] for p in pieces))

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text."""
        for at in range(0, len(texts), TEXTS):
            parts = [_PARTS.findall(t) for t in texts[at : at + TEXTS]]
            self._learn(parts)
            for found in parts:
                yield list(chain.from_iterable(map(self.recent.__getitem__, found)))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def load_ranks(path: str) -> dict[bytes, int]:
    """Merge ranks from a file with a base-64 token and its rank on each line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def vocabulary_path(folder: str | None = None, name: str = VOCABULARY) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


_CODERS: dict[str, ByteBpe] = {}


def shared_coder(spark: SparkSession, path: str) -> Callable[[], ByteBpe]:
    """A function that gives tasks the coder of the vocabulary at ``path``.

    The driver reads the file and broadcasts the ranks, whose size is the
    vocabulary's; each worker process builds one coder and keeps it.
    """
    ranks = load_ranks(path)
    digest = hashlib.sha256(repr(sorted(ranks.items())).encode()).hexdigest()
    sent = spark.sparkContext.broadcast(ranks)

    def coder() -> ByteBpe:
        if digest not in _CODERS:
            _CODERS[digest] = ByteBpe(sent.value)
        return _CODERS[digest]

    return coder


def encoded(docs: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every document."""
    coder = shared_coder(docs.sparkSession, path)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for at in range(0, len(rows), 500):
                part = rows.iloc[at : at + 500]
                yield pd.DataFrame({"doc_id": part["doc_id"], "ids": list(coder().encode(part["text"].tolist()))})

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(encode, "doc_id long, ids array<int>")


def decoded(tokens: DataFrame, path: str) -> DataFrame:
    """``doc_id`` and the bytes that the token ``ids`` stand for."""
    coder = shared_coder(tokens.sparkSession, path)

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield pd.DataFrame({"doc_id": rows["doc_id"], "data": [coder().decode(list(i)) for i in rows["ids"]]})

    return tokens.select("doc_id", "ids").mapInPandas(decode, "doc_id long, data binary")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Token counts with digests of the ids and of the decoded bytes, so that two
    runs, or a run and another library, compare without keeping the ids."""
    coder = shared_coder(docs.sparkSession, path)

    def summarised(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = coder()
        for rows in batches:
            made = []
            for ids in bpe.encode(rows["text"].tolist()):
                joined = ",".join(map(bpe.names.__getitem__, ids)).encode()
                made.append((len(ids), hashlib.sha256(joined).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest()))
            yield pd.DataFrame(made, columns=["n_tokens", "ids_sha256", "decoded_sha256"]).assign(
                doc_id=rows["doc_id"].to_numpy()
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        summarised, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    )


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Encode and decode every document with the multilingual byte-level vocabulary."""
    return round_trip(read(spark, folder, "documents"), vocabulary_path())
