"""Collocations: phrases of two or three words that occur together more often than the
counts of their parts suggest, ranked per language.

Texts are lower-cased (A-Z only), split into pieces at ``.,;:!?`` and line breaks, and
pieces into words at blanks. Every task counts the word sequences of its texts in a
HAT-trie: a shallow trie of word ids whose leaves are hash tables of the following words,
and which bursts a table that grows too large into one per second word. When the trie
fills its share of memory, its largest subtrees leave as sorted runs. A run is cut by the
first two words of its phrases, and the runs of one prefix partition are added up
together. All phrases are counted exactly, however rare; those below the minimum are
dropped only from the totals.

A phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, scores
``floor(1000000 * a * a / (l * r))``; its lowest-scoring cut counts. Phrases that lie
mostly inside one longer phrase are left out.

Null texts count as empty, a null language as ``und``. Repeated rows count each; other
columns are ignored. An empty table gives no phrases.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import with_positions
from .common import read, stored, text_or_empty

MIN_COUNT = 10
# A phrase is left out when a longer one covers at least this share of it, in percent.
COVERED = 50
TOP = 2000

# Lower-cases A-Z and turns every character that ends a piece into a full stop.
_FOLD = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz.........")
# Word sequences in a task's trie, words in its vocabulary, sequences in one hash table.
ENTRIES = 1_200_000
WORDS = 600_000
BURST = 50_000
# Bytes of text whose phrases share one prefix partition; it must fit in a task.
PARTITION_BYTES = 8_000_000
STEP = 300_000
RUN = "lang string, prefix int, phrases binary, counts binary"
COUNTS = "lang string, phrase string, n long"


class PhraseTrie:
    """Counts of up to three words in a row, by language."""

    def __init__(self, partitions: int) -> None:
        self.partitions = partitions
        self._clear()

    def _clear(self) -> None:
        self.numbers = count(1)  # 0 ends a piece
        self.words: dict[str, defaultdict[bytes, int]] = {}
        # Path of one or two word ids -> following words, packed in one number -> count.
        self.tables: defaultdict[int, dict[int, int]] = defaultdict(dict)
        self.burst = np.zeros(1024, bool)  # by word id: its path has two ids
        self.added = 0  # since the tables were last measured

    def add(self, lang: str, texts: list[bytes]) -> Iterator[tuple]:
        """Count the texts; gives the runs that had to leave."""
        if sum(map(len, self.words.values())) > WORDS:
            yield from self.runs(list(self.tables))
            self._clear()
        if lang not in self.words:
            self.words[lang] = defaultdict(self.numbers.__next__, {b".": 0})
        tokens = b".".join(texts).translate(_FOLD).replace(b".", b" . ").split()
        ids = np.zeros(len(tokens) + 2, np.int64)
        ids[:-2] = np.fromiter(map(self.words[lang].__getitem__, tokens), np.int64, len(tokens))
        if ids.max() >= len(self.burst):
            self.burst = np.append(self.burst, np.zeros(ids.max() + 1, bool))
        starts = np.flatnonzero(ids)
        for at in range(0, len(starts), STEP):
            here = starts[at : at + STEP]
            first, second = ids[here], ids[here + 1]
            following = second << 32 | np.where(second > 0, ids[here + 2], 0)
            paths = np.where(self.burst[first], first << 32 | second, first)
            tables = self.tables
            for path, rest in zip(paths.tolist(), following.tolist()):
                table = tables[path]
                table[rest] = table.get(rest, 0) + 1
            self.added += len(here)
            if self.added >= STEP:
                self.added = 0
                yield from self._make_room()

    def _make_room(self) -> Iterator[tuple]:
        sizes = {path: len(table) for path, table in self.tables.items()}
        held = sum(sizes.values())
        if held > ENTRIES:
            leaving = []
            for path in sorted(sizes, key=sizes.get, reverse=True):
                leaving.append(path)
                held -= sizes[path]
                if held < ENTRIES // 2:
                    break
            yield from self.runs(leaving)
        else:
            for path in [p for p, size in sizes.items() if size > BURST and p >> 32 == 0]:
                self.burst[path] = True
                for rest, n in self.tables.pop(path).items():
                    self.tables[path << 32 | rest >> 32][rest] = n

    def runs(self, paths: list[int]) -> Iterator[tuple]:
        """Take the subtrees at ``paths`` out of the trie: language, prefix partition,
        sorted phrases and their counts. Single words come with the total of their subtree."""
        leaving = [self.tables.pop(path) for path in paths]
        sizes = np.array([len(t) for t in leaving], np.int64)
        first = np.repeat(np.array(paths, np.int64), sizes)
        first = np.where(first >> 32, first >> 32, first)
        rest = np.fromiter(chain.from_iterable(leaving), np.int64, sizes.sum())
        counts = np.fromiter(chain.from_iterable(t.values() for t in leaving), np.int64, sizes.sum())
        second, third = rest >> 32, rest & 0xFFFFFFFF
        for lang, words in self.words.items():
            names = sorted((word, i) for word, i in words.items() if i)
            mine = np.zeros(len(self.burst), np.int64)  # rank of a word among the sorted ones, from 1
            mine[[i for _, i in names]] = np.arange(1, len(names) + 1)
            names = [b"", *(word for word, _ in names)]
            codes = np.array([zlib.crc32(word) for word in names], np.int64)
            parts = [word + b" " for word in names] + [word + b"\n" for word in names]
            here = np.flatnonzero(mine[first])
            a, b, c, n = mine[first[here]], mine[second[here]], mine[third[here]], counts[here]
            single, where = np.unique(a, return_inverse=True)
            total = np.bincount(where, n, len(single)).astype(np.int64)
            more = b > 0
            none = np.zeros(len(single), np.int64)
            a, b, c = np.append(single, a[more]), np.append(none, b[more]), np.append(none, c[more])
            n = np.append(total, n[more])
            prefix = (codes[a] * 31 + codes[b]) % self.partitions
            order = np.lexsort((c, b, a, prefix))
            a, b, c, n, prefix = a[order], b[order], c[order], n[order], prefix[order]
            # A phrase's last word takes the part that ends a line.
            last = np.where(c > 0, 2, np.where(b > 0, 1, 0))
            spelled = np.stack([a, b, c], axis=1)
            spelled[np.arange(len(a)), last] += len(names)
            used = np.arange(3) <= last[:, None]
            starts = np.flatnonzero(np.diff(prefix, prepend=-1))
            for low, high in zip(starts, np.append(starts[1:], len(prefix))):
                lines = b"".join(map(parts.__getitem__, spelled[low:high][used[low:high]].tolist()))
                yield lang, int(prefix[low]), lines[:-1], n[low:high].tobytes()


def _merged(runs: pd.DataFrame) -> pd.DataFrame:
    """Totals of the phrases in the runs of one prefix partition. A pair also has the
    occurrences in which a third word follows."""
    found: dict[bytes, int] = {}
    for phrases, counts in zip(runs["phrases"], runs["counts"]):
        for phrase, n in zip(phrases.split(b"\n"), np.frombuffer(counts, np.int64).tolist()):
            found[phrase] = found.get(phrase, 0) + n
    pairs: dict[bytes, int] = {}
    for phrase, n in found.items():
        words = phrase.split(b" ", 2)
        if len(words) == 3:
            pair = words[0] + b" " + words[1]
            pairs[pair] = pairs.get(pair, 0) + n
    for pair, n in pairs.items():
        found[pair] = found.get(pair, 0) + n
    often = [(phrase.decode(), n) for phrase, n in found.items() if n >= MIN_COUNT]
    rare = sum(n for phrase, n in found.items() if n < MIN_COUNT and b" " not in phrase)
    rows = pd.DataFrame([*often, ("", rare)], columns=["phrase", "n"])
    return rows.assign(lang=runs["lang"].iloc[0])


def phrase_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``phrase`` and its occurrences ``n``, for all phrases of up to three words
    with at least ``MIN_COUNT``. Rows with an empty phrase hold the words of rarer ones."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    partitions = max(docs.sparkSession.sparkContext.defaultParallelism, -(-size // PARTITION_BYTES))

    def count_phrases(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = PhraseTrie(partitions)

        def runs() -> Iterator[tuple]:
            for batch in batches:
                for at in range(0, len(batch), 500):
                    for lang, texts in batch.iloc[at : at + 500].groupby("lang")["text"]:
                        yield from trie.add(lang, texts.tolist())
            yield from trie.runs(list(trie.tables))

        for run in runs():
            yield pd.DataFrame([run], columns=["lang", "prefix", "phrases", "counts"])

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().cast("binary").alias("text"))
    return texts.mapInPandas(count_phrases, RUN).groupBy("lang", "prefix").applyInPandas(_merged, COUNTS)


def _cuts(phrases: DataFrame) -> DataFrame:
    """A row for each way to cut a phrase in two: after ``k`` words, ``left`` and ``right``."""
    word = F.split("phrase", " ")
    first, second, third = (F.get(word, F.lit(i)) for i in range(3))

    def cut(k: int, left, right):
        return F.struct(F.lit(k).alias("k"), left.alias("left"), right.alias("right"))

    pair = F.array(cut(1, first, second))
    triple = F.array(cut(1, first, F.concat_ws(" ", second, third)), cut(2, F.concat_ws(" ", first, second), third))
    return phrases.select("*", F.inline(F.when(F.size(word) == 2, pair).otherwise(triple)))


def collocations(docs: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` best phrases of each language: lang, rank, phrase, its occurrences a,
    those of the two parts l and r, all words of the language n, and the score."""
    counts = stored(phrase_counts(docs), "phrase-counts")
    words = counts.where(~F.contains("phrase", F.lit(" "))).groupBy("lang").agg(F.sum("n").alias("n"))
    known = counts.where("phrase != ''")
    phrases = known.where(F.contains("phrase", F.lit(" "))).withColumnRenamed("n", "a")
    cuts = _cuts(phrases)

    longer = (
        cuts.where(F.size(F.split("phrase", " ")) == 3)
        .select("lang", F.when(F.col("k") == 1, F.col("right")).otherwise(F.col("left")).alias("phrase"), "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    exact = {c: F.col(c).cast("decimal(18,0)") for c in "alr"}
    score = F.expr("cast(1000000 * exact_a * exact_a as decimal(38,0)) div (exact_l * exact_r)")
    scored = (
        cuts.join(known.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(known.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
        .withColumns({f"exact_{c}": value for c, value in exact.items()})
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
        .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    )
    kept = scored.join(longer, ["lang", "phrase"], "left").where(
        F.coalesce(F.col("longer") * 100 < F.col("a") * COVERED, F.lit(True))
    )
    ranked = with_positions(kept.drop("longer"), [F.desc("score"), F.desc("a"), F.asc("phrase")], ["lang"], "rank")
    return (
        ranked.where(F.col("rank") <= top)
        .join(F.broadcast(words), "lang")  # one row per language
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def top_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The best collocations of all documents, per language."""
    return collocations(read(spark, folder, "documents"))
