"""Collocations against a plain count of all phrases in memory."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import rows as R
from pyspark.sql import functions as F

from churnlens.llm import phrases


def plain(docs: list[tuple[str | None, str | None]], top: int) -> set[tuple]:
    counts: dict[str, Counter] = {}
    for lang, text in docs:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            for size in (1, 2, 3):
                found.update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    result = set()
    for lang, f in counts.items():
        n = sum(c for p, c in f.items() if len(p) == 1)
        often = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in often.items():
            if any(len(q) > len(p) and p in (q[:2], q[1:]) and 100 * b >= 50 * a for q, b in often.items()):
                continue
            score, _, l, r = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, p, l, r) in enumerate(sorted(rows)[:top], 1):
            result.add((lang, rank, p.decode(), -a, l, r, n, -score))
    return result


def made_up_texts(n: int) -> list[str]:
    rng = random.Random(3)
    words = ["the", "The", "of", "new", "york", "city", "a\x01", "é", "École", "a", "b", "x" * 300, "\x1c"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", "!"]
    return ["".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60))) for _ in range(n)]


def totals(runs) -> Counter:
    found = Counter()
    for _, _, lines, counts in runs:
        found.update(dict(zip(lines.split(b"\n"), np.frombuffer(counts, np.int64).tolist(), strict=True)))
    return found


def test_tries_that_burst_and_make_room_count_the_same(monkeypatch):
    texts = [(t or "").encode() for t in made_up_texts(400) + R.odd_texts()]
    roomy = phrases.PhraseTrie(1)
    assert not list(roomy.add("en", texts))
    for name, value in {"ENTRIES": 300, "BURST": 20, "STEP": 50, "WORDS": 9_000}.items():
        monkeypatch.setattr(phrases, name, value)
    trie = phrases.PhraseTrie(5)
    runs = [run for at in range(0, len(texts), 10) for run in trie.add("en", texts[at : at + 10])]
    assert len(runs) > 10
    assert totals(runs + list(trie.runs(list(trie.tables)))) == totals(roomy.runs(list(roomy.tables)))


def test_phrases_equal_a_plain_count(spark):
    texts = made_up_texts(400) + R.odd_texts() + ["new york city"] * 30
    langs = [("en", "fr", None, "und")[i % 4] for i in range(len(texts))]
    lang = F.expr("case pmod(doc_id, 4) when 0 then 'en' when 1 then 'fr' when 3 then 'und' end")
    docs = R.table(spark, texts, extra=True).withColumn("lang", lang).repartition(3)
    for top in (7, 2000):
        got = phrases.collocations(docs, top).collect()
        expected = plain(list(zip(langs, texts)), top)
        assert len(got) == len(expected)
        assert {tuple(r) for r in got} == expected


def test_job_and_empty_table(spark, data_root):
    assert phrases.collocations(R.table(spark, [])).count() == 0
    docs = spark.read.parquet(f"{data_root}/odd/documents.parquet").select("lang", "text").collect()
    got = phrases.top_collocations(spark, f"{data_root}/odd").collect()
    assert {tuple(r) for r in got} == plain([tuple(r) for r in docs], 2000)
