"""Patterns against their plain regular expressions, the tagger's gradients and what
it adds. All personal data here is made up for the test."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
import rows as R

from churnlens.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    found = []
    for kind, pattern in PLAIN.items():
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(digits[-1::-2]) + sum(sum(divmod(2 * d, 10)) for d in digits[-2::-2])
            if (
                kind == "email"
                or kind == "ip" and all(int(p) <= 255 for p in m[0].split("."))
                or kind == "card" and 16 <= len(digits) <= 19 and luhn % 10 == 0
                or kind == "phone" and 8 <= len(digits) <= 15
            ):
                found.append((kind, *m.span()))
    return found


def test_patterns_equal_their_regular_expressions():
    rng = random.Random(7)
    parts = ["a", "b.c", "@", "é", " ", ".", "1", "23", "255", "+", "-", "4111 1111 1111 1111", "(", ")", "x@y.z", "1.2.3.4", "+49 30 123456"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert pii.pattern_spans(text) == plain_spans(text), text


def test_long_words_take_no_time():
    text = "a" * 300_000 + " " + "1" * 3_000 + " " + "@" * 1000
    assert pii.pattern_spans(text) == []


def test_gradients_match_differences():
    rng = np.random.default_rng(1)
    tagger = pii.Tagger.fresh(rng)
    chars, wanted = rng.integers(0, 99, (3, 12)), rng.integers(0, pii.TAGS, (3, 12))

    def loss() -> float:
        scores, _ = tagger.scores(chars)
        moves, total = tagger.weights["moves"], scores[0]
        for score in scores[1:]:
            total = score + pii._log_sum(total[:, :, None] + moves, 1)
        path = scores[np.arange(12)[:, None], np.arange(3), wanted.T].sum(0) + moves[wanted[:, :-1], wanted[:, 1:]].sum(1)
        return float((pii._log_sum(total, 1) - path).mean())

    for name, gradient in tagger.gradients(chars, wanted).items():
        at = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        tagger.weights[name][at] += 1e-5
        above = loss()
        tagger.weights[name][at] -= 2e-5
        below = loss()
        tagger.weights[name][at] += 1e-5
        assert gradient[at] == pytest.approx((above - below) / 2e-5, rel=1e-3)


def test_tagger_adds_to_the_patterns(spark):
    rng = random.Random(9)

    def number() -> str:
        return f"({rng.randint(200, 999)}) 555-{rng.randint(1000, 9999)}"

    texts = [" ".join(R.words(15, i)) + f" +1 {number()} " + " ".join(R.words(15, i + 1)) for i in range(500)]
    bare = [" ".join(R.words(15, i)) + f" {number()} " + " ".join(R.words(15, i + 1)) for i in range(600, 700)]
    docs = R.table(spark, texts + bare + R.odd_texts(), extra=True)
    rows = {r["doc_id"]: r for r in pii.found_in(docs, pii.learned(docs)).collect()}
    assert len(rows) == docs.count()
    assert np.mean([rows[i]["n_phone"] for i in range(500, 600)]) > 0.8
    for i, text in enumerate(texts):
        written = ",".join(f"{k}:{a}:{b}" for k, a, b in plain_spans(text))
        assert rows[i]["base_sha256"] == hashlib.sha256(written.encode()).hexdigest()
        assert written in rows[i]["spans"]


def test_addresses_without_digits_or_at_signs(spark):
    rng = random.Random(4)

    def name() -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(3, 7)))

    def among_words(address: str, i: int) -> str:
        return " ".join(re.sub("[0-9]", "", w) for w in [*R.words(15, i), address, *R.words(15, i + 1)])

    texts = [among_words(f"{name()}@{name()}.{rng.choice(['com', 'org'])}", i) for i in range(500)]
    # Many more of the other form, which nothing tags: they must not teach the tagger to pass over it.
    addresses = [f"{name()}(at){name()}.{rng.choice(['com', 'org'])}" for _ in range(1000)]
    texts += [among_words(a, i) for i, a in enumerate(addresses, 600)]
    assert not any(c.isdigit() for t in texts for c in t)
    docs = R.table(spark, texts)
    rows = {r["doc_id"]: r["spans"] for r in pii.found_in(docs, pii.learned(docs)).collect()}
    whole = [f"email:{texts[i].index(a)}:{texts[i].index(a) + len(a)}" == rows[i] for i, a in enumerate(addresses, 500)]
    assert np.mean(whole) > 0.9


def test_windows_hold_whole_addresses():
    long = "x" * 90
    for address in ("jane @ mail.example.com", "maximilian.mustermann @ example.org", f"{long}.1{long}(at)3{long}.{long}.com"):
        text = f"please write to {address} or call"
        start = text.index(address)
        covered = {i for a, b in pii.windows(text) for i in range(a, b)}
        assert covered >= set(range(start - 16, start + len(address) + 8)), address
        assert all(b - a <= pii.WINDOW for a, b in pii.windows(text))


def test_spaced_addresses_are_found_whole(spark):
    rng = random.Random(5)

    def word(low: int, high: int) -> str:
        return "".join(rng.choices("abcdefghijklmnoprstuvw", k=rng.randint(low, high)))

    def parts() -> tuple[str, str]:
        return f"{word(4, 10)}.{word(4, 12)}", f"{word(3, 8)}.{word(5, 9)}-{word(4, 8)}.{rng.choice(['com', 'org'])}"

    def among_words(address: str, i: int) -> str:
        return " ".join([*R.words(15, i), address, *R.words(15, i + 1)])

    tagger = pii.learned(R.table(spark, [among_words("@".join(parts()), i) for i in range(800)]))
    addresses = [" @ ".join(parts()) for _ in range(200)]
    texts = [among_words(a, i) for i, a in enumerate(addresses, 900)]
    found = [every for _, every in pii.all_spans(texts, tagger)]
    whole = [[("email", t.index(a), t.index(a) + len(a))] == f for t, a, f in zip(texts, addresses, found, strict=True)]
    assert np.mean(whole) > 0.8


def test_without_matches_the_patterns_work_alone(spark):
    assert pii.learned(R.table(spark, ["nothing here", None])) is None
    assert pii.found_in(R.table(spark, []), None).count() == 0


def test_tagged_pieces_of_a_number_become_the_whole_number():
    text = "no 5731080387325255, call 0301234567 x"  # numbers made up for the test
    spans = [("phone", 3, 18), ("card", 18, 19), ("phone", 28, 36)]
    whole = pii.whole_numbers(text, spans)
    assert whole == [("phone", 3, 19), ("phone", 26, 36)]
    assert [pii.plausible(text, s) for s in whole] == [False, True]
    assert pii.whole_numbers("", []) == []
