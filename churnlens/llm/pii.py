"""Personal data in texts: fixed patterns, extended by a character-level tagger.

The patterns find e-mail addresses, IP addresses, card and phone numbers. Their
matches in a sample of documents, and rewritten forms of them (a phone number without
its plus sign, an address with spaces around the sign), are the labelled spans that
train the tagger: a bidirectional LSTM over characters whose scores feed a CRF with
learned transitions between tags, all in numpy.

All four kinds contain a digit, an at sign or "(at)", so only the surroundings of
these go through the tagger. They are cut into overlapping windows; where two
windows overlap, each character takes its tag from the one that shows more of both its
sides. Spans of the tagger are added where no pattern matched and the digits suffice
for the kind; matches of the patterns always stay.

Null texts count as empty and hold nothing. Without matches to learn from, the patterns
work alone. Repeated rows get a row each; only ``doc_id`` and ``text`` are read.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read, text_or_empty

DIGITS = "0123456789"
KINDS = ("email", "ip", "card", "phone")
# Documents searched for training spans, and windows learned from, at most (in expectation).
SAMPLE_DOCS = 30_000
TRAINING_WINDOWS = 2_500

_MAIL_NAME = re.compile(r"[A-Za-z0-9._%+-]")
_WORD = re.compile(r"[A-Za-z0-9._%+-]*")
_MAIL_HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
# Digits, at signs or "(at)": every span of any kind has one. A single set in front keeps the search fast.
_HINT = re.compile(r"[0-9@(](?:(?<=[0-9@])[0-9@]*|at\))")
_ADDRESS = re.compile(r"[A-Za-z0-9] ?(@|\(at\)) ?[A-Za-z0-9-]+\.[A-Za-z]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def _emails(text: str) -> Iterator[Span]:
    """From each at sign outwards: long words without one cost nothing."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and _MAIL_NAME.match(text[start - 1]):
            start -= 1
        host = _MAIL_HOST.match(text, at + 1) if start < at else None
        if host:
            end = host.end()
            yield "email", start, end
        at = text.find("@", max(at + 1, end))


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by kind and start."""
    if not _HINT.search(text):
        return []
    found = list(_emails(text))
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", _CARD, 16, 19), ("phone", _PHONE, 8, 15)):
        for match in pattern.finditer(text):
            digits = "".join(c for c in match[0] if c.isdigit())
            if low <= len(digits) <= high and (kind == "phone" or passes_luhn(digits)):
                found.append((kind, *match.span()))
    return found


# Windows of a text ------------------------------------------------------------

WINDOW, STRIDE, MARGIN = 72, 36, 16


def _with_words(text: str, backwards: str, start: int, end: int) -> tuple[int, int]:
    """The sign at these places with the words on both sides, each up to one space away."""
    before, after = len(text) - start, end
    before += backwards.startswith(" ", before)
    after += text.startswith(" ", after)
    return len(text) - _WORD.match(backwards, before).end(), _WORD.match(text, after).end()


def windows(text: str) -> list[tuple[int, int]]:
    """Overlapping windows over all surroundings of digits, at signs and "(at)".

    Those of a sign begin beyond the words beside it, so an address lies inside as a whole.
    """
    areas: list[list[int]] = []
    backwards = text[::-1] if "@" in text or "(at)" in text else ""
    for match in _HINT.finditer(text):
        start, end = match.span()
        if not match[0].isdigit():
            start, end = _with_words(text, backwards, start, end)
        start, end = max(start - MARGIN, 0), min(end + MARGIN, len(text))
        while areas and start <= areas[-1][0]:
            end = max(end, areas.pop()[1])
        if areas and start <= areas[-1][1]:
            areas[-1][1] = max(areas[-1][1], end)
        else:
            areas.append([start, end])
    return [
        (at, min(at + WINDOW, end))
        for start, end in areas
        for at in range(start, max(end - WINDOW + STRIDE, start + 1), STRIDE)
    ]


CHARACTERS = 99


def codes(text: str) -> np.ndarray:
    """Characters as numbers: printable ASCII, 1 for white space, 2 for all others; 0 pads windows."""
    points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64)
    plain = np.where((points > 32) & (points < 127), points - 29, 2)
    return np.where((points == 32) | ((points >= 9) & (points <= 13)), 1, plain)


def padded(text: str, places: list[tuple[int, int]]) -> np.ndarray:
    out, known = np.zeros((len(places), WINDOW), np.int64), codes(text)
    for row, (start, end) in zip(out, places, strict=True):
        row[: end - start] = known[start:end]
    return out


def tags(spans: list[Span], start: int, end: int) -> np.ndarray:
    """Tag of each character of a window: 0 outside, odd where a span begins, even inside."""
    out = np.zeros(WINDOW, np.int64)
    for kind, a, b in spans:
        a, b, tag = a - start, min(b, end) - start, 1 + 2 * KINDS.index(kind)
        if b > 0 and a < end - start:
            out[max(a, 0) : b] = tag + 1
            if a >= 0:
                out[a] = tag
    return out


# The tagger ---------------------------------------------------------------------

TAGS = 1 + 2 * len(KINDS)
EMBEDDING, HIDDEN = 12, 20


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis))


@dataclass
class Tagger:
    """Weights: embed, fore and back (one LSTM each), out, and the tag transitions."""

    weights: dict[str, np.ndarray]

    @staticmethod
    def fresh(rng: np.random.Generator) -> Tagger:
        inputs = EMBEDDING + HIDDEN + 1
        return Tagger(
            {
                "embed": rng.normal(0, 0.3, (CHARACTERS, EMBEDDING)),
                "fore": rng.normal(0, 1 / np.sqrt(inputs), (inputs, 4 * HIDDEN)),
                "back": rng.normal(0, 1 / np.sqrt(inputs), (inputs, 4 * HIDDEN)),
                "out": rng.normal(0, 0.1, (2 * HIDDEN + 1, TAGS)),
                "moves": np.zeros((TAGS, TAGS)),
            }
        )

    def _read(self, name: str, inputs: np.ndarray) -> tuple[np.ndarray, list]:
        """Hidden states of one LSTM over (time, window, part), with what its gradient needs."""
        matrix = self.weights[name]
        hidden = cell = np.zeros((inputs.shape[1], HIDDEN))
        ones, states, kept = np.ones((inputs.shape[1], 1)), [], []
        for x in inputs:
            joined = np.hstack([x, hidden, ones])
            raw = joined @ matrix
            gates, new = _sigmoid(raw[:, : 3 * HIDDEN]), np.tanh(raw[:, 3 * HIDDEN :])
            keep, take, show = np.split(gates, 3, axis=1)
            before, cell = cell, keep * cell + take * new
            shown = np.tanh(cell)
            hidden = show * shown
            states.append(hidden)
            kept.append((joined, keep, take, show, new, before, shown))
        return np.array(states), kept

    def _learn(self, name: str, kept: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Gradients of an LSTM's matrix and inputs from those of its hidden states."""
        matrix = self.weights[name]
        total, back = np.zeros_like(matrix), np.zeros((len(kept), slopes.shape[1], EMBEDDING))
        hidden = cell = np.zeros(slopes.shape[1:])
        for t in range(len(kept) - 1, -1, -1):
            joined, keep, take, show, new, before, shown = kept[t]
            hidden = hidden + slopes[t]
            cell = cell + hidden * show * (1 - shown**2)
            raw = np.hstack(
                [
                    cell * before * keep * (1 - keep),
                    cell * new * take * (1 - take),
                    hidden * shown * show * (1 - show),
                    cell * take * (1 - new**2),
                ]
            )
            total += joined.T @ raw
            under = raw @ matrix.T
            back[t], hidden, cell = under[:, :EMBEDDING], under[:, EMBEDDING:-1], cell * keep
        return total, back

    def scores(self, chars: np.ndarray) -> tuple[np.ndarray, tuple]:
        """Score of every tag at every character: (time, window, tag)."""
        inputs = self.weights["embed"][chars.T]
        fore, kept_fore = self._read("fore", inputs)
        back, kept_back = self._read("back", inputs[::-1])
        both = np.concatenate([fore, back[::-1], np.ones((*fore.shape[:2], 1))], axis=2)
        return both @ self.weights["out"], (both, kept_fore, kept_back)

    def gradients(self, chars: np.ndarray, wanted: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the CRF's negative log likelihood, averaged over the windows."""
        scores, (both, kept_fore, kept_back) = self.scores(chars)
        moves, n, steps = self.weights["moves"], len(chars), len(scores)
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for t in range(1, steps):
            ahead.append(scores[t] + _log_sum(ahead[-1][:, :, None] + moves, 1))
            behind.append(_log_sum(moves + (scores[-t] + behind[-1])[:, None, :], 2))
        ahead, behind = np.array(ahead), np.array(behind[::-1])
        total = _log_sum(ahead[-1], 1)[None, :, None]
        slopes = np.exp(ahead + behind - total)
        pairs = np.exp(ahead[:-1, :, :, None] + moves + (scores + behind)[1:, :, None, :] - total[..., None]).sum((0, 1))
        time, window = np.arange(steps)[:, None], np.arange(n)
        slopes[time, window, wanted.T] -= 1
        np.subtract.at(pairs, (wanted[:, :-1].ravel(), wanted[:, 1:].ravel()), 1)
        slopes /= n
        under = slopes @ self.weights["out"].T
        fore, first = self._learn("fore", kept_fore, under[:, :, :HIDDEN])
        back, second = self._learn("back", kept_back, under[::-1, :, HIDDEN:-1])
        embed = np.zeros_like(self.weights["embed"])
        np.add.at(embed, chars.T, first + second[::-1])
        out = np.einsum("twi,twj->ij", both, slopes)
        return {"embed": embed, "fore": fore, "back": back, "out": out, "moves": pairs / n}

    def best(self, chars: np.ndarray) -> np.ndarray:
        """The likeliest tags of each window (Viterbi)."""
        scores, _ = self.scores(chars)
        total, came = scores[0], []
        for score in scores[1:]:
            every = total[:, :, None] + self.weights["moves"]
            came.append(every.argmax(1))
            total = every.max(1) + score
        path = [total.argmax(1)]
        for step in reversed(came):
            path.append(step[np.arange(len(chars)), path[-1]])
        return np.array(path[::-1]).T


def train(chars: np.ndarray, wanted: np.ndarray, epochs: int = 8, seed: int = 3) -> Tagger:
    """Adam over small batches of windows."""
    rng = np.random.default_rng(seed)
    tagger = Tagger.fresh(rng)
    mean = {k: np.zeros_like(w) for k, w in tagger.weights.items()}
    spread = {k: np.zeros_like(w) for k, w in tagger.weights.items()}
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(chars))
        for at in range(0, len(order), 64):
            step += 1
            for k, g in tagger.gradients(chars[order[at : at + 64]], wanted[order[at : at + 64]]).items():
                g = np.clip(g, -1, 1)
                mean[k] = 0.9 * mean[k] + 0.1 * g
                spread[k] = 0.99 * spread[k] + 0.01 * g * g
                tagger.weights[k] -= 0.015 * mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
    return tagger


def rewritten(text: str, spans: list[Span]) -> tuple[str, list[Span]]:
    """The text with its phone numbers and addresses in forms that the patterns miss."""
    parts, out, end = [], [], 0
    for kind, a, b in sorted(spans, key=lambda s: s[1]):
        if a < end:
            continue
        parts.append(text[end:a])
        span = text[a:b]
        if kind == "phone":
            span = re.sub(r"^\+[0-9]{1,2}[ -]*", "", span) if a % 2 else span.replace("+", "00", 1)
        elif kind == "email":
            span = span.replace("@", " @ " if a % 2 else "(at)")
        start = sum(map(len, parts))
        parts.append(span)
        out.append((kind, start, start + len(span)))
        end = b
    return "".join(parts) + text[end:], out


def _untagged(text: str, spans: list[Span]) -> list[int]:
    """Places of addresses outside the spans, in forms that the patterns miss."""
    if "@" not in text and "(at)" not in text:
        return []
    return [m.start() for m in _ADDRESS.finditer(text) if not any(a <= m.start() < b for _, a, b in spans)]


def _examples(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        chars, wanted = [], []
        for text in rows["text"]:
            spans = pattern_spans(text)
            for version, known in ((text, spans), rewritten(text, spans)) if spans else ((text, spans),):
                # Untagged addresses would teach the tagger to pass over them.
                missed = _untagged(version, known)
                places = [(a, b) for a, b in windows(version) if not any(a - WINDOW < at < b + WINDOW for at in missed)]
                chars += [c.astype(np.uint8).tobytes() for c in padded(version, places)]
                wanted += [tags(known, *place).astype(np.uint8).tobytes() for place in places]
        yield pd.DataFrame({"chars": chars, "wanted": wanted})


def learned(docs: DataFrame) -> Tagger | None:
    """Tagger trained on what the patterns find in a sample of the documents."""
    share = min(1.0, SAMPLE_DOCS / max(docs.count(), 1))
    hashed = F.pmod(F.xxhash64("text", F.lit(29)), F.lit(1_000_000))
    sample = docs.select(text_or_empty().alias("text")).where(hashed < int(share * 1_000_000)).where(F.col("text").rlike(_HINT.pattern))
    # Equal windows teach nothing new, and the order by hash is the same however rows are spread.
    found = (
        sample.mapInPandas(_examples, "chars binary, wanted binary")
        .distinct()
        .orderBy(F.xxhash64("chars", "wanted"), "chars", "wanted")
        .limit(TRAINING_WINDOWS)
        .collect()
    )
    if not found:
        return None
    chars, wanted = (np.array([np.frombuffer(r[c], np.uint8) for r in found]).astype(np.int64) for c in ("chars", "wanted"))
    return train(chars, wanted) if wanted.any() else None


# Finding spans ------------------------------------------------------------------


def tagged_spans(text: str, places: list[tuple[int, int]], found: np.ndarray) -> list[Span]:
    """Spans of one text from the tags of its windows."""
    tag: dict[int, tuple[int, int]] = {}
    for (start, end), row in zip(places, found, strict=True):
        for i in range(start, end):
            seen = min(i - start + (start == 0) * WINDOW, end - i)
            if seen > tag.get(i, (-1, 0))[0]:
                tag[i] = (seen, int(row[i - start]))
    spans: list[Span] = []
    last = -2
    for i in sorted(tag):
        value = tag[i][1]
        if value:
            kind = KINDS[(value - 1) // 2]
            if value % 2 == 0 and last == i - 1 and spans[-1][0] == kind:
                spans[-1] = (kind, spans[-1][1], i + 1)
            else:
                spans.append((kind, i, i + 1))
            last = i
    return spans


def whole_numbers(text: str, spans: list[Span]) -> list[Span]:
    """The spans, each widened to the ends of the digit runs it cuts, so that a piece of a
    long number isn't taken for a shorter one. Of spans that then overlap the first stays."""
    made: list[Span] = []
    for kind, start, end in sorted(spans, key=lambda s: s[1]):
        while start and text[start - 1] in DIGITS and text[start] in DIGITS:
            start -= 1
        while end < len(text) and text[end] in DIGITS and text[end - 1] in DIGITS:
            end += 1
        if not made or start >= made[-1][2]:
            made.append((kind, start, end))
    return made


def plausible(text: str, span: Span) -> bool:
    """Whether a tagged span has the parts that its kind needs."""
    part = text[span[1] : span[2]]
    digits = sum(c in DIGITS for c in part)
    if span[0] == "email":
        return bool(_ADDRESS.search(part))
    if span[0] == "ip":
        return bool(_IP.fullmatch(part)) and all(int(p[-4:]) <= 255 for p in part.split("."))
    return 7 <= digits <= 15 if span[0] == "phone" else 16 <= digits <= 19 and passes_luhn(re.sub("[^0-9]", "", part))


def all_spans(texts: list[str], tagger: Tagger | None) -> Iterator[tuple[list[Span], list[Span]]]:
    """Of each text the pattern matches, and these together with the tagger's spans."""
    places = [windows(t) if tagger else [] for t in texts]
    rows = [padded(t, p) for t, p in zip(texts, places, strict=True) if p]
    chars = np.concatenate(rows) if rows else np.zeros((0, WINDOW), np.int64)
    found = [tagger.best(chars[at : at + 512]) for at in range(0, len(chars), 512)]
    found, at = np.concatenate(found) if found else chars, 0
    for text, own in zip(texts, places, strict=True):
        base = pattern_spans(text)
        more = whole_numbers(text, tagged_spans(text, own, found[at : at + len(own)]))
        at += len(own)
        free = [s for s in more if plausible(text, s) and all(s[2] <= a or s[1] >= b for _, a, b in base)]
        yield base, sorted(base + free, key=lambda s: (KINDS.index(s[0]), s[1]))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{k}:{a}:{b}" for k, a, b in spans)


def found_in(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Number of spans by kind, a digest of the pattern matches, and all spans as
    kind:start:end in code points, of every document."""
    shared = docs.sparkSession.sparkContext.broadcast(tagger)

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            made = []
            for at in range(0, len(rows), 200):
                for base, every in all_spans(rows["text"].iloc[at : at + 200].tolist(), shared.value):
                    counts = [sum(s[0] == kind for s in every) for kind in KINDS]
                    made.append([*counts, hashlib.sha256(_written(base).encode()).hexdigest(), _written(every)])
            columns = [*(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
            yield pd.DataFrame(made, columns=columns).assign(doc_id=rows["doc_id"].to_numpy())

    return docs.select("doc_id", text_or_empty().alias("text")).mapInPandas(
        find, "doc_id long, " + "".join(f"n_{k} long, " for k in KINDS) + "base_sha256 string, spans string"
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    docs = read(spark, folder, "documents")
    return found_in(docs, learned(docs))
