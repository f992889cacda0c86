"""Small document tables made up for the tests, odd rows included."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
# Columns whose names the operators use themselves.
EXTRA = ", size string, score string, print string, keep_id string, repeats string, pattern string"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("aeioubcdrst") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def table(spark, texts: list[str | None], sources: list[str | None] | None = None, extra: bool = False):
    """Documents 0, 1, 2 ... with these texts; ``extra`` adds columns with clashing names."""
    rows = [
        (i, t, None, sources[i] if sources else "web", None if t is None else len(t)) + ("x",) * (6 * extra)
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, DOCS + EXTRA * extra)


def odd_texts() -> list[str | None]:
    """Null, empty and blank texts, one very long text, copies and near copies."""
    base = words(300, 5)
    near = base[:-1] + ["changed"]
    return [
        None, "", "  \n", "one", "ONE", "two words", "two\twords", " ".join(base), "\n".join(base), " ".join(near),
        " ".join(words(30_000, 6)), "é" * 5_000, "\x1c sep \x85 next", " ".join(base).upper(), "0 1 2 3", "two words",
    ]
