"""Links between embeddings against comparing all pairs."""

from __future__ import annotations

import numpy as np
import pytest

from churnlens.llm import embedding_dedup as E

VECTORS = "vec_id long, embedding array<float>, label int, key string, table string, copies string"


def expected(rows: list[tuple]) -> dict[int, tuple]:
    """Link count and component of each vector, from all pairs."""
    usable = [
        label is not None and bool(v) and all(x is not None and np.isfinite(x) for x in v) and any(v) for _, v, label in rows
    ]
    n = len(rows)
    linked = np.zeros((n, n), bool)
    for label in {r[2] for r in rows}:
        same = [i for i in range(n) if usable[i] and rows[i][2] == label]
        if same:
            unit = np.array([rows[i][1] for i in same], np.float32).astype(float)
            unit /= np.linalg.norm(unit, axis=1, keepdims=True)
            linked[np.ix_(same, same)] = unit @ unit.T >= 0.93
    np.fill_diagonal(linked, False)
    names = list(range(n))
    for _ in range(n):
        new = [min([names[i], *(names[j] for j in np.flatnonzero(linked[i]))]) for i in range(n)]
        if new == names:
            break
        names = new
    return {i: (int(linked[i].sum()), names[i], names[i] == i) for i in range(n)}


@pytest.mark.parametrize("block", [512, 20])
def test_all_links_are_found(spark, monkeypatch, block):
    rng = np.random.default_rng(8)
    rows: list[tuple] = []
    for centre in rng.normal(size=(40, 64)):
        for _ in range(8):
            noise = rng.normal(size=64) * rng.choice([0.0, 0.1, 0.2])
            rows.append((len(rows), [float(x) for x in np.float32(centre + noise)], int(rng.integers(2))))
    dense = rng.normal(size=64)
    for _ in range(90):  # one key holds them all
        rows.append((len(rows), [float(x) for x in np.float32(dense + rng.normal(size=64) * 0.05)], 1))
    odd = [None, [], [0.0] * 64, [None] * 64, [float("nan")] * 64, [float("inf")] + [1.0] * 63, [1e30] * 64, [1e30] * 64, [1.0] * 3]
    rows += [(len(rows) + i, v, 1) for i, v in enumerate(odd)]
    rows += [(len(rows), rows[0][1], None)]
    monkeypatch.setattr(E, "BLOCK", block)
    vectors = spark.createDataFrame([(*r, "x", "x", "x") for r in rows], VECTORS)
    got = {r["vec_id"]: tuple(r)[1:] for r in E.linked(vectors).collect()}
    short = [r for r in rows if r[1] and len(r[1]) == 64 or not r[1]]
    assert {i: got[i] for i, *_ in short if i < len(rows) - 2} == {
        i: v for i, v in expected([r if r[1] is None or len(r[1]) != 3 else (r[0], None, 1) for r in rows]).items()
        if i < len(rows) - 2
    }
    assert got[len(rows) - 1] == (0, len(rows) - 1, True) and len(got) == len(rows)


def test_vectors_without_an_id_link_like_others(spark):
    near = [[1.0, 0.0, 0.1 * i] for i in range(3)]
    rows = [(None, near[0]), (7, near[1]), (9, near[2]), (None, [0.0, 1.0, 0.0]), (None, [0.0, 1.0, 0.1])]
    vectors = spark.createDataFrame([(i, v, 1, "x", "x", "x") for i, v in rows], VECTORS)
    got = sorted((tuple(r) for r in E.linked(vectors).collect()), key=str)
    assert got == [(7, 2, 7, True), (9, 2, 7, False), (None, 1, None, True), (None, 1, None, True), (None, 2, 7, False)]


def test_empty_table(spark):
    assert E.linked(spark.createDataFrame([], VECTORS)).count() == 0
