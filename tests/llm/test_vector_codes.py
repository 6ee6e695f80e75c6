"""Vector codes against plain rounds over all entries."""

from __future__ import annotations

import numpy as np
import pytest

from linewise.llm.vector_codes import assign, compress, distances

SCHEMA = "vec_id long, embedding array<float>, codes string"


def _plain(x, entries, rounds, parts):
    books = [part[:entries].copy() for part in np.split(x, parts, axis=1)]
    for turn in range(rounds + 1):
        codes, error = [], 0
        for p, part in enumerate(np.split(x, parts, axis=1)):
            gap = ((part[:, None] - books[p]) ** 2).sum(axis=2)
            codes.append(gap.argmin(axis=1))
            error = error + gap.min(axis=1)
            if turn < rounds:
                for e in range(len(books[p])):
                    if (codes[p] == e).any():
                        books[p][e] = part[codes[p] == e].sum(axis=0) // (codes[p] == e).sum()
    return np.stack(codes, 1), error, np.stack(books)


def test_codes_match_plain_rounds(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(700, 12)).round(1).astype(np.float32)  # coarse, so that distances tie
    x[300:400] = x[7]
    rows = [(3 * i, v.tolist(), "x") for i, v in enumerate(x)]
    odd = [(1, None, "x"), (4, [None] * 12, "x"), (7, [float("nan")] * 12, "x"), (10, [float("inf")] * 12, "x"), (13, [], "x")]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(5)
    found, books = compress(table, parts=4, entries=9, rounds=3)
    codes, error, want = _plain(np.floor(x.astype(float) * 256).astype(int), 9, 3, 4)
    assert (books == want).all()
    got = {r.vec_id: (list(r.codes), r.error) for r in found.collect()}
    assert got == {3 * i: (codes[i].tolist(), int(error[i])) for i in range(len(x))}


def test_moved_entries_alone_give_the_same_result():
    rng = np.random.default_rng(2)
    x, old = rng.integers(-4, 4, (3000, 2)), rng.integers(-4, 4, (20, 2))
    new = old.copy()
    new[[3, 11]] = rng.integers(-4, 4, (2, 2))
    code, error = assign(x, new, (old != new).any(axis=1), *assign(x, old))
    assert (code == distances(x, new).argmin(axis=1)).all() and (error == distances(x, new).min(axis=1)).all()


def test_few_large_and_no_vectors(spark):
    rows = [(1, [3e38, 0.0], "x"), (1, [-3e38, 0.5], "y"), (2, [0.0, 0.5], "z")]
    found, books = compress(spark.createDataFrame(rows, SCHEMA), parts=2, keep=())
    assert books.shape == (2, 3, 1) and [r.error for r in found.collect()] == [0, 0, 0]
    found, books = compress(spark.createDataFrame([], SCHEMA), parts=2)
    assert books.shape == (2, 0, 1) and found.count() == 0
    with pytest.raises(ValueError):
        compress(spark.createDataFrame(rows, SCHEMA), parts=3)
