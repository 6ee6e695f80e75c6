"""Hard negatives against sorting all scores."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from linewise.llm.hard_negatives import bounds, hard_negatives, summaries

SCHEMA = "vec_id long, label int, embedding array<float>, rank int"


def _plain(ids, labels, x, anchors):
    scores, out = x @ x.T, []
    for a in anchors:
        order = np.lexsort((ids, -scores[a]))
        near = [b for b in order if labels[b] == labels[a] and ids[b] != ids[a]][:5]
        for p in near:
            best = [b for b in order if labels[b] != labels[a] and 80 * scores[a, p] <= 100 * scores[a, b] <= 100 * scores[a, p]][:5]
            out += [(ids[a], ids[p], rank, ids[b], scores[a, p], scores[a, b]) for rank, b in enumerate(best, 1)]
    return sorted(out)


def test_negatives_match_sorting_all_scores(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(12, 20))
    x = (centres[rng.integers(0, 12, 1500)] + rng.normal(size=(1500, 20)) * 0.4 + 0.2).round(1).astype(np.float32)
    x[100:500] = x[99]  # a third of all rows are equal
    labels, ids = rng.integers(0, 4, 1500), rng.permutation(1500) * 2
    odd = [(0, None, x[0].tolist(), 1), (20, 1, None, 1), (40, 1, [float("nan")] * 20, 1), (60, 1, [None] * 20, 1)]
    rows = [(int(i), int(k), v.tolist(), 1) for i, k, v in zip(ids, labels, x)]
    table = spark.createDataFrame([*rows, *odd], SCHEMA).repartition(6)
    got = hard_negatives(table, F.col("vec_id") % 20 == 0, block=60)
    want = _plain(ids, labels, np.floor(x.astype(float) * 256).astype(int), np.flatnonzero(ids % 20 == 0))
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_bounds_hold_and_narrow():
    x = np.random.default_rng(4).integers(-300, 300, (80, 33))
    score, last = x @ x.T, None
    for low, high in bounds(summaries(x), summaries(x), 33):
        assert (low <= score).all() and (score <= high).all()
        assert last is None or (high - low).mean() < last
        last = (high - low).mean()


def test_few_rows(spark):
    assert hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).count() == 0
    rows = [(1, 1, [1.0], 1), (1, 1, [1.0], 1), (2, 1, [1.0], 1), (3, 2, [0.9], 1)]
    got = sorted(map(tuple, hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 1).collect()))
    assert got == [(1, 2, 1, 3, 65536, 58880)] * 2  # the repeated anchor counts twice
