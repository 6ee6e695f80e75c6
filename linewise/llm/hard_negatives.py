"""Hard negatives: rows of other labels almost as near as the right ones.

Most rows are ruled out before their score is computed.  Of every segment of
a vector its mean and deviation are stored; for two segments of n components
the inner product lies within n * (the means' product, plus or minus the
deviations' product), and finer segments give closer bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.llm.steps import written
from linewise.llm.whole_vectors import binaries, products, rows_of, usable, whole
from linewise.session import fresh_dir

#: Segments per vector, from coarse to fine.
LEVELS = (1, 4, 16)
#: Rows, and anchors, that are compared at a time.
ROWS, ANCHORS = 4096, 512


def summaries(x: np.ndarray) -> np.ndarray:
    """For each level, each segment's mean and deviation times the root of its length."""
    found = []
    for level in LEVELS:
        cuts = np.unique(np.linspace(0, x.shape[1], level + 1).astype(int))
        segments = [x[:, a:b].astype(float) for a, b in zip(cuts, cuts[1:])]
        found += [np.sqrt(s.shape[1]) * s.mean(axis=1) for s in segments] + [np.sqrt(s.shape[1]) * s.std(axis=1) for s in segments]
    return np.stack(found, axis=1)


def bounds(a: np.ndarray, b: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Level by level, the least and the largest score of every row of ``a`` with every row of ``b``."""
    begin = 0
    for level in LEVELS:
        n = len(np.unique(np.linspace(0, width, level + 1).astype(int))) - 1
        means, spread = (slice(begin, begin + n), slice(begin + n, begin + 2 * n))
        middle, reach = a[:, means] @ b[:, means].T, a[:, spread] @ b[:, spread].T
        slack = 1 + 1e-9 * (np.abs(middle) + reach)  # for rounding
        yield middle - reach - slack, middle + reach + slack
        begin += 2 * n


class Best:
    """The best few (score, id) of each key: higher scores, then smaller ids."""

    def __init__(self, keys: int, size: int) -> None:
        self.size, self.rows = size, tuple(np.zeros(0, np.int64) for _ in range(3))
        self.floor = np.full(keys, np.iinfo(np.int64).min)  # what a score needs to be among them

    def add(self, keys: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        keys, scores, ids = (np.concatenate(pair) for pair in zip(self.rows, (keys, scores, ids)))
        order = np.lexsort((ids, -scores, keys))
        keys = keys[order]
        place = np.arange(len(keys)) - np.searchsorted(keys, keys)
        kept = order[place < self.size]
        self.floor[keys[place == self.size - 1]] = scores[order[place == self.size - 1]]
        self.rows = keys[place < self.size], scores[kept], ids[kept]


def candidates(a: dict[str, np.ndarray], b: dict[str, np.ndarray], same: bool, least: np.ndarray,
               most: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor, row, score) of all pairs, of one label or of two, that score from ``least`` to ``most`` of the anchor."""
    live = (a["label"][:, None] == b["label"]) == same
    if same:
        live &= a["id"][:, None] != b["id"]
    rows, width = np.arange(len(b["id"])), b["x"].shape[1]
    for low, high in bounds(a["summary"], b["summary"], width):
        live &= (high >= least[:, None]) & (low <= most[:, None])
        if live.mean() < 0.02:
            break
    rows = np.flatnonzero(live.any(axis=0))
    score = products(a["x"], b["x"][rows])
    at, row = np.nonzero(live[:, rows] & (score >= least[:, None]) & (score <= most[:, None]))
    return at, rows[row], score[at, row]


def _arrays(batch: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    column = lambda name: batch[name].combine_chunks() if isinstance(batch, pa.Table) else batch[name]
    return {"id": column("vec_id").to_numpy(), "label": column("label").to_numpy(), "x": rows_of(column("x"), "<i4"),
            "summary": rows_of(column("summary"), "<f8")}


def _blocks(data: dict[str, np.ndarray], size: int) -> Iterator[tuple[int, dict[str, np.ndarray]]]:
    return ((i, {name: value[i:i + size] for name, value in data.items()}) for i in range(0, len(data["id"]), size))


def _searched(anchors: dict[str, np.ndarray], size: int, positives: Best | None = None, low: int = 0,
              high: int = 100) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A task's best rows for every anchor or, given those, for every anchor and positive."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = len(anchors["id"])
        best = Best(n if positives is None else len(positives.rows[0]), size)
        if positives is not None:
            owner, near, _ = positives.rows
            # 100 * score from low * near to high * near, in whole scores
            least, most = -(-low * near // 100), high * near // 100
        for batch in batches:
            for _, rows in _blocks(_arrays(batch), ROWS) if batch.num_rows else ():
                for begin, some in _blocks(anchors, ANCHORS):
                    own = slice(begin, begin + len(some["id"]))
                    if positives is None:
                        at, row, score = candidates(some, rows, True, best.floor[own], np.full(len(some["id"]), np.iinfo(np.int64).max))
                        best.add(at + begin, score, rows["id"][row])
                        continue
                    mine = np.arange(*np.searchsorted(owner, (own.start, own.stop)))
                    floor = np.full(len(some["id"]), np.iinfo(np.int64).max)
                    np.minimum.at(floor, owner[mine] - begin, np.maximum(least, best.floor)[mine])
                    ceiling = np.full(len(some["id"]), np.iinfo(np.int64).min)
                    np.maximum.at(ceiling, owner[mine] - begin, most[mine])
                    at, row, score = candidates(some, rows, False, floor, ceiling)
                    first, last = np.searchsorted(owner, at + begin), np.searchsorted(owner, at + begin, side="right")
                    for j in range(int((last - first).max(initial=0))):
                        key = np.minimum(first + j, len(owner) - 1)
                        fits = (first + j < last) & (score >= np.maximum(least, best.floor)[key]) & (score <= most[key])
                        best.add(key[fits], score[fits], rows["id"][row[fits]])
        yield pa.RecordBatch.from_arrays([pa.array(column) for column in best.rows], ["key", "score", "id"])

    return run


def _merged(found: DataFrame, size: int) -> DataFrame:
    """(key, score, id, rank): the best of what all tasks found."""
    order = Window.partitionBy("key").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def hard_negatives(vectors: DataFrame, anchor: Column, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
                   block: int = 4096) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has vec_id, label (a whole number) and embedding; ``anchor``
    tells which rows are anchors.  Rows with a null label or an unusable
    vector (null, empty, null or non-finite components) take no part.  A
    component x counts as floor(256 * x), a row's score is its inner product
    with the anchor, and of equal scores the smaller vec_id comes first.

    An anchor's positives are its best rows of the same label and another
    vec_id.  For each, the best rows of other labels whose score is ``low``
    to ``high`` percent of the positive's are returned.  A repeated row
    counts each time, as anchor too.

    Anchors are taken about ``block`` at a time; each block reads the table
    twice and sends every task no more than its own rows.
    """
    rows = vectors.where(usable() & F.col("label").isNotNull()).select("vec_id", F.col("label").cast("long"), anchor.alias("anchor"), "embedding")

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = whole(batch["embedding"])
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["label"], batch["anchor"], binaries(x), binaries(summaries(x))],
                                                 ["vec_id", "label", "anchor", "x", "summary"])

    table = written(rows.mapInArrow(summed, "vec_id long, label long, anchor boolean, x binary, summary binary"), "summaries")
    anchors, plain = table.where("anchor"), table.drop("anchor")
    spark, folder = vectors.sparkSession, fresh_dir(vectors.sparkSession, "negatives")
    blocks = anchors.count() // block + 1
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    done = []
    for number in range(blocks):
        some = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == number).drop("anchor").toArrow()
        if not some.num_rows:
            continue
        some = _arrays(some)
        found = _merged(plain.mapInArrow(_searched(some, positives), "key long, score long, id long"), positives).toArrow()
        near = Best(len(some["id"]), positives)
        near.add(*(found[name].to_numpy() for name in ("key", "score", "id")))
        key, score, ids = near.rows
        known = spark.createDataFrame(pa.table({"key": np.arange(len(key)), "anchor_id": some["id"][key], "positive_id": ids, "positive_score": score}),
                                      "key long, anchor_id long, positive_id long, positive_score long")
        best = _merged(plain.mapInArrow(_searched(some, negatives, near, low, high), "key long, score long, id long"), negatives)
        (best.join(F.broadcast(known), "key")
         .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
         .write.parquet(f"{folder}/{number}"))
        done.append(f"{folder}/{number}")
    return spark.read.schema(schema).parquet(*done) if done else spark.createDataFrame([], schema)
