"""Text quality by a generalised additive model with pairwise interactions.

The model is a sum of lookup tables, one per feature and one per chosen pair
of features, learnt by boosting shallow trees over the features in turn.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BYTES = np.arange(256)
_UPPER = (_BYTES >= 65) & (_BYTES <= 90)
_LOWER = (_BYTES >= 97) & (_BYTES <= 122)
_DIGIT = (_BYTES >= 48) & (_BYTES <= 57)
_SPACE = (_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13))
_STOPS = np.isin(_BYTES, np.frombuffer(b".,;:'\"-?", np.uint8))
_CLASSES = np.stack([_UPPER, _LOWER, _DIGIT, _SPACE, _STOPS, _BYTES >= 128,
                     (_BYTES < 128) & ~(_UPPER | _LOWER | _DIGIT | _SPACE | _STOPS), _BYTES == 10], 1).astype(float)


def text_features(text: bytes) -> list[float]:
    """What a whole text looks like: size, kinds of characters, repetition."""
    words, lines = text.split(), text.split(b"\n")
    shares = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _CLASSES / max(len(text), 1)
    n = max(len(words), 1)
    seen = Counter(words)
    return [np.log1p(len(text)), *shares, len(text) / n, len(seen) / n, max(seen.values(), default=0) / n,
            sum(a == b for a, b in zip(words, words[1:])) / n, len(set(lines)) / len(lines), max(map(len, words), default=0)]


@dataclass(frozen=True)
class AdditiveModel:
    """Scores are sums of table entries: ``tables[f][bin]`` for each feature
    and ``pairs[f, g][bin, bin]`` for each chosen pair."""
    start: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, x, side="right") for c, x in zip(self.cuts, features.T)], 1)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        bins = self.bins(features)
        total = self.start + sum(t[b] for t, b in zip(self.tables, bins.T))
        return _odds(total + sum(t[bins[:, f], bins[:, g]] for (f, g), t in self.pairs.items()))


def _odds(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _halves(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Leaf values of the best tree with one cut along every axis."""
    sums = [grad, hess]
    for axis in range(grad.ndim):
        low = [np.cumsum(x, axis) for x in sums]
        sums = [np.stack((x, np.take(x, [-1], axis) - x), -1) for x in low]
    gain = (sums[0] ** 2 / (sums[1] + 1)).reshape(*grad.shape, -1).sum(-1)
    cut = np.unravel_index(np.argmax(gain), grad.shape)
    leaves = (sums[0][cut] / (sums[1][cut] + 1)).reshape((2,) * grad.ndim)
    return leaves[np.ix_(*[(np.arange(n) > c).astype(int) for n, c in zip(grad.shape, cut)])]


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 300, rate: float = 0.1, bins: int = 32,
        pairs: int = 8) -> AdditiveModel:
    """Boost one tree per feature and round, then one per pair and round.

    With no rows, or labels of one kind, the score is that of the labels
    alone (0.5 without any).
    """
    positive = (labels.sum() + 1) / (len(labels) + 2)
    start = float(np.log(positive / (1 - positive)))
    width = features.shape[1]
    cuts = [np.unique(np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T]
    model = AdditiveModel(start, cuts, [np.zeros(len(c) + 1) for c in cuts], {})
    if len(np.unique(labels)) < 2:
        return model
    placed, total = model.bins(features), np.full(len(labels), start)

    def boost(table: np.ndarray, at: np.ndarray, total: np.ndarray) -> np.ndarray:
        p = _odds(total)
        tree = rate * _halves(*(np.bincount(at, w, table.size).reshape(table.shape) for w in (labels - p, p * (1 - p))))
        table += tree
        return total + tree.ravel()[at]

    for _ in range(rounds):
        for f in range(width):
            total = boost(model.tables[f], placed[:, f], total)
    p, gains = _odds(total), {}
    for f, g in combinations(range(width), 2):
        shape = len(cuts[f]) + 1, len(cuts[g]) + 1
        at = placed[:, f] * shape[1] + placed[:, g]
        tree = _halves(*(np.bincount(at, w, shape[0] * shape[1]).reshape(shape) for w in (labels - p, p * (1 - p))))
        gains[f, g] = float(tree.ravel()[at] @ (labels - p))
    for f, g in sorted(gains, key=gains.get, reverse=True)[:pairs]:
        model.pairs[f, g] = np.zeros((len(cuts[f]) + 1, len(cuts[g]) + 1))
    for _ in range(rounds // 3):
        for (f, g), table in model.pairs.items():
            total = boost(table, placed[:, f] * table.shape[1] + placed[:, g], total)
    return model


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = 20_000) -> AdditiveModel:
    """Fit to ``labels`` (doc_id, quality) of whole texts in ``docs``.

    At most ``sample`` labelled rows are used, picked by a hash of doc_id;
    rows without an id or a label are left out.
    """
    picked = (labels.select("doc_id", "quality").dropna().dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text_features(t.as_py() or b"") for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["quality", "x"])

    rows = (docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id")
            .select(F.col("quality").cast("double"), F.col("text").cast("binary"))
            .mapInArrow(measured, "quality double, x array<double>").toArrow())
    width = len(text_features(b""))
    return fit(np.array(rows["x"].to_pylist(), float).reshape(-1, width), rows["quality"].to_numpy())


def with_quality(docs: DataFrame, model: AdditiveModel, name: str = "score") -> DataFrame:
    """``docs`` with a column ``name``: the probability that its text is good.

    Null texts are scored as empty ones.
    """
    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(np.array([text_features(t.as_py()) for t in texts], float).reshape(len(texts), -1)))

    return docs.withColumn(name, scored(F.coalesce(docs["text"], F.lit("")).cast("binary")))


def held_out(doc_id: Column, folds: int, fold: int = 2) -> Column:
    """Whether a document belongs to the fold that is never learnt from."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))
