"""The additive model learns main effects and interactions, and real labels."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from linewise.llm.quality import fit, held_out, text_features, train_quality, with_quality


def test_an_interaction_is_learnt():
    rng = np.random.default_rng(0)
    x = rng.random((4000, 3))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    model = fit(x[:3000], y[:3000], rounds=60)
    assert (0, 1) in model.pairs
    assert ((model.score(x[3000:]) > 0.5) == y[3000:]).mean() > 0.95


def test_without_labels_the_score_is_even():
    empty = np.zeros((0, len(text_features(b""))))
    assert np.allclose(fit(empty, np.zeros(0)).score(np.ones((2, empty.shape[1]))), 0.5)


def test_held_out_documents_are_told_apart(spark, sf001):
    docs, labels = spark.read.parquet(f"{sf001}/documents.parquet"), spark.read.parquet(f"{sf001}/labels.parquet")
    out = held_out(F.col("doc_id"), 4)
    model = train_quality(docs, labels.where(~out))
    rows = (with_quality(docs, model).join(labels, "doc_id").where(out).select("score", "quality").collect())
    right = [(r.score >= 0.5) == (r.quality == 1) for r in rows]
    assert len(rows) > 50 and sum(right) / len(right) > 0.95


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 3), (None, "", 4), (1, "word " * 9000, 5)], "doc_id long, text string, quality int")
    labels = spark.createDataFrame([(1, None), (None, 1), (1, 1), (1, 1)], "doc_id long, quality int")
    scored = with_quality(docs, train_quality(docs, labels), "likely")
    assert scored.columns == [*docs.columns, "likely"] and all(0 <= r.likely <= 1 for r in scored.collect())
    assert with_quality(docs.limit(0), train_quality(docs.limit(0), labels)).count() == 0
