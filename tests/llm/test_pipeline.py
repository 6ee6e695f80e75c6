"""The corpus pipeline on small tables, extra and clashing columns included."""

from __future__ import annotations

import corpus_pipeline
from pyspark.sql import functions as F


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").withColumns(
        {name: F.lit("x") for name in ("kept", "id", "quality", "_row", "own", "_kept", "_key")})
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{sf001}/labels.parquet").collect()}
    columns, before = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf001).checkpoint()
        assert docs.columns == columns and 0 < docs.count() <= before, name
        before = docs.count()
        if name == "quality classifier":
            left = {r.doc_id for r in docs.select("doc_id").collect()}
            good = [d for d, q in labels.items() if q == 1]
            assert sum(d in left for d in good) > 0.97 * len(good)
    assert docs.where("n_chars != length(text)").count() == 0
    packed = corpus_pipeline.packing(spark, docs, sf001)
    assert packed.select("doc_id").distinct().count() == before
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_null_and_repeated_ids_keep_one_row_of_each_group(spark):
    a, b, c, d = ("".join(f"{word}{i} " for i in range(200)) for word in ("river", "stone", "cloud", "grass"))
    rows = [(None, a), (None, a), (None, a + " "), (None, b), (None, b + " "), (7, c), (7, c + " "), (7, d), (8, d)]
    left = corpus_pipeline.near_dedup(spark, spark.createDataFrame(rows, "doc_id long, text string"), "").collect()
    assert sorted((r.doc_id or 0, r.text.strip()) for r in left) == sorted((i, t.strip()) for i, t in ((0, a), (0, b), (7, c), (7, d)))
