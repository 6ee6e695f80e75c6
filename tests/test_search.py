"""Written search indexes: the right rows, from few files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from linewise.operators import search
from linewise.operators.search import (
    look_up_word,
    read_word_index,
    search_pattern_index,
    word_index,
    write_pattern_index,
    write_word_index,
)
from linewise.operators.text import find_pattern_lines

SCHEMA = "line_id long, source_file string, line_no int, line string"
LINES = [(1, "a", 1, "﻿The the cat"), (2, "a", 2, "the\tTHE dog the"), (3, "a", 2, "the\tTHE dog the"), (4, "b", 7, None),
         (5, "b", 1, "c.t x\x0by"), (6, "b", 3, "")]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_word_lookup_reads_its_bucket(spark, scratch):
    lines = spark.createDataFrame(LINES, SCHEMA)
    write_word_index(lines, f"{scratch}/index", buckets=16)
    found = look_up_word(spark, f"{scratch}/index", "the", buckets=16)
    assert [(r.source_file, r.line_nos) for r in found.collect()] == [("a", [1, 2])]
    assert "PartitionFilters: [isnotnull(bucket" in _plan(found) and "EqualTo(word,the)" in _plan(found)
    assert sorted(map(tuple, read_word_index(spark, f"{scratch}/index").collect())) == sorted(map(tuple, word_index(lines).collect()))
    assert look_up_word(spark, f"{scratch}/index", "The", buckets=16).count() == 1
    assert look_up_word(spark, f"{scratch}/index", "none", buckets=16).count() == 0


def test_any_piece_of_a_word_is_found(spark, scratch, sf001):
    lines = spark.createDataFrame(LINES, SCHEMA)
    write_pattern_index(lines, f"{scratch}/index", buckets=8)
    terms = ["the", "HE", "c.t", "", "e d", "\x0b", "K", "cat", "t"]
    table = spark.createDataFrame(list(enumerate(terms)), "term_id long, term string")
    got = {(r.term_id, r.line_id, r.matches) for r in search_pattern_index(spark, f"{scratch}/index", table, buckets=8).collect()}
    want = {(i, r.line_id, r.matches) for i, term in enumerate(terms) for r in find_pattern_lines(lines, term).collect()}
    assert got == want and len(want) > 12


@pytest.mark.parametrize("term", ["cool", "zzzz"])
def test_one_term_reads_few_buckets(spark, scratch, sf001, term):
    lines = spark.read.parquet(f"{sf001}/text_lines.parquet")
    write_pattern_index(lines, f"{scratch}/index")
    found = search_pattern_index(spark, f"{scratch}/index", spark.createDataFrame([(1, term)], "term_id long, term string"))
    assert sorted((r.line_id, r.matches) for r in found.collect()) == sorted(
        (r.line_id, r.matches) for r in find_pattern_lines(lines, term).collect())
    assert _plan(found).count("PartitionFilters: [bucket") + _plan(found).count("LocalTableScan <empty>") > 0


def test_lines_of_a_frequent_word_are_dealt_over_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(search, "TASK_POSTINGS", 500, raising=False)
    lines = spark.range(4000).select(F.col("id").alias("line_id"), F.lit("a").alias("source_file"), F.lit(2).alias("line_no"),
                                     F.concat(F.lit("The other the w"), F.col("id") % 7).alias("line"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        write_pattern_index(lines, f"{scratch}/index", buckets=4)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    stored = spark.read.parquet(f"{scratch}/index/postings").where("word = 'the'")
    assert stored.count() == 4000 and stored.select(F.input_file_name()).distinct().count() > 1
    terms = spark.createDataFrame([(1, "THE"), (2, "w3"), (3, "")], "term_id long, term string")
    got = search_pattern_index(spark, f"{scratch}/index", terms, buckets=4).groupBy("term_id", "matches").count().collect()
    assert sorted(map(tuple, got)) == [(1, 3, 4000), (2, 1, 571), (3, 4, 4000)]
