"""Text jobs on small hand-built lines with known answers."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from linewise.operators import text as ops
from linewise.sources.text import text_dedupe, text_scan_lines

# Made-up lines covering separators, case, punctuation, vertical tab,
# no-break space and a non-ASCII letter.
LINES = ["cool Cool COOL cool", "  precooler\tcool,  ", "", "a\u000bb c d", "café 42 c.ol"]


def text_lines(spark, lines, files=None):
    rows = [(i + 1, (files or ["f"] * len(lines))[i], i + 1, line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, line string, "
                                       "ingested_at timestamp_ntz")


def as_dict(df, key="word", value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_word_count_keeps_case_punctuation_and_inner_blanks(spark):
    got = as_dict(ops.word_count(text_lines(spark, LINES)))
    assert got == {"cool": 2, "Cool": 1, "COOL": 1, "precooler": 1, "cool,": 1,
                   "a\u000bb": 1, "c d": 1, "café": 1, "42": 1, "c.ol": 1}


def test_letter_count_counts_ascii_letters_only(spark):
    got = as_dict(ops.letter_count(text_lines(spark, LINES)), "letter")
    assert got == {"C": 2, "L": 1, "O": 2, "a": 2, "b": 1, "c": 7, "d": 1,
                   "e": 2, "f": 1, "l": 6, "o": 11, "p": 1, "r": 2}


def test_find_pattern_folds_ascii_case_only(spark):
    lines = text_lines(spark, LINES + ["Kelvin kelvin"])

    def words(needle):
        return sorted(r.word for r in ops.find_pattern(lines, needle).collect())

    assert words("cool") == ["COOL", "Cool", "cool", "cool,", "precooler"]
    assert words("c.ol") == ["c.ol"]
    assert words("CAFÉ") == []
    # The Kelvin sign is not the letter K.
    assert words("k") == ["kelvin"]


def test_bom_dropped_only_at_start_of_first_line(spark):
    lines = text_lines(spark, ["﻿word x", "﻿word"])
    got = as_dict(ops.word_count(lines))
    assert got == {"word": 1, "x": 1, "﻿word": 1}


def test_null_and_blank_lines_give_no_tokens(spark):
    lines = text_lines(spark, [None, "", " \t\f\r", "a\rb\n c"])
    assert as_dict(ops.word_count(lines)) == {"a": 1, "b": 1, "c": 1}


def test_find_pattern_counts_and_lines_agree(spark):
    lines = text_lines(spark, LINES)
    counts = as_dict(ops.find_pattern_counts(lines, "cool"))
    assert counts == {"COOL": 1, "Cool": 1, "cool": 2, "cool,": 1, "precooler": 1}
    per_line = {r.line_id: r.matches for r in ops.find_pattern_lines(lines, "cool").collect()}
    assert per_line == {1: 4, 2: 2}
    assert sum(per_line.values()) == sum(counts.values())


def test_find_pattern_many_literal_terms_both_join_paths(spark):
    lines = text_lines(spark, LINES + ["a*b (x) \\d"])
    # Made-up search terms: regex metacharacters, an empty term, a term
    # with a space and a non-ASCII term.
    terms = spark.createDataFrame([(1, "cool"), (2, "*"), (3, "("), (4, "\\d"), (5, ""), (6, " cool"),
                                   (7, "CAFÉ"), (8, "é")], "term_id bigint, term string")
    words = {r.word for r in ops.tokens(lines).select("word").distinct().collect()}
    expected = {(1, w) for w in ["cool", "Cool", "COOL", "cool,", "precooler"]}
    expected |= {(2, "a*b"), (3, "(x)"), (4, "\\d"), (8, "café")} | {(5, w) for w in words}
    for limit in (10_000, 0):
        got = {(r.term_id, r.word) for r in ops.find_pattern_many(lines, terms, broadcast_limit=limit).collect()}
        assert got == expected


def test_letter_ranking_orders_by_count_then_code_point(spark):
    rows = ops.letter_ranking(text_lines(spark, ["bbb aaa B A"])).orderBy("rank").collect()
    assert [(r.rank, r.letter, r.n) for r in rows] == [(1, "a", 3), (2, "b", 3), (3, "A", 1), (4, "B", 1)]


def test_repeated_lines_ignores_blank_and_compares_after_cr(spark):
    lines = text_lines(spark, ["same\r", "same", "same", "  ", "﻿same", "solo"],
                       files=["f1", "f2", "f2", "f1", "f3", "f1"])
    got = [tuple(r) for r in ops.repeated_lines(lines).collect()]
    # line 5 is not line 1 of its file, so its mark stays and it differs.
    assert got == [("same", 2, 3)]


def test_bigrams_stay_within_a_line(spark):
    lines = text_lines(spark, ["a b c", "c a", "x"])
    got = {(r.first, r.second): r.n for r in ops.word_bigram_count(lines).collect()}
    assert got == {("a", "b"): 1, ("b", "c"): 1, ("c", "a"): 1}


def test_scan_lines_split_at_carriage_returns(spark):
    lines = text_lines(spark, ["﻿a\rb\r", "", None, "c", "a\r\nb\nc\r", "a\r\rb\r\n"])
    got = [(r.line_no, r.piece, r.line) for r in text_scan_lines(lines).orderBy("line_no", "piece").collect()]
    assert got == [(1, 1, "a"), (1, 2, "b"), (2, 1, ""), (4, 1, "c"),
                   (5, 1, "a"), (5, 2, "b"), (5, 3, "c"), (6, 1, "a"), (6, 2, ""), (6, 3, "b")]


def test_text_dedupe_keeps_first_landed_copy(spark):
    rows = [(1, "f", 1, "x", "2026-01-02 00:00:00"), (2, "f", 1, "x", "2026-01-01 00:00:00"),
            (3, "f", 2, "y", "2026-01-01 00:00:00")]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, line string, ts string")
    df = df.withColumn("ingested_at", F.to_timestamp_ntz("ts")).drop("ts")
    assert sorted(r.line_id for r in text_dedupe(df).collect()) == [2, 3]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_distinct_words_approx_within_two_percent(spark, data_dir, folder_name):
    from linewise.plans import text as plans

    sf001 = f"{data_dir}/{folder_name}"

    exact = plans.word_count(spark, sf001).count()
    estimate = plans.distinct_words_approx(spark, sf001).first().distinct_words
    assert abs(estimate - exact) <= 0.02 * exact


def test_distinct_words_approx_ignores_row_order(spark, sf001):
    from linewise.sources.tables import read_table

    lines = read_table(spark, sf001, "text_lines")
    a = ops.distinct_words_approx(lines).first().distinct_words
    b = ops.distinct_words_approx(lines.repartition(5, "line_id").sortWithinPartitions(F.desc("line_no"))).first()
    exact = ops.word_count(lines).count()
    assert abs(a - b.distinct_words) <= 0.02 * exact


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_heavy_hitters_bounds(spark, data_dir, folder_name):
    from linewise.sources.tables import read_table

    sf001 = f"{data_dir}/{folder_name}"

    lines = read_table(spark, sf001, "text_lines").repartition(7)
    counts = as_dict(ops.word_count(lines))
    total = sum(counts.values())
    got = as_dict(ops.heavy_hitter_words(lines), value="estimated_n")
    for word, n in counts.items():
        if n >= 0.005 * total:
            assert word in got
        if n < 0.004 * total:
            assert word not in got
    for word, estimate in got.items():
        assert abs(estimate - counts[word]) <= 0.001 * total


def test_misra_gries_summary_error_bound(spark):
    from linewise.operators.sketches import misra_gries

    # Skewed made-up stream: a few heavy keys and a long tail.
    words = [f"w{i % 7}" for i in range(3000)] + [f"t{i}" for i in range(5000)]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(3)
    summary = misra_gries(df, "word", capacity=20).collect()
    total = sum(r["count"] for r in summary if r.word is None)
    assert total == len(words)
    estimates = {}
    for r in summary:
        if r.word is not None:
            estimates[r.word] = estimates.get(r.word, 0) + r["count"]
    for i in range(7):
        true = words.count(f"w{i}")
        assert true - math.ceil(len(words) / 21) <= estimates.get(f"w{i}", 0) <= true
