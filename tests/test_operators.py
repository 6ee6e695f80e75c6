"""Fine-grained operators compose into the same answers as the jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linewise.functions.geo import filter_radius
from linewise.functions.numbers import planar_coordinates
from linewise.operators import aggregates as agg
from linewise.operators import incidents as incident_ops
from linewise.operators import kml
from linewise.operators import text as text_ops
from linewise.operators import weather as weather_ops
from linewise.sinks.kml import write_kml
from linewise.sources import incidents as incident_source
from linewise.sources import weather as weather_source
from linewise.sources.tables import read_table
from linewise.sources.text import scan_lines
from tests.oracle import assert_same_rows


def test_letters_from_chars(spark, sf001):
    lines = read_table(spark, sf001, "text_lines")
    composed = agg.count_by_key(
        text_ops.filter_ascii_letters(text_ops.explode_chars(lines)).withColumnRenamed("ch", "letter"), "letter")
    assert_same_rows(composed.collect(), text_ops.letter_count(lines).collect())


def test_explode_chars_drops_space_and_lf(spark):
    df = spark.createDataFrame([("a b\nc\té",)], "line string")
    assert [r.ch for r in text_ops.explode_chars(df).collect()] == ["a", "b", "c", "\t", "é"]


def test_tokens_contains_distinct(spark):
    df = spark.createDataFrame([("cool Cool COOL cool",), ("precooler\tcool,",)], "line string")
    words = text_ops.tokenize_rows(df)
    got = sorted(r.word for r in agg.distinct_keys(text_ops.filter_contains(words, "word", "cool"), "word").collect())
    assert got == ["COOL", "Cool", "cool", "cool,", "precooler"]


def test_weather_from_fixed_width_scan(spark, sf001):
    lines = read_table(spark, sf001, "weather_lines")
    readings = weather_source.filter_quality(weather_source.filter_missing(weather_source.scan_fixed_width(lines)))
    composed = agg.max_by_key(readings, "year", "temperature", "max_temperature")
    assert_same_rows(composed.collect(), weather_ops.max_temperature(lines).collect())
    lowest = agg.min_by_key(readings, "year", "temperature", "min_temperature")
    assert_same_rows(lowest.collect(), weather_ops.min_temperature(lines).collect())
    with pytest.raises(PySparkException):
        weather_source.scan_fixed_width(lines, on_malformed="fail").collect()


def test_scan_delimited_fields(spark):
    # Made-up export lines: trailing tabs and CR, a short line, a quote.
    df = spark.createDataFrame([("1\t2\t\"\t\tROBBERY\t\t\t40.1\t-79.9\t\t\r",), ("X",), ("",)], "line string")
    rows = [tuple(r) for r in incident_source.scan_delimited(df).collect()]
    assert rows == [("1", "2", "ROBBERY", "40.1", "-79.9"), ("X", None, None, None, None),
                    (None, None, None, None, None)]
    commas = spark.createDataFrame([("a,b,,",)], "line string")
    assert [tuple(r) for r in incident_source.scan_delimited(commas, {"a": 1, "b": 2, "c": 3}, ",").collect()] == [
        ("a", "b", None)]


def test_incident_filters_compose(spark, sf001):
    lines = read_table(spark, sf001, "incident_lines")
    fields = incident_source.scan_delimited(lines.where(F.col("line") != ""))
    robbed = incident_source.filter_category(fields.where(F.col("offense").isNotNull()), "offense", ["ROBBERY", "RAPE"])
    assert agg.labelled_total(robbed, "t").first().n == incident_ops.offense_count(lines).first().n
    assaults = incident_source.filter_category(incident_source.filter_header(fields), "offense", "AGGRAVATED ASSAULT")
    located = assaults.select(planar_coordinates(F.col("x")).alias("x"), planar_coordinates(F.col("y")).alias("y"))
    near = filter_radius(located.dropna(), "x", "y", incident_ops.CENTER, 350.0)
    assert near.count() == incident_ops.radius_count(lines).first().n


def test_sorts(spark, sf001):
    counts = text_ops.letter_count(read_table(spark, sf001, "text_lines"))
    keys = [r.letter for r in agg.sort_by_key(counts, "letter").collect()]
    assert keys == sorted(keys)
    ranked = [(r.n, r.letter) for r in agg.sort_by_count(counts, "letter").collect()]
    assert ranked == sorted(ranked, key=lambda t: (-t[0], t[1]))


def test_kml_document_and_sharded_files(spark, sf001, scratch):
    lines = read_table(spark, sf001, "incident_lines")
    marks = kml.radius_placemarks(lines)
    whole = kml.kml_document(marks).first().kml
    assert whole == kml.radius_kml(lines).first().kml
    write_kml(marks, f"{scratch}/maps", shards=3)
    placemarks = 0
    for name in os.listdir(f"{scratch}/maps"):
        with open(f"{scratch}/maps/{name}", encoding="utf-8", newline="") as fh:
            doc = fh.read()
        assert doc.endswith("</kml>\n")
        placemarks += doc.count("<Placemark>")
    assert placemarks == whole.count("<Placemark>")


def test_scan_lines_reads_any_line_end(spark, scratch):
    # Made-up raw file: BOM, CRLF, bare CR, LF, a blank line and an invalid byte.
    path = f"{scratch}/raw.txt"
    with open(path, "wb") as fh:
        fh.write("﻿one\r\ntwo\rthree\n\nfour \xff".encode("utf-8").replace(b"\xc3\xbf", b"\xff"))
    got = [r.line for r in scan_lines(spark, path).collect()]
    assert got == ["one", "two", "three", "", "four �"]


def test_sort_within_partitions(spark):
    df = spark.createDataFrame([(w,) for w in ["d", "b", "a", "c", "e", "B"]], "word string").repartition(2)
    parts = agg.sort_by_key(df, "word", total=False).rdd.glom().collect()
    for part in parts:
        words = [r.word for r in part]
        assert words == sorted(words)
    assert sorted(w for part in parts for w in (r.word for r in part)) == ["B", "a", "b", "c", "d", "e"]


def test_scan_fixed_width_custom_layout(spark):
    # Made-up fixed-width records: code in 1-3, name in 4-8.
    df = spark.createDataFrame([("001alpha",), ("002beta \r",), ("03",)], "line string")
    rows = [tuple(r) for r in weather_source.scan_fixed_width(df, {"code": (1, 3), "name": (4, 5)}).collect()]
    assert rows == [("001", "alpha"), ("002", "beta ")]


def test_positions_follow_code_points(spark):
    # Made-up words: capitals come first, accented letters after z, prefixes first.
    from linewise.operators.aggregates import with_positions

    words = ["b", "é", "Z", "ab", "a", "z", "\uffee", "\U0001f600"]
    df = spark.createDataFrame([(w,) for w in words], "word string").repartition(5)
    got = {r.position: r.word for r in with_positions(df, "word").collect()}
    assert got == dict(enumerate(["Z", "a", "ab", "b", "z", "é", "\uffee", "\U0001f600"], 1))
    assert with_positions(df.limit(0), "word").count() == 0
