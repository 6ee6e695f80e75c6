"""Relations that must hold between the jobs' results on the same tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from linewise.operators import kml
from linewise.operators import text as text_ops
from linewise.operators import weather as weather_ops
from linewise.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    return {name: read_table(spark, folder, name)
            for name in ("text_lines", "weather_lines", "incident_lines", "places", "search_terms")}


def as_dict(df, key, value="n"):
    return {r[key]: r[value] for r in df.collect()}


def test_text_laws(tables):
    lines = tables["text_lines"]
    words = as_dict(text_ops.word_count(lines), "word")
    found = as_dict(text_ops.find_pattern_counts(lines, "the"), "word")
    assert found and set(found) <= set(words) and all(words[w] == n for w, n in found.items())
    assert sum(r.matches for r in text_ops.find_pattern_lines(lines, "the").collect()) == sum(found.values())
    many = {r.word for r in text_ops.find_pattern_many(lines, tables["search_terms"]).where("term_id = 11").collect()}
    assert many == {r.word for r in text_ops.find_pattern(lines, "cool").collect()}
    by_file = text_ops.word_count_by_file(lines).groupBy("word").agg(F.sum("n").alias("n"))
    assert as_dict(by_file, "word") == words
    letters = as_dict(text_ops.letter_count(lines), "letter")
    assert len(letters) <= 52
    per_file = text_ops.letter_count_by_file(lines).groupBy("letter").agg(F.sum("n").alias("n"))
    assert as_dict(per_file, "letter") == letters
    repeated = text_ops.repeated_lines(lines).collect()
    assert all(r.n >= r.files >= 2 for r in repeated)


def test_results_do_not_depend_on_partitioning(tables):
    lines = tables["text_lines"]
    a = sorted(tuple(r) for r in text_ops.word_count(lines.repartition(3)).collect())
    b = sorted(tuple(r) for r in text_ops.word_count(lines.repartition(11, "line_no")).collect())
    assert a == b
    weather = tables["weather_lines"]
    c = sorted(tuple(r) for r in weather_ops.station_year_extremes(weather.repartition(5)).collect())
    d = sorted(tuple(r) for r in weather_ops.station_year_extremes(weather.repartition(2, "source_file")).collect())
    assert c == d


def test_weather_laws(tables):
    lines = tables["weather_lines"]
    highs = as_dict(weather_ops.max_temperature(lines), "year", "max_temperature")
    lows = as_dict(weather_ops.min_temperature(lines), "year", "min_temperature")
    assert highs.keys() == lows.keys() and all(lows[y] <= highs[y] for y in highs)
    per_station = weather_ops.station_year_extremes(lines).groupBy("year").agg(F.max("max_temperature").alias("m"))
    assert as_dict(per_station, "year", "m") == highs
    profile = weather_ops.reading_quality_profile(lines).agg(F.sum("lines")).first()[0]
    coverage = weather_ops.station_coverage(lines).agg(F.sum("lines")).first()[0]
    assert profile == coverage
    shares = weather_ops.hot_station_share(lines).agg(F.sum("share")).first()[0]
    assert shares == pytest.approx(1.0)
