"""Weather jobs on hand-built fixed-width lines with known answers."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from linewise.operators import weather as ops
from linewise.sources import weather as source

# (year, temperature field, quality) of made-up readings; 1903 holds only a
# missing value and -9999 is a real reading.
ROWS = [("1901", "+0317", "1"), ("1901", "-0333", "1"), ("1901", "+9999", "9"), ("1901", "+0500", "2"),
        ("1902", "+0244", "5"), ("1902", "-0328", "0"), ("1902", "-0900", "3"),
        ("1903", "+9999", "1"), ("1904", "-9999", "9"), ("1905", "00100", "4")]
MALFORMED = [("1901", "+0317", ""), ("1901", "+03a1", "2"), ("1901", " 0317", "1"), ("1901", "+-123", "1")]


def weather_line(year, temperature, quality, station="01234567890", day="0101"):
    return "0000" + station + year + day + "0" * 64 + temperature + quality


def weather_lines(spark, rows, cr=False):
    lines = [weather_line(*r) + ("\r" if cr else "") for r in rows]
    data = [(i, "f", line, None) for i, line in enumerate(lines)]
    return spark.createDataFrame(data, "line_id bigint, source_file string, line string, ingested_at timestamp_ntz")


def as_dict(df, value):
    return {r.year: r[value] for r in df.collect()}


def test_layout_positions():
    line = weather_line("1901", "+0317", "1")
    assert line[15:19] == "1901" and line[87:92] == "+0317" and line[92] == "1" and len(line) == 93


@pytest.mark.parametrize("cr", [False, True])
def test_max_and_min_temperature(spark, cr):
    lines = weather_lines(spark, ROWS, cr)
    assert as_dict(ops.max_temperature(lines), "max_temperature") == {"1901": 317, "1902": 244, "1904": -9999,
                                                                       "1905": 100}
    assert as_dict(ops.min_temperature(lines), "min_temperature") == {"1901": -333, "1902": -328, "1904": -9999,
                                                                       "1905": 100}


@pytest.mark.parametrize("bad", MALFORMED)
def test_malformed_line_dropped_or_raised(spark, bad):
    lines = weather_lines(spark, ROWS + [bad])
    assert as_dict(ops.max_temperature(lines), "max_temperature")["1901"] == 317
    with pytest.raises(PySparkException):
        ops.max_temperature(lines, on_malformed="fail").collect()
    reasons = [r.reason for r in source.weather_malformed(lines).collect()]
    assert reasons == ["short" if bad[2] == "" else "bad_temperature"]


def test_fail_mode_passes_clean_input(spark):
    assert ops.min_temperature(weather_lines(spark, ROWS), on_malformed="fail").count() == 4


def test_parse_and_quality_profile(spark):
    lines = weather_lines(spark, ROWS)
    parsed = {r.line_id: r for r in source.weather_parse(lines).collect()}
    assert parsed[0].temperature == 317 and parsed[0].valid and parsed[0].station == "01234567890"
    assert str(parsed[0].obs_date) == "1901-01-01"
    assert not parsed[2].valid and not parsed[3].valid and parsed[8].valid
    profile = {(r.year, r.quality): (r.lines, r.missing) for r in ops.reading_quality_profile(lines).collect()}
    assert profile[("1901", "1")] == (2, 0) and profile[("1901", "9")] == (1, 1) and profile[("1903", "1")] == (1, 1)


def test_station_coverage_counts_short_lines_as_malformed(spark):
    lines = weather_lines(spark, ROWS[:2])
    short = spark.createDataFrame([(99, "f", "0000" + "01234567890" + "19", None)],
                                  "line_id bigint, source_file string, line string, ingested_at timestamp_ntz")
    tiny = spark.createDataFrame([(98, "f", "0000", None)], lines.schema)
    row = ops.station_coverage(lines.unionByName(short).unionByName(tiny)).collect()
    assert [tuple(r) for r in row] == [("01234567890", "1901", "1901", 2, 2, 1)]


def test_record_high_years_and_gaps(spark):
    rows = [("1901", "+0100", "1", "0101"), ("1902", "+0050", "1", "0101"), ("1903", "+0200", "1", "0101"),
            ("1903", "+0200", "1", "0105"), ("1903", "+0200", "1", "0106")]
    lines = spark.createDataFrame(
        [(i, "f", weather_line(y, t, q, day=d), None) for i, (y, t, q, d) in enumerate(rows)],
        "line_id bigint, source_file string, line string, ingested_at timestamp_ntz")
    records = [(r.year, r.max_temperature, r.previous_record)
               for r in ops.record_high_years(lines).orderBy("year").collect()]
    assert records == [("1901", 100, None), ("1903", 200, 100)]
    gap = ops.station_gap_days(lines).first()
    # Both 1901-01-01 to 1902-01-01 and 1902-01-01 to 1903-01-01 leave 364
    # days without a reading; the earlier run is reported.
    assert gap.longest_gap_days == 364 and str(gap.gap_start) == "1901-01-02"


def test_trend_fit_matches_least_squares(spark):
    rows = [("1901", "+0100", "1"), ("1902", "+0110", "1"), ("1903", "+0130", "1"), ("1903", "+0130", "1")]
    lines = weather_lines(spark, rows)
    fit = ops.station_trend_fit(lines).first()
    # Identical lines count once: means 100, 110, 130.
    assert fit.years == 3
    xs, ys = [1901, 1902, 1903], [100, 110, 130]
    mx, my = sum(xs) / 3, sum(ys) / 3
    slope = sum((x - mx) * (y - my) for x, y in zip(xs, ys)) / sum((x - mx) ** 2 for x in xs)
    assert fit.slope == pytest.approx(slope) and fit.intercept == pytest.approx(my - slope * mx)


def test_median_approx_rank_error(spark, sf001):
    from linewise.sources.tables import read_table

    lines = read_table(spark, sf001, "weather_lines")
    readings = source.valid_readings(lines).groupBy("year").agg(F.sort_array(F.collect_list("temperature")).alias("t"))
    exact = {r.year: r.t for r in readings.collect()}
    for r in ops.temperature_median_approx(lines).collect():
        values = exact[r.year]
        n = len(values)
        assert r.readings == n
        below = sum(1 for v in values if v < r.median_temperature)
        at_or_below = sum(1 for v in values if v <= r.median_temperature)
        target = 0.5 * n
        assert below - 0.005 * n - 1 <= target <= at_or_below + 0.005 * n + 1


def test_weather_dedupe_keeps_first_copy(spark):
    rows = [(1, "a", "L1", "2026-01-02 00:00:00"), (2, "a", "L1", "2026-01-01 00:00:00"),
            (3, "b", "L1", "2026-01-03 00:00:00")]
    df = spark.createDataFrame(rows, "line_id bigint, source_file string, line string, ts string")
    df = df.withColumn("ingested_at", F.to_timestamp_ntz("ts")).drop("ts")
    assert sorted(r.line_id for r in source.weather_dedupe(df).collect()) == [2, 3]


def test_means_and_anomalies_count_identical_lines_once(spark):
    # Eleven different readings of 100 (by their minute) and one of 900, which landed three times.
    rows = [("1901", "+0100", "1")] * 11 + [("1901", "+0900", "1")] * 3
    lines = weather_lines(spark, rows).withColumn(
        "line", F.when(F.col("line_id") < 11, F.concat("line", F.col("line_id").cast("string"))).otherwise(F.col("line")))
    mean = (11 * 100 + 900) / 12
    deviation = ((11 * (100 - mean) ** 2 + (900 - mean) ** 2) / 12) ** 0.5
    [yearly] = ops.yearly_mean_temperature(lines).collect()
    assert tuple(yearly) == ("01234567890", "1901", 12, pytest.approx(mean))
    [found] = ops.temperature_anomalies(lines).collect()
    assert tuple(found) == (11, "01234567890", "01", 900, pytest.approx((900 - mean) / deviation))
