"""Shifts, extremes and heat on series with known answers."""

from __future__ import annotations

import datetime
import math

import numpy as np

from linewise.operators.climate import (
    extreme_return_levels,
    global_temperature_index,
    gumbel_fit,
    heat_waves,
    pettitt,
    station_breakpoints,
)


def weather_line(station: int, day: datetime.date, temperature: int, lat: int = 50_000, lon: int = 10_000) -> str:
    head = f"0000{station:011d}{day:%Y%m%d}1200 {lat:+06d}{lon:+07d}"
    return f"{head:<87}{temperature:+05d}1"


def _lines(spark, lines):
    return spark.createDataFrame([(i, "f", line, None) for i, line in enumerate(lines)],
                                 "line_id long, source_file string, line string, ingested_at timestamp_ntz").repartition(3)


def test_pettitt_matches_comparing_all_pairs():
    rng = np.random.default_rng(0)
    for n in (2, 5, 30):
        x = rng.integers(0, 9, n).astype(float)
        u = [abs(sum(np.sign(a - b) for a in x[:t] for b in x[t:])) for t in range(1, n)]
        first, p = pettitt(x)
        assert first == u.index(max(u)) + 1 and math.isclose(p, 2 * math.exp(-6 * max(u) ** 2 / (n ** 3 + n ** 2)))


def test_planted_shifts_are_found(spark):
    level = lambda station, year: {1: 100 + 50 * (year >= 1920) - 90 * (year >= 1940), 2: 100}[station]
    lines = [weather_line(s, datetime.date(y, 6, 1), level(s, y) + (y * 7 + s) % 5) for s in (1, 2) for y in range(1901, 1961)]
    rows = station_breakpoints(_lines(spark, lines + lines[:40])).collect()
    assert sorted((r.station, r.first_year) for r in rows) == [("0" * 10 + "1", "1920"), ("0" * 10 + "1", "1940")]


def test_gumbel_fit_is_the_likeliest(spark):
    x = np.random.default_rng(1).gumbel(300, 20, 60).round()
    likely = lambda location, scale: -np.log(scale) - ((x - location) / scale + np.exp(-(x - location) / scale)).mean()
    location, scale = gumbel_fit(x)
    assert all(likely(location, scale) >= likely(location + a, scale + b) for a in (-0.01, 0, 0.01) for b in (-0.01, 0, 0.01))
    lines = [weather_line(1, datetime.date(1901 + i, 7, 1), int(v)) for i, v in enumerate(x)]
    lines += [weather_line(2, datetime.date(1901 + i, 7, 1), 5) for i in range(20)] + [weather_line(3, datetime.date(1901 + i, 7, 1), i) for i in range(9)]
    row, = extreme_return_levels(_lines(spark, lines)).collect()
    assert row.years == 60 and math.isclose(row.location, location) and row.level_10 < row.level_50 < row.level_100
    assert math.isclose(row.level_10, location - scale * math.log(-math.log(0.9)))


def test_a_missing_day_ends_a_heat_wave(spark):
    start = datetime.date(1950, 2, 20)
    hot = {10: 200, 11: 210, 12: 205, 14: 220, 20: 230}
    days = [(start + datetime.timedelta(i), hot.get(i, 100)) for i in range(60) if i != 13]
    rows = heat_waves(_lines(spark, [weather_line(1, d, t) for d, t in days])).collect()
    assert [(r.start_date, r.days, r.peak_temperature, r.threshold) for r in rows] == [(datetime.date(1950, 3, 2), 3, 210, 100)]


def test_the_globe_is_weighted_by_area(spark):
    year = lambda y, t: [(datetime.date(y, 1, 5), t)]
    series = {(0, 0): 10, (2, 3): 20, (62_000, 180_000): 40, (-90_000, -180_000): 0}
    lines = [weather_line(i, day, t, *place) for i, (place, rise) in enumerate(series.items())
             for day, t in year(1935, 100) + year(1940, 100) + year(1970, 100 + rise)]
    got = {r.year: r for r in global_temperature_index(_lines(spark, lines + [weather_line(9, datetime.date(1970, 1, 1), 999, 90_000)])).collect()}
    weights = [math.cos(math.radians(m)) for m in (2.5, 62.5, -87.5)]
    assert got["1970"].cells == 3 and math.isclose(got["1970"].departure, round((15 * weights[0] + 40 * weights[1]) / sum(weights), 6), abs_tol=1e-6)
    assert got["1935"].departure == 0
