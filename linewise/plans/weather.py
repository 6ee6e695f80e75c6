"""Weather jobs wired to a folder of landed tables (``weather_lines``).

Each function takes a session and the folder holding the Parquet tables.
The DuckDB SQL beside a job states the same result over the same tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.operators import climate
from linewise.operators import weather as ops
from linewise.sources import weather as source
from linewise.sources.tables import WEATHER_LINES, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_LINES)


# Decoded weather lines in DuckDB, mirroring linewise.sources.weather.
_DECODED_SQL = """
WITH w AS (
  SELECT line_id, source_file, line,
         CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS body
  FROM weather_lines
), f AS (
  SELECT *, length(body) AS len, substr(body, 88, 5) AS tt FROM w
), p AS (
  SELECT *, (len >= 93 AND regexp_full_match(tt, '[+-][0-9]{4}|[0-9]{5}')) AS well_formed,
         CASE WHEN len >= 15 THEN substr(body, 5, 11) END AS station,
         substr(body, 16, 4) AS year, substr(body, 20, 2) AS month,
         substr(body, 16, 8) AS day_text, substr(body, 24, 4) AS obs_time
  FROM f
), r AS (
  SELECT *, CASE WHEN well_formed THEN TRY_CAST(tt AS INTEGER) END AS temperature,
         CASE WHEN well_formed THEN substr(body, 93, 1) END AS quality
  FROM p
)
SELECT *, coalesce(well_formed AND temperature <> 9999 AND quality IN ('0', '1', '4', '5', '9'), false) AS valid
FROM r
"""

_VALID_SQL = f"SELECT * FROM ({_DECODED_SQL}) d WHERE valid"


def max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return ops.max_temperature(_lines(spark, folder))


MAX_TEMPERATURE_SQL = f"SELECT year, max(temperature) AS max_temperature FROM ({_VALID_SQL}) v GROUP BY year"


def min_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return ops.min_temperature(_lines(spark, folder))


MIN_TEMPERATURE_SQL = f"SELECT year, min(temperature) AS min_temperature FROM ({_VALID_SQL}) v GROUP BY year"


def temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.temperature_extremes(_lines(spark, folder))


TEMPERATURE_EXTREMES_SQL = f"""
SELECT year, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(*)::BIGINT AS readings
FROM ({_VALID_SQL}) v GROUP BY year
"""


def monthly_temperature_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.monthly_temperature_extremes(_lines(spark, folder))


MONTHLY_TEMPERATURE_EXTREMES_SQL = f"""
SELECT year, month, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(*)::BIGINT AS readings
FROM ({_VALID_SQL}) v GROUP BY year, month
"""


def station_year_extremes(spark: SparkSession, folder: str) -> DataFrame:
    return ops.station_year_extremes(_lines(spark, folder))


STATION_YEAR_EXTREMES_SQL = f"""
SELECT station, year, max(temperature) AS max_temperature, min(temperature) AS min_temperature,
       count(*)::BIGINT AS readings
FROM ({_VALID_SQL}) v GROUP BY station, year
"""


def reading_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.reading_quality_profile(_lines(spark, folder))


READING_QUALITY_PROFILE_SQL = f"""
SELECT year, quality, count(*)::BIGINT AS lines, count(*) FILTER (WHERE temperature = 9999)::BIGINT AS missing
FROM ({_DECODED_SQL}) d WHERE well_formed GROUP BY year, quality
"""


def station_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return ops.station_coverage(_lines(spark, folder))


STATION_COVERAGE_SQL = f"""
SELECT station,
       min(CASE WHEN well_formed THEN year END) AS first_year,
       max(CASE WHEN well_formed THEN year END) AS last_year,
       count(*) FILTER (WHERE well_formed)::BIGINT AS lines,
       count(*) FILTER (WHERE valid)::BIGINT AS valid,
       count(*) FILTER (WHERE NOT well_formed)::BIGINT AS malformed
FROM ({_DECODED_SQL}) d WHERE station IS NOT NULL GROUP BY station
"""


def hot_station_share(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hot_station_share(_lines(spark, folder))


HOT_STATION_SHARE_SQL = f"""
WITH s AS (SELECT station, count(*)::BIGINT AS lines FROM ({_DECODED_SQL}) d WHERE well_formed GROUP BY station)
SELECT (row_number() OVER (ORDER BY lines DESC, station))::INTEGER AS rank, station, lines,
       lines::DOUBLE / (SELECT sum(lines) FROM s)::DOUBLE AS share
FROM s
"""


def yearly_mean_temperature(spark: SparkSession, folder: str) -> DataFrame:
    return ops.yearly_mean_temperature(_lines(spark, folder))


_DISTINCT_VALID_SQL = f"SELECT DISTINCT body, station, year, temperature FROM ({_VALID_SQL}) v"

YEARLY_MEAN_TEMPERATURE_SQL = f"""
SELECT station, year, count(*)::BIGINT AS observations, avg(temperature)::DOUBLE AS mean_temperature
FROM ({_DISTINCT_VALID_SQL}) d GROUP BY station, year
"""


def station_trend_fit(spark: SparkSession, folder: str) -> DataFrame:
    return ops.station_trend_fit(_lines(spark, folder))


STATION_TREND_FIT_SQL = f"""
WITH m AS (
  SELECT station, year::INTEGER AS x, avg(temperature)::DOUBLE AS y
  FROM ({_DISTINCT_VALID_SQL}) d WHERE regexp_full_match(year, '[0-9]{{4}}')
  GROUP BY station, year
)
SELECT station, count(*)::INTEGER AS years, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept
FROM m GROUP BY station HAVING count(*) >= 3
"""


def temperature_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.temperature_median_approx(_lines(spark, folder))


def temperature_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return ops.temperature_anomalies(_lines(spark, folder))


TEMPERATURE_ANOMALIES_SQL = f"""
WITH v AS (SELECT min(line_id) AS line_id, station, month, temperature
           FROM ({_VALID_SQL}) v GROUP BY body, station, month, temperature),
s AS (SELECT station, month, avg(temperature) AS mean, stddev_pop(temperature) AS deviation
      FROM v GROUP BY station, month)
SELECT line_id, station, month, temperature, (temperature - mean) / deviation AS z
FROM v JOIN s USING (station, month)
WHERE deviation > 0 AND abs(temperature - mean) > 3 * deviation
"""


def record_high_years(spark: SparkSession, folder: str) -> DataFrame:
    return ops.record_high_years(_lines(spark, folder))


RECORD_HIGH_YEARS_SQL = f"""
WITH y AS (SELECT station, year, max(temperature) AS max_temperature FROM ({_VALID_SQL}) v GROUP BY station, year),
p AS (SELECT *, max(max_temperature) OVER (PARTITION BY station ORDER BY year
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS previous_record FROM y)
SELECT station, year, max_temperature, previous_record FROM p
WHERE previous_record IS NULL OR max_temperature > previous_record
"""


def station_gap_days(spark: SparkSession, folder: str) -> DataFrame:
    return ops.station_gap_days(_lines(spark, folder))


STATION_GAP_DAYS_SQL = f"""
WITH d AS (
  SELECT DISTINCT station, TRY_STRPTIME(day_text, '%Y%m%d')::DATE AS day
  FROM ({_VALID_SQL}) v WHERE regexp_full_match(day_text, '[0-9]{{8}}')
), g AS (
  SELECT station, day, lag(day) OVER (PARTITION BY station ORDER BY day) AS prev FROM d WHERE day IS NOT NULL
), q AS (
  SELECT station, (day - prev) - 1 AS gap, prev + 1 AS start FROM g
)
SELECT station,
       coalesce(max(gap) FILTER (WHERE gap > 0), 0)::INTEGER AS longest_gap_days,
       arg_min(start, (-gap, start)) FILTER (WHERE gap > 0)::DATE AS gap_start
FROM q GROUP BY station
"""


def weather_parse(spark: SparkSession, folder: str) -> DataFrame:
    return source.weather_parse(_lines(spark, folder))


WEATHER_PARSE_SQL = f"""
SELECT line_id, station, year,
       CASE WHEN regexp_full_match(day_text, '[0-9]{{8}}') THEN TRY_STRPTIME(day_text, '%Y%m%d')::DATE END AS obs_date,
       obs_time, temperature, quality, valid
FROM ({_DECODED_SQL}) d WHERE well_formed
"""


def weather_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return source.weather_malformed(_lines(spark, folder))


WEATHER_MALFORMED_LINES_SQL = f"""
SELECT line_id, source_file, line, CASE WHEN len < 93 THEN 'short' ELSE 'bad_temperature' END AS reason
FROM ({_DECODED_SQL}) d WHERE NOT well_formed
"""


def weather_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return source.weather_dedupe(_lines(spark, folder))


WEATHER_DEDUPE_SQL = """
SELECT line_id, source_file, line, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY source_file, line ORDER BY ingested_at, line_id) AS k
  FROM weather_lines) WHERE k = 1
"""


def station_daily_summary(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_daily_summary(_lines(spark, folder))


_DAY_SQL = "CASE WHEN regexp_full_match(day_text, '[0-9]{8}') THEN try_strptime(day_text, '%Y%m%d')::DATE END"

STATION_DAILY_SUMMARY_SQL = f"""
WITH d AS (
  SELECT DISTINCT body, station, {_DAY_SQL} AS day, CASE WHEN valid THEN temperature END AS t,
    CASE WHEN regexp_full_match(substr(body, 94, 5), '[+-][0-9]{{4}}|[0-9]{{5}}') AND substr(body, 99, 1) IN ('0', '1', '4', '5', '9')
         THEN nullif(substr(body, 94, 5)::INTEGER, 9999) END AS w,
    CASE WHEN regexp_full_match(substr(body, 100, 5), '[0-9]{{5}}') AND substr(body, 105, 1) IN ('0', '1', '4', '5', '9')
         THEN nullif(substr(body, 100, 5)::INTEGER, 99999) END AS p
  FROM ({_DECODED_SQL}) x WHERE well_formed
)
SELECT station, day, count(t)::BIGINT AS readings, max(t) AS max_temperature, min(t) AS min_temperature,
       avg(t) AS mean_temperature, avg(w) AS mean_dew_point, avg(p) AS mean_pressure
FROM d WHERE day IS NOT NULL AND coalesce(t, w, p) IS NOT NULL GROUP BY station, day
"""


def heat_waves(spark: SparkSession, folder: str) -> DataFrame:
    return climate.heat_waves(_lines(spark, folder))


HEAT_WAVES_SQL = f"""
WITH d AS (
  SELECT station, {_DAY_SQL} AS day, max(temperature) AS peak FROM ({_VALID_SQL}) v GROUP BY ALL HAVING day IS NOT NULL
), r AS (
  SELECT *, row_number() OVER (PARTITION BY station ORDER BY peak) AS k, count(*) OVER (PARTITION BY station) AS n FROM d
), t AS (
  SELECT station, min(peak) AS threshold FROM r WHERE 10 * k >= 9 * n GROUP BY station
), h AS (
  SELECT station, day, peak, threshold, day - (row_number() OVER (PARTITION BY station ORDER BY day))::INTEGER AS run
  FROM d JOIN t USING (station) WHERE peak > threshold
)
SELECT station, min(day) AS start_date, count(*)::INTEGER AS days, max(peak) AS peak_temperature, threshold
FROM h GROUP BY station, run, threshold HAVING count(*) >= 2
"""


def station_breakpoints(spark: SparkSession, folder: str) -> DataFrame:
    return climate.station_breakpoints(_lines(spark, folder))


def extreme_return_levels(spark: SparkSession, folder: str) -> DataFrame:
    return climate.extreme_return_levels(_lines(spark, folder))


def global_temperature_index(spark: SparkSession, folder: str) -> DataFrame:
    return climate.global_temperature_index(_lines(spark, folder))


GLOBAL_TEMPERATURE_INDEX_SQL = f"""
WITH v AS (
  SELECT DISTINCT body, station, year, month, temperature,
         CASE WHEN regexp_full_match(substr(body, 29, 6), '[+-][0-9]+') THEN substr(body, 29, 6)::INTEGER END AS lat,
         CASE WHEN regexp_full_match(substr(body, 35, 7), '[+-][0-9]+') THEN substr(body, 35, 7)::INTEGER END AS lon
  FROM ({_VALID_SQL}) v
), m AS (
  SELECT station, lat, lon, year, month, avg(temperature) AS value FROM v
  WHERE regexp_full_match(year, '[0-9]{{4}}') AND regexp_full_match(month, '0[1-9]|1[0-2]')
    AND lat >= -90000 AND lat < 90000 AND lon BETWEEN -180000 AND 180000 GROUP BY ALL
), n AS (
  SELECT station, lat, lon, month, avg(value) AS normal FROM m WHERE year BETWEEN '1931' AND '1960' GROUP BY ALL
), c AS (
  SELECT year, month, floor(lat / 5000) AS r, floor(lon / 5000) AS c, avg(value - normal) AS d
  FROM m JOIN n USING (station, lat, lon, month) GROUP BY ALL
)
SELECT year, month, count(*)::BIGINT AS cells,
       round(sum(cos(radians(r * 5 + 2.5)) * d) / sum(cos(radians(r * 5 + 2.5))), 6) AS departure
FROM c GROUP BY year, month
"""
