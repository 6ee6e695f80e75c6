"""Temperature statistics and feed-quality reports over weather lines.

Inputs are DataFrames shaped like ``weather_lines`` (``line`` plus
``line_id``, ``source_file`` and ``ingested_at`` where a job reports them).
Decoding and validity are defined once in :mod:`linewise.sources.weather`.
Aggregations keyed by year or station combine partially before each
shuffle, so the station that holds a large share of all lines costs one row
per map task, not one per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.numbers import calendar_date
from linewise.operators.aggregates import merge_bucket
from linewise.sources.weather import (
    ON_MALFORMED_DROP,
    valid_readings,
    weather_fields,
)


def max_temperature(lines: DataFrame, on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """(year, max_temperature): highest valid reading per year; years with no
    valid reading get no row.  Copies of a line change nothing."""
    return (valid_readings(lines, on_malformed).groupBy("year")
            .agg(F.max("temperature").alias("max_temperature")))


def min_temperature(lines: DataFrame, on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """(year, min_temperature): lowest valid reading per year (-9999 is a
    reading, only +9999 means missing)."""
    return (valid_readings(lines, on_malformed).groupBy("year")
            .agg(F.min("temperature").alias("min_temperature")))


def _extremes():
    return (F.max("temperature").alias("max_temperature"),
            F.min("temperature").alias("min_temperature"),
            F.count("*").alias("readings"))


def temperature_extremes(lines: DataFrame) -> DataFrame:
    """(year, max_temperature, min_temperature, readings) in one pass."""
    return valid_readings(lines).groupBy("year").agg(*_extremes())


def monthly_temperature_extremes(lines: DataFrame) -> DataFrame:
    """(year, month, max_temperature, min_temperature, readings); year and
    month are the text at characters 16-19 and 20-21."""
    return valid_readings(lines).groupBy("year", "month").agg(*_extremes())


def station_year_extremes(lines: DataFrame) -> DataFrame:
    """(station, year, max_temperature, min_temperature, readings)."""
    return valid_readings(lines).groupBy("station", "year").agg(*_extremes())


def reading_quality_profile(lines: DataFrame) -> DataFrame:
    """(year, quality, lines, missing): well-formed stored lines per year and
    quality code, and how many of them hold the missing value 9999."""
    fields = weather_fields(lines).where(F.col("well_formed"))
    return fields.groupBy("year", "quality").agg(
        F.count("*").alias("lines"),
        F.count_if(F.col("temperature") == 9999).alias("missing"),
    )


def station_coverage(lines: DataFrame) -> DataFrame:
    """(station, first_year, last_year, lines, valid, malformed) per station
    with at least one line of 15 or more characters.  Years come from
    well-formed lines only (NULL when a station has none)."""
    fields = weather_fields(lines).where(F.col("station").isNotNull())
    well_year = F.when(F.col("well_formed"), F.col("year"))
    return fields.groupBy("station").agg(
        F.min(well_year).alias("first_year"),
        F.max(well_year).alias("last_year"),
        F.count_if(F.col("well_formed")).alias("lines"),
        F.count_if(F.col("valid")).alias("valid"),
        F.count_if(~F.col("well_formed")).alias("malformed"),
    )


def hot_station_share(lines: DataFrame) -> DataFrame:
    """(rank, station, lines, share): each station's share of all well-formed
    stored lines, largest first (ties by station).

    The lines are read once: per-station counts combine partially before
    the shuffle, and the ranking window over the stations (one row each)
    also yields the grand total.
    """
    fields = weather_fields(lines).where(F.col("well_formed"))
    per_station = fields.groupBy("station").agg(F.count("*").alias("lines"))
    order = Window.orderBy(F.desc("lines"), F.asc("station"))
    everything = Window.partitionBy()
    return per_station.select(
        F.row_number().over(order).cast("int").alias("rank"), "station", "lines",
        (F.col("lines") / F.sum("lines").over(everything)).cast("double").alias("share"),
    )


def distinct_observations(lines: DataFrame, *keep: str) -> DataFrame:
    """(line_id, *keep): valid readings with identical line texts (after
    dropping a trailing CR) as one, under the smallest line_id.

    Texts are compared by their SHA-256, since some lines are thousands of
    characters long; the partial step removes copies that meet in one task.
    ``keep`` names decoded columns, which are functions of the text.
    """
    valid = valid_readings(lines).withColumn("digest", F.unhex(F.sha2("body", 256)))
    return valid.groupBy("digest", *keep).agg(F.min("line_id").alias("line_id")).select("line_id", *keep)


def yearly_mean_temperature(lines: DataFrame) -> DataFrame:
    """(station, year, observations, mean_temperature): mean valid reading per
    station and year, counting each distinct observation line once."""
    return distinct_observations(lines, "station", "year", "temperature").groupBy("station", "year").agg(
        F.count("*").alias("observations"),
        F.avg("temperature").cast("double").alias("mean_temperature"),
    )


def station_trend_fit(lines: DataFrame, min_years: int = 3) -> DataFrame:
    """(station, years, slope, intercept): least-squares line through each
    station's yearly means, years weighted equally; only year texts of four
    ASCII digits take part.

    Uses the population covariance and variance aggregates, which are
    computed with numerically stable updates, so the slope does not suffer
    from cancellation in sums of squared years.
    """
    means = yearly_mean_temperature(lines).where(F.col("year").rlike(r"^[0-9]{4}\z"))
    points = means.select("station", F.col("year").cast("int").alias("x"),
                          F.col("mean_temperature").alias("y"))
    fitted = points.groupBy("station").agg(
        F.count("*").alias("years"),
        F.covar_pop("x", "y").alias("cxy"),
        F.var_pop("x").alias("vx"),
        F.avg("x").alias("mx"),
        F.avg("y").alias("my"),
    ).where(F.col("years") >= min_years)
    slope = F.col("cxy") / F.col("vx")
    return fitted.select(
        "station", F.col("years").cast("int").alias("years"),
        slope.alias("slope"), (F.col("my") - slope * F.col("mx")).alias("intercept"),
    )


# KLL sketch size parameter for the approximate median: the normalized
# rank error is about 0.14% (99% confidence) at this size.
MEDIAN_SKETCH_K = 2000


def temperature_median_approx(lines: DataFrame, k: int = MEDIAN_SKETCH_K) -> DataFrame:
    """(year, median_temperature, readings): approximate median valid reading
    per year, and the exact number of its readings.

    Each task summarizes its readings per year in a KLL quantile sketch;
    the sketches are merged per year within buckets of tasks and then per
    year, and the median is read from the merged sketch.  The returned
    value's rank is within about 0.14% of n (n readings in the year) of the
    true median's rank; no year's readings are gathered in one place.
    """
    readings = valid_readings(lines).select("year", F.col("temperature").cast("bigint").alias("t"))
    partial = readings.groupBy("year", merge_bucket()).agg(
        F.kll_sketch_agg_bigint("t", k).alias("sketch"), F.count("*").alias("readings"))
    merged = partial.groupBy("year").agg(
        F.kll_merge_agg_bigint("sketch").alias("sketch"), F.sum("readings").alias("readings"))
    median = F.kll_sketch_get_quantile_bigint("sketch", F.lit(0.5)).cast("int")
    return merged.select("year", median.alias("median_temperature"), "readings")


def temperature_anomalies(lines: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Valid readings more than ``sigmas`` population standard deviations from
    their station's mean for the same calendar month.

    Columns: line_id, station, month, temperature, z (deviations from the
    mean).  Identical line texts are one observation.  The per (station, month) statistics are a small
    aggregate joined back to the readings; AQE measures it and broadcasts it
    when it is small, otherwise splits the hot station's partitions.
    """
    readings = distinct_observations(lines, "station", "month", "temperature")
    stats = readings.groupBy("station", "month").agg(
        F.avg("temperature").alias("mean"),
        F.stddev_pop("temperature").alias("deviation"),
    )
    joined = readings.join(stats, ["station", "month"])
    off = F.col("temperature") - F.col("mean")
    flagged = joined.where((F.col("deviation") > 0) & (F.abs(off) > F.lit(sigmas) * F.col("deviation")))
    return flagged.select("line_id", "station", "month", "temperature", (off / F.col("deviation")).alias("z"))


def record_high_years(lines: DataFrame) -> DataFrame:
    """(station, year, max_temperature, previous_record): years whose maximum
    beat every earlier year of the same station (the first year always does).

    Readings are first reduced to one maximum per (station, year); the
    running-maximum window then orders at most one row per year per station.
    """
    yearly = valid_readings(lines).groupBy("station", "year").agg(
        F.max("temperature").alias("max_temperature"))
    earlier = Window.partitionBy("station").orderBy("year").rowsBetween(Window.unboundedPreceding, -1)
    with_previous = yearly.withColumn("previous_record", F.max("max_temperature").over(earlier))
    records = with_previous.where(F.col("previous_record").isNull()
                                  | (F.col("max_temperature") > F.col("previous_record")))
    return records.select("station", "year", "max_temperature", "previous_record")


def station_gap_days(lines: DataFrame) -> DataFrame:
    """(station, longest_gap_days, gap_start): the longest run of calendar days
    without a valid reading between a station's first and last valid dated
    reading, and the first day of the earliest such run (NULL when 0).

    Readings collapse to distinct (station, day) first, so the per-station
    window orders at most one row per calendar day.
    """
    readings = valid_readings(lines).select(
        "station", calendar_date(F.col("day_text"), "yyyyMMdd").alias("day"))
    days = readings.where(F.col("day").isNotNull()).distinct()
    order = Window.partitionBy("station").orderBy("day")
    previous = F.lag("day").over(order)
    gaps = days.select("station", "day", previous.alias("previous"))
    gaps = gaps.select(
        "station",
        (F.datediff("day", "previous") - 1).alias("gap"),
        F.date_add("previous", 1).alias("start"),
    )
    # Largest gap first, earliest start among equals; rows without a
    # predecessor (gap NULL) and back-to-back days (gap 0) never win.
    best = gaps.groupBy("station").agg(
        F.min(F.when(F.col("gap") > 0, F.struct((-F.col("gap")).alias("neg_gap"), "start"))).alias("best"))
    return best.select(
        "station",
        F.coalesce(-F.col("best.neg_gap"), F.lit(0)).cast("int").alias("longest_gap_days"),
        F.col("best.start").alias("gap_start"),
    )
