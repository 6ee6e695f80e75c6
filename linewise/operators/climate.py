"""Climate work on weather lines: daily summaries, heat waves, shifts of
level, extremes to expect, and the departure of the whole globe.

Lines of identical text are one observation throughout.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.numbers import calendar_date, is_signed_reading
from linewise.functions.strings import drop_trailing_cr
from linewise.operators.weather import distinct_observations, station_year_extremes, yearly_mean_temperature
from linewise.sources.staging import computed_once
from linewise.sources.weather import VALID_QUALITY_CODES, valid_readings, weather_fields

FOUR_DIGITS = r"^[0-9]{4}\z"


def _day() -> Column:
    return calendar_date(F.col("day_text"), "yyyyMMdd")


def station_daily_summary(lines: DataFrame) -> DataFrame:
    """(station, day, readings, max_temperature, min_temperature,
    mean_temperature, mean_dew_point, mean_pressure) in tenths.

    A value counts when it is well formed, not missing and of good quality,
    whatever the line's other values are; days without any have no row.
    """
    def valid(start: int, pattern: Column, missing: int) -> Column:
        value = F.substring("body", start, 5)
        good = pattern & F.substring("body", start + 5, 1).isin(*VALID_QUALITY_CODES)
        number = F.when(good, value.try_cast("int"))
        return F.when(number != missing, number)

    # Some lines are thousands of characters long: their digest stands for them.
    whole = weather_fields(lines).where("well_formed").select("station", "day_text", "body")
    values = computed_once(whole, {
        "digest": F.unhex(F.sha2("body", 256)), "day": _day(),
        "temperature": valid(88, is_signed_reading(F.substring("body", 88, 5)), 9999),
        "dew_point": valid(94, is_signed_reading(F.substring("body", 94, 5)), 9999),
        "pressure": valid(100, F.coalesce(F.substring("body", 100, 5).rlike(r"^[0-9]{5}\z"), F.lit(False)), 99999),
    }).where("day is not null and coalesce(temperature, dew_point, pressure) is not null")
    once = values.select("digest", "station", "day", "temperature", "dew_point", "pressure").distinct()
    return once.groupBy("station", "day").agg(
        F.count("temperature").alias("readings"), F.max("temperature").alias("max_temperature"),
        F.min("temperature").alias("min_temperature"), F.avg("temperature").alias("mean_temperature"),
        F.avg("dew_point").alias("mean_dew_point"), F.avg("pressure").alias("mean_pressure"))


def heat_waves(lines: DataFrame, percent: int = 90, least_days: int = 2) -> DataFrame:
    """(station, start_date, days, peak_temperature, threshold): runs of at
    least ``least_days`` consecutive days that are hotter than the station's
    threshold, the smallest daily maximum that ``percent`` of them do not exceed.

    Readings shrink to a row per station and day before stations are put in order.
    """
    days = (valid_readings(lines).select("station", _day().alias("day"), "temperature").where("day is not null")
            .groupBy("station", "day").agg(F.max("temperature").alias("peak")))
    station = Window.partitionBy("station")
    ranked = days.select("*", F.row_number().over(station.orderBy("peak")).alias("place"), F.count("*").over(station).alias("all"))
    ranked = ranked.withColumn("threshold", F.min(F.when(100 * F.col("place") >= percent * F.col("all"), F.col("peak"))).over(station))
    hot = ranked.where("peak > threshold")
    # Within a run, the day and the number of hot days before it rise together.
    run = F.date_sub("day", F.row_number().over(station.orderBy("day")))
    waves = hot.withColumn("run", run).groupBy("station", "run").agg(
        F.min("day").alias("start_date"), F.count("*").cast("int").alias("days"), F.max("peak").alias("peak_temperature"),
        F.first("threshold").alias("threshold"))
    return waves.where(F.col("days") >= least_days).drop("run")


def pettitt(x: np.ndarray) -> tuple[int, float]:
    """The likeliest place of a shift in a series, as the length of its first
    part, and the probability of so strong a one by chance (Pettitt's test)."""
    order = np.sort(x)
    beats = np.searchsorted(order, x, "left") - (len(x) - np.searchsorted(order, x, "right"))
    strength = np.abs(np.cumsum(beats)[:-1])
    at = int(strength.argmax())
    return at + 1, 2 * math.exp(-6 * int(strength[at]) ** 2 / (len(x) ** 3 + len(x) ** 2))


def station_breakpoints(lines: DataFrame, significance: float = 0.05) -> DataFrame:
    """(station, first_year, shift, p_value): years from which a station's
    yearly means lie on another level, found by Pettitt's test.

    A series is cut at a significant shift and both parts are examined in
    the same way.  A station has one row a year by then, so its series is small.
    """
    def breaks(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("year")
        years, x, found, open_ = series["year"].tolist(), series["mean"].to_numpy(), [], [(0, len(series))]
        while open_:
            begin, end = open_.pop()
            if end - begin < 2:
                continue
            first, p = pettitt(x[begin:end])
            at = begin + first
            if p < significance:
                found.append((series["station"].iloc[0], years[at], x[at:end].mean() - x[begin:at].mean(), p))
                open_ += [(begin, at), (at, end)]
        return pd.DataFrame(found, columns=["station", "first_year", "shift", "p_value"])

    means = yearly_mean_temperature(lines).where(F.col("year").rlike(FOUR_DIGITS))
    return (means.select("station", "year", F.round("mean_temperature", 6).alias("mean"))
            .groupBy("station").applyInPandas(breaks, "station string, first_year string, shift double, p_value double"))


def gumbel_fit(x: np.ndarray) -> tuple[float, float]:
    """Location and scale of the Gumbel distribution under which the values,
    not all equal, are most likely."""
    low = x - x.min()

    def excess(scale: float) -> float:  # rises with the scale, and is zero at the likeliest
        weights = np.exp(-low / scale)
        return scale - low.mean() + float(low @ weights / weights.sum())

    least, most = 0.0, float(low.max())
    while most - least > 1e-12 * most:
        middle = (least + most) / 2
        if middle in (least, most):
            break
        least, most = (middle, most) if excess(middle) < 0 else (least, middle)
    return float(x.min() - most * np.log(np.exp(-low / most).mean())), most


def extreme_return_levels(lines: DataFrame, least_years: int = 10, periods: tuple[int, ...] = (10, 50, 100)) -> DataFrame:
    """(station, years, location, scale, level_T...): the yearly maximum that
    each station exceeds once in T years on average.

    A Gumbel distribution is fitted to the yearly maxima of stations with at
    least ``least_years`` years and maxima that are not all equal.
    """
    names = ["station", "years", "location", "scale", *(f"level_{t}" for t in periods)]

    def fitted(maxima: pd.DataFrame) -> pd.DataFrame:
        location, scale = gumbel_fit(maxima["max_temperature"].to_numpy(float))
        levels = [location - scale * math.log(-math.log(1 - 1 / t)) for t in periods]
        return pd.DataFrame([(maxima["station"].iloc[0], len(maxima), location, scale, *levels)], columns=names)

    station = Window.partitionBy("station")
    yearly = station_year_extremes(lines).select(
        "station", "max_temperature", F.count("*").over(station).alias("years"),
        (F.max("max_temperature").over(station) > F.min("max_temperature").over(station)).alias("varied"))
    return (yearly.where((F.col("years") >= least_years) & F.col("varied")).groupBy("station")
            .applyInPandas(fitted, "station string, years bigint, " + ", ".join(f"{name} double" for name in names[2:])))


def global_temperature_index(lines: DataFrame, first: int = 1931, last: int = 1960, cell_degrees: int = 5) -> DataFrame:
    """(year, month, cells, departure): each month's temperature departure
    from the normals of ``first`` to ``last``, averaged over the globe.

    A station at one position is compared with its own mean for the calendar
    month.  Departures are averaged within cells of ``cell_degrees`` and then
    over the cells, weighted by the cosine of their middle latitude.
    """
    body = drop_trailing_cr(F.col("line"))
    degree = lambda start, length: F.when(F.substring(body, start, length).rlike(r"^[+-][0-9]+\z"), F.substring(body, start, length).try_cast("int"))
    placed = distinct_observations(lines.withColumn("lat", degree(29, 6)).withColumn("lon", degree(35, 7)),
                                   "station", "year", "month", "lat", "lon", "temperature")
    placed = placed.where(F.col("year").rlike(FOUR_DIGITS) & F.col("month").rlike(r"^(0[1-9]|1[0-2])\z")
                          & (F.col("lat") >= -90_000) & (F.col("lat") < 90_000) & F.col("lon").between(-180_000, 180_000))
    series = ["station", "lat", "lon", "month"]
    monthly = placed.groupBy(*series, "year").agg(F.avg("temperature").alias("value"))
    normal = F.avg(F.when(F.col("year").cast("int").between(first, last), F.col("value"))).over(Window.partitionBy(*series))
    cell = lambda name: F.floor(F.col(name) / F.lit(1000 * cell_degrees))
    departures = monthly.select("year", "month", cell("lat").alias("row"), cell("lon").alias("column"), (F.col("value") - normal).alias("departure"))
    cells = departures.where("departure is not null").groupBy("year", "month", "row", "column").agg(F.avg("departure").alias("departure"))
    weight = F.cos(F.radians((F.col("row") + 0.5) * cell_degrees))
    return cells.groupBy("year", "month").agg(
        F.count("*").alias("cells"), F.round(F.sum(weight * F.col("departure")) / F.sum(weight), 6).alias("departure"))
