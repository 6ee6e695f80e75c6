"""Incidents whose planar point and map coordinates name different places."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.geo import planar_distance_m
from linewise.functions.numbers import finite_decimal
from linewise.session import ensure_checkpoint_dir
from linewise.sources.incidents import located

#: The smallest residual, in feet, that still changes a point's weight.
FINEST = 0.01


def _weighted_sums(batches: Iterator[pa.RecordBatch], fits: np.ndarray, finest: float) -> Iterator[pa.RecordBatch]:
    """The normal equations of both coordinates, each point weighted by one over its residual."""
    total = np.zeros((2, 3, 4))
    for batch in batches:
        x, y, lat, lon, n = (batch.column(i).to_numpy().astype(float) for i in range(5))
        terms = np.stack([np.ones(len(n)), lat, lon])
        for axis, value in enumerate((x, y)):
            weight = n / np.maximum(np.abs(value - fits[axis] @ terms), finest)
            total[axis] += (terms * weight) @ np.concatenate((terms, value[None])).T
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["place", "value"])


def least_absolute_fit(points: DataFrame, rounds: int = 100) -> np.ndarray:
    """The a, b and c of a + b*lat + c*lon, for x and for y, that make the sum
    of absolute differences smallest.

    ``points`` has x, y, lat, lon and how often each occurs, n; it is read
    once a round.  Each round is a least-squares fit in which far points count
    less, by their distance from the last fit, so wrong ones do not bend it.
    Tasks send 24 sums each.
    """
    fits, finest = np.zeros((2, 3)), 1e6
    for _ in range(rounds):
        sums = points.select("x", "y", "lat", "lon", "n").mapInArrow(
            lambda batches, fits=fits, finest=finest: _weighted_sums(batches, fits, finest), "place long, value double")
        total = np.zeros(24)
        for row in sums.groupBy("place").agg(F.sum("value").alias("value")).collect():
            total[row.place] = row.value
        before, fits = fits, np.array([np.linalg.lstsq(t[:, :3], t[:, 3], rcond=None)[0] for t in total.reshape(2, 3, 4)])
        if finest == FINEST and np.abs(fits - before).sum(axis=1).max() < FINEST:
            break
        finest = max(finest / 8, FINEST)
    return fits


def misplaced_incidents(lines: DataFrame, beyond_m: float = 100.0, within_degrees: float = 1.0) -> DataFrame:
    """(source_file, line_no, offset_m): incidents whose planar point lies more
    than ``beyond_m`` metres from where their latitude and longitude put them.

    The conversion between the two is learnt from the incidents themselves,
    from all within ``within_degrees`` of the median latitude and longitude.
    Incidents count once per position and need all four numbers.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    placed = (located(lines).select("source_file", "line_no", "x", "y", finite_decimal(F.col("lat")).alias("lat"), finite_decimal(F.col("lon")).alias("lon"))
              .where("lat is not null and lon is not null").dropDuplicates(["source_file", "line_no"]).checkpoint())

    def median(name: str) -> Column:
        # The lower of two middle values, and the higher one from the other end.
        return (F.percentile_approx(name, 0.5) - F.percentile_approx(-F.col(name), 0.5)) / 2

    middle = placed.agg(median("lat").alias("lat"), median("lon").alias("lon")).first()
    lat, lon = (F.col(name) - F.lit(middle[name] or 0.0) for name in ("lat", "lon"))
    usual = (placed.where((F.abs(lat) <= within_degrees) & (F.abs(lon) <= within_degrees))
             .groupBy("x", "y", lat.alias("lat"), lon.alias("lon")).agg(F.count("*").alias("n")).checkpoint())
    x, y = (F.lit(float(a)) + F.lit(float(b)) * lat + F.lit(float(c)) * lon for a, b, c in least_absolute_fit(usual))
    return (placed.select("source_file", "line_no", planar_distance_m(F.col("x"), F.col("y"), x, y).alias("offset_m"))
            .where(F.col("offset_m") > beyond_m))
