"""Planar geometry on incident coordinates (feet) with distances in metres."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

METRES_PER_FOOT = 0.3048


def planar_distance_m(x: Column, y: Column, cx: Column | float, cy: Column | float) -> Column:
    """Euclidean distance in metres between planar points given in feet.

    The order is fixed: square root of the summed squares in feet, then the
    conversion to metres.  hypot() or converting first would round
    differently on some points and move them across a radius boundary.
    """
    cx = cx if isinstance(cx, Column) else F.lit(float(cx))
    cy = cy if isinstance(cy, Column) else F.lit(float(cy))
    dx = x - cx
    dy = y - cy
    return F.sqrt(dx * dx + dy * dy) * F.lit(METRES_PER_FOOT)


planar_distance = planar_distance_m


def filter_radius(df, x: str, y: str, center: tuple[float, float], radius_m: float):
    """Rows strictly within ``radius_m`` metres of the centre; NaN distances
    and the exact boundary are outside."""
    distance = planar_distance_m(F.col(x), F.col(y), center[0], center[1])
    return df.where(distance < F.lit(float(radius_m)))


def grid_cell(value: Column, cell_size: float) -> Column:
    """Index of the grid cell holding a coordinate; negative values round down."""
    return F.floor(value / F.lit(float(cell_size))).cast("bigint")
