"""Per-row computation that the optimizer must not duplicate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
    """Add columns that are computed exactly once per row.

    The optimizer freely copies a projected expression into every filter or
    projection that uses it, and pushes filters below repartitioning.  For
    costly parsing (regular expressions, splits) that means the same work
    many times per row, in the scan task.  Emitting the columns through a
    one-row generator keeps them as plain attributes for everything above it.
    """
    packed = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
