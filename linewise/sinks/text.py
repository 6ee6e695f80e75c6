"""Plain text sinks: ``key<TAB>value`` lines, bare keys, ordered reports.

Spark's text writer emits each value followed by LF with no header, quoting
or escaping (the CSV writer would quote a token holding a double quote).
Every writer refuses an output location that already exists.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.sinks.files import refuse_existing


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def write_key_value(df: DataFrame, key: str | Column, value: str | Column, path: str) -> None:
    """One ``key<TAB>value`` line per row; integers print without sign or
    padding.  Lines are in no particular order (one file per task)."""
    refuse_existing(path)
    line = F.concat(_col(key).cast("string"), F.lit("\t"), _col(value).cast("string"))
    df.select(line.alias("value")).write.mode("errorifexists").text(path)


def write_keys(df: DataFrame, key: str | Column, path: str) -> None:
    """One line per row holding the key alone, with no trailing tab."""
    refuse_existing(path)
    df.select(_col(key).cast("string").alias("value")).write.mode("errorifexists").text(path)


def write_ordered_lines(df: DataFrame, columns: Sequence[str], order: Sequence[str | Column], path: str) -> None:
    """Tab-joined lines in a global order: a range-partitioned sort, so the
    part files read in name order give the lines in order."""
    refuse_existing(path)
    line = F.concat_ws("\t", *[F.col(c).cast("string") for c in columns])
    df.orderBy(*order).select(line.alias("value")).write.mode("errorifexists").text(path)
