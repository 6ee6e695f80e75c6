"""Fixed-width weather observation lines: layout, parsing and quarantine.

Layout (1-based character positions): 5-15 station (USAF 5-10, WBAN 11-15);
16-19 year; 20-21 month; 16-23 date YYYYMMDD; 24-27 time HHMM; 88-92 air
temperature in tenths of a degree C (sign and four digits, or five digits);
93 temperature quality code.  A trailing CR is dropped before positions are
taken.  A line is well formed when it has at least 93 characters and a
well-formed temperature field.  A reading is valid when it is not the
missing value 9999 (``-9999`` is a real reading) and its quality code is one
of 0, 1, 4, 5, 9.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.numbers import calendar_date, is_signed_reading
from linewise.functions.strings import drop_trailing_cr
from linewise.sources.staging import computed_once

MISSING_TEMPERATURE = 9999
VALID_QUALITY_CODES = ("0", "1", "4", "5", "9")
MIN_LINE_LENGTH = 93
STATION_END = 15

REASON_SHORT = "short"
REASON_BAD_TEMPERATURE = "bad_temperature"

ON_MALFORMED_DROP = "drop"
ON_MALFORMED_FAIL = "fail"


# Weather layout: column -> (1-based start, length).
WEATHER_LAYOUT = {"year": (16, 4), "temperature": (88, 5), "quality": (93, 1)}


def scan_fixed_width(lines: DataFrame, layout: dict[str, tuple[int, int]] | None = None,
                     on_malformed: str = ON_MALFORMED_DROP, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fixed-width lines as a table: one text column per layout entry, with
    ``temperature`` decoded as a signed reading.

    A line is malformed when, after dropping a trailing CR, it is shorter
    than the layout or its temperature field is not a signed reading; such
    lines are left out (``drop``) or stop the job (``fail``).  ``keep``
    columns are passed through.
    """
    layout = layout or WEATHER_LAYOUT
    body = drop_trailing_cr(F.col("line"))
    end = max(start + length - 1 for start, length in layout.values())
    staged = lines.withColumn("body", body)
    columns = {name: F.substring("body", start, length) for name, (start, length) in layout.items()}
    well_formed = F.length("body") >= end
    if "temperature" in columns:
        well_formed = well_formed & is_signed_reading(columns["temperature"])
        columns["temperature"] = F.when(well_formed, columns["temperature"].try_cast("int"))
    decoded = computed_once(staged, {**columns, "well_formed": well_formed})
    return guard_malformed(decoded, on_malformed).select(*keep, *layout)


def filter_missing(df: DataFrame, col: str = "temperature", missing: int = MISSING_TEMPERATURE) -> DataFrame:
    """Rows whose reading is not the missing value (only +9999: -9999 stays)."""
    return df.where(F.col(col) != F.lit(missing))


def filter_quality(df: DataFrame, col: str = "quality", codes: str = "".join(VALID_QUALITY_CODES)) -> DataFrame:
    """Rows whose quality code is one of the given characters."""
    return df.where(F.col(col).isin(*codes))


def weather_fields(lines: DataFrame, missing: int = MISSING_TEMPERATURE,
                   quality_codes: tuple[str, ...] = VALID_QUALITY_CODES) -> DataFrame:
    """Add the decoded layout columns to a DataFrame with a ``line`` column.

    Added: body (line without its trailing CR), length, station (NULL under
    15 characters), year, month, day_text, obs_time,
    well_formed, temperature and quality (NULL unless well formed), valid.
    The decoding runs once per row (see :func:`computed_once`).
    """
    staged = lines.withColumn("body", drop_trailing_cr(F.col("line")))
    length = F.length("body")
    temperature_text = F.substring("body", 88, 5)
    well_formed = (length >= MIN_LINE_LENGTH) & is_signed_reading(temperature_text)
    decoded = computed_once(staged, {
        "length": length,
        "station": F.when(length >= STATION_END, F.substring("body", 5, 11)),
        "year": F.substring("body", 16, 4),
        "month": F.substring("body", 20, 2),
        "day_text": F.substring("body", 16, 8),
        "obs_time": F.substring("body", 24, 4),
        "well_formed": well_formed,
        "temperature": F.when(well_formed, temperature_text.try_cast("int")),
        "quality": F.when(well_formed, F.substring("body", 93, 1)),
    })
    valid = (F.col("well_formed") & (F.col("temperature") != F.lit(missing))
             & F.col("quality").isin(*quality_codes))
    return decoded.withColumn("valid", F.coalesce(valid, F.lit(False)))


def malformed_reason() -> Column:
    """Quarantine reason of a decoded line, NULL for a well-formed one."""
    return (F.when(F.col("length") < MIN_LINE_LENGTH, F.lit(REASON_SHORT))
            .when(~F.col("well_formed"), F.lit(REASON_BAD_TEMPERATURE)))


def guard_malformed(fields: DataFrame, on_malformed: str) -> DataFrame:
    """Apply the bad-line policy to decoded lines.

    ``drop`` leaves malformed lines out (they are reported by
    :func:`weather_malformed`); ``fail`` raises on the first one met.  The
    guard sits in one predicate with its own precondition, so optimizer
    reordering cannot make it fire on other rows.
    """
    if on_malformed == ON_MALFORMED_DROP:
        return fields.where(F.col("well_formed"))
    if on_malformed == ON_MALFORMED_FAIL:
        failure = F.raise_error(F.concat(F.lit("malformed weather line: "), F.col("line")))
        return fields.where(F.when(~F.col("well_formed"), failure.cast("boolean")).otherwise(F.lit(True)))
    raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")


def valid_readings(lines: DataFrame, on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """Decoded well-formed lines whose reading is valid."""
    return guard_malformed(weather_fields(lines), on_malformed).where(F.col("valid"))


def weather_parse(lines: DataFrame, on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """Typed readings of every well-formed stored line (copies included);
    others are left out or, with ``fail``, stop the job.

    Columns: line_id, station, year, obs_date (NULL unless characters 16-23
    are a real YYYYMMDD date), obs_time, temperature, quality, valid.
    """
    fields = guard_malformed(weather_fields(lines), on_malformed)
    return fields.select(
        "line_id", "station", "year",
        calendar_date(F.col("day_text"), "yyyyMMdd").alias("obs_date"),
        "obs_time", "temperature", "quality", "valid",
    )


def weather_malformed(lines: DataFrame) -> DataFrame:
    """Quarantine: every stored line the temperature jobs cannot parse.

    Columns: line_id, source_file, line (as stored), reason (``short`` under
    93 characters, else ``bad_temperature``).
    """
    fields = weather_fields(lines)
    return (fields.where(~F.col("well_formed"))
            .select("line_id", "source_file", "line", malformed_reason().alias("reason")))


def weather_dedupe(lines: DataFrame) -> DataFrame:
    """Drop redelivered lines, keeping the first landed copy of each line of
    each file (earliest ingested_at, then smallest line_id).

    Columns as weather_lines: line_id, source_file, line, ingested_at.
    """
    first = F.min(F.struct("ingested_at", "line_id")).alias("first")
    kept = lines.groupBy("source_file", "line").agg(first)
    return kept.select(
        F.col("first.line_id").alias("line_id"), "source_file", "line",
        F.col("first.ingested_at").alias("ingested_at"),
    )
