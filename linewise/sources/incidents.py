"""Tab-separated incident export lines: field splitting, parsing, quarantine.

Fields (1-based): 1 X and 2 Y planar coordinates in feet; 3 time HH:MM;
4 block address; 5 offense category; 6 date YYYY-MM-DD; 7 tract; 8 latitude;
9 longitude.  A line is split after dropping one trailing CR; every tab
separates (a double quote is an ordinary character) and trailing empty
fields are dropped, so an empty line has no fields.  A line whose first
field is exactly ``X`` is a header, wherever it appears in the file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.numbers import calendar_date, decimal_value
from linewise.sources.staging import computed_once

HEADER_MARKER = "X"
MIN_FIELDS = 5
LOCATION_FIELDS = 9

REASON_TOO_FEW_FIELDS = "too_few_fields"
REASON_BAD_POINT = "bad_point"
REASON_SHORT_LOCATION = "short_location"

ON_MALFORMED_DROP = "drop"
ON_MALFORMED_FAIL = "fail"

# One trailing CR, and the tabs right before it, end no field.
_TRAILING_EMPTY_FIELDS = r"\t*\r?\z"


def field(n: int) -> Column:
    """Field n (1-based) of a split line, NULL when absent."""
    return F.get(F.col("fields"), n - 1)


# Incident positions read by the jobs: column -> 1-based field number.
INCIDENT_POSITIONS = {"x": 1, "y": 2, "offense": 5, "lat": 8, "lon": 9}


def scan_delimited(lines: DataFrame, positions: dict[str, int] | None = None, sep: str = "\t",
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Delimited lines as a table of text columns by field position.

    One trailing CR and trailing empty fields are dropped first (so an
    empty line has no fields); every separator splits (no quoting, no
    trimming); an absent field is NULL.  ``keep`` columns are passed through.
    """
    positions = positions or INCIDENT_POSITIONS
    quoted = "\\Q" + sep + "\\E"
    body = F.regexp_replace(F.col("line"), f"(?:{quoted})*\\r?\\z", "")
    parts = F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, quoted, -1))
    staged = lines.select(*keep, parts.alias("parts"))
    return staged.select(*keep, *[F.get(F.col("parts"), n - 1).alias(name) for name, n in positions.items()])


def filter_header(df: DataFrame, col: str = "x", marker: str = HEADER_MARKER) -> DataFrame:
    """Rows whose first field is not the header marker, wherever they are."""
    return df.where(~F.coalesce(F.col(col) == marker, F.lit(False)))


def filter_category(df: DataFrame, col: str, values) -> DataFrame:
    """Rows whose category equals one of the values exactly (case-sensitive,
    untrimmed)."""
    values = [values] if isinstance(values, str) else list(values)
    return df.where(F.col(col).isin(*values))


def is_header() -> Column:
    return F.coalesce(field(1) == HEADER_MARKER, F.lit(False))


def incident_fields(lines: DataFrame, point: Column | None = None) -> DataFrame:
    """Split lines and name the fields the jobs use.

    Added: fields, n_fields, header, x_text, y_text, occurred_time, address,
    offense, date_text, lat and lon as text.  With ``point``, a condition on
    ``field(n)``, also x and y (finite doubles or NULL), parsed only in lines
    where it holds.  One generator emits them all: a filter moved in between
    would hide lines from jobs that stop at malformed ones.
    """
    fields = F.split(F.regexp_replace(F.col("line"), _TRAILING_EMPTY_FIELDS, ""), "\t", -1)
    staged = lines.withColumn("fields", fields)
    empty = (F.size("fields") == 1) & (F.get(F.col("fields"), 0) == "")
    values = {} if point is None else {
        name: F.when(point, decimal_value(field(n))) for n, name in enumerate(("x_value", "y_value"), 1)}
    named = computed_once(staged, {
        "n_fields": F.when(empty, F.lit(0)).otherwise(F.size("fields")),
        "header": is_header(),
        "x_text": field(1),
        "y_text": field(2),
        "occurred_time": field(3),
        "address": field(4),
        "offense": field(5),
        "date_text": field(6),
        "lat": field(8),
        "lon": field(9),
        **values,
    })
    return named if point is None else named.withColumn("x", _finite("x_value")).withColumn("y", _finite("y_value"))


def _finite(name: str) -> Column:
    return F.when(F.abs(F.col(name)) < float("inf"), F.col(name))


def records(lines: DataFrame, point: Column | None = None) -> DataFrame:
    """Non-header lines with at least five fields (repeats included), with x
    and y where ``point`` holds, if given."""
    fields = incident_fields(lines, point)
    return fields.where(~F.col("header") & (F.col("n_fields") >= MIN_FIELDS))


def located(lines: DataFrame) -> DataFrame:
    """Records whose x and y are finite decimal numbers."""
    return records(lines, F.lit(True)).where(F.col("x").isNotNull() & F.col("y").isNotNull())


def incident_parse(lines: DataFrame) -> DataFrame:
    """Typed incident records; headers and lines under five fields give none.

    Columns: source_file, line_no, x, y (finite doubles or NULL),
    occurred_time, address, offense, occurred_date (NULL unless a real
    YYYY-MM-DD date), lat, lon.  Text fields are untrimmed.
    """
    return records(lines, F.lit(True)).select(
        "source_file", "line_no", "x", "y", "occurred_time", "address", "offense",
        calendar_date(F.col("date_text")).alias("occurred_date"), "lat", "lon",
    )


def malformed_reason() -> Column:
    """Why the incident jobs would reject a split line; NULL if they would not."""
    return (F.when(F.col("header"), F.lit(None).cast("string"))
            .when(F.col("n_fields") < MIN_FIELDS, F.lit(REASON_TOO_FEW_FIELDS))
            .when(F.col("x").isNull() | F.col("y").isNull(), F.lit(REASON_BAD_POINT))
            .when(F.col("n_fields") < LOCATION_FIELDS, F.lit(REASON_SHORT_LOCATION)))


def incident_dedupe(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no).

    Rows sharing a position are exact copies (a file landed twice), so any
    copy may stand for them; dropDuplicates plans as an aggregation whose
    partial step removes copies before the shuffle.
    """
    return lines.dropDuplicates(["source_file", "line_no"])


def incident_malformed(lines: DataFrame) -> DataFrame:
    """Quarantine of lines the incident jobs would reject, once per position.

    Columns: source_file, line_no, line, reason (too_few_fields, bad_point or
    short_location).  Headers are never rejected.
    """
    fields = incident_fields(lines.select("source_file", "line_no", "line"), F.lit(True))
    tagged = fields.select("source_file", "line_no", "line", malformed_reason().alias("reason"))
    # Copies of a position are identical, so they get the same reason:
    # filtering first leaves only the few rejected lines to deduplicate.
    return incident_dedupe(tagged.where(F.col("reason").isNotNull()))


def fail_on(df: DataFrame, malformed: Column, what: str) -> DataFrame:
    """Raise on the first row where ``malformed`` holds; keep all others.

    The guard and its precondition form one predicate, so reordering filters
    cannot make it fire on rows other jobs would leave alone.
    """
    failure = F.raise_error(F.concat(F.lit(f"malformed incident line ({what}): "), F.col("line")))
    return df.where(F.when(F.coalesce(malformed, F.lit(False)), failure.cast("boolean"))
                    .otherwise(F.lit(True)))
