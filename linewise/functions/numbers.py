"""Column expressions that decode numbers and dates from text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A signed reading is a sign and four ASCII digits, or five ASCII digits.
SIGNED_READING_PATTERN = r"^([+-][0-9]{4}|[0-9]{5})\z"

# A finite decimal number: optional sign, digits with an optional fraction
# (or a bare fraction) and an optional exponent, surrounded by spaces.
DECIMAL_PATTERN = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *\z"

# YYYY-MM-DD and YYYYMMDD shapes; the calendar check is done by to_date.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
COMPACT_DATE_PATTERN = r"^[0-9]{8}\z"

# HH:MM with hour 00-23 and minute 00-59.
CLOCK_PATTERN = r"^([01][0-9]|2[0-3]):[0-5][0-9]\z"


def is_signed_reading(text: Column) -> Column:
    """True when the text is a well-formed signed reading (never NULL)."""
    return F.coalesce(text.rlike(SIGNED_READING_PATTERN), F.lit(False))


def signed_reading(text: Column) -> Column:
    """Integer value of a well-formed signed reading, else NULL."""
    return F.when(is_signed_reading(text), text.try_cast("int"))


def decimal_value(text: Column) -> Column:
    """The text as a double when it is written as a decimal number, else
    NULL; an overflowing exponent gives infinity."""
    return F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))


def names_no_point(text: Column) -> Column:
    """True for a coordinate written as exactly ``NaN`` or ``Infinity``, with
    an optional sign and spaces around it."""
    return text.rlike(r"^ *[+-]?(NaN|Infinity) *\z")


def finite_decimal(text: Column) -> Column:
    """The text as a finite double when it is a decimal number, else NULL.

    Overflowing exponents give infinity, which is rejected as well.
    """
    value = F.when(text.rlike(DECIMAL_PATTERN), F.trim(text).try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def planar_coordinates(text: Column) -> Column:
    """A coordinate field as a finite double, NULL when not a decimal number."""
    return finite_decimal(text)


def calendar_date(text: Column, fmt: str = "yyyy-MM-dd") -> Column:
    """The text as a DATE when it is a real calendar date in the given
    fixed-width format, else NULL."""
    shape = ISO_DATE_PATTERN if fmt == "yyyy-MM-dd" else COMPACT_DATE_PATTERN
    return F.when(text.rlike(shape), F.try_to_date(text, fmt))


def clock_hour(text: Column) -> Column:
    """Hour of an HH:MM time of day, else NULL."""
    return F.when(text.rlike(CLOCK_PATTERN), F.substring(text, 1, 2).cast("int"))
