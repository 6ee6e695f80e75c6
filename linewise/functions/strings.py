"""Column expressions for raw landed lines and tokens."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: space, tab, LF, CR and form feed.  Vertical tab, no-break
# space and zero-width space are not separators and stay inside tokens.
TOKEN_SEPARATORS = " \t\n\r\f"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"
SEPARATOR_RUN_PATTERN = r"[ \t\n\r\f]+"

BYTE_ORDER_MARK = "﻿"


def drop_trailing_cr(line: Column) -> Column:
    """Remove one carriage return at the end of a line, if present."""
    return F.when(line.endswith("\r"), line.substr(F.lit(1), F.length(line) - 1)).otherwise(line)


def drop_leading_bom(line: Column, line_no: Column | None = None) -> Column:
    """Remove a U+FEFF at the start of the line (only on line 1 when given)."""
    starts = line.startswith(BYTE_ORDER_MARK)
    if line_no is not None:
        starts = starts & (line_no == 1)
    return F.when(starts, F.substring(line, 2, 1 << 30)).otherwise(line)


def tokenize(text: Column) -> Column:
    """Array of the maximal runs of non-separator characters; no empty tokens.

    Splitting at separator runs leaves at most one empty element (when the
    text starts with a separator), which array_remove drops.  NULL text gives
    NULL, which explode turns into no rows.
    """
    return F.array_remove(F.split(text, SEPARATOR_RUN_PATTERN, -1), "")


def ascii_lower(text: Column) -> Column:
    """Map only A-Z to a-z; every other character, Unicode letters included,
    is left alone (so the Kelvin sign never matches k)."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def ascii_upper(text: Column) -> Column:
    """Map only a-z to A-Z."""
    return F.translate(text, string.ascii_lowercase, string.ascii_uppercase)


def contains_ascii_folded(text: Column, needle: Column | str) -> Column:
    """True when the needle occurs literally in the text after folding only
    ASCII letters on both sides; the needle has no pattern meaning."""
    folded_needle = ascii_lower(needle if isinstance(needle, Column) else F.lit(needle))
    return ascii_lower(text).contains(folded_needle)


def is_blank(text: Column) -> Column:
    """True for text made only of spaces, tabs, form feeds and CRs (or empty)."""
    return F.regexp_replace(text, r"[ \t\f\r]", "") == ""


def physical_lines(text: Column) -> Column:
    """Split a stored line at CRLF, lone CR and LF; a line end at the very end
    closes the last piece and adds no empty one."""
    return F.split(F.regexp_replace(text, r"(?:\r\n|\r|\n)\z", ""), r"\r\n|\r|\n", -1)
