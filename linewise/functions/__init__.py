"""Column-level building blocks shared by the jobs (JVM-side expressions only)."""

from linewise.functions.geo import METRES_PER_FOOT, grid_cell, planar_distance_m
from linewise.functions.kml import (
    KML_FOOTER,
    KML_HEADER,
    coordinate_string,
    document_from_sorted,
    placemark,
    xml_escape,
)
from linewise.functions.numbers import (
    calendar_date,
    clock_hour,
    finite_decimal,
    is_signed_reading,
    signed_reading,
)
from linewise.functions.strings import (
    ascii_lower,
    ascii_upper,
    contains_ascii_folded,
    drop_leading_bom,
    drop_trailing_cr,
    is_blank,
    physical_lines,
    tokenize,
)

__all__ = [
    "KML_FOOTER", "KML_HEADER", "METRES_PER_FOOT", "ascii_lower", "ascii_upper",
    "calendar_date", "clock_hour", "contains_ascii_folded", "coordinate_string",
    "document_from_sorted", "drop_leading_bom", "drop_trailing_cr", "finite_decimal",
    "grid_cell", "is_blank", "is_signed_reading", "physical_lines", "placemark",
    "planar_distance_m", "signed_reading", "tokenize", "xml_escape",
]
