"""Column expressions that render KML 2.2 placemarks and documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Header and footer lines of every KML document, in document order.
KML_HEADER_LINES = (
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<kml xmlns="http://www.opengis.net/kml/2.2">',
    "<Document>",
)
KML_FOOTER_LINES = ("</Document>", "</kml>")

KML_HEADER = "\n".join(KML_HEADER_LINES)
KML_FOOTER = "\n".join(KML_FOOTER_LINES)


def xml_escape(text: Column) -> Column:
    """Escape &, < and > (ampersand first, so nothing is escaped twice)."""
    escaped = F.replace(text, F.lit("&"), F.lit("&amp;"))
    escaped = F.replace(escaped, F.lit("<"), F.lit("&lt;"))
    return F.replace(escaped, F.lit(">"), F.lit("&gt;"))


def coordinate_string(lon: Column, lat: Column) -> Column:
    """``lon,lat,0`` from the raw text fields, longitude first, untouched.

    concat (not concat_ws) keeps a NULL field from silently disappearing.
    """
    return F.concat(lon, F.lit(","), lat, F.lit(",0"))


def placemark(coordinates: Column, description_prefix: Column | str) -> Column:
    """Six-line placemark: description (prefix then coordinates) and a point.

    Field text is escaped here; the prefix is escaped too, so categories or
    place names holding &, < or > still give well-formed XML.
    """
    prefix = description_prefix if isinstance(description_prefix, Column) else F.lit(description_prefix)
    coords = xml_escape(coordinates)
    return F.concat(
        F.lit("<Placemark>\n<description>"), xml_escape(prefix), coords,
        F.lit("</description>\n<Point>\n<coordinates>"), coords,
        F.lit("</coordinates>\n</Point>\n</Placemark>"),
    )


kml_placemark = placemark


def document_from_sorted(placemarks: Column) -> Column:
    """A complete document from an array of placemarks already in order."""
    return F.concat(F.lit(KML_HEADER + "\n"), F.array_join(placemarks, "\n"), F.lit("\n" + KML_FOOTER))
