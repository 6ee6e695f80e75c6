"""Building-block operators wired to a folder of landed tables.

Each function applies one fine-grained operator (a scan, a filter, a
scalar function or a row generator) to the landed tables and returns its
rows, keyed by the row's position in the input, so the operator can be run
and checked on its own.  The DuckDB SQL beside each states the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.geo import filter_radius as radius_filter
from linewise.functions.geo import planar_distance as distance_m
from linewise.functions.kml import coordinate_string as coordinates_of
from linewise.operators import incidents as incident_ops
from linewise.operators import kml
from linewise.operators import text as text_ops
from linewise.operators.aggregates import with_positions
from linewise.plans.incidents import _CENTRE_DISTANCE, _ESCAPE, _FIELDS_SQL, _LOCATED_SQL, _PLACEMARK_SQL
from linewise.plans.incidents import _RADIUS_ROWS_SQL, _RECORDS_SQL
from linewise.plans.text import _FOLD, _TOKENS_SQL
from linewise.plans.weather import _DECODED_SQL
from linewise.sources import incidents as incident_source
from linewise.sources import weather as weather_source
from linewise.sources.tables import INCIDENT_LINES, TEXT_LINES, WEATHER_LINES, read_table


def _text(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TEXT_LINES)


def _weather(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WEATHER_LINES)


def _incidents(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INCIDENT_LINES)


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, word): one row per token of every stored text line."""
    return text_ops.tokens(_text(spark, folder), "line_id")


TOKENIZE_SQL = f"SELECT line_id, word FROM ({_TOKENS_SQL}) t"


def filter_contains(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, word): token occurrences holding ``cool``, ASCII case folded."""
    return text_ops.filter_contains(text_ops.tokens(_text(spark, folder), "line_id"), "word", text_ops.DEFAULT_NEEDLE)


FILTER_CONTAINS_SQL = (f"SELECT line_id, word FROM ({_TOKENS_SQL}) t "
                       f"WHERE contains({_FOLD.format('word')}, {_FOLD.format(repr(text_ops.DEFAULT_NEEDLE))})")


def explode_chars(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, ch): one row per character of every stored text line."""
    return text_ops.explode_chars(_text(spark, folder), "line", "line_id")


EXPLODE_CHARS_SQL = """
SELECT line_id, ch FROM (
  SELECT line_id, unnest(regexp_extract_all(line, '(?s).')) AS ch FROM text_lines WHERE line IS NOT NULL)
WHERE ch NOT IN (' ', chr(10))
"""


def filter_ascii_letters(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, ch): the ASCII letters among the characters of all lines."""
    return text_ops.filter_ascii_letters(explode_chars(spark, folder))


FILTER_ASCII_LETTERS_SQL = f"SELECT line_id, ch FROM ({EXPLODE_CHARS_SQL}) c WHERE regexp_full_match(ch, '[a-zA-Z]')"


def sort_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """(position, word, n): the word counts in key order."""
    return with_positions(text_ops.word_count(_text(spark, folder)), "word")


SORT_BY_KEY_SQL = f"""
SELECT row_number() OVER (ORDER BY encode(word))::BIGINT AS position, word, count(*)::BIGINT AS n
FROM ({_TOKENS_SQL}) t GROUP BY word
"""


def scan_fixed_width(spark: SparkSession, folder: str) -> DataFrame:
    """(line_id, year, temperature, quality) of every well-formed weather line."""
    return weather_source.scan_fixed_width(_weather(spark, folder), keep=("line_id",))


SCAN_FIXED_WIDTH_SQL = f"SELECT line_id, year, temperature, quality FROM ({_DECODED_SQL}) d WHERE well_formed"


def filter_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed readings whose value is not the missing value 9999."""
    return weather_source.filter_missing(weather_source.scan_fixed_width(_weather(spark, folder), keep=("line_id",)))


FILTER_MISSING_SQL = f"SELECT * FROM ({SCAN_FIXED_WIDTH_SQL}) s WHERE temperature <> 9999"


def filter_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed readings whose quality code is 0, 1, 4, 5 or 9."""
    return weather_source.filter_quality(weather_source.scan_fixed_width(_weather(spark, folder), keep=("line_id",)))


FILTER_QUALITY_SQL = f"SELECT * FROM ({SCAN_FIXED_WIDTH_SQL}) s WHERE quality IN ('0', '1', '4', '5', '9')"


def scan_delimited(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, x, y, offense, lat, lon) as text, for every
    stored incident line; absent fields are NULL."""
    return incident_source.scan_delimited(_incidents(spark, folder), keep=("source_file", "line_no"))


SCAN_DELIMITED_SQL = (f"SELECT source_file, line_no, x_text AS x, y_text AS y, offense, lat, lon "
                      f"FROM ({_FIELDS_SQL}) f")


def filter_header(spark: SparkSession, folder: str) -> DataFrame:
    """Scanned incident lines whose first field is not the header marker."""
    fields = incident_source.scan_delimited(_incidents(spark, folder), keep=("source_file", "line_no"))
    return incident_source.filter_header(fields)


FILTER_HEADER_SQL = f"SELECT * FROM ({SCAN_DELIMITED_SQL}) s WHERE NOT coalesce(x = 'X', false)"


def filter_category(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, offense) of lines whose offense is ROBBERY or RAPE."""
    fields = incident_source.scan_delimited(_incidents(spark, folder), keep=("source_file", "line_no"))
    return incident_source.filter_category(fields, "offense", incident_ops.OFFENSES).select(
        "source_file", "line_no", "offense")


FILTER_CATEGORY_SQL = (f"SELECT source_file, line_no, offense FROM ({SCAN_DELIMITED_SQL}) s "
                       "WHERE offense IN ('ROBBERY', 'RAPE')")


def planar_distance(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, distance_m): metres from the fixed centre for
    every located incident record."""
    rows = incident_source.located(_incidents(spark, folder))
    centre_x, centre_y = incident_ops.CENTER
    return rows.select("source_file", "line_no",
                       distance_m(F.col("x"), F.col("y"), centre_x, centre_y).alias("distance_m"))


PLANAR_DISTANCE_SQL = f"SELECT source_file, line_no, {_CENTRE_DISTANCE} AS distance_m FROM ({_LOCATED_SQL}) l"


def filter_radius(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, offense): located records of any offense
    strictly within 350 metres of the fixed centre."""
    rows = incident_source.located(_incidents(spark, folder))
    near = radius_filter(rows, "x", "y", incident_ops.CENTER, incident_ops.RADIUS_M)
    return near.select("source_file", "line_no", "offense")


FILTER_RADIUS_SQL = f"SELECT source_file, line_no, offense FROM ({_LOCATED_SQL}) l WHERE {_CENTRE_DISTANCE} < 350"


def coordinate_string(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, coordinates): ``lon,lat,0`` of every record
    with all nine fields."""
    rows = incident_source.records(_incidents(spark, folder)).where(F.col("n_fields") >= 9)
    return rows.select("source_file", "line_no", coordinates_of(F.col("lon"), F.col("lat")).alias("coordinates"))


COORDINATE_STRING_SQL = (f"SELECT source_file, line_no, lon || ',' || lat || ',0' AS coordinates "
                         f"FROM ({_RECORDS_SQL}) r WHERE n_fields >= 9")


def kml_placemark(spark: SparkSession, folder: str) -> DataFrame:
    """(source_file, line_no, placemark) for every row of the radius map."""
    return kml.radius_placemarks(_incidents(spark, folder)).select("source_file", "line_no", "placemark")


KML_PLACEMARK_SQL = f"""
SELECT source_file, line_no, {_PLACEMARK_SQL.format(
    prefix="'Aggravated assault within 350 meters of 3803 Forbes Avenue in Oakland. Location: '",
    coords=_ESCAPE.format("(lon || ',' || lat || ',0')"))} AS placemark
FROM ({_RADIUS_ROWS_SQL}) r WHERE n_fields >= 9
"""
