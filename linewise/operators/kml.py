"""KML 2.2 maps of incidents: one document, one per key, or sharded.

A placemark is six LF-joined lines (description, then a point) built from
the raw latitude and longitude text, longitude first.  A document is the
header lines, its placemarks sorted by text in code-point order (Spark's
string order is UTF-8 byte order, which is code-point order) and the footer
lines, joined with LF and without a final LF; file sinks add it.

A document column holds one whole map in one value, so its placemarks meet
in one task.  :func:`kml_sharded_export` bounds that by splitting the map
into complete documents, and :mod:`linewise.sinks.kml` streams a map to
files through a sort instead of building the value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.kml import coordinate_string, document_from_sorted, placemark
from linewise.operators.incidents import CENTER, RADIUS_M, RADIUS_OFFENSE, radius_matches, with_distance
from linewise.sources.incidents import LOCATION_FIELDS, ON_MALFORMED_DROP, ON_MALFORMED_FAIL, fail_on, located

# Description of a radius-map placemark; the coordinates follow it.
RADIUS_DESCRIPTION = "Aggravated assault within 350 meters of 3803 Forbes Avenue in Oakland. Location: "
# Per-offense maps: the offense text comes first, then this, then the coordinates.
OFFENSE_DESCRIPTION_SUFFIX = " within 350 meters of 3803 Forbes Avenue in Oakland. Location: "
DEFAULT_SHARDS = 8


def with_placemark(rows: DataFrame, description: Column | str) -> DataFrame:
    """Add ``coordinates`` and ``placemark`` to rows with ``lat`` and ``lon``."""
    coords = coordinate_string(F.col("lon"), F.col("lat"))
    return rows.withColumn("coordinates", coords).withColumn("placemark", placemark(F.col("coordinates"), description))


def kml_documents(placemarks: DataFrame, *keys: str) -> DataFrame:
    """(keys..., placemarks, kml): one document per key with its placemark
    count.  Without keys: one document, or no row when there is no
    placemark (grouping by a literal yields no group for empty input)."""
    group = list(keys) if keys else [F.lit(0).alias("document")]
    docs = placemarks.groupBy(*group).agg(
        F.count("*").alias("placemarks"),
        document_from_sorted(F.sort_array(F.collect_list("placemark"))).alias("kml"),
    )
    return docs.select(*keys, "placemarks", "kml")


def kml_document(placemarks: DataFrame) -> DataFrame:
    """(kml): every placemark between the header and the footer, sorted by
    text; no row when there is no placemark."""
    return kml_documents(placemarks).select("kml")


def radius_placemarks(lines: DataFrame, offense: str = RADIUS_OFFENSE, center: tuple[float, float] = CENTER,
                      radius_m: float = RADIUS_M, description: str = RADIUS_DESCRIPTION,
                      on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """Placemark rows of the radius search; rows without all nine fields are
    malformed and left out (or raise in ``fail`` mode)."""
    rows = radius_matches(lines, offense, center, radius_m, on_malformed)
    if on_malformed == ON_MALFORMED_FAIL:
        rows = fail_on(rows, F.col("n_fields") < LOCATION_FIELDS, "short location")
    rows = rows.where(F.col("n_fields") >= LOCATION_FIELDS)
    return with_placemark(rows, description)


def radius_kml(lines: DataFrame, offense: str = RADIUS_OFFENSE, center: tuple[float, float] = CENTER,
               radius_m: float = RADIUS_M, description: str = RADIUS_DESCRIPTION,
               on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """(kml): the radius search as one document, one placemark per counted
    row (repeats kept); no row when nothing matched."""
    marks = radius_placemarks(lines, offense, center, radius_m, description, on_malformed)
    return kml_documents(marks).select("kml")


def offense_placemarks(lines: DataFrame, center: tuple[float, float] = CENTER, radius_m: float = RADIUS_M,
                       suffix: str = OFFENSE_DESCRIPTION_SUFFIX) -> DataFrame:
    """Placemark rows of every offense within the radius; descriptions read
    ``<offense><suffix><coordinates>``."""
    rows = with_distance(located(lines).where(F.col("n_fields") >= LOCATION_FIELDS), center)
    rows = rows.where(F.col("distance_m") < F.lit(float(radius_m)))
    return with_placemark(rows, F.concat(F.col("offense"), F.lit(suffix)))


def kml_by_offense(lines: DataFrame, center: tuple[float, float] = CENTER, radius_m: float = RADIUS_M,
                   suffix: str = OFFENSE_DESCRIPTION_SUFFIX) -> DataFrame:
    """(offense, placemarks, kml): one map per offense of the located records
    with all nine fields strictly within the radius."""
    return kml_documents(offense_placemarks(lines, center, radius_m, suffix), "offense")


def place_placemarks(lines: DataFrame, places: DataFrame) -> DataFrame:
    """Placemark rows of every located record within each place's radius;
    descriptions read ``<offense> near <place name>. Location: <coordinates>``."""
    from linewise.operators.spatial import within_places

    rows = located(lines).where(F.col("n_fields") >= LOCATION_FIELDS)
    near = within_places(rows, places)
    description = F.concat(F.col("offense"), F.lit(" near "), F.col("place_name"), F.lit(". Location: "))
    return with_placemark(near, description)


def kml_by_place(lines: DataFrame, places: DataFrame) -> DataFrame:
    """(place_id, placemarks, kml): one map per place of the located records
    with all nine fields within that place's radius."""
    return kml_documents(place_placemarks(lines, places), "place_id")


def kml_sharded_export(lines: DataFrame, shards: int = DEFAULT_SHARDS, offense: str = RADIUS_OFFENSE,
                       center: tuple[float, float] = CENTER, radius_m: float = RADIUS_M,
                       description: str = RADIUS_DESCRIPTION) -> DataFrame:
    """(shard, placemarks, kml): the radius map split into up to ``shards``
    complete documents built in parallel.

    A row goes to the shard given by a hash of its position in the export
    (source file, line number), so identical placemarks at a hot spot still
    spread over all shards.  With one shard the document equals radius_kml.
    """
    marks = radius_placemarks(lines, offense, center, radius_m, description)
    shard = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(shards)).cast("int")
    return kml_documents(marks.withColumn("shard", shard), "shard")
