"""Incident jobs wired to a folder of landed tables (``incident_lines``, ``places``).

Each function takes a session and the folder holding the Parquet tables.
The DuckDB SQL beside a job states the same result over the same tables; the
tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linewise.operators import incidents as ops
from linewise.operators import hotspots, kml, map_fit, posts, scan, tiles
from linewise.operators import spatial
from linewise.sources import incidents as source
from linewise.sources.tables import INCIDENT_LINES, PLACES, read_table


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, INCIDENT_LINES)


def _places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PLACES)


# Split incident lines in DuckDB, mirroring linewise.sources.incidents.
_FIELDS_SQL = """
WITH s AS (
  SELECT source_file, line_no, line, ingested_at, regexp_replace(line, '\\t*\\r?$', '') AS body
  FROM incident_lines
), f AS (
  SELECT *, CASE WHEN body = '' THEN []::VARCHAR[] ELSE string_split(body, chr(9)) END AS fields FROM s
), g AS (
  SELECT *, len(fields) AS n_fields, coalesce(fields[1] = 'X', false) AS header,
         fields[1] AS x_text, fields[2] AS y_text, fields[3] AS occurred_time, fields[4] AS address,
         fields[5] AS offense, fields[6] AS date_text, fields[8] AS lat, fields[9] AS lon
  FROM f
), n AS (
  SELECT *,
    CASE WHEN regexp_full_match(x_text, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN TRY_CAST(trim(x_text) AS DOUBLE) END AS xr,
    CASE WHEN regexp_full_match(y_text, ' *[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)? *')
         THEN TRY_CAST(trim(y_text) AS DOUBLE) END AS yr
  FROM g
)
SELECT *, CASE WHEN isfinite(xr) THEN xr END AS x, CASE WHEN isfinite(yr) THEN yr END AS y FROM n
"""

_RECORDS_SQL = f"SELECT * FROM ({_FIELDS_SQL}) r WHERE NOT header AND n_fields >= 5"
_LOCATED_SQL = f"SELECT * FROM ({_RECORDS_SQL}) l WHERE x IS NOT NULL AND y IS NOT NULL"
_CENTRE_DISTANCE = ("sqrt((x - 1354326.897::DOUBLE) * (x - 1354326.897::DOUBLE) "
                    "+ (y - 411447.7828::DOUBLE) * (y - 411447.7828::DOUBLE)) * 0.3048::DOUBLE")
_RADIUS_ROWS_SQL = (f"SELECT *, {_CENTRE_DISTANCE} AS distance_m FROM ({_LOCATED_SQL}) c "
                    f"WHERE offense = 'AGGRAVATED ASSAULT' AND {_CENTRE_DISTANCE} < 350")


def offense_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.offense_count(_lines(spark, folder))


OFFENSE_COUNT_SQL = f"""
SELECT 'Total rapes and robberies' AS label, count(*)::BIGINT AS n
FROM ({_FIELDS_SQL}) f WHERE n_fields >= 5 AND offense IN ('ROBBERY', 'RAPE')
HAVING count(*) > 0
"""


def offense_counts_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return ops.offense_counts_by_category(_lines(spark, folder))


OFFENSE_COUNTS_BY_CATEGORY_SQL = f"SELECT offense, count(*)::BIGINT AS n FROM ({_RECORDS_SQL}) r GROUP BY offense"


def offense_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.offense_counts_by_month(_lines(spark, folder))


OFFENSE_COUNTS_BY_MONTH_SQL = f"""
SELECT substr(date_text, 1, 7) AS month, offense, count(*)::BIGINT AS n
FROM ({_RECORDS_SQL}) r
WHERE regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME(date_text, '%Y-%m-%d') IS NOT NULL
GROUP BY month, offense
"""


def offense_variants(spark: SparkSession, folder: str) -> DataFrame:
    return ops.offense_variants(_lines(spark, folder))


OFFENSE_VARIANTS_SQL = f"""
SELECT offense, canonical, n FROM (
  SELECT offense, count(*)::BIGINT AS n,
         regexp_replace(trim(translate(offense, 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')),
                        ' {{2,}}', ' ', 'g') AS canonical
  FROM ({_RECORDS_SQL}) r GROUP BY offense)
WHERE offense <> canonical
"""


def incident_hour_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.incident_hour_profile(_lines(spark, folder))


INCIDENT_HOUR_PROFILE_SQL = f"""
SELECT substr(occurred_time, 1, 2)::INTEGER AS hour, offense, count(*)::BIGINT AS n
FROM ({_RECORDS_SQL}) r WHERE regexp_full_match(occurred_time, '([01][0-9]|2[0-3]):[0-5][0-9]')
GROUP BY hour, offense
"""


def top_addresses(spark: SparkSession, folder: str) -> DataFrame:
    return ops.top_addresses(_lines(spark, folder))


TOP_ADDRESSES_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, address))::INTEGER AS rank, address, n
FROM (SELECT address, count(*)::BIGINT AS n FROM ({_RECORDS_SQL}) r GROUP BY address)
ORDER BY n DESC, address LIMIT 50
"""


def radius_count(spark: SparkSession, folder: str) -> DataFrame:
    return ops.radius_count(_lines(spark, folder))


RADIUS_COUNT_SQL = f"""
SELECT 'Crimes within 350 meters of 3803 Forbes Avenue in Oakland' AS label, count(*)::BIGINT AS n
FROM ({_RADIUS_ROWS_SQL}) r HAVING count(*) > 0
"""


def radius_count_by_offense(spark: SparkSession, folder: str) -> DataFrame:
    return ops.radius_count_by_offense(_lines(spark, folder))


RADIUS_COUNT_BY_OFFENSE_SQL = f"""
SELECT offense, count(*)::BIGINT AS n FROM ({_LOCATED_SQL}) l WHERE {_CENTRE_DISTANCE} < 350 GROUP BY offense
"""


def radius_count_by_month(spark: SparkSession, folder: str) -> DataFrame:
    return ops.radius_count_by_month(_lines(spark, folder))


RADIUS_COUNT_BY_MONTH_SQL = f"""
SELECT substr(date_text, 1, 7) AS month, count(*)::BIGINT AS n
FROM ({_RADIUS_ROWS_SQL}) r
WHERE regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_STRPTIME(date_text, '%Y-%m-%d') IS NOT NULL
GROUP BY month
"""


def radius_count_sweep(spark: SparkSession, folder: str) -> DataFrame:
    return ops.radius_count_sweep(_lines(spark, folder))


RADIUS_COUNT_SWEEP_SQL = f"""
SELECT r.radius_m::INTEGER AS radius_m, count(c.d) FILTER (WHERE c.d < r.radius_m)::BIGINT AS n
FROM range(100, 1001, 100) r(radius_m)
LEFT JOIN (SELECT {_CENTRE_DISTANCE} AS d FROM ({_LOCATED_SQL}) l WHERE offense = 'AGGRAVATED ASSAULT') c ON true
GROUP BY r.radius_m
"""


def incident_grid_density(spark: SparkSession, folder: str) -> DataFrame:
    return ops.incident_grid_density(_lines(spark, folder))


INCIDENT_GRID_DENSITY_SQL = f"""
SELECT floor(x / 1000)::BIGINT AS cell_x, floor(y / 1000)::BIGINT AS cell_y, count(*)::BIGINT AS n
FROM ({_LOCATED_SQL}) l GROUP BY cell_x, cell_y
"""


def hotspot_cells_top_k(spark: SparkSession, folder: str) -> DataFrame:
    return ops.hotspot_cells_top_k(_lines(spark, folder))


HOTSPOT_CELLS_TOP_K_SQL = f"""
SELECT (row_number() OVER (ORDER BY n DESC, cell_x, cell_y))::INTEGER AS rank, cell_x, cell_y, n
FROM ({INCIDENT_GRID_DENSITY_SQL}) d ORDER BY n DESC, cell_x, cell_y LIMIT 20
"""


def distinct_locations(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_locations(_lines(spark, folder))


DISTINCT_LOCATIONS_SQL = f"""
SELECT lon || ',' || lat || ',0' AS coordinates, count(*)::BIGINT AS n
FROM ({_RADIUS_ROWS_SQL}) r WHERE n_fields >= 9 GROUP BY coordinates
"""


def distinct_locations_approx(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_locations_approx(_lines(spark, folder))


def place_offense_counts(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.place_offense_counts(_lines(spark, folder), _places(spark, folder))


_PLACE_DISTANCE = "sqrt((l.x - p.x) * (l.x - p.x) + (l.y - p.y) * (l.y - p.y)) * 0.3048::DOUBLE"

PLACE_OFFENSE_COUNTS_SQL = f"""
SELECT p.place_id, l.offense, count(*)::BIGINT AS n
FROM ({_LOCATED_SQL}) l JOIN places p ON {_PLACE_DISTANCE} < p.radius_m
GROUP BY p.place_id, l.offense
"""


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.nearest_place(_lines(spark, folder), _places(spark, folder))


NEAREST_PLACE_SQL = f"""
WITH l AS (SELECT DISTINCT ON (source_file, line_no) source_file, line_no, x, y FROM ({_LOCATED_SQL}) q)
SELECT source_file, line_no, arg_min(p.place_id, ({_PLACE_DISTANCE}, p.place_id)) AS place_id,
       min({_PLACE_DISTANCE}) AS distance_m
FROM l, places p GROUP BY source_file, line_no
"""


def incident_kmeans(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.incident_kmeans(_lines(spark, folder), _places(spark, folder))


def assault_clusters(spark: SparkSession, folder: str) -> DataFrame:
    return spatial.assault_clusters(_lines(spark, folder))


def radius_kml(spark: SparkSession, folder: str) -> DataFrame:
    return kml.radius_kml(_lines(spark, folder))


_PLACEMARK_SQL = """
'<Placemark>' || chr(10) || '<description>' || {prefix} || {coords} || '</description>' || chr(10)
|| '<Point>' || chr(10) || '<coordinates>' || {coords} || '</coordinates>' || chr(10)
|| '</Point>' || chr(10) || '</Placemark>'
"""
_ESCAPE = "replace(replace(replace({}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"
_COORDS = _ESCAPE.format("(lon || ',' || lat || ',0')")
_DOCUMENT_SQL = ("'<?xml version=\"1.0\" encoding=\"UTF-8\"?>' || chr(10) || "
                 "'<kml xmlns=\"http://www.opengis.net/kml/2.2\">' || chr(10) || '<Document>' || chr(10) || "
                 "string_agg(placemark, chr(10) ORDER BY placemark COLLATE \"C\") || chr(10) || '</Document>' "
                 "|| chr(10) || '</kml>'")

RADIUS_KML_SQL = f"""
SELECT {_DOCUMENT_SQL} AS kml FROM (
  SELECT {_PLACEMARK_SQL.format(
      prefix="'Aggravated assault within 350 meters of 3803 Forbes Avenue in Oakland. Location: '",
      coords=_COORDS)} AS placemark
  FROM ({_RADIUS_ROWS_SQL}) r WHERE n_fields >= 9) m
HAVING count(*) > 0
"""


def kml_by_offense(spark: SparkSession, folder: str) -> DataFrame:
    return kml.kml_by_offense(_lines(spark, folder))


KML_BY_OFFENSE_SQL = f"""
SELECT offense, count(*)::BIGINT AS placemarks, {_DOCUMENT_SQL} AS kml FROM (
  SELECT offense, {_PLACEMARK_SQL.format(
      prefix=_ESCAPE.format("(offense || ' within 350 meters of 3803 Forbes Avenue in Oakland. Location: ')"),
      coords=_COORDS)} AS placemark
  FROM ({_LOCATED_SQL}) r WHERE n_fields >= 9 AND {_CENTRE_DISTANCE} < 350) m
GROUP BY offense
"""


def kml_by_place(spark: SparkSession, folder: str) -> DataFrame:
    return kml.kml_by_place(_lines(spark, folder), _places(spark, folder))


KML_BY_PLACE_SQL = f"""
SELECT place_id, count(*)::BIGINT AS placemarks, {_DOCUMENT_SQL} AS kml FROM (
  SELECT p.place_id, {_PLACEMARK_SQL.format(
      prefix=_ESCAPE.format("(l.offense || ' near ' || p.place_name || '. Location: ')"),
      coords=_COORDS.replace("lon", "l.lon").replace("lat", "l.lat"))} AS placemark
  FROM ({_LOCATED_SQL}) l JOIN places p ON {_PLACE_DISTANCE} < p.radius_m
  WHERE l.n_fields >= 9) m
GROUP BY place_id
"""


def kml_sharded_export(spark: SparkSession, folder: str) -> DataFrame:
    return kml.kml_sharded_export(_lines(spark, folder))


def incident_parse(spark: SparkSession, folder: str) -> DataFrame:
    return source.incident_parse(_lines(spark, folder))


INCIDENT_PARSE_SQL = f"""
SELECT source_file, line_no, x, y, occurred_time, address, offense,
       CASE WHEN regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
            THEN TRY_STRPTIME(date_text, '%Y-%m-%d')::DATE END AS occurred_date, lat, lon
FROM ({_RECORDS_SQL}) r
"""


def incident_malformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    return source.incident_malformed(_lines(spark, folder))


INCIDENT_MALFORMED_LINES_SQL = f"""
SELECT DISTINCT source_file, line_no, line,
       CASE WHEN n_fields < 5 THEN 'too_few_fields'
            WHEN x IS NULL OR y IS NULL THEN 'bad_point'
            ELSE 'short_location' END AS reason
FROM ({_FIELDS_SQL}) f
WHERE NOT header AND (n_fields < 5 OR x IS NULL OR y IS NULL OR n_fields < 9)
"""


def incident_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return source.incident_dedupe(_lines(spark, folder))


INCIDENT_DEDUPE_SQL = "SELECT DISTINCT source_file, line_no, line, ingested_at FROM incident_lines"


def near_repeat_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.near_repeat_incidents(_lines(spark, folder))


NEAR_REPEAT_INCIDENTS_SQL = f"""
WITH i AS (
  SELECT DISTINCT source_file, line_no, offense, x, y, TRY_CAST(date_text AS DATE) AS occurred_date
  FROM ({_LOCATED_SQL}) l
  WHERE regexp_full_match(date_text, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND TRY_CAST(date_text AS DATE) IS NOT NULL
)
SELECT a.source_file, a.line_no, a.offense, a.occurred_date, min(a.occurred_date - b.occurred_date)::INTEGER AS days_since
FROM i a JOIN i b ON a.offense = b.offense AND b.occurred_date BETWEEN a.occurred_date - 14 AND a.occurred_date - 1
 AND abs(a.x - b.x) < 700 AND sqrt((a.x - b.x) * (a.x - b.x) + (a.y - b.y) * (a.y - b.y)) * 0.3048::DOUBLE <= 200
GROUP BY ALL
"""


def hotspot_significance(spark: SparkSession, folder: str) -> DataFrame:
    return hotspots.hotspot_significance(_lines(spark, folder))


HOTSPOT_SIGNIFICANCE_SQL = f"""
WITH c AS ({INCIDENT_GRID_DENSITY_SQL}), s AS (
  SELECT count(*)::DOUBLE AS cells, avg(n) AS m, stddev_pop(n) AS s FROM c
), l AS (
  SELECT a.cell_x, a.cell_y, a.n, sum(b.n)::BIGINT AS local_n, count(*)::DOUBLE AS w
  FROM c a JOIN c b ON abs(a.cell_x::HUGEINT - b.cell_x) <= 1 AND abs(a.cell_y::HUGEINT - b.cell_y) <= 1 GROUP BY ALL
)
SELECT cell_x, cell_y, n, local_n,
       CASE WHEN s > 0 AND w < cells THEN round((local_n - m * w) / (s * sqrt((cells * w - w * w) / (cells - 1))), 6) END AS z
FROM l, s
"""


def kml_region_tiles(spark: SparkSession, folder: str) -> DataFrame:
    return tiles.kml_region_tiles(_lines(spark, folder))


def patrol_posts(spark: SparkSession, folder: str) -> DataFrame:
    return posts.patrol_posts(_lines(spark, folder))


def misplaced_incidents(spark: SparkSession, folder: str) -> DataFrame:
    return map_fit.misplaced_incidents(_lines(spark, folder))


def incident_scan_statistic(spark: SparkSession, folder: str) -> DataFrame:
    return scan.incident_scan_statistic(_lines(spark, folder))
