"""Incident counts, radius searches and data-quality reports.

Inputs are DataFrames shaped like ``incident_lines`` (``source_file``,
``line_no``, ``line``; ``ingested_at`` where reported).  Field splitting and
the meaning of header, record and located rows are defined in
:mod:`linewise.sources.incidents`.  Unless a job says otherwise every stored
row counts, exact repeats from files that landed twice included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.geo import grid_cell, planar_distance_m
from linewise.functions.numbers import calendar_date, clock_hour, names_no_point
from linewise.functions.strings import ascii_upper
from linewise.operators.aggregates import count_by_key, labelled_total, merge_bucket, ranked_top
from linewise.sources.incidents import (
    LOCATION_FIELDS,
    MIN_FIELDS,
    ON_MALFORMED_DROP,
    ON_MALFORMED_FAIL,
    REASON_BAD_POINT,
    REASON_TOO_FEW_FIELDS,
    fail_on,
    field,
    incident_fields,
    located,
    records,
)

# Defaults of the fixed-centre jobs: the search centre in planar feet, the
# radius in metres, the offense searched for and the output labels.
CENTER = (1354326.897, 411447.7828)
RADIUS_M = 350.0
RADIUS_OFFENSE = "AGGRAVATED ASSAULT"
RADIUS_LABEL = "Crimes within 350 meters of 3803 Forbes Avenue in Oakland"
OFFENSES = ("ROBBERY", "RAPE")
OFFENSE_LABEL = "Total rapes and robberies"
SWEEP_RADII = tuple(range(100, 1001, 100))
GRID_CELL_FT = 1000.0


def _check_mode(on_malformed: str) -> None:
    if on_malformed not in (ON_MALFORMED_DROP, ON_MALFORMED_FAIL):
        raise ValueError(f"on_malformed must be 'drop' or 'fail', not {on_malformed!r}")


def offense_count(lines: DataFrame, offenses: Sequence[str] = OFFENSES, label: str = OFFENSE_LABEL,
                  on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """(label, n): one combined total of rows whose field 5 is one of the
    offenses, compared exactly.  Lines under five fields are malformed
    (reported by :func:`offense_count_malformed`); header lines are not
    tested separately.  No counted row gives no output row."""
    _check_mode(on_malformed)
    fields = incident_fields(lines)
    if on_malformed == ON_MALFORMED_FAIL:
        fields = fail_on(fields, F.col("n_fields") < MIN_FIELDS, REASON_TOO_FEW_FIELDS)
    counted = fields.where((F.col("n_fields") >= MIN_FIELDS) & F.col("offense").isin(*offenses))
    return labelled_total(counted, label)


def offense_count_malformed(lines: DataFrame) -> DataFrame:
    """(source_file, line_no, line, reason): lines offense_count leaves out."""
    fields = incident_fields(lines)
    return (fields.where(F.col("n_fields") < MIN_FIELDS)
            .select("source_file", "line_no", "line", F.lit(REASON_TOO_FEW_FIELDS).alias("reason")))


def offense_counts_by_category(lines: DataFrame) -> DataFrame:
    """(offense, n) for every category exactly as written."""
    return count_by_key(records(lines), "offense")


def offense_counts_by_month(lines: DataFrame) -> DataFrame:
    """(month, offense, n) by the date the incident occurred (field 6, a real
    YYYY-MM-DD date), not by the export file it landed in."""
    dated = records(lines).where(calendar_date(F.col("date_text")).isNotNull())
    return count_by_key(dated.withColumn("month", F.substring("date_text", 1, 7)), "month", "offense")


def canonical_offense(offense: Column) -> Column:
    """ASCII letters upper-cased, outer spaces removed, inner runs of spaces
    reduced to one."""
    return F.regexp_replace(F.trim(ascii_upper(offense)), " {2,}", " ")


def offense_variants(lines: DataFrame) -> DataFrame:
    """(offense, canonical, n): spellings differing from their canonical
    category only by case or blanks."""
    counts = count_by_key(records(lines), "offense")
    with_canonical = counts.withColumn("canonical", canonical_offense(F.col("offense")))
    return (with_canonical.where(F.col("offense") != F.col("canonical"))
            .select("offense", "canonical", "n"))


def incident_hour_profile(lines: DataFrame) -> DataFrame:
    """(hour, offense, n) for records whose field 3 is a valid HH:MM time."""
    timed = records(lines).withColumn("hour", clock_hour(F.col("occurred_time")))
    return count_by_key(timed.where(F.col("hour").isNotNull()), "hour", "offense")


def top_addresses(lines: DataFrame, k: int = 50) -> DataFrame:
    """(rank, address, n): the k block addresses with most records, ties by
    address."""
    counts = count_by_key(records(lines), "address")
    return ranked_top(counts, k, [F.desc("n"), F.asc("address")])


def with_distance(df: DataFrame, center: tuple[float, float] = CENTER) -> DataFrame:
    return df.withColumn("distance_m", planar_distance_m(F.col("x"), F.col("y"), center[0], center[1]))


def radius_candidates(lines: DataFrame, offense: str = RADIUS_OFFENSE) -> DataFrame:
    """Split lines tagged for the radius jobs: ``candidate`` (a non-header
    record of the offense) and ``reason`` (why the job rejects the line).
    Infinite points and NaN lie outside every radius but are no fault."""
    fields = incident_fields(lines, point=field(5) == offense)
    is_number = lambda axis: F.col(f"{axis}_value").isNotNull() | F.coalesce(names_no_point(F.col(f"{axis}_text")), F.lit(False))
    non_header = ~F.col("header")
    record = non_header & (F.col("n_fields") >= MIN_FIELDS)
    candidate = record & F.coalesce(F.col("offense") == offense, F.lit(False))
    reason = (F.when(non_header & (F.col("n_fields") < MIN_FIELDS), F.lit(REASON_TOO_FEW_FIELDS))
              .when(candidate & ~(is_number("x") & is_number("y")), F.lit(REASON_BAD_POINT)))
    return fields.withColumn("candidate", candidate).withColumn("reason", reason)


def radius_matches(lines: DataFrame, offense: str = RADIUS_OFFENSE, center: tuple[float, float] = CENTER,
                   radius_m: float = RADIUS_M, on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """Rows of the offense strictly within ``radius_m`` of the centre, with
    ``distance_m``.  In ``fail`` mode a malformed line raises instead."""
    _check_mode(on_malformed)
    tagged = radius_candidates(lines, offense)
    if on_malformed == ON_MALFORMED_FAIL:
        tagged = fail_on(tagged, F.col("reason").isNotNull(), "radius search")
    candidates = tagged.where(F.col("candidate") & F.col("x").isNotNull() & F.col("y").isNotNull())
    return with_distance(candidates, center).where(F.col("distance_m") < F.lit(float(radius_m)))


def radius_count(lines: DataFrame, offense: str = RADIUS_OFFENSE, center: tuple[float, float] = CENTER,
                 radius_m: float = RADIUS_M, label: str = RADIUS_LABEL,
                 on_malformed: str = ON_MALFORMED_DROP) -> DataFrame:
    """(label, n): rows of the offense strictly within the radius; no row when
    nothing matched.  Malformed lines are reported by
    :func:`radius_count_malformed`."""
    return labelled_total(radius_matches(lines, offense, center, radius_m, on_malformed), label)


def radius_count_malformed(lines: DataFrame, offense: str = RADIUS_OFFENSE) -> DataFrame:
    """(source_file, line_no, line, reason): lines radius_count leaves out as
    malformed (too few fields, or an offense row without a usable point)."""
    tagged = radius_candidates(lines, offense)
    return tagged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "line", "reason")


def radius_count_by_offense(lines: DataFrame, center: tuple[float, float] = CENTER,
                            radius_m: float = RADIUS_M) -> DataFrame:
    """(offense, n): located records of every offense within the radius."""
    near = with_distance(located(lines), center).where(F.col("distance_m") < F.lit(float(radius_m)))
    return count_by_key(near, "offense")


def radius_count_by_month(lines: DataFrame, offense: str = RADIUS_OFFENSE, center: tuple[float, float] = CENTER,
                          radius_m: float = RADIUS_M) -> DataFrame:
    """(month, n): the radius search as a monthly series by the date the
    incident occurred (field 6, a real YYYY-MM-DD date); rows without a
    valid date are left out of the series."""
    rows = radius_matches(lines, offense, center, radius_m)
    dated = rows.where(calendar_date(F.col("date_text")).isNotNull())
    return count_by_key(dated.withColumn("month", F.substring("date_text", 1, 7)), "month")


def radius_count_sweep(lines: DataFrame, radii: Sequence[float] = SWEEP_RADII, offense: str = RADIUS_OFFENSE,
                       center: tuple[float, float] = CENTER) -> DataFrame:
    """(radius_m, n): candidates strictly within each radius (0 allowed).

    One global aggregation computes a conditional count per radius (partial
    per task, so one row per task is shuffled); the counts are then unpivoted
    into one row per radius.
    """
    candidates = with_distance(located(lines).where(F.col("offense") == offense), center)
    counts = candidates.agg(*[
        F.count_if(F.col("distance_m") < F.lit(float(r))).alias(f"r{i}") for i, r in enumerate(radii)
    ])
    pairs = F.array(*[F.struct(F.lit(int(r)).alias("radius_m"), F.col(f"r{i}").alias("n"))
                      for i, r in enumerate(radii)])
    return counts.select(F.inline(pairs))


def grid_cells(lines: DataFrame, cell_ft: float = GRID_CELL_FT) -> DataFrame:
    """Located records with their grid cell (cell_x, cell_y)."""
    return located(lines).select(
        "*", grid_cell(F.col("x"), cell_ft).alias("cell_x"), grid_cell(F.col("y"), cell_ft).alias("cell_y"))


def incident_grid_density(lines: DataFrame, cell_ft: float = GRID_CELL_FT) -> DataFrame:
    """(cell_x, cell_y, n): located records per square grid cell."""
    return count_by_key(grid_cells(lines, cell_ft), "cell_x", "cell_y")


def hotspot_cells_top_k(lines: DataFrame, k: int = 20, cell_ft: float = GRID_CELL_FT) -> DataFrame:
    """(rank, cell_x, cell_y, n): the k busiest cells, ties by cell_x, cell_y."""
    density = incident_grid_density(lines, cell_ft)
    return ranked_top(density, k, [F.desc("n"), F.asc("cell_x"), F.asc("cell_y")])


def distinct_locations(lines: DataFrame, offense: str = RADIUS_OFFENSE, center: tuple[float, float] = CENTER,
                       radius_m: float = RADIUS_M) -> DataFrame:
    """(coordinates, n): the distinct ``lon,lat,0`` texts behind the radius
    map and how many placemarks share each."""
    from linewise.functions.kml import coordinate_string

    rows = radius_matches(lines, offense, center, radius_m).where(F.col("n_fields") >= LOCATION_FIELDS)
    return count_by_key(rows.withColumn("coordinates", coordinate_string(F.col("lon"), F.col("lat"))),
                        "coordinates")


def distinct_locations_approx(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """(offense, locations): sketch estimate of the distinct (lat, lon) text
    pairs per offense among records with all nine fields.

    Each group keeps a HyperLogLog sketch (2^14 slots: about 0.8% relative
    standard error, exact while a group is small).  Sketches are merged per
    offense within buckets of tasks first and then per offense, so even an
    offense present in every task reaches its final merge as a bounded
    number of sketches.  A tab joins the pair: fields never hold one, so the
    key is unambiguous.
    """
    rows = records(lines).where(F.col("n_fields") >= LOCATION_FIELDS)
    location = F.concat_ws("\t", "lat", "lon")
    partial = rows.groupBy("offense", merge_bucket()).agg(F.hll_sketch_agg(location, lg_config_k).alias("sketch"))
    merged = F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("double")
    return partial.groupBy("offense").agg(merged.alias("locations"))


__all__ = [
    "CENTER", "OFFENSES", "OFFENSE_LABEL", "RADIUS_LABEL", "RADIUS_M", "RADIUS_OFFENSE",
    "distinct_locations", "distinct_locations_approx", "grid_cells",
    "hotspot_cells_top_k", "incident_grid_density", "incident_hour_profile", "offense_count",
    "offense_count_malformed", "offense_counts_by_category", "offense_counts_by_month",
    "offense_variants", "radius_candidates", "radius_count", "radius_count_by_month", "radius_count_by_offense",
    "radius_count_malformed", "radius_count_sweep", "radius_matches", "top_addresses", "with_distance",
]
