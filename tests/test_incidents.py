"""Incident jobs on hand-built tab-separated lines with known answers."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.errors import PySparkException

from linewise.operators import incidents as ops
from linewise.operators import kml
from linewise.sources import incidents as source
from linewise.sources.tables import read_table

# Made-up export rows: a header, two assaults at the centre, one just inside
# (349.91 m) with a quoted field and an extra field, one just outside
# (350.22 m), unusable points, and near-miss offense spellings.
ROWS = [
    ["X", "Y", "c2", "c3", "OFFENSE", "c5", "c6", "LAT", "LON"],
    ["1354326.897", "411447.7828", "", "", "AGGRAVATED ASSAULT", "", "", "40.4400", "-79.9570"],
    ["1354326.897", "411447.7828", "", "", "AGGRAVATED ASSAULT", "", "", "40.4400", "-79.9570"],
    ["1355474.897", "411447.7828", "\"", "", "AGGRAVATED ASSAULT", "", "", "40.4401", "-79.9529", "extra"],
    ["1355475.897", "411447.7828", "", "", "AGGRAVATED ASSAULT"],
    ["NaN", "411447.7828", "", "", "AGGRAVATED ASSAULT"],
    ["X", "Y", "", "", "AGGRAVATED ASSAULT"],
    ["n/a", "n/a", "", "", "ROBBERY"],
    ["1354326.897", "411447.7828", "", "", "RAPE"],
    ["1354326.897", "411447.7828", "", "", "robbery"],
    ["1354326.897", "411447.7828", "", "", "ROBBERY "],
]
SCHEMA = "source_file string, line_no int, line string, ingested_at timestamp_ntz"


def incident_lines(spark, rows, file="exports/2020-01/incidents-000.tsv"):
    data = [(file, i + 1, "\t".join(r), None) for i, r in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA)


def test_counts_on_fixture_rows(spark):
    lines = incident_lines(spark, ROWS)
    assert [tuple(r) for r in ops.offense_count(lines).collect()] == [("Total rapes and robberies", 2)]
    assert [tuple(r) for r in ops.radius_count(lines).collect()] == [
        ("Crimes within 350 meters of 3803 Forbes Avenue in Oakland", 3)]
    marks = kml.radius_placemarks(lines).collect()
    assert sorted(r.coordinates for r in marks) == ["-79.9529,40.4401,0", "-79.9570,40.4400,0",
                                                     "-79.9570,40.4400,0"]


def test_no_match_gives_no_row(spark):
    header_only = incident_lines(spark, ROWS[:1])
    assert ops.offense_count(header_only).count() == 0
    assert ops.radius_count(header_only).count() == 0
    assert kml.radius_kml(header_only).count() == 0


def test_boundary_point_is_outside(spark):
    rows = [["1148.293963254593", "0", "", "", "AGGRAVATED ASSAULT", "", "", "1", "2"],
            ["1148.29", "0", "", "", "AGGRAVATED ASSAULT", "", "", "1", "2"]]
    got = ops.radius_count(incident_lines(spark, rows), center=(0.0, 0.0)).first()
    assert got.n == 1


@pytest.mark.parametrize("row,fails", [
    ([""], {"offense", "radius", "kml"}),
    (["1", "2", "a", "b", "", ""], {"offense", "radius", "kml"}),
    (["X"], {"offense"}),
    (["n/a", "1", "", "", "AGGRAVATED ASSAULT"], {"radius", "kml"}),
    (["1354326.897", "411447.7828", "", "", "AGGRAVATED ASSAULT", "", "", "40.44", ""], {"kml"}),
    (["NaN", "411447.7828", "", "", "AGGRAVATED ASSAULT"], set()),
    ([" -Infinity", "1e999", "", "", "AGGRAVATED ASSAULT"], set()),
    (["inf", "411447.7828", "", "", "AGGRAVATED ASSAULT"], {"radius", "kml"}),
    (["1", "nan", "", "", "AGGRAVATED ASSAULT"], {"radius", "kml"}),
])
def test_malformed_rows_fail_only_where_the_job_uses_them(spark, row, fails):
    lines = incident_lines(spark, [*ROWS, row])
    jobs = {
        "offense": lambda mode: ops.offense_count(lines, on_malformed=mode),
        "radius": lambda mode: ops.radius_count(lines, on_malformed=mode),
        "kml": lambda mode: kml.radius_kml(lines, on_malformed=mode),
    }
    for name, job in jobs.items():
        job("drop").collect()
        if name in fails:
            with pytest.raises(PySparkException):
                job("fail").collect()
        else:
            job("fail").collect()


def test_quarantine_reasons(spark):
    rows = [["X", "Y"], [""], ["1", "2", "3", "4"], ["n/a", "1", "", "", "THEFT"],
            ["1", "2", "", "", "THEFT", "", "", "40.1"], ["1", "2", "", "", "THEFT", "", "", "40.1", "-79"]]
    lines = incident_lines(spark, rows)
    got = {r.line_no: r.reason for r in source.incident_malformed(lines.unionByName(lines)).collect()}
    assert got == {2: "too_few_fields", 3: "too_few_fields", 4: "bad_point", 5: "short_location"}


def test_trailing_tabs_and_carriage_return(spark):
    lines = spark.createDataFrame([("f", 1, "1\t2\t\t\tTHEFT\t\t\r", None), ("f", 2, "1\t2\t\t\tTHEFT\r\t", None)],
                                  SCHEMA)
    split = {r.line_no: (r.n_fields, r.offense) for r in source.incident_fields(lines).collect()}
    assert split == {1: (5, "THEFT"), 2: (5, "THEFT\r")}


def test_decimal_parsing(spark):
    texts = ["1.5", " 2", "-3e2", ".5", "5.", "+1E-1 ", "n/a", "", "NaN", "inf", "1e999", "0x10", "1d", "1,5", "1\r"]
    rows = [[t, "0", "", "", "THEFT"] for t in texts]
    parsed = [r.x for r in source.incident_parse(incident_lines(spark, rows)).orderBy("line_no").collect()]
    assert parsed == [1.5, 2.0, -300.0, 0.5, 5.0, 0.1, None, None, None, None, None, None, None, None, None]


def test_offense_variants_and_months(spark):
    rows = [["1", "2", "10:00", "A", "theft ", "2020-02-30"], ["1", "2", "25:00", "A", "THEFT", "2020-02-03"],
            ["1", "2", "09:59", "A", "Theft  Auto", "2020-02-03x"], ["1", "2", "09:59\r", "A", "B", "2020-02-03\r", "t"]]
    lines = incident_lines(spark, rows)
    variants = {r.offense: r.canonical for r in ops.offense_variants(lines).where("offense <> 'B'").collect()}
    assert variants == {"theft ": "THEFT", "Theft  Auto": "THEFT AUTO"}
    months = [tuple(r) for r in ops.offense_counts_by_month(lines).collect()]
    assert months == [("2020-02", "THEFT", 1)]
    hours = sorted(tuple(r) for r in ops.incident_hour_profile(lines).collect())
    assert hours == [(9, "Theft  Auto", 1), (10, "theft ", 1)]


def test_sweep_is_monotone_and_matches_radius_count(spark, sf001):
    lines = read_table(spark, sf001, "incident_lines")
    sweep = [r.n for r in ops.radius_count_sweep(lines).orderBy("radius_m").collect()]
    assert sweep == sorted(sweep)
    single = ops.radius_count_sweep(lines, radii=[350]).first().n
    assert single == ops.radius_count(lines).first().n


def test_kml_documents_parse_and_shards_recombine(spark, sf001):
    import xml.etree.ElementTree as ET

    lines = read_table(spark, sf001, "incident_lines")
    whole = kml.radius_kml(lines).first().kml
    ET.fromstring(whole)
    shards = kml.kml_sharded_export(lines, shards=4).collect()
    assert sum(r.placemarks for r in shards) == whole.count("<Placemark>")
    marks = []
    for r in shards:
        ET.fromstring(r.kml)
        marks += r.kml.split("<Placemark>")[1:]
    marks[-1:] = [m.removesuffix("\n</Document>\n</kml>") for m in marks[-1:]]
    normal = sorted(m.removesuffix("\n</Document>\n</kml>").removesuffix("\n") for m in marks)
    assert normal == sorted(m.removesuffix("\n</Document>\n</kml>").removesuffix("\n")
                            for m in whole.split("<Placemark>")[1:])
    one = kml.kml_sharded_export(lines, shards=1).first().kml
    assert one == whole


def test_kml_escapes_markup(spark):
    rows = [["1354326.897", "411447.7828", "", "", "A&B <x>", "", "", "40<1", "-79&2"]]
    doc = kml.kml_by_offense(incident_lines(spark, rows)).first().kml
    assert "A&amp;B &lt;x&gt; within" in doc and "-79&amp;2,40&lt;1,0" in doc
    import xml.etree.ElementTree as ET
    ET.fromstring(doc)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd", "sf0.1"])
def test_distinct_locations_approx_within_three_percent(spark, data_dir, folder_name):
    sf001 = f"{data_dir}/{folder_name}"
    lines = read_table(spark, sf001, "incident_lines")
    rows = source.records(lines).where("n_fields >= 9").select("offense", "lat", "lon").distinct()
    exact = {}
    for r in rows.collect():
        exact[r.offense] = exact.get(r.offense, 0) + 1
    got = {r.offense: r.locations for r in ops.distinct_locations_approx(lines).collect()}
    assert got.keys() == exact.keys()
    for offense, n in exact.items():
        assert abs(got[offense] - n) <= 0.03 * n
