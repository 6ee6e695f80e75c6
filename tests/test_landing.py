"""Landing raw text files: every line once, under its own number."""

from __future__ import annotations

import os

import pytest

from linewise.operators.incidents import radius_count
from linewise.sources.landing import default_root, land_files

FILES = {
    "exports/2020-01/incidents 1+2.tsv": b"\xef\xbb\xbfX\tY\r\n1\t2\r\n\r\nsame\r\nsame\r\nlast",
    "exports/2020-02/incidents-3.tsv": "lone\rcr\r\n\n\répée\n".encode(),
    "exports/2020-02/empty.tsv": b"",
    "exports/2020-02/long.tsv": b"".join(b"%d" % i * (i % 40) + (b"\r\n", b"\n", b"\r")[i % 3] for i in range(3000)),
}


def _lines(data: bytes) -> list[str]:
    text = data.decode("utf-8-sig").replace("\r\n", "\n").replace("\r", "\n")
    return text.removesuffix("\n").split("\n") if text else []


@pytest.fixture()
def raw(scratch):
    for name, data in FILES.items():
        os.makedirs(os.path.dirname(f"{scratch}/{name}"), exist_ok=True)
        with open(f"{scratch}/{name}", "wb") as out:
            out.write(data)
    return scratch


@pytest.mark.parametrize("split", ["128m", "1000b", "7b"])
def test_lines_do_not_depend_on_where_files_are_cut(spark, raw, split):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    location = raw if split != "7b" else f"{raw}/exports/*/inc*.tsv"
    try:
        got = land_files(spark, location, raw).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = [(name, i, line) for name, data in FILES.items() if split != "7b" or "inc" in name for i, line in enumerate(_lines(data), 1)]
    assert sorted((r.source_file, r.line_no, r.line) for r in got) == sorted(want)
    assert all(r.ingested_at for r in got)


def test_names_start_below_the_location(spark, raw):
    assert default_root("file:/a/b*/c") == "file:/a" and default_root("/a/b/") == "/a/b"
    one = land_files(spark, f"{raw}/exports/2020-02/incidents-3.tsv").select("source_file").distinct().collect()
    assert [r.source_file for r in one] == ["incidents-3.tsv"]
    below = land_files(spark, f"file://{raw}/exports").select("source_file").distinct().collect()
    assert {r.source_file for r in below} == {name.removeprefix("exports/") for name in FILES if "empty" not in name}


def test_incident_jobs_run_on_landed_files(spark, scratch):
    with open(f"{scratch}/one.tsv", "w") as out:
        out.write("X\tY\n1354326.897\t411447.7828\t\t\tAGGRAVATED ASSAULT\n")
    assert radius_count(land_files(spark, scratch)).first().n == 1
