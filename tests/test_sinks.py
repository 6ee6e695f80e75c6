"""Writers and the command line: byte-exact round trips through files."""

from __future__ import annotations

import glob
import os
import xml.etree.ElementTree as ET

import pytest

from linewise import cli
from linewise.operators import kml, text
from linewise.sinks.kml import write_kml_file, write_kml_files
from linewise.sinks.text import write_key_value, write_keys, write_ordered_lines
from linewise.sources.tables import read_table


def read_lines(folder: str) -> list[str]:
    out = []
    for part in sorted(glob.glob(f"{folder}/part-*")):
        with open(part, encoding="utf-8", newline="") as fh:
            data = fh.read()
        assert data == "" or data.endswith("\n")
        out += data.split("\n")[:-1]
    return out


def test_key_value_lines_are_raw(spark, scratch):
    # Made-up tokens holding a double quote, a comma and a tab-free blank.
    df = spark.createDataFrame([('say"hi', 3), ("a,b", -12), ("c d", 0)], "word string, n bigint")
    write_key_value(df, "word", "n", f"{scratch}/kv")
    assert sorted(read_lines(f"{scratch}/kv")) == sorted(['say"hi\t3', "a,b\t-12", "c d\t0"])
    write_keys(df, "word", f"{scratch}/keys")
    assert sorted(read_lines(f"{scratch}/keys")) == sorted(['say"hi', "a,b", "c d"])
    with pytest.raises(FileExistsError):
        write_keys(df, "word", f"{scratch}/keys")


def test_ordered_lines_keep_rank_order(spark, sf001, scratch):
    ranking = text.letter_ranking(read_table(spark, sf001, "text_lines"))
    write_ordered_lines(ranking, ["rank", "letter", "n"], ["rank"], f"{scratch}/rank")
    lines = read_lines(f"{scratch}/rank")
    assert [int(line.split("\t")[0]) for line in lines] == list(range(1, len(lines) + 1))


def test_kml_file_equals_document_with_final_lf(spark, sf001, scratch):
    lines = read_table(spark, sf001, "incident_lines")
    write_kml_file(kml.radius_placemarks(lines), f"{scratch}/radius.kml")
    with open(f"{scratch}/radius.kml", encoding="utf-8", newline="") as fh:
        written = fh.read()
    assert written == kml.radius_kml(lines).first().kml + "\n"
    ET.fromstring(written)


def test_kml_files_per_key(spark, sf001, scratch):
    lines = read_table(spark, sf001, "incident_lines")
    docs = {r.offense: r.kml for r in kml.kml_by_offense(lines).collect()}
    marks = kml.offense_placemarks(lines)
    paths = write_kml_files(marks, f"{scratch}/by_offense", key="offense")
    assert len(paths) == len(docs)
    for path in paths:
        with open(path, encoding="utf-8", newline="") as fh:
            content = fh.read()
        offense = os.path.basename(path).removeprefix("offense=").removesuffix(".kml")
        assert content == docs[offense] + "\n"


def test_cli_word_count_on_raw_text_files(spark, scratch):
    # Made-up text files: CRLF line ends, a byte-order mark and a bare CR.
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.txt", "wb") as fh:
        fh.write("﻿cool Cool\r\ncool,\rx\n\n".encode())
    cli.main(["word_count", "--format", "text", "--input", f"{scratch}/in", "--output", f"{scratch}/out"])
    assert sorted(read_lines(f"{scratch}/out")) == ["Cool\t1", "cool\t1", "cool,\t1", "x\t1"]


def test_cli_temperature_and_quarantine(spark, sf001, scratch):
    cli.main(["max_temperature", "--input", sf001, "--output", f"{scratch}/max"])
    got = dict(line.split("\t") for line in read_lines(f"{scratch}/max"))
    from linewise.plans import weather
    want = {r.year: str(r.max_temperature) for r in weather.max_temperature(spark, sf001).collect()}
    assert got == want
    quarantine = spark.read.parquet(f"{scratch}/max.malformed")
    assert quarantine.count() == weather.weather_malformed_lines(spark, sf001).count()
    with pytest.raises(Exception):
        cli.main(["max_temperature", "--input", sf001, "--output", f"{scratch}/max2", "--on-malformed", "fail"])


def test_cli_radius_kml(spark, sf001, scratch):
    cli.main(["radius_kml", "--input", sf001, "--output", f"{scratch}/map.kml"])
    with open(f"{scratch}/map.kml", encoding="utf-8") as fh:
        ET.fromstring(fh.read())
    cli.main(["kml_sharded_export", "--input", sf001, "--output", f"{scratch}/shards", "--shards", "3"])
    files = glob.glob(f"{scratch}/shards/*.kml")
    assert 1 <= len(files) <= 3
    for path in files:
        with open(path, encoding="utf-8") as fh:
            ET.fromstring(fh.read())


def test_cli_incident_jobs(spark, sf001, scratch):
    from linewise.plans import incidents

    cli.main(["offense_count", "--input", sf001, "--output", f"{scratch}/offense"])
    label, n = read_lines(f"{scratch}/offense")[0].split("\t")
    assert (label, int(n)) == tuple(incidents.offense_count(spark, sf001).first())
    cli.main(["incident_malformed_lines", "--input", sf001, "--output", f"{scratch}/bad"])
    assert spark.read.parquet(f"{scratch}/bad").count() == incidents.incident_malformed_lines(spark, sf001).count()
    cli.main(["kml_by_offense", "--input", sf001, "--output", f"{scratch}/by_offense"])
    assert len(glob.glob(f"{scratch}/by_offense/*.kml")) == incidents.kml_by_offense(spark, sf001).count()


def test_cli_raw_text_weather_and_incidents(spark, scratch):
    from tests.test_weather import ROWS, weather_line

    # Made-up raw export files with CRLF line ends.
    os.makedirs(f"{scratch}/weather")
    with open(f"{scratch}/weather/w.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("".join(weather_line(*r) + "\r\n" for r in ROWS) + "short\r\n")
    cli.main(["max_temperature", "--format", "text", "--input", f"{scratch}/weather", "--output", f"{scratch}/max"])
    assert sorted(read_lines(f"{scratch}/max")) == ["1901\t317", "1902\t244", "1904\t-9999", "1905\t100"]
    assert spark.read.parquet(f"{scratch}/max.malformed").first().reason == "short"
    os.makedirs(f"{scratch}/incidents")
    with open(f"{scratch}/incidents/i.tsv", "w", encoding="utf-8", newline="") as fh:
        fh.write("X\tY\tTIME\tADDRESS\tOFFENSE\tDATE\tTRACT\tLAT\tLON\r\n")
        fh.write("1354326.897\t411447.7828\t10:00\tA\tAGGRAVATED ASSAULT\t2020-01-01\t1\t40.44\t-79.95\r\n")
        fh.write("1\t2\t10:00\tA\tROBBERY\r\n")
    cli.main(["radius_count", "--format", "text", "--input", f"{scratch}/incidents", "--output", f"{scratch}/r"])
    assert read_lines(f"{scratch}/r") == ["Crimes within 350 meters of 3803 Forbes Avenue in Oakland\t1"]


def test_cli_keeps_every_raw_incident_line(spark, scratch):
    # A made-up export: two good lines and three that are cut short.
    with open(f"{scratch}/i.tsv", "w", encoding="utf-8") as fh:
        fh.write("1\t2\t10:00\tA\tROBBERY\t2020-01-01\t1\t40\t-79\n" * 2 + "a\nb\nc\n")
    raw = ["--format", "text", "--input", f"{scratch}/i.tsv", "--output"]
    cli.main(["incident_dedupe", *raw, f"{scratch}/all"])
    assert spark.read.parquet(f"{scratch}/all").count() == 5
    cli.main(["incident_parse", *raw, f"{scratch}/parsed"])
    assert spark.read.parquet(f"{scratch}/parsed").count() == 2
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/parsed.malformed").collect()) == ["a", "b", "c"]


def test_cli_parse_fails_on_a_bad_line_when_asked(spark, scratch):
    with open(f"{scratch}/w.txt", "w", encoding="utf-8") as fh:
        fh.write("short\n")
    raw = ["weather_parse", "--format", "text", "--input", f"{scratch}/w.txt", "--output"]
    with pytest.raises(Exception, match="malformed weather line"):
        cli.main([*raw, f"{scratch}/a", "--on-malformed", "fail"])
    cli.main([*raw, f"{scratch}/b"])
    assert spark.read.parquet(f"{scratch}/b.malformed").first().line == "short"


def test_cli_text_tables(spark, sf001, scratch):
    from linewise.plans import text

    cli.main(["text_dedupe", "--input", sf001, "--output", f"{scratch}/once"])
    assert spark.read.parquet(f"{scratch}/once").count() == text.text_dedupe(spark, sf001).count()
    with open(f"{scratch}/t.txt", "w", encoding="utf-8", newline="") as fh:
        fh.write("a\r\nb\n\nc\n")
    cli.main(["text_scan_lines", "--format", "text", "--input", f"{scratch}/*.txt", "--output", f"{scratch}/lines"])
    assert sorted(r.line for r in spark.read.parquet(f"{scratch}/lines").collect()) == ["", "a", "b", "c"]
    with pytest.raises(SystemExit):
        cli.main(["text_dedupe", "--format", "text", "--input", f"{scratch}/t.txt", "--output", f"{scratch}/no"])
