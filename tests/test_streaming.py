"""Streaming jobs: several micro-batches, replays and restarts give the
batch jobs' answers."""

from __future__ import annotations

import os
import time

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from linewise.operators import incidents as incident_ops
from linewise.operators import kml
from linewise.operators import text as text_ops
from linewise.operators import weather as weather_ops
from linewise.sources import incidents as incident_source
from linewise.sources import weather as weather_source
from linewise.sources.tables import read_table
from linewise.streaming import jobs
from tests.oracle import assert_same_rows


def land(source_folder: str, table: str, landing: str, parts: int, start: int = 0, replay: bool = False) -> None:
    """Copy a table into ``parts`` files in ingested_at order (optionally
    landing the first slice again as a replayed file), oldest first."""
    data = pq.read_table(f"{source_folder}/{table}.parquet").sort_by("ingested_at")
    os.makedirs(landing, exist_ok=True)
    step = -(-data.num_rows // parts)
    slices = [data.slice(i * step, step) for i in range(parts)]
    if replay:
        slices.append(slices[0])
    now = time.time() - 1000
    for i, piece in enumerate(slices, start=start):
        path = f"{landing}/{table}-{i:03d}.parquet"
        pq.write_table(piece, path)
        os.utime(path, (now + i, now + i))


def run(queries):
    for q in queries:
        q.awaitTermination()


def test_max_temperature_survives_restart(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(sf001, "weather_lines", landing, 3)
    run(jobs.start_max_temperature(jobs.landed_stream(spark, landing, "weather_lines", 1), out, available_now=True))
    # More lines land (late ones included) and the job is started again.
    data = pq.read_table(f"{sf001}/weather_lines.parquet")
    pq.write_table(data, f"{landing}/weather_lines-900.parquet")
    run(jobs.start_max_temperature(jobs.landed_stream(spark, landing, "weather_lines", 1), out, available_now=True))
    got = jobs.read_latest(spark, f"{out}/max_temperature", ["year"]).collect()
    lines = read_table(spark, sf001, "weather_lines")
    assert_same_rows(got, weather_ops.max_temperature(lines).collect())
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() == 2 * weather_source.weather_malformed(lines).count()


def test_weather_ingest_writes_each_line_once(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(sf001, "weather_lines", landing, 4)
    for _ in range(2):
        run(jobs.start_weather_ingest(jobs.landed_stream(spark, landing, "weather_lines", 2), out,
                                      available_now=True))
    readings = spark.read.parquet(f"{out}/readings").drop("batch_id")
    expected = weather_source.weather_parse(read_table(spark, sf001, "weather_lines"))
    assert_same_rows(readings.collect(), expected.collect())


def test_incident_ingest_ignores_replays(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(sf001, "incident_lines", landing, 3, replay=True)
    run(jobs.start_incident_ingest(jobs.landed_stream(spark, landing, "incident_lines", 1), out, available_now=True))
    parsed = spark.read.parquet(f"{out}/parsed").drop("batch_id")
    lines = read_table(spark, sf001, "incident_lines")
    expected = incident_source.incident_parse(incident_source.incident_dedupe(lines))
    assert_same_rows(parsed.collect(), expected.collect())


def test_alerts_once_per_line_and_hourly_counts(spark, sf001, scratch):
    landing = f"{scratch}/landing"
    land(sf001, "incident_lines", landing, 3, replay=True)
    lines = read_table(spark, sf001, "incident_lines")
    run(jobs.start_radius_alerts(jobs.landed_stream(spark, landing, "incident_lines", 1), f"{scratch}/alerts",
                                 available_now=True))
    alerts = spark.read.parquet(f"{scratch}/alerts/alerts")
    expected = incident_ops.radius_matches(lines).select("source_file", "line_no").distinct()
    assert alerts.count() == expected.count() == alerts.select("source_file", "line_no").distinct().count()
    run(jobs.start_offense_hourly(jobs.landed_stream(spark, landing, "incident_lines", 2), f"{scratch}/hourly",
                                  available_now=True))
    hourly = jobs.read_latest(spark, f"{scratch}/hourly/hourly", ["window_start", "offense"])
    totals = hourly.groupBy("offense").sum("n").collect()
    by_category = incident_ops.offense_counts_by_category(lines.unionByName(
        spark.read.parquet(f"{landing}/incident_lines-000.parquet"))).collect()
    assert_same_rows(totals, by_category)


def test_radius_kml_republished(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(sf001, "incident_lines", landing, 3)
    run(jobs.start_radius_kml(jobs.landed_stream(spark, landing, "incident_lines", 1), out, available_now=True))
    with open(f"{out}/radius.kml", encoding="utf-8", newline="") as fh:
        published = fh.read()
    assert published == kml.radius_kml(read_table(spark, sf001, "incident_lines")).first().kml + "\n"


def test_word_count_stream(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(sf001, "text_lines", landing, 2)
    run(jobs.start_word_count(jobs.landed_stream(spark, landing, "text_lines", 1), out, available_now=True))
    got = jobs.read_latest(spark, f"{out}/counts", ["word"]).collect()
    assert_same_rows(got, text_ops.word_count(read_table(spark, sf001, "text_lines")).collect())


def test_table_stored_as_folder_streams(spark, sf001, scratch):
    # The table lands as a folder of part files, as Spark writes tables.
    read_table(spark, sf001, "incident_lines").repartition(3).write.parquet(f"{scratch}/tables/incident_lines.parquet")
    run(jobs.start_offense_hourly(jobs.landed_stream(spark, f"{scratch}/tables", "incident_lines", 1),
                                  f"{scratch}/out", available_now=True))
    hourly = jobs.read_latest(spark, f"{scratch}/out/hourly", ["window_start", "offense"])
    assert hourly.agg(F.sum("n")).first()[0] == incident_ops.offense_counts_by_category(
        read_table(spark, sf001, "incident_lines")).agg(F.sum("n")).first()[0]


def test_streaming_command_line_resumes(spark, sf001, scratch):
    from linewise.streaming.__main__ import main

    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(sf001, "text_lines", landing, 2)
    main(["word_count", "--landing", landing, "--out", out, "--once", "--max-files-per-trigger", "1"])
    # A second start with nothing new landed adds nothing.
    main(["word_count", "--landing", landing, "--out", out, "--once"])
    got = jobs.read_latest(spark, f"{out}/counts", ["word"]).collect()
    assert_same_rows(got, text_ops.word_count(read_table(spark, sf001, "text_lines")).collect())
