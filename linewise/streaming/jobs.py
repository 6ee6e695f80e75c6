"""Structured Streaming jobs over landing folders of Parquet files.

Each ``start_*`` function takes a streaming DataFrame of landed lines and an
output folder, and starts the queries that keep the job's tables current;
progress and state live in checkpoints below the output folder, so a
stopped job resumes where it left off and a replayed micro-batch rewrites
exactly the files of its own batch (sinks are idempotent per batch id).

Aggregations run in update mode and append each micro-batch's changed rows
under a ``batch_id=N`` folder; :func:`read_latest` returns, per key, the row
from the newest batch.  No watermark is set: a late line still updates its
year or hour, as the jobs require, and the state is bounded by the number
of keys (years, hours x offenses, words), not by the number of lines.
Deduplicating jobs keep the seen positions in the state store; on a large
deployment that store should be the RocksDB provider (set in
``linewise.session.DEFAULT_CONF``).

The ``streaming_*`` functions at the bottom run a job over a folder of
landed tables until everything present has been processed
(``availableNow``) and return its result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from linewise.functions.kml import KML_FOOTER, KML_HEADER
from linewise.operators.incidents import radius_matches
from linewise.operators.kml import radius_placemarks
from linewise.operators.text import tokens
from linewise.session import fresh_dir
from linewise.sinks.files import delete_dir, exists, is_dir, list_files, move
from linewise.sources import incidents as incident_source
from linewise.sources import weather as weather_source
from linewise.sources.incidents import LOCATION_FIELDS
from linewise.sources.tables import INCIDENT_LINES, TEXT_LINES, WEATHER_LINES, read_table, table_path


def landed_stream(spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of one landed table.

    A table stored as a folder (``<folder>/<table>.parquet/part-*``) is
    streamed as that folder; otherwise files named ``<table>*.parquet`` are
    picked up from the landing folder as they appear, oldest first.  The
    schema is taken from the files already landed.
    """
    table_folder = table_path(folder, table)
    if is_dir(table_folder):
        schema = spark.read.parquet(table_folder).schema
        reader = spark.readStream.schema(schema)
        source = table_folder
    else:
        pattern = f"{table}*.parquet"
        schema = spark.read.option("pathGlobFilter", pattern).parquet(folder).schema
        reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
        source = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _batch_writer(path: str):
    """foreachBatch function writing a micro-batch under ``batch_id=N``;
    a replayed batch overwrites its own folder and nothing else."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")
    return write


def _start(df: DataFrame, checkpoint: str, name: str, *, mode: str = "append", sink=None,
           path: str | None = None, available_now: bool = False) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    if sink is not None:
        return writer.foreachBatch(sink).start()
    return writer.format("parquet").start(path)


def start_batches(df: DataFrame, out: str, name: str, sink, available_now: bool = False) -> list[StreamingQuery]:
    """Start a job whose ``sink(batch, number)`` writes below ``out``."""
    return [_start(df, f"{out}/_checkpoints/{name}", name, sink=sink, available_now=available_now)]


def read_latest(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current rows of an update-mode table: per key, the newest batch's row."""
    if not exists(path):
        raise FileNotFoundError(path)
    rows = spark.read.parquet(path)
    newest = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (rows.withColumn("_rank", F.row_number().over(newest)).where(F.col("_rank") == 1)
            .drop("_rank", "batch_id"))


def read_appended(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Rows appended batch by batch (empty with the given schema if none)."""
    if not exists(path) or not list_files(path, ".parquet"):
        return spark.createDataFrame([], schema)
    return spark.read.parquet(path).drop("batch_id")


# --- jobs ------------------------------------------------------------------

def start_word_count(lines: DataFrame, out: str, available_now: bool = False) -> list[StreamingQuery]:
    """Word counts kept current as text lines land (table ``counts``)."""
    counts = tokens(lines).groupBy("word").agg(F.count("*").alias("n"))
    return [_start(counts, f"{out}/_checkpoints/counts", "word_count", mode="update",
                   sink=_batch_writer(f"{out}/counts"), available_now=available_now)]


def start_max_temperature(lines: DataFrame, out: str, available_now: bool = False) -> list[StreamingQuery]:
    """Yearly maxima (table ``max_temperature``) and the malformed-line
    quarantine (table ``quarantine``, exactly-once file sink)."""
    maxima = (weather_source.valid_readings(lines).groupBy("year")
              .agg(F.max("temperature").alias("max_temperature")))
    quarantine = weather_source.weather_malformed(lines)
    return [
        _start(maxima, f"{out}/_checkpoints/max", "max_temperature", mode="update",
               sink=_batch_writer(f"{out}/max_temperature"), available_now=available_now),
        _start(quarantine, f"{out}/_checkpoints/quarantine", "max_temperature_quarantine",
               path=f"{out}/quarantine", available_now=available_now),
    ]


def start_weather_ingest(lines: DataFrame, out: str, available_now: bool = False) -> list[StreamingQuery]:
    """Parsed readings (table ``readings``) and quarantine (``quarantine``),
    both written once per micro-batch from a single read of the source."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        weather_source.weather_parse(batch).write.mode("overwrite").parquet(f"{out}/readings/batch_id={batch_id}")
        (weather_source.weather_malformed(batch).write.mode("overwrite")
         .parquet(f"{out}/quarantine/batch_id={batch_id}"))
        batch.unpersist()
    return [_start(lines, f"{out}/_checkpoints/ingest", "weather_ingest", sink=write, available_now=available_now)]


def start_incident_ingest(lines: DataFrame, out: str, available_now: bool = False) -> list[StreamingQuery]:
    """First copies of incident lines parsed into ``parsed``; rejected lines
    (too few fields, bad point, short location) into ``quarantine``.  The
    seen (source_file, line_no) pairs are streaming state, so replays and
    restarts add nothing twice."""
    first = lines.dropDuplicates(["source_file", "line_no"])

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        incident_source.incident_parse(batch).write.mode("overwrite").parquet(f"{out}/parsed/batch_id={batch_id}")
        (incident_source.incident_malformed(batch).write.mode("overwrite")
         .parquet(f"{out}/quarantine/batch_id={batch_id}"))
        batch.unpersist()
    return [_start(first, f"{out}/_checkpoints/ingest", "incident_ingest", sink=write, available_now=available_now)]


def start_offense_hourly(lines: DataFrame, out: str, available_now: bool = False) -> list[StreamingQuery]:
    """Counts per landing hour and offense (table ``hourly``)."""
    rows = incident_source.records(lines)
    hourly = (rows.groupBy(F.window("ingested_at", "1 hour").start.alias("window_start"), "offense")
              .agg(F.count("*").alias("n")))
    return [_start(hourly, f"{out}/_checkpoints/hourly", "offense_hourly", mode="update",
                   sink=_batch_writer(f"{out}/hourly"), available_now=available_now)]


def start_radius_alerts(lines: DataFrame, out: str, available_now: bool = False) -> list[StreamingQuery]:
    """One alert per matching (source_file, line_no) into ``alerts``
    (exactly-once file sink); only matching positions enter the dedupe
    state."""
    matches = radius_matches(lines)
    coordinates = F.when(F.col("n_fields") >= LOCATION_FIELDS,
                         F.concat(F.col("lon"), F.lit(","), F.col("lat"), F.lit(",0")))
    alerts = (matches.select("source_file", "line_no", "ingested_at", "distance_m",
                             coordinates.alias("coordinates"))
              .dropDuplicates(["source_file", "line_no"]))
    return [_start(alerts, f"{out}/_checkpoints/alerts", "radius_alerts", path=f"{out}/alerts",
                   available_now=available_now)]


def start_radius_kml(lines: DataFrame, out: str, available_now: bool = False) -> list[StreamingQuery]:
    """Keeps ``radius.kml`` current: each micro-batch appends its placemarks
    and republishes the whole document, written by one sorted task and
    moved over the previous file in one rename."""
    marks = radius_placemarks(lines).select("placemark")

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/placemarks/batch_id={batch_id}")
        spark = batch.sparkSession
        all_marks = spark.read.parquet(f"{out}/placemarks").select("placemark")
        if all_marks.isEmpty():
            return
        staging = f"{out}/_publish/{batch_id}"
        header = spark.createDataFrame([(0, KML_HEADER), (2, KML_FOOTER)], "section int, text string")
        rows = all_marks.select(F.lit(1).alias("section"), F.col("placemark").alias("text")).unionByName(header)
        (rows.repartition(1).sortWithinPartitions("section", "text").select("text")
         .write.mode("overwrite").text(staging))
        for part in list_files(staging, ".txt"):
            move(part, f"{out}/radius.kml")
        delete_dir(staging)
    return [_start(marks, f"{out}/_checkpoints/kml", "radius_kml", sink=publish, available_now=available_now)]


# --- runs over a folder of landed tables -----------------------------------

def _run(queries: list[StreamingQuery]) -> None:
    for query in queries:
        query.awaitTermination()


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "streaming_word_count")
    _run(start_word_count(landed_stream(spark, folder, TEXT_LINES), out, available_now=True))
    return read_latest(spark, f"{out}/counts", ["word"])


def streaming_max_temperature(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "streaming_max_temperature")
    _run(start_max_temperature(landed_stream(spark, folder, WEATHER_LINES), out, available_now=True))
    return read_latest(spark, f"{out}/max_temperature", ["year"])


def streaming_weather_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "streaming_weather_ingest")
    _run(start_weather_ingest(landed_stream(spark, folder, WEATHER_LINES), out, available_now=True))
    schema = weather_source.weather_parse(read_table(spark, folder, WEATHER_LINES)).schema
    return read_appended(spark, f"{out}/readings", schema)


def streaming_incident_ingest(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "streaming_incident_ingest")
    _run(start_incident_ingest(landed_stream(spark, folder, INCIDENT_LINES), out, available_now=True))
    schema = incident_source.incident_parse(read_table(spark, folder, INCIDENT_LINES)).schema
    return read_appended(spark, f"{out}/parsed", schema)


def streaming_offense_hourly(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "streaming_offense_hourly")
    _run(start_offense_hourly(landed_stream(spark, folder, INCIDENT_LINES), out, available_now=True))
    return read_latest(spark, f"{out}/hourly", ["window_start", "offense"])


def streaming_radius_alerts(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "streaming_radius_alerts")
    _run(start_radius_alerts(landed_stream(spark, folder, INCIDENT_LINES), out, available_now=True))
    return read_appended(spark, f"{out}/alerts", "source_file string, line_no int, ingested_at timestamp_ntz, "
                                                 "distance_m double, coordinates string")


def streaming_radius_kml(spark: SparkSession, folder: str) -> DataFrame:
    out = fresh_dir(spark, "streaming_radius_kml")
    _run(start_radius_kml(landed_stream(spark, folder, INCIDENT_LINES), out, available_now=True))
    path = f"{out}/radius.kml"
    if not exists(path):
        return spark.createDataFrame([], "kml string")
    document = spark.read.text(path, wholetext=True)
    return document.select(F.regexp_replace("value", "\n\\z", "").alias("kml"))
