"""Command line: run one job from input locations to an output location.

    python -m linewise <job> --input TABLES_OR_FILES --output PATH
        [--format parquet|text] [--on-malformed drop|fail] [--quarantine PATH]
        [--needle WORD] [--shards N] [--places PATH]

``--input`` is a folder of landed Parquet tables (``text_lines.parquet``
and so on, the default) or, with ``--format text``, raw text files (a file,
folder or glob).  Jobs that look for redelivered lines by landing time need
landed tables.  Output locations must not exist.  Jobs that can meet
malformed lines write them to ``--quarantine`` (default: the output path
with ``.malformed`` appended) unless ``--on-malformed fail`` makes the job
stop at the first one.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.operators import incidents, kml, text, weather
from linewise.operators.tiles import placed, region_tiles, write_region_tiles
from linewise.session import build_session
from linewise.sinks.files import refuse_existing
from linewise.sinks.kml import write_kml, write_kml_file, write_kml_files
from linewise.sinks.text import write_key_value, write_keys, write_ordered_lines
from linewise.sources import incidents as incident_source
from linewise.sources import weather as weather_source
from linewise.sources.landing import land_files
from linewise.sources.tables import INCIDENT_LINES, PLACES, TEXT_LINES, WEATHER_LINES, read_table
from linewise.sources.text import scan_lines, text_dedupe, text_scan_lines


def _load(spark: SparkSession, args: argparse.Namespace, table: str) -> DataFrame:
    if args.format == "parquet":
        return read_table(spark, args.input, table)
    if table == INCIDENT_LINES:
        return land_files(spark, args.input)
    lines = scan_lines(spark, args.input).withColumn("source_file", F.input_file_name())
    return lines.withColumn("line_id", F.monotonically_increasing_id()) if table == WEATHER_LINES else lines


def _quarantine_path(args: argparse.Namespace) -> str:
    return args.quarantine or f"{args.output.rstrip('/')}.malformed"


def _quarantine(df: DataFrame, args: argparse.Namespace) -> None:
    if args.on_malformed == "drop":
        df.write.parquet(_quarantine_path(args))


def run_text(spark, args, job: str) -> None:
    lines = _load(spark, args, TEXT_LINES)
    if job == "word_count":
        write_key_value(text.word_count(lines), "word", "n", args.output)
    elif job == "letter_count":
        write_key_value(text.letter_count(lines), "letter", "n", args.output)
    elif job == "letter_ranking":
        write_ordered_lines(text.letter_ranking(lines), ["rank", "letter", "n"], ["rank"], args.output)
    elif job == "find_pattern":
        write_keys(text.find_pattern(lines, args.needle), "word", args.output)
    elif job == "text_dedupe":
        refuse_existing(args.output)
        text_dedupe(lines).write.parquet(args.output)
    elif job == "text_scan_lines":
        refuse_existing(args.output)
        (lines if args.format == "text" else text_scan_lines(lines)).write.parquet(args.output)


def run_weather(spark, args, job: str) -> None:
    lines = _load(spark, args, WEATHER_LINES)
    refuse_existing(args.output)
    if job == "max_temperature":
        write_key_value(weather.max_temperature(lines, args.on_malformed), "year", "max_temperature", args.output)
    elif job == "min_temperature":
        write_key_value(weather.min_temperature(lines, args.on_malformed), "year", "min_temperature", args.output)
    elif job == "weather_parse":
        weather_source.weather_parse(lines, args.on_malformed).write.parquet(args.output)
    elif job == "weather_dedupe":
        weather_source.weather_dedupe(lines).write.parquet(args.output)
        return
    elif job == "weather_malformed_lines":
        weather_source.weather_malformed(lines).write.parquet(args.output)
        return
    _quarantine(weather_source.weather_malformed(lines), args)


def run_incidents(spark, args, job: str) -> None:
    lines = _load(spark, args, INCIDENT_LINES)
    refuse_existing(args.output)
    mode = args.on_malformed
    if job == "offense_count":
        write_key_value(incidents.offense_count(lines, on_malformed=mode), "label", "n", args.output)
        _quarantine(incidents.offense_count_malformed(lines), args)
    elif job == "radius_count":
        write_key_value(incidents.radius_count(lines, on_malformed=mode), "label", "n", args.output)
        _quarantine(incidents.radius_count_malformed(lines), args)
    elif job == "radius_kml":
        write_kml_file(kml.radius_placemarks(lines, on_malformed=mode), args.output)
        _quarantine(incident_source.incident_malformed(lines), args)
    elif job == "kml_sharded_export":
        write_kml(kml.radius_placemarks(lines, on_malformed=mode), args.output, shards=args.shards)
    elif job == "kml_region_tiles":
        placemarks = kml.radius_placemarks(lines)
        write_region_tiles(region_tiles(placemarks), args.output)
        off_globe = placed(placemarks).where("x is null").select("source_file", "line_no", "line", F.lit("off_globe").alias("reason"))
        _quarantine(off_globe, args)
    elif job == "kml_by_offense":
        write_kml_files(kml.offense_placemarks(lines), args.output, key="offense")
    elif job == "kml_by_place":
        places = read_table(spark, args.places or args.input, PLACES)
        write_kml_files(kml.place_placemarks(lines, places), args.output, key="place_id")
    elif job == "incident_parse":
        incident_source.incident_parse(lines).write.parquet(args.output)
        _quarantine(incident_source.incident_malformed(lines), args)
    elif job == "incident_land_files":
        lines.write.parquet(args.output)
    elif job == "incident_dedupe":
        incident_source.incident_dedupe(lines).write.parquet(args.output)
    elif job == "incident_malformed_lines":
        incident_source.incident_malformed(lines).write.parquet(args.output)


RUNNERS: dict[str, Callable] = {
    **{name: run_text for name in ("word_count", "letter_count", "letter_ranking", "find_pattern", "text_dedupe",
                                    "text_scan_lines")},
    **{name: run_weather for name in ("max_temperature", "min_temperature", "weather_parse", "weather_dedupe",
                                      "weather_malformed_lines")},
    **{name: run_incidents for name in ("offense_count", "radius_count", "radius_kml", "kml_sharded_export",
                                        "kml_region_tiles", "kml_by_offense", "kml_by_place", "incident_parse", "incident_dedupe",
                                        "incident_malformed_lines", "incident_land_files")},
}

# Jobs that write malformed lines to a quarantine.
QUARANTINING = ("max_temperature", "min_temperature", "weather_parse", "offense_count", "radius_count", "radius_kml",
                "kml_region_tiles", "incident_parse")

# Jobs that compare landing times, which raw files do not have.
NEED_LANDING = ("text_dedupe", "weather_dedupe")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linewise", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(RUNNERS))
    parser.add_argument("--input", required=True)
    parser.add_argument("--output", required=True)
    parser.add_argument("--format", choices=("parquet", "text"), default="parquet")
    parser.add_argument("--on-malformed", choices=("drop", "fail"), default="drop")
    parser.add_argument("--quarantine")
    parser.add_argument("--needle", default=text.DEFAULT_NEEDLE)
    parser.add_argument("--shards", type=int, default=kml.DEFAULT_SHARDS)
    parser.add_argument("--places")
    args = parser.parse_args(argv)
    if args.format == "text" and args.job in NEED_LANDING:
        parser.error(f"{args.job} compares landing times and needs landed tables (--format parquet)")
    if args.job == "incident_land_files" and args.format != "text":
        parser.error("incident_land_files lands raw files (--format text)")
    spark = build_session(f"linewise-{args.job}")
    if args.job in QUARANTINING and args.on_malformed == "drop":
        refuse_existing(_quarantine_path(args))  # before anything is written
    RUNNERS[args.job](spark, args, args.job)
    return 0
