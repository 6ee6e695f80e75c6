"""Command line for the streaming jobs.

    python -m linewise.streaming <job> --landing FOLDER --out FOLDER [--once]
        [--max-files-per-trigger N]

The job reads the landed table's Parquet files from ``--landing`` and keeps
its tables below ``--out`` (a shared folder: checkpoints live there too, so
starting the same command again resumes where it stopped).  ``--once``
processes what has landed and exits; without it the job keeps running.
"""

from __future__ import annotations

import argparse
import sys

from linewise.session import build_session
from linewise.sources.tables import INCIDENT_LINES, TEXT_LINES, WEATHER_LINES
from linewise.streaming import jobs, silence

JOBS = {
    "word_count": (TEXT_LINES, jobs.start_word_count),
    "max_temperature": (WEATHER_LINES, jobs.start_max_temperature),
    "weather_ingest": (WEATHER_LINES, jobs.start_weather_ingest),
    "incident_ingest": (INCIDENT_LINES, jobs.start_incident_ingest),
    "offense_hourly": (INCIDENT_LINES, jobs.start_offense_hourly),
    "radius_alerts": (INCIDENT_LINES, jobs.start_radius_alerts),
    "radius_kml": (INCIDENT_LINES, jobs.start_radius_kml),
    "silent_stations": (WEATHER_LINES, silence.start_silent_stations),
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="linewise.streaming", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("--landing", required=True)
    parser.add_argument("--out", required=True)
    parser.add_argument("--once", action="store_true")
    parser.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)
    table, start = JOBS[args.job]
    spark = build_session(f"linewise-stream-{args.job}")
    stream = jobs.landed_stream(spark, args.landing, table, args.max_files_per_trigger)
    for query in start(stream, args.out, available_now=args.once):
        query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
