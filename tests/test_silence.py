"""Silent stations: the same alerts however the stream is cut."""

from __future__ import annotations

import os

import pytest

from linewise.streaming.jobs import landed_stream, read_appended
from linewise.streaming.silence import ALERTS, SILENT_STATIONS_SQL, start_silent_stations, streaming_silent_stations
from tests.oracle import assert_same_rows, duck_rows
from tests.test_streaming import land, run


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_one_batch_matches_sql(spark, data_dir, folder):
    assert_same_rows(streaming_silent_stations(spark, f"{data_dir}/{folder}").collect(), duck_rows(f"{data_dir}/{folder}", SILENT_STATIONS_SQL))


def test_batches_and_restarts_change_nothing(spark, sf001, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/out"
    land(sf001, "weather_lines", landing, 9)
    later = sorted(os.listdir(landing))[5:]
    os.makedirs(f"{scratch}/later")
    for name in later:
        os.rename(f"{landing}/{name}", f"{scratch}/later/{name}")
    for names in ([], later):
        for name in names:
            os.rename(f"{scratch}/later/{name}", f"{landing}/{name}")
        run(start_silent_stations(landed_stream(spark, landing, "weather_lines", 1), out, available_now=True))
    alerts = read_appended(spark, f"{out}/alerts", ALERTS).collect()
    want = duck_rows(sf001, SILENT_STATIONS_SQL)
    assert len(want) > 5
    assert_same_rows(alerts, want)
