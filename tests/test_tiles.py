"""The tile tree against splitting a list of points in plain Python."""

from __future__ import annotations

import os
import random
import xml.dom.minidom

import pytest

from linewise.operators.kml import radius_placemarks
from linewise.operators.tiles import kml_region_tiles, region_tiles, write_region_tiles
from linewise.sources.tables import read_table


def _tree(points, most):
    def split(level, x, y, inside):
        leaf = len(inside) <= most or level == 24
        found = {(level, x, y): (len(inside), leaf)}
        w, h = 360 / 2 ** level, 180 / 2 ** level
        middle = -180 + (x + 0.5) * w, -90 + (y + 0.5) * h
        quarters = {}
        for lat, lon in inside:
            quarters.setdefault((2 * x + (lon >= middle[0]), 2 * y + (lat >= middle[1])), []).append((lat, lon))
        return found, quarters, leaf

    out, open_, started = {}, [(0, 0, 0, points)] if points else [], False
    while open_:
        level, x, y, inside = open_.pop()
        found, quarters, leaf = split(level, x, y, inside)
        if not started and len(quarters) == 1 and level < 24:
            (x, y), inside = next(iter(quarters.items()))
            open_.append((level + 1, x, y, inside))
            continue
        started = True
        out |= found
        open_ += [] if leaf else [(level + 1, *xy, some) for xy, some in quarters.items()]
    return out


@pytest.mark.parametrize("spread", [80, 0.001, 0])
def test_tree_matches_plain_splitting(spark, spread):
    rng = random.Random(3)
    points = [(round(rng.gauss(0, spread / 3), 4), round(rng.gauss(0, spread), 4)) for _ in range(600)]
    points = [p for p in points if -90 <= p[0] < 90 and -180 <= p[1] < 180] + [(-1e-20, 0.0)] * 7
    rows = [(str(a), str(b), f"<Placemark>{i}</Placemark>") for i, (a, b) in enumerate(points)]
    off = [("90", "0", "off"), ("n/a", "0", "off"), (None, "1", "off"), ("1", "180", "off")]
    tiles = region_tiles(spark.createDataFrame(rows + off, "lat string, lon string, placemark string"), most=20).collect()
    assert {(t.level, t.tile_x, t.tile_y): (t.placemarks, t.leaf) for t in tiles} == _tree(points, 20)
    held = [mark for t in tiles if t.leaf for mark in t.kml.split("\n") if mark.startswith("<Placemark>")]
    assert sorted(held) == sorted(r[2] for r in rows)


def test_links_lead_to_files(spark, sf001, scratch):
    tiles = kml_region_tiles(read_table(spark, sf001, "incident_lines"), most=5)
    names = set()
    assert write_region_tiles(tiles, f"{scratch}/map") == tiles.count() == len(os.listdir(f"{scratch}/map"))
    for name in os.listdir(f"{scratch}/map"):
        with open(f"{scratch}/map/{name}") as file:
            text = file.read()
        assert text.endswith("</kml>\n")
        names |= {link.firstChild.data for link in xml.dom.minidom.parseString(text).getElementsByTagName("href")}
    assert len(names) == tiles.count() - 1 and names < set(os.listdir(f"{scratch}/map"))
    assert sum(t.placemarks for t in tiles.collect() if t.leaf) == radius_placemarks(read_table(spark, sf001, "incident_lines")).count()


def test_no_placemarks(spark):
    assert region_tiles(spark.createDataFrame([], "lat string, lon string, placemark string")).count() == 0
