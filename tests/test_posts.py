"""Patrol posts against a plain greedy choice, and misplaced incidents against planted ones."""

from __future__ import annotations

import math
import random

from linewise.operators.map_fit import misplaced_incidents
from linewise.operators.posts import patrol_posts

SCHEMA = "source_file string, line_no int, line string"


def _greedy(points, posts):
    covered_by = {}
    for k, (x, y) in enumerate(points):
        ci, cj = math.floor(x / 100), math.floor(y / 100)
        for i in range(ci - 14, ci + 15):
            for j in range(cj - 14, cj + 15):
                px, py = 100.0 * i + 50, 100.0 * j + 50
                if math.sqrt((px - x) * (px - x) + (py - y) * (py - y)) * 0.3048 < 350:
                    covered_by.setdefault((px, py), set()).add(k)
    rows, done = [], set()
    while len(rows) < posts and len(done) < len(points):
        best = min(covered_by, key=lambda p: (-len(covered_by[p] - done), p))
        new = covered_by[best] - done
        done |= new
        rows.append((len(rows) + 1, *best, len(new), len(done)))
    return rows


def test_posts_match_a_plain_greedy_choice(spark):
    rng = random.Random(3)
    points = [(rng.gauss(0, s), rng.gauss(0, s)) for s in (300, 3000) for _ in range(150)] + [(0.0, 0.0)] * 40 + [(-100.0, 200.0), (5e7, -5e7)]
    rows = [("f", i, f"{x!r}\t{y!r}\t\t\tAGGRAVATED ASSAULT") for i, (x, y) in enumerate(points)]
    rows += rows[:60] + [("g", 1, "1e9\t0\t\t\tAGGRAVATED ASSAULT"), ("g", 2, "0\t0\t\t\tTHEFT"), ("g", 3, None), ("g", 4, "")]
    lines = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert [tuple(r) for r in patrol_posts(lines).orderBy("rank").collect()] == _greedy(points, 20)
    few = lines.where("line_no < 3 and source_file = 'f'")
    assert [tuple(r) for r in patrol_posts(few).orderBy("rank").collect()] == _greedy(points[:3], 20)
    assert patrol_posts(lines.limit(0)).count() == 0


def test_misplaced_incidents_are_found_among_rounded_points(spark):
    rng, rows, moved = random.Random(4), [], {}
    for i in range(600):
        lat, lon = round(rng.uniform(40.3, 40.6), 5), round(rng.uniform(-80.1, -79.8), 5)
        x, y = 1.3e6 + 278_000 * (lon + 80) + 900 * (lat - 40), 4e5 + 364_000 * (lat - 40) - 700 * (lon + 80)
        if i % 5 == 0:  # all in one direction, so that a mean would follow them
            moved[i] = rng.choice([90.0, 120.0, 50_000.0])
            x += moved[i] / 0.3048
        rows.append(("f", i, f"{x:.3f}\t{y:.3f}\t\t\tTHEFT\t\t\t{lat}\t{lon}"))
    rows += [("f", 1000, "1e300\t0\t\t\tTHEFT\t\t\t40.4\t-80"), ("f", 1001, "1300000\t400000\t\t\tTHEFT\t\t\t0\t0"),
             ("f", 1002, "1\t1\t\t\tTHEFT\t\t\tn/a\t-80"), ("f", 1003, "1\t1\t\t\tTHEFT"), ("f", 1004, None)]
    lines = spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(3)
    got = {r.line_no: r.offset_m for r in misplaced_incidents(lines).collect()}
    want = {i: m for i, m in moved.items() if m > 100}
    assert set(got) == {*want, 1000, 1001} and all(abs(got[i] - m) < 1 for i, m in want.items())
    assert misplaced_incidents(lines.limit(0)).count() == 0
    assert misplaced_incidents(lines.where("line_no = 7")).count() == 0
