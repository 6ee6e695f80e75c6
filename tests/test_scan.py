"""Zones of the scan statistic against a plain search, and their chance against plain shuffles."""

from __future__ import annotations

import math
import random

import numpy as np

from linewise.operators import scan
from linewise.operators.scan import dealt_cases, incident_scan_statistic


def _likelihood(a, b):
    return 0.0 if a in (0, b) else a * math.log(a / b) + (b - a) * math.log(1 - a / b)


def _zones(points):
    """All zones with a positive score, best first, from (cell, is a case) of every incident."""
    n, cases = {}, {}
    for cell, case in points:
        n[cell], cases[cell] = n.get(cell, 0) + 1, cases.get(cell, 0) + case
    total, found = sum(cases.values()), []
    for x, y in n:
        for radius in range(11):
            zone = [(a, b) for a, b in n if (a - x) ** 2 + (b - y) ** 2 <= radius * radius]
            k, c = sum(n[z] for z in zone), sum(cases[z] for z in zone)
            if 2 * k <= len(points) and c / k > total / len(points):
                score = round(_likelihood(c, k) + _likelihood(total - c, len(points) - k) - _likelihood(total, len(points)), 6)
                if score > 0:
                    found.append((-score, radius * 1000, x, y, c, k, zone))
    return sorted(found)


def test_zones_and_their_chance(spark):
    rng = random.Random(6)
    points = []
    for _ in range(700):
        x, y = rng.randrange(-9, 9), rng.randrange(55, 73)  # across the borders of blocks
        points.append(((x, y), rng.random() < (0.5 if abs(x) + abs(y - 64) < 4 else 0.15)))
    points.append(((10**6, -10**6), True))
    rows = [("f", i, f"{x * 1000 + 500}\t{y * 1000 + 1}\t\t\t{'AGGRAVATED ASSAULT' if case else 'THEFT'}") for i, ((x, y), case) in enumerate(points)]
    lines = spark.createDataFrame(rows + rows[:90] + [("g", 1, None), ("g", 2, "")], "source_file string, line_no int, line string").repartition(3)
    want, used = {}, set()
    for score, radius, x, y, cases, n, zone in _zones(points):
        if not used & set(zone):
            used |= set(zone)
            want[x, y, radius] = (cases, n, -score)
    result = incident_scan_statistic(lines, draws=199).collect()
    assert {(r.cell_x, r.cell_y, r.radius_ft): (r.cases, r.incidents, r.score) for r in result} == want and len(want) > 3
    best = max(result, key=lambda r: r.score)
    assert best.p_value < 0.05 and max(r.p_value for r in result) > 0.5
    tops, flags = [], [case for _, case in points]
    for _ in range(30):
        rng.shuffle(flags)
        tops.append(-_zones([(cell, case) for (cell, _), case in zip(points, flags)])[0][0])
    for r in result:
        assert abs(r.p_value - np.mean([t >= r.score for t in tops])) < 0.35
    assert incident_scan_statistic(lines.limit(0)).count() == 0


def test_dealt_cases_keep_their_number(monkeypatch):
    sizes, cases = np.array([5, 0, 4000, 90000, 1]), np.full(500, 30000)
    for exact in (scan.EXACT, 10):
        monkeypatch.setattr(scan, "EXACT", exact)
        found = dealt_cases(np.random.default_rng(1), sizes, cases)
        assert (found.sum(axis=0) == 30000).all() and (found <= sizes[:, None]).all() and (found >= 0).all()
        assert abs(found[2].mean() - 4000 * 30000 / 94006) < 8 and 20 < found[2].std() < 38
