"""Near repeats at crowded places and at the edges of cells and days."""

from __future__ import annotations

import datetime
import math
import random

from linewise.operators.hotspots import hotspot_significance, near_repeat_incidents

SCHEMA = "source_file string, line_no int, line string"


def _lines(spark, points):
    rows = [("f", i, f"{x!r}\t{y!r}\t\t\t{offense}\t{day}") for i, (x, y, offense, day) in enumerate(points)]
    return spark.createDataFrame(rows + rows[:50], SCHEMA).repartition(4)


def test_near_repeats_match_all_pairs(spark):
    rng, start = random.Random(2), datetime.date(2021, 12, 20)
    points = [(rng.gauss(0, s), rng.gauss(0, s), rng.choice(["A", "B", "A "]), start + datetime.timedelta(rng.randrange(90)))
              for s in (30, 900, 6000) for _ in range(250)]
    points += [(0.0, 0.0, "C", start), (200 / 0.3048, 0.0, "C", start + datetime.timedelta(14)), (0.0, 0.0, "D", start), (0.0, 0.0, "D", start),
               (1e300, 0.0, "E", start), (-1e300, 0.0, "E", start + datetime.timedelta(1)), (1e300, 0.0, "E", start + datetime.timedelta(3))]
    want = set()
    for i, (x, y, offense, day) in enumerate(points):
        gaps = [(day - d).days for x2, y2, o, d in points if o == offense and 1 <= (day - d).days <= 14
                and math.sqrt((x - x2) * (x - x2) + (y - y2) * (y - y2)) * 0.3048 <= 200] if abs(x) < 1e200 else [
            (day - d).days for x2, y2, o, d in points if o == offense and 1 <= (day - d).days <= 14 and x2 == x]
        if gaps:
            want.add((i, min(gaps)))
    got = {(r.line_no, r.days_since) for r in near_repeat_incidents(_lines(spark, points)).collect()}
    assert len(want) > 300 and got == want


def test_near_repeats_send_no_table_through_the_driver(spark, sf001, checkpoint_plans):
    repeats = near_repeat_incidents(spark.read.parquet(f"{sf001}/incident_lines.parquet"))
    assert repeats.collect()
    plans = [*checkpoint_plans, repeats._jdf.queryExecution().executedPlan().toString()]
    assert sum(plan.count("SortMergeJoin") for plan in plans) > 3
    assert not any("Broadcast" in plan for plan in plans)


def test_even_counts_have_no_score(spark):
    day = datetime.date(2021, 1, 1)
    rows = hotspot_significance(_lines(spark, [(500.0, 500.0, "A", day), (9500.0, 500.0, "A", day), (1e300, 1e300, "A", day)] * 17)).collect()
    assert len(rows) == 3 and all(r.local_n == r.n for r in rows)
