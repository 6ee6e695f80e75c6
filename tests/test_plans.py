"""Physical plan shape: pruned scans, partial aggregation, no Python in
JVM-only jobs, parsing evaluated once."""

from __future__ import annotations

import contextlib
import io

import pytest

from linewise.plans import incidents, text, weather


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")

JVM_ONLY = [
    (text, "word_count"), (text, "letter_count"), (text, "find_pattern"), (text, "find_pattern_lines"),
    (text, "repeated_lines"), (text, "distinct_words_approx"),
    (weather, "max_temperature"), (weather, "station_gap_days"), (weather, "hot_station_share"),
    (incidents, "offense_count"), (incidents, "radius_count"), (incidents, "radius_kml"),
    (incidents, "place_offense_counts"),
]


@pytest.mark.parametrize("module,name", JVM_ONLY, ids=[n for _, n in JVM_ONLY])
def test_no_python_evaluation(spark, sf001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf001))
    assert not any(node in plan for node in PYTHON_NODES)


@pytest.mark.parametrize("module,name,function", [
    (text, "word_count", "partial_count"), (weather, "max_temperature", "partial_max"),
    (incidents, "offense_counts_by_category", "partial_count"),
])
def test_partial_aggregate_before_exchange(spark, sf001, module, name, function):
    plan = plan_of(getattr(module, name)(spark, sf001))
    partial = plan.index(function)
    assert "Exchange" in plan and "hashpartitioning" in plan
    # Formatted plans list operators bottom-up after the tree: the partial
    # aggregate is described before the hash exchange that follows it.
    assert partial < plan.rindex("hashpartitioning")


@pytest.mark.parametrize("module,name,schema", [
    (weather, "max_temperature", "struct<line:string>"),
    (incidents, "radius_count", "struct<line:string>"),
    (text, "word_count", "struct<line_no:int,line:string>"),
])
def test_scan_reads_only_needed_columns(spark, sf001, module, name, schema):
    assert f"ReadSchema: {schema}" in plan_of(getattr(module, name)(spark, sf001))


def test_incident_fields_parsed_once(spark, sf001):
    plan = plan_of(incidents.radius_count_by_offense(spark, sf001))
    assert plan.count("split(") == 1
    assert plan.count("RLIKE(") == 2
