"""Comparing a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime
import math

import duckdb

TABLES = ("text_lines", "weather_lines", "incident_lines", "places", "search_terms")


def duck_rows(folder: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con.execute(sql).fetchall()


def _sort_key(row: tuple) -> tuple:
    return tuple((v is None, type(v).__name__, v if v is not None else 0) for v in row)


def _normal(row) -> tuple:
    out = []
    for v in row:
        if isinstance(v, float) and math.isnan(v):
            out.append(None)
        elif isinstance(v, datetime.datetime):
            out.append(v.replace(tzinfo=None))
        else:
            out.append(v)
    return tuple(out)


def _close(a, b, rel: float) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return abs(a - b) <= rel * max(1.0, abs(a), abs(b))
    return a == b


def assert_same_rows(spark_rows, expected_rows, rel: float = 1e-9) -> None:
    """Multiset equality of two row lists; doubles compare within ``rel``."""
    got = sorted((_normal(r) for r in spark_rows), key=_sort_key)
    want = sorted((_normal(r) for r in expected_rows), key=_sort_key)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if got == want:
        return
    # Float columns can differ in the last bits (summation order); match
    # rows on their non-float columns and compare the floats loosely.
    def exact_part(row):
        return tuple(v for v in row if not isinstance(v, float))

    got = sorted(got, key=lambda r: _sort_key(exact_part(r)))
    want = sorted(want, key=lambda r: _sort_key(exact_part(r)))
    for g, w in zip(got, want):
        assert len(g) == len(w) and all(_close(a, b, rel) for a, b in zip(g, w)), f"{g} != {w}"
