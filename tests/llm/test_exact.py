"""Exact duplicates against grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from linewise.llm.exact import drop_exact_duplicates, exact_groups

SCHEMA = "doc_id long, text string, text_sha256 string, keep_id int"


@pytest.mark.parametrize("crowd", [1000, 30])  # sorted side by side, and with the commonest texts dealt out
@pytest.mark.parametrize("keep,best", [("smallest", min), ("largest", max)])
def test_groups_match_plain_grouping(spark, keep, best, crowd):
    texts = ["a", "a ", "", None, "b" * 50_000, "b" * 50_000 + "c", "é", "é"]
    rows = [(i, texts[i * i % 8], "x", 1) for i in range(200)]
    want = defaultdict(list)
    for i, t, *_ in rows:
        want[t or ""].append(i)
    got = exact_groups(spark.createDataFrame(rows, SCHEMA).repartition(5), keep, salts=4, crowd=crowd).collect()
    assert len(got) == 200
    for row in got:
        text = rows[row.doc_id][1] or ""
        assert row.keep_id == best(want[text]) and row.group_size == len(want[text])
        assert row.kept == (row.doc_id == row.keep_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_repeated_rows_and_null_ids_leave_one_row_per_text(spark):
    docs = spark.createDataFrame([(1, "x", "p", 1), (1, "x", "q", 2), (1, "y", "r", 3), (None, "y", "s", 4), (None, "z", "t", 5)], SCHEMA)
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted((r.doc_id is None, r.text) for r in left.collect()) == [(False, "x"), (False, "y"), (True, "z")]


def test_empty_table(spark):
    assert exact_groups(spark.createDataFrame([], SCHEMA)).count() == 0
