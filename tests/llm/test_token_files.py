"""Documents of flat token files against a plain scan."""

from __future__ import annotations

import numpy as np
import pytest

from linewise.llm import token_files


@pytest.mark.parametrize("block", [3, 50, 100_000])
def test_documents_match_a_plain_scan(spark, scratch, monkeypatch, block):
    monkeypatch.setattr(token_files, "RUN", 4)
    rng, want = np.random.default_rng(block), set()
    files = {"a": rng.integers(0, 12, 700), "b": np.array([7, 7, 1]), "c": np.array([1, 2, 3]), "d": np.zeros(0), "e": np.array([5] * 60 + [7])}
    for name, ids in files.items():
        ids.astype("<u2").tofile(f"{scratch}/{name}")
        start = number = 0
        for at in np.flatnonzero(ids == 7).tolist():
            want.add((name, number, start, at - start, True))
            start, number = at + 1, number + 1
        if start < len(ids):
            want.add((name, number, start, len(ids) - start, False))
    got = token_files.documents_in_files(spark, scratch, 7, block=block).collect()
    assert len(got) == len(want) and {(r.file[-1], *r[1:]) for r in got} == want


def test_a_torn_file_fails(spark, scratch):
    np.zeros(3, np.uint8).tofile(f"{scratch}/x")
    with pytest.raises(Exception, match="ends within an id"):
        token_files.documents_in_files(spark, scratch, 7).count()
