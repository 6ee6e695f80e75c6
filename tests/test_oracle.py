"""Every job that has DuckDB SQL beside it returns the SQL's rows.

Runs over the sf0.01 tables and over the small ``odd`` copy, which holds
nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import pytest

from linewise.plans import blocks, incidents, text, weather
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (module, name.removesuffix("_SQL").lower())
    for module in (text, weather, incidents, blocks)
    for name in sorted(vars(module))
    if name.endswith("_SQL") and not name.startswith("_")
]


def test_every_sql_has_a_job():
    assert len(CASES) >= 45
    for module, name in CASES:
        assert callable(getattr(module, name)), name


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name", CASES, ids=[f"{m.__name__.rsplit('.', 1)[-1]}.{n}" for m, n in CASES])
def test_job_matches_sql(spark, data_dir, folder_name, module, name):
    folder = f"{data_dir}/{folder_name}"
    got = getattr(module, name)(spark, folder).collect()
    want = duck_rows(folder, getattr(module, name.upper() + "_SQL"))
    assert_same_rows(got, want)
