"""Shared fixtures: one local Spark session and the test table folders.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 table
folders (and the small ``odd`` copy with nulls and repeated keys).
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from linewise.session import DEFAULT_CONF


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="linewise-tests-")
    builder = (SparkSession.builder.master("local[*]").appName("linewise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.checkpoint.dir", checkpoints))
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir) -> str:
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="session")
def odd(data_dir) -> str:
    return f"{data_dir}/odd"


@pytest.fixture()
def scratch() -> str:
    return tempfile.mkdtemp(prefix="linewise-out-")


@pytest.fixture()
def checkpoint_plans(spark, monkeypatch) -> list[str]:
    """Fills with the plan of each checkpoint as it ran."""
    plans: list[str] = []
    frame = type(spark.range(1))
    original = frame.checkpoint

    def checkpoint(df, *args, **kwargs):
        done = original(df, *args, **kwargs)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return done

    monkeypatch.setattr(frame, "checkpoint", checkpoint)
    return plans
