"""Intermediate tables between the steps of a job, and batches of bounded size within one."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from linewise.session import fresh_dir

RELEASE = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared folder and read again.

    Later steps start from the table, so a lost executor repeats only its
    own step, and the finished step's shuffle files are released at once.
    """
    spark = df.sparkSession
    path, before = fresh_dir(spark, label), spark.conf.get(RELEASE, "false")
    spark.conf.set(RELEASE, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(RELEASE, before)
    return spark.read.schema(df.schema).parquet(path)


def sliced(batches: Iterator[pa.RecordBatch], size: int = 1 << 23) -> Iterator[pa.RecordBatch]:
    """Batches in parts of about ``size`` bytes, for steps that turn rows into Python objects.

    Python workers outlive their tasks and would keep the memory of their
    largest batch, so what is free at the end goes back to the system.
    """
    for batch in batches:
        step = max(1, batch.num_rows * size // max(batch.nbytes, size))
        for begin in range(0, batch.num_rows, step):
            yield batch.slice(begin, step)
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc has it
    if trim:
        trim(0)
