"""Mergeable frequency summaries computed per partition."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame

SUMMARY_SCHEMA = "word string, count bigint"


def _reduce(counts: pd.Series, capacity: int) -> pd.Series:
    """Misra-Gries reduction: subtract the (capacity+1)-th largest counter
    from every counter and drop those left at zero or below."""
    if len(counts) <= capacity:
        return counts
    cut = counts.nlargest(capacity + 1).iloc[-1]
    reduced = counts - cut
    return reduced[reduced > 0]


def _partition_summary(batches: Iterator[pd.DataFrame], key: str, capacity: int) -> Iterator[pd.DataFrame]:
    counters = pd.Series(dtype="int64")
    seen = 0
    for batch in batches:
        values = batch[key].dropna()
        seen += len(values)
        counters = _reduce(counters.add(values.value_counts(), fill_value=0), capacity)
    rows = pd.DataFrame({"word": counters.index.astype(object), "count": counters.astype("int64").values})
    total = pd.DataFrame({"word": [None], "count": [seen]})
    yield pd.concat([rows, total], ignore_index=True)


def misra_gries(df: DataFrame, key: str, capacity: int) -> DataFrame:
    """Per-partition Misra-Gries summaries of ``key`` in one pass.

    Output rows (word, count): at most ``capacity`` counters per partition,
    each at most the key's true count in that partition and at least the
    true count minus (rows in the partition) / (capacity + 1); plus one row
    per partition with a NULL word whose count is the partition's row total.
    Batches arrive through Arrow; each is counted exactly, merged into the
    running summary and reduced, so memory stays bounded by the batch size
    and the capacity.
    """
    return df.mapInPandas(lambda it: _partition_summary(it, key, capacity), SUMMARY_SCHEMA)
