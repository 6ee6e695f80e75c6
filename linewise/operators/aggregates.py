"""Generic keyed aggregations used by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import ensure_checkpoint_dir


def count_by_key(df: DataFrame, *keys: str | Column) -> DataFrame:
    """(keys..., n): rows per key; partial counts are combined before the
    shuffle, so each map task ships one row per distinct key."""
    return df.groupBy(*keys).agg(F.count("*").alias("n"))


def distinct_keys(df: DataFrame, key: str) -> DataFrame:
    """(key): each key once; byte-different spellings stay apart."""
    return df.select(key).distinct()


def max_by_key(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """(key, max_value): largest value per key (partial maxima per task)."""
    return df.groupBy(key).agg(F.max(value).alias(alias or f"max_{value}"))


def min_by_key(df: DataFrame, key: str, value: str, alias: str | None = None) -> DataFrame:
    """(key, min_value): smallest value per key (partial minima per task)."""
    return df.groupBy(key).agg(F.min(value).alias(alias or f"min_{value}"))


def sort_by_key(df: DataFrame, key: str, total: bool = True) -> DataFrame:
    """Rows ordered by key bytes (Spark's string order is UTF-8 byte order,
    which is code-point order): a range-partitioned global sort, or with
    ``total=False`` only within each partition, as a reducer's file is."""
    return df.orderBy(key) if total else df.sortWithinPartitions(key)


def with_positions(df: DataFrame, key: str) -> DataFrame:
    """(position, ...): rows with their 1-based place in the order of a key.

    The rows are range-partitioned and sorted once; a row's place is its
    place in its range plus the sizes of the ranges before it, so only one
    number per range meets in a single task.
    """
    ensure_checkpoint_dir(df.sparkSession)
    numbered = df.orderBy(key).withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, place = F.shiftright("_at", 33), F.col("_at").bitwiseAND(F.lit((1 << 33) - 1))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = numbered.groupBy(part.alias("_part")).agg(F.count("*").alias("_size"))
    before = sizes.select("_part", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return (numbered.withColumn("_part", part).join(F.broadcast(before), "_part")
            .select((F.col("_before") + place + 1).alias("position"), *df.columns))


def sort_by_count(df: DataFrame, key: str, count: str = "n") -> DataFrame:
    """Rows ordered by count, largest first, ties by key."""
    return df.orderBy(F.desc(count), F.asc(key))


# Sketches from this many groups of scan tasks are merged before the final
# merge, so no single task receives one sketch per scan task.
SKETCH_FANIN = 256


def merge_bucket(fanin: int = SKETCH_FANIN) -> Column:
    """Bucket of the producing task, for two-level merges of sketch buffers.

    Grouping by it first makes each task ship one sketch (per key), merged
    in up to ``fanin`` places; the final merge then sees at most ``fanin``
    sketches per key instead of one from every task.
    """
    return F.pmod(F.spark_partition_id(), F.lit(fanin)).alias("merge_bucket")


def labelled_total(df: DataFrame, label: str) -> DataFrame:
    """(label, n): all rows under one constant label.

    Grouping by the literal yields no row at all when nothing matched,
    unlike a global aggregate, which would yield a row with n = 0.
    """
    return df.groupBy(F.lit(label).alias("label")).agg(F.count("*").alias("n"))


def ranked_top(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """The first k rows in ``order`` with a gapless 1-based ``rank`` first.

    orderBy + limit plans as a per-partition top-k merged once
    (TakeOrderedAndProject); the rank window then sees only k rows.
    """
    top = df.orderBy(*order).limit(k)
    rank = F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank")
    return top.select(rank, *df.columns)
