"""Exact duplicates by sorting the texts themselves.

Sampled splitters range-partition the rows by content, each partition is
sorted (spilling to disk where needed), and equal texts, now neighbours, are
compared in full.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.session import ensure_checkpoint_dir


def exact_groups(docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None,
                 salts: int = 1024, prefix: int = 64, crowd: int = 1000) -> DataFrame:
    """One row per input row: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when their normalised bytes are identical; a null text
    counts as empty.  ``keep`` names the doc_id of the row that stays, the
    ``smallest`` or the ``largest`` of the group; null ids come last, and of
    rows repeated with the same id exactly one is kept.  An empty table
    gives no rows; columns besides doc_id and text are not looked at.

    Splitters are sampled from the first ``prefix`` characters and a hash of
    the text, so the sample stays small however long the texts are.  Copies
    then follow each other, and every text is compared in full with the one
    before it.  Only a text with more than ``crowd`` copies (in tables of over
    100 million rows, more than a hundred thousandth of them) is dealt to up
    to ``salts`` sorted runs, since it might fill a third of the table; their
    first rows are compared once more.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    best, order = (F.max, F.desc_nulls_last) if keep == "largest" else (F.min, F.asc_nulls_last)
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select("doc_id", (normalise(text) if normalise else text).alias("text")).withColumn("hash", F.xxhash64("text"))
    copies = rows.groupBy("hash").agg(F.count("*").alias("copies"))
    # At most 100,000 of these, whatever the table's size.
    crowds = copies.where(F.col("copies") > max(crowd, docs.count() // 100_000)).select("hash", F.lit(salts).alias("runs"))
    rows = rows.join(F.broadcast(crowds), "hash", "left").select(
        "doc_id", "text", F.substring("text", 1, prefix).alias("head"), "hash",
        F.coalesce(F.pmod(F.xxhash64("doc_id"), "runs"), F.lit(-1)).alias("run"))
    equal = Window.partitionBy("head", "hash", "run", "text")
    found = (rows.repartitionByRange("head", "hash", "run")
             .select("doc_id", "run", best("doc_id").over(equal).alias("keep_id"), F.count("*").over(equal).alias("group_size"),
                     F.row_number().over(equal.orderBy(order("doc_id"))).alias("place"), F.sha2("text", 256).alias("text_sha256"))
             .checkpoint())
    whole = found.where("run < 0").select("doc_id", "keep_id", "group_size", (F.col("place") == 1).alias("kept"), "text_sha256")
    group = Window.partitionBy("text_sha256")
    heads = (found.where("run >= 0 and place = 1")
             .select("text_sha256", "run", best("keep_id").over(group).alias("keep_id"), F.sum("group_size").over(group).alias("group_size"),
                     F.row_number().over(group.orderBy(order("doc_id"))).alias("head")))
    dealt = (found.where("run >= 0").drop("keep_id", "group_size").join(heads, ["text_sha256", "run"])
             .select("doc_id", "keep_id", "group_size", ((F.col("place") == 1) & (F.col("head") == 1)).alias("kept"), "text_sha256"))
    return whole.unionByName(dealt)


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """The rows of ``docs``, all columns, with one row left of each text."""
    kept = exact_groups(docs, keep).where("kept").select(
        F.col("doc_id").alias("_kept_id"), F.col("text_sha256").alias("_kept_sha"))
    sha = F.sha2(F.coalesce(docs["text"], F.lit("")), 256)
    keyed = docs.select("*", docs["doc_id"].alias("_kept_id"), sha.alias("_kept_sha"))
    same = keyed["_kept_id"].eqNullSafe(kept["_kept_id"]) & (keyed["_kept_sha"] == kept["_kept_sha"])
    return (keyed.join(kept, same, "left_semi").dropDuplicates(["_kept_id", "_kept_sha"])
            .drop("_kept_id", "_kept_sha"))
