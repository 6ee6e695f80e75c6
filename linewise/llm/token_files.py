"""Documents in flat token files, found by their end-of-document ids.

Such a file is ids of a fixed width back to back, without an index.  Blocks
of it are searched independently; a prefix scan over the blocks then says
where the document that is open at a block's begin has started.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.llm.steps import written

#: Blocks scanned as one run; the runs of a file are then scanned in turn.
RUN = 1024


def documents_in_files(spark: SparkSession, path: str, end_id: int, dtype: str = "<u2", block: int = 1 << 22) -> DataFrame:
    """(file, document, start, n_tokens, complete) of every document.

    ``path`` is a file, folder or pattern; ids are of numpy type ``dtype``
    and a block has ``block`` of them.  start and n_tokens count ids, without
    the end id.  Ids after a file's last end id are an incomplete document;
    empty files have none.  A file whose length is no multiple of the id
    width fails the job.
    """
    width = np.dtype(dtype).itemsize
    files = spark.read.format("binaryFile").load(path).where("length > 0").select(F.col("path").alias("file"), "length")
    parts = files.select("file", "length", F.explode(F.expr(f"sequence(0, (length - 1) div {block * width})")).alias("block"))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                if row["length"] % width:
                    raise ValueError(f"{row['file']} ends within an id")
                store, name = fs.FileSystem.from_uri(re.sub("^file:/+", "file:///", row["file"]))
                with store.open_input_file(name) as file:
                    first = row["block"] * block
                    ids = np.frombuffer(file.read_at(min(block * width, row["length"] - first * width), first * width), dtype)
                ends = np.flatnonzero(ids == end_id) + first
                yield pa.RecordBatch.from_pylist([{"file": row["file"], "length": row["length"] // width, "block": row["block"],
                                                   "ends": ends, "n": len(ends), "next": int(ends[-1]) + 1 if len(ends) else 0}], schema=schema)

    schema = pa.schema([("file", pa.string()), ("length", pa.int64()), ("block", pa.int64()),
                        ("ends", pa.list_(pa.int64())), ("n", pa.int64()), ("next", pa.int64())])
    found = written(parts.repartition("file", "block").mapInArrow(
        searched, "file string, length long, block long, ends array<long>, n long, next long")
        .withColumn("run", F.expr(f"block div {RUN}")), "blocks")

    def scanned(rows: DataFrame, keys: list[str], order: str, names: tuple[str, str]) -> DataFrame:
        before = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns({names[0]: F.coalesce(F.max("next").over(before), F.lit(0)),
                                 names[1]: F.coalesce(F.sum("n").over(before), F.lit(0))})

    runs = scanned(found.groupBy("file", "run").agg(F.max("next").alias("next"), F.sum("n").alias("n")), ["file"], "run", ("opened", "passed"))
    blocks = (scanned(found.drop("ends"), ["file", "run"], "block", ("begun", "earlier"))
              .join(runs.select("file", "run", "opened", "passed"), ["file", "run"])
              .select("file", "block", F.greatest("opened", "begun").alias("begin"), (F.col("passed") + F.col("earlier")).alias("first")))
    ended = (found.where("n > 0").join(blocks, ["file", "block"])
             .select("file", "first", "ends", F.expr("concat(array(begin), transform(slice(ends, 1, size(ends) - 1), e -> e + 1))").alias("starts"))
             .select("file", "first", F.posexplode(F.arrays_zip("starts", "ends")).alias("at", "span"))
             .select("file", (F.col("first") + F.col("at")).alias("document"), F.col("span.starts").alias("start"),
                     (F.col("span.ends") - F.col("span.starts")).alias("n_tokens"), F.lit(True).alias("complete")))
    tails = (found.groupBy("file").agg(F.sum("n").alias("document"), F.max("next").alias("start"), F.max("length").alias("length"))
             .where("start < length").select("file", "document", "start", (F.col("length") - F.col("start")).alias("n_tokens"), F.lit(False).alias("complete")))
    return ended.unionByName(tails)
