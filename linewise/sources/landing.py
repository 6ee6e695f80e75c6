"""Raw text files as a landed table that knows every line's file and number."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linewise.session import fresh_dir


def _inner_path(location: str) -> str:
    """A location without its scheme and host."""
    return re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", location)


def default_root(location: str) -> str:
    """The folder that names of files start below: for a folder the folder
    itself, for a file or a pattern the folder before the varying part."""
    if re.search(r"[*?\[{]", location):
        return re.split(r"[*?\[{]", location)[0].rpartition("/")[0]
    return location.rstrip("/")


def land_files(spark: SparkSession, location: str, root: str | None = None) -> DataFrame:
    """(source_file, line_no, line, ingested_at): every line of the text files.

    ``location`` is a file, a folder (with all below it) or a pattern.  A line
    ends at LF, CR LF or CR; a byte-order mark at the start of a file is
    dropped and empty lines are kept.  ``source_file`` is the path below
    ``root``, which a single file's own folder is by default.

    Large files are read in parts by many tasks.  A line's number is its
    place in its part plus the lines of the parts before it, so the result
    does not depend on where files are cut.  The lines are written to the
    shared folder while they are counted; only the parts' counts, one row
    for each, are shuffled.
    """
    source = F.col("_metadata")
    lines = (spark.read.option("recursiveFileLookup", "true").text(location)
             .select(source["file_path"].alias("path"), source["file_block_start"].alias("part"),
                     F.monotonically_increasing_id().alias("at"), F.make_valid_utf8("value").alias("line"),
                     F.localtimestamp().alias("ingested_at")))
    folder = fresh_dir(spark, "landing")
    lines.write.parquet(f"{folder}/lines")
    lines = spark.read.schema(lines.schema).parquet(f"{folder}/lines")
    parts = lines.groupBy("path", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("path", "part", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    # Written, so that its size is known when the join is planned.
    parts.write.parquet(f"{folder}/parts")
    parts = spark.read.schema(parts.schema).parquet(f"{folder}/parts")

    # File paths are URL-encoded, except for the plus sign.
    path = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    top = _inner_path(root or default_root(location)).rstrip("/") + "/"
    below = F.when(path.contains(top), F.expr("substr(name, locate(top, name) + char_length(top))")).otherwise(
        F.element_at(F.split("name", "/"), -1))
    return (lines.join(parts, ["path", "part"]).withColumn("name", path).withColumn("top", F.lit(top))
            .select(below.alias("source_file"), (F.col("at") + F.col("shift")).cast("int").alias("line_no"), "line", "ingested_at"))
