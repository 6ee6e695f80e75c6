"""Landed text lines: line scanning, byte-order marks and redelivered files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.strings import drop_leading_bom, physical_lines


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, folder or glob as one row per line (column ``line``).

    Spark's line reader splits at LF, CR and CRLF and keeps blank lines;
    invalid UTF-8 byte sequences are replaced so that keys which print alike
    also compare alike.
    """
    lines = spark.read.text(path)
    return lines.select(F.make_valid_utf8("value").alias("line"))


def with_text(text_lines: DataFrame) -> DataFrame:
    """Add ``text``: the stored line with a leading U+FEFF dropped on line 1.

    Tokenizing jobs read this column.  NULL lines stay NULL and give no
    tokens.  Lines without a ``line_no`` column come from Spark's line
    reader, which already drops a file's byte-order mark, so they are used
    as they are.
    """
    if "line_no" in text_lines.columns:
        return text_lines.withColumn("text", drop_leading_bom(F.col("line"), F.col("line_no")))
    return text_lines.withColumn("text", F.col("line"))


def text_dedupe(text_lines: DataFrame) -> DataFrame:
    """Keep the first landed copy of each (source_file, line_no).

    Whole files that land twice repeat every line under a new line_id and a
    later ingested_at.  One aggregation keyed by the line position keeps the
    earliest copy (ties by line_id); its partial step drops copies that meet
    in the same map task before the shuffle.
    """
    first = F.min(F.struct("ingested_at", "line_id", "line")).alias("first")
    kept = text_lines.groupBy("source_file", "line_no").agg(first)
    return kept.select(
        F.col("first.line_id").alias("line_id"),
        "source_file",
        "line_no",
        F.col("first.line").alias("line"),
        F.col("first.ingested_at").alias("ingested_at"),
    )


def text_scan_lines(text_lines: DataFrame) -> DataFrame:
    """Physical lines of the stored text.

    A stored line may hold carriage returns (old Mac line ends, or a CR of a
    CRLF pair at its end).  It is cut at CRLF, lone CR and LF, and one final
    line end is dropped; a U+FEFF starting a file's first line is dropped;
    blank lines are kept.  NULL (unreadable) lines give no rows.

    Columns: line_id, source_file, line_no, piece (1-based place within the
    stored line), line.
    """
    text = with_text(text_lines.where(F.col("line").isNotNull()))
    pieces = text.select(
        "line_id", "source_file", "line_no",
        F.posexplode(physical_lines(F.col("text"))).alias("pos", "physical"),
    )
    return pieces.select(
        "line_id", "source_file", "line_no",
        (F.col("pos") + 1).cast("int").alias("piece"),
        F.col("physical").alias("line"),
    )
