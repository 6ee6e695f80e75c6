"""KML file sinks that stream documents through a sort.

A document is written as rows (document key, section, text): section 0 is
the header, 1 the placemarks and 2 the footer.  Rows are hash-partitioned
by document, sorted within partitions and written by Spark's text writer
with one folder per document, so each part file is one complete document
ending in LF.  No document is ever built as one value, and the sort spills
to disk when a document is larger than memory.  The part files are then
renamed to ``.kml`` names (a metadata operation).
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.functions.kml import KML_FOOTER, KML_HEADER
from linewise.session import ensure_checkpoint_dir
from linewise.sinks.files import delete_dir, list_files, move, refuse_existing

_DOC = "document"


def _document_rows(placemarks: DataFrame, key: str | None) -> DataFrame:
    doc = F.col(key).cast("string") if key else F.lit("map")
    ensure_checkpoint_dir(placemarks.sparkSession)
    # Written once, so that headers and footers do not parse the input again.
    marks = placemarks.select(doc.alias(_DOC), F.lit(1).alias("section"), F.col("placemark").alias("text")).checkpoint()
    present = marks.select(_DOC).distinct()
    headers = present.select(_DOC, F.lit(0).alias("section"), F.lit(KML_HEADER).alias("text"))
    footers = present.select(_DOC, F.lit(2).alias("section"), F.lit(KML_FOOTER).alias("text"))
    return marks.unionByName(headers).unionByName(footers)


def _write_sorted(rows: DataFrame, staging: str) -> None:
    ordered = rows.repartition(_DOC).sortWithinPartitions(_DOC, "section", "text").select(_DOC, "text")
    ordered.write.partitionBy(_DOC).text(staging)


def write_kml_files(placemarks: DataFrame, folder: str, key: str | None = None) -> list[str]:
    """Write one ``<key>=<value>.kml`` document per key value (or a single
    ``map.kml`` without a key) into a new folder; returns the file paths.

    ``placemarks`` needs a ``placemark`` column (and the key column).  Keys
    with no placemark get no file.
    """
    refuse_existing(folder)
    staging = f"{folder}/_staging-{uuid.uuid4().hex[:8]}"
    _write_sorted(_document_rows(placemarks, key), staging)
    written = []
    for part in list_files(staging, ".txt"):
        document = part.rsplit("/", 2)[-2].split("=", 1)[1]
        name = f"{key}={document}.kml" if key else "map.kml"
        move(part, f"{folder}/{name}")
        written.append(f"{folder}/{name}")
    delete_dir(staging)
    return written


def write_kml_file(placemarks: DataFrame, path: str) -> None:
    """Write all placemarks as one document at ``path`` (a file ending in LF).
    Nothing is written when there is no placemark."""
    refuse_existing(path)
    staging = f"{path}._staging-{uuid.uuid4().hex[:8]}"
    _write_sorted(_document_rows(placemarks, None), staging)
    for part in list_files(staging, ".txt"):
        move(part, path)
    delete_dir(staging)


def write_kml(placemarks: DataFrame, path: str, shards: int = 1) -> None:
    """Write a map: one document at ``path`` for one shard, else a folder
    of ``shard=<n>.kml`` complete documents; rows go to shards by a hash
    of their position in the export (source_file, line_no)."""
    if shards == 1:
        write_kml_file(placemarks, path)
        return
    shard = F.pmod(F.xxhash64("source_file", "line_no"), F.lit(shards)).cast("int")
    write_kml_files(placemarks.withColumn("shard", shard), path, key="shard")
