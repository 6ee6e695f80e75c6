"""Alerts for weather stations that stop delivering lines.

Each micro-batch starts from the stations' last lines as the batch before it
left them, and writes its alerts and the new last lines under its own number.
A repeated batch therefore reads and writes the same again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from linewise.functions.strings import drop_trailing_cr
from linewise.session import fresh_dir
from linewise.sources.tables import WEATHER_LINES
from linewise.sources.weather import STATION_END
from linewise.streaming.jobs import landed_stream, read_appended, start_batches

LAST = "station string, last timestamp_ntz, alerted boolean"
ALERTS = "station string, silent_since timestamp_ntz"


def silences(lines: DataFrame, before: DataFrame, days: int) -> tuple[DataFrame, DataFrame]:
    """(alerts, last): the silences of over ``days`` days that ``lines`` show,
    and every station's last line after them.

    ``before`` has the last lines until then and whether their silence was
    already reported.  Lines of no station let time pass, under a null one.

    Two neighbouring lines more than ``days`` apart lie in different spans of
    that length, one as the last of its span and the other as the first, so
    a station's lines shrink to two a span before they are put in order.
    """
    body = drop_trailing_cr(F.col("line"))
    seen = lines.select(F.when(F.length(body) >= STATION_END, F.substring(body, 5, 11)).alias("station"), F.col("ingested_at").alias("at"))
    span = F.floor(F.unix_micros(F.col("at").cast("timestamp")) / F.lit(days * 86_400_000_000))
    ends = seen.groupBy("station", span.alias("span")).agg(F.min("at").alias("first"), F.max("at").alias("last"))
    ends = ends.select("station", F.explode(F.array("first", "last")).alias("at"), F.lit(False).alias("alerted"))
    times = ends.unionByName(before.withColumnRenamed("last", "at"))
    times = times.groupBy("station", "at").agg(F.max("alerted").alias("alerted"))
    now = times.agg(F.max("at").alias("now"))
    following = F.lead("at").over(Window.partitionBy("station").orderBy("at"))
    silent = F.coalesce("next", "now") > F.col("at") + F.expr(f"interval {days} days")
    marked = (times.withColumn("next", following).crossJoin(F.broadcast(now))
              .select("station", "at", "next", "alerted", (F.col("station").isNotNull() & silent).alias("silent")))
    alerts = marked.where("silent and not alerted").select("station", F.col("at").alias("silent_since"))
    last = marked.where("next is null").select("station", F.col("at").alias("last"), (F.col("silent") | F.col("alerted")).alias("alerted"))
    return alerts, last


def start_silent_stations(lines: DataFrame, out: str, available_now: bool = False, days: int = 7) -> list[StreamingQuery]:
    """One alert (table ``alerts``) for every stretch of more than ``days``
    days without a line of a station, as soon as other lines show it."""
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        before = (spark.read.schema(LAST).parquet(f"{out}/last/batch_id={batch_id - 1}") if batch_id
                  else spark.createDataFrame([], LAST))
        alerts, last = silences(batch, before, days)
        alerts.write.mode("overwrite").parquet(f"{out}/alerts/batch_id={batch_id}")
        last.write.mode("overwrite").parquet(f"{out}/last/batch_id={batch_id}")

    return start_batches(lines.select("line", "ingested_at"), out, "silent_stations", write, available_now)


def streaming_silent_stations(spark: SparkSession, folder: str) -> DataFrame:
    """All silences of the landed weather lines, read as a stream."""
    out = fresh_dir(spark, "streaming_silent_stations")
    for query in start_silent_stations(landed_stream(spark, folder, WEATHER_LINES), out, available_now=True):
        query.awaitTermination()
    return read_appended(spark, f"{out}/alerts", ALERTS)


SILENT_STATIONS_SQL = """
WITH s AS (
  SELECT CASE WHEN length(body) >= 15 THEN substr(body, 5, 11) END AS station, ingested_at
  FROM (SELECT ingested_at, CASE WHEN ends_with(line, chr(13)) THEN substr(line, 1, length(line) - 1) ELSE line END AS body FROM weather_lines)
), n AS (
  SELECT *, coalesce(lead(ingested_at) OVER (PARTITION BY station ORDER BY ingested_at), (SELECT max(ingested_at) FROM s)) AS following FROM s
)
SELECT DISTINCT station, ingested_at AS silent_since FROM n WHERE station IS NOT NULL AND following > ingested_at + INTERVAL 7 DAY
"""
