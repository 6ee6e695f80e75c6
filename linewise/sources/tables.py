"""Reading the landed tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TEXT_LINES = "text_lines"
WEATHER_LINES = "weather_lines"
INCIDENT_LINES = "incident_lines"
PLACES = "places"
SEARCH_TERMS = "search_terms"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A landed table as a DataFrame; columns are pruned by the jobs' plans."""
    return spark.read.parquet(table_path(folder, name))
