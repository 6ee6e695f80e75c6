"""linewise: batch and streaming record jobs on Spark DataFrames.

Three families of landed line data are covered:

* free text (`text_lines`): word, letter and pattern statistics;
* fixed-width weather observations (`weather_lines`): yearly and per-station
  temperature extremes and feed-quality reports;
* tab-separated incident exports (`incident_lines`): category counts, radius
  searches around fixed points or a `places` table, grid densities, clustering
  and KML map export.

Every job is a function from DataFrames to a DataFrame built from Spark's
built-in expressions, so Catalyst can prune columns, push filters into the
Parquet scan and aggregate partially before each shuffle.  The `plans`
package wires the jobs to a folder of tables, `sinks` writes results as text
or KML files, and `streaming` keeps selected results current while lines land.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
