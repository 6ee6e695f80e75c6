"""Where and when incidents gather: near repeats and significant grid cells."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.geo import METRES_PER_FOOT, grid_cell, planar_distance_m
from linewise.functions.numbers import calendar_date
from linewise.operators.incidents import GRID_CELL_FT, incident_grid_density
from linewise.session import ensure_checkpoint_dir
from linewise.sources.incidents import located

#: Points farther out, in feet, are only compared one by one.
FARTHEST = 1e12


def _steps(reach: int) -> Column:
    return F.array(*[F.struct(F.lit(i).cast("bigint").alias("dx"), F.lit(j).cast("bigint").alias("dy"))
                     for i in range(-reach, reach + 1) for j in range(-reach, reach + 1)])


def _cell(value: str, side: float) -> Column:
    """Grid cell of a coordinate; all that lies beyond FARTHEST shares one."""
    return grid_cell(F.greatest(F.least(F.col(value), F.lit(FARTHEST)), F.lit(-FARTHEST)), side)


def near_repeat_incidents(lines: DataFrame, within_m: float = 200.0, within_days: int = 14) -> DataFrame:
    """(source_file, line_no, offense, occurred_date, days_since): incidents
    that follow another of the same offense within ``within_m`` metres and 1
    to ``within_days`` days, with the days since the latest such incident.

    Incidents count once per position and need a point and a real date.

    Incidents of one place and day are one point.  Cells so small that all
    their points lie within reach of each other settle hot spots by dates
    alone: only points whose own cell had no incident the day before are
    compared with points around them, and only for later days than the one
    already found.

    All joins are merge joins: the size of tables made from compressed text
    is guessed far too small, and whole ones would be broadcast by the driver.
    """
    dated = (located(lines).withColumn("occurred_date", calendar_date(F.col("date_text"))).where("occurred_date is not null")
             .select("source_file", "line_no", "offense", "occurred_date", "x", "y").dropDuplicates(["source_file", "line_no"]))
    ensure_checkpoint_dir(lines.sparkSession)
    dated = dated.checkpoint()
    spot = ["offense", "occurred_date", "x", "y"]
    side = 0.999 * within_m / METRES_PER_FOOT / math.sqrt(2.0)
    points = dated.select(*spot).distinct().select("*", _cell("x", side).alias("cx"), _cell("y", side).alias("cy"))

    cell = ["offense", "cx", "cy"]
    before = F.lag("occurred_date").over(Window.partitionBy(*cell).orderBy("occurred_date"))
    days = points.select(*cell, "occurred_date").distinct().select(*cell, "occurred_date", before.alias("before"))
    own = F.datediff("occurred_date", "before")
    central = (F.abs("x") < FARTHEST) & (F.abs("y") < FARTHEST)
    known = points.join(days.hint("merge"), [*cell, "occurred_date"]).select(
        *spot, F.when(central & (own <= within_days), own).alias("own")).checkpoint()

    # Neighbours within reach lie at most one wide cell and one span of days away.
    wide, span = within_m / METRES_PER_FOOT * 1.001, F.floor(F.unix_date("occurred_date") / F.lit(within_days)).cast("int")
    placed = lambda df: df.select("*", _cell("x", wide).alias("wx"), _cell("y", wide).alias("wy"), span.alias("span"))
    open_ = placed(known.where("own is null or own > 1")).withColumn("o", F.explode(_steps(1))).withColumn("back", F.explode(F.array(F.lit(0), F.lit(1))))
    open_ = open_.select(*spot, "own", (F.col("wx") + F.col("o.dx")).alias("wx"), (F.col("wy") + F.col("o.dy")).alias("wy"),
                         (F.col("span") - F.col("back")).alias("span"))
    others = placed(points.select(*spot)).select("offense", F.col("occurred_date").alias("day2"), F.col("x").alias("x2"), F.col("y").alias("y2"), "wx", "wy", "span")
    gap = F.datediff("occurred_date", "day2")
    near = (open_.join(others.hint("merge"), ["offense", "wx", "wy", "span"])
            .where((gap >= 1) & (gap < F.coalesce("own", F.lit(within_days + 1)))
                   & (planar_distance_m(F.col("x"), F.col("y"), F.col("x2"), F.col("y2")) <= F.lit(float(within_m))))
            .groupBy(*spot).agg(F.min(gap).alias("found")))
    repeats = (known.join(near.hint("merge"), spot, "left").select(*spot, F.coalesce("found", "own").alias("days_since"))
               .where("days_since is not null"))
    return dated.join(repeats.hint("merge"), spot).select("source_file", "line_no", "offense", "occurred_date", "days_since")


def hotspot_significance(lines: DataFrame, cell_ft: float = GRID_CELL_FT) -> DataFrame:
    """(cell_x, cell_y, n, local_n, z): how far the incidents in and around
    each occupied grid cell exceed chance (Getis-Ord Gi*).

    A cell gives its count to itself and to the cells touching it, so sums
    over neighbourhoods are one aggregation over nine rows a cell, whatever
    the grid's extent.  z is null where all counts are equal or every cell
    is a neighbour.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    cells = incident_grid_density(lines, cell_ft).checkpoint()
    overall = cells.agg(F.count("*").alias("cells"), F.avg("n").alias("mean"), F.stddev_pop("n").alias("deviation"))
    # A sum past the largest cell number has no cell.
    given = cells.select("cell_x", "cell_y", "n", F.explode(_steps(1)).alias("o")).select(
        F.try_add("cell_x", "o.dx").alias("cell_x"), F.try_add("cell_y", "o.dy").alias("cell_y"), "n")
    local = given.groupBy("cell_x", "cell_y").agg(F.sum("n").alias("local_n"), F.count("*").alias("w"))
    w, total = F.col("w"), F.col("cells")
    z = (F.col("local_n") - F.col("mean") * w) / (F.col("deviation") * F.sqrt((total * w - w * w) / (total - 1)))
    return (cells.join(local, ["cell_x", "cell_y"]).crossJoin(F.broadcast(overall))
            .select("cell_x", "cell_y", "n", "local_n", F.when((F.col("deviation") > 0) & (w < total), F.round(z, 6)).alias("z")))
