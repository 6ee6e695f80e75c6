"""Places for patrol posts that together cover as many incidents as possible."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.geo import METRES_PER_FOOT, grid_cell, planar_distance_m
from linewise.operators.incidents import RADIUS_M, RADIUS_OFFENSE
from linewise.operators.spatial import located_once
from linewise.session import ensure_checkpoint_dir

#: Points farther out, in feet, are no places in a town.
FARTHEST = 1e8


def _centre(cell: str, side: float) -> Column:
    return F.col(cell) * F.lit(side) + F.lit(side / 2)


def _moves(steps: list[tuple[int, int]]) -> Column:
    """The steps as one expression; hundreds of separate ones take seconds to build."""
    return F.expr(f"array({', '.join(f'struct({i}L as i, {j}L as j)' for i, j in steps)})")


def _moved(cells: DataFrame, moves: Column) -> DataFrame:
    """A row for each of the ``moves`` from a row's cell (cx, cy) to that of a post (i, j)."""
    others = [name for name in cells.columns if name not in ("cx", "cy")]
    return cells.select("cx", "cy", *others, F.explode(moves).alias("o")).select(
        *others, (F.col("cx") + F.col("o.i")).alias("i"), (F.col("cy") + F.col("o.j")).alias("j"))


def patrol_posts(lines: DataFrame, posts: int = 20, offense: str = RADIUS_OFFENSE, radius_m: float = RADIUS_M, side: float = 100.0) -> DataFrame:
    """(rank, x, y, newly_covered, covered): up to ``posts`` posts, each the
    one with most incidents of the offense strictly within ``radius_m`` that
    no earlier post covers; ties go to the smallest x, then y.

    Posts stand in the middle of square cells of ``side`` feet.  Incidents
    count once per position.

    What every post covers is counted once: whole cells count for all posts
    that surely reach them, and only for posts at whose rim a cell lies are
    its points tried one by one.  A choice then takes incidents from the posts
    around it alone, whose number depends on the radius, not on the data.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    inside = (F.abs("x") <= FARTHEST) & (F.abs("y") <= FARTHEST)
    points = (located_once(lines).where((F.col("offense") == offense) & inside).groupBy("x", "y").agg(F.count("*").alias("n"))
              .select("x", "y", "n", grid_cell(F.col("x"), side).alias("cx"), grid_cell(F.col("y"), side).alias("cy")).checkpoint())

    reach = math.ceil(radius_m / METRES_PER_FOOT / side) + 1
    sure, rim = [], []
    for i in range(-reach, reach + 1):
        for j in range(-reach, reach + 1):
            far = math.hypot(abs(i) + 0.5, abs(j) + 0.5) * side * METRES_PER_FOOT
            near = math.hypot(max(abs(i) - 0.5, 0), max(abs(j) - 0.5, 0)) * side * METRES_PER_FOOT
            if far < radius_m - 0.01:
                sure.append((i, j))
            elif near < radius_m + 0.01:
                rim.append((i, j))
    to_rim, to_sure = _moves(rim), _moves(sure) if sure else None

    def covers(x: Column, y: Column) -> Column:
        return planar_distance_m(x, y, F.col("x"), F.col("y")) < F.lit(float(radius_m))

    def counted(some: DataFrame) -> DataFrame:
        """(i, j, n): the incidents among ``some`` points that each post covers."""
        tried = _moved(some, to_rim).where(covers(_centre("i", side), _centre("j", side))).select("n", "i", "j")
        if to_sure is not None:
            tried = tried.unionByName(_moved(some.groupBy("cx", "cy").agg(F.sum("n").alias("n")), to_sure))
        return tried.groupBy("i", "j").agg(F.sum("n").alias("n"))

    gains = counted(points).checkpoint()
    chosen, lost, left, total = [], {}, points, 0
    spark = lines.sparkSession
    while len(chosen) < posts:
        taken = spark.createDataFrame([(i, j, n) for (i, j), n in lost.items()], "i long, j long, lost long")
        now = gains.join(F.broadcast(taken), ["i", "j"], "left").select("i", "j", (F.col("n") - F.coalesce("lost", F.lit(0))).alias("n"))
        best = now.where("n > 0").orderBy(F.desc("n"), "i", "j").first()
        if best is None:
            break
        x, y = best.i * side + side / 2, best.j * side + side / 2
        total += best.n
        chosen.append((len(chosen) + 1, x, y, best.n, total))
        here = covers(F.lit(x), F.lit(y))
        for row in counted(left.where(here)).collect():
            lost[row.i, row.j] = lost.get((row.i, row.j), 0) + row.n
        left = left.where(~here)
    return spark.createDataFrame(chosen, "rank int, x double, y double, newly_covered long, covered long")
