"""Areas where an offense makes up more of all incidents than chance explains."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linewise.functions.geo import grid_cell
from linewise.operators.incidents import GRID_CELL_FT, RADIUS_OFFENSE
from linewise.operators.spatial import located_once
from linewise.session import ensure_checkpoint_dir

#: Cells are dealt to this many parts for drawing cases, and zones are summed in blocks of this side.
PARTS, BLOCK = 256, 64
#: Beyond this many incidents numpy draws no exact sample without replacement.
EXACT = 10**9


def rings(reach: int) -> list[list[tuple[int, int]]]:
    """Steps between cells by distance: up to 0 cells, then up to 1, and so on."""
    found: list[list[tuple[int, int]]] = [[] for _ in range(reach + 1)]
    for i in range(-reach, reach + 1):
        for j in range(-reach, reach + 1):
            if i * i + j * j <= reach * reach:
                found[int(np.ceil(np.sqrt(i * i + j * j)))].append((i, j))
    return found


def zone_scores(cases, incidents, all_cases: int, all_incidents: int) -> np.ndarray:
    """Log likelihood ratio of zones with ``cases`` among ``incidents``,
    rounded to 6 decimals; 0 where they have no more than their share."""
    def likelihood(a, b):
        a, b = np.asarray(a, float), np.asarray(b, float)
        with np.errstate(all="ignore"):
            return np.where((a == 0) | (a == b), 0.0, a * np.log(a / b) + (b - a) * np.log(1 - a / b))

    cases, incidents = np.asarray(cases), np.asarray(incidents)
    with np.errstate(all="ignore"):
        more = cases / incidents > all_cases / max(all_incidents, 1)
    ratio = likelihood(cases, incidents) + likelihood(all_cases - cases, all_incidents - incidents) - likelihood(all_cases, all_incidents)
    return np.where(more, np.round(ratio, 6), 0.0)


def dealt_cases(rng: np.random.Generator, sizes: np.ndarray, cases: np.ndarray) -> np.ndarray:
    """(size, draw): how many of the ``cases`` of each draw fall into groups of
    these sizes, when every incident is equally likely to be one."""
    left, cases = int(np.sum(sizes)), np.array(cases, np.int64)
    out = np.zeros((len(sizes), len(cases)), np.int64)
    for k, size in enumerate(np.asarray(sizes).tolist()):
        if left < EXACT:
            out[k] = rng.hypergeometric(size, left - size, cases)
        elif left > size:
            share = cases / left
            spread = np.sqrt(size * share * (1 - share) * (left - size) / (left - 1))
            near = np.where(spread > 30, np.rint(rng.normal(size * share, spread)), rng.binomial(size, share))
            out[k] = np.clip(near, np.maximum(cases - (left - size), 0), np.minimum(size, cases))
        else:
            out[k] = cases
        cases, left = cases - out[k], left - size
    return out


def _in_blocks(cells: DataFrame, reach: int) -> DataFrame:
    """Every cell in its own block and in those whose zones may reach it, with
    its place (px, py) there."""
    def axis(name: str):
        place = F.pmod(F.col(name), F.lit(BLOCK))
        return F.filter(F.transform(F.array(*[F.lit(d) for d in (-1, 0, 1)]), lambda d: F.struct(
            (F.floor((F.col(name) - place) / BLOCK).cast("long") + d).alias("block"), (place - d * BLOCK).alias("place"))),
            lambda s: (s["place"] >= -reach) & (s["place"] < BLOCK + reach))

    return (cells.withColumn("bx", F.explode(axis("cell_x"))).withColumn("by", F.explode(axis("cell_y")))
            .select("*", F.col("bx.place").alias("px"), F.col("by.place").alias("py"))
            .withColumn("bx", F.col("bx.block")).withColumn("by", F.col("by.block")))


def _zone_sums(px: np.ndarray, py: np.ndarray, values: np.ndarray, reach: int) -> Iterator[np.ndarray]:
    """For each radius, the sums of ``values`` (cell, draw) over the zones
    around the block's own cells, in their order."""
    grid = np.zeros((BLOCK + 2 * reach, BLOCK + 2 * reach, values.shape[1]), np.int64)
    grid[px + reach, py + reach] = values
    own = (px >= 0) & (px < BLOCK) & (py >= 0) & (py < BLOCK)
    x, y = px[own] + reach, py[own] + reach
    total = np.zeros((len(x), values.shape[1]), np.int64)
    for ring in rings(reach):
        for i, j in ring:
            total += grid[x + i, y + j]
        yield total


def _highest_scores(cells: DataFrame, cases: int, incidents: int, reach: int, draws: int, seed: int) -> np.ndarray:
    """The highest score of any zone in each of ``draws`` random choices of the cases.

    Cases are first dealt to PARTS groups of cells, then within each group, so
    no task sees all cells.  Blocks send one number a draw.
    """
    parted = cells.select("cell_x", "cell_y", "n", F.pmod(F.xxhash64("cell_x", "cell_y"), F.lit(PARTS)).cast("int").alias("part"))
    sizes = {r.part: r.n for r in parted.groupBy("part").agg(F.sum("n").alias("n")).collect()}
    parts = sorted(sizes)
    shares = dealt_cases(np.random.default_rng(seed), np.array([sizes[p] for p in parts]), np.full(draws, cases))
    shares = dict(zip(parts, shares))

    def drawn(key: tuple, some: pd.DataFrame) -> pd.DataFrame:
        some = some.sort_values(["cell_x", "cell_y"])
        found = dealt_cases(np.random.default_rng([seed, key[0]]), some["n"].to_numpy(), shares[key[0]])
        return some[["cell_x", "cell_y", "n"]].assign(cases=list(found.astype("<i8")))

    def highest(block: pd.DataFrame) -> pd.DataFrame:
        px, py, best = block["px"].to_numpy(), block["py"].to_numpy(), np.zeros(draws)
        own = ((px >= 0) & (px < BLOCK) & (py >= 0) & (py < BLOCK)).any()
        drawn_cases, sizes = np.stack(block["cases"].to_list()), block["n"].to_numpy()[:, None]
        for begin in range(0, draws if own else 0, 64):
            some = slice(begin, begin + 64)
            for c, n in zip(_zone_sums(px, py, drawn_cases[:, some], reach), _zone_sums(px, py, sizes, reach)):
                scores = np.where(2 * n <= incidents, zone_scores(c, n, cases, incidents), 0.0)
                best[some] = np.maximum(best[some], scores.max(axis=0))
        return pd.DataFrame({"draw": np.arange(draws), "score": best})

    simulated = parted.groupBy("part").applyInPandas(drawn, "cell_x long, cell_y long, n long, cases array<long>")
    tops = _in_blocks(simulated, reach).groupBy("bx", "by").applyInPandas(highest, "draw int, score double")
    return np.array([r.score for r in tops.groupBy("draw").agg(F.max("score").alias("score")).orderBy("draw").collect()])


def incident_scan_statistic(lines: DataFrame, offense: str = RADIUS_OFFENSE, reach: int = 10, cell_ft: float = GRID_CELL_FT,
                            draws: int = 999, seed: int = 1) -> DataFrame:
    """(cell_x, cell_y, radius_ft, cases, incidents, score, p_value): round
    zones of grid cells where the offense is more frequent among all incidents
    than elsewhere, the clearest first and none sharing a cell with a clearer one.

    A zone is every occupied cell whose centre lies within radius_ft, at most
    ``reach`` cells, of an occupied cell's; zones with over half of all
    incidents do not count.  p_value is the share of ``draws`` random choices
    of the cases in which any zone scores as high; the same ``seed`` repeats it.

    All zones that lead in each of their cells are kept at once, then those
    that touch them go, until none is left: the choice of one after the other.
    """
    spark = lines.sparkSession
    ensure_checkpoint_dir(spark)
    cells = (located_once(lines).groupBy(grid_cell(F.col("x"), cell_ft).alias("cell_x"), grid_cell(F.col("y"), cell_ft).alias("cell_y"))
             .agg(F.count("*").alias("n"), F.count_if(F.col("offense") == offense).alias("cases")).checkpoint())
    totals = cells.agg(F.coalesce(F.sum("cases"), F.lit(0)).alias("cases"), F.coalesce(F.sum("n"), F.lit(0)).alias("n")).first()
    all_cases, all_incidents = totals.cases, totals.n

    def scored(block: pd.DataFrame) -> pd.DataFrame:
        px, py = block["px"].to_numpy(), block["py"].to_numpy()
        own = block[(px >= 0) & (px < BLOCK) & (py >= 0) & (py < BLOCK)]
        out = []
        for radius, sums in enumerate(_zone_sums(px, py, block[["cases", "n"]].to_numpy(), reach)):
            c, n = sums.T.copy()
            zones = pd.DataFrame({"cell_x": own["cell_x"].to_numpy(), "cell_y": own["cell_y"].to_numpy(), "radius": radius, "cases": c, "incidents": n,
                                  "score": zone_scores(c, n, all_cases, all_incidents)})
            out.append(zones[(zones["score"] > 0) & (2 * n <= all_incidents)])
        return pd.concat(out)

    zones = _in_blocks(cells, reach).groupBy("bx", "by").applyInPandas(
        scored, "cell_x long, cell_y long, radius int, cases long, incidents long, score double")
    order = F.struct((-F.col("score")).alias("s"), F.col("radius").alias("r"), F.col("cell_x").alias("x"), F.col("cell_y").alias("y"))
    zones = zones.withColumn("zone", order).checkpoint()

    # Which occupied cells belong to each zone.
    steps = F.expr("array(" + ", ".join(f"struct({r} as r, {i}L as i, {j}L as j)" for r, ring in enumerate(rings(reach)) for i, j in ring) + ")")
    members = (zones.select("zone", F.explode(F.filter(steps, lambda s: s["r"] <= F.col("radius"))).alias("o"))
               .select("zone", F.try_add("zone.x", "o.i").alias("cell_x"), F.try_add("zone.y", "o.j").alias("cell_y"))
               .join(cells.select("cell_x", "cell_y"), ["cell_x", "cell_y"]).checkpoint())
    kept = None
    while not members.isEmpty():
        leader = F.min("zone").over(Window.partitionBy("cell_x", "cell_y"))
        led = members.withColumn("leader", leader)
        best = led.groupBy("zone").agg(F.bool_and(F.col("zone") == F.col("leader")).alias("best")).where("best").select("zone").checkpoint()
        kept = best if kept is None else kept.unionByName(best)
        taken = members.join(best, "zone", "left_semi").select("cell_x", "cell_y")
        gone = members.join(taken, ["cell_x", "cell_y"], "left_semi").select("zone").distinct()
        members = members.join(gone, "zone", "left_anti").checkpoint()
    chosen = zones if kept is None else zones.join(kept, "zone", "left_semi")

    tops = np.sort(_highest_scores(cells, all_cases, all_incidents, reach, draws, seed)) if kept is not None else np.zeros(0)

    @F.pandas_udf("double")
    def p_value(score: pd.Series) -> pd.Series:
        return pd.Series((1 + len(tops) - np.searchsorted(tops, score.to_numpy())) / (1 + draws))

    return chosen.select("cell_x", "cell_y", (F.col("radius") * F.lit(int(cell_ft))).cast("int").alias("radius_ft"), "cases", "incidents", "score",
                         p_value("score").alias("p_value"))
