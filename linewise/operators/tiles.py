"""A map in linked KML documents of bounded size, split by place.

The level-0 tile is the whole globe; each further level halves a tile in
latitude and longitude.  Tiles are numbered from the west and the south.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.kml import KML_FOOTER, KML_HEADER, document_from_sorted
from linewise.functions.numbers import finite_decimal
from linewise.operators.kml import radius_placemarks
from linewise.session import ensure_checkpoint_dir
from linewise.sinks.files import qualified, refuse_existing, write_bytes

DEEPEST = 24
TILE = ["level", "tile_x", "tile_y"]


def _edge(tile: Column, level: Column | int, whole: int) -> Column:
    """Western or southern edge of a tile in degrees; exact, as all are multiples of a power of two."""
    return tile * F.lit(float(whole)) / F.pow(F.lit(2.0), level) - whole / 2


def _tile(value: Column, whole: int) -> Column:
    """Number of the deepest tile that holds a coordinate; edges belong to the higher one."""
    guess = F.floor((value + whole / 2) * (2.0 ** DEEPEST / whole))  # rounding may put it next to an edge
    return F.when(value < _edge(guess, DEEPEST, whole), guess - 1).when(value >= _edge(guess + 1, DEEPEST, whole), guess + 1).otherwise(guess)


def placed(placemarks: DataFrame) -> DataFrame:
    """``placemarks`` with ``x`` and ``y``, their deepest tile; null where
    latitude and longitude are no numbers on the globe."""
    lat, lon = F.col("_lat"), F.col("_lon")
    on_globe = (lat >= -90) & (lat < 90) & (lon >= -180) & (lon < 180)
    numbers = placemarks.withColumn("_lat", finite_decimal(F.col("lat"))).withColumn("_lon", finite_decimal(F.col("lon")))
    return numbers.withColumn("x", F.when(on_globe, _tile(lon, 360))).withColumn("y", F.when(on_globe, _tile(lat, 180))).drop("_lat", "_lon")


def file_name(level: Column, x: Column, y: Column) -> Column:
    return F.concat_ws("-", level, x, y)


def _link(level: Column, x: Column, y: Column) -> Column:
    """A network link to a tile's document, which viewers load when its region comes into view."""
    sides = {"north": _edge(y + 1, level, 180), "south": _edge(y, level, 180), "east": _edge(x + 1, level, 360), "west": _edge(x, level, 360)}
    box = F.concat(*[part for name, side in sides.items() for part in (F.lit(f"<{name}>"), side.cast("string"), F.lit(f"</{name}>\n"))])
    return F.concat(F.lit("<NetworkLink>\n<Region>\n<LatLonAltBox>\n"), box,
                    F.lit("</LatLonAltBox>\n<Lod>\n<minLodPixels>128</minLodPixels>\n</Lod>\n</Region>\n<Link>\n<href>"), file_name(level, x, y),
                    F.lit(".kml</href>\n<viewRefreshMode>onRegion</viewRefreshMode>\n</Link>\n</NetworkLink>"))


def region_tiles(placemarks: DataFrame, most: int = 100) -> DataFrame:
    """(level, tile_x, tile_y, placemarks, leaf, kml): the map as a tree of documents.

    ``placemarks`` has ``placemark``, ``lat`` and ``lon``.  The tree starts at
    the smallest tile that holds all of them.  Tiles of more than ``most`` are
    split into their quarters, down to level 24, and link to them; the others
    hold their placemarks, sorted by text.  Placemarks off the globe are left
    out (:func:`placed` tells which).

    All levels are counted at once: a tile belongs to the tree when the one
    above it has more than ``most`` placemarks.
    """
    ensure_checkpoint_dir(placemarks.sparkSession)
    marks = placed(placemarks).where("x is not null").select("placemark", "x", "y").checkpoint()
    level = F.explode(F.sequence(F.lit(0), F.lit(DEEPEST))).alias("level")
    shrunk = lambda name: F.expr(f"shiftright({name}, {DEEPEST} - level)")
    points = marks.groupBy("x", "y").agg(F.count("*").alias("n")).select("x", "y", "n", level)
    tiles = points.select("level", shrunk("x").alias("tile_x"), shrunk("y").alias("tile_y"), "n").groupBy(*TILE).agg(F.sum("n").alias("placemarks")).checkpoint()
    start = tiles.groupBy("level").agg(F.count("*").alias("tiles")).where("tiles = 1").agg(F.max("level").alias("start"))
    above = tiles.where(F.col("placemarks") > most).select(
        (F.col("level") + 1).alias("level"), F.col("tile_x").alias("above_x"), F.col("tile_y").alias("above_y"))
    reached = (tiles.withColumn("above_x", F.shiftright("tile_x", 1)).withColumn("above_y", F.shiftright("tile_y", 1))
               .join(above.withColumn("split", F.lit(True)), ["level", "above_x", "above_y"], "left").crossJoin(F.broadcast(start))
               .where((F.col("level") == F.col("start")) | (F.col("level") > F.col("start")) & F.col("split"))
               .select(*TILE, "placemarks", ((F.col("placemarks") <= most) | (F.col("level") == DEEPEST)).alias("leaf"),
                       (F.col("level") > F.col("start")).alias("linked"))).checkpoint()
    leaves = reached.where("leaf").select(*TILE)
    # A placemark lies in one tile of every level, and one of those is a leaf.
    inside = (marks.select("placemark", "x", "y", level).select("placemark", "level", shrunk("x").alias("tile_x"), shrunk("y").alias("tile_y"))
              .join(leaves, TILE).select(*TILE, F.col("placemark").alias("text")))
    links = reached.where("linked").select(
        (F.col("level") - 1).alias("level"), F.shiftright("tile_x", 1).alias("tile_x"), F.shiftright("tile_y", 1).alias("tile_y"),
        _link(F.col("level"), F.col("tile_x"), F.col("tile_y")).alias("text"))
    documents = inside.unionByName(links).groupBy(*TILE).agg(document_from_sorted(F.sort_array(F.collect_list("text"))).alias("kml"))
    return reached.join(documents, TILE).select(
        "level", F.col("tile_x").cast("int").alias("tile_x"), F.col("tile_y").cast("int").alias("tile_y"), "placemarks", "leaf", "kml")


def kml_region_tiles(lines: DataFrame, most: int = 100) -> DataFrame:
    """:func:`region_tiles` of the radius map."""
    return region_tiles(radius_placemarks(lines), most)


def write_region_tiles(tiles: DataFrame, folder: str) -> int:
    """Write each tile as ``<level>-<x>-<y>.kml``, ending in LF, into a new
    folder; returns the number of files."""
    refuse_existing(folder)
    folder = qualified(folder)

    def written(batches):
        for batch in batches:
            for name, kml in zip(batch.column(0).to_pylist(), batch.column(1)):
                write_bytes(f"{folder}/{name}.kml", f"{kml}\n".encode())
            yield batch.select([0])

    named = tiles.select(file_name(F.col("level"), F.col("tile_x"), F.col("tile_y")).alias("name"), "kml")
    return named.mapInArrow(written, "name string").count()
