"""Physical places behind landed coordinates, which drift a little between runs.

Two positions of one city are neighbours if both coordinates differ by at most
``REACH`` hundred-thousandths of a degree, and a place is what neighbours link
together.  Positions are dealt to cells as wide as that reach: positions of one
cell are always neighbours, so a cell is one node however many positions it
holds, and only the outermost positions of each line of a cell are held against
the cells beside it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.session import work_root

REACH = 100
UNITS = 100_000  # a degree
ROUND = 360 * UNITS
POSITION = ["city", "latitude", "longitude"]
_CELL = ["city", "row", "column"]


def positions(landed: list[DataFrame]) -> DataFrame:
    """``(city, latitude, longitude, landed_at)``: each distinct position and when it first landed."""
    rows = reduce(DataFrame.unionByName, [df.select(*POSITION, "ingested_at") for df in landed])
    sound = reduce(Column.__and__, [F.abs(F.col(c)) < float("inf") for c in POSITION[1:]])
    return rows.where(sound).groupBy(*POSITION).agg(F.min("ingested_at").alias("landed_at"))


def _cells(found: DataFrame) -> DataFrame:
    """Positions with their cell and their place in whole units; longitudes run from 0 once around the globe."""
    units = found.withColumns({
        "y": F.round(F.col("latitude") * UNITS).cast("long"),
        "x": F.pmod(F.round(F.col("longitude") * UNITS).cast("long"), F.lit(ROUND)),
    })
    return units.withColumns({"row": F.floor(F.col("y") / REACH), "column": F.floor(F.col("x") / REACH)})


def _links(cells: DataFrame) -> DataFrame:
    """``(a, b)``: cells of one city side by side that hold neighbours."""
    lines = cells.groupBy(*_CELL, "y").agg(F.min("x").alias("west"), F.max("x").alias("east"))
    beside = F.array(*[F.struct(F.lit(up).alias("up"), F.lit(right).alias("right")) for up, right in ((1, 0), (0, 1), (1, 1), (-1, 1))])
    a = lines.select("*", F.explode(beside).alias("to"))
    a = a.select("city", (F.col("row") + F.col("to.up")).alias("to_row"), F.pmod(F.col("column") + F.col("to.right"), F.lit(ROUND // REACH)).alias("to_column"),
                 F.col("to.right").alias("right"), F.struct(*_CELL).alias("a"), F.col("y").alias("a_y"), F.col("east").alias("a_east"))
    b = lines.select("city", F.col("row").alias("to_row"), F.col("column").alias("to_column"), F.struct(*_CELL).alias("b"), F.col("y").alias("b_y"), F.col("west").alias("b_west"))
    close = (F.abs(F.col("a_y") - F.col("b_y")) <= REACH) & ((F.col("right") == 0) | (F.pmod(F.col("b_west") - F.col("a_east"), F.lit(ROUND)) <= REACH))
    return a.join(b, ["city", "to_row", "to_column"]).where(close).select("a", "b").distinct()


def _groups(links: DataFrame) -> DataFrame:
    """``(cell, group)`` for every linked cell: the smallest cell that links lead to.

    Every cell takes the smallest label among its neighbours, then the label of that label, so chains shorten by more
    than half in each round.
    """
    work_root(links.sparkSession)
    both = links.union(links.select("b", "a")).checkpoint()
    labels = both.groupBy(F.col("a").alias("cell")).agg(F.least(F.col("cell"), F.min("b")).alias("group")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("cell").alias("b"), "group"), "b").groupBy(F.col("a").alias("cell")).agg(F.min("group").alias("near"))
        lower = labels.join(near, "cell").select("cell", "group", F.least("group", "near").alias("near"))
        jump = labels.select(F.col("cell").alias("near"), F.col("group").alias("far"))
        moved = lower.join(jump, "near").select("cell", F.least("near", "far").alias("group"), (F.least("near", "far") != F.col("group")).alias("moved")).checkpoint()
        if moved.where("moved").isEmpty():
            return labels
        labels = moved.select("cell", "group")


def resolve_places(found: DataFrame) -> DataFrame:
    """Each position (see :func:`positions`) with its place: the coordinates that landed first, and the number of positions."""
    cells = _cells(found).withColumn("cell", F.struct(*_CELL))
    groups = _groups(_links(cells))
    placed = cells.join(groups, "cell", "left").withColumn("group", F.coalesce("group", "cell"))
    first = F.min(F.struct("landed_at", "latitude", "longitude")).alias("first")
    places = placed.groupBy("group").agg(first, F.count("*").alias("positions"))
    return placed.join(places, "group").select(
        *POSITION, F.col("first.latitude").alias("place_latitude"), F.col("first.longitude").alias("place_longitude"), "positions"
    )


def at_places(rows: DataFrame, places: DataFrame) -> DataFrame:
    """Landed rows with the coordinates of their place; rows without a place are left out."""
    known = places.select(*POSITION, "place_latitude", "place_longitude")
    columns = {"latitude": "place_latitude", "longitude": "place_longitude"}
    return rows.join(known, POSITION).select(*[F.col(columns.get(c, c)).alias(c) for c in rows.columns])
