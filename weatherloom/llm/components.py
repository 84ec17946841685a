"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.llm.joins import spread_join, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; ``component`` is the smallest node reachable.

    Each round first hangs the larger neighbours of every node under the node's smallest neighbour, then the
    smaller ones, until each component is one star.  Only two columns of ids move, a node's neighbours are never
    gathered, and every round is stored in the shared folder.  Edges with a null end and loops are ignored.
    """
    links = edges.select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
    links = stored(links.where("a is not null and b is not null and a <> b").distinct())
    before = None
    while True:
        least = links.groupBy("v").agg(F.min("u").alias("least"))
        # Large star: a link (v, u) moves up to (v, the smallest neighbour of u).
        up = spread_join(links.withColumnRenamed("v", "w"), least.withColumnRenamed("v", "u"), "u", F.col("w"))
        raised = up.select(F.col("w").alias("v"), F.coalesce("least", "u").alias("u")).distinct()
        # Small star: the smaller neighbours of v hang under the smallest of them, and so does v.
        least = raised.groupBy("v").agg(F.min("u").alias("least"))
        side = spread_join(raised, least, "v", F.col("u")).where("u <> least").select(F.col("u").alias("v"), F.col("least").alias("u"))
        links = stored(side.union(least.select("v", F.col("least").alias("u"))).distinct())
        state = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(v, u))")).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("v").alias("node"), F.col("u").alias("component"))
    return stars.union(links.select(F.col("u").alias("node"), F.col("u").alias("component")).distinct())
