"""The nearest place that stays dry, for every place where a wet day is forecast.

Places lie on a sphere inside a grid of cubes.  All places within a cube's side
of a point lie in its own cube or the 26 around it, wherever on the globe that
is, so a match within that reach is surely the nearest.  Places without one go
on with larger cubes; no day's wet places are held against all dry ones.
"""

from __future__ import annotations

from functools import reduce
from math import asin, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.operators.dedup import upsert_latest
from weatherloom.operators.places import POSITION
from weatherloom.schemas import FORECAST
from weatherloom.session import work_root

WET_FROM = 1.0  # mm a day
RADIUS = 6371.0  # km
SIDES = (25 / RADIUS, 100 / RADIUS, 400 / RADIUS, 1600 / RADIUS, 2.0)  # in radii; the last reaches around the globe
DRY = ["dry_city", "dry_latitude", "dry_longitude"]


def daily_rain(forecast: DataFrame) -> DataFrame:
    """``(city, latitude, longitude, date, rain)`` from the last forecast of each hour; days without values are left out."""
    hours = upsert_latest(forecast, [*POSITION, "time"], FORECAST.columns)
    days = hours.groupBy(*POSITION, F.to_date("time").alias("date")).agg(F.round(F.sum("rain"), 3).alias("rain"))
    return days.where("rain is not null")


def _cube(side: float) -> list[Column]:
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)
    return [F.floor(a / side).alias(n) for n, a in zip("xyz", axes)]


def _distance() -> Column:
    """Kilometres along the sphere to the dry place, to the metre."""
    north, east = F.radians(F.col("dry_latitude") - F.col("latitude")), F.radians(F.col("dry_longitude") - F.col("longitude"))
    h = F.pow(F.sin(north / 2), 2) + F.cos(F.radians("latitude")) * F.cos(F.radians("dry_latitude")) * F.pow(F.sin(east / 2), 2)
    return F.round(2 * RADIUS * F.asin(F.sqrt(F.least(h, F.lit(1.0)))), 3)


def nearest_dry_place(days: DataFrame) -> DataFrame:
    """Every wet row of ``days`` (see :func:`daily_rain`) with the nearest place that is dry on the same day.

    Equally near places are told apart by name, latitude and longitude.  Where no place is dry the match is null.
    """
    work_root(days.sparkSession)
    days = days.checkpoint()
    key = [*POSITION, "date"]
    wet, dry = days.where(F.col("rain") >= WET_FROM), days.where(F.col("rain") < WET_FROM)
    left = wet.select(*key).join(dry.select("date").distinct(), "date", "left_semi").select(*key)
    around = F.array(*[F.lit(k) for k in (-1, 0, 1)])
    found = []
    for side in SIDES:
        offered = dry.select("date", *_cube(side), *[F.col(a).alias(b) for a, b in zip(POSITION, DRY)])
        asking = left.select(*key, *_cube(side))
        for axis in "xyz":
            asking = asking.withColumn("step", F.explode(around)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
        match = F.when(F.col("dry_city").isNotNull(), F.struct(_distance().alias("distance_km"), *DRY))
        nearest = asking.join(offered, ["date", *"xyz"], "left").groupBy(*key).agg(F.min(match).alias("near")).checkpoint()
        reach = 2 * RADIUS * asin(side / 2) if side < 2 else 2 * pi * RADIUS
        sure = F.coalesce(F.col("near.distance_km") < reach - 0.001, F.lit(False))
        found.append(nearest.where(sure))
        left = nearest.where(~sure).select(*key)
        if left.isEmpty():
            break
    matched = reduce(DataFrame.union, found)
    return wet.join(matched, key, "left").select(*key, "rain", *[f"near.{c}" for c in DRY], "near.distance_km")
