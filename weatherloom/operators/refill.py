"""Which days the archive still lacks for each place, and the calls that fetch only those."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.operators.climate import latest_archive
from weatherloom.operators.places import POSITION
from weatherloom.operators.requests import ARCHIVE_START, archive_params

NEEDED = ["rain_sum", "snowfall_sum", "temperature_2m_min", "temperature_2m_max"]


def missing_stretches(places: DataFrame, archive: DataFrame, as_of: dt.date) -> DataFrame:
    """``(city, latitude, longitude, start_date, end_date, days)``: unbroken stretches of days to ask for, up to ``as_of``.

    A day is due if the place's last landed row for it is missing or lacks one of ``NEEDED``.  ``places`` are the
    mapping of ``operators.places.resolve_places`` and ``archive`` the rows moved to them.  The stretches are what lies
    between complete days, so no list of all days is made.
    """
    every = places.select("city", F.col("place_latitude").alias("latitude"), F.col("place_longitude").alias("longitude")).distinct()
    first, last = dt.date.fromisoformat(ARCHIVE_START), as_of
    complete = latest_archive(archive).dropna(subset=NEEDED).where(F.col("date").between(F.lit(first), F.lit(last)))
    ends = F.explode(F.array(F.lit(first - dt.timedelta(days=1)), F.lit(last + dt.timedelta(days=1)))).alias("date")
    held = complete.select(*POSITION, "date").union(every.select(*POSITION, ends))
    following = F.lead("date").over(Window.partitionBy(*POSITION).orderBy("date"))
    gaps = held.select(*POSITION, F.date_add("date", 1).alias("start_date"), F.date_sub(following, 1).alias("end_date"))
    due = gaps.where((F.col("start_date") <= F.col("end_date")) & (F.col("start_date") >= F.lit(first)))
    return due.withColumn("days", F.datediff("end_date", "start_date").cast("long") + 1)


def refill_calls(stretches: DataFrame) -> DataFrame:
    """The parameters of one archive call for each stretch."""
    return archive_params(stretches, [*POSITION, "start_date"])
