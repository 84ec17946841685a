"""How likely rain is on a forecast day, learned from earlier forecasts and the weather that followed.

Takes landed rows that have been moved to their place (see ``operators.places.at_places``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.operators.climate import keep_first
from weatherloom.operators.dedup import POS, keep_last, with_position
from weatherloom.operators.dry_places import WET_FROM
from weatherloom.operators.places import POSITION
from weatherloom.schemas import FILE_ORDER_COLUMNS

#: Days are alike if as many of these amounts (mm) are reached by their forecast rain.
AMOUNTS = (0.1, 0.5, 1.0, 2.0, 5.0, 10.0)
#: So many days of the same amount, however far ahead, count beside those as far ahead.
WEIGHT = 20


def run_rain(forecast: DataFrame) -> DataFrame:
    """``(city, latitude, longitude, run_date, date, forecast_rain, known)``: each run's rain by day, and when its last hour landed."""
    rows = with_position(forecast.select(*POSITION, "time", "rain", *FILE_ORDER_COLUMNS)).withColumn("run_date", F.col(f"{POS}.run_date"))
    hours = keep_last(rows, [*POSITION, "run_date", "time"])
    days = hours.groupBy(*POSITION, "run_date", F.to_date("time").alias("date"))
    return days.agg(F.sum("rain").alias("forecast_rain"), F.max(f"{POS}.ingested_at").alias("known")).where("forecast_rain is not null")


def _alike() -> list[Column]:
    reached = sum(((F.round("forecast_rain", 3) >= a).cast("int") for a in AMOUNTS), F.lit(0))
    return [F.datediff("date", "run_date").alias("lead"), reached.alias("amount")]


def _totals_before(counts: DataFrame, runs: DataFrame, keys: list[str]) -> DataFrame:
    """``runs(*keys, day)`` with ``wet`` and ``n`` of ``counts(*keys, day, wet, n)`` summed over all earlier days.

    Both sides have one row for each key and day, so a window holds no more rows than the calendar has days.
    """
    asking = runs.select(*keys, "day", F.lit(0).alias("wet"), F.lit(0).alias("n"), F.lit(True).alias("asks"))
    before = Window.partitionBy(*keys).orderBy(F.datediff("day", F.lit(dt.date(1970, 1, 1)))).rangeBetween(Window.unboundedPreceding, -1)
    both = counts.select(*keys, "day", "wet", "n", F.lit(False).alias("asks")).union(asking)
    return both.select(*keys, "day", "asks", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("wet", "n")]).where("asks").drop("asks")


def first_observed(archive: DataFrame) -> DataFrame:
    """``(city, latitude, longitude, date, seen, wet)``: whether each day was wet by its first landed amount, and when that landed."""
    first = F.min(F.struct("ingested_at", "run_date", "source_file", "line", "rain_sum")).alias("first")
    days = archive.where("rain_sum is not null").groupBy(*POSITION, "date").agg(first)
    return days.select(*POSITION, "date", F.col("first.ingested_at").alias("seen"), (F.col("first.rain_sum") >= WET_FROM).cast("int").alias("wet"))


def rain_shares(forecast: DataFrame, archive: DataFrame, observed: DataFrame | None = None) -> DataFrame:
    """``(run_date, lead, amount, share, overall)``: the share of wet days after alike and after all forecasts, as known before each run.

    Both sides are taken as they first landed and count from the day after both were known, so nothing that lands later
    changes what a run could have learned.  Without any experience the shares are one half.  ``observed`` may hold the
    result of :func:`first_observed`; the archive is not read then.
    """
    run = run_rain(keep_first(forecast, [*POSITION, "run_date"]))
    followed = run.join(first_observed(archive) if observed is None else observed, [*POSITION, "date"]).select(*_alike(), F.to_date(F.greatest("known", "seen")).alias("day"), "wet")
    by_day = followed.groupBy("lead", "amount", "day").agg(F.sum("wet").alias("wet"), F.count("*").alias("n"))
    every = F.explode(F.sequence(F.lit(0), F.lit(len(AMOUNTS)))).alias("amount")
    runs = forecast.select(F.datediff(F.to_date("time"), "run_date").alias("lead"), F.col("run_date").alias("day")).distinct().select("lead", every, "day")
    any_lead, all_days = Window.partitionBy("day", "amount"), Window.partitionBy("day")
    usual, overall = ((F.sum("wet").over(w) + 1) / (F.sum("n").over(w) + 2) for w in (any_lead, all_days))
    share = (F.col("wet") + WEIGHT * usual) / (F.col("n") + WEIGHT)
    return _totals_before(by_day, runs, ["lead", "amount"]).select(F.col("day").alias("run_date"), "lead", "amount", share.alias("share"), overall.alias("overall"))


def wet_days(forecast: DataFrame, archive: DataFrame, observed: DataFrame | None = None) -> DataFrame:
    """``(city, latitude, longitude, run_date, wet, n)``: each place's wet and observed days, as known before each of its runs.

    ``observed`` is as in :func:`rain_shares`.
    """
    by_day = (first_observed(archive) if observed is None else observed).groupBy(*POSITION, F.to_date("seen").alias("day")).agg(F.sum("wet").alias("wet"), F.count("*").alias("n"))
    runs = forecast.select(*POSITION, F.col("run_date").alias("day")).distinct()
    return _totals_before(by_day, runs, POSITION).withColumnRenamed("day", "run_date")


def chance_of_rain(forecast: DataFrame, shares: DataFrame, places: DataFrame) -> DataFrame:
    """Each run's forecast days with the chance of ``WET_FROM`` mm of rain or more.

    The odds are those of the place (see :func:`wet_days`), times how much alike forecasts raised the odds elsewhere (see
    :func:`rain_shares`).  A place with few observed days is held to be like all others.
    """
    days = run_rain(forecast).select("*", *_alike()).join(shares, ["run_date", "lead", "amount"]).join(places, [*POSITION, "run_date"])
    own = (F.col("wet") + WEIGHT * F.col("overall")) / (F.col("n") + WEIGHT)
    odds = own / (1 - own) * F.col("share") / (1 - F.col("share")) * (1 - F.col("overall")) / F.col("overall")
    return days.select(*POSITION, "run_date", "date", "forecast_rain", (odds / (1 + odds)).alias("rain_chance"))
