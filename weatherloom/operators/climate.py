"""Forecasts and archives of physical places: seasonal comparison, similar climates, and calibrated temperatures.

All functions take landed rows that have been moved to their place (see
``operators.places.at_places``), so ``latitude`` and ``longitude`` are the place's.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.operators.dedup import POS, keep_last, upsert_latest, with_position
from weatherloom.operators.places import POSITION
from weatherloom.schemas import ARCHIVE, FORECAST
from weatherloom.session import work_root

SEASON_DAYS = 7


def latest_archive(archive: DataFrame, measures: list[str] | None = None) -> DataFrame:
    """The last landed row of each place and date, with all columns or only ``measures``, which then alone are shuffled."""
    key = [*POSITION, "date"]
    return upsert_latest(archive, key, ARCHIVE.columns if measures is None else [*key, *measures])


def outlook_vs_normal(forecast: DataFrame, archive: DataFrame) -> DataFrame:
    """Each place's forecast days beside the archive of the same season in earlier years.

    The season of a day is every date at most ``SEASON_DAYS`` from the same calendar day of any earlier year (28
    February for the 29th).  Forecast days are few and carry their season's dates to the archive, which is read once.
    """
    hours = upsert_latest(forecast, [*POSITION, "time"], FORECAST.columns)
    days = hours.groupBy(*POSITION, F.to_date("time").alias("date")).agg(F.max("temperature_2m").alias("forecast_max"), F.sum("rain").alias("forecast_rain"))
    past = latest_archive(archive).select(*POSITION, F.col("date").alias("past"), "temperature_2m_max", "rain_sum")
    first = past.agg(F.year(F.min("past"))).first()[0]
    years = F.expr(f"sequence(1, greatest(1, year(date) - {first or 9999} + 1))")
    season = days.select("*", F.explode(years).alias("back")).select("*", F.explode(F.sequence(F.lit(-SEASON_DAYS), F.lit(SEASON_DAYS))).alias("off"))
    season = season.withColumn("past", F.date_add(F.add_months("date", -12 * F.col("back")), F.col("off")))
    return season.join(past, [*POSITION, "past"], "left").groupBy(*POSITION, "date", "forecast_max", "forecast_rain").agg(
        F.avg("temperature_2m_max").alias("normal_max"),
        F.avg("rain_sum").alias("normal_rain"),
        F.count("temperature_2m_max").alias("normal_days"),
        F.avg((F.col("temperature_2m_max") < F.col("forecast_max")).cast("int")).alias("colder_share"),
    )


def climate_profiles(archive: DataFrame) -> DataFrame:
    """``(city, latitude, longitude, profile)``: mean maximum temperature and mean rain of the 12 months.

    Each number is divided by its standard deviation over all places.  Places that lack one are left out.
    """
    rows = latest_archive(archive, ["temperature_2m_max", "rain_sum"])
    months = [F.month("date") == m for m in range(1, 13)]
    means = [F.avg(F.when(m, F.col(c))).alias(f"{c}_{i}") for c in ("temperature_2m_max", "rain_sum") for i, m in enumerate(months, 1)]
    work_root(archive.sparkSession)
    profiles = rows.groupBy(*POSITION).agg(*means).dropna().checkpoint()  # read twice below; the archive only once
    names = [c for c in profiles.columns if c not in POSITION]
    spread = profiles.agg(*[F.struct(F.stddev_pop(c).alias("s"), (F.min(c) < F.max(c)).alias("varies")).alias(c) for c in names]).first()
    scaled = [F.col(c) / F.lit(spread[c].s) for c in names if spread[c].varies]
    return profiles.select(*POSITION, F.array(*scaled).cast("array<double>").alias("profile"))


def similar_destinations(profiles: DataFrame, keep: int = 5, block: int = 1000) -> DataFrame:
    """The ``keep`` places with the closest profile for every place, exactly.

    Places are dealt to blocks of about ``block``.  Every pair of blocks is compared in a task of its own, which
    returns only the closest of each place, so neither memory nor output grows with the number of pairs.
    """
    blocks = max(1, -(-profiles.count() // block))
    dealt = profiles.withColumn("own", F.pmod(F.xxhash64(*POSITION), F.lit(blocks)).cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    # A block is sent once as the places asking and once as the places offered to each block.
    asking = dealt.select(*POSITION, "profile", F.lit(True).alias("asks"), F.col("own").alias("a"), others.alias("b"))
    offered = dealt.select(*POSITION, "profile", F.lit(False).alias("asks"), others.alias("a"), F.col("own").alias("b"))

    def closest(rows: pd.DataFrame) -> pd.DataFrame:
        here, there = rows[rows["asks"]], rows[~rows["asks"]]
        if not len(here) or not len(there):
            return pd.DataFrame(columns=[*POSITION, "other_city", "other_latitude", "other_longitude", "distance"])
        # UTF-8 bytes sort like code points, which is how ties between names are broken.
        there = there.assign(key=there["city"].str.encode("utf-8")).sort_values(["key", "latitude", "longitude"])
        matrix = np.stack(there["profile"].to_numpy())
        names = there[POSITION].to_numpy()
        out = []
        for place, profile in zip(here[POSITION].to_numpy(), here["profile"]):
            distance = np.sqrt(((matrix - profile) ** 2).sum(axis=1)).round(6)
            distance[(names == place).all(axis=1)] = np.inf
            near = [k for k in np.argsort(distance, kind="stable")[:keep] if distance[k] < np.inf]
            out += [(*place, *names[k], distance[k]) for k in near]
        return pd.DataFrame(out, columns=[*POSITION, "other_city", "other_latitude", "other_longitude", "distance"])

    schema = "city string, latitude double, longitude double, other_city string, other_latitude double, other_longitude double, distance double"
    found = asking.union(offered).groupBy("a", "b").applyInPandas(closest, schema)
    order = Window.partitionBy(*POSITION).orderBy("distance", "other_city", "other_latitude", "other_longitude")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)
    return ranked.select(*POSITION, "rank", "other_city", "other_latitude", "other_longitude", "distance")


def daily_maxima(forecast: DataFrame) -> DataFrame:
    """``(city, latitude, longitude, run_date, date, forecast_max)``: what each run forecast for each day."""
    rows = with_position(forecast.select(*POSITION, "time", "temperature_2m", "ingested_at", "run_date", "source_file", "line"))
    rows = rows.withColumn("run_date", F.col(f"{POS}.run_date"))
    hours = keep_last(rows, [*POSITION, "run_date", "time"])
    return hours.groupBy(*POSITION, "run_date", F.to_date("time").alias("date")).agg(F.max("temperature_2m").alias("forecast_max")).dropna()


def lead_corrections(forecast: DataFrame, archive: DataFrame) -> DataFrame:
    """``(run_date, lead, correction)``: how far runs missed the observed maximum, by days ahead, as known before each run.

    An error is known once both sides have landed.  Each side is taken as it first landed, so nothing that lands later
    changes what a run could have learned.  Errors are added up by the day they became known; ``correction`` is their
    mean over all days before the run, and 0 before the first.
    """
    first = keep_first(forecast, [*POSITION, "run_date"])
    run = first.groupBy(*POSITION, "run_date", F.to_date("time").alias("date")).agg(F.max("temperature_2m").alias("forecast_max"), F.max("ingested_at").alias("known")).dropna()
    seen = archive.where("temperature_2m_max is not null").groupBy(*POSITION, "date").agg(F.min(F.struct("ingested_at", "run_date", "source_file", "line", "temperature_2m_max")).alias("seen"))
    lead = F.datediff("date", "run_date").alias("lead")
    errors = run.join(seen, [*POSITION, "date"]).select(
        lead, F.to_date(F.greatest("known", "seen.ingested_at")).alias("day"), (F.col("seen.temperature_2m_max") - F.col("forecast_max")).alias("error")
    )
    by_day = errors.groupBy("lead", "day").agg(F.sum("error").alias("total"), F.count("*").alias("n"))
    runs = forecast.select("run_date", F.datediff(F.to_date("time"), "run_date").alias("lead")).distinct()
    learned = runs.join(by_day, (runs["lead"] == by_day["lead"]) & (by_day["day"] < runs["run_date"]), "left")
    total = learned.groupBy(runs["run_date"], runs["lead"]).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return total.select("run_date", "lead", F.coalesce(F.col("total") / F.col("n"), F.lit(0.0)).alias("correction"))


def keep_first(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The rows of each group that landed first, together."""
    first = rows.groupBy(*keys).agg(F.min("ingested_at").alias("ingested_at"))
    return rows.join(first, [*keys, "ingested_at"], "left_semi")


def calibrated(maxima: DataFrame, corrections: DataFrame) -> DataFrame:
    """Each run's daily maxima with the correction learned for that run and number of days ahead."""
    rows = maxima.withColumn("lead", F.datediff("date", "run_date")).join(F.broadcast(corrections), ["run_date", "lead"], "left")
    return rows.select(*POSITION, "run_date", "date", "forecast_max", (F.col("forecast_max") + F.coalesce("correction", F.lit(0.0))).alias("corrected_max"))
