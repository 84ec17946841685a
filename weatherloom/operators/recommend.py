"""Rank destinations for tourists by the weather they can expect.

Each forecast hour gets a comfort score in [0, 1] from three readings:

* temperature: 1 inside the comfortable band, falling linearly to 0 at
  ``TEMPERATURE_FALLOFF`` degrees outside it;
* rain: 1 when dry, falling linearly to 0 at ``RAIN_LIMIT`` mm in the hour;
* sky: from the WMO weather code (clear skies best, thunderstorms worst).

Missing readings are left out of an hour's weighted mean.  A destination's
forecast score is the mean over its forecast hours; its climate score is the
share of archive days that were dry with a comfortable maximum temperature.
The final score weights forecast over climate.  All of it is column
arithmetic and one aggregation per city, and the ranking is a distributed
sort.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.operators.dimension import number_in_order

# Comfortable air temperature band (degrees C) and how fast comfort falls outside it.
TEMPERATURE_BAND = (20.0, 26.0)
TEMPERATURE_FALLOFF = 10.0
# Hourly rain (mm) at which the rain score reaches zero; a dry day has under DRY_DAY_MM.
RAIN_LIMIT = 5.0
DRY_DAY_MM = 1.0
# Weights of temperature, rain and sky in an hour's score, and of forecast in the final score.
WEIGHTS = {"temperature": 0.5, "rain": 0.25, "sky": 0.25}
FORECAST_WEIGHT = 0.7

# Sky score per WMO weather code range, as (first code, last code, score).
SKY_SCORES = [
    (0, 1, 1.0),    # clear, mainly clear
    (2, 3, 0.8),    # partly cloudy, overcast
    (45, 48, 0.5),  # fog
    (51, 57, 0.4),  # drizzle
    (61, 67, 0.2),  # rain, freezing rain
    (71, 77, 0.1),  # snow
    (80, 82, 0.2),  # rain showers
    (85, 86, 0.1),  # snow showers
    (95, 99, 0.0),  # thunderstorm
]


def temperature_score(t: Column) -> Column:
    """1 inside the comfortable band, falling linearly to 0; null when the temperature is unknown.

    ``greatest`` skips nulls, so an unknown reading is guarded explicitly.
    """
    lo, hi = TEMPERATURE_BAND
    outside = F.greatest(F.lit(lo) - t, t - F.lit(hi), F.lit(0.0))
    return F.when(t.isNotNull(), F.greatest(F.lit(1.0) - outside / F.lit(TEMPERATURE_FALLOFF), F.lit(0.0)))


def rain_score(r: Column) -> Column:
    """1 when dry, falling linearly to 0 at ``RAIN_LIMIT`` mm; null when rain is unknown."""
    return F.when(r.isNotNull(), F.greatest(F.lit(1.0) - r / F.lit(RAIN_LIMIT), F.lit(0.0)))


def sky_score(code: Column) -> Column:
    out = None
    for first, last, score in SKY_SCORES:
        cond = code.between(first, last)
        out = F.when(cond, F.lit(score)) if out is None else out.when(cond, F.lit(score))
    return out


def hourly_comfort(t: Column, r: Column, code: Column) -> Column:
    """Weighted mean of the available component scores of one hour, null when none is known."""
    parts = [(temperature_score(t), WEIGHTS["temperature"]), (rain_score(r), WEIGHTS["rain"]), (sky_score(code), WEIGHTS["sky"])]
    num = sum((F.coalesce(s * F.lit(w), F.lit(0.0)) for s, w in parts), F.lit(0.0))
    den = sum((F.when(s.isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for s, w in parts), F.lit(0.0))
    return F.when(den > 0, num / den)


def recommend(forecast_fact: DataFrame, archive_fact: DataFrame, dim: DataFrame) -> DataFrame:
    """``rank, city_id, city, forecast_score, climate_score, score`` for every city with forecast rows."""
    hours = forecast_fact.where(F.col("city_id").isNotNull()).select(
        "city_id", hourly_comfort(F.col("temperature_2m"), F.col("rain"), F.col("weather_code")).alias("comfort")
    )
    forecast = hours.groupBy("city_id").agg(F.avg("comfort").alias("forecast_score"))
    pleasant = (F.col("rain_sum") < DRY_DAY_MM) & (temperature_score(F.col("temperature_2m_max")) >= 0.5)
    days = archive_fact.where(F.col("city_id").isNotNull() & F.col("rain_sum").isNotNull() & F.col("temperature_2m_max").isNotNull())
    climate = days.groupBy("city_id").agg(F.avg(pleasant.cast("double")).alias("climate_score"))
    joined = forecast.join(climate, on="city_id", how="left").join(dim.select("city_id", "city"), on="city_id", how="left")
    score = F.coalesce(
        F.lit(FORECAST_WEIGHT) * F.col("forecast_score") + F.lit(1 - FORECAST_WEIGHT) * F.col("climate_score"),
        F.col("forecast_score"),
    )
    scored = joined.withColumn("score", score).withColumn("_order", F.coalesce(F.col("score"), F.lit(-1.0)))
    ranked = number_in_order(scored, [F.col("_order").desc(), F.col("city_id")], "rank", F.lit(0))
    return ranked.select("rank", "city_id", "city", "forecast_score", "climate_score", "score")


def destination_calendar(archive_latest: DataFrame) -> DataFrame:
    """Per city and ISO week of the year: archive days and their mean comfort.

    A day's comfort is the weighted mean of the temperature score of its
    maximum temperature and its rain score (dry below ``DRY_DAY_MM``), with
    the temperature and rain weights of the hourly score; missing readings
    are left out.  Travellers read it as "how pleasant is this place in this
    week of the year".
    """
    t, r = F.col("temperature_2m_max"), F.col("rain_sum")
    parts = [(temperature_score(t), WEIGHTS["temperature"]), ((r < DRY_DAY_MM).cast("double"), WEIGHTS["rain"])]
    num = sum((F.coalesce(s * F.lit(w), F.lit(0.0)) for s, w in parts), F.lit(0.0))
    den = sum((F.when(s.isNotNull(), F.lit(w)).otherwise(F.lit(0.0)) for s, w in parts), F.lit(0.0))
    comfort = F.when(den > 0, num / den)
    week = F.weekofyear("date").alias("week")
    return archive_latest.groupBy("city", week).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(comfort).alias("comfort"),
    )
