"""Dashboard tables: monthly climate, a daily outlook from the latest forecasts, forecast skill."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.operators.dedup import upsert_latest
from weatherloom.schemas import FORECAST

# A day counts as rainy from this much rain (mm), as snowy from any snowfall.
RAINY_DAY_MM = 1.0


def monthly_climate(archive: DataFrame) -> DataFrame:
    """Per archive city and calendar month: day count, mean min/max temperature, rain and snow days.

    Means skip missing values; shares are over days with that measure known.
    """
    month = F.month("date").alias("month")
    return archive.groupBy("city", month).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("temperature_2m_min").alias("mean_temperature_min"),
        F.avg("temperature_2m_max").alias("mean_temperature_max"),
        F.avg("rain_sum").alias("mean_rain_sum"),
        F.avg((F.col("rain_sum") >= RAINY_DAY_MM).cast("double")).alias("rainy_day_share"),
        F.avg((F.col("snowfall_sum") > 0).cast("double")).alias("snowy_day_share"),
    )


def daily_outlook(latest_hours: DataFrame) -> DataFrame:
    """Per place and forecast day: min/max temperature, total rain, mean cloud cover, worst weather code.

    ``latest_hours`` holds one latest forecast per place and hour (an upsert
    by hour), so revised forecasts never count twice.
    """
    day = F.to_date("time").alias("day")
    return latest_hours.groupBy("city", "latitude", "longitude", day).agg(
        F.count(F.lit(1)).alias("hours"),
        F.min("temperature_2m").alias("temperature_min"),
        F.max("temperature_2m").alias("temperature_max"),
        F.sum("rain").alias("rain_total"),
        F.avg("cloud_cover").alias("mean_cloud_cover"),
        F.max("weather_code").alias("worst_weather_code"),
    )


def forecast_skill(forecast_rows: DataFrame, archive_latest: DataFrame) -> DataFrame:
    """Per city and lead time in days: how far forecast daily maxima were from observed maxima.

    ``forecast_rows`` are cleaned landed forecast rows with ``run_date``; a
    rerun of a run date replaces the earlier landing of the same hour.
    ``archive_latest`` holds the latest archive values per place and day.
    Places sharing a name are pooled by averaging their daily values, on both
    sides, before the join, so the join sees one row per city and day.
    Output: ``city, lead_days, days, bias, mean_abs_error`` (forecast minus
    observed, degrees C).
    """
    per_run = upsert_latest(
        forecast_rows.withColumn("_run", F.col("run_date")),
        ["city", "latitude", "longitude", "time", "_run"],
        FORECAST.columns + ["_run"],
    )
    day = F.to_date("time")
    place_max = per_run.groupBy("city", "latitude", "longitude", F.col("_run").alias("run_date"), day.alias("day")).agg(
        F.max("temperature_2m").alias("forecast_max")
    )
    forecast = place_max.groupBy("city", "run_date", "day").agg(F.avg("forecast_max").alias("forecast_max"))
    observed = archive_latest.groupBy("city", F.col("date").alias("day")).agg(
        F.avg("temperature_2m_max").alias("observed_max")
    )
    paired = forecast.join(observed, on=["city", "day"]).where(
        F.col("forecast_max").isNotNull() & F.col("observed_max").isNotNull()
    )
    error = F.col("forecast_max") - F.col("observed_max")
    lead = F.datediff("day", "run_date").alias("lead_days")
    return paired.groupBy("city", lead).agg(
        F.count(F.lit(1)).alias("days"),
        F.avg(error).alias("bias"),
        F.avg(F.abs(error)).alias("mean_abs_error"),
    )
