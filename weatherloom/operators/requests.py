"""Parameters of the geocoding, daily-archive and forecast API calls.

One row per location, call and parameter, so any number of locations is a
plain DataFrame and the fetch stage can build URLs from it.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.operators.payloads import geocode_first_match
from weatherloom.session import python_workers_can_import

# Request constants of the weather service, as the job has always sent them.
GEOCODE_COUNT = 10
GEOCODE_LANGUAGE = "end"
GEOCODE_FORMAT = "json"
ARCHIVE_START = "2023-01-01"
ARCHIVE_DAILY = "temperature_2m_max,temperature_2m_min,wind_speed_10m_max,sunrise,sunset,rain_sum,snowfall_sum,cloud_cover_min,cloud_cover_max"
FORECAST_CURRENT = "temperature_2m,relative_humidity_2m,wind_speed_10m,rain,precipitation,snowfall,showers,cloud_cover,weather_code"
FORECAST_HOURLY = "rain,showers,snowfall,temperature_2m,relative_humidity_2m,cloud_cover,weather_code"
TIMEZONE = "Europe/Moscow"
FORECAST_DAYS = 5

GEOCODE_URL = "https://geocoding-api.open-meteo.com/v1/search"
ARCHIVE_URL = "https://archive-api.open-meteo.com/v1/archive"
FORECAST_URL = "https://api.open-meteo.com/v1/forecast"
URLS = {"geocode": GEOCODE_URL, "archive": ARCHIVE_URL, "forecast": FORECAST_URL}


@F.pandas_udf(T.StringType())
def shortest_decimal(values: pd.Series) -> pd.Series:
    """The shortest text that reads back as the same double (Python's ``repr``), as sent in URLs."""
    return values.map(lambda v: None if v is None or pd.isna(v) else repr(float(v)))


def _param(name: str, value: Column) -> Column:
    return F.struct(F.lit(name).alias("param"), value.cast("string").alias("value"))


def _rows(df: DataFrame, call: str, params: list[Column], keys: list[str]) -> DataFrame:
    return df.select(*keys, F.lit(call).alias("call"), F.inline(F.array(*params)))


def latest_coordinates(geocode: DataFrame) -> DataFrame:
    """Per location, the first match of its latest usable geocoding response."""
    matches = geocode_first_match(geocode).join(
        geocode.select("request_id", "requested_at"), on="request_id"
    )
    latest = F.max(F.struct("requested_at", "request_id", "latitude", "longitude")).alias("_m")
    return matches.groupBy("location_id").agg(latest).select(
        "location_id", F.col("_m.latitude").alias("latitude"), F.col("_m.longitude").alias("longitude")
    )


def geocode_params(locations: DataFrame, keys: list[str]) -> DataFrame:
    """Geocoding call parameters: the name exactly as stored, count, language, format."""
    return _rows(locations, "geocode", [
        _param("name", F.col("city")),
        _param("count", F.lit(GEOCODE_COUNT)),
        _param("language", F.lit(GEOCODE_LANGUAGE)),
        _param("format", F.lit(GEOCODE_FORMAT)),
    ], keys)


def _coordinates(located: DataFrame, keys: list[str]) -> DataFrame:
    python_workers_can_import(located.sparkSession)
    return located.select(
        *keys, *[c for c in ("start_date", "end_date") if c in located.columns and c not in keys],
        shortest_decimal("latitude").alias("lat"), shortest_decimal("longitude").alias("lon"),
    )


def archive_params(located: DataFrame, keys: list[str]) -> DataFrame:
    """Daily-archive call parameters from ``start_date``, or 2023-01-01 without that column, to ``end_date`` at each row's coordinates."""
    start = F.date_format("start_date", "yyyy-MM-dd") if "start_date" in located.columns else F.lit(ARCHIVE_START)
    return _rows(_coordinates(located, keys), "archive", [
        _param("latitude", F.col("lat")),
        _param("longitude", F.col("lon")),
        _param("start_date", start),
        _param("end_date", F.date_format("end_date", "yyyy-MM-dd")),
        _param("daily", F.lit(ARCHIVE_DAILY)),
        _param("timezone", F.lit(TIMEZONE)),
    ], keys)


def forecast_params(located: DataFrame, keys: list[str]) -> DataFrame:
    """Forecast call parameters: five days of hourly and current values at each row's coordinates."""
    return _rows(_coordinates(located, keys), "forecast", [
        _param("latitude", F.col("lat")),
        _param("longitude", F.col("lon")),
        _param("current", F.lit(FORECAST_CURRENT)),
        _param("hourly", F.lit(FORECAST_HOURLY)),
        _param("timezone", F.lit(TIMEZONE)),
        _param("forecast_days", F.lit(FORECAST_DAYS)),
    ], keys)


def build_requests(locations: DataFrame, geocode: DataFrame, as_of: Column) -> DataFrame:
    """``(location_id, call, param, value)`` for every active location as of ``as_of``.

    Every active location gets a geocoding call with its name as stored;
    those with a usable geocoding response also get archive and forecast
    calls at that response's first match.
    """
    keys = ["location_id"]
    active = locations.where(F.col("active"))
    located = active.select("location_id").join(latest_coordinates(geocode), on="location_id")
    located = located.withColumn("end_date", as_of)
    return (
        geocode_params(active, keys)
        .unionByName(archive_params(located, keys))
        .unionByName(forecast_params(located, keys))
    )


def request_urls(params: DataFrame, keys: list[str]) -> DataFrame:
    """One URL per request (``keys`` plus call): the service address with URL-encoded parameters."""
    pair = F.concat(F.url_encode("param"), F.lit("="), F.url_encode(F.coalesce("value", F.lit(""))))
    grouped = params.groupBy(*keys, "call").agg(F.collect_list(F.struct("param", pair.alias("kv"))).alias("_kv"))
    base = F.create_map(*[x for k, v in URLS.items() for x in (F.lit(k), F.lit(v))])[F.col("call")]
    query = F.array_join(F.transform(F.sort_array("_kv"), lambda s: s["kv"]), "&")
    return grouped.select(*keys, "call", F.concat(base, F.lit("?"), query).alias("url"))
