"""Fetch jobs: build each call's URL from the stored tables and call the service.

Each job returns one row per request with the call's status, body and error.
Write the result (``TableStore.publish``) before reading it twice: the calls
are side effects that Spark would repeat on recomputation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherloom.operators.payloads import geocode_first_match
from weatherloom.operators.requests import archive_params, forecast_params, geocode_params, request_urls
from weatherloom.sources.fetch import CALLS_PER_TASK, Transport, fetch
from weatherloom.sources.versioned import TableStore

def geocode_fetch(locations: DataFrame, transport: Transport, calls_per_task: int = CALLS_PER_TASK) -> DataFrame:
    """One geocoding call per active location, by its name as stored."""
    active = locations.where(F.col("active")).select("location_id", "city")
    urls = request_urls(geocode_params(active, ["location_id"]), ["location_id"])
    return fetch(urls.join(active, on="location_id"), transport, calls_per_task)


def _geocoded(geocode: DataFrame, keys: list[str]) -> DataFrame:
    """First match of the latest usable geocoding response for each of ``keys``, ending on its run date."""
    matches = geocode_first_match(geocode).join(geocode.select("request_id", "run_date", "requested_at"), on="request_id")
    latest = matches.groupBy(*keys).agg(
        F.max(F.struct("requested_at", "request_id", F.col("run_date").alias("end_date"), "latitude", "longitude")).alias("_m")
    )
    return latest.select(*keys, "_m.end_date", "_m.latitude", "_m.longitude")


def archive_fetch(geocode: DataFrame, transport: Transport, calls_per_task: int = CALLS_PER_TASK) -> DataFrame:
    """One daily-archive call per geocoded location-day, from 2023-01-01 to the run date."""
    keys = ["location_id", "run_date"]
    return fetch(request_urls(archive_params(_geocoded(geocode, keys), keys), keys), transport, calls_per_task)


def forecast_fetch(geocode: DataFrame, transport: Transport, calls_per_task: int = CALLS_PER_TASK) -> DataFrame:
    """One five-day forecast call per geocoded location, at its latest coordinates."""
    keys = ["location_id"]
    return fetch(request_urls(forecast_params(_geocoded(geocode, keys), keys), keys), transport, calls_per_task)


def keep_responses(store: TableStore, name: str, fetched: DataFrame) -> DataFrame:
    """Publish fetched responses once and return the stored rows.

    Everything downstream reads the stored rows, so no call is repeated when
    Spark recomputes or when several jobs read the responses.
    """
    version = store.publish(fetched, name)
    return store.read(name, version)
