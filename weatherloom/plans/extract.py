"""Extraction: from API responses to landed raw rows and a status table.

For every location and run date with a geocoding response, the latest
response of each call kind decides the outcome.  A location-day lands its
archive, forecast and current rows only when all three calls succeeded; a
failed one lands nothing, and no failure affects another location.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weatherloom.operators import payloads
from weatherloom.sources import landing

PAIR = ["location_id", "run_date"]
CALL_ORDER = ("geocode", "archive", "forecast")


def latest_per_pair(responses: DataFrame, call: str) -> DataFrame:
    """Per location and run date: the latest response (by ``requested_at``, then id) and its error class.

    Each response is classified where it is read, and only
    ``(requested_at, request_id, error)`` is aggregated, so bodies never cross
    a shuffle, and a ``max`` over that struct combines map-side, so a location
    asked very often never brings all its responses into one task.
    """
    classified = payloads.classify(responses, call).select(
        *PAIR, F.struct("requested_at", "request_id", F.col("_error").alias("error")).alias("_r")
    )
    latest = classified.groupBy(*PAIR).agg(F.max("_r").alias("_r"))
    return latest.select(*PAIR, F.col("_r.request_id").alias(f"{call}_request"), F.col("_r.error").alias(f"{call}_error"))


def _chosen(responses: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {call: latest_per_pair(responses[call], call) for call in CALL_ORDER}


def extraction_status(responses: dict[str, DataFrame]) -> DataFrame:
    """``(location_id, run_date, ok, failed_call, error_kind)`` per location-day with a geocoding response.

    A missing archive or forecast response counts as an ``other`` failure of
    that call; the first failure in the order geocode, archive, forecast is
    reported.
    """
    chosen = _chosen(responses)
    joined = chosen["geocode"].join(chosen["archive"], on=PAIR, how="left").join(chosen["forecast"], on=PAIR, how="left")

    def failure(call: str) -> Column:
        if call == "geocode":
            return F.col("geocode_error")
        return F.when(F.col(f"{call}_request").isNull(), F.lit(payloads.OTHER)).otherwise(F.col(f"{call}_error"))

    failed_call = F.when(failure("geocode").isNotNull(), F.lit("geocode"))
    error_kind = F.when(failure("geocode").isNotNull(), failure("geocode"))
    for call in CALL_ORDER[1:]:
        failed_call = failed_call.when(failure(call).isNotNull(), F.lit(call))
        error_kind = error_kind.when(failure(call).isNotNull(), failure(call))
    return joined.select(
        *PAIR,
        failed_call.isNull().alias("ok"),
        failed_call.alias("failed_call"),
        error_kind.alias("error_kind"),
        "archive_request",
        "forecast_request",
    )


def _file(kind: str, dataset: str) -> Column:
    return F.format_string(f"raw/{kind}/%s/{dataset}_meteo_%s.csv", F.date_format("run_date", "yyyy-MM-dd"), F.col("city"))


def landed_rows(status: DataFrame, responses: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw rows of every successful location-day, with landing metadata.

    City and coordinates are those of the request (the name as typed and the
    geocoded position); ``ingested_at`` is when the forecast call was made.
    """
    ok = status.where("ok").select(*PAIR, "archive_request", "forecast_request")
    arc = responses["archive"].select(F.col("request_id").alias("archive_request"), "city", "latitude", "longitude", "status", "body")
    fc = responses["forecast"].select(
        F.col("request_id").alias("forecast_request"), "city", "latitude", "longitude", "status", "body",
        F.col("requested_at").alias("ingested_at"),
    )
    arc_ok = ok.join(arc, on="archive_request").join(fc.select("forecast_request", "ingested_at"), on="forecast_request")
    fc_ok = ok.join(fc, on="forecast_request")
    archive = payloads.unnest_archive(arc_ok.withColumnRenamed("archive_request", "request_id"), with_line=True)
    forecast = payloads.unnest_forecast(fc_ok.withColumnRenamed("forecast_request", "request_id"), with_line=True)
    current = payloads.flatten_current(fc_ok.withColumnRenamed("forecast_request", "request_id"), with_line=True)
    return {
        "archive": archive.withColumn("source_file", _file("archive", "archive")),
        "forecast": forecast.withColumn("source_file", _file("forecast", "forecast")),
        "current": current.withColumn("source_file", _file("forecast", "current")),
    }


def last_asked(status: DataFrame, geocode: DataFrame) -> DataFrame:
    """Successful location-days, of those that share a run date and city only the one whose geocoding came last.

    They would land files of the same names, and the last replaces the others' files whole.
    """
    asked = geocode.groupBy(*PAIR).agg(F.max(F.struct("requested_at", "request_id", "location_id", "city")).alias("asked"))
    usable = status.where("ok").select(*PAIR).join(asked, PAIR)
    last = usable.groupBy("run_date", "asked.city").agg(F.max("asked").alias("asked")).select("run_date", "asked.location_id")
    return status.join(last, PAIR, "left_semi")


def land_extraction(status: DataFrame, responses: dict[str, DataFrame], root: str) -> None:
    """Land the raw rows of every successful location-day under ``root`` (run date / city layout)."""
    for dataset, rows in landed_rows(status, responses).items():
        landing.write_raw(rows, root, dataset)
