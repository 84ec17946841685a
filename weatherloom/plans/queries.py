"""Ready-made jobs over a folder of stored tables.

Every function takes ``(spark, tables_dir)``: ``tables_dir`` holds the input
tables as ``<name>.parquet``.  Jobs that publish write into a new run folder
under the session's checkpoint folder and return what a reader of the
published table gets.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherloom.operators.dedup import POS, history_schema, keep_last, upsert_latest, with_position
from weatherloom.operators.dimension import extend_dimension, new_dimension_members
from weatherloom.operators import climate, dry_places, names, outlook, payloads, places, profiles, rain_chance, refill, requests
from weatherloom.operators import recommend as recommender
from weatherloom.plans import extract, revisions
from weatherloom.plans.history import merge_archive_history as fold_archive
from weatherloom.plans.history import merge_current_history as fold_current
from weatherloom.plans.history import merge_forecast_history as fold_forecast
from weatherloom.plans.jobs import (
    HISTORY_TABLES,
    build_and_publish_star,
    load_history,
    maintain_history,
    merge_into_store,
    parallel,
    save_dimension,
    upsert_into_store,
)
from weatherloom.schemas import ARCHIVE, CURRENT, DATASETS, FORECAST
from weatherloom.session import run_folder
from weatherloom.sources.raw import read_raw, read_table
from weatherloom.sources.versioned import TableStore


def _histories(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three histories (data columns only) folded from all landed rows."""
    archive = fold_archive(read_raw(spark, tables_dir, "archive")).select(*ARCHIVE.columns)
    forecast = fold_forecast(read_raw(spark, tables_dir, "forecast")).select(*FORECAST.columns)
    current = fold_current(read_raw(spark, tables_dir, "current")).select(*CURRENT.columns)
    return archive, forecast, current


def _merge_published(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    store = TableStore(spark, run_folder(spark, f"merge_{dataset}_history"))
    history = merge_into_store(store, dataset, read_raw(spark, tables_dir, dataset))
    return history.select(*DATASETS[dataset].columns)


def merge_archive_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold all landed archive files into a history where only identical rows collapse."""
    return _merge_published(spark, tables_dir, "archive")


def merge_forecast_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold all landed forecast files, keeping the last occurrence of each reading, time aside."""
    return _merge_published(spark, tables_dir, "forecast")


def merge_current_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold all landed current files, keeping every distinct reading."""
    return _merge_published(spark, tables_dir, "current")


def build_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish histories, then dimension, three facts and medians; return the published medians.

    The histories are written once and the star is built from the written
    versions, so no history is recomputed for each table that depends on it.
    """
    store = TableStore(spark, run_folder(spark, "build_star_schema"))
    raw = _raw(spark, tables_dir)
    hist = parallel({n: (lambda n=n: merge_into_store(store, n, raw[n]).select(*DATASETS[n].columns)) for n in raw})
    seed = read_table(spark, tables_dir, "dim_ville")
    published = build_and_publish_star(store, hist["archive"], hist["forecast"], hist["current"], seed_dim=seed)
    return published["tourism_fact"]


def new_members(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive cities that the saved dimension does not hold yet."""
    raw = read_table(spark, tables_dir, "raw_archive")
    return new_dimension_members(raw.select("city"), read_table(spark, tables_dir, "dim_ville"))


def extended_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved dimension plus new archive cities numbered after its maximum id, saved if it gained any."""
    store = TableStore(spark, run_folder(spark, "extend_dimension"))
    return save_dimension(store, read_table(spark, tables_dir, "raw_archive").select("city"), read_table(spark, tables_dir, "dim_ville"))


def _upsert_published(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """Save the latest values of all earlier run dates, then merge the last run date's files into them."""
    store = TableStore(spark, run_folder(spark, f"{dataset}_upsert"))
    raw = read_raw(spark, tables_dir, dataset)
    last = F.col("run_date").eqNullSafe(F.lit(raw.agg(F.max("run_date")).first()[0]))
    upsert_into_store(store, dataset, raw.where(~last))
    return upsert_into_store(store, dataset, raw.where(last)).select(*DATASETS[dataset].columns, "run_date")


def forecast_upsert_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest forecast for each place and hour, a true upsert in file order."""
    return _upsert_published(spark, tables_dir, "forecast")


def archive_upsert_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest archive values for each place and day, a true upsert in file order."""
    return _upsert_published(spark, tables_dir, "archive")


def latest_current_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city name's last landed current reading, for a dashboard."""
    rows = with_position(read_raw(spark, tables_dir, "current"))
    latest = keep_last(rows, ["city"])
    return latest.select(
        *CURRENT.columns,
        F.col("_pos.run_date").alias("run_date"),
        F.col("_pos.ingested_at").alias("ingested_at"),
    )


# Profiles of the three histories for exploring the data.

PLOTTED = ["temperature_2m_min", "temperature_2m_max", "rain_sum"]
# Availability is also reported for ``rain``, which the archive lacks (it has ``rain_sum``),
# so a chart asking for it shows the column as absent rather than empty.
ASKED_FOR = ["temperature_2m_min", "temperature_2m_max", "rain"]


def _positioned_histories(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {
        "archive": fold_archive(read_raw(spark, tables_dir, "archive")),
        "forecast": fold_forecast(read_raw(spark, tables_dir, "forecast")),
        "current": fold_current(read_raw(spark, tables_dir, "current")),
    }


def table_shape(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row and column counts of the three merged histories."""
    hist = _positioned_histories(spark, tables_dir)
    return profiles.table_shape(
        {name: (df.select(*DATASETS[name].columns), len(DATASETS[name].columns)) for name, df in hist.items()}
    )


def preview_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five forecast history rows in history (file) order."""
    history = fold_forecast(read_raw(spark, tables_dir, "forecast"))
    return profiles.preview_rows(history, FORECAST.columns)


def describe_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of every numeric history column."""
    hist = _positioned_histories(spark, tables_dir)
    return profiles.describe_tables({name: (df, DATASETS[name].numeric) for name, df in hist.items()})


def first_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first three archive cities by first appearance in history order."""
    history = fold_archive(read_raw(spark, tables_dir, "archive"))
    return profiles.first_distinct_keys(history, "city", 3)


def _archive_long(spark: SparkSession, tables_dir: str) -> DataFrame:
    history = fold_archive(read_raw(spark, tables_dir, "archive")).select(*ARCHIVE.columns)
    return profiles.measure_long(history, "city", PLOTTED)


def measure_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-missing archive values of the plotted measures, for every city."""
    return _archive_long(spark, tables_dir)


def measure_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per archive city and plotted measure: data, no_data, or absent column."""
    history = fold_archive(read_raw(spark, tables_dir, "archive")).select(*ARCHIVE.columns)
    return profiles.measure_availability(history, "city", ASKED_FOR)


def grouped_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Automatic equal-width histograms of the plotted measures per archive city."""
    return profiles.grouped_histogram(_archive_long(spark, tables_dir), ["city", "measure"])


def grouped_kde(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaussian density curves (200 points) of the plotted measures per archive city."""
    return profiles.grouped_kde(_archive_long(spark, tables_dir), ["city", "measure"])


# API responses: classification and flattening.

CALLS = ("geocode", "archive", "forecast")


def _responses(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {c: read_table(spark, tables_dir, f"{c}_responses") for c in CALLS}


def extract_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every API response as usable or by error class; rejected ones are saved with their body."""
    responses = _responses(spark, tables_dir)
    TableStore(spark, run_folder(spark, "extract_status")).publish(payloads.quarantine(responses), "response_quarantine")
    return payloads.extract_status(responses)


def geocode_first_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Coordinates of the first match of each usable geocoding response."""
    return payloads.geocode_first_match(read_table(spark, tables_dir, "geocode_responses"))


def unnest_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per day of each usable daily-archive response."""
    return payloads.unnest_archive(read_table(spark, tables_dir, "archive_responses"))


def unnest_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hour of each usable forecast response."""
    return payloads.unnest_forecast(read_table(spark, tables_dir, "forecast_responses"))


def flatten_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current-conditions row per usable forecast response."""
    return payloads.flatten_current(read_table(spark, tables_dir, "forecast_responses"))


# Landing, batches, publishing and the daily job.

def _raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {name: read_raw(spark, tables_dir, name) for name in ("archive", "forecast", "current")}


def publish_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the forecast history twice to one table name; return what a reader then gets.

    The first version folds rows landed before the last run date, the second
    all rows; each version goes to a new folder with a CSV export, and the
    first stays readable.
    """
    raw = read_raw(spark, tables_dir, "forecast")
    last = raw.agg(F.max("run_date")).scalar()
    store = TableStore(spark, run_folder(spark, "publish_table"))
    first = fold_forecast(raw.where(F.col("run_date") < last)).select(*FORECAST.columns)
    store.publish(first, "forecast_history", csv_export=True)
    second = fold_forecast(raw).select(*FORECAST.columns)
    store.publish(second, "forecast_history", csv_export=True)
    return store.read("forecast_history")


# Extraction and requests.

def extract_weather(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each location-day's latest responses, land the successful ones, return the status table."""
    responses = _responses(spark, tables_dir)
    root = run_folder(spark, "extract_weather")
    store = TableStore(spark, f"{root}/store")
    store.publish(extract.extraction_status(responses), "extraction_status")
    status = store.read("extraction_status")
    extract.land_extraction(status, responses, f"{root}/raw")
    return status.select("location_id", "run_date", "ok", "failed_call", "error_kind")


def build_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call parameters for every active location, as of the latest geocoding run date."""
    locations = read_table(spark, tables_dir, "locations")
    geocode = read_table(spark, tables_dir, "geocode_responses")
    as_of = geocode.agg(F.max("run_date")).scalar()
    return requests.build_requests(locations, geocode, as_of)


def history_presence(store: TableStore) -> DataFrame:
    """Per history: whether the store holds it, and its row count (0 when it starts empty)."""
    rows = []
    for name, table in HISTORY_TABLES.items():
        df = load_history(store, DATASETS[name])
        present = df is not None
        df = df if present else store.load_or_empty(table, history_schema(DATASETS[name]))[0]
        rows.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("history"), F.lit(present).alias("present"), "rows"
        ))
    return reduce(DataFrame.unionByName, rows)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole exploration profile as one long table.

    Columns ``section, history, subject, item, value``: shapes, first rows (as
    JSON), summary statistics, first cities, series sizes, availability,
    histogram bins and density points.  The histories are published first, so
    no section merges the landed files again.
    """
    store = TableStore(spark, run_folder(spark, "profile_history"))
    raw = _raw(spark, tables_dir)
    hist = parallel({n: (lambda n=n: merge_into_store(store, n, raw[n])) for n in raw})
    data = {name: df.select(*DATASETS[name].columns) for name, df in hist.items()}
    long = profiles.measure_long(data["archive"], "city", PLOTTED)
    return profiles.profile_report(
        shapes=profiles.table_shape({n: (df, len(DATASETS[n].columns)) for n, df in data.items()}),
        previews={n: profiles.preview_rows(df, DATASETS[n].columns) for n, df in hist.items()},
        statistics=profiles.describe_tables({n: (df, DATASETS[n].numeric) for n, df in data.items()}),
        first_cities=profiles.first_distinct_keys(hist["archive"], "city", 3),
        series=long.groupBy("city", "measure").agg(F.count(F.lit(1)).alias("n")),
        availability=profiles.measure_availability(data["archive"], "city", ASKED_FOR),
        histogram=profiles.grouped_histogram(long, ["city", "measure"]),
        density=profiles.grouped_kde(long, ["city", "measure"]),
    )


# Dashboard tables.

def response_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every rejected API response with its error class and body, kept for inspection."""
    return payloads.quarantine(_responses(spark, tables_dir))


def monthly_climate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Climate normals per archive city and calendar month from the archive history."""
    history = fold_archive(read_raw(spark, tables_dir, "archive")).select(*ARCHIVE.columns)
    return outlook.monthly_climate(history)


def daily_outlook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per place and day, the outlook from the latest forecast of each hour."""
    rows = read_raw(spark, tables_dir, "forecast")
    latest = upsert_latest(rows, ["city", "latitude", "longitude", "time"], FORECAST.columns)
    return outlook.daily_outlook(latest)


def city_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City spellings across the dimension and landed data that differ only by case, spaces or Unicode form."""
    sources = {name: read_table(spark, tables_dir, f"raw_{name}") for name in ("archive", "forecast", "current")}
    return names.name_variants(read_table(spark, tables_dir, "dim_ville"), sources)


def forecast_skill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast error of daily maximum temperature per city and lead time, against the archive."""
    forecast_rows = read_raw(spark, tables_dir, "forecast")
    archive_latest = upsert_latest(
        read_raw(spark, tables_dir, "archive"), ["city", "latitude", "longitude", "date"], ARCHIVE.columns
    )
    return outlook.forecast_skill(forecast_rows, archive_latest)


def destination_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean daily comfort per city and week of the year, from the latest archive values."""
    archive_latest = upsert_latest(
        read_raw(spark, tables_dir, "archive"), ["city", "latitude", "longitude", "date"], ARCHIVE.columns
    )
    return recommender.destination_calendar(archive_latest)


def archive_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each archive day with the period in which it was current.

    The files of the last landing day are merged into the versions saved from all files before it.
    """
    raw, store = read_raw(spark, tables_dir, "archive"), TableStore(spark, run_folder(spark, "archive_revisions"))
    last = F.to_date("ingested_at") == F.lit(raw.agg(F.max(F.to_date("ingested_at"))).first()[0])
    revisions.merge_revisions(store, raw.where(~last))
    return revisions.merge_revisions(store, raw.where(last)).drop(POS)


# Places behind drifting coordinates, and what builds on them.

def _saved_places(store: TableStore, raw: dict[str, DataFrame]) -> DataFrame:
    """Resolve the places of all landed rows, save the mapping as ``places`` and read it back."""
    store.publish(places.resolve_places(places.positions(list(raw.values()))), "places")
    return store.read("places")


def _at_places(spark: SparkSession, tables_dir: str, job: str) -> tuple[TableStore, DataFrame, DataFrame]:
    """A store with the saved places, and the landed archive and forecast rows moved to them."""
    raw, store = _raw(spark, tables_dir), TableStore(spark, run_folder(spark, job))
    known = _saved_places(store, raw)
    return store, places.at_places(raw["archive"], known), places.at_places(raw["forecast"], known)


def resolve_places(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every landed position with the physical place that it belongs to."""
    return _saved_places(TableStore(spark, run_folder(spark, "resolve_places")), _raw(spark, tables_dir))


def outlook_vs_normal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each place's forecast days compared with its own archive of the season."""
    _, archive, forecast = _at_places(spark, tables_dir, "outlook_vs_normal")
    return climate.outlook_vs_normal(forecast, archive)


def similar_destinations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five places whose climate through the year is most like each place's."""
    store, archive, _ = _at_places(spark, tables_dir, "similar_destinations")
    store.publish(climate.climate_profiles(archive), "climate_profiles")
    return climate.similar_destinations(store.read("climate_profiles"))


def calibrate_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every run's daily maximum temperatures, corrected by what was known of earlier errors; the corrections are saved."""
    store, archive, forecast = _at_places(spark, tables_dir, "calibrate_forecast")
    store.publish(climate.lead_corrections(forecast, archive), "lead_corrections")
    return climate.calibrated(climate.daily_maxima(forecast), store.read("lead_corrections"))


def plan_archive_refill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stretches of days that the archive lacks for each place as of the latest run; their archive calls are saved too."""
    raw, store = _raw(spark, tables_dir), TableStore(spark, run_folder(spark, "plan_archive_refill"))
    known = _saved_places(store, raw)
    runs = [df.agg(F.max("run_date")).first()[0] for df in raw.values()]
    as_of = max((d for d in runs if d), default=dt.date.min + dt.timedelta(days=1))  # nothing landed: nothing is due
    store.publish(refill.missing_stretches(known, places.at_places(raw["archive"], known), as_of), "archive_refill")
    due = store.read("archive_refill")
    store.publish(refill.refill_calls(due), "archive_refill_calls")
    return due


def nearest_dry_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every place and wet forecast day, the nearest place that is expected to stay dry."""
    _, _, forecast = _at_places(spark, tables_dir, "nearest_dry_place")
    return dry_places.nearest_dry_place(dry_places.daily_rain(forecast))


def chance_of_rain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely rain is on each day that a run forecast; what was learned is saved."""
    store, archive, forecast = _at_places(spark, tables_dir, "chance_of_rain")
    store.publish(rain_chance.first_observed(archive), "first_observed")  # both steps need it, and the archive is large
    observed = store.read("first_observed")
    store.publish(rain_chance.rain_shares(forecast, archive, observed), "rain_shares")
    store.publish(rain_chance.wet_days(forecast, archive, observed), "wet_days")
    return rain_chance.chance_of_rain(forecast, store.read("rain_shares"), store.read("wet_days"))
