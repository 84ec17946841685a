"""Stateful steps: merge into saved histories and publish star tables.

These functions read and write a :class:`TableStore`.  Each published table is
a new version; nothing is overwritten in place.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from weatherloom.operators.dedup import POS, append_batch, fold_history, history_schema, merge_history, upsert_latest, with_position
from weatherloom.operators.dimension import extend_dimension, new_dimension_members
from weatherloom.plans.star import star_tables
from weatherloom.schemas import DATASETS, DIM_SCHEMA, FILE_ORDER_COLUMNS, Dataset
from weatherloom.sources.versioned import TableStore

T = TypeVar("T")

HISTORY_TABLES = {"archive": "archive_history", "forecast": "forecast_history", "current": "current_history"}
# What makes two landed rows values of the same thing, for tables that keep only the latest.
UPSERT_KEYS = {
    "archive": ["city", "latitude", "longitude", "date"],
    "forecast": ["city", "latitude", "longitude", "time"],
}


#: Change sets after which a history is written whole again, so that readers fold few of them.
COMPACT_AFTER = 30


def read_changes(store: TableStore, name: str, schema: StructType, fold: Callable[[DataFrame], DataFrame], below: int | None = None) -> DataFrame | None:
    """A table saved by :func:`save_changes` (optionally the latest version below ``below``), or None."""
    parts = store.parts(name, below=below)
    if not parts:
        return None
    rows = store.spark.read.schema(schema).parquet(*parts)
    return rows if len(parts) == 1 else fold(rows)


def save_changes(store: TableStore, name: str, changes: DataFrame, fold: Callable[[DataFrame], DataFrame], version: int | None = None) -> int:
    """Save the rows that a version adds or replaces, and return its number; readers ``fold`` all rows into the table.

    Every ``COMPACT_AFTER`` versions the table is written whole.
    """
    saved = store.parts(name, below=version)
    version = store.publish(changes, name, version=version, changes=bool(saved))
    if len(saved) >= COMPACT_AFTER:
        store.publish(read_changes(store, name, changes.schema, fold, below=version + 1), name, version=version)
    return version


def load_history(store: TableStore, dataset: Dataset, below: int | None = None) -> DataFrame | None:
    """The saved history of ``dataset`` (optionally the latest version below ``below``), or None.

    Merging is associative, so folding the saved change sets gives the history that one merge of all their rows gives.
    """
    return read_changes(store, HISTORY_TABLES[dataset.name], history_schema(dataset), lambda rows: fold_history(rows, dataset), below)


def history_cities(store: TableStore) -> DataFrame:
    """Cities of the saved archive history, some of them repeated; only that column is read."""
    return store.spark.read.schema(history_schema(DATASETS["archive"])).parquet(*store.parts(HISTORY_TABLES["archive"])).select("city")


def merge_into_store(store: TableStore, dataset: str, batch: DataFrame, version: int | None = None) -> DataFrame:
    """Merge cleaned landed rows into the saved history as a new version.

    Only the batch is read and written: its rows are folded and saved as a
    change set, and readers fold change sets (see :func:`load_history`).  Every
    ``COMPACT_AFTER`` versions the history is written whole.  A missing history
    starts empty without touching the other histories.  With an explicit
    ``version`` the merge builds on the latest version below it, so replaying
    that version gives the same rows.  Returns the history as of that version.
    """
    ds, name = DATASETS[dataset], HISTORY_TABLES[dataset]
    version = save_changes(store, name, merge_history(None, batch, ds), lambda rows: fold_history(rows, ds), version)
    return load_history(store, ds, below=version + 1)


def maintain_history(store: TableStore, dataset: str, keep: int = 3) -> list[str]:
    """Keep the ``keep`` newest versions of a history readable and free what no kept version needs.

    The oldest version kept is written whole in few files before anything older goes, so an interruption leaves every
    kept version readable, and running again finishes the work.  Returns the folders left to delete by hand (see
    ``TableStore.keep_latest``).
    """
    name = HISTORY_TABLES[dataset]
    versions = store.versions(name)
    if len(versions) <= keep:
        return []
    oldest = versions[-keep]
    if len(store.parts(name, below=oldest + 1)) > 1:
        store.compact(load_history(store, DATASETS[dataset], below=oldest + 1), name, oldest)
    return store.keep_latest(name, keep)


def upsert_into_store(store: TableStore, dataset: str, batch: DataFrame, version: int | None = None) -> DataFrame:
    """Merge cleaned landed rows into the saved ``<dataset>_latest`` table and publish a new version.

    The table holds the last row in file order for each of ``UPSERT_KEYS``,
    with its ``run_date``.  Files may arrive in any batches and any order, and
    more than once.  Returns the published table, read back.
    """
    ds, name = DATASETS[dataset], f"{dataset}_latest"
    rows = with_position(batch.select(*ds.columns, *FILE_ORDER_COLUMNS))
    saved = store.latest_version(name, below=version)
    if saved is not None:
        rows = append_batch(store.read(name, saved, schema=history_schema(ds)), rows)
    published = store.publish(upsert_latest(rows, UPSERT_KEYS[dataset], ds.columns), name, version=version)
    return store.read(name, published).select(*ds.columns, "run_date", POS)


def load_dimension(store: TableStore, seed: DataFrame | None = None, below: int | None = None) -> DataFrame:
    """The saved dimension (latest version, or latest below ``below``), else ``seed``, else empty."""
    version = store.latest_version("dim_ville", below=below)
    if version is not None:
        return store.read("dim_ville", version, schema=DIM_SCHEMA)
    if seed is not None:
        return seed.select("city_id", "city")
    return store.spark.createDataFrame([], DIM_SCHEMA)


def save_dimension(store: TableStore, cities: DataFrame, seed: DataFrame | None = None, version: int | None = None) -> DataFrame:
    """The saved dimension extended by ``cities``; a new version is published only when it gained members."""
    dim = load_dimension(store, seed, below=version)
    members = new_dimension_members(cities, dim).persist()
    try:
        if members.isEmpty():
            return dim
        published = store.publish(extend_dimension(dim, members), "dim_ville", version=version)
    finally:
        members.unpersist()
    return store.read("dim_ville", published, schema=DIM_SCHEMA)


# Published after all other tables of a version, so a version that has it is complete.
COMPLETION_TABLE = "tourism_fact"
STAR_FACTS = ("archive_fact_weather", "forecast_fact_weather", "current_fact_weather", "tourism_fact")


def build_and_publish_star(
    store: TableStore,
    archive: DataFrame,
    forecast: DataFrame,
    current: DataFrame,
    seed_dim: DataFrame | None = None,
    version: int | None = None,
    cities: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """Extend the saved dimension by archive cities, publish it, then publish facts and medians.

    ``cities`` may name the archive's cities more cheaply than its history does.

    The dimension is written first and only when it gained members; facts
    are joined against the written dimension, so every published id is
    readable.  Returns the published tables.
    """
    dim = save_dimension(store, archive.select("city") if cities is None else cities, seed_dim, version)
    star = star_tables(archive, forecast, current, dim)
    tables = star.tables()
    facts = [name for name in STAR_FACTS if name != COMPLETION_TABLE]
    parallel({name: (lambda n=name: store.publish(tables[n], n, version=version)) for name in facts})
    store.publish(tables[COMPLETION_TABLE], COMPLETION_TABLE, version=version)
    return {"dim_ville": dim, **{name: store.read(name, version) for name in STAR_FACTS}}


def parallel(jobs: dict[str, Callable[[], T]]) -> dict[str, T]:
    """Run independent Spark actions from several driver threads so their stages share the cluster."""
    if len(jobs) <= 1:
        return {k: f() for k, f in jobs.items()}
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = {k: pool.submit(f) for k, f in jobs.items()}
        return {k: fut.result() for k, fut in futures.items()}
