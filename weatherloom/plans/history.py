"""Histories of the three datasets, folded from landed rows.

Each function takes cleaned landed rows (see ``sources.raw.read_raw``) and
optionally a saved history, and returns the merged history with its ``_pos``
column.  Select ``dataset.columns`` to drop ``_pos``; Spark then prunes the
position aggregate and deduplicates with a plain hash aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from weatherloom.operators.dedup import merge_history
from weatherloom.schemas import ARCHIVE, CURRENT, FORECAST, Dataset


def merge_archive_history(batch: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Archive history: one row per distinct combination of the ten data columns."""
    return merge_history(history, batch, ARCHIVE)


def merge_forecast_history(batch: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Forecast history: keep-last groups of equal readings, ``time`` left out of the key."""
    return merge_history(history, batch, FORECAST)


def merge_current_history(batch: DataFrame, history: DataFrame | None = None) -> DataFrame:
    """Current history: every distinct reading, not only the latest per city."""
    return merge_history(history, batch, CURRENT)


def data_only(history: DataFrame, dataset: Dataset) -> DataFrame:
    """The history's data columns in published order, without ``_pos``."""
    return history.select(*dataset.columns)
