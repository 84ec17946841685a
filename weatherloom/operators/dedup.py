"""History folding: union a batch into a history and deduplicate.

A history row keeps ``_pos``, the file order ``(run_date, ingested_at,
source_file, line)`` of the last landed line it stands for.  Because the
merge takes the maximum ``_pos`` per group, merging is associative and
commutative: any batching and any arrival order give the same history, and
merging a batch twice changes nothing.

All folds are one ``groupBy`` on the dedup key: Spark aggregates partially on
the map side, so repeated loads and overlapping date ranges shrink before the
shuffle, and no group is ever collected into one buffer.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from weatherloom.functions.cleaning import file_order
from weatherloom.schemas import FILE_ORDER_COLUMNS, Dataset, struct_of

POS = "_pos"


def with_position(batch: DataFrame) -> DataFrame:
    """Replace the file-order columns of landed rows by one ``_pos`` struct."""
    others = [c for c in batch.columns if c not in FILE_ORDER_COLUMNS]
    return batch.select(*others, file_order().alias(POS))


def keep_last(df: DataFrame, keys: list[str], order: str = POS) -> DataFrame:
    """One row per distinct ``keys`` (nulls equal): the row with the greatest ``order``.

    Columns outside the key come from that row.  Ties on ``order`` only
    happen between copies of one landed line, which are equal rows.
    """
    carried = [c for c in df.columns if c not in keys and c != order]
    if not carried:
        return df.groupBy(*keys).agg(F.max(order).alias(order)).select(*df.columns)
    last = F.max(F.struct(F.col(order).alias(order), *[F.col(c) for c in carried])).alias("_last")
    folded = df.groupBy(*keys).agg(last)
    return folded.select(*[F.col(c) if c in keys else F.col(f"_last.{c}").alias(c) for c in df.columns])


def append_batch(history: DataFrame | None, *batches: DataFrame) -> DataFrame:
    """Union history and batches by column name, history first."""
    parts = [p for p in (history, *batches) if p is not None]
    return reduce(lambda a, b: a.unionByName(b), parts)


def fold_history(rows: DataFrame, dataset: Dataset) -> DataFrame:
    """Fold positioned rows (data columns plus ``_pos``) into a history.

    Archive and current compare all data columns, so only identical rows
    collapse.  Forecast leaves ``time`` out of the comparison and takes it
    from the group's last row in file order.
    """
    rows = rows.select(*dataset.columns, POS)
    return keep_last(rows, dataset.keys)


def merge_history(history: DataFrame | None, batch: DataFrame, dataset: Dataset) -> DataFrame:
    """Merge cleaned landed rows into a saved history of ``dataset``.

    ``history`` is a previous result of this function (data columns plus
    ``_pos``) or ``None`` for an empty start.
    """
    positioned = with_position(batch.select(*dataset.columns, *FILE_ORDER_COLUMNS))
    return fold_history(append_batch(history, positioned), dataset)


def upsert_latest(rows: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """True upsert: per ``keys``, the last landed row in file order, with its run_date.

    ``rows`` are cleaned landed rows, or a saved upsert table with ``_pos``.
    Output columns are ``columns`` plus ``run_date`` and ``_pos``.
    """
    if POS not in rows.columns:
        rows = with_position(rows.select(*columns, *FILE_ORDER_COLUMNS))
    rows = rows.select(*columns, POS)
    latest = keep_last(rows, keys)
    return latest.select(*columns, F.col(f"{POS}.run_date").alias("run_date"), POS)


def history_schema(dataset: Dataset) -> T.StructType:
    """Stored layout of a history: data columns, then the ``_pos`` file order."""
    pos = struct_of(FILE_ORDER_COLUMNS)
    return T.StructType(list(dataset.schema.fields) + [T.StructField(POS, pos, True)])
