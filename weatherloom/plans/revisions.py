"""Every version of each archive day, with the period in which it was current.

A place-day's values at any instant are those of its last row in file order among
the rows landed by then.  The saved table has one row for each longest period of
unchanged values; its ``_pos`` is the last file order that was taken in when the
row was written, so that of two rows that begin a period alike the later counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weatherloom.operators.dedup import POS, keep_last, with_position
from weatherloom.plans.jobs import UPSERT_KEYS, read_changes, save_changes
from weatherloom.schemas import ARCHIVE, FILE_ORDER_COLUMNS
from weatherloom.sources.versioned import TableStore

TABLE = "archive_revisions"
KEY = UPSERT_KEYS["archive"]
VALUES = [c for c in ARCHIVE.columns if c not in KEY]


def fold_revisions(rows: DataFrame) -> DataFrame:
    """Of saved rows for the same beginning of a period, the one written last."""
    return keep_last(rows, [*KEY, "valid_from"])


def revised(rows: DataFrame, saved: DataFrame | None = None) -> DataFrame:
    """Rows to save for newly landed ``rows``: periods that they begin, and the saved ones that they end or prolong.

    Rows are applied in landing order.  A row that is not after the last one taken in for its place-day, as in a file
    that is applied again, changes nothing.
    """
    # Coordinates as text: Spark partitions windows and groups over doubles differently, and each step would shuffle all rows.
    place_day = {"city": F.col("city"), "_latitude": F.col("latitude").cast("string"), "_longitude": F.col("longitude").cast("string"), "date": F.col("date")}
    day = [column.alias(name) for name, column in place_day.items()]
    version = F.struct(POS, F.struct("latitude", "longitude", *VALUES).alias("values")).alias("version")
    whole, upward = Window.partitionBy(*place_day), Window.partitionBy(*place_day).orderBy("at")
    new = with_position(rows.select(*ARCHIVE.columns, *FILE_ORDER_COLUMNS)).select(*day, F.col(f"{POS}.ingested_at").alias("at"), version, F.lit(False).alias("saved"))
    if saved is not None:
        events = new.union(saved.where("valid_to is null").select(*day, F.col("valid_from").alias("at"), version, F.lit(True).alias("saved")))
        events = events.withColumn("taken", F.max(F.when(F.col("saved"), F.struct(f"version.{POS}", "at"))).over(whole))
        new = events.where(F.col("saved") | F.col("taken").isNull() | (F.col(f"version.{POS}") > F.col(f"taken.{POS}"))).withColumn("at", F.greatest("at", "taken.at"))
    else:
        new = new.repartition(*place_day)  # the exchange that all steps below share
    landings = new.groupBy(*place_day, "at").agg(F.max("version").alias("version"), F.min("saved").alias("saved"))
    states = landings.select(
        *place_day, "at", F.max("version").over(upward.rowsBetween(Window.unboundedPreceding, 0)).alias("now"),
        F.max(f"version.{POS}").over(whole).alias(POS), F.min("saved").over(whole).alias("untouched"),
    ).where("not untouched")
    before = F.lag(F.struct("now.values")).over(upward)
    begun = states.withColumn("begins", before.isNull() | ~before["values"].eqNullSafe(F.col("now.values"))).where("begins")
    own = {c: F.col(c if c in place_day else f"now.values.{c}").alias(c) for c in [*KEY, *VALUES]}
    return begun.select(*own.values(), F.col("at").alias("valid_from"), F.lead("at").over(upward).alias("valid_to"), POS)


def merge_revisions(store: TableStore, rows: DataFrame, version: int | None = None) -> DataFrame:
    """Merge newly landed cleaned archive rows into the saved versions; returns the table as of then.

    The end of a period and the beginning of the next are saved together, in one change set.
    """
    schema = revised(rows.limit(0)).schema
    changes = revised(rows, read_changes(store, TABLE, schema, fold_revisions, below=version))
    version = save_changes(store, TABLE, changes, fold_revisions, version)
    return read_changes(store, TABLE, schema, fold_revisions, below=version + 1)
