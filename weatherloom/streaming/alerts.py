"""Rain alerts: tell when a place's coming day turns from dry to wet or back, as forecast files land.

What each place and day was last told is a saved table, and so are the alerts.
Both are written under the micro-batch's version from the state below it, so a
micro-batch that is replayed gives the same alerts again, and readers see each once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weatherloom.functions.cleaning import clean_double
from weatherloom.operators.dedup import keep_last
from weatherloom.plans.jobs import read_changes, save_changes
from weatherloom.schemas import FILE_ORDER_COLUMNS
from weatherloom.sources.versioned import TableStore
from weatherloom.streaming.incremental import _run, landed_stream

WET = 1.0  # mm a day
KEY = ["city", "latitude", "longitude", "day"]
LANDED, SEEN, ALERTS = "rain_landed", "rain_seen", "rain_alerts"


def daily_rain(rows: DataFrame) -> DataFrame:
    """``(place, day, file, rain)``: the rain that each landed file forecasts for each day; days without values are left out.

    One shuffle brings a file's lines for a place and day together, for counting each line once and for the sum.
    """
    places = [clean_double(F.round(c, 2)).alias(c) for c in ("latitude", "longitude")]
    file = F.struct("run_date", "ingested_at", "source_file").alias("file")
    lines = rows.select("city", *places, F.to_date("time").alias("day"), file, "line", "rain").repartition(*KEY, "file")
    once = lines.groupBy(*KEY, "file", "line").agg(F.first("rain").alias("rain"))
    total = F.round(F.sum(F.col("rain").cast("decimal(18,6)")), 1).cast("double").alias("rain")
    return once.groupBy(*KEY, "file").agg(total).dropna(subset="rain")


def turns(told: DataFrame) -> DataFrame:
    """Alerts from ``(place, day, file, rain, new)`` rows: new files whose day turns against the last file that counts.

    Files count in landing order, those landed together in file order.  A file is stale if one after it in file order
    has landed before.
    """
    order = Window.partitionBy(*KEY).orderBy("file.ingested_at", "file")
    last = F.max(F.struct("file", "rain")).over(order.rowsBetween(Window.unboundedPreceding, -1))
    fresh = told.withColumn("last", last).where("new and file > last.file")
    turned = fresh.where((F.col("rain") >= WET) != (F.col("last.rain") >= WET))
    return turned.select(*KEY, "file.source_file", "file.ingested_at", "file.run_date", F.col("last.rain").alias("rain_before"), F.col("rain").alias("rain_now"))


def fold_seen(rows: DataFrame) -> DataFrame:
    """Of each place and day, the last file that counts."""
    return keep_last(rows, KEY, order="file")


def take_in(store: TableStore, rows: DataFrame, version: int) -> None:
    """Save the alerts of newly landed cleaned forecast rows, and what each place and day was told last.

    The daily rain of the new files is saved first, since all that follows reads it; only the last version of it is kept.
    """
    rain = daily_rain(rows)
    store.publish(rain, LANDED, version=version)
    landed = store.read(LANDED, version, schema=rain.schema)
    first = landed.agg(F.min("day")).first()[0]
    if first is not None:
        seen = read_changes(store, SEEN, landed.schema, fold_seen, below=version)
        told = landed.withColumn("new", F.lit(True))
        if seen is not None:
            told = told.union(seen.where(F.col("day") >= F.lit(first)).join(landed.select(*KEY).distinct(), KEY, "left_semi").select(*landed.columns, F.lit(False)))
        save_changes(store, ALERTS, turns(told), lambda alerts: alerts, version)
        save_changes(store, SEEN, fold_seen(landed), fold_seen, version)
    store.keep_latest(LANDED, 1)


def stream_rain_alerts(spark: SparkSession, source_dir: str, store: TableStore, checkpoint: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in every landed forecast file not yet committed, then stop; returns all alerts so far."""
    stream = landed_stream(spark, source_dir, "forecast", max_files_per_trigger)
    _run(stream, lambda batch, batch_id: take_in(store, batch, batch_id + 1), checkpoint, ALERTS)
    schema = turns(daily_rain(spark.createDataFrame([], stream.schema)).withColumn("new", F.lit(True))).schema
    found = read_changes(store, ALERTS, schema, lambda alerts: alerts)
    return spark.createDataFrame([], schema) if found is None else found
