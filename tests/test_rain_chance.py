"""The chance of rain: what it learns from, and how well it does."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from weatherloom.operators import rain_chance
from weatherloom.plans import queries as q
from weatherloom.schemas import RAW_ARCHIVE_SCHEMA, RAW_FORECAST_SCHEMA

DAY, START = dt.timedelta(days=1), dt.date(2026, 2, 2)


def test_chances_count_what_was_known_before_the_run(spark):
    forecast, archive = [], []
    for k in range(6):  # invented: 2 mm are forecast for each next day, and every other one turns wet
        run = START + k * DAY
        landed = dt.datetime.combine(run, dt.time(6))
        for hour in (3, 4):
            forecast += [("Bree", 1.0, 2.0, dt.datetime.combine(run + DAY, dt.time(hour)), 1, 1.0, 9.0, 5, run, landed, "f.csv", hour)] * 2
        archive.append(("Bree", 1.0, 2.0, run, None, None, float(k % 2), 0.0, 0.0, 9.0, run, landed, "a.csv", k))
    forecast, archive = spark.createDataFrame(forecast, RAW_FORECAST_SCHEMA), spark.createDataFrame(archive, RAW_ARCHIVE_SCHEMA)
    learned = rain_chance.rain_shares(forecast, archive), rain_chance.wet_days(forecast, archive)
    found = rain_chance.chance_of_rain(forecast, *learned).orderBy("run_date").collect()
    for k, row in enumerate(found):
        known = [day % 2 for day in range(1, k)]  # the archive of a day lands on that day and counts from the next
        usual = (sum(known) + 1) / (len(known) + 2)
        alike, own = (sum(known) + 20 * usual) / (len(known) + 20), (k // 2 + 20 * usual) / (k + 20)
        odds = own / (1 - own) * alike / (1 - alike) * (1 - usual) / usual
        assert row.forecast_rain == 2.0 and row.rain_chance == pytest.approx(odds / (1 + odds))
    assert len(found) == 6 and rain_chance.rain_shares(forecast.limit(0), archive).count() == 0


def test_saved_observations_stand_in_for_the_archive(spark):
    rows = [("Bree", 1.0, 2.0, START, None, None, 2.0, 0.0, 0.0, 9.0, START, dt.datetime.combine(START, dt.time(6)), "a.csv", 1)]
    hours = [("Bree", 1.0, 2.0, dt.datetime.combine(run, dt.time(3)), 1, 1.0, 9.0, 5, run, dt.datetime.combine(run, dt.time(6)), "f.csv", 1) for run in (START, START + DAY)]
    archive, forecast = spark.createDataFrame(rows, RAW_ARCHIVE_SCHEMA), spark.createDataFrame(hours, RAW_FORECAST_SCHEMA)
    seen, nothing = rain_chance.first_observed(archive), archive.limit(0)
    for learn in (rain_chance.rain_shares, rain_chance.wet_days):
        found = sorted(learn(forecast, nothing, seen).collect())
        assert found == sorted(learn(forecast, archive).collect()) != sorted(learn(forecast, nothing).collect())


def test_chances_beat_the_share_of_wet_days(spark):
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = q.chance_of_rain(spark, tables_dir)
    _, archive, _ = q._at_places(spark, tables_dir, "test_chance_of_rain")
    last = F.max(F.struct("run_date", "ingested_at", "source_file", "line", "rain_sum"))["rain_sum"]
    observed = archive.where("rain_sum is not null").groupBy("city", "latitude", "longitude", "date").agg((last >= 1.0).cast("int").alias("wet"))
    latest = found.agg(F.max("run_date")).first()[0]
    rows = found.where(F.col("run_date") > F.lit(latest - 30 * DAY)).join(observed, ["city", "latitude", "longitude", "date"])
    n, error, share = rows.agg(F.count("*"), F.avg((F.col("rain_chance") - F.col("wet")) ** 2), F.avg("wet")).first()
    assert n >= 300 and error <= 0.98 * share * (1 - share)
