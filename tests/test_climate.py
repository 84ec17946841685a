"""Jobs on physical places, against plain Python over small invented rows."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherloom.operators import climate
from weatherloom.plans import queries as q
from weatherloom.schemas import RAW_ARCHIVE_SCHEMA, RAW_FORECAST_SCHEMA

DAY = dt.timedelta(days=1)


def archive(spark, values: dict[tuple, tuple], landed=dt.datetime(2026, 2, 2)):
    """Invented archive rows: ``(city, date) -> (maximum temperature, rain)``."""
    rows = [(city, 1.0, 2.0, day, None, None, rain, 0.0, 0.0, top, landed.date(), landed, "a.csv", k) for k, ((city, day), (top, rain)) in enumerate(values.items())]
    return spark.createDataFrame(rows, RAW_ARCHIVE_SCHEMA)


def forecast(spark, values: dict[tuple, float], landed=dt.datetime(2026, 2, 2)):
    """Invented forecast rows: ``(city, time) -> temperature``, with 0.5 mm of rain an hour."""
    rows = [("Bree" if not city else city, 1.0, 2.0, time, 1, 0.5, top, 5, landed.date(), landed, "f.csv", k) for k, ((city, time), top) in enumerate(values.items())]
    return spark.createDataFrame(rows, RAW_FORECAST_SCHEMA)


@pytest.mark.parametrize("day", [dt.date(2028, 2, 29), dt.date(2026, 1, 3), dt.date(2025, 12, 30), dt.date(2026, 7, 1)])
def test_season_of_leap_days_and_the_turn_of_the_year(spark, day):
    dates = [dt.date(2022, 12, 20) + k * DAY for k in range(2100)]
    pick = np.random.default_rng(3)
    past = {("Bree", d): (float(pick.integers(0, 30)) if pick.random() > 0.1 else None, float(pick.integers(0, 9))) for d in dates}
    at = dt.datetime.combine(day, dt.time(5))
    found = climate.outlook_vs_normal(forecast(spark, {("Bree", at): 12.0, ("Bree", at + dt.timedelta(hours=1)): 14.0, ("Dale", at): None}), archive(spark, past))
    bree, dale = found.orderBy("city").collect()
    season = []
    for back in range(1, 9):
        same = dt.date(day.year - back, day.month, 28 if (day.month, day.day) == (2, 29) and (day.year - back) % 4 else day.day)
        season += [past[("Bree", d)] for d in (same + k * DAY for k in range(-7, 8)) if ("Bree", d) in past]
    tops = [t for t, _ in season if t is not None]
    assert (bree.forecast_max, bree.forecast_rain, bree.normal_days) == (14.0, 1.0, len(tops))
    assert np.allclose([bree.normal_max, bree.normal_rain, bree.colder_share], [np.mean(tops), np.mean([r for _, r in season]), np.mean([t < 14 for t in tops])])
    assert (dale.normal_days, dale.normal_max, dale.colder_share, dale.forecast_max) == (0, None, None, None)


@pytest.mark.parametrize("block", [1000, 7])
def test_similar_destinations_equal_all_pairs(spark, block):
    pick = np.random.default_rng(2)
    places = [(f"City {k % 9}", float(k // 9), 0.5, [float(x) for x in pick.integers(0, 3, 4)]) for k in range(40)]
    frame = spark.createDataFrame([*places, ("Ä", 0.0, 0.0, [9.0, 9.0, 9.0, 9.0])], "city string, latitude double, longitude double, profile array<double>")
    places = [tuple(r) for r in frame.collect()]
    expected = []
    for a in places:
        near = sorted((round(float(np.linalg.norm(np.array(a[3]) - b[3])), 6), b[0].encode(), *b[1:3]) for b in places if b[:3] != a[:3])[:5]
        expected += [(*a[:3], rank, city.decode(), lat, lon, distance) for rank, (distance, city, lat, lon) in enumerate(near, 1)]
    assert sorted(map(tuple, climate.similar_destinations(frame, block=block).collect())) == sorted(expected)
    assert climate.similar_destinations(frame.limit(1)).count() == climate.similar_destinations(frame.limit(0)).count() == 0


def test_profiles_are_scaled_and_complete(spark):
    months = [dt.date(2025, m, 5) for m in range(1, 13)]
    rows = {("Bree", d): (10.0, 1.0) for d in months} | {("Dale", d): (14.0, 1.0) for d in months} | {("Gap", d): (1.0, 1.0) for d in months[:11]}
    found = {r.city: r.profile for r in climate.climate_profiles(archive(spark, rows)).collect()}
    assert found == {"Bree": [5.0] * 12, "Dale": [7.0] * 12}  # rain is the same everywhere


def test_profiles_fold_the_archive_once(spark):
    rows = {("Bree", dt.date(2025, m, 5)): (10.0, 1.0) for m in range(1, 13)}
    assert "Aggregate" not in climate.climate_profiles(archive(spark, rows))._jdf.queryExecution().executedPlan().toString()


def test_corrections_learn_only_from_the_past(spark):
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    _, archive_rows, forecast_rows = q._at_places(spark, tables_dir, "test_corrections")
    run = sorted(r.run_date for r in forecast_rows.select("run_date").distinct().collect())[25]
    midnight = F.lit(dt.datetime.combine(run, dt.time())).cast("timestamp_ntz")
    known = F.col("ingested_at") < midnight
    changed = lambda rows, column: rows.withColumn(column, F.when(known, F.col(column)).otherwise(F.lit(99.0)))
    learned = climate.lead_corrections(forecast_rows, archive_rows).where(F.col("run_date") == F.lit(run))
    other = climate.lead_corrections(changed(forecast_rows, "temperature_2m"), changed(archive_rows, "temperature_2m_max")).where(F.col("run_date") == F.lit(run))
    before = {r.lead: r.correction for r in learned.collect()}
    assert before == pytest.approx({r.lead: r.correction for r in other.collect()}) and any(before.values())


def test_calibration_lowers_the_error(spark):
    tables_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    found = q.calibrate_forecast(spark, tables_dir)
    _, archive_rows, _ = q._at_places(spark, tables_dir, "test_calibration")
    observed = climate.latest_archive(archive_rows.where("temperature_2m_max is not null")).select("city", "latitude", "longitude", "date", "temperature_2m_max")
    last = found.agg(F.max("run_date")).first()[0]
    rows = found.where(F.col("run_date") > F.lit(last - 30 * DAY)).join(observed, ["city", "latitude", "longitude", "date"])
    n, raw, corrected = rows.agg(F.count("*"), *[F.avg(F.abs(F.col(c) - F.col("temperature_2m_max"))) for c in ("forecast_max", "corrected_max")]).first()
    assert n >= 300 and corrected <= 0.95 * raw
