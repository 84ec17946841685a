"""History folds: keep-last without time, distinct rows, merge laws."""

from __future__ import annotations

import datetime as dt
import os

from weatherloom.operators.dedup import upsert_latest
from weatherloom.plans.history import merge_archive_history, merge_current_history, merge_forecast_history
from weatherloom.schemas import ARCHIVE, CURRENT, FORECAST, RAW_ARCHIVE_SCHEMA, RAW_CURRENT_SCHEMA, RAW_FORECAST_SCHEMA
from weatherloom.sources.raw import clean_raw, read_raw

DAY = dt.date(2026, 2, 2)


def hour(h: int, day: dt.date = DAY) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day, h)


def forecast_rows(spark, rows):
    """rows: (city, time, temperature, run_date, ingested_at, source_file, line); other readings fixed."""
    data = [
        (c, 1.0, 2.0, t, 3, 0.0, temp, 50, rd, ing, f, ln)
        for c, t, temp, rd, ing, f, ln in rows
    ]
    return clean_raw(spark.createDataFrame(data, RAW_FORECAST_SCHEMA), "forecast")


def times(df):
    return sorted((r["temperature_2m"], r["time"].hour) for r in df.collect())


def test_equal_readings_at_different_hours_collapse_to_the_last(spark):
    f = "raw/forecast/2026-02-02/forecast_meteo_Bree.csv"
    ing = hour(9)
    raw = forecast_rows(spark, [("Bree", hour(0), 10.0, DAY, ing, f, 1), ("Bree", hour(1), 11.0, DAY, ing, f, 2),
                                ("Bree", hour(2), 10.0, DAY, ing, f, 3)])
    assert times(merge_forecast_history(raw)) == [(10.0, 2), (11.0, 1)]


def test_revised_hour_stays_beside_the_old_one_unless_keyed_by_time(spark):
    old = forecast_rows(spark, [("Bree", hour(0), 10.0, DAY, hour(9), "a.csv", 1)])
    new = forecast_rows(spark, [("Bree", hour(0), 12.0, DAY + dt.timedelta(days=1), hour(9, DAY + dt.timedelta(days=1)), "b.csv", 1)])
    history = merge_forecast_history(new, merge_forecast_history(old))
    assert times(history) == [(10.0, 0), (12.0, 0)]
    upsert = upsert_latest(old.unionByName(new), ["city", "latitude", "longitude", "time"], FORECAST.columns)
    assert [r["temperature_2m"] for r in upsert.collect()] == [12.0]


def test_merge_order_outranks_time(spark):
    history = forecast_rows(spark, [("Bree", hour(9), 10.0, DAY, hour(9), "a.csv", 10)])
    batch = forecast_rows(spark, [("Bree", hour(3), 10.0, DAY + dt.timedelta(days=1), hour(10), "b.csv", 4)])
    assert times(merge_forecast_history(batch, merge_forecast_history(history))) == [(10.0, 3)]


def test_late_file_for_an_older_run_date_does_not_win(spark):
    newer = forecast_rows(spark, [("Bree", hour(5), 10.0, DAY + dt.timedelta(days=1), hour(9), "b.csv", 1)])
    late = forecast_rows(spark, [("Bree", hour(7), 10.0, DAY, hour(23, DAY + dt.timedelta(days=5)), "a.csv", 1)])
    assert times(merge_forecast_history(late, merge_forecast_history(newer))) == [(10.0, 5)]


def archive_rows(spark, values):
    data = [("Bree", 1.0, 2.0, DAY, None, None, rain, 0.0, 1.0, 2.0, DAY, hour(1), "a.csv", i + 1) for i, rain in enumerate(values)]
    return clean_raw(spark.createDataFrame(data, RAW_ARCHIVE_SCHEMA), "archive")


def test_identical_days_with_nulls_collapse_and_revisions_stay(spark):
    assert merge_archive_history(archive_rows(spark, [None, None])).count() == 1
    assert merge_archive_history(archive_rows(spark, [None, 1.5])).count() == 2


def test_nan_and_negative_zero_are_normalised(spark):
    history = merge_archive_history(archive_rows(spark, [float("nan"), None, -0.0, 0.0])).select(*ARCHIVE.columns)
    values = sorted((r["rain_sum"] is None, r["rain_sum"]) for r in history.collect())
    assert values == [(False, 0.0), (True, None)]
    assert str(history.where("rain_sum = 0").first()["rain_sum"]) == "0.0"


def same_rows(a, b) -> bool:
    """Equal as multisets, nulls equal to nulls."""
    return a.count() == b.count() and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_merging_twice_or_in_other_batches_changes_nothing(spark):
    path = f"{os.environ['TEST_DATA_DIR']}/sf0.001"
    for dataset, fold, cols in (
        ("forecast", merge_forecast_history, FORECAST.columns),
        ("archive", merge_archive_history, ARCHIVE.columns),
        ("current", merge_current_history, CURRENT.columns),
    ):
        raw = read_raw(spark, path, dataset)
        once = fold(raw)
        twice = fold(raw, once)
        late_first = fold(raw.where("run_date <= date'2026-02-20'"), fold(raw.where("run_date > date'2026-02-20'")))
        assert same_rows(twice.select(*cols), once.select(*cols))
        assert same_rows(late_first.select(*cols), once.select(*cols))
        assert once.count() <= raw.count()


def test_current_history_keeps_every_distinct_reading(spark):
    data = [("Bree", 1.0, 2.0, 3, t, 0.0, 0.0, 10, DAY, hour(1), f"c{i}.csv", 1) for i, t in enumerate([5.0, 6.0, 5.0])]
    raw = clean_raw(spark.createDataFrame(data, RAW_CURRENT_SCHEMA), "current")
    assert sorted(r["temperature_2m"] for r in merge_current_history(raw).collect()) == [5.0, 6.0]
