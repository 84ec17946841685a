"""Versioned tables, CSV binding by header, the landing layout and batch scans."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from weatherloom.schemas import CURRENT_SCHEMA, RAW_FORECAST_SCHEMA
from weatherloom.sources.csv_tables import read_csv_by_header
from weatherloom.sources.raw import clean_raw
from weatherloom.sources.versioned import TableStore, write_csv

DAY = dt.date(2026, 2, 2)


def test_versions_are_new_folders_and_readers_see_the_latest(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("t")
    df, present = store.load_or_empty("t", CURRENT_SCHEMA)
    assert not present and df.count() == 0 and df.columns == [f.name for f in CURRENT_SCHEMA.fields]
    v1 = store.publish(spark.createDataFrame([(1,)], "x int"), "t")
    v2 = store.publish(spark.createDataFrame([(2,), (3,)], "x int"), "t", csv_export=True)
    assert (v1, v2) == (1, 2)
    assert sorted(r["x"] for r in store.read("t").collect()) == [2, 3]
    assert [r["x"] for r in store.read("t", 1).collect()] == [1]
    os.makedirs(f"{scratch}/t/v000000000003_deadbeef")  # an unfinished write: no _SUCCESS marker
    assert store.latest_version("t") == 2
    assert os.path.basename(store.version_path("t")).startswith("v000000000002_")


def test_csv_binds_columns_by_header_name(spark, scratch):
    rows = [("  Spaced  ", 1.5, 2.0, 3, None, 0.0, 0.0, 10), ("NA", -1.0, 2.0, None, 1.0, None, 0.0, None),
            ('Quote "q", comma', 0.0001, 1e7, 1, 2.0, 3.0, 4.0, 5)]
    df = spark.createDataFrame(rows, CURRENT_SCHEMA)
    write_csv(df.limit(1), f"{scratch}/t/a")
    write_csv(df.select(*reversed(df.columns)), f"{scratch}/t/b")
    back = read_csv_by_header(spark, f"{scratch}/t", CURRENT_SCHEMA)
    assert back.schema == CURRENT_SCHEMA
    got = back.exceptAll(df.unionByName(df.limit(1)))
    assert got.isEmpty() and back.count() == 4
    assert {r["city"] for r in back.collect()} == {"  Spaced  ", "NA", 'Quote "q", comma'}


@pytest.mark.parametrize("change", ["missing", "unknown"])
def test_csv_header_mismatch_is_an_error(spark, scratch, change):
    df = spark.createDataFrame([("Bree", 1.0, 2.0, 3, 4.0, 0.0, 0.0, 10)], CURRENT_SCHEMA)
    bad = df.drop("rain") if change == "missing" else df.withColumn("humidity", df["cloud_cover"])
    write_csv(df, f"{scratch}/t/good")
    write_csv(bad, f"{scratch}/t/bad")
    with pytest.raises(ValueError, match="header"):
        read_csv_by_header(spark, f"{scratch}/t", CURRENT_SCHEMA).collect()


def forecast_file(spark, city, ingested_hour, temps, run_date=DAY):
    at = dt.datetime(2026, 2, 2, ingested_hour)
    rows = [(city, 1.0, 2.0, dt.datetime(2026, 2, 2, i), 1, 0.0, t, 5, run_date, at, f"raw/{city}.csv", i + 1)
            for i, t in enumerate(temps)]
    return clean_raw(spark.createDataFrame(rows, RAW_FORECAST_SCHEMA), "forecast")


def test_csv_fields_may_hold_line_breaks(spark, scratch):
    rows = [("Two\nlines", 1.0, 2.0, 3, 4.0, 0.0, 0.0, 10), ("One", 1.0, 2.0, 3, 4.0, 0.0, 0.0, 10)]
    write_csv(spark.createDataFrame(rows, CURRENT_SCHEMA).coalesce(1), f"{scratch}/t")
    back = read_csv_by_header(spark, f"{scratch}/t", CURRENT_SCHEMA, file_order=True).collect()
    assert [(r["city"], r["line"]) for r in sorted(back, key=lambda r: r["line"])] == [("Two\nlines", 1), ("One", 2)]
