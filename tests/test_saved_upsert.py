"""Saved tables of latest values, and the dimension, under repeated and reordered batches."""

from __future__ import annotations

import datetime as dt
from itertools import permutations

from weatherloom.plans.jobs import save_dimension, upsert_into_store
from weatherloom.schemas import RAW_FORECAST_SCHEMA
from weatherloom.sources.versioned import TableStore


def landed(spark, day: int, temps: list[float | None]):
    run = dt.date(2026, 2, day)
    rows = [("Bree", 1.0, 2.0, dt.datetime(2026, 2, 5, hour), 1, 0.0, t, 5, run, dt.datetime(2026, 2, day, 6), f"{day}.csv", hour + 1)
            for hour, t in enumerate(temps)]
    return spark.createDataFrame(rows, RAW_FORECAST_SCHEMA)


def test_upsert_gives_the_same_table_for_any_order_of_batches(spark, scratch):
    files = [landed(spark, 1, [1.0, 2.0, 3.0]), landed(spark, 2, [10.0, None]), landed(spark, 3, [20.0])]
    for n, order in enumerate(permutations(range(3))):
        store = TableStore(spark, f"{scratch}/{n}")
        for k in (*order, order[0]):
            table = upsert_into_store(store, "forecast", files[k])
        got = [(r["time"].hour, r["temperature_2m"], r["run_date"].day) for r in table.orderBy("time").collect()]
        assert got == [(0, 20.0, 3), (1, None, 2), (2, 3.0, 1)], order
        assert store.versions("forecast_latest") == [1, 2, 3, 4]


def test_dimension_is_saved_only_when_it_gains_members(spark, scratch):
    store = TableStore(spark, scratch)
    cities = spark.createDataFrame([("Bree",), ("Dale",)], "city string")
    seed = spark.createDataFrame([(4, "Bree")], "city_id long, city string")
    for _ in range(2):
        assert {tuple(r) for r in save_dimension(store, cities, seed).collect()} == {(4, "Bree"), (5, "Dale")}
    assert store.versions("dim_ville") == [1]
