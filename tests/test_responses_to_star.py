"""The whole way from API responses to medians, against pandas over the SQL results of its parts."""

from __future__ import annotations

import os

import duckdb
import pandas as pd
import pytest

from weatherloom.operators.payloads import is_json
from weatherloom.plans import queries as q
from weatherloom.plans.jobs import load_history

SQL = os.path.dirname(q.__file__)


def rows(frame) -> list[tuple]:
    return sorted(map(tuple, frame.collect()), key=repr)


def expected_medians(tables_dir: str) -> dict[int, tuple]:
    con = duckdb.connect()
    for name in ("geocode_responses", "archive_responses", "forecast_responses", "dim_ville"):
        con.sql(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    part = lambda name: con.sql(open(f"{SQL}/{name}.sql").read()).df()
    last = lambda df, keys: df.sort_values(["requested_at", "request_id"]).drop_duplicates(keys, keep="last")
    asked = lambda call: last(con.sql(f"SELECT request_id, location_id, run_date, requested_at, city FROM {call}_responses").df(), ["location_id", "run_date"])
    status = part("extraction_status")
    pairs = last(status[status.ok][["location_id", "run_date"]].merge(asked("geocode")), ["run_date", "city"])[["location_id", "run_date"]]
    hours = part("forecast_hours")
    hours["line"] = hours.groupby("request_id").time.rank()
    landed = hours.merge(pairs.merge(asked("forecast"))[["request_id", "run_date"]], on="request_id", suffixes=("_", ""))
    keys = ["city", "latitude", "longitude", "weather_code", "rain", "temperature_2m", "cloud_cover"]
    history = landed.sort_values(["run_date", "line"]).drop_duplicates(keys, keep="last")
    archive = part("archive_days").merge(pairs.merge(asked("archive"))[["request_id"]], on="request_id")
    dim = dict(con.sql("SELECT city, city_id FROM dim_ville").fetchall())
    top = max(dim.values())
    dim |= {city: top + k for k, city in enumerate(sorted(set(archive.city) - set(dim)), 1)}
    history["city_id"] = history.city.map(dim)
    medians = history.dropna(subset="city_id").groupby("city_id")[["temperature_2m", "rain", "weather_code"]].median()
    return {int(k): tuple(None if pd.isna(x) else round(float(x), 6) for x in v) for k, v in zip(medians.index, medians.to_numpy())}


@pytest.mark.parametrize("body, valid", [
    ('{"a":1}', True), ('{"a":1,"a":2} \n', True), ("[1]", True), ('{"a":"é \\u00e9"}', True), ("null", True),
    ("{'a':1}", False), ('{"a":"x\ny"}', False), ('{"a":[1]}] text', False), ('{"a":1} {"b":2}', False),
    ('{"a":NaN}', False), ('{"a":1,}', False), ('{"a":[1,2', False), ("", False), ("<html>", False), (None, False),
])
def test_only_one_whole_json_value_is_valid(spark, body, valid):
    assert spark.createDataFrame([(body,)], "body string").select(is_json("body")).first()[0] is valid
