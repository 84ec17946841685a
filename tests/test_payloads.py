"""API payload classification and flattening on hand-made responses.

All bodies below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from weatherloom.operators import payloads

DAY = dt.date(2026, 2, 2)
AT = dt.datetime(2026, 2, 2, 9)
GEO_SCHEMA = "request_id bigint, location_id bigint, city string, run_date date, requested_at timestamp_ntz, status int, body string"
RESP_SCHEMA = (
    "request_id bigint, location_id bigint, city string, latitude double, longitude double, "
    "run_date date, requested_at timestamp_ntz, status int, body string"
)


def daily(n=2, **drop):
    d = {
        "time": ["2026-01-01", "2026-01-02"][:n], "sunrise": ["2026-01-01T07:01", "2026-01-02T07:02"][:n],
        "sunset": ["2026-01-01T17:01", "2026-01-02T17:02"][:n], "rain_sum": [0.0, None][:n],
        "snowfall_sum": [0.0, 0.0][:n], "temperature_2m_min": [1.0, 2.0][:n], "temperature_2m_max": [5.0, 6.0][:n],
        "wind_speed_10m_max": [1.0, 1.0][:n],
    }
    for k in drop:
        d.pop(k)
    return json.dumps({"latitude": 1.0, "daily": d})


def forecast(hours=3, current=True, **drop):
    h = {
        "time": [f"2026-02-02T{i:02d}:00" for i in range(hours)], "rain": [0.0] * hours,
        "temperature_2m": [10.0 + i for i in range(hours)], "cloud_cover": [50] * hours,
        "weather_code": [3] * hours, "showers": [0.0] * hours,
    }
    for k in drop:
        h.pop(k)
    body = {"hourly": h}
    if current:
        body["current"] = {"time": "2026-02-02T09:45", "weather_code": 80, "temperature_2m": None,
                           "rain": 1.0, "snowfall": 0.0, "cloud_cover": 17}
    return json.dumps(body)


def geo_frame(spark, bodies):
    return spark.createDataFrame([(i, 100 + i, "Bree", DAY, AT, s, b) for i, (s, b) in enumerate(bodies)], GEO_SCHEMA)


def resp_frame(spark, bodies):
    return spark.createDataFrame([(i, 100 + i, "Bree", 1.0, 2.0, DAY, AT, s, b) for i, (s, b) in enumerate(bodies)], RESP_SCHEMA)


def classes(spark, call, frame):
    out = payloads.extract_status({call: frame}).orderBy("request_id").collect()
    return [r["error_kind"] for r in out]


def test_geocode_classes(spark):
    good = json.dumps({"results": [{"name": "Bree", "latitude": 1.5, "longitude": None}, {"name": "x"}]})
    frame = geo_frame(spark, [
        (200, good), (500, good), (200, "<html>oops</html>"), (None, None), (200, '{"results": [{"name"'),
        (200, "{}"), (200, json.dumps({"results": [{"name": "Bree", "latitude": 1.0}]})),
        (200, json.dumps({"results": []})), (429, '{"reason": "slow down"}'),
    ])
    assert classes(spark, "geocode", frame) == [
        None, "network_api", "network_api", "network_api", "network_api",
        "missing_field", "missing_field", "other", "network_api",
    ]
    first = payloads.geocode_first_match(frame).collect()
    assert [(r["request_id"], r["matched_name"], r["latitude"], r["longitude"]) for r in first] == [(0, "Bree", 1.5, None)]


def test_archive_classes_and_unnest(spark):
    frame = resp_frame(spark, [
        (200, daily()), (200, daily(rain_sum=True)), (200, json.dumps({"daily": {"time": ["a", "b"], "sunrise": ["x"],
         "sunset": [], "rain_sum": [], "snowfall_sum": [], "temperature_2m_min": [], "temperature_2m_max": []}})),
        (502, json.dumps({"error": True})), (200, json.dumps({"daily": None})), (200, json.dumps({"hourly": {}})),
    ])
    assert classes(spark, "archive", frame) == [None, "missing_field", "other", "network_api", "other", "missing_field"]
    rows = payloads.unnest_archive(frame).orderBy("date").collect()
    assert [(r["request_id"], str(r["date"]), r["sunrise"].hour, r["rain_sum"]) for r in rows] == [
        (0, "2026-01-01", 7, 0.0), (0, "2026-01-02", 7, None)
    ]


def test_forecast_classes_unnest_and_current(spark):
    frame = resp_frame(spark, [
        (200, forecast()), (200, forecast(rain=True)), (200, forecast(current=False)),
        (200, json.dumps({"hourly": {"time": ["2026-02-02T00:00"], "weather_code": [1, 2], "rain": [0.0],
                                     "temperature_2m": [1.0], "cloud_cover": [1]}, "current": {}})),
        (500, None),
    ])
    assert classes(spark, "forecast", frame) == [None, "missing_field", "missing_field", "missing_field", "network_api"]
    hours = payloads.unnest_forecast(frame).collect()
    assert sorted({r["request_id"] for r in hours}) == [0, 2]
    assert len([r for r in hours if r["request_id"] == 0]) == 3
    current = {r["request_id"]: r for r in payloads.flatten_current(frame).collect()}
    assert set(current) == {0, 1}
    assert current[0]["weather_code"] == 80 and current[0]["temperature_2m"] is None


def test_quarantine_keeps_bodies(spark):
    frame = geo_frame(spark, [(200, "{}"), (200, json.dumps({"results": [{"name": "a", "latitude": 1, "longitude": 2}]}))])
    q = payloads.quarantine({"geocode": frame}).collect()
    assert [(r["request_id"], r["error_kind"], r["body"]) for r in q] == [(0, "missing_field", "{}")]


def test_json_without_the_needed_keys_is_not_a_broken_response(spark):
    bodies = [(200, b) for b in ("[]", "null", '"text"', "7", "{}", "", None, "{", "<html>")]
    expected = ["missing_field"] * 5 + ["network_api"] * 4
    complete = {"geocode": '{"results": []}', "archive": daily(), "forecast": forecast()}
    for call, frame in (("geocode", geo_frame), ("archive", resp_frame), ("forecast", resp_frame)):
        assert classes(spark, call, frame(spark, [*bodies, (200, complete[call] + " trailing")])) == [*expected, "network_api"]
