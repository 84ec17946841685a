"""Fetch jobs: which calls are made, and what is kept of each.  Responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import io
import json
import urllib.error
import urllib.request

import pytest

from weatherloom.plans import fetching
from weatherloom.sources.fetch import HttpTransport


@pytest.fixture()
def answer():
    """A transport that refuses calls for one place."""
    return lambda url: (503, "busy", None) if "latitude=2.0" in url else (200, f"body of {url}", None)


@pytest.fixture()
def geocode(spark):
    def body(lat):
        return json.dumps({"results": [{"name": "Bree", "latitude": lat, "longitude": 5.0}]})

    rows = [(n, place, "Bree", dt.date(2026, 2, day), dt.datetime(2026, 2, day, 6), 200, body(float(place)))
            for n, (place, day) in enumerate([(1, 1), (1, 2), (1, 3), (2, 1), (2, 2)])]
    return spark.createDataFrame(rows, "request_id long, location_id long, city string, run_date date, requested_at timestamp_ntz, status int, body string")


def test_forecast_is_fetched_once_for_each_location(geocode, answer):
    got = {r["location_id"]: r for r in fetching.forecast_fetch(geocode, answer).collect()}
    assert len(got) == 2 and fetching.forecast_fetch(geocode, answer).count() == 2
    assert got[1]["status"] == 200 and got[1]["body"] == f"body of {got[1]['url']}"
    assert (got[2]["status"], got[2]["body"], got[2]["error"]) == (503, "busy", None)


def test_archive_is_fetched_up_to_every_run_date(geocode, answer):
    fetched = fetching.archive_fetch(geocode, answer, calls_per_task=2)
    rows = fetched.collect()
    assert len(rows) == 5 and all(f"end_date={r['run_date']}" in r["url"] for r in rows)
    assert fetched.rdd.getNumPartitions() == 3


@pytest.mark.parametrize(("outcome", "expected"), [
    (io.BytesIO(b"{}"), (200, "{}", None)),
    (urllib.error.HTTPError("u", 429, "slow down", {}, io.BytesIO(b"later")), (429, "later", None)),
    (TimeoutError("timed out"), (None, None, "TimeoutError: timed out")),
])
def test_http_errors_and_timeouts_become_data(monkeypatch, outcome, expected):
    def urlopen(url, timeout):
        assert timeout == 10.0
        if isinstance(outcome, Exception):
            raise outcome
        outcome.status = 200
        return outcome

    class Body(io.BytesIO):
        status = 200

    if isinstance(outcome, io.BytesIO):
        outcome = Body(outcome.getvalue())
    monkeypatch.setattr(urllib.request, "urlopen", urlopen)
    assert HttpTransport()("https://example.org") == expected
