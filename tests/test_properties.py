"""Property tests: history folds against a plain-Python brute force on random landed rows."""

from __future__ import annotations

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from weatherloom.plans.history import merge_forecast_history
from weatherloom.schemas import FORECAST, RAW_FORECAST_SCHEMA
from weatherloom.sources.raw import clean_raw

DAY = dt.date(2026, 2, 2)
temps = st.sampled_from([1.5, -0.0, 0.0, float("nan"), None, 2.5])
row = st.tuples(
    st.sampled_from(["Bree", "bree", "Bree "]),  # exact-string cities
    st.integers(0, 5),  # hour
    temps,
    st.sampled_from([0, 3, None]),  # weather code
    st.integers(0, 3),  # run-date offset
    st.integers(0, 2),  # landing hour
)


def norm(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return None
    return 0.0 if v == 0 else v


def landed(rows):
    """Landed lines; a line number is unique within its file, so equal positions mean copies."""
    out = []
    for line, (city, hour, temp, code, day, landing) in enumerate(rows, start=1):
        run_date = DAY + dt.timedelta(days=day)
        source = f"raw/forecast/{run_date}/forecast_meteo_{city}.csv"
        ingested = dt.datetime(run_date.year, run_date.month, run_date.day, 8 + landing)
        out.append((city, 1.0, 2.0, dt.datetime(2026, 2, 2, hour), code, 0.0, temp, 10, run_date, ingested, source, line))
    return out


def brute_force(rows):
    """Keep, per group of equal readings with time left out, the time of its last row in file order."""
    best = {}
    for r in rows:
        city, lat, lon, time, code, rain, temp, cloud, run_date, ingested, source, line = r
        key = (city, lat, lon, code, norm(rain), norm(temp), cloud)
        pos = (run_date, ingested, source, line)
        if key not in best or pos > best[key][0]:
            best[key] = (pos, time)
    return [(k[0], k[3], k[5], t) for k, (_, t) in best.items()]


def result(df):
    return [(r["city"], r["weather_code"], r["temperature_2m"], r["time"]) for r in df.select(*FORECAST.columns).collect()]


def key_sort(rows):
    return sorted(rows, key=lambda t: tuple((x is None, x if x is not None else 0) if not isinstance(x, str) else (False, x) for x in t))


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(row, min_size=1, max_size=25), split=st.integers(0, 25), copies=st.booleans())
def test_forecast_fold_matches_brute_force_in_any_batching(spark, rows, split, copies):
    data = landed(rows)
    if copies:
        data = data + data[: len(data) // 2]  # whole lines landed twice
    raw = clean_raw(spark.createDataFrame(data, RAW_FORECAST_SCHEMA), "forecast")
    expected = key_sort(brute_force(data))
    assert key_sort(result(merge_forecast_history(raw))) == expected
    head, tail = data[:split], data[split:]
    parts = [clean_raw(spark.createDataFrame(p, RAW_FORECAST_SCHEMA), "forecast") for p in (tail, head) if p]
    history = None
    for part in parts:
        history = merge_forecast_history(part, history)
    assert key_sort(result(history)) == expected
