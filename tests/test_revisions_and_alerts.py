"""Archive versions and rain alerts: any batching of landed files gives what plain Python gives."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from weatherloom.operators.dedup import upsert_latest
from weatherloom.plans import jobs, revisions
from weatherloom.schemas import ARCHIVE, RAW_ARCHIVE_SCHEMA, RAW_FORECAST_SCHEMA
from weatherloom.sources.raw import clean_raw
from weatherloom.sources.versioned import TableStore
from weatherloom.streaming import alerts

START = dt.datetime(2026, 2, 2)
HOUR = dt.timedelta(hours=1)


def landed_archive(spark):
    """Invented archive files of two places; some land days late, some repeat values, one is loaded twice."""
    pick = np.random.default_rng(4)
    rows = []
    for k in range(24):
        at, run = START + k * HOUR, (START + dt.timedelta(days=int(k // 2 - pick.integers(0, 4)))).date()
        for line in range(3):
            value = [None, float("nan"), 1.0, 2.0][pick.integers(0, 4)]
            rows.append((f"City {k % 2}", 1.0, -0.0, dt.date(2026, 1, line + 1), None, START, value, 0.0, 1.0, 2.0, run, at, f"{k % 5}.csv", line))
    return clean_raw(spark.createDataFrame(rows + rows[6:9], RAW_ARCHIVE_SCHEMA), "archive").cache()


@pytest.mark.parametrize("cuts", [[24], [5, 6, 17, 24]])
def test_any_past_state_can_be_restored(spark, scratch, cuts, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_AFTER", 3)
    rows, store, before = landed_archive(spark), TableStore(spark, scratch), 0
    until = lambda k: F.col("ingested_at") < F.lit(START + k * HOUR).cast("timestamp_ntz")
    for cut in cuts:
        revisions.merge_revisions(store, rows.where(until(cut) & ~until(before)))
        before = cut
    found = revisions.merge_revisions(store, rows.where(~until(9) & until(11))).collect()  # files that are applied again
    periods = {}
    for r in found:
        periods.setdefault((r.city, r.date), []).append((r.valid_from, r.valid_to, r.rain_sum))
    for own in periods.values():
        own.sort(key=lambda p: p[0])
        assert all(a[1] == b[0] and a[2] != b[2] for a, b in zip(own, own[1:])) and own[-1][1] is None
    for k in (1, 2, 7, 13, 20, 24):
        at = START + (k - 1) * HOUR
        then = sorted(tuple(r[c] for c in ARCHIVE.columns) for r in found if r.valid_from <= at and (r.valid_to is None or r.valid_to > at))
        state = upsert_latest(rows.where(until(k)), revisions.KEY, ARCHIVE.columns).select(*ARCHIVE.columns)
        assert repr(then) == repr(sorted(map(tuple, state.collect())))


def landed_forecasts(spark):
    """Invented forecast files of one hour's rain for two days, with late files for older run dates."""
    pick = np.random.default_rng(8)
    rows = []
    for k in range(30):
        at, run = START + (k - k % 3 // 2) * HOUR, (START + dt.timedelta(days=int(k // 3 - pick.integers(0, 3)))).date()
        for line in range(4):
            rain = [None, 0.4, 0.5, 0.6][pick.integers(0, 4)]
            rows.append((f"City {k % 2}", 1.004 + k % 3 / 1000, 2.0, START + dt.timedelta(days=line // 2, hours=line), 1, rain, 5.0, 5, run, at, f"{k}.csv", line))
    return rows + rows[8:12]


def brute_force(rows) -> list[tuple]:
    files: dict[tuple, dict] = {}
    for city, lat, lon, time, _, rain, *_, run, at, source, line in rows:
        files.setdefault((at, run, source), {}).setdefault((city, round(lat + 1e-9, 2), lon, time.date()), {})[line] = rain
    last, out = {}, []
    for at, run, source in sorted(files):
        for key, lines in files[at, run, source].items():
            values = [r for r in lines.values() if r is not None]
            order = (run, at, source)
            if values and (key not in last or order > last[key][0]):
                now = round(sum(values), 1)
                if key in last and (now >= 1) != (last[key][1] >= 1):
                    out.append((*key, source, at, run, last[key][1], now))
                last[key] = order, now
    return sorted(out)


@pytest.mark.parametrize("cuts", [[30], [4, 5, 11, 12, 30]])
def test_alerts_do_not_depend_on_batches(spark, scratch, cuts):
    rows, store, before = landed_forecasts(spark), TableStore(spark, scratch), START
    frame = clean_raw(spark.createDataFrame(rows, RAW_FORECAST_SCHEMA), "forecast")
    for version, cut in enumerate(cuts, 1):
        until = START + cut * HOUR
        part = frame.where((F.col("ingested_at") >= F.lit(before).cast("timestamp_ntz")) & (F.col("ingested_at") < F.lit(until).cast("timestamp_ntz")))
        alerts.take_in(store, part, version)
        alerts.take_in(store, part, version)  # a replay after a failure
        before = until
    found = spark.read.parquet(*store.parts(alerts.ALERTS))
    expected = brute_force(rows)
    assert sorted(map(tuple, found.collect())) == expected and len(expected) > 5


def test_alerts_follow_a_stream_of_files(spark, scratch):
    rows = landed_forecasts(spark)
    for k in range(3):  # each folder lands before the stream is started again
        part = [r for r in rows if START + 10 * k * HOUR <= r[9] < START + 10 * (k + 1) * HOUR]
        spark.createDataFrame(part, RAW_FORECAST_SCHEMA).coalesce(1).write.parquet(f"{scratch}/landing/{k}")
        found = alerts.stream_rain_alerts(spark, f"{scratch}/landing", TableStore(spark, f"{scratch}/store"), f"{scratch}/progress")
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_daily_rain_shuffles_lines_once(spark):
    rows = clean_raw(spark.createDataFrame(landed_forecasts(spark), RAW_FORECAST_SCHEMA), "forecast")
    assert alerts.daily_rain(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
