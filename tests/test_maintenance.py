"""Histories saved as change sets: small daily writes, compaction, and removal of old versions."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from weatherloom.plans import jobs
from weatherloom.plans.history import merge_forecast_history
from weatherloom.schemas import FORECAST, RAW_FORECAST_SCHEMA
from weatherloom.sources.raw import clean_raw
from weatherloom.sources.versioned import TableStore

NAME = jobs.HISTORY_TABLES["forecast"]


def day(spark, k: int, hours: int = 30):
    """Invented forecast rows of one run; every run repeats some readings of the runs before."""
    at = dt.datetime(2026, 2, 2) + dt.timedelta(days=k)
    rows = [(f"City {h % 3}", 1.0, 2.0, at + dt.timedelta(hours=h), 1, 0.0, float((h + k) % max(40, hours)), 5, at.date(), at, f"raw/{k}.csv", h + 1) for h in range(hours)]
    return clean_raw(spark.createDataFrame(rows, RAW_FORECAST_SCHEMA), "forecast")


def rows_of(history) -> list[tuple]:
    return sorted(map(tuple, history.select(*FORECAST.columns).collect()))


def folded(spark, days: int) -> list[tuple]:
    landed = day(spark, 0)
    for k in range(1, days):
        landed = landed.union(day(spark, k))
    return rows_of(merge_forecast_history(landed))


def size(path: str) -> int:
    return sum(os.path.getsize(os.path.join(folder, f)) for folder, _, files in os.walk(path.removeprefix("file:")) for f in files)


def test_a_merge_writes_no_more_than_its_batch(spark, scratch):
    store = TableStore(spark, scratch)
    jobs.merge_into_store(store, "forecast", day(spark, 0, 20_000))
    history = jobs.merge_into_store(store, "forecast", day(spark, 1, 3))
    whole, change = store.parts(NAME)
    assert size(change) < size(whole) / 5 and spark.read.parquet(change).count() == 3
    assert rows_of(history) == rows_of(merge_forecast_history(day(spark, 0, 20_000).union(day(spark, 1, 3))))


def test_change_sets_are_folded_and_compacted(spark, scratch, monkeypatch):
    monkeypatch.setattr(jobs, "COMPACT_AFTER", 3)
    store = TableStore(spark, scratch)
    for k in range(5):
        assert rows_of(jobs.merge_into_store(store, "forecast", day(spark, k), version=k + 1)) == folded(spark, k + 1)
    assert len(store.parts(NAME)) == 2  # the fourth version was written whole
    jobs.merge_into_store(store, "forecast", day(spark, 2), version=3)  # a replay
    assert rows_of(jobs.load_history(store, FORECAST)) == folded(spark, 5)
    assert rows_of(jobs.load_history(store, FORECAST, below=4)) == folded(spark, 3)


@pytest.mark.parametrize("own", [True, False])
def test_maintenance_keeps_the_newest_versions_whole(spark, scratch, own):
    store = TableStore(spark, scratch)
    for k in range(5):
        jobs.merge_into_store(store, "forecast", day(spark, k), version=k + 1)
    written = store.parts(NAME)
    store = store if own else TableStore(spark, scratch)  # a later run: it deletes nothing that it did not write
    left = jobs.maintain_history(store, "forecast", keep=3)
    assert store.versions(NAME) == [3, 4, 5]
    assert [os.path.exists(p) for p in written[:3]] == [not own] * 3 and (set(left) == set() if own else set(left) == set(written[:2]))
    for version in (3, 4, 5):
        assert rows_of(jobs.load_history(store, FORECAST, below=version + 1)) == folded(spark, version)
    before = store.parts(NAME)
    assert jobs.maintain_history(store, "forecast", keep=3) == [] and store.parts(NAME) == before
    assert rows_of(jobs.merge_into_store(store, "forecast", day(spark, 5))) == folded(spark, 6)


def test_an_interruption_leaves_every_kept_version_readable(spark, scratch, monkeypatch):
    store = TableStore(spark, scratch)
    for k in range(5):
        jobs.merge_into_store(store, "forecast", day(spark, k), version=k + 1)
    with monkeypatch.context() as broken:
        broken.setattr(TableStore, "_retire", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.maintain_history(store, "forecast", keep=2)
    assert store.versions(NAME) == [1, 2, 3, 4, 5]
    jobs.maintain_history(store, "forecast", keep=2)
    assert [rows_of(jobs.load_history(store, FORECAST, below=v + 1)) for v in store.versions(NAME)] == [folded(spark, 4), folded(spark, 5)]


def test_an_incomplete_version_cannot_become_the_oldest(spark, scratch):
    store = TableStore(spark, scratch)
    for k in range(3):
        jobs.merge_into_store(store, "forecast", day(spark, k, 3))
    with pytest.raises(ValueError, match="compact"):
        store.keep_latest(NAME, 1)


def test_compaction_folds_in_many_tasks(spark, scratch, monkeypatch):
    store, written = TableStore(spark, scratch), []
    for k in range(3):
        jobs.merge_into_store(store, "forecast", day(spark, k), version=k + 1)
    publish = store.publish
    monkeypatch.setattr(store, "publish", lambda df, *args, **kw: written.append(df) or publish(df, *args, **kw))
    jobs.maintain_history(store, "forecast", keep=1)
    plan = written[0]._jdf.queryExecution().executedPlan().toString()
    assert "Coalesce" not in plan and "Exchange SinglePartition" in plan, plan
    assert len(store.parts(NAME)) == 1 and rows_of(jobs.load_history(store, FORECAST)) == folded(spark, 3)
