"""Missing archive days and nearest dry places, against plain Python over invented rows."""

from __future__ import annotations

import datetime as dt
from math import asin, cos, radians, sin, sqrt

import numpy as np

from weatherloom.operators.dry_places import nearest_dry_place
from weatherloom.operators.refill import missing_stretches, refill_calls
from weatherloom.schemas import RAW_ARCHIVE_SCHEMA

DAY, START = dt.timedelta(days=1), dt.date(2023, 1, 1)
DAYS = "city string, latitude double, longitude double, date date, rain double"


def test_stretches_hold_every_missing_day_and_no_other(spark):
    pick, landed, as_of = np.random.default_rng(5), dt.datetime(2023, 3, 1), START + 40 * DAY
    rows, complete = [], {"Bree": {}, "Dale": {}, "New": {}}
    for k in range(160):
        city, day, rain = ("Bree", "Dale")[k % 2], START + int(pick.integers(-3, 45)) * DAY, None if pick.random() < 0.2 else 1.0
        rows += [(city, 1.0, 2.0, day, None, None, rain, 0.0, 0.0, 9.0, landed.date(), landed, "a.csv", k)] * (1 + k % 3 // 2)
        complete[city][day] = rain is not None  # the last row counts
    archive = spark.createDataFrame(rows, RAW_ARCHIVE_SCHEMA)
    places = spark.createDataFrame([(c, 1.0, 2.0) for c in complete] + [("Bree", 1.0, 2.0)], "city string, place_latitude double, place_longitude double")
    stretches = missing_stretches(places, archive, as_of)
    found = {c: [] for c in complete}
    for r in stretches.orderBy("city", "start_date").collect():
        assert r.days == (r.end_date - r.start_date).days + 1 and (not found[r.city] or r.start_date > found[r.city][-1] + DAY)
        found[r.city] += [r.start_date + k * DAY for k in range(r.days)]
    period = [START + k * DAY for k in range(41)]
    assert found == {c: [d for d in period if not held.get(d)] for c, held in complete.items()}
    calls = refill_calls(stretches.where("city = 'New'")).collect()
    sent = {r.param: r.value for r in calls}
    assert len(calls) == 6 and (sent["latitude"], sent["start_date"], sent["end_date"]) == ("1.0", "2023-01-01", "2023-02-10")
    assert missing_stretches(places, archive, dt.date(2020, 5, 1)).count() == 0


def kilometres(a, b) -> float:
    north, east = radians(b[1] - a[1]), radians(b[2] - a[2])
    return round(2 * 6371 * asin(sqrt(min(1.0, sin(north / 2) ** 2 + cos(radians(a[1])) * cos(radians(b[1])) * sin(east / 2) ** 2))), 3)


def test_nearest_dry_place_equals_all_pairs(spark):
    pick = np.random.default_rng(4)
    places = [(f"City {k % 20}", float(pick.uniform(-90, 90)), float(pick.uniform(-180, 180))) for k in range(60)]
    places += [("Pole", 90.0, 0.0), ("Pole", 89.9, 180.0), ("East", 0.0, 179.999), ("West", 0.0, -179.999), ("Ä", 0.0, 1.0), ("Z", 0.0, -1.0), ("Mid", 0.0, 0.0)]
    rain = {(p, START + d * DAY): float(pick.choice([0.0, 0.999, 1.0, 7.5])) for p in places for d in range(3)}
    rain |= {(p, START): 0.0 if p[0] in "ÄZ" else 2.0 for p in places}  # few dry places, two of them as near to Mid
    rain |= {(p, START + 3 * DAY): 1.0 for p in places[:4]}  # a day without a dry place
    found = nearest_dry_place(spark.createDataFrame([(*p, d, r) for (p, d), r in rain.items()], DAYS)).collect()
    expected = []
    for (p, day), amount in rain.items():
        if amount >= 1:
            near = min(((kilometres(p, o), o[0].encode(), *o) for (o, d), r in rain.items() if d == day and r < 1), default=None)
            expected.append((*p, day, amount, *(near[2:] if near else (None,) * 3), near and near[0]))
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected))
    assert nearest_dry_place(spark.createDataFrame([], DAYS)).count() == 0
