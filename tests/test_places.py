"""Places behind drifting coordinates, against a comparison of all pairs."""

from __future__ import annotations

import datetime as dt
import itertools

import numpy as np

from weatherloom.operators.places import at_places, positions, resolve_places

START = dt.datetime(2026, 2, 2)


def brute_force(rows) -> list[tuple]:
    first: dict[tuple, dt.datetime] = {}
    for city, lat, lon, at in rows:
        if np.isfinite(lat) and np.isfinite(lon):
            key = city, lat + 0.0, lon + 0.0
            first[key] = min(at, first.get(key, at))
    units = {p: (round(p[1] * 100_000), round(p[2] * 100_000)) for p in first}
    group = {p: p for p in first}

    def top(p):
        while group[p] != p:
            p = group[p]
        return p

    for p, q in itertools.combinations(first, 2):
        across = abs(units[p][1] - units[q][1]) % 36_000_000
        if p[0] == q[0] and abs(units[p][0] - units[q][0]) <= 100 and min(across, 36_000_000 - across) <= 100:
            group[top(p)] = top(q)
    members: dict[tuple, list] = {}
    for p in first:
        members.setdefault(top(p), []).append(p)
    places = {g: min((first[p], *p[1:]) for p in own)[1:] for g, own in members.items()}
    return sorted((*p, *places[top(p)], len(members[top(p)])) for p in first)


def landed(seed: int, n: int, spread: float) -> list[tuple]:
    pick = np.random.default_rng(seed)
    centres = [(10.0, 180.0), (10.0, -179.9995), (-20.12345, 0.0), (-20.1229, 0.0005), (45.0, 7.0)]
    rows = []
    for k in range(n):
        lat, lon = centres[pick.integers(0, len(centres))]
        lon = lon + round(pick.normal() * spread, 5)
        rows.append((f"Bree{k % 2}", round(lat + pick.normal() * spread, 5), (lon + 180) % 360 - 180 if abs(lon) > 180 else lon, START + dt.timedelta(hours=int(pick.integers(0, 50)))))
    return rows


def check(spark, rows):
    frame = spark.createDataFrame(rows, "city string, latitude double, longitude double, ingested_at timestamp_ntz").repartition(3)
    from weatherloom.functions.cleaning import clean_doubles

    found = resolve_places(positions([clean_doubles(frame), clean_doubles(frame.limit(5))]))
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_places_equal_all_pairs(spark):
    odd = [("Bree0", float("nan"), 1.0, START), ("Bree0", 0.0, -0.0, START), ("Bree0", -0.0, 0.0, START), ("bree0", 0.0, 0.0, START), ("Bree0 ", 0.0, 0.0, START)]
    check(spark, landed(1, 250, 0.0012) + odd)
    check(spark, landed(2, 300, 0.0003))  # dense cells


def test_a_long_chain_is_one_place(spark):
    check(spark, [("Dale", 1.0 + k / 1000, 2.0 - k / 1000, START - dt.timedelta(hours=k)) for k in range(60)])


def test_rows_move_to_their_place(spark):
    rows = [("Dale", 1.00001, 2.0, START + dt.timedelta(hours=1)), ("Dale", 1.0, 2.0, START)]
    frame = spark.createDataFrame(rows, "city string, latitude double, longitude double, ingested_at timestamp_ntz")
    moved = at_places(frame, resolve_places(positions([frame])))
    assert moved.columns == frame.columns and {tuple(r)[:3] for r in moved.collect()} == {("Dale", 1.0, 2.0)}
    assert resolve_places(positions([frame.limit(0)])).count() == 0
