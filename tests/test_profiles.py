"""Profiles: statistics, histograms and densities against NumPy and worked examples."""

from __future__ import annotations

import math
import os

import numpy as np
from pyspark.sql import functions as F

from weatherloom.operators import profiles
from weatherloom.plans import queries


def long_of(spark, groups: dict[str, list]):
    rows = [(g, "m", float(v) if v is not None else None) for g, vs in groups.items() for v in vs]
    return spark.createDataFrame(rows, "city string, measure string, value double").where("value IS NOT NULL")


def test_describe_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,)], "x double")
    row = profiles.describe_tables({"t": (df, ["x"])}).first()
    assert row["count"] == 4 and row["mean"] == 4.0
    assert math.isclose(row["std"], 4.082483, rel_tol=1e-6)
    assert (row["q25"], row["q50"], row["q75"]) == (1.75, 2.5, 4.75)


def test_describe_empty_and_single(spark):
    df = spark.createDataFrame([(None, 1.0), (None, None)], "x double, y double")
    rows = {r["column_name"]: r for r in profiles.describe_tables({"t": (df, ["x", "y"])}).collect()}
    assert rows["x"]["count"] == 0 and rows["x"]["mean"] is None and rows["x"]["q50"] is None
    assert rows["y"]["count"] == 1 and rows["y"]["std"] is None and rows["y"]["q75"] == 1.0


def test_describe_agrees_with_numpy_over_many_ranges(spark):
    columns = {"x": [float(k * 7919 % 613) for k in range(2_000)], "y": [0.0] * 1_500 + [float(k) for k in range(500)]}
    df = spark.createDataFrame(list(zip(*columns.values())), "x double, y double")
    for row in profiles.describe_tables({"t": (df, ["x", "y"])}).collect():
        values = np.array(columns[row["column_name"]])
        expected = [len(values), values.mean(), values.std(ddof=1), values.min(), *np.percentile(values, [25, 50, 75]), values.max()]
        assert np.allclose([row[c] for c in ("count", "mean", "std", "min", "q25", "q50", "q75", "max")], expected, rtol=1e-12)


def test_histogram_example_and_constant_group(spark):
    long = long_of(spark, {"a": [1, 2, 3, 10], "c": [3, 3, 3]})
    rows = {(r["city"], r["bin"]): (r["lo"], r["hi"], r["count"]) for r in profiles.grouped_histogram(long, ["city", "measure"]).collect()}
    assert rows[("a", 0)] == (1.0, 4.0, 3) and rows[("a", 1)] == (4.0, 7.0, 0) and rows[("a", 2)] == (7.0, 10.0, 1)
    assert rows[("c", 0)] == (2.5, 3.5, 3)
    assert profiles.grouped_kde(long, ["city", "measure"]).where("city = 'c'").count() == 0


def numpy_kde(values: np.ndarray, k: int):
    n, s = len(values), values.std(ddof=1)
    h = s * n ** (-0.2)
    grid = np.linspace(values.min(), values.max(), 200)
    dens = np.exp(-0.5 * ((grid[:, None] - values[None, :]) / h) ** 2).mean(axis=1) / (h * math.sqrt(2 * math.pi))
    return grid, dens, dens * n * (values.max() - values.min()) / k


def test_histograms_and_densities_match_numpy_on_archive_history(spark):
    long = queries.measure_series(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01").cache()
    hist = profiles.grouped_histogram(long, ["city", "measure"]).toPandas()
    kde = profiles.grouped_kde(long, ["city", "measure"]).toPandas()
    values = long.toPandas()
    for (city, measure), grp in values.groupby(["city", "measure"]):
        v = grp["value"].to_numpy()
        counts, edges = np.histogram(v, bins="auto")
        mine = hist[(hist.city == city) & (hist.measure == measure)].sort_values("bin")
        assert len(mine) == len(counts), (city, measure)
        assert mine["count"].tolist() == counts.tolist()
        np.testing.assert_allclose(mine["lo"].to_numpy(), edges[:-1], rtol=0, atol=1e-12)
        np.testing.assert_allclose(mine["hi"].to_numpy(), edges[1:], rtol=0, atol=1e-12)
        curve = kde[(kde.city == city) & (kde.measure == measure)].sort_values("i")
        if len(v) < 2 or v.std(ddof=1) == 0:
            assert curve.empty
            continue
        grid, dens, scaled = numpy_kde(v, len(counts))
        np.testing.assert_allclose(curve["x"].to_numpy(), grid, rtol=1e-12, atol=1e-12)
        np.testing.assert_allclose(curve["density"].to_numpy(), dens, rtol=1e-9, atol=1e-15)
        np.testing.assert_allclose(curve["scaled"].to_numpy(), scaled, rtol=1e-9, atol=1e-12)


def test_availability_reports_absent_columns(spark):
    df = spark.createDataFrame([("a", 1.0, None), ("a", None, None), ("b", None, None)], "city string, x double, y double")
    out = {(r["city"], r["measure"]): (r["n"], r["status"]) for r in profiles.measure_availability(df, "city", ["x", "y", "rain"]).collect()}
    assert out[("a", "x")] == (1, "data") and out[("b", "x")] == (0, "no_data")
    assert out[("a", "y")] == (0, "no_data") and out[("a", "rain")] == (0, "absent")


def test_preview_and_first_keys_follow_file_order(spark):
    df = spark.createDataFrame(
        [("b", (2, 1)), ("a", (1, 5)), ("c", (1, 2)), ("a", (0, 9)), ("d", (3, 0))],
        "city string, _pos struct<x:int,y:int>",
    )
    assert [tuple(r) for r in profiles.first_distinct_keys(df, "city", 3).collect()] == [(1, "a"), (2, "c"), (3, "b")]
    assert [r["city"] for r in profiles.preview_rows(df, ["city"], 2).orderBy("rank").collect()] == ["a", "c"]
    assert F is not None
