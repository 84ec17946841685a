"""Jobs without a fixed result: approximate quantiles within their rank bound, rankings, reports."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest

from weatherloom.plans import queries as q
from weatherloom.plans.history import merge_archive_history, merge_current_history, merge_forecast_history

ERROR = 0.01


def tables(scale: str = "sf0.01") -> str:
    return f"{os.environ['TEST_DATA_DIR'].rstrip('/')}/{scale}"


def within_rank_error(values: np.ndarray, v: float, p: float) -> bool:
    n = len(values)
    below, at_or_below = (values < v).sum(), (values <= v).sum()
    return v in values and below <= p * n + ERROR * n and at_or_below >= p * n - ERROR * n


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_profile_report_has_every_section(spark, scale):
    report = q.profile_history(spark, tables(scale)).toPandas()
    assert set(report["section"]) == {
        "shape", "preview", "statistics", "first_cities", "series", "availability", "histogram", "density"
    }
    shapes = report[(report.section == "shape") & (report.item == "columns")].set_index("history")["value"]
    assert shapes.to_dict() == {"archive": 10.0, "forecast": 8.0, "current": 8.0}
    assert report[report.section == "preview"].groupby("history")["value"].max().to_dict() == {"archive": 5.0, "forecast": 5.0, "current": 5.0}
    series = report[report.section == "series"]["value"].sum()
    bins = report[report.section == "histogram"]["value"].sum()
    assert series == bins
