"""The fetch stage: call the weather services for many requests in parallel.

Requests are rows; Spark deals them to tasks of a few calls each, so the tasks
grow with the requests, and the executors' cores bound how many calls run at once.
Every call yields a row with status, body and error text, so one failure
never stops the others.  Fetching is a side effect: write the responses
(``TableStore.publish``) before anything else reads them, since Spark may
recompute an unsaved stage.

A transport is any picklable callable ``url -> (status, body, error)``.
"""

from __future__ import annotations

import datetime as dt
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from weatherloom.session import python_workers_can_import

Transport = Callable[[str], tuple[int | None, str | None, str | None]]

DEFAULT_TIMEOUT = 10.0
CALLS_PER_TASK = 5


class HttpTransport:
    """HTTP GET with a timeout; HTTP errors keep their status and body, network errors their message."""

    def __init__(self, timeout: float = DEFAULT_TIMEOUT):
        self.timeout = timeout

    def __call__(self, url: str) -> tuple[int | None, str | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout) as resp:
                return resp.status, resp.read().decode("utf-8", errors="replace"), None
        except urllib.error.HTTPError as exc:
            body = exc.read().decode("utf-8", errors="replace") if exc.fp else None
            return exc.code, body, None
        except Exception as exc:  # network failures become data, not task failures
            return None, None, f"{type(exc).__name__}: {exc}"


RESPONSE_FIELDS = [
    T.StructField("requested_at", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
    T.StructField("error", T.StringType()),
]


def fetch(requests: DataFrame, transport: Transport, calls_per_task: int = CALLS_PER_TASK) -> DataFrame:
    """Call ``transport`` for the ``url`` of every request row; keep the row's other columns.

    Adds ``requested_at`` (UTC wall clock when the call started), ``status``,
    ``body`` and ``error``.
    """
    python_workers_can_import(requests.sparkSession)
    schema = T.StructType(list(requests.schema.fields) + RESPONSE_FIELDS)

    def call_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            stamps, statuses, bodies, errors = [], [], [], []
            for url in pdf["url"]:
                stamps.append(dt.datetime.now(dt.UTC).replace(tzinfo=None))
                status, body, error = transport(url)
                statuses.append(status)
                bodies.append(body)
                errors.append(error)
            yield pdf.assign(
                requested_at=stamps,
                status=pd.array(statuses, dtype="Int32"),
                body=bodies,
                error=errors,
            )

    tasks = max(1, -(-requests.count() // calls_per_task))
    return requests.repartition(tasks).mapInPandas(call_all, schema)
