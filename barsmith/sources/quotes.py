"""Fetching quote documents for a table of requests, as a Spark job.

Requests are spread over a bounded number of tasks (which also bounds the
load on the quote service); each task fetches its URLs and returns one row
per request with the HTTP status, the body and an error text. URLs carry API
keys, so neither they nor the exception texts that may quote them are kept:
errors are reported by exception type only.
"""

from __future__ import annotations

import sys
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ship this module's functions to Python workers by value, so tasks run
# whether or not the package is installed where the executors run.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LANDED_SCHEMA = ("request_id bigint, batch_id bigint, stock string, fetched_at timestamp_ntz, "
                 "status int, body string, error string")


def http_fetch(url: str, timeout: float = 10.0) -> tuple[int | None, str | None]:
    """GET ``url``; returns (status, body). Raises on network failure.

    A ``file://`` URL (answers staged on shared storage) has no HTTP status;
    a successful read counts as 200.
    """
    try:
        with urllib.request.urlopen(url, timeout=timeout) as response:
            status = response.status or (200 if url.startswith("file:") else None)
            return status, response.read().decode("utf-8", errors="replace")
    except urllib.error.HTTPError as err:
        return err.code, err.read().decode("utf-8", errors="replace")


def _fetch_batches(fetch: Callable[[str], tuple[int | None, str | None]]):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                status, body, error = None, None, None
                try:
                    status, body = fetch(row.url)
                except Exception as exc:
                    error = type(exc).__name__
                fetched = datetime.now(timezone.utc).replace(tzinfo=None)
                out.append((row.request_id, row.batch_id, row.stock, fetched, status, body, error))
            yield pd.DataFrame(out, columns=["request_id", "batch_id", "stock", "fetched_at",
                                             "status", "body", "error"])
    return run


def fetch_payloads(requests: DataFrame, fetch: Callable[[str], tuple[int | None, str | None]] | None = None,
                   max_parallel: int = 8) -> DataFrame:
    """One landed answer per request with a URL: (request_id, batch_id, stock, fetched_at, status, body, error).

    ``fetch`` maps a URL to (status, body) and may raise; it defaults to an
    HTTP GET with a timeout. Land the result before parsing it: a rerun task
    would fetch again.
    """
    fetch = fetch or http_fetch
    todo = (requests.where(F.col("url").isNotNull())
            .select("request_id", "batch_id", "stock", "url")
            .repartition(max_parallel, "request_id"))
    return todo.mapInPandas(_fetch_batches(fetch), LANDED_SCHEMA)


def as_responses(landed: DataFrame) -> DataFrame:
    """Landed answers in the stored response table's form, with an id fixed by request and fetch time."""
    return landed.select(
        F.xxhash64("request_id", "fetched_at").alias("response_id"),
        "request_id", "fetched_at", "status", "body",
    )
