"""Small input tables built in tests. All rows are made up for the tests."""

from __future__ import annotations

from datetime import datetime, timedelta

from barsmith.schemas import BAR_SNAPSHOTS, MARKET_BARS, QUOTE_REQUESTS, QUOTE_RESPONSES

LOADED = datetime(2024, 10, 20, 22, 0, 0)


def bars(spark, rows):
    """rows: (stock, date, close) or full nine-column tuples."""
    full = []
    for r in rows:
        if len(r) == 3:
            stock, day, close = r
            full.append((stock, 1.0, 1.0, 1.0, close, 1, day, 1, LOADED))
        else:
            full.append(tuple(r))
    return spark.createDataFrame(full, MARKET_BARS)


def series(stock, closes, start=datetime(2024, 1, 1)):
    return [(stock, start + timedelta(days=i), c) for i, c in enumerate(closes)]


def history(spark, rows):
    return spark.createDataFrame(rows, BAR_SNAPSHOTS)


def requests(spark, rows):
    return spark.createDataFrame(rows, QUOTE_REQUESTS)


def responses(spark, rows):
    return spark.createDataFrame(rows, QUOTE_RESPONSES)
