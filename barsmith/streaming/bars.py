"""Stream jobs over raw bar loads: current bars, mart, outliers, close history and quality counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import row_id
from barsmith.operators import bars as B
from barsmith.operators import history as H
from barsmith.operators import indicators as I
from barsmith.operators import quality as Q
from barsmith.schemas import MARKET_BARS, RAW_BAR_COLUMNS
from barsmith.sources.store import PartitionedTable, TableStore
from barsmith.streaming.runner import run_until_caught_up, start_batches

def only_stocks(df: DataFrame, stocks: DataFrame) -> DataFrame:
    """Rows of ``df`` whose stock is among ``stocks``; a semi-join, so no stock list reaches the driver."""
    return df.join(stocks, "stock", "left_semi")


def replace_stocks(old: DataFrame | None, fresh: DataFrame, stocks: DataFrame) -> DataFrame:
    """A table with the rows of ``stocks`` replaced by ``fresh``; other stocks untouched."""
    if old is None:
        return fresh
    return old.join(stocks, "stock", "left_anti").unionByName(fresh)


def period_of(date_col: str = "date"):
    """Partition of a bar: the year of its date, so a load of recent bars touches one or two.

    Years keep the number of partition folders small; a table of many
    thousands of symbols would use months (year * 100 + month) instead.
    """
    return F.year(date_col)


def touched_periods(rows: DataFrame) -> list[int]:
    """Periods a batch touches; bounded by the calendar, so gathering them is safe."""
    return [r[0] for r in rows.select(period_of().alias("_p")).distinct().collect()]


def merge_current(store: TableStore, batch: DataFrame, batch_id: int, table: str) -> DataFrame:
    """Upsert a micro-batch of loads into the current bars, keyed by stock and date.

    The winner of a key is a maximum, so late rows never replace a later load
    and a load arriving twice changes nothing. Only the periods of bar dates
    that the batch carries are read and rewritten. Returns the whole table
    after the batch.
    """
    current = PartitionedTable(store, table)
    rows = B.keyed_rows(batch.select(*RAW_BAR_COLUMNS))
    if not current.has_version(batch_id):
        periods = touched_periods(rows)
        stored = current.read(MARKET_BARS, before=batch_id, only=periods)
        merged = B.upsert_bars(stored, rows)
        current.write(merged.withColumn(current.column, period_of()), batch_id, periods)
    return current.read(MARKET_BARS, before=batch_id + 1)


def read_current(store: TableStore, table: str) -> DataFrame | None:
    return PartitionedTable(store, table).read(MARKET_BARS)


def touched_stocks(batch: DataFrame) -> DataFrame:
    return batch.where(F.col("stock").isNotNull() & F.col("date").isNotNull()).select("stock").distinct()


def current_bars_handler(store: TableStore, table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        merge_current(store, batch, batch_id, table)
    return handle


def derived_by_stock_handler(store: TableStore, table: str, derive):
    """Keeps ``table`` = ``derive(current bars)`` current, recomputing only the stocks a batch touched."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.has_version(table, batch_id):
            return
        current = merge_current(store, batch, batch_id, f"{table}_current")
        stocks = touched_stocks(batch)
        fresh = derive(only_stocks(current, stocks))
        merged = replace_stocks(store.read_before(table, batch_id), fresh, stocks)
        store.write(merged, table, version=batch_id)
    return handle


def mart_of(current: DataFrame) -> DataFrame:
    return I.market_analysis(current)


def outliers_of(current: DataFrame) -> DataFrame:
    return I.return_outliers(I.daily_returns(current))


HISTORY_SCHEMA = "id string, stock string, date timestamp_ntz, close double, load_id bigint, " \
    "valid_from timestamp_ntz, valid_to timestamp_ntz"


def close_history_handler(store: TableStore, table: str):
    """Keeps the close-revision history current: deliveries are appended, touched ids replayed.

    Both tables are partitioned by the year of the bar date, so a batch reads
    the deliveries and rewrites the history of the periods it carries only.
    """
    history = PartitionedTable(store, table)
    deliveries = PartitionedTable(store, f"{table}_deliveries")

    def handle(batch: DataFrame, batch_id: int) -> None:
        if history.has_version(batch_id):
            return
        rows = B.keyed_rows(batch.select(*RAW_BAR_COLUMNS)).distinct()
        periods = touched_periods(rows)
        deliveries.write(rows.withColumn(deliveries.column, period_of()), batch_id, periods)
        delivered = deliveries.read(MARKET_BARS, before=batch_id + 1, only=periods, append=True)
        ids = rows.select(row_id("stock", "date").alias("id")).distinct()
        keyed = delivered.withColumn("_id", row_id("stock", "date"))
        touched = keyed.join(ids.withColumnRenamed("id", "_id"), "_id", "left_semi").drop("_id")
        fresh = H.replay_loads(touched)
        old = history.read(HISTORY_SCHEMA, before=batch_id, only=periods)
        merged = fresh if old is None else old.join(ids, "id", "left_anti").unionByName(fresh)
        history.write(merged.withColumn(history.column, period_of()), batch_id, periods)
    return handle


def read_history(store: TableStore, table: str) -> DataFrame | None:
    return PartitionedTable(store, table).read(HISTORY_SCHEMA)


def quality_counts_stream(stream: DataFrame, today) -> DataFrame:
    """Running failure counts of the row checks, held in streaming aggregation state."""
    counts = [(n, c) for n, c in Q.row_check_counts(today) if not n.startswith("model_")]
    return stream.agg(*[c.alias(n) for n, c in counts])


def load_quality_stream(stream: DataFrame, today) -> DataFrame:
    """Per-load quality counts, held in streaming aggregation state and emitted as they change."""
    return Q.load_quality(stream, today)


def counts_handler(store: TableStore, table: str, names: list[str]):
    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write(batch.unpivot([], names, "check_name", "failures"), table, version=batch_id)
    return handle


def keyed_update_handler(store: TableStore, table: str, key: str):
    """Upserts the updated rows of a streaming aggregation into ``table`` keyed by ``key``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        if store.has_version(table, batch_id):
            return
        old = store.read_before(table, batch_id)
        batch = batch.persist()  # the merge reads it twice, and its state must be updated once
        try:
            merged = batch if old is None else old.join(batch.select(key), key, "left_anti").unionByName(batch)
            store.write(merged, table, version=batch_id)
        finally:
            batch.unpersist()
    return handle
