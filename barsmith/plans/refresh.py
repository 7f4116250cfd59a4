"""Refreshes: of the mart by stock, of everything after the newest request batch, and of everything after all answers."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from barsmith.functions import ntz_literal
from barsmith.operators import bars as B
from barsmith.operators import forecast as M
from barsmith.operators import history as H
from barsmith.operators import indicators as I
from barsmith.operators import ingest as G
from barsmith.operators import quality as Q
from barsmith.plans.common import job_store
from barsmith.plans.ingest import publish_outcomes
from barsmith.plans.params import CHANGED_SINCE, CHECK_TODAY, SNAPSHOT_AS_OF
from barsmith.schemas import BAR_VALUE_COLUMNS, MARKET_BARS, RAW_BAR_COLUMNS
from barsmith.sources.by_stock import CurrentBars, StockTable
from barsmith.sources.history import BarHistory
from barsmith.sources.store import typed_bars
from barsmith.sources.tables import read_table


def changed_stocks(bars: DataFrame, since) -> DataFrame:
    """Stocks of loads made after ``since``, compared exactly."""
    return (bars.where((F.col("loaded_at") > ntz_literal(since)) & F.col("stock").isNotNull())
            .select("stock").distinct())


MART = T.StructType([MARKET_BARS["stock"], MARKET_BARS["date"], MARKET_BARS["close"],
                     *[T.StructField(name, T.DoubleType()) for name in ("daily_return", "moving_avg_7d", "moving_avg_30d")],
                     *[T.StructField(name, T.StringType()) for name in ("price_position_7d", "price_position_30d")]])


def refresh_mart(mart: StockTable, bars: CurrentBars, stocks: DataFrame) -> DataFrame:
    """Rebuild the stored mart's rows of ``stocks`` and return them; with no mart stored yet, the whole is built once."""
    if mart.exists():
        mart.replace(I.market_analysis(bars.read(stocks)), stocks)
    else:
        mart.replace(I.market_analysis(bars.read()))
    return mart.read(stocks)


def market_analysis_incremental(spark: SparkSession, tables_dir: str, since: datetime = CHANGED_SINCE) -> DataFrame:
    """Refresh the mart for the stocks of loads made after ``since``, and return their rows.

    Current bars and mart are kept by stock. Loads that are new since the last
    refresh are applied to the bars of their stocks; then the bars of the
    changed stocks alone are read for the mart. Only the first refresh reads
    all loads.
    """
    store = job_store(spark, tables_dir)
    raw = read_table(spark, tables_dir, "market_bars")
    bars, mart = CurrentBars(store, "bars_by_stock"), StockTable(store, "mart_by_stock", MART)
    bars.advance(raw)
    return refresh_mart(mart, bars, store.publish(changed_stocks(raw, since), "changed_stocks"))


def as_load(ingested: DataFrame, requests: DataFrame) -> DataFrame:
    """Ingested bars as raw-table rows: each request batch is one load, stamped when it ran."""
    stamps = requests.select("batch_id", "requested_at").distinct()
    return (ingested.join(stamps, "batch_id")
            .select("stock", "open", "high", "low", "close", "volume", "date",
                    F.col("batch_id").alias("load_id"), F.col("requested_at").alias("loaded_at")))


def daily_refresh(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF,
                  today=CHECK_TODAY, fail_on_error: bool = False) -> DataFrame:
    """Ingest, then mart, checks, snapshot and forecast, all over the same batch.

    The landed answers are ingested first and appended to the stored loads,
    so every later step sees the new batch. Each output is published as a
    new version only after its write completes. Failing checks are reported
    and, unless ``fail_on_error``, do not stop the run. Returns the final
    table of actuals and forecasts.
    """
    store = job_store(spark, tables_dir)
    requests = read_table(spark, tables_dir, "quote_requests")
    responses = read_table(spark, tables_dir, "quote_responses")
    classified = G.classify(G.chosen_answers(requests, responses))
    ingested = publish_outcomes(store, G.outcomes(classified), "refresh_ingested_quotes")
    new_loads = typed_bars(as_load(ingested, requests))
    raw = read_table(spark, tables_dir, "market_bars").select(*RAW_BAR_COLUMNS).unionByName(new_loads)

    current = store.publish(B.current_bars(raw), "refresh_current_bars")
    store.write(I.market_analysis(current), "refresh_market_analysis")

    report = store.publish(Q.check_report(raw, I.daily_returns(current), today), "refresh_check_report")
    if fail_on_error:
        Q.raise_on_failure(report)

    history = BarHistory(store, "refresh_bar_versions", read_table(spark, tables_dir, "bar_snapshots"))
    history.extend(H.snapshot_source_from_current(current, as_of), as_of)

    model = store.publish(M.fit(current), "refresh_forecast_model")
    store.write(M.evaluate(M.training_points(current)), "refresh_forecast_metrics")
    final = M.actuals_with_forecast(current, store.publish(M.forecast(model), "refresh_forecast"))
    return store.publish(final, "refresh_market_data_final")


def answers_of(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """The responses to a few requests. Request ids are given in order, so their range lets the scan skip all other bodies."""
    first, last = requests.agg(F.min("request_id"), F.max("request_id")).first()
    return responses.where(F.col("request_id").between(first, last)).join(requests.select("request_id"), "request_id", "left_semi")


def refresh_latest_batch(spark: SparkSession, tables_dir: str, today=CHECK_TODAY) -> DataFrame:
    """Take in the newest request batch alone, refresh what its stocks appear in, and return their mart rows.

    The answers of other batches are not read. The batch becomes one load
    after all others, and is recorded once all of its steps are done: running
    the job again on it changes nothing, and after a stop the steps are
    repeated with the same result.
    """
    store = job_store(spark, tables_dir)
    requests = read_table(spark, tables_dir, "quote_requests")
    newest = requests.agg(F.max(F.struct("requested_at", "batch_id"))).first()[0]
    mart = StockTable(store, "batch_mart", MART)
    if newest is None:
        return mart.read()
    own = requests.where(F.col("batch_id") == newest.batch_id)
    answers = G.chosen_answers(own, answers_of(own, read_table(spark, tables_dir, "quote_responses")))
    ingested = publish_outcomes(store, G.outcomes(G.classify(answers)), "batch_quotes", newest.batch_id)
    stocks = ingested.select("stock").distinct()
    if not store.has_version("applied_batches", newest.batch_id):
        _apply_batch(spark, tables_dir, mart, ingested, stocks, newest, today)
    return mart.read(stocks)


def _apply_batch(spark: SparkSession, tables_dir: str, mart: StockTable, ingested: DataFrame, stocks: DataFrame, batch, today) -> None:
    """Merge a batch into the stored bars, then refresh mart, checks, history and forecasts of its stocks."""
    store = mart.store
    raw, snapshots = read_table(spark, tables_dir, "market_bars"), read_table(spark, tables_dir, "bar_snapshots")
    bars = CurrentBars(store, "batch_bars")
    bars.advance(raw)
    known = [batch.requested_at, bars.read().agg(F.max("loaded_at")).first()[0], snapshots.agg(F.max("updated_at")).first()[0]]
    at = (max(t for t in known if t is not None) + timedelta(seconds=1)).replace(microsecond=0)
    load = typed_bars(ingested.select(*BAR_VALUE_COLUMNS, F.lit(batch.batch_id).alias("load_id"), ntz_literal(at).alias("loaded_at")))
    bars.upsert(load)
    refresh_mart(mart, bars, stocks)

    current = store.publish(bars.read(stocks), "batch_current_bars")
    store.write(Q.check_report(load, I.daily_returns(current), today), "batch_check_report")
    BarHistory(store, "batch_bar_versions", snapshots).extend(H.snapshot_source_from_current(current, at), at)
    forecasts = M.forecast(M.fit(current))
    StockTable(store, "batch_forecasts", forecasts.schema).replace(forecasts, stocks)
    store.write(spark.createDataFrame([(batch.batch_id, at)], "batch_id long, loaded_at timestamp_ntz"), "applied_batches", batch.batch_id)
