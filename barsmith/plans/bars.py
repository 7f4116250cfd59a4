"""Jobs over the raw bars table: current bars, time travel, revisions, audits, mart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import bars as B
from barsmith.operators import indicators as I
from barsmith.plans.params import AS_OF_LOADS
from barsmith.plans.common import job_store
from barsmith.sources.by_stock import CurrentBars
from barsmith.sources.tables import read_table


def market_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "market_bars")


def current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.current_bars(market_bars(spark, tables_dir))


def closes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current bars with only their closes, for jobs that need nothing else."""
    return B.current_closes(market_bars(spark, tables_dir))


def current_bars_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The published table of current bars, after an upsert of the loads that it doesn't hold yet."""
    bars = CurrentBars(job_store(spark, tables_dir), "bars_by_stock")
    bars.advance(market_bars(spark, tables_dir))
    return bars.read()


def bars_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bars_as_of(market_bars(spark, tables_dir), AS_OF_LOADS)


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.bar_revisions(market_bars(spark, tables_dir))


def duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.duplicate_loads(market_bars(spark, tables_dir))


def load_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.load_summary(market_bars(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return B.symbol_coverage(market_bars(spark, tables_dir))


def daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging view over current bars, published as a temporary view."""
    view = I.daily_returns(current(spark, tables_dir))
    view.createOrReplaceTempView("stg_market_data")
    return view


def market_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mart, computed lazily from the raw loads."""
    return I.market_analysis(closes(spark, tables_dir))


def market_analysis_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build the mart and publish it; the previous mart stays current until the write succeeds."""
    store = job_store(spark, tables_dir)
    return store.publish(market_analysis(spark, tables_dir), "market_analysis")


def market_analysis_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.market_analysis(B.current_closes(B.loaded_by(market_bars(spark, tables_dir), AS_OF_LOADS)))


def latest_quote_per_symbol(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.latest_quote(closes(spark, tables_dir))


def position_flips(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.position_flips(closes(spark, tables_dir))


def approx_return_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.approx_return_quantiles(I.daily_returns(closes(spark, tables_dir)))


def return_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.return_outliers(I.daily_returns(closes(spark, tables_dir)))


def return_outlier_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return I.return_outlier_summary(I.daily_returns(closes(spark, tables_dir)))


def mart_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the mart moved since the loads of the time-travel instant: rows added, dropped or changed."""
    raw = market_bars(spark, tables_dir)
    before = I.market_analysis(B.current_closes(B.loaded_by(raw, AS_OF_LOADS)))
    return I.mart_drift(before, I.market_analysis(B.current_closes(raw)))
