"""Jobs running the data-quality checks on the raw bars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import indicators as I
from barsmith.operators import publishing as P
from barsmith.operators import quality as Q
from barsmith.plans.params import CHECK_TODAY
from barsmith.plans.common import job_store
from barsmith.sources.tables import read_table


def _bars(spark, tables_dir):
    return read_table(spark, tables_dir, "market_bars")


def _returns(raw):
    return I.daily_returns(B.current_closes(raw))


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.null_values(_bars(spark, tables_dir))


def check_unique_declared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.declared_unique(_bars(spark, tables_dir))


def check_unique_stock_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.repeated_keys(_bars(spark, tables_dir))


def check_future_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.future_dates(_bars(spark, tables_dir), CHECK_TODAY)


def check_close_positive(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.nonpositive_closes(_bars(spark, tables_dir))


def check_close_not_negative(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.negative_closes(_bars(spark, tables_dir))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _bars(spark, tables_dir)
    return Q.check_report(raw, _returns(raw), CHECK_TODAY)


def quality_check_report(spark: SparkSession, tables_dir: str, fail_on_error: bool = False) -> DataFrame:
    """Run the suite, publish the report, and optionally raise when a check failed."""
    store = job_store(spark, tables_dir)
    report = store.publish(quality_report(spark, tables_dir), "quality_check_report")
    if fail_on_error:
        Q.raise_on_failure(report)
    return report


def load_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.load_quality(_bars(spark, tables_dir), CHECK_TODAY)


def stock_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    raw = _bars(spark, tables_dir)
    return Q.stock_quality(raw, _returns(raw), CHECK_TODAY)


def symbol_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stretches of weekdays with no current bar inside each stock's history."""
    return Q.weekday_gaps(B.current_closes(_bars(spark, tables_dir)))


def check_ohlc_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw bars whose open, high, low, close and volume contradict each other."""
    return Q.ohlc_violations(_bars(spark, tables_dir))


def symbol_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols that appear under several spellings differing only in case or spaces."""
    return Q.symbol_variants(_bars(spark, tables_dir))


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbols lagging the table's newest bar (not after today) by more than five weekdays."""
    # Every keyed row has a current bar of its day, so the greatest dates need no merge of loads.
    dated = B.keyed_rows(_bars(spark, tables_dir)).select("stock", "date")
    newest = (dated.where(F.col("date") <= Q.midnight(CHECK_TODAY))
              .agg(F.max("date")).first()[0])
    if newest is None:
        return dated.select("stock", F.col("date").alias("last_date"),
                              F.lit(None).cast("bigint").alias("weekdays_behind")).limit(0)
    return Q.stale_symbols(dated, newest)


def publish_checked_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the current bars among the rows that pass every row check, and the other rows as quarantine.

    Both are parts of one published version. Returns the clean bars.
    """
    parted = P.checked_bars(_bars(spark, tables_dir), CHECK_TODAY).withColumn("clean", F.size("failed") == 0)
    clean, _ = job_store(spark, tables_dir).publish_split(parted, "checked_bars", "clean")
    return clean.drop("failed")
