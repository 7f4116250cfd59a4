"""Jobs that look at whole markets and long histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barsmith.operators import markets as K
from barsmith.plans.bars import closes, current
from barsmith.plans.params import BENCHMARK


def monthly_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.monthly_bars(current(spark, tables_dir))


def market_breadth(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.market_breadth(closes(spark, tables_dir))


def benchmark_beta(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.benchmark_beta(closes(spark, tables_dir), BENCHMARK)


def position_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return K.position_backtest(closes(spark, tables_dir))
