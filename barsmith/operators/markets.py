"""Views of whole markets and long histories, built from current bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import is_finite, pct_change
from barsmith.operators.indicators import LONG_PRECEDING, daily_returns, moving_average, with_indicators


def monthly_bars(current: DataFrame) -> DataFrame:
    """One bar per stock and calendar month.

    Open and close are the first and the last value there is, by date; high
    and low the extremes; volume the sum. NULL and NaN count as no value. Days
    are reduced before the exchange, so a long history costs no more than its
    months.
    """
    def values(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name))

    dated = lambda name: F.when(values(name).isNotNull(), F.struct("date", F.col(name).alias("value")))
    month = F.trunc(F.to_date("date"), "month").cast("timestamp_ntz")
    return (current.groupBy("stock", month.alias("month"))
            .agg(F.count("*").alias("bars"), F.min(dated("open")).alias("_first"), F.max(values("high")).alias("high"),
                 F.min(values("low")).alias("low"), F.max(dated("close")).alias("_last"), F.sum("volume").alias("volume"))
            .select("stock", "month", "bars", F.col("_first.value").alias("open"), "high", "low",
                    F.col("_last.value").alias("close"), "volume"))


def market_breadth(current: DataFrame) -> DataFrame:
    """Per date, how many stocks there are, rose, fell, and closed above their two averages.

    A close that is not finite counts as missing. One exchange brings each
    stock's bars together; the counts are summed before the second, by date.
    """
    closes = current.select("stock", "date", F.when(is_finite(F.col("close")), F.col("close")).alias("close"))
    marked = with_indicators(daily_returns(closes))
    return (marked.groupBy("date")
            .agg(F.count("*").alias("stocks"),
                 F.count_if(F.col("daily_return") > 0).alias("advancers"),
                 F.count_if(F.col("daily_return") < 0).alias("decliners"),
                 F.count_if(F.col("price_position_7d").startswith("ABOVE")).alias("above_7d"),
                 F.count_if(F.col("price_position_30d").startswith("ABOVE")).alias("above_30d")))


def priced(current: DataFrame) -> DataFrame:
    """Bars with a finite close above zero, the only ones that a growth can be taken from."""
    return current.where(is_finite(F.col("close")) & (F.col("close") > 0)).select("stock", "date", "close")


def benchmark_beta(current: DataFrame, benchmark: str) -> DataFrame:
    """Per stock, beta and correlation of its returns with the benchmark's.

    Both returns of a pair lead from one date that the two have in common to
    the next, so they span the same time. The benchmark has one bar a date;
    whether it is small enough to be sent to every task is left to Spark's
    own size check. Beta is NULL when the benchmark's returns are all equal,
    the correlation when either side's are.
    """
    bars = priced(current)
    shared = bars.where(F.col("stock") == benchmark).select("date", F.col("close").alias("level"))
    by_date = Window.partitionBy("stock").orderBy("date")
    pairs = (bars.where(F.col("stock") != benchmark).join(shared, "date")
             .select("stock", pct_change("close", F.lag("close").over(by_date)).alias("own"),
                     pct_change("level", F.lag("level").over(by_date)).alias("market"))
             .where("own is not null"))
    moves = lambda name: F.min(name) != F.max(name)
    over = lambda spread: F.covar_pop("own", "market") / F.nullif(spread, F.lit(0.0))
    return (pairs.groupBy("stock")
            .agg(F.count("*").alias("pairs"),
                 F.when(moves("market"), over(F.var_pop("market"))).alias("beta"),
                 F.when(moves("market") & moves("own"), over(F.stddev_pop("own") * F.stddev_pop("market"))).alias("correlation"))
            .where("pairs >= 2"))


def position_backtest(current: DataFrame) -> DataFrame:
    """Growth from owning each stock only after bars above their 31-row average, against owning it throughout.

    A step leads from one bar to the next. Growths are added as logarithms, so
    a long history neither overflows nor vanishes on the way.
    """
    by_date = Window.partitionBy("stock").orderBy("date")
    steps = (moving_average(priced(current), LONG_PRECEDING, out="average")
             .select("stock", (F.col("close") > F.col("average")).alias("held"),
                     (F.ln(F.lead("close").over(by_date)) - F.ln("close")).alias("growth"))
             .where("growth is not null"))
    return (steps.groupBy("stock")
            .agg(F.count("*").alias("steps"), F.count_if("held").alias("steps_held"), F.exp(F.sum("growth")).alias("hold_growth"),
                 F.exp(F.sum(F.when(F.col("held"), F.col("growth")).otherwise(F.lit(0.0)))).alias("rule_growth")))
