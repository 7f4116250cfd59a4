"""Returns, moving averages, labels and the mart built from current bars.

All windows partition by stock and order by date. After the merge into
current bars a stock holds one row per trading date, so a window partition is
bounded by the calendar (about 25,000 rows per century) however many loads
or symbols there are; scale comes from the number of stocks, which hash
partitioning spreads over tasks. The mart's windows share one exchange.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import pct_change, price_position
from barsmith.schemas import BAR_VALUE_COLUMNS

# Frames of the two moving averages: the row and this many rows before it,
# counted in rows, not days ("7d" is an 8-row frame, "30d" a 31-row frame).
SHORT_PRECEDING = 7
LONG_PRECEDING = 30
# Rows per stock that the mart keeps, newest first.
MART_ROWS = 90
# Size of a daily move, in percent, beyond which a return is an outlier.
OUTLIER_LIMIT = 30.0


def _by_date(key: str = "stock", ts: str = "date"):
    return Window.partitionBy(key).orderBy(ts)


def previous_value(df: DataFrame, value: str = "close", out: str = "previous_close",
                   key: str = "stock", ts: str = "date") -> DataFrame:
    """The previous row's value within a key, whatever the calendar gap; NULL on the first row."""
    return df.withColumn(out, F.lag(value).over(_by_date(key, ts)))


def daily_returns(current: DataFrame) -> DataFrame:
    """Each current bar with the previous close of its stock and the percent return.

    Keeps the bar columns present in ``current``. A NULL close gives NULL
    returns to its own row and to the next one.
    """
    staged = previous_value(current.select(*[c for c in BAR_VALUE_COLUMNS if c in current.columns]))
    return staged.withColumn("daily_return", pct_change("close", "previous_close"))


def moving_average(df: DataFrame, preceding: int, value: str = "close", out: str | None = None,
                   key: str = "stock", ts: str = "date") -> DataFrame:
    """Mean of the non-NULL values over the row and up to ``preceding`` rows before it."""
    out = out or f"moving_avg_{preceding}d"
    frame = _by_date(key, ts).rowsBetween(-preceding, Window.currentRow)
    return df.withColumn(out, F.avg(value).over(frame))


def recency_rank(df: DataFrame, key: str = "stock", ts: str = "date", out: str = "recency_rank") -> DataFrame:
    """Numbers rows per key, 1 being the newest."""
    return df.withColumn(out, F.row_number().over(Window.partitionBy(key).orderBy(F.col(ts).desc())))


def latest_n(df: DataFrame, n: int = MART_ROWS, key: str = "stock", ts: str = "date") -> DataFrame:
    """The newest ``n`` rows per key."""
    return recency_rank(df, key, ts, "_rank").where(F.col("_rank") <= n).drop("_rank")


def with_indicators(returns: DataFrame) -> DataFrame:
    """Adds the 8-row and 31-row moving averages of close and the two labels."""
    df = moving_average(returns, SHORT_PRECEDING, out="moving_avg_7d")
    df = moving_average(df, LONG_PRECEDING, out="moving_avg_30d")
    return (df.withColumn("price_position_7d", price_position("close", "moving_avg_7d", "7D"))
              .withColumn("price_position_30d", price_position("close", "moving_avg_30d", "30D")))


MART_COLUMNS = ["stock", "date", "close", "daily_return", "moving_avg_7d", "moving_avg_30d",
                "price_position_7d", "price_position_30d"]


def market_analysis(current: DataFrame, rows: int = MART_ROWS) -> DataFrame:
    """The mart: per stock its newest ``rows`` bars with return, averages and labels.

    The row cut runs after the windows, so older rows still feed the averages.
    """
    df = with_indicators(daily_returns(current))
    return latest_n(df, rows).select(*MART_COLUMNS)


def latest_quote(current: DataFrame) -> DataFrame:
    """Each stock's newest current bar with its close, previous close and return."""
    rets = daily_returns(current)
    return latest_n(rets, 1).select("stock", "date", "close", "previous_close", "daily_return")


def position_flips(current: DataFrame) -> DataFrame:
    """Bars whose close crossed its 8-row average relative to the stock's previous bar.

    Uses all current bars, with no row cut.
    """
    df = moving_average(current.select("stock", "date", "close"), SHORT_PRECEDING, out="moving_avg_7d")
    df = df.withColumn("price_position_7d", price_position("close", "moving_avg_7d", "7D"))
    df = df.withColumn("previous_position_7d", F.lag("price_position_7d").over(_by_date()))
    return (df.where(F.col("previous_position_7d").isNotNull()
                     & (F.col("price_position_7d") != F.col("previous_position_7d")))
            .select("stock", "date", "close", "moving_avg_7d", "price_position_7d", "previous_position_7d"))


def return_outliers(returns: DataFrame, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Bars whose daily return moves more than ``limit`` percent either way; exactly the limit and NULL pass."""
    return (returns.where(F.abs("daily_return") > F.lit(limit))
            .select("stock", "date", "daily_return"))


def return_outlier_summary(returns: DataFrame, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Per stock with at least one outlier: its returns, its outliers and the largest move."""
    size = F.abs("daily_return")
    per_stock = (returns.groupBy("stock")
                 .agg(F.count("daily_return").alias("returns"),
                      F.count_if(size > F.lit(limit)).alias("outliers"),
                      F.max(size).alias("max_abs_return")))
    return per_stock.where(F.col("outliers") > 0)


# Rank accuracy of the approximate quantiles: the rank error stays below
# n / QUANTILE_ACCURACY, well inside one percent of the rank.
QUANTILE_ACCURACY = 10000


def approx_return_quantiles(returns: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per stock, approximate 5th, 50th and 95th percentiles of its non-NULL daily returns.

    Each value is one of the stock's returns; the sketch aggregates partially
    on the map side, so no stock's returns are gathered into one place.
    """
    q = F.percentile_approx("daily_return", [0.05, 0.5, 0.95], accuracy)
    per_stock = (returns.where(F.col("daily_return").isNotNull())
                 .groupBy("stock")
                 .agg(F.count("*").alias("returns"), q.alias("_q")))
    return per_stock.select("stock", "returns",
                            F.col("_q")[0].alias("p05"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p95"))


def mart_drift(old: DataFrame, new: DataFrame) -> DataFrame:
    """Mart rows added, dropped or changed between two marts (NULL equal to NULL).

    A row changes when its close, return or either average differs, which is
    how late and revising loads show up in the mart.
    """
    values = ["close", "daily_return", "moving_avg_7d", "moving_avg_30d"]
    a = old.select("stock", "date", *[F.col(c).alias(f"old_{c}") for c in values], F.lit(True).alias("_in_old"))
    b = new.select("stock", "date", *[F.col(c).alias(f"new_{c}") for c in values], F.lit(True).alias("_in_new"))
    both = a.join(b, ["stock", "date"], "full")
    same = F.lit(True)
    for c in values:
        same = same & F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (F.when(F.col("_in_old").isNull(), F.lit("added"))
               .when(F.col("_in_new").isNull(), F.lit("dropped"))
               .when(~same, F.lit("changed")))
    return (both.select("stock", "date", change.alias("change"),
                        *[F.col(f"{side}_{c}") for c in ("close", "moving_avg_7d", "moving_avg_30d")
                          for side in ("old", "new")])
            .where(F.col("change").isNotNull()))
