"""Raw bars written by loads: current bars, time travel, revisions and load audits.

Loads overlap, so one (stock, date) arrives in many loads. The current bar is
the one from the latest load. It is found with a grouped ``max`` over a
struct whose field order is the tie-break order; the aggregate runs partially
on the map side, so a hot symbol that every load carries is reduced before
the shuffle and never lands whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barsmith.functions import ntz_literal
from barsmith.schemas import RAW_BAR_COLUMNS

KEY = ["stock", "date"]
# Tie-break order among rows of one (stock, date): latest load time, then
# greatest load id, then greatest close and volume (NULL lowest); the other
# prices only make the pick deterministic.
WINNER_ORDER = ["loaded_at", "load_id", "close", "volume", "open", "high", "low"]


def keyed_rows(bars: DataFrame) -> DataFrame:
    """Rows with a stock and a date; others cannot be placed in a series."""
    return bars.where(F.col("stock").isNotNull() & F.col("date").isNotNull())


# Bar values that can be carried through the merge, in table order.
VALUE_COLUMNS = ["open", "high", "low", "close", "volume"]


def current_bars(bars: DataFrame, values: list[str] | tuple[str, ...] = tuple(VALUE_COLUMNS)) -> DataFrame:
    """One row per (stock, date): the row of the latest load.

    Stock is compared exactly and dates as full timestamps. A later load wins
    even when its close is NULL. Exact repeats count once. ``values`` names
    the bar values to carry; a job that needs only closes reads only the
    columns that decide the winner plus those, and gets the same closes.
    """
    # The winner's close depends only on the first three fields; volume and
    # the other prices join the order only when one of them is carried.
    extra = [c for c in ("volume", "open", "high", "low") if c in values]
    order = ["loaded_at", "load_id", "close"] + ([c for c in WINNER_ORDER[3:] if c == "volume" or c in values]
                                                 if extra else [])
    best = (keyed_rows(bars)
            .groupBy(*KEY)
            .agg(F.max(F.struct(*order)).alias("_w")))
    carried = [F.col(f"_w.{c}").alias(c) for c in VALUE_COLUMNS if c in values]
    return best.select("stock", *carried, "date",
                       F.col("_w.load_id").alias("load_id"), F.col("_w.loaded_at").alias("loaded_at"))


def current_closes(bars: DataFrame) -> DataFrame:
    """Current bars carrying only the close, for jobs built on closes alone."""
    return current_bars(bars, values=("close",))


def loaded_by(bars: DataFrame, as_of) -> DataFrame:
    """Rows written by loads made up to ``as_of``; the filter reaches the scan."""
    return bars.where(F.col("loaded_at") <= ntz_literal(as_of))


def bars_as_of(bars: DataFrame, as_of) -> DataFrame:
    """The current bars as they stood at ``as_of``.

    Bars dated after ``as_of`` count if they were loaded by then.
    """
    return current_bars(loaded_by(bars, as_of))


def upsert_bars(current: DataFrame | None, new_rows: DataFrame) -> DataFrame:
    """Apply new loads to a stored current-bar table, keyed by stock and date.

    The winner rule is a maximum, so reducing the stored winners together with
    the new rows gives exactly the full rebuild over all loads.
    """
    if current is None:
        return current_bars(new_rows)
    return current_bars(current.select(*RAW_BAR_COLUMNS).unionByName(new_rows.select(*RAW_BAR_COLUMNS)))


def bar_revisions(bars: DataFrame) -> DataFrame:
    """Bars whose close took two or more distinct values across loads.

    Reduces to one row per (stock, date, close) first, then per bar, so both
    shuffles carry pre-aggregated rows.
    """
    per_close = (keyed_rows(bars).where(F.col("close").isNotNull())
                 .groupBy("stock", "date", "close")
                 .agg(F.min(F.struct("loaded_at", "load_id")).alias("first"),
                      F.max(F.struct("loaded_at", "load_id")).alias("last")))
    per_bar = (per_close.groupBy("stock", "date")
               .agg(F.count("*").alias("versions"),
                    F.min(F.struct(F.col("first.loaded_at"), F.col("first.load_id"), F.col("close"))).alias("f"),
                    F.max(F.struct(F.col("last.loaded_at"), F.col("last.load_id"), F.col("close"))).alias("l")))
    return (per_bar.where(F.col("versions") >= 2)
            .select("stock", "date", "versions",
                    F.col("f.close").alias("first_close"),
                    F.col("l.close").alias("latest_close")))


def duplicate_loads(bars: DataFrame) -> DataFrame:
    """Loads written more than once: loads holding at least one exact repeated row.

    NULL equals NULL when rows are compared, as in grouping.
    """
    per_row = bars.groupBy(*RAW_BAR_COLUMNS).count()
    per_load = (per_row.groupBy("load_id")
                .agg(F.max("loaded_at").alias("loaded_at"),
                     F.sum("count").alias("rows"),
                     F.count("*").alias("distinct_rows")))
    return (per_load.where(F.col("rows") > F.col("distinct_rows"))
            .select("load_id", "loaded_at", "rows", "distinct_rows"))


def load_summary(bars: DataFrame) -> DataFrame:
    """Per load: rows, distinct symbols, newest bar not after the load time, and its lag in days."""
    in_time = F.when(F.col("date") <= F.col("loaded_at"), F.col("date"))
    per_load = (bars.groupBy("load_id")
                .agg(F.max("loaded_at").alias("loaded_at"),
                     F.count("*").alias("rows"),
                     F.count_distinct("stock").alias("stocks"),
                     F.max(in_time).alias("newest_date")))
    return per_load.select(
        "load_id", "loaded_at", "rows", "stocks", "newest_date",
        F.datediff(F.to_date("loaded_at"), F.to_date("newest_date")).alias("lag_days"),
    )


def symbol_coverage(bars: DataFrame, current: DataFrame | None = None) -> DataFrame:
    """Per symbol: current bars, their date range, missing closes, and loads that carried it."""
    current = current_closes(bars) if current is None else current
    cover = (current.groupBy("stock")
             .agg(F.count("*").alias("bars"),
                  F.min("date").alias("first_date"),
                  F.max("date").alias("last_date"),
                  F.count_if(F.col("close").isNull()).alias("null_closes")))
    loads = (bars.where(F.col("stock").isNotNull())
             .select("stock", "load_id").distinct()
             .groupBy("stock").agg(F.count("load_id").alias("loads")))
    return (cover.join(loads, "stock", "left")
            .select("stock", "bars", "first_date", "last_date", "null_closes",
                    F.coalesce(F.col("loads"), F.lit(0)).cast("bigint").alias("loads")))

