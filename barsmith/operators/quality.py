"""Data-quality checks on raw bars.

A check returns its violating rows and passes when there are none. The
report evaluates a whole suite: all row-level checks are fused into a single
aggregate over one scan, and each uniqueness check is one grouped count with
map-side partial aggregation.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.operators.indicators import OUTLIER_LIMIT
from barsmith.schemas import BAR_VALUE_COLUMNS, RAW_BAR_COLUMNS
from barsmith.functions.columns import ID_TIMESTAMP_FORMAT, ntz_literal


def midnight(today: date | datetime | str) -> Column:
    """Midnight of ``today`` as a timestamp without zone."""
    if isinstance(today, datetime):
        today = today.date()
    return ntz_literal(today if isinstance(today, date) else date.fromisoformat(str(today)))


def is_future(today) -> Column:
    """Dated after midnight of ``today``: a bar at 09:00 today fails, NULL passes."""
    return F.col("date") > midnight(today)


def is_not_positive() -> Column:
    return F.col("close") <= F.lit(0.0)


def is_negative() -> Column:
    return F.col("close") < F.lit(0.0)


def null_values(bars: DataFrame, columns: list[str] = BAR_VALUE_COLUMNS) -> DataFrame:
    """One row per raw row and per NULL column in it, with the column's name and the raw row."""
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    flagged = bars.select(F.explode(F.filter(names, lambda n: n.isNotNull())).alias("column_name"),
                          *RAW_BAR_COLUMNS)
    return flagged


def future_dates(bars: DataFrame, today) -> DataFrame:
    return bars.where(is_future(today)).select(*RAW_BAR_COLUMNS)


def nonpositive_closes(bars: DataFrame) -> DataFrame:
    return bars.where(is_not_positive()).select(*RAW_BAR_COLUMNS)


def negative_closes(bars: DataFrame) -> DataFrame:
    return bars.where(is_negative()).select(*RAW_BAR_COLUMNS)


def repeated_values(bars: DataFrame, column: str) -> DataFrame:
    """Non-NULL values of ``column`` found in more than one row, with their row counts."""
    counts = (bars.where(F.col(column).isNotNull())
              .groupBy(column).agg(F.count("*").alias("rows"))
              .where(F.col("rows") > 1))
    value = (F.date_format(F.col(column), ID_TIMESTAMP_FORMAT)
             if dict(bars.dtypes)[column].startswith("timestamp") else F.col(column).cast("string"))
    return counts.select(F.lit(column).alias("column_name"), value.alias("value"), "rows")


def declared_unique(bars: DataFrame) -> DataFrame:
    """The declared uniqueness checks on stock and on date, kept although normal data fails them."""
    return repeated_values(bars, "stock").unionByName(repeated_values(bars, "date"))


def repeated_keys(bars: DataFrame) -> DataFrame:
    """The real key check: a (stock, date) delivered more than once within one load."""
    return (bars.where(F.col("stock").isNotNull() & F.col("date").isNotNull())
            .groupBy("stock", "date", "load_id").agg(F.count("*").alias("rows"))
            .where(F.col("rows") > 1))


def row_check_counts(today) -> list[tuple[str, Column]]:
    """Failure counts of the row-level checks, in report order."""
    checks = [(f"not_null_{c}", F.col(c).isNull()) for c in BAR_VALUE_COLUMNS]
    # The model declaration repeats three not-null checks on the same table.
    checks += [(f"model_not_null_{c}", F.col(c).isNull()) for c in ("stock", "date", "close")]
    checks += [
        ("future_date", is_future(today)),
        ("close_positive", is_not_positive()),
        ("close_not_negative", is_negative()),
    ]
    return [(name, F.count_if(F.coalesce(cond, F.lit(False)))) for name, cond in checks]


def _unpivot_counts(agg_row: DataFrame, names: list[str]) -> DataFrame:
    return agg_row.unpivot([], names, "check_name", "failures")


def row_checks(bars: DataFrame, today) -> DataFrame:
    """All row-level checks over one scan: (check_name, failures)."""
    counts = row_check_counts(today)
    agg = bars.agg(*[c.alias(n) for n, c in counts])
    return _unpivot_counts(agg, [n for n, _ in counts])


def _distinct_repeats(bars: DataFrame, name: str, columns: list[str]) -> DataFrame:
    keyed = bars
    for c in columns:
        keyed = keyed.where(F.col(c).isNotNull())
    repeats = keyed.groupBy(*columns).count().where(F.col("count") > 1)
    return repeats.agg(F.count("*").alias("failures")).select(F.lit(name).alias("check_name"), "failures")


def check_report(bars: DataFrame, returns: DataFrame, today, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """The declared suite on raw bars: failures and 'pass' or 'fail' per check.

    Failing checks never stop the run; see :func:`raise_on_failure`.
    """
    parts = [
        row_checks(bars, today),
        _distinct_repeats(bars, "unique_stock", ["stock"]),
        _distinct_repeats(bars, "unique_date", ["date"]),
        _distinct_repeats(bars, "unique_stock_date_load", ["stock", "date", "load_id"]),
        returns.agg(F.count_if(F.abs("daily_return") > F.lit(limit)).alias("failures"))
               .select(F.lit("daily_return_range").alias("check_name"), "failures"),
    ]
    report = parts[0]
    for part in parts[1:]:
        report = report.unionByName(part)
    return report.select(
        "check_name",
        F.col("failures").cast("bigint").alias("failures"),
        F.when(F.col("failures") == 0, F.lit("pass")).otherwise(F.lit("fail")).alias("status"),
    )


class CheckFailed(AssertionError):
    pass


def raise_on_failure(report: DataFrame) -> None:
    """Raise when any check of a report failed; the report has one row per check."""
    failed = [r["check_name"] for r in report.where(F.col("status") == "fail").select("check_name").collect()]
    if failed:
        raise CheckFailed("failed checks: " + ", ".join(sorted(failed)))


def load_quality(bars: DataFrame, today) -> DataFrame:
    """Per load: rows and counts of rows failing the row checks."""
    return (bars.groupBy("load_id")
            .agg(F.count("*").alias("rows"),
                 F.count_if(F.col("stock").isNull() | F.col("date").isNull()).alias("null_keys"),
                 F.count_if(F.col("close").isNull()).alias("null_closes"),
                 F.count_if(F.coalesce(is_not_positive(), F.lit(False))).alias("nonpositive_closes"),
                 F.count_if(F.coalesce(is_future(today), F.lit(False))).alias("future_dates")))


def stock_quality(bars: DataFrame, returns: DataFrame, today, limit: float = OUTLIER_LIMIT) -> DataFrame:
    """Per stock: raw rows failing the row checks, and current bars with outlying returns."""
    raw = (bars.where(F.col("stock").isNotNull())
           .groupBy("stock")
           .agg(F.count("*").alias("rows"),
                F.count_if(F.col("close").isNull()).alias("null_closes"),
                F.count_if(F.coalesce(is_not_positive(), F.lit(False))).alias("nonpositive_closes"),
                F.count_if(F.coalesce(is_future(today), F.lit(False))).alias("future_dates")))
    outliers = (returns.groupBy("stock")
                .agg(F.count_if(F.abs("daily_return") > F.lit(limit)).alias("outliers")))
    return (raw.join(outliers, "stock", "left")
            .select("stock", "rows", "null_closes", "nonpositive_closes", "future_dates",
                    F.coalesce(F.col("outliers"), F.lit(0)).cast("bigint").alias("outliers")))


# A Monday, from which weekday counts are taken.
WEEKDAY_EPOCH = "1970-01-05"


def _weekdays_before(day) -> Column:
    """Weekdays (Monday to Friday) from the epoch Monday up to, not including, ``day``."""
    days = F.datediff(day, F.lit(WEEKDAY_EPOCH).cast("date"))
    return F.lit(5) * F.floor(days / F.lit(7)).cast("int") + F.least(F.pmod(days, F.lit(7)), F.lit(5))


def weekday_gaps(current: DataFrame) -> DataFrame:
    """Per stock, each stretch of weekdays with no current bar between two consecutive bars.

    Counted in closed form from the two dates, so a long gap costs no more
    than a short one. No holiday calendar is applied.
    """
    w = Window.partitionBy("stock").orderBy("date")
    pairs = current.select("stock", F.lag("date").over(w).alias("gap_start"), F.col("date").alias("gap_end"))
    start_day, end_day = F.to_date("gap_start"), F.to_date("gap_end")
    start_is_weekday = (F.weekday(start_day) < 5).cast("int")
    missing = _weekdays_before(end_day) - _weekdays_before(start_day) - start_is_weekday
    return (pairs.where(F.col("gap_start").isNotNull())
            .select("stock", "gap_start", "gap_end", missing.cast("bigint").alias("missing_weekdays"))
            .where(F.col("missing_weekdays") > 0))


def ohlc_violations(bars: DataFrame) -> DataFrame:
    """Raw rows whose prices contradict each other, with the first rule each breaks.

    Rules, in order: low above high, open outside [low, high], close outside
    [low, high], negative volume. NULL values break no rule.
    """
    low, high = F.col("low"), F.col("high")
    outside = lambda c: (F.col(c) < low) | (F.col(c) > high)
    rule = (F.when(low > high, F.lit("low_above_high"))
             .when(outside("open"), F.lit("open_outside_range"))
             .when(outside("close"), F.lit("close_outside_range"))
             .when(F.col("volume") < 0, F.lit("negative_volume")))
    return bars.select(rule.alias("rule"), *RAW_BAR_COLUMNS).where(F.col("rule").isNotNull())


def symbol_variants(bars: DataFrame) -> DataFrame:
    """Symbols written in more than one way (case or surrounding spaces), with each spelling's rows."""
    spelled = (bars.where(F.col("stock").isNotNull())
               .groupBy("stock").agg(F.count("*").alias("rows"))
               .withColumn("symbol", F.upper(F.trim(F.col("stock")))))
    w = Window.partitionBy("symbol")
    return (spelled.withColumn("spellings", F.count("*").over(w))
            .where(F.col("spellings") > 1)
            .select("symbol", "stock", "rows", "spellings"))


# Weekdays a symbol may lag the newest bar of its table before it counts as stale.
STALE_AFTER_WEEKDAYS = 5


def stale_symbols(bars: DataFrame, as_of_day, after: int = STALE_AFTER_WEEKDAYS) -> DataFrame:
    """Symbols whose newest bar is more than ``after`` weekdays before ``as_of_day``.

    Finds symbols that stopped trading or whose loads stopped arriving.
    """
    last = bars.groupBy("stock").agg(F.max("date").alias("last_date"))
    behind = _weekdays_before(ntz_literal(as_of_day).cast("date")) - _weekdays_before(F.to_date("last_date"))
    return (last.select("stock", "last_date", behind.cast("bigint").alias("weekdays_behind"))
            .where(F.col("weekdays_behind") > after))
