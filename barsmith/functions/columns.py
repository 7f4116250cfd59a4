"""Scalar column expressions.

Everything here compiles to JVM expressions inside whole-stage codegen; no
Python runs per row.
"""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text form of a timestamp inside a bar id, e.g. "IDX0_2024-10-15 00:00:00".
ID_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ntz_literal(value) -> Column:
    """An instant as a timestamp without zone, built from its text.

    Going through text keeps the wall-clock value whatever the time zones of
    the Python process and the session are; a date means its midnight.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, datetime):
        return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")
    if isinstance(value, date):
        return F.lit(value.isoformat()).cast("date").cast("timestamp_ntz")
    return F.lit(str(value)).cast("timestamp_ntz")


def pct_change(value, previous) -> Column:
    """Percent change, subtracting, dividing, then multiplying by 100.

    That order matters: 100 -> 130 gives exactly 30.0, while
    ``(value / previous - 1) * 100`` gives 30.000000000000004. A NULL or zero
    previous value gives NULL instead of an error under ANSI arithmetic.
    """
    value, previous = _col(value), _col(previous)
    return (value - previous) / F.nullif(previous, F.lit(0.0)) * F.lit(100.0)


def price_position(close, average, tag: str) -> Column:
    """'ABOVE_<tag>_MA' when close is strictly above the average, else 'BELOW_<tag>_MA'.

    Ties and NULLs fall to BELOW.
    """
    return (F.when(_col(close) > _col(average), F.lit(f"ABOVE_{tag}_MA"))
            .otherwise(F.lit(f"BELOW_{tag}_MA")))


def row_id(stock, date) -> Column:
    """Text id of a bar: stock, '_' and the timestamp; NULL if either part is NULL."""
    return F.concat(_col(stock), F.lit("_"), F.date_format(_col(date), ID_TIMESTAMP_FORMAT))


def strip_quotes(label) -> Column:
    """Remove every double quote from a series label."""
    return F.regexp_replace(_col(label), '"', "")


# A plain decimal number; casts alone would also take type suffixes such as 1.5d.
NUMBER = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"


def finite_double(text) -> Column:
    """A text number as a double, or NULL if it is not a finite number."""
    value = F.when(_col(text).rlike(NUMBER), _col(text).try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def whole_long(text) -> Column:
    """A text number as a bigint, or NULL if it is not whole; 300, 300.0 and 3e2 are the same number."""
    value = F.when(_col(text).rlike(NUMBER), F.trim(_col(text)).try_cast("decimal(38,18)"))
    return F.when(value % 1 == 0, value.try_cast("bigint"))


def is_finite(value) -> Column:
    """Neither NULL nor NaN nor infinite."""
    value = _col(value)
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def step_weekdays(start, steps) -> Column:
    """The timestamp ``steps`` weekdays after ``start`` (Monday to Friday, no holidays).

    A start on a weekend counts from the Friday before it.
    """
    start, steps = _col(start), _col(steps)
    # weekday(): Monday is 0, Sunday is 6.
    wd = F.weekday(start)
    back = F.when(wd >= 5, wd - 4).otherwise(F.lit(0))
    friday_or_start = F.timestamp_add("DAY", -back, start)
    base_wd = F.when(wd >= 5, F.lit(4)).otherwise(wd)
    offset = steps + F.lit(2) * F.floor((base_wd + steps) / F.lit(5)).cast("int")
    return F.timestamp_add("DAY", offset, friday_or_start)
