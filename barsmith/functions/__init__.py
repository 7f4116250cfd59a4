"""Column expressions shared by the operators; all are built-in Spark functions."""

from barsmith.functions.columns import (
    finite_double,
    is_finite,
    ntz_literal,
    pct_change,
    price_position,
    row_id,
    step_weekdays,
    strip_quotes,
    whole_long,
)

__all__ = [
    "finite_double",
    "is_finite",
    "ntz_literal",
    "pct_change",
    "price_position",
    "row_id",
    "step_weekdays",
    "strip_quotes",
    "whole_long",
]
