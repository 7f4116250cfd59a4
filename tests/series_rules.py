"""Plain-Python statements of what the jobs over close series return, one stock at a time."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime

import pandas as pd


def current_closes(tables_dir, loaded_by=datetime.max):
    """{stock: {date: close}} of the winning rows among the loads made by an instant."""
    best = {}
    frame = pd.read_parquet(f"{tables_dir}/market_bars.parquet", columns=["stock", "date", "close", "load_id", "loaded_at"])
    for stock, date, close, load, at in frame.itertuples(index=False):
        if isinstance(stock, str) and not pd.isna(date) and at.to_pydatetime() <= loaded_by:
            # pandas reads NULL as NaN; the stored tables hold no NaN of their own.
            rank = (at, load, -math.inf if close != close else close)
            if (stock, date) not in best or rank > best[stock, date]:
                best[stock, date] = rank
    out = defaultdict(dict)
    for (stock, date), (_, _, close) in sorted(best.items()):
        out[stock][date.to_pydatetime()] = close
    return out


def priced(series):
    return {d: c for d, c in series.items() if math.isfinite(c) and c > 0}


def beta(own, market):
    """(pairs, beta, correlation) or None."""
    dates = sorted(own.keys() & market.keys())
    moves = [tuple((s[b] - s[a]) / s[a] * 100 for s in (own, market)) for a, b in zip(dates, dates[1:])]
    if len(moves) < 2:
        return None
    mean = [math.fsum(m[i] for m in moves) / len(moves) for i in (0, 1)]
    together = lambda i, j: math.fsum((m[i] - mean[i]) * (m[j] - mean[j]) for m in moves)
    flat = [len({m[i] for m in moves}) == 1 for i in (0, 1)]
    return (len(moves), None if flat[1] else together(0, 1) / together(1, 1),
            None if any(flat) else together(0, 1) / math.sqrt(together(0, 0) * together(1, 1)))


def backtest(closes):
    """(steps, steps held, growth, growth by the rule) or None."""
    held, hold, rule = 0, 1.0, 1.0
    for i in range(len(closes) - 1):
        window = closes[max(0, i - 30):i + 1]
        growth = closes[i + 1] / closes[i]
        hold *= growth
        if closes[i] > sum(window) / len(window):
            held, rule = held + 1, rule * growth
    return (len(closes) - 1, held, hold, rule) if len(closes) > 1 else None


def smoothed(closes, weight, trend_weight, with_trend):
    """(sum of squared errors, level, trend)"""
    level, squares = closes[0], 0.0
    trend = (closes[-1] - closes[0]) / max(len(closes) - 1, 1) if with_trend else 0.0
    for y in closes[1:]:
        error = y - level - trend
        level, trend, squares = level + trend + weight * error, trend + weight * trend_weight * error, squares + error * error
    return squares, level, trend


def held_out_errors(closes, settings, holdout=7):
    """{model: mean error on the newest closes}, each model with its best setting on the others."""
    train, held, best = closes[:-holdout], closes[-holdout:], {}
    for name, *setting in settings:
        fit = smoothed(train, *setting)
        if name not in best or fit[0] < best[name][0]:
            best[name] = fit
    return {name: sum(abs(level + (h + 1) * trend - y) for h, y in enumerate(held)) / holdout for name, (_, level, trend) in best.items()}
