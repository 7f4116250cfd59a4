"""Choosing a forecaster for every stock on closes it has not seen.

All candidates are exponential smoothing with different settings::

    error = y - (level + trend)
    level = level + trend + weight * error
    trend = trend + weight * trend_weight * error

``last_value`` has weight 1 and no trend, ``drift`` weight 1 and the mean step
as its fixed trend, ``smoothing`` a fitted weight and no trend, ``trend`` both
weights fitted. The recurrence is a fold over a stock's closes in order, once
for each setting; a stock has one close a day, so its closes fit into a row.
(Hyndman and Athanasopoulos, Forecasting: Principles and Practice, ch. 8.)
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barsmith.functions import step_weekdays
from barsmith.operators.forecast import HORIZON, LEVEL, MIN_EVAL_POINTS, training_points, z_value

WEIGHTS = (0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)
TREND_WEIGHTS = (0.05, 0.1, 0.3)
# (name, weight, weight of the trend, whether the trend starts with the mean step); of equal errors the first wins.
SETTINGS = ([("last_value", 1.0, 0.0, False), ("drift", 1.0, 0.0, True)]
            + [("smoothing", w, 0.0, False) for w in WEIGHTS]
            + [("trend", w, t, True) for w in WEIGHTS for t in TREND_WEIGHTS])


def _settings(names: Column | None = None) -> Column:
    rows = [F.struct(F.lit(i).alias("place"), F.lit(name).alias("model"), F.lit(w).alias("weight"),
                     F.lit(t).alias("trend_weight"), F.lit(steps).alias("steps")) for i, (name, w, t, steps) in enumerate(SETTINGS)]
    every = F.array(*rows)
    return every if names is None else F.filter(every, lambda s: s["model"] == names)


def _smoothed(closes: Column, setting: Column) -> Column:
    """Level, trend and sum of squared one-step errors after the last close."""
    first = closes[0]
    mean_step = (F.element_at(closes, -1) - first) / F.greatest(F.size(closes) - 1, F.lit(1))
    start = F.struct(first.alias("level"), F.when(setting["steps"], mean_step).otherwise(F.lit(0.0)).alias("trend"), F.lit(0.0).alias("squares"))

    def step(state: Column, close: Column) -> Column:
        error = close - state["level"] - state["trend"]
        return F.struct((state["level"] + state["trend"] + setting["weight"] * error).alias("level"),
                        (state["trend"] + setting["weight"] * setting["trend_weight"] * error).alias("trend"),
                        (state["squares"] + error * error).alias("squares"))

    return F.aggregate(F.slice(closes, F.lit(2), F.size(closes)), start, step)


def _fitted(series: DataFrame, names: Column | None = None) -> DataFrame:
    """For each stock and model the setting with the smallest one-step errors over ``closes``; other columns stay."""
    others = [c for c in series.columns if c not in ("stock", "closes")]
    tried = (series.select("*", F.size("closes").alias("n_points"), F.explode(_settings(names)).alias("_s"))
             .select("stock", "n_points", *others, "_s", _smoothed(F.col("closes"), F.col("_s")).alias("_f")))
    best = F.min(F.struct(F.col("_f.squares").alias("squares"), F.col("_s.place").alias("place"), F.col("_s").alias("s"), F.col("_f").alias("f")))
    return (tried.groupBy("stock", F.col("_s.model").alias("model"))
            .agg(best.alias("_b"), *[F.any_value(c).alias(c) for c in ("n_points", *others)])
            .select("stock", "model", "n_points", *others, F.col("_b.s.weight").alias("weight"), F.col("_b.s.trend_weight").alias("trend_weight"),
                    F.col("_b.f.level").alias("level"), F.col("_b.f.trend").alias("trend"),
                    F.sqrt(F.col("_b.squares") / F.greatest(F.col("n_points") - 1, F.lit(1))).alias("sigma")))


def series_of(current: DataFrame) -> DataFrame:
    """Each stock's finite closes in order of date, and its last date."""
    ordered = F.sort_array(F.collect_list(F.struct("date", "close")))
    return (training_points(current).groupBy("stock").agg(ordered.alias("_p"))
            .select("stock", F.transform("_p", lambda p: p["close"]).alias("closes"), F.element_at("_p", -1)["date"].alias("last_date")))


def choose_models(series: DataFrame, holdout: int = HORIZON, min_points: int = MIN_EVAL_POINTS) -> DataFrame:
    """Per stock with enough closes the model with the smallest mean error on its newest ``holdout`` closes.

    Returns ``stock``, ``model``, ``mae`` and ``naive_mae``, the error of
    repeating the last close. Settings are fitted on the older closes alone.
    """
    points = F.size("closes")
    split = series.where(points >= min_points).select(
        "stock", F.slice("closes", F.lit(1), points - holdout).alias("closes"), F.slice("closes", points - holdout + 1, F.lit(holdout)).alias("held"))
    misses = F.transform("held", lambda y, h: F.abs(F.col("level") + (h + 1) * F.col("trend") - y))
    judged = _fitted(split).withColumn("mae", F.aggregate(misses, F.lit(0.0), lambda a, b: a + b) / holdout)
    place = F.array_position(F.array(*[F.lit(name) for name in dict.fromkeys(s[0] for s in SETTINGS)]), F.col("model"))
    return (judged.groupBy("stock")
            .agg(F.min(F.struct("mae", place.alias("place"), "model")).alias("_b"),
                 F.max(F.when(F.col("model") == "last_value", F.col("mae"))).alias("naive_mae"))
            .select("stock", "_b.model", "_b.mae", "naive_mae"))


def refit(series: DataFrame, chosen: DataFrame) -> DataFrame:
    """The chosen model of each stock fitted on all of its closes."""
    return _fitted(series.join(chosen.select("stock", F.col("model").alias("_model")), "stock"), F.col("_model")).drop("_model")


def forecast_chosen(models: DataFrame, periods: int = HORIZON, level: float = LEVEL) -> DataFrame:
    """``periods`` future points of each fitted model with a prediction interval, in the form of the other forecasts."""
    steps = models.select("*", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("h"))
    # The error of step h is that of every step before it, as far as level and trend take it on.
    passed_on = F.aggregate(F.sequence(F.lit(0), F.col("h") - 1), F.lit(0.0), lambda sum, j: sum + F.when(j == 0, F.lit(1.0)).otherwise(
        F.pow(F.col("weight") * (1 + j * F.col("trend_weight")), F.lit(2))))
    point = F.col("level") + F.col("h") * F.col("trend")
    spread = z_value(level) * F.col("sigma") * F.sqrt(passed_on)
    return steps.select("stock", step_weekdays("last_date", F.col("h")).alias("ts"), point.alias("forecast"),
                        (point - spread).alias("lower_bound"), (point + spread).alias("upper_bound"))
