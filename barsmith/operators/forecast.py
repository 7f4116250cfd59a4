"""Forecasting every series at once with a random walk with drift.

For a series with ``n`` first differences ``d`` and last value ``y``::

    drift       = sum(d) / n
    sigma       = sqrt(max((sum(d*d) - sum(d)^2 / n) / (n - 1), 0))
    forecast(h) = y + h * drift
    bounds(h)   = forecast(h) -/+ z * sigma * sqrt(h * (1 + h / n))

(Hyndman and Athanasopoulos, Forecasting: Principles and Practice, ch. 5).
The model is a handful of sums, so fitting is one window pass and one
grouped aggregate over all series, with no Python and no per-series loop;
a model is one row per series. Future times step over weekdays.
"""

from __future__ import annotations

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import is_finite, step_weekdays, strip_quotes

# Series with fewer training points than this are skipped.
MIN_POINTS = 3
# Steps forecast ahead, and points held out when evaluating.
HORIZON = 7
# Points a series needs before it is evaluated on a hold-out.
MIN_EVAL_POINTS = 10
LEVEL = 0.95


def z_value(level: float = LEVEL) -> float:
    """Two-sided normal quantile of a prediction interval (1.959964 at 0.95)."""
    return NormalDist().inv_cdf((1 + level) / 2)


def training_points(current: DataFrame, key: str = "stock", ts: str = "date", target: str = "close") -> DataFrame:
    """Points with a finite target, as (key, ts, target)."""
    return current.where(is_finite(F.col(target))).select(key, ts, target)


def _sums(df: DataFrame, key: str, ts: str, target: str, valid: Column) -> DataFrame:
    """Adds the previous valid target within the key and the first difference."""
    w = Window.partitionBy(key).orderBy(ts).rowsBetween(Window.unboundedPreceding, -1)
    prev = F.last(F.when(valid, F.col(target)), ignorenulls=True).over(w)
    return df.select("*", valid.alias("_valid"), F.when(valid, F.col(target) - prev).alias("_d"))


def _sigma(s1: Column, s2: Column, n: Column) -> Column:
    return F.sqrt(F.greatest((s2 - s1 * s1 / n) / (n - F.lit(1)), F.lit(0.0)))


class UntrainableSeries(ValueError):
    pass


def fit(series: DataFrame, key: str = "stock", ts: str = "date", target: str = "close",
        min_points: int = MIN_POINTS, on_error: str = "skip") -> DataFrame:
    """One model row per series present in ``series``: points, last time, status and parameters.

    Rows whose target is NULL or not finite do not train; a series with fewer
    than ``min_points`` points gets status 'too_short' and no parameters, and
    the others are trained regardless. ``on_error="raise"`` fails instead.
    """
    valid = is_finite(F.col(target))
    rows = _sums(series.select(key, ts, target), key, ts, target, valid)
    agg = (rows.groupBy(key)
           .agg(F.count_if("_valid").alias("n_points"),
                F.max(F.when(F.col("_valid"), F.col(ts))).alias("last_date"),
                F.max_by(F.col(target), F.when(F.col("_valid"), F.col(ts))).alias("_last"),
                F.count("_d").alias("_n"),
                F.sum("_d").alias("_s1"),
                F.sum(F.col("_d") * F.col("_d")).alias("_s2")))
    ok = F.col("n_points") >= min_points
    if on_error == "raise":
        short = agg.where(~ok).select(key).limit(20).collect()
        if short:
            raise UntrainableSeries("too few points: " + ", ".join(str(r[key]) for r in short))
    n = F.col("_n").cast("double")
    params = F.create_map(
        F.lit("last_value"), F.col("_last"),
        F.lit("drift"), F.col("_s1") / n,
        F.lit("sigma"), _sigma(F.col("_s1"), F.col("_s2"), n),
        F.lit("n_diffs"), n,
    )
    return agg.select(
        key, "n_points", "last_date",
        F.when(ok, F.lit("ok")).otherwise(F.lit("too_short")).alias("status"),
        F.when(ok, params).alias("params"),
    )


def skipped(model: DataFrame, key: str = "stock") -> DataFrame:
    """Series the fit left out, with the reason."""
    return (model.where(F.col("status") != "ok")
            .select(key, "n_points", F.col("status").alias("reason")))


def forecast(model: DataFrame, periods: int = HORIZON, level: float = LEVEL, key: str = "stock",
             freq: str = "weekday") -> DataFrame:
    """``periods`` future points per trained series with a prediction interval."""
    z = F.lit(z_value(level))
    trained = model.where(F.col("status") == "ok")
    steps = trained.select(key, "last_date", "params", F.explode(F.sequence(F.lit(1), F.lit(periods))).alias("h"))
    p = F.col("params")
    h = F.col("h").cast("double")
    point = p["last_value"] + h * p["drift"]
    spread = z * p["sigma"] * F.sqrt(h * (F.lit(1.0) + h / p["n_diffs"]))
    ts = (step_weekdays("last_date", F.col("h")) if freq == "weekday"
          else F.timestamp_add("DAY", F.col("h"), F.col("last_date")))
    return steps.select(
        key, ts.alias("ts"), point.alias("forecast"),
        (point - spread).alias("lower_bound"), (point + spread).alias("upper_bound"),
    )


def _error_metrics(df: DataFrame, group: list[str]) -> DataFrame:
    err = F.col("forecast") - F.col("actual")
    inside = (F.col("actual") >= F.col("lower_bound")) & (F.col("actual") <= F.col("upper_bound"))
    ape = F.when(F.col("actual") != 0, F.abs(err) / F.abs(F.col("actual")) * F.lit(100.0))
    return (df.groupBy(*group)
            .agg(F.count("*").alias("_points"),
                 F.avg(F.abs(err)).alias("mae"),
                 # With equal errors the two are the same number; rounding must not put the root below the mean.
                 F.greatest(F.avg(F.abs(err)), F.sqrt(F.avg(err * err))).alias("rmse"),
                 F.avg(ape).alias("mape"),
                 F.avg(F.when(inside, F.lit(1.0)).otherwise(F.lit(0.0))).alias("coverage")))


def evaluate(points: DataFrame, holdout: int = HORIZON, min_points: int = MIN_EVAL_POINTS,
             level: float = LEVEL, key: str = "stock", ts: str = "date", target: str = "close") -> DataFrame:
    """Accuracy per series on its newest ``holdout`` points, trained on the rest.

    Step h of the forecast is compared with the h-th held-out point.
    """
    w_all = Window.partitionBy(key)
    w_new = Window.partitionBy(key).orderBy(F.col(ts).desc())
    ranked = points.select(key, ts, target,
                           F.count("*").over(w_all).alias("_count"),
                           F.row_number().over(w_new).alias("_rank"))
    eligible = ranked.where(F.col("_count") >= min_points)
    train = eligible.where(F.col("_rank") > holdout).select(key, ts, target)
    held = eligible.where(F.col("_rank") <= holdout).select(
        key, (F.lit(holdout + 1) - F.col("_rank")).alias("h"), F.col(target).alias("actual"))
    model = fit(train, key, ts, target, min_points=2)
    steps = (forecast(model, holdout, level, key)
             .withColumn("h", F.row_number().over(Window.partitionBy(key).orderBy("ts"))))
    joined = steps.join(held, [key, "h"])
    return _error_metrics(joined, [key]).select(
        key, F.lit(holdout).alias("holdout"), "mae", "rmse", "mape", "coverage")


def backtest(points: DataFrame, horizon: int = HORIZON, min_points: int = MIN_POINTS, level: float = LEVEL,
             key: str = "stock", ts: str = "date", target: str = "close") -> DataFrame:
    """Rolling-origin backtest: every point with enough history is a forecast origin.

    The model at an origin is the running sums of differences up to it, so all
    origins of a series come from one ordered window pass, and the actual
    ``h`` steps later is a ``lead``. Returns accuracy per series and step.
    """
    z = F.lit(z_value(level))
    w = Window.partitionBy(key).orderBy(ts)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = F.col(target) - F.lag(target).over(w)
    with_d = points.select(key, ts, target, d.alias("_d"), F.row_number().over(w).alias("_k"))
    origins = with_d.select(
        key, ts, target, "_k",
        F.sum("_d").over(upto).alias("_s1"),
        F.sum(F.col("_d") * F.col("_d")).over(upto).alias("_s2"),
        F.array(*[F.lead(target, h).over(w) for h in range(1, horizon + 1)]).alias("_ahead"),
    ).where(F.col("_k") >= min_points)
    n = (F.col("_k") - F.lit(1)).cast("double")
    drift = F.col("_s1") / n
    sigma = _sigma(F.col("_s1"), F.col("_s2"), n)
    steps = origins.select(key, target, drift.alias("_drift"), sigma.alias("_sigma"), n.alias("_n"),
                           F.posexplode("_ahead").alias("_pos", "actual"))
    h = (F.col("_pos") + F.lit(1)).cast("double")
    point = F.col(target) + h * F.col("_drift")
    spread = z * F.col("_sigma") * F.sqrt(h * (F.lit(1.0) + h / F.col("_n")))
    scored = steps.where(F.col("actual").isNotNull()).select(
        key, (F.col("_pos") + F.lit(1)).alias("horizon"), "actual", point.alias("forecast"),
        (point - spread).alias("lower_bound"), (point + spread).alias("upper_bound"))
    return (_error_metrics(scored, [key, "horizon"])
            .select(key, "horizon", F.col("_points").alias("origins"), "mae", "rmse", "mape", "coverage"))


def actuals_with_forecast(current: DataFrame, forecasts: DataFrame, key: str = "stock") -> DataFrame:
    """Every bar as an actual, stacked with the forecast rows; skipped series keep their actuals."""
    null = F.lit(None).cast("double")
    actuals = current.select(F.col(key).alias("stock"), "date", F.col("close").alias("actual"),
                             null.alias("forecast"), null.alias("lower_bound"), null.alias("upper_bound"))
    ahead = forecasts.select(strip_quotes(F.col(key)).alias("stock"), F.col("ts").alias("date"),
                             null.alias("actual"), "forecast", "lower_bound", "upper_bound")
    return actuals.unionByName(ahead)


def realized(forecasts: DataFrame, current: DataFrame, key: str = "stock") -> DataFrame:
    """Forecasts matched with the bar that later arrived for their time, with error and interval hit.

    ``actual`` is NULL when no current bar has that date; such rows stay so a
    missing bar is visible.
    """
    steps = forecasts.withColumn("horizon", F.row_number().over(Window.partitionBy(key).orderBy("ts")))
    bars = current.select(F.col(key), F.col("date").alias("ts"), F.col("close").alias("actual"))
    joined = steps.join(bars, [key, "ts"], "left")
    inside = (F.col("actual") >= F.col("lower_bound")) & (F.col("actual") <= F.col("upper_bound"))
    return joined.select(key, "horizon", "ts", "forecast", "lower_bound", "upper_bound", "actual",
                         (F.col("forecast") - F.col("actual")).alias("error"), inside.alias("inside"))
