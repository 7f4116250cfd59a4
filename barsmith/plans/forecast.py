"""Forecast jobs: fit, skipped series, horizon, evaluation, backtest and the final table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.functions import ntz_literal
from barsmith.operators import bars as B
from barsmith.operators import direction as D
from barsmith.operators import forecast as M
from barsmith.operators import model_choice as S
from barsmith.operators.quality import midnight
from barsmith.plans.common import job_store
from barsmith.plans.params import CHECK_TODAY
from barsmith.sources.tables import read_table


def _current(spark, tables_dir):
    return B.current_closes(read_table(spark, tables_dir, "market_bars"))


def model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.fit(_current(spark, tables_dir))


def forecast_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train every series at once and store the model, replacing the previous one."""
    store = job_store(spark, tables_dir)
    return store.publish(model(spark, tables_dir), "forecast_model")


def forecast_skipped_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.skipped(model(spark, tables_dir))


def horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.forecast(model(spark, tables_dir))


def forecast_horizon(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven future points per trained stock; publishes the forecast table."""
    store = job_store(spark, tables_dir)
    return store.publish(horizon(spark, tables_dir), "forecast")


def forecast_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.evaluate(M.training_points(_current(spark, tables_dir)))


def forecast_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.backtest(M.training_points(_current(spark, tables_dir)))


def train_and_predict(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit, report metrics, forecast and publish the final table of actuals and forecasts.

    Each output is written as a new version; the final table replaces the
    previous one only when its write completes.
    """
    store = job_store(spark, tables_dir)
    current = store.publish(_current(spark, tables_dir), "forecast_closes")  # the loads are merged once for all steps
    fitted = store.publish(M.fit(current), "forecast_model")
    store.write(M.evaluate(M.training_points(current)), "forecast_metrics")
    forecasts = store.publish(M.forecast(fitted), "forecast")
    return store.publish(M.actuals_with_forecast(current, forecasts), "market_data_final")


# Share of loads, by load time, that a realized-accuracy forecast is trained on.
REALIZED_TRAIN_SHARE = 0.8


def realized_cutoff(raw: DataFrame, share: float = REALIZED_TRAIN_SHARE):
    """The load instant below which ``share`` of the distinct loads fall (one value)."""
    loads = raw.select("load_id", "loaded_at").distinct()
    return loads.agg(F.percentile_approx("loaded_at", share, 100000)).first()[0]


def forecast_realized(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy, in production terms, of a forecast made from earlier loads.

    Trains on the current bars, dated up to the cut-off instant, of the loads
    made by then; forecasts seven weekdays ahead; and matches each step with
    the current bar that later loads delivered for that day.
    """
    raw = read_table(spark, tables_dir, "market_bars")
    cutoff = realized_cutoff(raw)
    earlier = B.current_closes(raw)
    if cutoff is not None:
        earlier = B.current_closes(B.loaded_by(raw, cutoff)).where(F.col("date") <= ntz_literal(cutoff))
    return M.realized(M.forecast(M.fit(earlier)), B.current_closes(raw))


def forecast_select_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Choose a forecaster per stock; publish the choice, the refitted models and their forecasts.

    The closes of each stock are brought together once and read back for the
    choice and the refit.
    """
    store = job_store(spark, tables_dir)
    series = store.publish(S.series_of(_current(spark, tables_dir)), "close_series")
    chosen = store.publish(S.choose_models(series), "chosen_forecasters")
    models = store.publish(S.refit(series, chosen), "chosen_forecast_models")
    store.write(S.forecast_chosen(models), "chosen_forecasts")
    return chosen


def mart_direction_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train the direction model on the older dates, store it, and score the later bars with it."""
    store = job_store(spark, tables_dir)
    bars = _current(spark, tables_dir).where(F.col("date") <= midnight(CHECK_TODAY))
    rows = store.publish(D.examples(bars), "direction_examples")
    upto = D.cut_off(rows)
    model = None if upto is None else D.fit_direction(rows, upto)
    if model is None:
        return rows.select("stock", "date", "rose", F.lit(0.5).alias("probability")).limit(0)
    weights = store.publish(model, "direction_model").first()
    return rows.where(F.col("date") > ntz_literal(upto)).select("stock", "date", "rose", D.direction_probability(weights).alias("probability"))
