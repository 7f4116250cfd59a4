"""How likely a stock's next bar closes higher, told by one logistic model over all stocks."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import ntz_literal
from barsmith.operators.indicators import LONG_PRECEDING, SHORT_PRECEDING, daily_returns, moving_average
from barsmith.operators.markets import priced

INPUTS = ["daily_return", "to_short_average", "to_long_average"]
# Logarithms of the inputs are cut at this size, so a split or a wrong price can't rule the model.
LARGEST_MOVE = 0.25
# Share of the dates, from the first, that the model may learn from.
TRAINING_SHARE = 0.8


def examples(current: DataFrame) -> DataFrame:
    """Bars with a neighbour on both sides: the inputs, whether the next close is higher, and the next date."""
    by_date = Window.partitionBy("stock").orderBy("date")
    bars = daily_returns(priced(current))
    bars = moving_average(moving_average(bars, SHORT_PRECEDING, out="short"), LONG_PRECEDING, out="long")
    size = lambda ratio: F.greatest(F.least(F.ln(ratio), F.lit(LARGEST_MOVE)), F.lit(-LARGEST_MOVE))
    return (bars.select("stock", "date", F.when(F.col("daily_return").isNotNull(), size(F.greatest(1 + F.col("daily_return") / 100, F.lit(1e-9)))).alias("daily_return"),
                        size(F.col("close") / F.col("short")).alias("to_short_average"), size(F.col("close") / F.col("long")).alias("to_long_average"),
                        (F.lead("close").over(by_date) > F.col("close")).alias("rose"), F.lead("date").over(by_date).alias("next_date"))
            .where("daily_return is not null and next_date is not null"))


def cut_off(rows: DataFrame, share: float = TRAINING_SHARE):
    """The date up to which ``share`` of the different dates lie; None without rows. Dates are as many as trading days."""
    dates = F.sort_array(F.collect_set("date"))
    return rows.agg(F.when(F.size(dates) > 0, F.element_at(dates, F.greatest(F.ceil(F.size(dates) * share), F.lit(1)).cast("int")))).first()[0]


def fit_direction(rows: DataFrame, upto) -> DataFrame | None:
    """The model as one row of weights, learnt from examples whose outcome was known at ``upto``; None if all or none rose."""
    known = rows.where(F.col("next_date") <= ntz_literal(upto)).select(F.col("rose").cast("double").alias("label"), *INPUTS)
    if known.select("label").distinct().count() < 2:
        return None
    fitted = LogisticRegression(regParam=0.001, maxIter=50).fit(VectorAssembler(inputCols=INPUTS, outputCol="features").transform(known))
    weights = [float(w) for w in fitted.coefficients]
    return rows.sparkSession.createDataFrame([(upto, float(fitted.intercept), *weights)], f"trained_upto timestamp_ntz, base double, {', '.join(f'{c} double' for c in INPUTS)}")


def direction_probability(model) -> Column:
    """The chance of a higher next close, from the columns of :func:`examples` and a row of weights."""
    score = F.lit(model["base"])
    for name in INPUTS:
        score = score + F.lit(model[name]) * F.col(name)
    return 1 / (1 + F.exp(-score))
