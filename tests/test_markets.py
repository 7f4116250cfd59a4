"""Market jobs against plain loops over each stock's closes."""

import math
from datetime import datetime, timedelta

import pytest

from barsmith.operators import markets as K
from barsmith.operators import model_choice as S
from barsmith.plans import forecast, markets
from barsmith.plans.common import job_store
from barsmith.schemas import MARKET_BARS
from tests import series_rules as R
from tests.builders import LOADED, bars, series

FOLDERS = ["sf0.01", "odd"]


def same(got, wanted):
    assert got.keys() == wanted.keys()
    for key in got:
        for a, b in zip(got[key], wanted[key], strict=True):
            assert a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)), (key, got[key], wanted[key])


@pytest.mark.parametrize("folder", FOLDERS)
def test_benchmark_beta(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    own = {stock: R.priced(s) for stock, s in R.current_closes(tables).items()}
    wanted = {stock: R.beta(s, own["IDX0"]) for stock, s in own.items() if stock != "IDX0"}
    same({r[0]: tuple(r)[1:] for r in markets.benchmark_beta(spark, tables).collect()}, {k: v for k, v in wanted.items() if v})


def test_beta_of_flat_series(spark):
    rows = series("IDX0", [10.0, 20.0, 40.0, 80.0]) + series("A", [1.0, 2.0, 3.0, 4.0]) + series("B", [5.0] * 4) + series("C", [1.0, 2.0])
    same({r[0]: tuple(r)[1:] for r in K.benchmark_beta(bars(spark, rows), "IDX0").collect()}, {"A": (3, None, None), "B": (3, None, None)})
    rows = series("IDX0", [10.0, 20.0, 30.0, 80.0]) + series("B", [5.0] * 4)
    same({r[0]: tuple(r)[1:] for r in K.benchmark_beta(bars(spark, rows), "IDX0").collect()}, {"B": (3, 0.0, None)})


@pytest.mark.parametrize("folder", FOLDERS)
def test_position_backtest(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    wanted = {stock: R.backtest(list(R.priced(s).values())) for stock, s in R.current_closes(tables).items()}
    same({r[0]: tuple(r)[1:] for r in markets.position_backtest(spark, tables).collect()}, {k: v for k, v in wanted.items() if v})


def test_backtest_over_five_thousand_bars(spark):
    closes = [math.exp(math.sin(i / 9) + (i % 7) / 50) for i in range(5000)]
    extremes = [1e-300, 1e300, 1e-300, 1e300]
    rows = series("A", closes, datetime(2001, 1, 1)) + series("B", [None, 0.0, -1.0, float("nan"), float("inf"), 3.0]) + series("C", extremes)
    got = {r[0]: tuple(r)[1:] for r in K.position_backtest(bars(spark, rows)).collect()}
    assert got.pop("C")[:2] == (3, 1)
    same(got, {"A": R.backtest(closes)})


@pytest.mark.parametrize("folder", FOLDERS)
def test_market_breadth(spark, data_root, folder):
    tables, wanted = f"{data_root}/{folder}", {}
    for closes in R.current_closes(tables).values():
        dates, values = list(closes), [c if math.isfinite(c) else None for c in closes.values()]
        for i, (day, close) in enumerate(zip(dates, values)):
            known = [[c for c in values[max(0, i - n):i + 1] if c is not None] for n in (7, 30)]
            before = values[i - 1] if i else None
            move = (close - before) / before if close is not None and before else 0
            row = wanted.setdefault(day, [0] * 5)
            for place, true in enumerate([True, move > 0, move < 0, *(close is not None and close > sum(k) / len(k) for k in known)]):
                row[place] += true
    got = {r[0]: tuple(r)[1:] for r in markets.market_breadth(spark, tables).collect()}
    assert got.keys() == wanted.keys()
    # A close within rounding of its average may fall on either side.
    assert all(a[:3] == tuple(b[:3]) and abs(a[3] - b[3]) + abs(a[4] - b[4]) <= 1 for a, b in ((got[k], wanted[k]) for k in got))
    assert sum(a != tuple(b) for a, b in ((got[k], wanted[k]) for k in got)) <= 3


def test_monthly_bars_skip_missing_values(spark):
    nan, day = float("nan"), lambda m, d: datetime(2024, m, d)
    rows = [("A", nan, 5.0, nan, 1.0, 10, day(1, 2)), ("A", 2.0, nan, 3.0, None, None, day(1, 3)), ("A", 4.0, 4.0, 1.5, nan, 5, day(1, 31)),
            ("A", None, None, None, None, None, day(3, 1)), ("a", 7.0, 7.0, 7.0, 7.0, 7, day(1, 31))]
    frame = spark.createDataFrame([(*r, 1, LOADED) for r in rows], MARKET_BARS)
    assert sorted(tuple(r) for r in K.monthly_bars(frame).collect()) == [
        ("A", day(1, 1), 3, 2.0, 5.0, 1.5, 1.0, 15), ("A", day(3, 1), 1, None, None, None, None, None), ("a", day(1, 1), 1, 7.0, 7.0, 7.0, 7.0, 7)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_chosen_forecasters(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    got = {r.stock: r for r in forecast.forecast_select_model(spark, tables).collect()}
    closes = {stock: [c for c in s.values() if math.isfinite(c)] for stock, s in R.current_closes(tables).items()}
    assert got.keys() == {stock for stock, c in closes.items() if len(c) >= 10}
    for stock, r in got.items():
        errors = R.held_out_errors(closes[stock], S.SETTINGS)
        assert math.isclose(r.mae, min(errors.values()), rel_tol=1e-9) and math.isclose(r.mae, errors[r.model], rel_tol=1e-9)
        assert 0 <= r.mae <= r.naive_mae and math.isclose(r.naive_mae, errors["last_value"], rel_tol=1e-9)
    store = job_store(spark, tables)
    models = {r.stock: r for r in store.read("chosen_forecast_models").collect()}
    assert {k: m.model for k, m in models.items()} == {k: r.model for k, r in got.items()}
    for stock, m in models.items():
        best = min((R.smoothed(closes[stock], *setting) for name, *setting in S.SETTINGS if name == m.model), key=lambda fit: fit[0])
        assert math.isclose(m.level, best[1], rel_tol=1e-9) and m.n_points == len(closes[stock])
    ahead = store.read("chosen_forecasts").collect()
    assert len(ahead) == 7 * len(got) and all(r.lower_bound <= r.forecast <= r.upper_bound for r in ahead)


def test_held_out_closes_reach_no_candidate(spark):
    """The seven newest closes differ; fitted models see only the older ones, so errors move with them and nothing else."""
    older = [float(10 + i % 4) for i in range(20)]
    rows = series("A", older + [50.0] * 7) + series("B", older + [60.0] * 7) + series("C", [1.0] * 9)
    got = {r.stock: r for r in S.choose_models(S.series_of(bars(spark, rows))).collect()}
    assert got.keys() == {"A", "B"} and got["A"].model == got["B"].model
    assert got["B"].mae - got["A"].mae == pytest.approx(10) and got["B"].naive_mae - got["A"].naive_mae == pytest.approx(10)
