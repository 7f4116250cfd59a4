"""The mart and the return checks against plain loops over each symbol's bars."""

from collections import defaultdict

import pytest

from barsmith.functions import finite_double
from barsmith.plans import bars
from barsmith.plans.common import scope_tag


def expected_mart(rows):
    by_stock = defaultdict(list)
    for r in rows:
        if r.stock is not None and r.date is not None:
            by_stock[r.stock].append((r.date, r.close))
    out = {}
    for stock, series in by_stock.items():
        series.sort(key=lambda p: p[0])
        for i in range(max(len(series) - 90, 0), len(series)):
            def mean(back):
                closes = [c for _, c in series[max(i - back, 0):i + 1] if c is not None]
                return sum(closes) / len(closes) if closes else None
            close, before = series[i][1], series[i - 1][1] if i else None
            change = (close - before) / before * 100 if close is not None and before else None
            out[stock, series[i][0]] = (change, mean(7), mean(30))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_mart_follows_the_rules(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    expected = expected_mart(bars.current(spark, tables).select("stock", "date", "close").collect())
    mart = bars.market_analysis(spark, tables)
    got = {(r.stock, r.date): r for r in mart.collect() if r.stock is not None and r.date is not None}
    assert got.keys() == expected.keys()
    for key, values in expected.items():
        r = got[key].asDict()
        assert [r[c] for c in ("daily_return", "moving_avg_7d", "moving_avg_30d")] == pytest.approx(values, nan_ok=True)


def test_type_suffixes_are_not_numbers(spark):
    texts = spark.createDataFrame([("1.5d",), ("2f",), ("1.5",), ("-2e3",), ("NaN",), ("n/a",), ("",)], "t string")
    assert [r[0] for r in texts.select(finite_double("t")).collect()] == [None, None, 1.5, -2000.0, None, None, None]


def test_published_tables_are_named_by_their_input_alone():
    assert scope_tag("/a/b/") == scope_tag("/a/b") != scope_tag("/a/c")
