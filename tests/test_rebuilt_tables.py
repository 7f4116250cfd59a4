"""Rebuilt histories, consolidated bars and the direction model against plain loops."""

import math
from collections import defaultdict
from datetime import datetime

import pandas as pd
import pytest

from barsmith.operators import direction as D
from barsmith.operators import history as H
from barsmith.plans import bars, forecast, history, ingest, quality
from barsmith.plans.params import AS_OF_LOADS
from barsmith.schemas import MARKET_BARS
from tests import quote_rules as R
from tests import series_rules as S
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def table(tables, name):
    frame = pd.read_parquet(f"{tables}/{name}.parquet").astype(object)
    return frame.where(frame.notna(), None)


@pytest.mark.parametrize("folder", FOLDERS)
def test_compact_history(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    low = lambda x: (x is not None, x if x is not None else 0)
    versions = defaultdict(dict)
    for r in table(tables, "bar_snapshots").itertuples(index=False):
        if r.id is not None:
            rank = [low(getattr(r, c)) for c in ("close", "moving_avg_7d", "moving_avg_30d", "updated_at", "stock", "date")]
            if r.valid_from not in versions[r.id] or rank > versions[r.id][r.valid_from][0]:
                versions[r.id][r.valid_from] = rank, r
    wanted = []
    for own in versions.values():
        kept = []
        for _, (_, r) in sorted(own.items()):
            if not kept or kept[-1]["close"] != r.close:
                if kept:
                    kept[-1]["valid_to"] = r.valid_from
                kept.append({**r._asdict(), "valid_to": None})
        wanted += kept
    got = history.snapshot_compact(spark, tables)
    assert_same_rows(got, pd.DataFrame(wanted, columns=H.HISTORY_COLUMNS).astype(object))
    assert_same_rows(H.compacted(got), got.toPandas())


@pytest.mark.parametrize("folder", FOLDERS)
def test_replayed_batches(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    requests, responses = (pd.read_parquet(f"{tables}/{name}.parquet") for name in ("quote_requests", "quote_responses"))
    batches = defaultdict(dict)
    for r in R.expected_bars(R.decide(requests, responses)).itertuples(index=False):
        own = batches[r.batch_id].setdefault(r.stock, {})
        own[r.date] = max(r.close, own.get(r.date, r.close))
    at = requests.groupby("batch_id")["requested_at"].max()
    latest, wanted = {}, []
    for batch in sorted(batches, key=lambda b: (at[b], b)):
        for stock, closes in batches[batch].items():
            days = sorted(closes)
            for i, day in enumerate(days):
                before = latest.get((stock, day))
                if before and before["valid_from"] == at[batch]:
                    continue
                mean = lambda n: sum(closes[d] for d in days[max(0, i - n):i + 1]) / len(days[max(0, i - n):i + 1]) if i >= len(days) - 90 else None
                if before:
                    before["valid_to"] = at[batch]
                latest[stock, day] = {"id": f"{stock}_{day}", "stock": stock, "date": day, "close": closes[day], "moving_avg_7d": mean(7),
                                      "moving_avg_30d": mean(30), "updated_at": at[batch], "valid_from": at[batch], "valid_to": None}
                wanted.append(latest[stock, day])
    assert_same_rows(history.snapshot_replay_batches(spark, tables), pd.DataFrame(wanted, columns=H.HISTORY_COLUMNS).astype(object))


@pytest.mark.parametrize("folder", FOLDERS)
def test_consolidated_bars(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    requests, responses = (pd.read_parquet(f"{tables}/{name}.parquet") for name in ("quote_requests", "quote_responses"))
    at, every = dict(zip(requests["request_id"], requests["requested_at"])), defaultdict(lambda: 10**9)
    fed = R.expected_bars(R.decide(requests, responses), every).itertuples(index=False)
    rows = [(*r[:7], r.loaded_at, "load") for r in table(tables, "market_bars").itertuples(index=False)]
    rows += [(r.stock, r.open, r.high, r.low, r.close, r.volume, r.date, at[r.request_id], "feed") for r in fed]
    best = {}
    for stock, open_, high, low, close, volume, date, loaded, source in rows:
        if None in (stock, open_, high, low, close, volume, date) or not all(map(math.isfinite, (open_, high, low, close))) or close <= 0:
            continue
        key = stock.strip(" ").upper(), date.normalize()
        rank = loaded, close, volume, open_, high, low, source
        if key[0] and key[1] <= pd.Timestamp("2027-01-10") and rank > best.get(key, (pd.Timestamp.min,)):
            best[key] = rank
    wanted = [(*key, o, h, l, c, v, loaded, source) for key, (loaded, c, v, o, h, l, source) in best.items()]
    assert_same_rows(ingest.consolidated_bars(spark, tables), pd.DataFrame(wanted, columns="symbol day open high low close volume loaded_at source".split()))


@pytest.mark.parametrize("folder", FOLDERS)
def test_direction_model(spark, data_root, folder):
    tables, today = f"{data_root}/{folder}", datetime(2027, 1, 10)
    rose = {}
    for stock, closes in S.current_closes(tables).items():
        series = [(d, c) for d, c in S.priced(closes).items() if d <= today]
        rose |= {(stock, b[0]): (c[1] > b[1], c[0]) for _, b, c in zip(series, series[1:], series[2:])}
    dates = sorted({date for _, date in rose})
    cut = dates[math.ceil(0.8 * len(dates)) - 1]
    got = {(r.stock, r.date): r for r in forecast.mart_direction_model(spark, tables).collect()}
    assert {k: r.rose for k, r in got.items()} == {k: up for k, (up, _) in rose.items() if k[1] > cut}
    known = [up for up, after in rose.values() if after <= cut]
    loss = lambda chance: -sum(math.log(chance(r) if r.rose else 1 - chance(r)) for r in got.values()) / len(got)
    assert all(0 < r.probability < 1 for r in got.values())
    assert loss(lambda r: r.probability) <= 1.05 * loss(lambda r: sum(known) / len(known))


def test_no_model_without_both_outcomes(spark, tmp_path):
    rows = [("A", 1.0, 1.0, 1.0, float(i), 1, datetime(2024, 1, i), 1, datetime(2025, 1, 1)) for i in range(1, 20)]
    frame = spark.createDataFrame(rows, MARKET_BARS)
    assert D.fit_direction(D.examples(frame), datetime(2024, 2, 1)) is None and D.cut_off(D.examples(frame.limit(0))) is None
    frame.write.parquet(str(tmp_path / "market_bars.parquet"))
    assert forecast.mart_direction_model(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_quotes_outliers_and_past_marts(spark, data_root, folder):
    """Jobs over daily returns, and the mart as it was, from plain loops over each stock's closes."""
    tables = f"{data_root}/{folder}"
    nothing = lambda c: c if math.isfinite(c) else None
    returns, boards = defaultdict(list), {}
    for stock, closes in S.current_closes(tables).items():
        days = [(d, nothing(c)) for d, c in closes.items()]
        for (_, before), (day, close) in zip([(None, None), *days], days):
            move = (close - before) / before * 100 if close is not None and before else None
            returns[stock].append(move)
            boards[stock] = day, close, before, move
    assert_same_rows(bars.latest_quote_per_symbol(spark, tables), pd.DataFrame([(k, *v) for k, v in boards.items()], columns="stock date close previous_close daily_return".split()).astype(object))
    sizes = {k: [abs(m) for m in v if m is not None] for k, v in returns.items()}
    outliers = {k: sum(m > 30 for m in v) for k, v in sizes.items()}
    assert_same_rows(bars.return_outlier_summary(spark, tables), pd.DataFrame([(k, len(v), outliers[k], max(v)) for k, v in sizes.items() if outliers[k]], columns="stock returns outliers max_abs_return".split()))
    checked = defaultdict(lambda: [0] * 4)
    for r in table(tables, "market_bars").itertuples(index=False):
        if r.stock is not None:
            for i, true in enumerate([True, r.close is None, r.close is not None and r.close <= 0, r.date is not None and r.date > pd.Timestamp("2027-01-10")]):
                checked[r.stock][i] += true
    assert_same_rows(quality.stock_quality(spark, tables), pd.DataFrame([(k, *v, outliers.get(k, 0)) for k, v in checked.items()],
                                                                        columns="stock rows null_closes nonpositive_closes future_dates outliers".split()))
    past = []
    for stock, closes in S.current_closes(tables, AS_OF_LOADS).items():
        days = [(d, nothing(c)) for d, c in closes.items()]
        for i, (day, close) in list(enumerate(days))[-90:]:
            before = days[i - 1][1] if i else None
            known = [[c for _, c in days[max(0, i - n):i + 1] if c is not None] for n in (7, 30)]
            past.append((stock, day, close, (close - before) / before * 100 if close is not None and before else None, *(sum(k) / len(k) if k else None for k in known)))
    columns = "stock date close daily_return moving_avg_7d moving_avg_30d".split()
    assert_same_rows(bars.market_analysis_as_of(spark, tables).select(*columns), pd.DataFrame(past, columns=columns).astype(object))
