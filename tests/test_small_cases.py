"""Hand-computed cases for the rules that are easy to get wrong. All rows are made up."""

import json
import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import forecast as M
from barsmith.operators import history as H
from barsmith.operators import indicators as I
from barsmith.operators import ingest as G
from barsmith.operators import quality as Q
from tests import builders as T

D0 = datetime(2024, 10, 14)


def _rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_daily_return_order_and_guards(spark):
    rows = (T.series("FIRST", [100.0]) + T.series("UP", [100.0, 130.0]) + T.series("DOWN", [100.0, 70.0])
            + T.series("BIG", [100.0, 131.0]) + T.series("ZERO", [100.0, 0.0]) + T.series("FROMZERO", [0.0, 50.0])
            + T.series("NULLC", [100.0, None]))
    rets = I.daily_returns(B.current_bars(T.bars(spark, rows)))
    last = {r["stock"]: r["daily_return"] for r in rets.where(F.col("previous_close").isNotNull()
                                                               | (F.col("stock") == "FIRST")).collect()}
    assert last["FIRST"] is None
    assert last["UP"] == 30.0
    assert last["DOWN"] == -30.0
    assert last["BIG"] == 31.0
    assert last["ZERO"] == -100.0
    assert last["FROMZERO"] is None
    assert last["NULLC"] is None
    outliers = {r["stock"] for r in I.return_outliers(rets).collect()}
    assert outliers == {"BIG", "ZERO"}


def test_frames_labels_and_row_cut(spark):
    current = B.current_bars(T.bars(spark, T.series("A", [float(c) for c in range(1, 101)])))
    full = {r["close"]: r for r in I.with_indicators(I.daily_returns(current)).collect()}
    assert (full[1.0]["moving_avg_7d"], full[1.0]["moving_avg_30d"]) == (1.0, 1.0)
    assert full[1.0]["price_position_7d"] == "BELOW_7D_MA"
    assert (full[8.0]["moving_avg_7d"], full[8.0]["moving_avg_30d"]) == (4.5, 4.5)
    assert full[8.0]["price_position_30d"] == "ABOVE_30D_MA"
    assert (full[11.0]["moving_avg_7d"], full[11.0]["moving_avg_30d"]) == (7.5, 6.0)
    assert (full[31.0]["moving_avg_7d"], full[31.0]["moving_avg_30d"]) == (27.5, 16.0)
    assert (full[32.0]["moving_avg_7d"], full[32.0]["moving_avg_30d"]) == (28.5, 17.0)
    assert (full[100.0]["moving_avg_7d"], full[100.0]["moving_avg_30d"]) == (96.5, 85.0)
    mart = I.market_analysis(current)
    closes = sorted(r["close"] for r in mart.collect())
    assert closes == [float(c) for c in range(11, 101)]


def test_flat_and_null_closes_are_below(spark):
    rows = T.series("FLAT", [5.0] * 12) + T.series("GAP", [5.0, None, 6.0])
    mart = I.market_analysis(B.current_bars(T.bars(spark, rows)))
    flat = mart.where(F.col("stock") == "FLAT").collect()
    assert {r["price_position_7d"] for r in flat} == {"BELOW_7D_MA"}
    gap = {r["date"]: r for r in mart.where(F.col("stock") == "GAP").collect()}
    assert gap[datetime(2024, 1, 2)]["price_position_7d"] == "BELOW_7D_MA"
    assert gap[datetime(2024, 1, 2)]["moving_avg_7d"] == 5.0


def test_current_bar_tie_breaks(spark):
    early, late = datetime(2024, 1, 1), datetime(2024, 2, 1)
    day = datetime(2023, 12, 29)
    rows = [
        ("A", 1.0, 1.0, 1.0, 10.0, 5, day, 1, early),
        ("A", 1.0, 1.0, 1.0, None, 5, day, 2, late),
        ("B", 1.0, 1.0, 1.0, 10.0, 5, day, 7, late),
        ("B", 1.0, 1.0, 1.0, 11.0, 5, day, 8, late),
        ("C", 1.0, 1.0, 1.0, 10.0, 5, day, 3, late),
        ("C", 1.0, 1.0, 1.0, 12.0, 5, day, 3, late),
        ("C", 1.0, 1.0, 1.0, None, 9, day, 3, late),
        ("D", 1.0, 1.0, 1.0, 4.0, 5, day, 3, late),
        ("D", 1.0, 1.0, 1.0, 4.0, 5, day, 3, late),
        ("d", 1.0, 1.0, 1.0, 4.0, 5, day, 3, late),
        ("D ", 1.0, 1.0, 1.0, 4.0, 5, day, 3, late),
        ("D", 1.0, 1.0, 1.0, 4.0, 5, day + timedelta(hours=16), 3, late),
        (None, 1.0, 1.0, 1.0, 4.0, 5, day, 3, late),
    ]
    cur = B.current_bars(T.bars(spark, rows))
    got = {(r["stock"], r["date"]): (r["close"], r["load_id"]) for r in cur.collect()}
    assert got[("A", day)] == (None, 2)
    assert got[("B", day)] == (11.0, 8)
    assert got[("C", day)] == (12.0, 3)
    assert len(got) == 7


def test_declared_checks(spark):
    rows = [
        ("A", D0, 10.0), ("A", D0 + timedelta(days=1), 0.0), ("B", D0, -1.0),
        ("B", D0 + timedelta(days=3), None), (None, D0 + timedelta(days=2), 5.0),
    ]
    raw = T.bars(spark, rows)
    report = {r["check_name"]: r["failures"] for r in
              Q.check_report(raw, I.daily_returns(B.current_bars(raw)), date(2024, 10, 16)).collect()}
    assert report["not_null_stock"] == 1
    assert report["not_null_close"] == 1
    assert report["unique_stock"] == 2
    assert report["unique_date"] == 1
    assert report["unique_stock_date_load"] == 0
    assert report["future_date"] == 1
    assert report["close_positive"] == 2
    assert report["close_not_negative"] == 1
    assert report["not_null_open"] == 0
    assert len(report) == 17
    nulls = Q.null_values(raw)
    assert _rows(nulls, "column_name") == [("close",), ("stock",)]


def test_bar_at_nine_today_is_future(spark):
    raw = T.bars(spark, [("A", datetime(2024, 10, 16, 9), 1.0), ("A", datetime(2024, 10, 16), 1.0),
                         ("A", None, 1.0)])
    assert Q.future_dates(raw, date(2024, 10, 16)).count() == 1


def _source(spark, closes, at):
    rows = [(k, "S", D0, v, None, None, at) for k, v in closes.items()]
    return spark.createDataFrame(rows, "id string, stock string, date timestamp_ntz, close double, "
                                       "moving_avg_7d double, moving_avg_30d double, updated_at timestamp_ntz")


def test_history_two_runs_and_replay(spark):
    t1, t2 = datetime(2024, 1, 31), datetime(2024, 2, 29)
    run1 = H.scd2_merge(None, _source(spark, {"a": 10.0, "b": 20.0, "c": 30.0}, t1))
    run2 = H.scd2_merge(run1, _source(spark, {"a": 10.0, "b": 21.0, "d": 40.0}, t2))
    expected = [("a", 10.0, t1, t2), ("a", 10.0, t2, None), ("b", 20.0, t1, t2), ("b", 21.0, t2, None),
                ("c", 30.0, t1, None), ("d", 40.0, t2, None)]
    key = lambda r: (r[0], r[2])
    assert sorted(_rows(run2, "id", "close", "valid_from", "valid_to"), key=key) == sorted(expected, key=key)
    replay = H.scd2_merge(run2, _source(spark, {"a": 10.0, "b": 21.0, "d": 40.0}, t2))
    assert sorted(_rows(replay, "id", "close", "valid_from", "valid_to"), key=key) == sorted(expected, key=key)
    checked = H.scd2_merge(run1, _source(spark, {"a": 10.0, "b": 21.0, "d": 40.0}, t2), check_cols=["close"])
    a_rows = [r for r in _rows(checked, "id", "close", "valid_from", "valid_to") if r[0] == "a"]
    assert a_rows == [("a", 10.0, t1, None)]


def test_history_rejects_repeated_source_ids(spark):
    t1 = datetime(2024, 1, 31)
    src = _source(spark, {"a": 1.0}, t1).unionByName(_source(spark, {"a": 2.0}, t1))
    with pytest.raises(Exception, match="repeats an id"):
        H.scd2_merge(H.initial_history(_source(spark, {"z": 1.0}, t1)), src).collect()


def test_integrity_finds_overlaps_not_adjacent_versions(spark):
    t = [datetime(2024, m, 1) for m in range(1, 6)]
    row = lambda i, vf, vt: (i, "S", D0, 1.0, None, None, vf, vf, vt)
    hist = T.history(spark, [
        row("adjacent", t[0], t[1]), row("adjacent", t[1], None),
        row("overlap", t[0], t[2]), row("overlap", t[1], t[3]),
        row("two_open", t[0], None), row("two_open", t[1], None),
        row("reversed", t[2], t[1]),
        row("inside", t[0], t[4]), row("inside", t[1], t[2]),
    ])
    flagged = {r["id"] for r in H.integrity_issues(hist).collect()}
    assert flagged == {"overlap", "two_open", "reversed", "inside"}


def test_replay_loads_splits_on_changed_close(spark):
    day = datetime(2024, 1, 2)
    l1, l2, l3 = datetime(2024, 1, 3), datetime(2024, 1, 4), datetime(2024, 1, 5)
    raw = T.bars(spark, [
        ("A", 1.0, 1.0, 1.0, 5.0, 1, day, 1, l1), ("A", 1.0, 1.0, 1.0, 5.0, 1, day, 2, l2),
        ("A", 1.0, 1.0, 1.0, 6.0, 1, day, 3, l3), ("A", 1.0, 1.0, 1.0, 6.0, 1, day, 3, l3),
    ])
    got = _rows(H.replay_loads(raw), "close", "load_id", "valid_from", "valid_to")
    assert got == [(5.0, 1, l1, l3), (6.0, 3, l3, None)]


def test_forecast_worked_example(spark):
    friday = datetime(2024, 10, 18)
    rows = [("A", friday - timedelta(days=d), c) for d, c in [(3, 10.0), (2, 12.0), (1, 11.0), (0, 15.0)]]
    rows.append(("B", friday, 7.0))
    current = B.current_bars(T.bars(spark, rows))
    model = M.fit(current)
    status = {r["stock"]: r["status"] for r in model.collect()}
    assert status == {"A": "ok", "B": "too_short"}
    params = model.where("stock = 'A'").first()["params"]
    assert math.isclose(params["drift"], 5 / 3)
    assert math.isclose(params["sigma"], 2.516611, rel_tol=1e-6)
    fc = {r["ts"]: r for r in M.forecast(model).collect()}
    for ts, point, low, high in [(datetime(2024, 10, 21), 16.666667, 10.971143, 22.362190),
                                 (datetime(2024, 10, 22), 18.333333, 9.327920, 27.338746),
                                 (datetime(2024, 10, 29), 26.666667, 2.840583, 50.492750)]:
        assert math.isclose(fc[ts]["forecast"], point, rel_tol=1e-6)
        assert math.isclose(fc[ts]["lower_bound"], low, rel_tol=1e-6)
        assert math.isclose(fc[ts]["upper_bound"], high, rel_tol=1e-6)
    assert len(fc) == 7
    assert M.actuals_with_forecast(current, M.forecast(model)).count() == 12


def test_weekday_steps_from_a_weekend(spark):
    saturday = datetime(2024, 10, 19)
    df = spark.createDataFrame([(saturday,)], "d timestamp_ntz")
    from barsmith.functions import step_weekdays
    got = [df.select(step_weekdays("d", F.lit(h)).alias("t")).first()["t"] for h in (1, 5, 6)]
    assert got == [datetime(2024, 10, 21), datetime(2024, 10, 25), datetime(2024, 10, 28)]


def _doc(n, start=date(2024, 10, 15), newest_first=True):
    days = [start - timedelta(days=i) for i in range(n)]
    if not newest_first:
        days = days[::-1]
    entry = {"1. open": "1.0000", "2. high": "2.0000", "3. low": "0.5000", "4. close": "1.5000", "5. volume": "100"}
    return json.dumps({"Meta Data": {"note": "made up"}, "Time Series (Daily)": {str(d): entry for d in days}})


def _ingest_case(spark, sizes):
    at = datetime(2024, 10, 16, 22)
    reqs = [(i + 1, 1, f"S{i}", f"file:///made/up/{i}", i + 1, at) for i in range(len(sizes))]
    resps = [(100 + i, i + 1, at, 200, _doc(n)) for i, n in enumerate(sizes)]
    return T.requests(spark, reqs), T.responses(spark, resps)


@pytest.mark.parametrize("sizes,carry,default", [
    ((100, 100), (90, 90), (90, 90)), ((100, 10), (90, 10), (90, 10)),
    ((50, 200), (50, 130), (50, 90)), ((0, 200), (0, 180), (0, 90)),
])
def test_entry_caps(spark, sizes, carry, default):
    reqs, resps = _ingest_case(spark, sizes)
    count = lambda df: tuple(df.where(F.col("request_id") == i + 1).count() for i in range(len(sizes)))
    assert count(G.ingest(reqs, resps)) == default
    assert count(G.ingest_carry_over(reqs, resps)) == carry


def test_oldest_first_document_keeps_its_oldest_entries(spark):
    at = datetime(2024, 10, 16, 22)
    reqs = T.requests(spark, [(1, 1, "S", "file:///made/up", 1, at)])
    resps = T.responses(spark, [(9, 1, at, 200, _doc(100, newest_first=False))])
    kept = G.ingest(reqs, resps).agg(F.min("date"), F.max("date"), F.count("*")).first()
    assert kept[2] == 90
    assert kept[0] == datetime(2024, 7, 8)


BAD_BODIES = {
    "note": ('{"Note": "made-up quota message"}', "no_series"),
    "not_json": ("<html>made up</html>", "no_series"),
    "truncated": ('{"Time Series (Daily)": {"2024-10-15": {"1. open": "1"', "no_series"),
    "missing_close": ('{"Time Series (Daily)": {"2024-10-15": {"1. open": "1", "2. high": "1", '
                      '"3. low": "1", "5. volume": "1"}}}', "bad_entry"),
    "na_close": ('{"Time Series (Daily)": {"2024-10-15": {"1. open": "1", "2. high": "1", "3. low": "1", '
                 '"4. close": "n/a", "5. volume": "1"}}}', "bad_entry"),
    "nan_close": ('{"Time Series (Daily)": {"2024-10-15": {"1. open": "1", "2. high": "1", "3. low": "1", '
                  '"4. close": "NaN", "5. volume": "1"}}}', "bad_entry"),
    "entry_not_object": ('{"Time Series (Daily)": {"2024-10-15": 5}}', "bad_entry"),
    "repeated_date": ('{"Time Series (Daily)": {"2024-10-15": {"1. open": "1", "2. high": "1", "3. low": "1", '
                      '"4. close": "1", "5. volume": "1"}, "2024-10-15": {"1. open": "2", "2. high": "2", '
                      '"3. low": "2", "4. close": "2", "5. volume": "2"}}}', "repeated_date"),
    "bare_numbers": ('{"Time Series (Daily)": {"2024-10-15": {"1. open": 1.5, "2. high": 2, "3. low": 1, '
                     '"4. close": 1.25, "5. volume": 300}}}', None),
    "bare_nan": ('{"Time Series (Daily)": {"2024-10-15": {"1. open": 1, "2. high": 1, "3. low": 1, '
                 '"4. close": NaN, "5. volume": 1}}}', "no_series"),
    "empty_series": ('{"Time Series (Daily)": {}}', None),
}


@pytest.mark.parametrize("written, volume", [
    ("300", 300), ("300.0", 300), ('"300.0"', 300), ("3e2", 300), ('" 3E+2 "', 300), ("-0.0", 0), ('"9223372036854775807"', 2**63 - 1),
    ("300.5", None), ('"3e-1"', None), ('"9223372036854775808"', None), ('"300d"', None), ("true", None), ('""', None), ("null", None)])
def test_whole_volumes_however_written(spark, written, volume):
    at = datetime(2024, 10, 16, 22)
    body = '{"Time Series (Daily)": {"2024-10-15": {"1. open": 1, "2. high": 1, "3. low": 1, "4. close": 1, "5. volume": %s}}}' % written
    answers = G.classify(G.chosen_answers(T.requests(spark, [(1, 1, "S", None, 1, at)]), T.responses(spark, [(9, 1, at, 200, body)])))
    assert [r.reason for r in answers.collect()] == [None if volume is not None else "bad_entry"]
    assert [r.volume for r in G.bars_from(answers).collect()] == ([] if volume is None else [volume])


def test_document_rejections(spark):
    at = datetime(2024, 10, 16, 22)
    names = sorted(BAD_BODIES)
    reqs = T.requests(spark, [(i, 1, n, "file:///made/up", i, at) for i, n in enumerate(names)]
                      + [(99, 1, "NOURL", None, 99, at)])
    resps = T.responses(spark, [(1000 + i, i, at, 200, BAD_BODIES[n][0]) for i, n in enumerate(names)])
    got = {r["stock"]: r["reason"] for r in G.classify(G.chosen_answers(reqs, resps)).collect()}
    assert got.pop("NOURL") == "no_answer"
    assert got == {n: BAD_BODIES[n][1] for n in names}
    bare = G.ingest(reqs, resps).where(F.col("stock") == "bare_numbers").first()
    assert (bare["open"], bare["high"], bare["close"], bare["volume"]) == (1.5, 2.0, 1.25, 300)


def test_latest_answer_wins_and_retries_are_ignored(spark):
    at = datetime(2024, 10, 16, 22)
    reqs = T.requests(spark, [(1, 1, "S", "file:///made/up", 1, at)])
    resps = T.responses(spark, [
        (10, 1, at, 503, "<html>busy</html>"), (11, 1, at + timedelta(minutes=1), 200, _doc(3)),
        (12, 1, at + timedelta(minutes=2), 429, '{"Note": "made up"}'), (13, 1, at + timedelta(minutes=1), 200, _doc(5)),
    ])
    chosen = G.chosen_answers(reqs, resps).first()
    assert chosen["response_id"] == 13


def test_fetch_records_errors_without_urls(spark):
    from barsmith.sources.quotes import fetch_payloads
    at = datetime(2024, 10, 16, 22)
    # The key in this URL is made up for the test; it must not appear in any output.
    reqs = T.requests(spark, [(1, 1, "S", "file:///nonexistent/made-up-apikey-123", 1, at),
                              (2, 1, "T", None, 2, at)])
    landed = fetch_payloads(reqs, max_parallel=1).collect()
    assert len(landed) == 1
    assert landed[0]["status"] is None and landed[0]["body"] is None
    assert "apikey" not in (landed[0]["error"] or "") and landed[0]["error"]


def test_raise_modes(spark):
    at = datetime(2024, 10, 16, 22)
    reqs = T.requests(spark, [(1, 1, "S", "file:///made/up", 1, at)])
    resps = T.responses(spark, [(5, 1, at, 200, '{"Note": "made-up quota message"}')])
    with pytest.raises(G.RejectedDocuments, match="1:no_series"):
        G.ingest(reqs, resps, on_error="raise")
    short = B.current_bars(T.bars(spark, T.series("A", [1.0, 2.0])))
    with pytest.raises(M.UntrainableSeries):
        M.fit(short, on_error="raise")


def test_load_bars_keeps_previous_version_on_failure(spark, tmp_path):
    from barsmith.sources.store import TableStore, load_bars
    store = TableStore(spark, str(tmp_path))
    good = T.bars(spark, T.series("A", [1.0, 2.0]))
    first = load_bars(store, good)
    bad = good.withColumn("volume", F.lit("many"))
    with pytest.raises(Exception):
        load_bars(store, bad)
    assert store.latest_version("market_bars") == first
    assert store.read("market_bars").count() == 2


def test_replay_settles_versions_across_load_days(spark):
    day = datetime(2024, 1, 2)
    loads = [datetime(2024, 1, 3, 22), datetime(2024, 1, 4, 9), datetime(2024, 1, 4, 22), datetime(2024, 1, 6, 22),
             datetime(2024, 1, 7, 22)]
    closes = [None, None, 5.0, 5.0, None]
    raw = T.bars(spark, [("A", 1.0, 1.0, 1.0, c, 1, day, i + 1, at) for i, (c, at) in enumerate(zip(closes, loads))])
    got = [(r["close"], r["load_id"], r["valid_from"], r["valid_to"])
           for r in H.replay_loads(raw).orderBy("load_id").collect()]
    expected = [(None, 1, loads[0], loads[2]), (5.0, 3, loads[2], loads[4]), (None, 5, loads[4], None)]
    assert got == expected


def test_partitioned_table_rewrites_only_touched_partitions(spark, tmp_path):
    from barsmith.sources.store import PartitionedTable, TableStore
    table = PartitionedTable(TableStore(spark, str(tmp_path)), "t")
    rows = lambda pairs: spark.createDataFrame(pairs, "k string, _part int")
    table.write(rows([("a", 1), ("b", 2), ("c", 3)]), 0, [1, 2, 3])
    table.write(rows([("b2", 2)]), 1, [2, 4])
    assert sorted(r["k"] for r in table.read("k string").collect()) == ["a", "b2", "c"]
    assert sorted(r["k"] for r in table.read("k string", before=1).collect()) == ["a", "b", "c"]
    assert sorted(r["k"] for r in table.read("k string", only=[2], append=True).collect()) == ["b", "b2"]
    table.write(rows([]), 2, [1])
    assert sorted(r["k"] for r in table.read("k string").collect()) == ["b2", "c"]
    before = table.paths()
    table.write(rows([("zzz", 3)]), 2, [3])
    assert table.paths() == before
