"""Jobs that extend stored tables: histories, tables kept by stock, the newest batch, the gate and the fetch log."""

from datetime import datetime, timedelta

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import history as H
from barsmith.operators import indicators as I
from barsmith.plans import history, ingest, quality, refresh
from barsmith.plans.common import job_store
from barsmith.plans.params import CHANGED_SINCE, SNAPSHOT_AS_OF, YEAR_ENDS
from barsmith.schemas import MARKET_BARS, QUOTE_REQUESTS, QUOTE_RESPONSES
from barsmith.sources.by_stock import CurrentBars
from barsmith.sources.history import BarHistory
from barsmith.sources.store import OPEN_FILES, TableStore, run_number
from barsmith.sources.tables import read_table
from tests import builders as T
from tests import quote_rules as R
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "odd"]


def replay(runs):
    """The history after the given runs [(as_of, source rows)], kept in a plain list."""
    versions = []
    for as_of, rows in runs:
        ids = {r["id"] for r in rows}
        for v in versions:
            if v["id"] in ids and v["valid_to"] is None:
                v["valid_to"] = as_of
        versions += [{**r, "valid_from": as_of, "valid_to": None} for r in rows]
    return pd.DataFrame(versions, columns=H.HISTORY_COLUMNS).astype(object)


@pytest.mark.parametrize("folder", FOLDERS)
def test_yearly_history_equals_a_plain_loop(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = read_table(spark, tables, "market_bars")
    runs = [(at, [r.asDict() for r in H.snapshot_source_from_current(B.current_closes(B.loaded_by(raw, at)), at).collect()]) for at in YEAR_ENDS]
    got = history.snapshot_yearly_backfill(spark, tables)
    assert_same_rows(got, replay(runs))
    store = job_store(spark, tables)
    assert store.versions("bar_versions_yearly") == [run_number(at) for at in YEAR_ENDS]
    for run, at in zip(store.versions("bar_versions_yearly"), YEAR_ENDS):  # no run writes what an earlier one closed
        written = spark.read.parquet(store.version_path("bar_versions_yearly", run))
        assert written.where((F.col("valid_to") < F.lit(at).cast("timestamp_ntz"))).count() == 0
    assert_same_rows(history.snapshot_yearly_backfill(spark, tables), replay(runs))
    assert len(store.versions("bar_versions_yearly")) == len(YEAR_ENDS)


def test_parts_are_written_side_by_side(spark, tmp_path):
    """A table in two parts is written without a sort by part, and the session's own setting comes back."""
    def told(batches):
        for rows in batches:
            yield rows.assign(files=TaskContext.get().getLocalProperty(OPEN_FILES) or "0")

    rows = spark.range(10).selectExpr("id", "id % 2 = 0 as even").mapInPandas(told, "id long, even boolean, files string")
    before = spark.conf.get(OPEN_FILES, None)
    even, odd = TableStore(spark, str(tmp_path)).publish_split(rows, "numbers", "even")
    assert {r.id for r in even.collect()} == {0, 2, 4, 6, 8} and odd.count() == 5
    assert all(int(r.files) >= 2 for r in even.unionByName(odd).collect())
    assert spark.conf.get(OPEN_FILES, None) == before


@pytest.mark.parametrize("folder", FOLDERS)
def test_first_history_is_the_open_source(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    source = history.source(spark, tables).toPandas().astype(object)
    assert_same_rows(history.snapshot_initial(spark, tables), source.assign(valid_from=SNAPSHOT_AS_OF, valid_to=None))
    assert job_store(spark, tables).versions("bar_history_initial") == [run_number(SNAPSHOT_AS_OF)]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job, columns", [(history.snapshot_run, None), (history.snapshot_changed_only, ["close"])])
def test_runs_on_a_begun_history_equal_the_whole_merge(spark, data_root, folder, job, columns):
    tables = f"{data_root}/{folder}"
    assert_same_rows(job(spark, tables), history.merged_history(spark, tables, columns).toPandas())


def test_history_goes_forward_only(spark, sf0001):
    history.snapshot_run(spark, sf0001)
    stored = BarHistory(job_store(spark, sf0001), "bar_versions")
    with pytest.raises(ValueError, match="already holds a run after"):
        stored.extend(history.source(spark, sf0001), SNAPSHOT_AS_OF - timedelta(days=1))


def mart_of(bars, stocks):
    return I.market_analysis(B.current_closes(bars)).join(stocks, "stock", "left_semi")


@pytest.mark.parametrize("folder", FOLDERS)
def test_incremental_mart_equals_a_full_rebuild(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = read_table(spark, tables, "market_bars")
    wanted = mart_of(raw, refresh.changed_stocks(raw, CHANGED_SINCE)).toPandas()
    for _ in range(2):
        assert_same_rows(refresh.market_analysis_incremental(spark, tables), wanted)


def test_refresh_reads_only_changed_stocks(spark, tmp_path):
    old, new = datetime(2026, 1, 1), datetime(2026, 12, 2)
    row = lambda stock, day, close, load, at: (stock, close, close, close, close, 1, datetime(2025, 1, 1) + timedelta(days=day), load, at)
    rows = [row(f"S{i}", day, float(i + day), 1, old) for i in range(200) for day in range(20)]
    path = str(tmp_path / "market_bars.parquet")
    spark.createDataFrame(rows, MARKET_BARS).write.parquet(path)
    assert refresh.market_analysis_incremental(spark, str(tmp_path)).count() == 0
    late = [row("S3", 5, 99.0, 2, new), row("S3", 20, 7.0, 2, new), row("new", 0, 1.0, 2, new)]
    spark.createDataFrame(late, MARKET_BARS).write.mode("append").parquet(path)
    spark.catalog.clearCache()
    wanted = mart_of(spark.createDataFrame(rows + late, MARKET_BARS), spark.createDataFrame([("S3",), ("new",)], "stock string"))
    got = refresh.market_analysis_incremental(spark, str(tmp_path))
    assert_same_rows(got, wanted.toPandas())
    bars = CurrentBars(job_store(spark, str(tmp_path)), "bars_by_stock")
    read = spark.read.parquet(*bars.read(got.select("stock").distinct()).inputFiles()).count()
    assert got.count() == 22 <= read < bars.read().count() / 5


@pytest.mark.parametrize("folder", FOLDERS)
def test_newest_batch(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    requests, responses = (pd.read_parquet(f"{tables}/{name}.parquet") for name in ("quote_requests", "quote_responses"))
    batch = requests.sort_values(["requested_at", "batch_id"]).iloc[-1]["batch_id"]
    answered = R.expected_bars(R.decide(requests[requests["batch_id"] == batch], responses))
    assert len(answered)
    load = [(*r, 10**9, datetime(2100, 1, 1)) for r in answered[["stock", "open", "high", "low", "close", "volume", "date"]].astype(object).itertuples(index=False, name=None)]
    new = spark.createDataFrame([tuple(x.to_pydatetime() if isinstance(x, pd.Timestamp) else x for x in r) for r in load], MARKET_BARS)
    wanted = mart_of(read_table(spark, tables, "market_bars").unionByName(new), new.select("stock").distinct()).toPandas()
    got = refresh.refresh_latest_batch(spark, tables)
    assert_same_rows(got, wanted)
    store = job_store(spark, tables)
    before = [store.next_version(name) for name in ("batch_bars", "batch_mart", "batch_bar_versions", "batch_forecasts")]
    assert_same_rows(refresh.refresh_latest_batch(spark, tables), wanted)
    assert before == [store.next_version(name) for name in ("batch_bars", "batch_mart", "batch_bar_versions", "batch_forecasts")]
    runs = BarHistory(store, "batch_bar_versions", read_table(spark, tables, "bar_snapshots")).read()
    assert runs.where("valid_to is null").join(new.select("stock", "date").distinct(), ["stock", "date"]).count() >= new.select("stock", "date").distinct().count()


def test_batch_reads_its_own_answers_only(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    requests, responses = read_table(spark, sf001, "quote_requests"), read_table(spark, sf001, "quote_responses")
    own = requests.where(F.col("batch_id") == requests.agg(F.max("batch_id")).first()[0])
    plan = refresh.answers_of(own, responses)._jdf.queryExecution().executedPlan().toString()
    low, high = own.agg(F.min("request_id"), F.max("request_id")).first()
    assert f"GreaterThanOrEqual(request_id,{low})" in plan and f"LessThanOrEqual(request_id,{high})" in plan


@pytest.mark.parametrize("folder", FOLDERS)
def test_checked_bars(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    raw = read_table(spark, tables, "market_bars").toPandas().astype(object)
    raw = raw.where(raw.notna(), None)
    best, failed = {}, 0
    for r in raw.itertuples(index=False):
        if None in r[:7] or r.date > pd.Timestamp("2027-01-10") or not r.close > 0:
            failed += 1
            continue
        rank = (r.loaded_at, r.load_id, r.close, r.volume, r.open, r.high, r.low)
        if (r.stock, r.date) not in best or rank > best[r.stock, r.date][0]:
            best[r.stock, r.date] = rank, r
    wanted = pd.DataFrame([r for _, r in best.values()], columns=MARKET_BARS.names)
    assert_same_rows(quality.publish_checked_bars(spark, tables), wanted)
    store = job_store(spark, tables)
    stored = spark.read.parquet(store.latest_path("checked_bars"))
    assert stored.where("not clean").count() == failed == stored.where("size(failed) > 0").count()


def test_bad_rows_never_hide_good_ones(spark, tmp_path):
    day, nan = datetime(2024, 1, 2), float("nan")
    rows = [("A", 1.0, 1.0, 1.0, 5.0, 1, day, 1, day), ("A", 1.0, 1.0, 1.0, nan, 1, day, 2, day + timedelta(1)), ("A", 1.0, 1.0, 1.0, 0.0, None, day, 3, day + timedelta(2)),
            (None, 1.0, 1.0, 1.0, 5.0, 1, datetime(2050, 1, 1), 3, day), (None, 1.0, 1.0, 1.0, 5.0, 1, datetime(2050, 1, 1), 3, day)]
    spark.createDataFrame(rows, MARKET_BARS).write.parquet(str(tmp_path / "market_bars.parquet"))
    assert [(r.stock, r.close, r.load_id) for r in quality.publish_checked_bars(spark, str(tmp_path)).collect()] == [("A", 5.0, 1)]
    stored = spark.read.parquet(job_store(spark, str(tmp_path)).latest_path("checked_bars")).where("not clean")
    assert sorted(r.failed for r in stored.collect()) == [["close_positive"], ["not_null_stock", "future_date"], ["not_null_stock", "future_date"], ["not_null_volume", "close_positive"]]


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_reconciliation(spark, data_root, folder):
    tables = f"{data_root}/{folder}"
    requests, responses = (pd.read_parquet(f"{tables}/{name}.parquet") for name in ("quote_requests", "quote_responses"))
    at = dict(zip(requests["request_id"], requests["requested_at"]))
    feed = {}
    for r in sorted(R.expected_bars(R.decide(requests, responses)).itertuples(index=False), key=lambda r: (at[r.request_id], r.request_id)):
        feed[r.stock, r.date] = r.close, r.volume
    held = {(r.stock, r.date): (r.close, r.volume) for r in B.current_bars(read_table(spark, tables, "market_bars")).collect()}
    wanted = {k: ("different" if k in held else "missing", v[0], *held.get(k, (None, None))[:1], v[1], *held.get(k, (None, None))[1:])
              for k, v in feed.items() if held.get(k) != v}
    assert {(r.stock, pd.Timestamp(r.date)): tuple(r)[2:] for r in ingest.feed_reconciliation(spark, tables).collect()} == wanted


def test_fetch_log(spark, tmp_path):
    """A made-up quote service that fails for some requests."""
    at = datetime(2026, 1, 1)
    body = '{"Time Series (Daily)": {"2026-01-0%d": {"1. open": 1, "2. high": 1, "3. low": 1, "4. close": 1, "5. volume": 300.0}}}'
    answers = {1: [(200, body % 1), (200, body % 2)], 2: [(503, None), (200, body % 3)], 3: [(None, None), (429, ""), (200, body % 4)], 4: [(200, "{}")], 5: []}
    asked = []

    def fetch(todo):
        rows = [(r.request_id, r.batch_id, r.stock, at + timedelta(r.attempt), *(answers[r.request_id][r.attempt - 1:] or [(None, None)])[0], None) for r in todo.collect()]
        asked.append(sorted(r[0] for r in rows))
        return spark.createDataFrame(rows, ingest.LANDED_SCHEMA)

    rows = [(i, 1, f"S{i}", None if i == 6 else "file:///made/up", i, at) for i in range(1, 7)]
    T.requests(spark, rows).write.parquet(str(tmp_path / "quote_requests.parquet"))
    T.responses(spark, []).write.parquet(str(tmp_path / "quote_responses.parquet"))
    for _ in range(2):
        got = ingest.fetch_and_ingest(spark, str(tmp_path), fetch).collect()
        assert sorted((r.request_id, r.date.day, r.volume) for r in got) == [(1, 1, 300), (2, 3, 300)]
        assert asked == [[1, 2, 3, 4, 5], [2, 3, 5]]
    stored = spark.read.parquet(job_store(spark, str(tmp_path)).latest_path("fetched_quotes")).where("refused = 'true'")
    assert {r.request_id: r.reason for r in stored.collect()} == {3: "no_answer", 4: "no_series", 5: "no_answer", 6: "no_answer"}
