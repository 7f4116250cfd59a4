"""Jobs whose values are not fixed, checked by their laws or against a brute-force version."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from barsmith.operators import forecast as M
from barsmith.operators import history as H
from barsmith.plans import bars, forecast, history, ingest
from barsmith.plans.common import job_store
from barsmith.sources.store import run_number
from barsmith.plans.params import SNAPSHOT_AS_OF
from barsmith.sources.store import TableStore
from tests.compare import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_evaluation_laws(spark, data_root, folder):
    rows = forecast.forecast_evaluate(spark, f"{data_root}/{folder}").collect()
    assert rows
    for r in rows:
        assert r["holdout"] == 7
        assert 0 <= r["mae"] <= r["rmse"]
        assert 0 <= r["coverage"] <= 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_horizon_laws(spark, data_root, folder):
    fc = forecast.horizon(spark, f"{data_root}/{folder}").toPandas()
    model = forecast.model(spark, f"{data_root}/{folder}").toPandas()
    trained = model[model["status"] == "ok"]
    assert set(fc["stock"]) == set(trained["stock"])
    assert (fc.groupby("stock")["ts"].nunique() == 7).all()
    last = trained.set_index("stock")["last_date"]
    assert (fc["ts"] > fc["stock"].map(last)).all()
    assert (fc["lower_bound"] <= fc["forecast"]).all() and (fc["forecast"] <= fc["upper_bound"]).all()
    assert np.isfinite(fc[["forecast", "lower_bound", "upper_bound"]].to_numpy()).all()


def _brute_backtest(points: pd.DataFrame, horizon=7, z=M.z_value()):
    out = []
    for stock, g in points.sort_values("date").groupby("stock"):
        y = g["close"].to_numpy()
        for k in range(3, len(y) + 1):
            d = np.diff(y[:k])
            n = len(d)
            drift = d.sum() / n
            sigma = math.sqrt(max((np.sum(d * d) - d.sum() ** 2 / n) / (n - 1), 0))
            for h in range(1, horizon + 1):
                if k - 1 + h < len(y):
                    f = y[k - 1] + h * drift
                    s = z * sigma * math.sqrt(h * (1 + h / n))
                    out.append((stock, h, y[k - 1 + h], f, f - s, f + s))
    df = pd.DataFrame(out, columns=["stock", "horizon", "actual", "forecast", "lo", "hi"])
    err = df["forecast"] - df["actual"]
    df["ae"], df["se"] = err.abs(), err * err
    df["ape"] = np.where(df["actual"] != 0, df["ae"] / df["actual"].abs() * 100, np.nan)
    df["in"] = ((df["actual"] >= df["lo"]) & (df["actual"] <= df["hi"])).astype(float)
    g = df.groupby(["stock", "horizon"])
    res = pd.DataFrame({"origins": g.size(), "mae": g["ae"].mean(), "rmse": np.sqrt(g["se"].mean()),
                        "mape": g["ape"].mean(), "coverage": g["in"].mean()}).reset_index()
    return res[["stock", "horizon", "origins", "mae", "rmse", "mape", "coverage"]]


def test_backtest_equals_brute_force(spark, sf0001):
    points = M.training_points(bars.current(spark, sf0001))
    expected = _brute_backtest(points.toPandas())
    assert_same_rows(M.backtest(points), expected, rel=1e-7)


def test_quantile_ranks(spark, sf001):
    rets = bars.daily_returns(spark, sf001).where(F.col("daily_return").isNotNull()).toPandas()
    got = bars.approx_return_quantiles(spark, sf001).toPandas().set_index("stock")
    for stock, g in rets.groupby("stock"):
        values = np.sort(g["daily_return"].to_numpy())
        n = len(values)
        row = got.loc[stock]
        assert row["returns"] == n
        for q, col in [(0.05, "p05"), (0.5, "p50"), (0.95, "p95")]:
            ranks = np.flatnonzero(values == row[col]) + 1
            assert len(ranks), (stock, col)
            target = math.ceil(q * n)
            assert min(abs(ranks - target)) <= max(1, 0.01 * n), (stock, col)


def test_snapshot_run_restarts_and_replays(spark, sf0001):
    store = job_store(spark, sf0001)
    number = run_number(SNAPSHOT_AS_OF)
    partial = f"{store.root}/bar_versions/{number:012d}-stopped"
    # A folder without the success marker, as a stopped write leaves behind.
    spark.range(1).write.mode("overwrite").parquet(partial + "/data")
    first = history.snapshot_resume(spark, sf0001).toPandas()
    versions = store.versions("bar_versions")
    again = history.snapshot_resume(spark, sf0001)
    assert store.versions("bar_versions") == versions
    assert_same_rows(again, first)
    replayed = history.merged_history(spark, sf0001)
    merged_again = H.scd2_merge(again, history.source(spark, sf0001))
    assert_same_rows(merged_again.select(*H.HISTORY_COLUMNS), first)
    assert replayed.count() == len(first)


def test_ingest_resume_skips_finished_ranges(spark, sf0001):
    store = job_store(spark, sf0001)
    first = ingest.ingest_resume(spark, sf0001).toPandas()
    runs = store.versions("ingest_runs")
    again = ingest.ingest_resume(spark, sf0001)
    assert runs and store.versions("ingest_runs") == runs
    assert_same_rows(again, first)
    assert_same_rows(again, ingest.ingested_bars(spark, sf0001).toPandas())


def test_ingest_resume_takes_in_what_arrived_after_a_stop(spark, sf0001, tmp_path, monkeypatch):
    requests = pq.read_table(f"{sf0001}/quote_requests.parquet")
    responses = pq.read_table(f"{sf0001}/quote_responses.parquet")
    ids = sorted(set(requests.column("request_id").to_pylist()))

    def land(known, answers):
        pq.write_table(requests.filter(pc.is_in(requests["request_id"], pa.array(known, pa.int64()))), tmp_path / "quote_requests.parquet")
        pq.write_table(answers, tmp_path / "quote_responses.parquet")
        spark.catalog.clearCache()

    early = pc.greater(responses["response_id"], pc.min(responses["response_id"]).as_py() + 5)
    land(ids[:-6], responses.filter(early))
    write, written = TableStore.write, []

    def stop_after_one_range(self, df, name, version=None, **options):
        if name.startswith("ingested_range"):
            if written:
                raise InterruptedError
            written.append(name)
        return write(self, df, name, version, **options)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "write", stop_after_one_range)
        with pytest.raises(InterruptedError):
            ingest.ingest_resume(spark, str(tmp_path))
    land(ids, responses.filter(early))  # new requests before the restart
    assert_same_rows(ingest.ingest_resume(spark, str(tmp_path)), ingest.ingested_bars(spark, str(tmp_path)).toPandas())
    land(ids, responses)  # late answers with smaller ids
    assert_same_rows(ingest.ingest_resume(spark, str(tmp_path)), ingest.ingested_bars(spark, str(tmp_path)).toPandas())


def test_first_history_load_refuses_repeated_ids(spark, sf0001):
    source = history.source(spark, sf0001)
    with pytest.raises(Exception, match="repeats an id"):
        H.scd2_merge(None, source.union(source.limit(1))).collect()


def test_daily_refresh_covers_the_new_batch(spark, sf0001):
    from barsmith.operators import bars as B
    from barsmith.operators import ingest as G
    from barsmith.plans import refresh
    from barsmith.schemas import RAW_BAR_COLUMNS
    from barsmith.sources.tables import read_table
    final = refresh.daily_refresh(spark, sf0001)
    requests = read_table(spark, sf0001, "quote_requests")
    responses = read_table(spark, sf0001, "quote_responses")
    loads = refresh.as_load(G.ingest(requests, responses), requests)
    raw = read_table(spark, sf0001, "market_bars").select(*RAW_BAR_COLUMNS).unionByName(loads)
    current = B.current_closes(raw)
    expected = M.actuals_with_forecast(current, M.forecast(M.fit(current)))
    assert_same_rows(final, expected.toPandas())


def test_check_report_raises_only_when_asked(spark, sf0001):
    from barsmith.operators.quality import CheckFailed
    from barsmith.plans import quality
    report = quality.quality_check_report(spark, sf0001)
    failing = {r["check_name"] for r in report.collect() if r["status"] == "fail"}
    assert "unique_stock" in failing
    with pytest.raises(CheckFailed, match="unique_stock"):
        quality.quality_check_report(spark, sf0001, fail_on_error=True)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_realized_forecast_matches_later_bars(spark, data_root, folder):
    from barsmith.operators import bars as B
    from barsmith.sources.tables import read_table
    tables = f"{data_root}/{folder}"
    got = forecast.forecast_realized(spark, tables).toPandas()
    raw = read_table(spark, tables, "market_bars")
    cutoff = forecast.realized_cutoff(raw)
    loads = raw.select("load_id", "loaded_at").distinct().toPandas()
    assert (loads["loaded_at"] <= cutoff).mean() >= 0.75
    earlier = B.current_closes(B.loaded_by(raw, cutoff)).where(F.col("date") <= cutoff)
    expected = M.forecast(M.fit(earlier)).toPandas()
    assert len(got) == len(expected) and got["horizon"].between(1, 7).all()
    merged = got.merge(expected, on=["stock", "ts"], suffixes=("", "_x"))
    assert len(merged) == len(got)
    assert np.allclose(merged["forecast"], merged["forecast_x"])
    closes = bars.current(spark, tables).toPandas().set_index(["stock", "date"])["close"]
    for row in got.itertuples(index=False):
        key = (row.stock, row.ts)
        if key in closes.index:
            assert row.actual == closes.loc[key] or (pd.isna(row.actual) and pd.isna(closes.loc[key]))
        else:
            assert pd.isna(row.actual)
    hits = got.dropna(subset=["actual"])
    assert ((hits["actual"] >= hits["lower_bound"]) & (hits["actual"] <= hits["upper_bound"]) == hits["inside"]).all()
