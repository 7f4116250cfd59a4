"""The ingest jobs against a plain-Python statement of the same rules."""

from functools import partial

import pandas as pd
import pytest

from barsmith.plans import ingest
from barsmith.sources.quotes import fetch_payloads
from tests import quote_rules as R
from tests.compare import assert_same_rows

FOLDERS = ["sf0.01", "sf0.1", "odd"]


def _tables(tables):
    requests = pd.read_parquet(f"{tables}/quote_requests.parquet")
    responses = pd.read_parquet(f"{tables}/quote_responses.parquet")
    return requests, responses


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, data_root):
    tables = f"{data_root}/{request.param}"
    requests, responses = _tables(tables)
    return tables, requests, responses, R.decide(requests, responses)


def test_bars(spark, case):
    tables, _, _, decisions = case
    assert_same_rows(ingest.ingested_bars(spark, tables), R.expected_bars(decisions))


def test_carry_over_bars(spark, case):
    tables, _, _, decisions = case
    assert_same_rows(ingest.carry_over_bars(spark, tables),
                     R.expected_bars(decisions, R.carry_over_keep(decisions)))


def test_rejects(spark, case):
    tables, _, _, decisions = case
    assert_same_rows(ingest.ingest_rejects(spark, tables), R.expected_rejects(decisions))


def test_flattened_entries(spark, case):
    tables, _, _, decisions = case
    assert_same_rows(ingest.flatten_daily_entries(spark, tables), R.expected_entries(decisions))


def test_fetch_audit(spark, case):
    tables, requests, responses, decisions = case
    assert_same_rows(ingest.request_fetch_audit(spark, tables), R.expected_audit(requests, responses, decisions))


def test_resumable_ingest_equals_plain_ingest(spark, case):
    tables, _, _, decisions = case
    assert_same_rows(ingest.ingest_resume(spark, tables), R.expected_bars(decisions))


def test_fetch_then_ingest_from_landed_files(spark, data_root, tmp_path):
    """Bodies are served from local files through file:// URLs; no network is used."""
    from barsmith.schemas import QUOTE_REQUESTS, QUOTE_RESPONSES
    src = f"{data_root}/sf0.001"
    requests, responses = _tables(src)
    good = responses[responses["status"] == 200].sort_values("fetched_at").groupby("request_id").tail(1)
    folder = tmp_path / "tables"
    folder.mkdir()
    docs = tmp_path / "docs"
    docs.mkdir()
    rows = []
    for req in requests.itertuples(index=False):
        body = good.loc[good["request_id"] == req.request_id, "body"]
        url = None
        if len(body) and body.iloc[0] is not None:
            path = docs / f"{req.request_id}.json"
            path.write_text(body.iloc[0])
            url = path.as_uri()
        rows.append((int(req.request_id), int(req.batch_id), req.stock, url, int(req.symbol_order),
                     req.requested_at.to_pydatetime()))
    spark.createDataFrame(rows, QUOTE_REQUESTS).write.parquet(str(folder / "quote_requests.parquet"))
    spark.createDataFrame([], QUOTE_RESPONSES).write.parquet(str(folder / "quote_responses.parquet"))
    got = ingest.fetch_and_ingest(spark, str(folder), partial(fetch_payloads, max_parallel=2))
    expected = ingest.ingested_bars(spark, src).toPandas()
    assert_same_rows(got, expected)


def test_only_strict_json_counts_as_a_document(spark):
    """The documents are made up for this test."""
    from pyspark.sql import functions as F
    from barsmith.operators.ingest import parse_series
    entry = '{"1. open": "1", "2. high": 2, "3. low": "1", "4. close": "1.5", "5. volume": "3"}'
    good = '{"Time Series (Daily)": {"2024-01-02": %s}}' % entry
    bodies = {good: 1, f" {good}\n": 1, '{"Time Series (Daily)": {}}': 0, '{"Time Series (Daily)": {"2024-01-02": 3}}': 1,
              f"{good} junk": None, good.replace('"', "'"): None, f"{good}, {good}": None, f"{good}] x": None,
              f"[{good}]": None, good[:-1]: None, "{}": None, "x": None, "": None}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string")
    got = {r.body: r.entries for r in rows.select("body", F.size(parse_series(F.col("body"))).alias("entries")).collect()}
    assert {b: n if n is None or n >= 0 else None for b, n in got.items()} == bodies


INGEST_SQL = {
    "flatten_daily_entries": ingest.flatten_daily_entries,
    "ingest_rejects": ingest.ingest_rejects,
    "ingest_quotes": ingest.ingested_bars,
    "ingest_quotes_carry_over": ingest.carry_over_bars,
    "request_fetch_audit": ingest.request_fetch_audit,
}
