"""Properties: results do not depend on row order or partitioning; the cumulative cap equals the sequential rule."""

import json
from datetime import date, datetime, timedelta

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import history as H
from barsmith.operators import indicators as I
from barsmith.operators import ingest as G
from barsmith.sources.tables import read_table
from tests import builders as T
from tests.compare import assert_same_rows


def _shuffled(df, parts):
    return df.repartition(parts).orderBy(F.rand(seed=parts)).repartition(parts)


def test_mart_ignores_row_order_and_partitioning(spark, odd):
    raw = read_table(spark, odd, "market_bars")
    expected = I.market_analysis(B.current_bars(raw)).toPandas()
    for parts in (1, 3, 13):
        assert_same_rows(I.market_analysis(B.current_bars(_shuffled(raw, parts))), expected)


def test_history_merge_ignores_row_order_and_partitioning(spark, odd):
    raw = read_table(spark, odd, "market_bars")
    hist = read_table(spark, odd, "bar_snapshots")
    at = datetime(2027, 1, 9, 6)
    expected = H.scd2_merge(hist, H.snapshot_source_from_current(B.current_closes(raw), at)).toPandas()
    got = H.scd2_merge(_shuffled(hist, 5), H.snapshot_source_from_current(B.current_closes(_shuffled(raw, 7)), at))
    assert_same_rows(got, expected)


def _sequential_keep(sizes, cap):
    """The original rule: request i may fill the batch up to cap * i entries in total."""
    kept, out = 0, []
    for i, n in enumerate(sizes, start=1):
        take = max(0, min(n, cap * i - kept))
        out.append(take)
        kept += take
    return out


def _doc(n):
    start = date(2024, 10, 15)
    entry = {"1. open": "1", "2. high": "1", "3. low": "1", "4. close": "1", "5. volume": "1"}
    return json.dumps({"Time Series (Daily)": {str(start - timedelta(days=i)): entry for i in range(n)}})


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=0, max_value=8), min_size=1, max_size=5))
def test_carry_over_equals_sequential_rule(spark, sizes):
    cap = 3
    at = datetime(2024, 10, 16, 22)
    reqs = T.requests(spark, [(i + 1, 1, f"S{i}", "file:///made/up", i + 1, at) for i in range(len(sizes))])
    resps = T.responses(spark, [(100 + i, i + 1, at, 200, _doc(n)) for i, n in enumerate(sizes)])
    got = {r["request_id"]: r["n"] for r in
           G.ingest_carry_over(reqs, resps, cap=cap).groupBy("request_id").agg(F.count("*").alias("n")).collect()}
    assert [got.get(i + 1, 0) for i in range(len(sizes))] == _sequential_keep(sizes, cap)
