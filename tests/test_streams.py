"""Stream jobs fed loads as many files, late loads first, end equal to the batch jobs."""

import os
import random
import shutil
import tempfile
import time

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from barsmith.plans import bars, history, ingest, quality, streams
from barsmith.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck_result


def _split(src, dst_dir, key, parts, seed):
    """Writes ``src`` as one file per group of ``key`` values, in a shuffled order of arrival."""
    table = pq.read_table(src)
    keys = sorted(k for k in set(table.column(key).to_pylist()) if k is not None)
    random.Random(seed).shuffle(keys)
    os.makedirs(dst_dir)
    stamp = time.time() - 10 * parts
    for i in range(parts):
        mask = pc.is_in(table.column(key), value_set=pa.array(keys[i::parts], type=table.schema.field(key).type))
        if i == 0:
            mask = pc.or_(pc.fill_null(mask, False), pc.is_null(table.column(key)))
        path = os.path.join(dst_dir, f"part-{i:04d}.parquet")
        pq.write_table(table.filter(pc.fill_null(mask, False)), path)
        os.utime(path, (stamp + i, stamp + i))


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def streamed(request, data_root):
    src = f"{data_root}/{request.param}"
    folder = tempfile.mkdtemp(prefix="barsmith-stream-")
    _split(f"{src}/market_bars.parquet", f"{folder}/market_bars.parquet", "load_id", 6, seed=7)
    _split(f"{src}/quote_responses.parquet", f"{folder}/quote_responses.parquet", "response_id", 5, seed=3)
    shutil.copy(f"{src}/quote_requests.parquet", f"{folder}/quote_requests.parquet")
    return src, folder


def test_current_bars(spark, streamed):
    src, folder = streamed
    got = streams.stream_current_bars(spark, folder, max_files_per_trigger=1)
    assert_same_rows(got, bars.current(spark, src).toPandas())


def test_market_analysis(spark, streamed):
    src, folder = streamed
    got = streams.stream_market_analysis(spark, folder, max_files_per_trigger=1)
    assert_same_rows(got, bars.market_analysis(spark, src).toPandas())


def test_return_outliers(spark, streamed):
    src, folder = streamed
    got = streams.stream_return_outliers(spark, folder, max_files_per_trigger=1)
    assert_same_rows(got, bars.return_outliers(spark, src).toPandas())


def test_close_history(spark, streamed):
    src, folder = streamed
    got = streams.stream_close_history(spark, folder, max_files_per_trigger=1)
    assert_same_rows(got, history.snapshot_replay_loads(spark, src).toPandas())


def test_load_quality(spark, streamed):
    src, folder = streamed
    got = streams.stream_load_quality(spark, folder, max_files_per_trigger=1)
    assert_same_rows(got, quality.load_quality(spark, src).toPandas())


def test_quality_counts(spark, streamed):
    src, folder = streamed
    got = streams.stream_quality_counts(spark, folder, max_files_per_trigger=1)
    assert_same_rows(got, duck_result(src, reference_sql("stream_quality_counts")))


def test_ingest_responses(spark, streamed):
    src, folder = streamed
    got = streams.stream_ingest_responses(spark, folder, max_files_per_trigger=1)
    assert_same_rows(got, ingest.ingested_bars(spark, src).toPandas())


def test_rerun_resumes_without_repeating(spark, streamed):
    _, folder = streamed
    first = streams.stream_current_bars(spark, folder, max_files_per_trigger=1).toPandas()
    again = streams.stream_current_bars(spark, folder, max_files_per_trigger=1)
    assert_same_rows(again, first)


def test_live_stream_picks_up_new_files(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    folder = str(tmp_path / "tables")
    _split(f"{src}/market_bars.parquet", f"{folder}/market_bars.parquet", "load_id", 3, seed=1)
    query = streams.start(spark, folder, "stream_current_bars", trigger_seconds=1)
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    from barsmith.plans.common import job_store
    from barsmith.streaming.bars import read_current
    assert_same_rows(read_current(job_store(spark, folder), "stream_current_bars"), bars.current(spark, src).toPandas())


def test_live_ingest_takes_in_requests_that_come_later(spark, data_root, tmp_path):
    src = f"{data_root}/sf0.001"
    requests, responses = (pq.read_table(f"{src}/quote_{name}.parquet") for name in ("requests", "responses"))
    ids = sorted(set(requests["request_id"].to_pylist()))
    first, later, last = ids[:-8], ids[-8:-4], ids[-4:]

    def land(table, name, known):
        folder = tmp_path / f"{name}.parquet"
        folder.mkdir(exist_ok=True)
        pq.write_table(table.filter(pc.is_in(table["request_id"], pa.array(known, pa.int64()))), folder / f"part-{known[0]}.parquet")

    land(requests, "quote_requests", first)
    land(responses, "quote_responses", first + later)  # some answers come before their requests
    query = streams.start(spark, str(tmp_path), "stream_ingest_responses", trigger_seconds=1)
    try:
        query.processAllAvailable()
        land(requests, "quote_requests", later)
        query.processAllAvailable()
        land(requests, "quote_requests", last)
        land(responses, "quote_responses", last)
        query.processAllAvailable()
    finally:
        query.stop()
    got = streams.stream_ingest_responses(spark, str(tmp_path))
    assert_same_rows(got, ingest.ingested_bars(spark, src).toPandas())


def test_late_batch_rewrites_only_the_years_it_carries(spark, data_root, tmp_path):
    from barsmith.plans.common import job_store
    from barsmith.sources.store import PartitionedTable
    src = f"{data_root}/sf0.001"
    folder = tmp_path / "tables"
    (folder / "market_bars.parquet").mkdir(parents=True)
    table = pq.read_table(f"{src}/market_bars.parquet")
    years = pc.year(table.column("date"))
    newest = pc.max(years).as_py()
    old_rows = table.filter(pc.fill_null(pc.less(years, newest), True))
    new_rows = table.filter(pc.fill_null(pc.equal(years, newest), False))
    stamp = time.time() - 100
    for i, part in enumerate([old_rows, new_rows]):
        path = folder / "market_bars.parquet" / f"part-{i}.parquet"
        pq.write_table(part, str(path))
        os.utime(path, (stamp + i, stamp + i))
    got = streams.stream_current_bars(spark, str(folder), max_files_per_trigger=1)
    assert_same_rows(got, bars.current(spark, src).toPandas())
    current = PartitionedTable(job_store(spark, str(folder)), "stream_current_bars")
    (last, path), _ = current._committed()[:2]
    assert sorted(current._partitions(path)) == [newest]
