"""Stream jobs over the stored tables.

Each ``stream_*`` job runs its stream until it has caught up with every file
that has landed, then returns the table the stream maintains. Rerunning a
job resumes from its checkpoint, so it returns the same table. ``start``
runs the same job continuously instead and returns the running query.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barsmith.operators import ingest as G
from barsmith.plans.common import job_store, scope_tag
from barsmith.plans.params import CHECK_TODAY
from barsmith.schemas import MARKET_BARS
from barsmith.session import warehouse_root
from barsmith.sources.tables import read_table, read_table_stream
from barsmith.streaming import bars as SB
from barsmith.streaming import ingest as SI
from barsmith.streaming.runner import checkpoint_for, run_until_caught_up, start_batches


@dataclass
class StreamJob:
    stream: DataFrame
    handler: object
    output_mode: str
    table: str
    schema: object = None
    reader: object = None


def _bars_stream(spark, tables_dir, max_files):
    return read_table_stream(spark, tables_dir, "market_bars", max_files)


def build(spark: SparkSession, tables_dir: str, job: str, max_files_per_trigger: int | None = None) -> StreamJob:
    """The stream, micro-batch handler and output table of a named stream job."""
    store = job_store(spark, tables_dir)
    if job == "stream_current_bars":
        return StreamJob(_bars_stream(spark, tables_dir, max_files_per_trigger),
                         SB.current_bars_handler(store, job), "append", job, MARKET_BARS,
                         reader=lambda: SB.read_current(store, job))
    if job == "stream_market_analysis":
        return StreamJob(_bars_stream(spark, tables_dir, max_files_per_trigger),
                         SB.derived_by_stock_handler(store, job, SB.mart_of), "append", job)
    if job == "stream_return_outliers":
        return StreamJob(_bars_stream(spark, tables_dir, max_files_per_trigger),
                         SB.derived_by_stock_handler(store, job, SB.outliers_of), "append", job)
    if job == "stream_close_history":
        return StreamJob(_bars_stream(spark, tables_dir, max_files_per_trigger),
                         SB.close_history_handler(store, job), "append", job,
                         reader=lambda: SB.read_history(store, job))
    if job == "stream_quality_counts":
        counts = SB.quality_counts_stream(_bars_stream(spark, tables_dir, max_files_per_trigger), CHECK_TODAY)
        return StreamJob(counts, SB.counts_handler(store, job, counts.columns), "complete", job)
    if job == "stream_load_quality":
        per_load = SB.load_quality_stream(_bars_stream(spark, tables_dir, max_files_per_trigger), CHECK_TODAY)
        return StreamJob(per_load, SB.keyed_update_handler(store, job, "load_id"), "update", job)
    if job == "stream_ingest_responses":
        landed = SI.arrivals(read_table_stream(spark, tables_dir, "quote_responses", max_files_per_trigger),
                             read_table_stream(spark, tables_dir, "quote_requests", max_files_per_trigger))
        handler = SI.answers_handler(store, lambda: read_table(spark, tables_dir, "quote_requests"), "stream_answered_bars")
        return StreamJob(landed, handler, "append", "stream_answered_bars", G.BARS_SCHEMA,
                         reader=lambda: SI.read_bars(store, "stream_answered_bars"))
    raise ValueError(f"unknown stream job {job!r}")


def _checkpoint(spark: SparkSession, tables_dir: str, table: str) -> str:
    """The checkpoint of the job that keeps ``table``, tied to its input tables and to the warehouse holding its output.

    A new warehouse therefore starts its streams from the beginning instead
    of resuming a checkpoint whose output lives elsewhere.
    """
    return checkpoint_for(spark, table, f"{scope_tag(tables_dir)}|{warehouse_root(spark)}")


def start(spark: SparkSession, tables_dir: str, job: str, trigger_seconds: int = 30,
          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Run a stream job continuously, one micro-batch every ``trigger_seconds``."""
    spec = build(spark, tables_dir, job, max_files_per_trigger)
    checkpoint = _checkpoint(spark, tables_dir, spec.table)
    return start_batches(spec.stream, spec.handler, checkpoint, job, available_now=False,
                         output_mode=spec.output_mode, trigger_seconds=trigger_seconds)


def run_caught_up(spark: SparkSession, tables_dir: str, job: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Run a stream job over everything that has landed, then return its table."""
    spec = build(spark, tables_dir, job, max_files_per_trigger)
    checkpoint = _checkpoint(spark, tables_dir, spec.table)
    run_until_caught_up(start_batches(spec.stream, spec.handler, checkpoint,
                                      f"{job}_{scope_tag(tables_dir)}", output_mode=spec.output_mode))
    table = spec.reader() if spec.reader else job_store(spark, tables_dir).read(spec.table, spec.schema)
    if table is None:
        raise RuntimeError(f"stream produced no version of {spec.table}")
    return table


def stream_current_bars(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the current bars table up to date as loads stream in."""
    return run_caught_up(spark, tables_dir, "stream_current_bars", max_files_per_trigger)


def stream_market_analysis(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the mart current; each batch recomputes only the stocks it touched."""
    return run_caught_up(spark, tables_dir, "stream_market_analysis", max_files_per_trigger)


def stream_return_outliers(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the return outliers current; a late or revising load can add or withdraw flags."""
    return run_caught_up(spark, tables_dir, "stream_return_outliers", max_files_per_trigger)


def stream_close_history(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep the close-revision history current; late loads split or merge versions."""
    return run_caught_up(spark, tables_dir, "stream_close_history", max_files_per_trigger)


def stream_quality_counts(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running failure counts of the row checks."""
    return run_caught_up(spark, tables_dir, "stream_quality_counts", max_files_per_trigger)


def stream_load_quality(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-load quality counts kept up to date as loads stream in."""
    return run_caught_up(spark, tables_dir, "stream_load_quality", max_files_per_trigger)


def stream_ingest_responses(spark: SparkSession, tables_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest answers as they land; refused answers go to a rejects table beside the bars."""
    return run_caught_up(spark, tables_dir, "stream_ingest_responses", max_files_per_trigger)
