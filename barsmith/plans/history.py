"""Jobs over the bar history: snapshot source, merge runs, reads and audits."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barsmith.operators import bars as B
from barsmith.operators import history as H
from barsmith.operators import ingest as G
from barsmith.plans.params import DIFF_NEW_RUN, DIFF_OLD_RUN, HISTORY_AS_OF, SNAPSHOT_AS_OF, YEAR_ENDS
from barsmith.plans.common import job_store
from barsmith.plans.ingest import classified, publish_outcomes
from barsmith.sources.history import BarHistory
from barsmith.sources.store import run_number
from barsmith.sources.tables import read_table


def source(spark: SparkSession, tables_dir: str, as_of: datetime = SNAPSHOT_AS_OF) -> DataFrame:
    current = B.current_closes(read_table(spark, tables_dir, "market_bars"))
    return H.snapshot_source_from_current(current, as_of)


def snapshot_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    return source(spark, tables_dir)


def snapshot_initial(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First run with no history; publishes the history table."""
    store = job_store(spark, tables_dir)
    return store.publish(H.initial_history(source(spark, tables_dir)), "bar_history_initial",
                         version=run_number(SNAPSHOT_AS_OF))


def run_snapshot(spark: SparkSession, tables_dir: str, table: str, as_of: datetime,
                 check_cols: list[str] | None = None) -> DataFrame:
    """One snapshot run that extends the history begun by the stored ``bar_snapshots``; restartable and replayable."""
    history = BarHistory(job_store(spark, tables_dir), table, read_table(spark, tables_dir, "bar_snapshots"))
    return history.extend(source(spark, tables_dir, as_of), as_of, check_cols)


def snapshot_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_snapshot(spark, tables_dir, "bar_versions", SNAPSHOT_AS_OF)


def snapshot_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_snapshot(spark, tables_dir, "bar_versions", SNAPSHOT_AS_OF)


def snapshot_changed_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    return run_snapshot(spark, tables_dir, "bar_versions_changed_only", SNAPSHOT_AS_OF, check_cols=["close"])


def snapshot_yearly_backfill(spark: SparkSession, tables_dir: str, runs: tuple[datetime, ...] = YEAR_ENDS) -> DataFrame:
    """A history built from nothing by one run a year, each over the loads made by then and on top of the run before."""
    history = BarHistory(job_store(spark, tables_dir), "bar_versions_yearly")
    raw = read_table(spark, tables_dir, "market_bars")
    for as_of in runs:
        history.extend(H.snapshot_source_from_current(B.current_closes(B.loaded_by(raw, as_of)), as_of), as_of)
    return history.read()


def snapshot_compact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the stored history without overlaps and unchanged versions, with the rows that have no id as quarantine."""
    stored = _history(spark, tables_dir)
    both = (H.compacted(stored).withColumn("identified", F.lit(True))
            .unionByName(stored.where("id is null").select(*H.HISTORY_COLUMNS, F.lit(False).alias("identified"))))
    return job_store(spark, tables_dir).publish_split(both, "compact_bar_history", "identified")[0]


def snapshot_replay_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the bar history from the landed answers, each request batch being one run; refused requests are quarantined."""
    store = job_store(spark, tables_dir)
    ingested = publish_outcomes(store, G.outcomes(classified(spark, tables_dir)), "replayed_quotes")
    return store.publish(H.replay_batches(ingested, read_table(spark, tables_dir, "quote_requests")), "replayed_bar_history")


def merged_history(spark: SparkSession, tables_dir: str, check_cols: list[str] | None = None) -> DataFrame:
    """The merge of the snapshot source into the stored history, without publishing it."""
    return H.scd2_merge(read_table(spark, tables_dir, "bar_snapshots"), source(spark, tables_dir),
                        check_cols=check_cols).select(*H.HISTORY_COLUMNS)


def _history(spark, tables_dir):
    return read_table(spark, tables_dir, "bar_snapshots")


def snapshot_current(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.current_versions(_history(spark, tables_dir))


def snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.versions_as_of(_history(spark, tables_dir), HISTORY_AS_OF)


def snapshot_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.integrity_issues(_history(spark, tables_dir))


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.run_diff(_history(spark, tables_dir), DIFF_OLD_RUN, DIFF_NEW_RUN)


def snapshot_replay_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.replay_loads(read_table(spark, tables_dir, "market_bars"))

