"""Type-2 history of bars: snapshot source, merge runs, point-in-time reads and audits.

A history row is one version of an id, valid over ``[valid_from, valid_to)``;
``valid_to`` is NULL while the version is open. A merge run only needs the
open versions and the source: both are brought together in one exchange on
the id, and closed versions pass through untouched, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barsmith.functions import ntz_literal, row_id
from barsmith.operators.indicators import (LONG_PRECEDING, MART_ROWS, SHORT_PRECEDING, daily_returns, moving_average,
                                           recency_rank, with_indicators)

SOURCE_COLUMNS = ["id", "stock", "date", "close", "moving_avg_7d", "moving_avg_30d", "updated_at"]
HISTORY_COLUMNS = SOURCE_COLUMNS + ["valid_from", "valid_to"]
# Versions that a run can close; those without an id are never touched.
IS_OPEN = "valid_to is null and id is not null"


def _ts(value) -> Column:
    return ntz_literal(value)


def snapshot_source_from_current(current: DataFrame, as_of, mart_rows: int = MART_ROWS) -> DataFrame:
    """Each current bar with its text id, close, the mart's averages and ``as_of``.

    The mart keeps each stock's newest ``mart_rows`` bars, so the averages are
    kept for those rows and NULL elsewhere, which takes no join with the mart.
    """
    df = recency_rank(with_indicators(daily_returns(current)), out="_rank")
    in_mart = F.col("_rank") <= mart_rows
    return df.select(
        row_id("stock", "date").alias("id"), "stock", "date", "close",
        F.when(in_mart, F.col("moving_avg_7d")).alias("moving_avg_7d"),
        F.when(in_mart, F.col("moving_avg_30d")).alias("moving_avg_30d"),
        _ts(as_of).alias("updated_at"),
    )


def _guard_source(w) -> Column:
    """Fails the job on a NULL or repeated source id, instead of writing a broken history."""
    src_rows = F.count_if(F.col("_src")).over(w)
    return (F.when(F.col("_src") & F.col("id").isNull(), F.raise_error(F.lit("snapshot source has a NULL id")))
             .when(src_rows > 1, F.raise_error(F.lit("snapshot source repeats an id"))))


def initial_history(source: DataFrame) -> DataFrame:
    """First run with no history: every source row becomes an open version; a NULL or repeated id fails the job."""
    checked = source.select(*SOURCE_COLUMNS, F.lit(True).alias("_src"))
    checked = checked.select("*", _guard_source(Window.partitionBy("id")).alias("_bad"))
    return checked.select(*SOURCE_COLUMNS, F.coalesce(F.col("_bad").cast("timestamp_ntz"), F.col("updated_at")).alias("valid_from"),
                          F.lit(None).cast("timestamp_ntz").alias("valid_to"))


def scd2_merge(history: DataFrame | None, source: DataFrame, check_cols: list[str] | None = None) -> DataFrame:
    """Merge one snapshot source into the history and return the whole new history.

    Timestamp rule (default): for a source id whose open versions are all
    older than the source's ``updated_at``, those versions close at that
    instant and the source row opens a new version; if any open version is as
    new or newer, the id is left as it is, so replaying a run changes nothing.

    With ``check_cols``: a source id whose latest open version has the same
    values in those columns (NULL equal to NULL) is left as it is; otherwise
    its open versions close and the source row opens a new version.

    Ids missing from the source stay open; NULL-id and closed rows are kept.
    """
    if history is None:
        return initial_history(source)
    merged = merge_open(history.where(IS_OPEN), source, check_cols)
    return history.where(f"not ({IS_OPEN})").select(*HISTORY_COLUMNS).unionByName(merged)


def merge_open(open_versions: DataFrame, source: DataFrame, check_cols: list[str] | None = None) -> DataFrame:
    """The merge of :func:`scd2_merge` for open versions alone: those that it closes and all that are open afterwards."""
    open_rows = open_versions.select(*HISTORY_COLUMNS, F.lit(False).alias("_src"))
    src_rows = source.select(*SOURCE_COLUMNS, F.col("updated_at").alias("valid_from"),
                             F.lit(None).cast("timestamp_ntz").alias("valid_to"), F.lit(True).alias("_src"))
    both = open_rows.unionByName(src_rows)
    w = Window.partitionBy("id")
    src_time = F.max(F.when(F.col("_src"), F.col("updated_at"))).over(w)
    has_source = src_time.isNotNull()
    if check_cols is None:
        newer_open = F.max(F.when(~F.col("_src") & (F.col("updated_at") >= src_time), F.lit(1))).over(w)
        keep_as_is = newer_open.isNotNull()
    else:
        latest_open = F.max(F.when(~F.col("_src"), F.struct("valid_from", "updated_at", *check_cols))).over(w)
        src_vals = F.max(F.when(F.col("_src"), F.struct(*check_cols))).over(w)
        same = F.lit(True)
        for c in check_cols:
            same = same & latest_open[c].eqNullSafe(src_vals[c])
        keep_as_is = latest_open.isNotNull() & same
    marked = both.select("*", has_source.alias("_has_src"), keep_as_is.alias("_keep"), _guard_source(w).alias("_bad"))
    return marked.where(F.col("_bad").isNull() & ~(F.col("_src") & F.col("_keep"))).select(
        *SOURCE_COLUMNS,
        F.coalesce(F.col("_bad").cast("timestamp_ntz"), F.col("valid_from")).alias("valid_from"),
        F.when(~F.col("_src") & F.col("_has_src") & ~F.col("_keep"), src_time)
         .otherwise(F.col("valid_to")).alias("valid_to"),
    )


def current_versions(history: DataFrame) -> DataFrame:
    """The open version of every id; with several open, the latest valid_from, then greatest close."""
    best = (history.where(F.col("id").isNotNull() & F.col("valid_to").isNull())
            .groupBy("id")
            .agg(F.max(F.struct("valid_from", "close", "stock", "date", "moving_avg_7d", "moving_avg_30d")).alias("_v")))
    return best.select("id", "_v.stock", "_v.date", "_v.close", "_v.moving_avg_7d", "_v.moving_avg_30d",
                       "_v.valid_from")


def versions_as_of(history: DataFrame, as_of) -> DataFrame:
    """The version of each id valid at ``as_of``: valid_from <= as_of < valid_to (or open)."""
    t = _ts(as_of)
    valid = history.where(F.col("id").isNotNull() & (F.col("valid_from") <= t)
                          & (F.col("valid_to").isNull() | (F.col("valid_to") > t)))
    best = (valid.groupBy("id")
            .agg(F.max(F.struct("valid_from", "close", "valid_to", "stock", "date",
                                "moving_avg_7d", "moving_avg_30d")).alias("_v")))
    return best.select("id", "_v.stock", "_v.date", "_v.close", "_v.moving_avg_7d", "_v.moving_avg_30d",
                       "_v.valid_from", "_v.valid_to")


def integrity_issues(history: DataFrame) -> DataFrame:
    """Ids with several open versions, versions sharing an instant, or an empty or reversed interval.

    Overlap is found in one pass per id: versions sorted by start overlap
    exactly when a start falls before the latest end seen so far.
    """
    far = F.lit("9999-12-31 23:59:59").cast("timestamp_ntz")
    end = F.coalesce(F.col("valid_to"), far)
    w = (Window.partitionBy("id").orderBy(F.col("valid_from"), end)
         .rowsBetween(Window.unboundedPreceding, -1))
    rows = history.where(F.col("id").isNotNull()).select(
        "id", "valid_from", "valid_to",
        (F.max(end).over(w) > F.col("valid_from")).alias("_overlap"),
    )
    per_id = (rows.groupBy("id")
              .agg(F.count("*").alias("versions"),
                   F.count_if(F.col("valid_to").isNull()).alias("open_versions"),
                   F.max(F.coalesce(F.col("_overlap"), F.lit(False))).alias("_overlap"),
                   F.max(F.coalesce(F.col("valid_to") <= F.col("valid_from"), F.lit(False))).alias("_reversed")))
    return (per_id.where((F.col("open_versions") > 1) | F.col("_overlap") | F.col("_reversed"))
            .select("id", "versions", "open_versions"))


def run_diff(history: DataFrame, old_run, new_run) -> DataFrame:
    """Ids added, dropped or with a changed close between two runs (NULL equal to NULL)."""
    old_t, new_t = _ts(old_run), _ts(new_run)
    rows = history.where(F.col("id").isNotNull() & F.col("updated_at").isin(old_t, new_t))
    per_id = (rows.groupBy("id")
              .agg(F.max(F.when(F.col("updated_at") == old_t, F.struct("close"))).alias("_old"),
                   F.max(F.when(F.col("updated_at") == new_t, F.struct("close"))).alias("_new")))
    change = (F.when(F.col("_old").isNull(), F.lit("added"))
               .when(F.col("_new").isNull(), F.lit("dropped"))
               .when(~F.col("_old.close").eqNullSafe(F.col("_new.close")), F.lit("changed")))
    return (per_id.select("id", change.alias("change"),
                          F.col("_old.close").alias("old_close"), F.col("_new.close").alias("new_close"))
            .where(F.col("change").isNotNull()))


def replay_loads(bars: DataFrame) -> DataFrame:
    """Close-revision history rebuilt by replaying every load in time order.

    Per id, rows ordered by load time, load id, then close (NULL first); a row
    opens a version when it is the id's first or its close differs from the
    previous row's (NULL equal to NULL).

    A bar that many loads deliver must not land whole in one task, so the
    deliveries of an id are cut into chunks by load day. Version starts are
    found inside each chunk; each chunk's first row is then settled against
    the last close of the id's previous chunk, so only one row per chunk
    meets per id. Only the version starts, usually few per bar, meet again
    per id to get their end. Exact repeats are dropped within the chunk
    partitioning, so the raw rows cross the network once.
    """
    rows = (bars.where(F.col("stock").isNotNull() & F.col("date").isNotNull())
            .select(row_id("stock", "date").alias("id"), "stock", "date", "close", "load_id", "loaded_at",
                    F.to_date("loaded_at").alias("_chunk"))
            .repartition("id", "_chunk")
            .distinct())
    order = [F.col("loaded_at"), F.col("load_id"), F.col("close").asc_nulls_first()]
    in_chunk = Window.partitionBy("id", "_chunk").orderBy(*order)
    whole_chunk = in_chunk.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = rows.select(
        "*",
        F.row_number().over(in_chunk).alias("_k"),
        F.lag("close").over(in_chunk).alias("_prev"),
        F.last("close").over(whole_chunk).alias("_last"),
    )
    inner = local.where((F.col("_k") > 1) & ~F.col("_prev").eqNullSafe(F.col("close")))
    by_chunk = Window.partitionBy("id").orderBy("_chunk")
    heads = local.where(F.col("_k") == 1).select(
        "*",
        (F.row_number().over(by_chunk) == 1).alias("_id_first"),
        F.lag("_last").over(by_chunk).alias("_before"),
    )
    opening_heads = (heads.where(F.col("_id_first") | ~F.col("_before").eqNullSafe(F.col("close")))
                     .drop("_id_first", "_before"))
    starts = inner.unionByName(opening_heads)
    w = Window.partitionBy("id").orderBy(*order)
    return starts.select(
        "id", "stock", "date", "close", "load_id",
        F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(w).alias("valid_to"),
    )


def compacted(history: DataFrame) -> DataFrame:
    """The history with one version per change of an id's close, each ending where the next begins, the last one open.

    Of versions with the same start the greatest counts (NULL lowest). The
    stored ends play no part: runs never delete, so the newest version is open.
    """
    others = ["close", "moving_avg_7d", "moving_avg_30d", "updated_at", "stock", "date"]
    by_start = Window.partitionBy("id").orderBy("valid_from")
    starts = (history.where("id is not null").groupBy("id", "valid_from").agg(F.max(F.struct(*others)).alias("_v"))
              .select("id", "valid_from", "_v.*", F.row_number().over(by_start).alias("_k"), F.lag("_v.close").over(by_start).alias("_before")))
    return (starts.where((F.col("_k") == 1) | ~F.col("close").eqNullSafe(F.col("_before")))
            .withColumn("valid_to", F.lead("valid_from").over(by_start)).select(*HISTORY_COLUMNS))


def replay_batches(ingested: DataFrame, requests: DataFrame) -> DataFrame:
    """The history that request batches leave when each is a snapshot run over its own bars, in time order.

    ``ingested`` holds the bars of all batches. A version ends where the next
    batch that has the bar begins, so all runs come from one ordered pass per
    bar. Of batches at the same instant the first by id counts.
    """
    runs = requests.groupBy("batch_id").agg(F.max("requested_at").alias("updated_at"))
    run_stock = ["batch_id", "stock"]
    bars = ingested.groupBy(*run_stock, "date").agg(F.max("close").alias("close"))
    bars = moving_average(moving_average(bars, SHORT_PRECEDING, out="moving_avg_7d", key=run_stock), LONG_PRECEDING, out="moving_avg_30d", key=run_stock)
    in_mart = F.col("_rank") <= MART_ROWS
    averages = [F.when(in_mart, F.col(c)).alias(c) for c in ("moving_avg_7d", "moving_avg_30d")]
    versions = (recency_rank(bars, key=run_stock, out="_rank").select(*run_stock, "date", "close", *averages).join(runs, "batch_id")
                .groupBy("stock", "date", "updated_at").agg(F.min(F.struct("batch_id", "close", "moving_avg_7d", "moving_avg_30d")).alias("_v")))
    by_run = Window.partitionBy("stock", "date").orderBy("updated_at")
    return versions.select(row_id("stock", "date").alias("id"), "stock", "date", "_v.close", "_v.moving_avg_7d", "_v.moving_avg_30d", "updated_at",
                           F.col("updated_at").alias("valid_from"), F.lead("updated_at").over(by_run).alias("valid_to"))
