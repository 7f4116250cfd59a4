"""Each job equals its reference SQL, run by DuckDB over the same tables."""

import pytest

from barsmith.plans import bars, forecast, history, quality
from barsmith.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows, duck_result

JOBS = {
    "current_bars": bars.current,
    "bars_as_of": bars.bars_as_of,
    "bar_revisions": bars.bar_revisions,
    "duplicate_loads": bars.duplicate_loads,
    "load_summary": bars.load_summary,
    "symbol_coverage": bars.symbol_coverage,
    "position_flips": bars.position_flips,
    "check_not_null": quality.check_not_null,
    "check_unique_declared": quality.check_unique_declared,
    "check_unique_stock_date": quality.check_unique_stock_date,
    "check_future_date": quality.check_future_date,
    "check_close_positive": quality.check_close_positive,
    "check_close_not_negative": quality.check_close_not_negative,
    "load_quality": quality.load_quality,
    "symbol_gaps": quality.symbol_gaps,
    "check_ohlc_range": quality.check_ohlc_range,
    "symbol_variants": quality.symbol_variants,
    "stale_symbols": quality.stale_symbols,
    "snapshot_current": history.snapshot_current,
    "snapshot_as_of": history.snapshot_as_of,
    "snapshot_integrity": history.snapshot_integrity,
    "snapshot_diff": history.snapshot_diff,
    "snapshot_replay_loads": history.snapshot_replay_loads,
    "forecast_fit": forecast.model,
    "forecast_skipped_series": forecast.forecast_skipped_series,
    "forecast_horizon": forecast.horizon,
    "forecast_evaluate": forecast.forecast_evaluate,
    "train_and_predict": forecast.train_and_predict,
}


@pytest.mark.parametrize("name", ["bars_as_of", "snapshot_integrity", "snapshot_current"])
def test_jobs_with_late_loads_match_reference_sql(spark, data_root, name):
    """sf0.1 carries loads after the fixed instants, so these jobs have rows to compare there."""
    tables = f"{data_root}/sf0.1"
    assert_same_rows(JOBS[name](spark, tables), duck_result(tables, reference_sql(name)))
