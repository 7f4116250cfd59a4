import pytest
from pyspark.sql import SparkSession

from barsmith.__main__ import main, resolve
from barsmith.plans import bars


def test_resolve_names_a_job():
    assert resolve("bars.market_analysis") is bars.market_analysis
    with pytest.raises(SystemExit):
        resolve("bars.no_such_job")
    with pytest.raises(SystemExit):
        resolve("market_analysis")


def test_cli_writes_a_job_result(spark, sf0001, tmp_path):
    out = str(tmp_path / "mart")
    main(["bars.market_analysis", sf0001, "--out", out])
    written = SparkSession.getActiveSession().read.parquet(out)
    assert written.count() == bars.market_analysis(spark, sf0001).count()
