"""The scheduled run publishes its report and then fails on violated checks."""

import pytest

from league_tables import tables
from touchline.operators.quality import QualityCheckFailed
from touchline.plans import jobs
from touchline.plans.refresh import refresh
from touchline.sources.warehouse import Warehouse


def test_run_fails_after_writing_its_report(spark):
    folder, warehouse = tables("odd"), Warehouse.new(spark, "failing-refresh")
    with pytest.raises(QualityCheckFailed):
        refresh(
            spark,
            jobs.read_feed(spark, folder),
            warehouse,
            seed={"raw_matches": jobs.read_raw(spark, folder, "raw_matches")},
        )
    report = warehouse.model("quality_report").collect()
    assert len(report) == 23
    assert any(row.failures for row in report)


def test_daily_refresh_returns_the_report_of_a_failed_run(spark):
    report = jobs.daily_refresh(spark, tables("odd")).collect()
    assert len(report) == 23
    assert not all(row.passed for row in report)
