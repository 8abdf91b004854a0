"""Physical-plan properties: pushdown, pruning, broadcast calendars, no Python UDFs."""

from __future__ import annotations

import pytest

from relaysync.plans import calendars, clocks, extracts, quality, refresh, reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rolling_window_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(extracts.extract_rolling_window(spark, small_dir))
    assert "PushedFilters: [IsNotNull(business_date), GreaterThanOrEqual(business_date,2025-06-10)" in plan


def test_field_list_prunes_columns(spark, small_dir):
    plan = _plan(extracts.extract_fields(spark, small_dir))
    assert "ReadSchema: struct<check_id:bigint,line_no:int,product_id:bigint,qty:decimal(12,3)>" in plan


def test_report_reads_only_needed_columns(spark, small_dir):
    # The plan's text shortens long schemas, so this asks the scans themselves.
    plan = reports.weekly_sales_calendar(spark, small_dir)._jdf.queryExecution().sparkPlan()
    leaves = plan.collectLeaves()
    read = {f for i in range(leaves.size()) if "check_headers" in leaves.apply(i).toString()
            for f in leaves.apply(i).schema().fieldNames()}
    assert read and read <= {"check_id", "sync_id", "service_id", "business_date", "total"}


def test_previous_business_day_broadcasts_the_calendar(spark, small_dir):
    plan = _plan(calendars.previous_business_day(spark, small_dir))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


@pytest.mark.parametrize(
    "job",
    [
        reports.monthly_revenue_working_days, reports.payment_mix, reports.rolling_7_day_sales,
        quality.check_total_reconciliation, clocks.latest_load,
        refresh.product_version_history,
    ],
)
def test_no_python_in_batch_jobs(spark, small_dir, job):
    plan = _plan(job(spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"):
        assert marker not in plan
