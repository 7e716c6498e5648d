"""Physical plans: one shuffle per count, pushed filters, no Python on the hot path."""

from __future__ import annotations

from zipflow import jobs
from zipflow.functions.times import previous_period
from zipflow.sources.archive import scan_previous_hour
from zipflow.sources.files import read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_hourly_count_has_one_exchange_and_no_python(spark, sf_small):
    plan = _plan(jobs.zip_views_hourly(spark, sf_small))
    exchanges = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    by_key = [e for e in exchanges if "house_zipcode" in e]
    assert len(by_key) == 1
    # Raw lines are never shuffled before they are parsed.
    assert exchanges == by_key
    assert "HashAggregate" in plan
    assert "Python" not in plan and "ArrowEval" not in plan


def test_hour_scan_filter_reaches_the_parquet_reader(spark, sf_small):
    df = scan_previous_hour(read_table(spark, sf_small, "view_archive"), "2025-03-10 14:20:00")
    plan = _plan(df)
    assert "PushedFilters" in plan and "archive_hour" in plan
    assert previous_period("2025-03-10 14:20:00", "hour").hour == 13


def test_period_lookup_prefilters_text_before_parsing(spark, sf_small):
    plan = _plan(jobs.popular_zips_hourly(spark, sf_small))
    assert "20250310-13" in plan


def test_no_python_udfs_in_batch_jobs(spark, sf_small):
    for name in ("pair_views_daily", "top_origin_per_zip_daily", "distinct_viewers_daily",
                 "attach_home_value", "sales_distribution", "weighted_zip_sample"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name
