"""Grain invariants, additivity of metrics, partitioning independence, and
plan shape (no Python UDFs, no cartesian products) of every batch job."""

import inspect
import tempfile

import pytest
from pyspark.sql import functions as F

from closeloop import jobs
from closeloop.sources.schemas import RAW_TABLES
from oracle import diff

NOT_PLANNED_HERE = {"time_entry_stream_totals", "workspace_daily_hours_stream", "deal_stream_upsert",
                    "star_refresh", "star_incremental_refresh", "deal_win_scoring",
                    "account_ultimate_parent", "parent_account_bookings", "manager_chain"}
BATCH_JOBS = sorted(
    n for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == "closeloop.jobs" and not n.startswith("_") and n not in NOT_PLANNED_HERE
)


def test_grain_checks_pass(spark, odd_dir):
    rows = jobs.mart_grain_check(spark, odd_dir).collect()
    assert len(rows) == 6 and all(r["passed"] for r in rows)


def test_additive_metrics_by_period_sum_to_totals(spark, odd_dir):
    total = jobs.metric_totals(spark, odd_dir).first()
    for field in ("deal_close_date", "project_start_date", "deal_created_date"):
        by = jobs.metrics_by_time_dimension(spark, odd_dir, time_field=field)
        sums = by.agg(*[F.sum(c).alias(c) for c in ("total_deal_value", "total_project_revenue",
                                                     "deal_count", "total_hours_delivered")]).first()
        for c in ("total_deal_value", "total_project_revenue", "deal_count", "total_hours_delivered"):
            assert sums[c] == pytest.approx(total[c])


def test_relationship_counts_add_up(spark, odd_dir):
    for r in jobs.relationship_integrity(spark, odd_dir).collect():
        assert r["null_keys"] + r["matched_rows"] + r["unmatched_rows"] == r["fact_rows"]


def test_results_do_not_depend_on_input_partitioning(spark, small_dir):
    out = tempfile.mkdtemp(prefix="closeloop-test-parts-")
    for t in RAW_TABLES:
        spark.read.parquet(f"{small_dir}/{t}.parquet").repartition(5).write.parquet(f"{out}/{t}.parquet")
    for name in ("fact_deal_delivery", "dim_project", "customer_value", "line_item_totals"):
        a = getattr(jobs, name)(spark, small_dir).collect()
        b = getattr(jobs, name)(spark, out).collect()
        assert not diff(a, b)


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_plan_has_no_python_udf_or_cartesian_product(spark, small_dir, name):
    plan = getattr(jobs, name)(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name}: {bad}"


def test_last_backlog_is_all_sold_minus_all_delivered(spark, odd_dir):
    rows = jobs.monthly_delivery_backlog(spark, odd_dir).orderBy("month").collect()
    assert float(rows[-1]["backlog"]) == pytest.approx(float(sum(r["booked_amount"] - r["delivered_revenue"] for r in rows)), abs=0.01 * len(rows))


@pytest.mark.parametrize("field", ["dim_customer.last_activity_date", "dim_project.start_date", "dim_project.last_time_entry_date"])
def test_metrics_by_dimension_date_sum_to_totals(spark, odd_dir, field):
    names = ("total_deal_value", "total_project_revenue", "deal_count", "total_hours_delivered")
    total = jobs.metric_totals(spark, odd_dir).first()
    sums = jobs.metrics_by_dimension_date(spark, odd_dir, time_field=field).agg(*[F.sum(c).alias(c) for c in names]).first()
    assert [sums[c] for c in names] == pytest.approx([total[c] for c in names])
