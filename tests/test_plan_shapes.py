"""Physical plans stay JVM-side and shuffle-friendly: no Python UDFs, no all-pairs joins,
no windows over the whole table, and scans read only the columns a job uses."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from tests.conftest import data_folder
from tillroll import jobs

READ_ONLY_JOBS = [
    jobs.sales_rollup, jobs.weekly_sales, jobs.typed_measures, jobs.daily_site_sales, jobs.hourly_sales_profile,
    jobs.markdown_share, jobs.dept_share_of_site_sales, jobs.sales_by_department_week, jobs.sales_hierarchy_rollup,
    jobs.site_dept_week_cube, jobs.running_sales_to_date, jobs.week_over_week_change, jobs.yoy_comparable_weeks,
    jobs.top_skus_per_department, jobs.site_sales_rank, jobs.basket_metrics, jobs.sku_sales_lifecycle,
    jobs.inactive_skus, jobs.discount_depth_by_department, jobs.abc_classification, jobs.late_arrivals, jobs.file_freshness, jobs.quality_report, jobs.null_check,
    jobs.duplicate_keys, jobs.duplicate_transaction_lines, jobs.orphan_rows, jobs.orphan_transaction_lines,
    jobs.type_violations, jobs.cost_restatements, jobs.row_counts, jobs.preview, jobs.blank_to_null,
    jobs.rejected_lines, jobs.load_audit, jobs.header_mismatches, jobs.normalize_hierarchy,
    jobs.hierarchy_conflicts, jobs.staged_fact, jobs.staged_fact_orphans, jobs.gross_margin_by_sku_week,
    jobs.lines_without_cost, jobs.below_cost_sales, jobs.return_matching, jobs.unmatched_returns,
    jobs.return_rate_by_category, jobs.return_lag_distribution, jobs.dedup_transactions, jobs.transactions_upsert,
    jobs.approx_distinct_orders, jobs.approx_basket_value_quantiles, jobs.approx_heavy_hitter_skus,
    jobs.sampled_sales_estimate, jobs.weekly_demand_forecast, jobs.weekly_sales_without_calendar,
    jobs.sku_substitution_after_stockout, jobs.restated_weekly_sales, jobs.site_delivery_gaps, jobs.hierarchy_delivery_changes,
    jobs.refund_reconciliation,
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "CartesianProduct",
             "BroadcastNestedLoopJoin"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", READ_ONLY_JOBS, ids=[j.__name__ for j in READ_ONLY_JOBS])
def test_plan_has_no_python_or_all_pairs_operators(spark, job):
    plan = plan_of(job(spark, data_folder("sf0.001")))
    for op in FORBIDDEN:
        assert op not in plan, op
    windows = re.findall(r"\(\d+\) Window\n.*?Arguments: (.*?)\n", plan, flags=re.S)
    for args in windows:
        assert not re.search(r"\], \[\], \[", args), f"window over the whole table: {args}"


def test_rollup_scan_reads_only_needed_columns(spark):
    plan = plan_of(jobs.sales_rollup(spark, data_folder("sf0.001")))
    schema = re.search(r"ReadSchema: struct<(.*?)>\n", plan).group(1)
    assert "src_file" not in schema and "arrived_at" not in schema and "order_id" not in schema


def test_type_filters_reach_the_scan(spark):
    plan = plan_of(jobs.sku_sales_lifecycle(spark, data_folder("sf0.001")))
    assert re.search(r"PushedFilters: \[.*IsNotNull\(sku_id\)", plan)


def test_refunds_are_reconciled_in_one_pass_over_the_lines(spark):
    plan = jobs.refund_reconciliation(spark, data_folder("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
