"""Dedup and upsert give the same answer whatever batches and order rows arrive in."""

from __future__ import annotations

import datetime

from tests.conftest import data_folder, rows_of
from tillroll.operators.arrivals import restated_weekly_sales
from tillroll.operators.returns import unusual_refunds
from tillroll.plans.workspace import new_folder
from tillroll.sources.tables import read_table


def _row(order, line, dollars, src, day, disc=0.0):
    return (order, line, "Sale", "2024-01-01 10:00:00", "ST1", "s1", "20240101", "FP", "1", dollars, disc,
            None, None, src, datetime.datetime(2024, 1, day))


def _spread(spark):
    """The smallest table, stored in so many files that one split each makes more parts than a session's default."""
    folder, files = new_folder(spark, "spread"), int(spark.conf.get("spark.sql.shuffle.partitions"))
    read_table(spark, data_folder("sf0.001"), "pos_lines").repartition(files).write.mode("append").parquet(folder)
    lines = spark.read.parquet(folder)
    return lines, 4 * lines.rdd.getNumPartitions()


def _by_order_line(out) -> str:
    plan = out._jdf.queryExecution().executedPlan().toString()
    return next(line for line in plan.splitlines() if "hashpartitioning(order_id" in line)


def test_unusual_refunds_deal_a_large_table_to_more_parts(spark):
    lines, parts = _spread(spark)
    out = unusual_refunds(lines)
    assert f", {parts})" in _by_order_line(out)
    assert rows_of(out) == rows_of(unusual_refunds(lines.coalesce(1)))


def test_restated_sales_deal_a_large_table_to_more_parts(spark):
    lines, parts = _spread(spark)
    days = read_table(spark, data_folder("sf0.001"), "fiscal_days")
    out = restated_weekly_sales(lines, days)
    assert f", {parts})" in _by_order_line(out)
    assert rows_of(out) == rows_of(restated_weekly_sales(lines.coalesce(1), days))
