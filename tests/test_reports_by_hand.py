"""Restated weeks, missing deliveries, refunds and stockouts on small tables worked out by hand."""

from __future__ import annotations

import datetime

import pytest

from tests.conftest import data_folder
from tests.test_prices_and_history import _lines
from tillroll.operators import arrivals, returns, sales, stockouts
from tillroll.schemas import HIERARCHY_COLUMNS, HIERARCHY_SCHEMA, LANDING_SCHEMA, PRODUCT_HIERARCHY
from tillroll.sources import read_table


@pytest.fixture(scope="module")
def days(spark):
    return read_table(spark, data_folder("sf0.001"), "fiscal_days")


def _march(day: int) -> datetime.datetime:
    return datetime.datetime(2024, 3, day)


def test_weeks_are_restated_by_late_and_corrected_lines(spark, days):
    # The week of March 3 is published on March 11.
    deliveries = [("kept", 11, 5), ("kept", 10, 4), ("corrected", 5, 4), ("corrected", 7, 20), ("late", 2, 12)]
    rows = [{"order_id": order, "line_id": 1, "pos_site_id": "s", "fscldt_id": "20240303", "sales_dollars": str(dollars), "arrived_at": _march(day)}
            for order, dollars, day in deliveries]
    (week,) = arrivals.restated_weekly_sales(_lines(spark, rows), days).collect()
    assert tuple(week) == ("s", "20240303", 2, 16, 3, 20, 4)


def test_days_without_deliveries_form_gaps(spark, days):
    rows = [{"pos_site_id": site, "fscldt_id": f"202403{day:02d}"} for site, day in (("a", 3), ("a", 4), ("a", 7), ("b", 5), ("b", 9), ("b", 9))]
    got = sorted(tuple(r) for r in arrivals.site_delivery_gaps(_lines(spark, rows), days).collect())
    assert got == [("a", "20240305", "20240306", 2, False), ("a", "20240308", "20240309", 2, True), ("b", "20240306", "20240308", 3, False)]


def test_refunds_beyond_the_sale_are_marked(spark):
    def line(order, units, dollars, of=None):
        return {"order_id": order, "line_id": 1, "sku_id": "k", "sales_units": str(units), "sales_dollars": str(dollars),
                "type": "Return" if of else "Sale", "original_order_id": of, "original_line_id": "1" if of else None}

    rows = [line("1", 2, 20), line("2", -1, -10, "1"), line("3", -2, -10, "1"), line("4", 1, 5), line("5", -1, -5, "4"), line("6", 1, 9)]
    got = {r.order_id: tuple(r)[3:] for r in returns.refund_reconciliation(_lines(spark, rows)).collect()}
    assert got == {"1": (2, 20, 2, 3, 20, True), "4": (1, 5, 1, 1, 5, False)}


def test_weeks_without_a_calendar_start_on_monday(spark):
    dates = ["20240303", "20240304", "20240310", "20240230", "2024-3-4"]
    rows = [{"fscldt_id": date, "sales_dollars": "1"} for date in dates]
    got = {r.week_start: r.total_sales_dollars for r in sales.weekly_sales_without_calendar(_lines(spark, rows)).collect()}
    assert got == {datetime.date(2024, 2, 26): 1, datetime.date(2024, 3, 4): 2, None: 2}


def test_the_rest_of_the_subcategory_makes_up_for_a_stockout(spark, days):
    weeks = ["20240303", "20240310", "20240317", "20240324", "20240331"]
    sold = {"gone": [2, 2, 2, 2], "other": [3, 3, 3, 3, 9], "elsewhere": [50, 50, 50, 50, 50]}
    rows = [{"pos_site_id": "s", "sku_id": sku, "fscldt_id": week, "sales_units": str(n)} for sku, units in sold.items() for week, n in zip(weeks, units)]
    hierarchy = spark.createDataFrame([("gone", "C"), ("other", "C"), ("elsewhere", "D")], "sku_id string, subcat_id string")
    (row,) = stockouts.sku_substitution_after_stockout(_lines(spark, rows), hierarchy, days).collect()
    assert tuple(row) == ("s", "gone", "20240331", "C", 2.0, 9.0, 3.0, 6.0)


def test_delivered_hierarchies_are_compared_by_sku(spark):
    # SKUs and labels are made up for this test.
    def row(sku, **other):
        return {c: "0" if c in ("issvc", "isasmbly", "isnfs") else f"{c} of {sku}" for c in HIERARCHY_COLUMNS} | {"sku_id": sku} | other

    loaded = [row("same"), row("moved"), row("twice"), row("blank", cat_label=""), row("gone")]
    hier = spark.createDataFrame([tuple(int(v) if c.startswith("is") else v for c, v in r.items()) for r in loaded], HIERARCHY_SCHEMA)
    delivered = [row("same"), row("moved", dept_id="d2", dept_label="other"), row("twice"), row("twice", styl_id="x"), row("blank", cat_label=""), row("added")]
    lines = [PRODUCT_HIERARCHY.expected_header, *("|".join(r.values()) for r in delivered), "too|short"]
    landing = spark.createDataFrame([("product_hierarchy_x.dlm", n, text) for n, text in enumerate(lines, 1)], LANDING_SCHEMA)
    found = {r.sku_id: (r.status, r.changed_columns) for r in arrivals.hierarchy_delivery_changes(landing, hier).collect()}
    assert found == {"moved": ("changed", ["dept_id", "dept_label"]), "twice": ("conflicting", None), "added": ("new", None)}
