"""Sales reports on small made-up tables with results worked out by hand."""

from __future__ import annotations

import pytest

from tillroll.operators import sales
from tillroll.schemas import POS_LINES_SCHEMA

DAYS = "fscldt_id string, fiscal_year int, fiscal_week int, week_start_id string"


@pytest.fixture(scope="module")
def days(spark):
    return spark.createDataFrame([("p", 2023, 1, "w23"), ("c", 2024, 1, "w24"), ("x", 2024, 53, "w53")], DAYS)


@pytest.fixture(scope="module")
def hier(spark):
    return spark.createDataFrame([(s, s[0]) for s in ("a1", "a2", "a3", "a4", "b1", "b2")], "sku_id string, dept_id string")


def _lines(spark, *rows):
    """Rows of site, SKU, fiscal date and dollars."""
    names = ("pos_site_id", "sku_id", "fscldt_id", "sales_dollars")
    return spark.createDataFrame([{f.name: None for f in POS_LINES_SCHEMA.fields} | dict(zip(names, r)) for r in rows],
                                 POS_LINES_SCHEMA)


def test_share_of_a_site_whose_total_is_zero_is_null(spark, days, hier):
    lines = _lines(spark, ("s", "a1", "c", "5"), ("s", "b1", "c", "-5"), ("t", "a1", "c", "3"), ("t", "b1", "c", "1"))
    got = {(r.pos_site_id, r.dept_id): r.share for r in sales.dept_share_of_site_sales(lines, hier, days).collect()}
    assert got == {("s", "a"): None, ("s", "b"): None, ("t", "a"): 0.75, ("t", "b"): 0.25}


def test_year_over_year_with_a_missing_year_and_a_zero_base(spark, days):
    lines = _lines(spark, ("new", "a1", "c", "5"), ("gone", "a1", "p", "5"), ("zero", "a1", "p", "n/a"), ("zero", "a1", "c", "2"),
                   ("both", "a1", "p", "4"), ("both", "a1", "c", "5"), ("long", "a1", "x", "9"))
    got = {r.pos_site_id: (r.sales_2024 and int(r.sales_2024), r.sales_2023 and int(r.sales_2023), r.growth)
           for r in sales.yoy_comparable_weeks(lines, days, 2024).collect()}
    assert got == {"new": (5, None, None), "gone": (None, 5, None), "zero": (2, 0, None), "both": (5, 4, 0.25)}


def test_tied_sites_share_a_rank_and_tied_skus_go_by_id(spark, days, hier):
    lines = _lines(spark, ("s", "a2", "c", "5"), ("t", "a1", "c", "5"), ("u", "a3", "c", "1"), (None, "a4", "c", "9"))
    assert {r.pos_site_id: r["rank"] for r in sales.site_sales_rank(lines, days).collect()} == {"s": 1, "t": 1, "u": 2}
    top = sales.top_skus_per_department(lines, hier, days, 2).collect()
    assert sorted((r["rank"], r.sku_id) for r in top) == [(1, "a4"), (2, "a1")]


def test_classes_at_their_limits_and_without_positive_sales(spark, days, hier):
    lines = _lines(spark, ("s", "a1", "c", "80"), ("s", "a2", "c", "15"), ("s", "a3", "c", "5"), ("s", "a4", "c", "-1"),
                   ("s", "b1", "c", "0"), ("s", "b2", "c", "-2"))
    got = {r.sku_id: (r.abc_class, r.cumulative_share) for r in sales.abc_classification(lines, hier, days).collect()}
    assert got == {"a1": ("A", 0.8), "a2": ("B", 0.95), "a3": ("C", 1.0), "a4": ("C", None),
                   "b1": ("C", None), "b2": ("C", None)}


def test_strict_rollup_refuses_unreadable_amounts(spark):
    assert sales.sales_rollup(_lines(spark, ("s", "a1", "c", " "), ("s", "a1", "c", "2")), strict=True).first()["total_sales_dollars"] == 2
    bad = _lines(spark, ("s", "a1", "c", "$2"))
    assert sales.sales_rollup(bad).first()["total_sales_dollars"] is None
    with pytest.raises(Exception, match="sales_dollars is not a number"):
        sales.sales_rollup(bad, strict=True).collect()
