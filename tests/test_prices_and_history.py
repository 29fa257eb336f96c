"""Elasticity, refunds, withdrawn files and product history on small tables with results known beforehand."""

from __future__ import annotations

import datetime

import pytest

from tests.conftest import data_folder
from tillroll.operators import pricing, returns
from tillroll.plans.product_history import ProductHistory, sales_by_period
from tillroll.plans.workspace import new_folder
from tillroll.schemas import POS_LINES_SCHEMA
from tillroll.sources import read_table


def _lines(spark, rows):
    usual = {"type": "Sale", "arrived_at": datetime.datetime(2024, 3, 1), "src_file": "a.dlm"}
    return spark.createDataFrame([tuple((usual | r).get(f.name) for f in POS_LINES_SCHEMA) for r in rows], POS_LINES_SCHEMA)


@pytest.fixture(scope="module")
def days(spark):
    return read_table(spark, data_folder("sf0.001"), "fiscal_days")


def test_planted_elasticities_are_recovered(spark, days):
    # Weekly units are 1000 * price ** -2 for "two"; the others are special cases.
    weeks, rows = [f"202403{d:02d}" for d in (3, 10, 17, 24)], []
    for week, price, units in zip(weeks, (1, 2, 4, 5), (1000, 250, 62.5, 40)):
        rows += [{"sku_id": "two", "fscldt_id": week, "sales_units": str(units / 2), "sales_dollars": str(units / 2 * price)}] * 2
        rows.append({"sku_id": "steady", "fscldt_id": week, "sales_units": "10", "sales_dollars": str(10 * price)})
        rows.append({"sku_id": "one price", "fscldt_id": week, "sales_units": str(units), "sales_dollars": str(3 * units)})
    rows += [{"sku_id": "short", "fscldt_id": w, "sales_units": "1", "sales_dollars": d} for w, d in zip(weeks[:2], "12")]
    rows += [{"sku_id": "two", "fscldt_id": weeks[0], "sales_units": "N/A", "sales_dollars": "9"},
             {"sku_id": "two", "fscldt_id": weeks[0], "sales_units": "-5", "sales_dollars": "-9", "type": "Return"}]
    got = {r.sku_id: (r.weeks, r.elasticity, r.r_squared) for r in pricing.price_elasticity(_lines(spark, rows), days).collect()}
    assert got == {"two": (4, -2.0, 1.0), "steady": (4, 0.0, None), "one price": (4, None, None), "short": (2, None, None)}


def test_a_planted_refund_stands_out(spark):
    def refund(n, dollars, site="s", **more):
        return {"order_id": str(n), "line_id": 1, "type": "Return", "pos_site_id": site, "sales_dollars": f"-{dollars}", **more}

    rows = [refund(n, 10 + n % 5) for n in range(20)] + [refund(50, 5000), refund(60, 12)]
    rows += [refund(100 + n, 7, site="same") for n in range(5)] + [refund(200, 900, site="same")]
    rows += [refund(50, 5000, src_file="b.dlm", arrived_at=datetime.datetime(2024, 3, 2))] * 3   # delivered again
    (found,) = returns.unusual_refunds(_lines(spark, rows)).collect()
    assert (found.order_id, int(found.refund)) == ("50", 5000) and abs(found.usual_refund - 12) < 1e-9


def test_a_return_line_number_with_a_tab_finds_its_sale(spark, days):
    rows = [{"order_id": "1", "line_id": 1, "fscldt_id": "20240303"},
            {"order_id": "2", "line_id": 1, "type": "Return", "fscldt_id": "20240305", "original_order_id": "1", "original_line_id": "1\t"}]
    (found,) = returns.return_matching(_lines(spark, rows), days).collect()
    assert found.matched and found.days_to_return == 2


def test_sales_count_for_the_department_of_their_time(spark, days):
    def hier(*rows):
        return spark.createDataFrame(rows, "sku_id string, dept_id string")

    history = ProductHistory(spark, new_folder(spark, "history"))
    history.apply(hier(("k", "D1"), ("m", "D1"), ("gone", "D1")), "20240101")
    for _ in range(2):
        history.apply(hier(("k", "D2"), ("m", "D1"), ("new", "D3"), ("new", "D4")), "20240301")
    history.apply(hier(("k", "D9")), "20240201")   # older than the last one applied
    history.apply(hier(("k", "D1"), ("m", "D1"), ("new", None)), "20240401")
    sold = _lines(spark, [{"sku_id": "k", "fscldt_id": d, "sales_dollars": "2"} for d in ("20240229", "20240301", "20240331", "20240401", "2024-04-02")])
    got = {tuple(r)[:5]: int(r.net_dollars) for r in sales_by_period(history.periods(), sold, days).collect()}
    assert got == {("k", "20240101", "20240301", "D1", 1): 2, ("k", "20240301", "20240401", "D2", 2): 4, ("k", "20240401", None, "D1", 1): 2,
                   ("m", "20240101", None, "D1", 0): 0, ("gone", "20240101", None, "D1", 0): 0, ("new", "20240301", None, None, 0): 0}
