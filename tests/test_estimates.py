"""Estimates stay within their stated bounds; mined sets and clusters agree with brute force."""

from __future__ import annotations

import itertools
import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder, duck, sql_rows
from tillroll import jobs
from tillroll.operators import approximate, baskets
from tillroll.operators.approximate import (
    EXACT_BASKET_VALUES_SQL,
    EXACT_DISTINCT_ORDERS_SQL,
    EXACT_SKU_LINE_SHARES_SQL,
)
from tillroll.functions import read_decimal
from tillroll.operators.lookups import with_calendar, with_sku_attributes
from tillroll.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distinct_orders_within_five_percent(spark, folder):
    path = data_folder(folder)
    _, exact = sql_rows(duck(path), EXACT_DISTINCT_ORDERS_SQL)
    got = {(r.pos_site_id, r.week_start_id): r.orders_estimate for r in jobs.approx_distinct_orders(spark, path).collect()}
    assert len(got) == len(exact)
    for site, week, n in exact:
        est = got[(site, week)]
        assert (n == 0 and est == 0) or abs(est - n) <= 0.05 * n


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_basket_quantiles_within_one_percent_of_rank(spark, folder):
    path = data_folder(folder)
    _, values = sql_rows(duck(path), EXACT_BASKET_VALUES_SQL)
    by_site: dict = {}
    for site, v in values:
        by_site.setdefault(site, []).append(v)
    for r in jobs.approx_basket_value_quantiles(spark, path).collect():
        vs = sorted(by_site[r.pos_site_id])
        n = len(vs)
        assert r.baskets == n
        for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            exact_rank = next(i for i, v in enumerate(vs, 1) if i >= q * n)
            lo = sum(1 for v in vs if v < est - 1e-9) + 1
            hi = sum(1 for v in vs if v <= est + 1e-9)
            assert lo - 0.01 * n - 1 <= exact_rank <= hi + 0.01 * n + 1


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_bounds(spark, folder):
    path = data_folder(folder)
    _, shares = sql_rows(duck(path), EXACT_SKU_LINE_SHARES_SQL)
    true = {sku: share for sku, share in shares}
    got = {r.sku_id: r.line_share for r in jobs.approx_heavy_hitter_skus(spark, path).collect()}
    for sku, share in true.items():
        if share >= 0.01:
            assert sku in got
    for sku, est in got.items():
        assert true[sku] >= 0.009 and abs(est - true[sku]) <= 0.001


def test_sampled_estimate_within_ten_percent_for_big_groups(spark):
    lines = read_table(spark, data_folder("sf0.1"), "pos_lines")
    hier = read_table(spark, data_folder("sf0.1"), "product_hier")
    cal = read_table(spark, data_folder("sf0.1"), "fiscal_days")
    est = approximate.sampled_sales_estimate(lines, hier, cal)
    exact = (with_calendar(with_sku_attributes(lines, hier, "dept_id"), cal, "fiscal_year")
             .groupBy("fiscal_year", "dept_id")
             .agg(F.count(F.lit(1)).alias("n"), F.sum(read_decimal("sales_dollars")).cast("double").alias("d")))
    truth = {(r.fiscal_year, r.dept_id): (r.n, r.d) for r in exact.collect()}
    got = {(r.fiscal_year, r.dept_id): r for r in est.collect()}
    assert set(got) == set(truth)
    for key, r in got.items():
        n, d = truth[key]
        assert r.sampled_lines <= n
        if n >= 50_000:
            assert abs(r.net_dollars_estimate - d) <= 0.1 * abs(d)


def test_sampled_estimate_bound_on_large_groups(spark):
    # Lines made up for the test: 300,000 rows in two departments of one fiscal year.
    cal = read_table(spark, data_folder("sf0.001"), "fiscal_days").filter(F.col("fiscal_year") == 2024)
    day = cal.select("fscldt_id").orderBy("fscldt_id").first()[0]
    hier = spark.createDataFrame([("k0", "D0"), ("k1", "D1")], "sku_id string, dept_id string")
    lines = (spark.range(300_000)
             .select(F.concat(F.lit("k"), (F.col("id") % 2).cast("string")).alias("sku_id"),
                     F.lit(day).alias("fscldt_id"),
                     F.format_string("%.2f", (F.col("id") % 97) + 0.25).alias("sales_dollars")))
    est = {r.dept_id: r for r in approximate.sampled_sales_estimate(lines, hier, cal).collect()}
    exact = {r.dept_id: r.d for r in lines.join(hier, "sku_id").groupBy("dept_id")
             .agg(F.sum(read_decimal("sales_dollars")).cast("double").alias("d")).collect()}
    assert set(est) == {"D0", "D1"}
    for dept, d in exact.items():
        assert 0 < est[dept].sampled_lines < 150_000
        assert abs(est[dept].net_dollars_estimate - d) <= 0.1 * d


def test_frequent_itemsets_match_brute_force(spark):
    # Baskets made up for the test; the third basket repeats a SKU, the fourth has one item.
    rows = [("o1", "a"), ("o1", "b"), ("o1", "c"), ("o2", "a"), ("o2", "b"), ("o3", "a"), ("o3", "a"),
            ("o4", "c"), ("o5", "a"), ("o5", "b"), ("o5", "c"), ("o6", None)]
    lines = spark.createDataFrame([(o, s, "Sale") for o, s in rows], "order_id string, sku_id string, type string")
    got = {tuple(r["items"]): r["orders"] for r in baskets.frequent_itemsets(lines, 0.4).collect()}
    carts: dict = {}
    for o, s in rows:
        if s is not None:
            carts.setdefault(o, set()).add(s)
    need = math.ceil(0.4 * len(carts))
    counts = Counter()
    for items in carts.values():
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] += 1
    assert got == {c: n for c, n in counts.items() if n >= need}
    for items, n in got.items():
        for k in range(1, len(items)):
            for sub in itertools.combinations(items, k):
                assert got[sub] >= n
