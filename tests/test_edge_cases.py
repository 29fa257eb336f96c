"""Small made-up cases with results worked out by hand."""

from __future__ import annotations

import time

from pyspark.sql import functions as F

from tillroll.functions import read_decimal
from tillroll.operators import approximate, baskets, costs
from tillroll.plans import loading
from tillroll.plans.tables import export_partitioned
from tillroll.plans.workspace import new_database
from tillroll.schemas import FILE_KINDS

LINE = "order_id string, sku_id string, type string"


def test_pairs_of_five_equal_large_baskets(spark):
    rows = [(f"o{o}", f"{k:02d}", "Sale") for o in range(5) for k in range(40)] + [("o9", "00", "Sale"), ("o9", "99", "Sale")]
    start = time.monotonic()
    pairs = baskets.sku_affinity_pairs(spark.createDataFrame(rows, LINE)).collect()
    assert len(pairs) == 780 and time.monotonic() - start < 60
    first = next(p for p in pairs if (p.sku_a, p.sku_b) == ("00", "01"))
    assert (first.orders, first.support_a, first.support_b, first.lift) == (5, 6, 5, 5 * 6 / (6 * 5))


def test_missing_sku_is_listed_once_and_empty_table_gives_nothing(spark):
    lines = spark.createDataFrame([("1", None, "Sale")] * 3 + [("1", "a", "Sale")], LINE)
    assert sorted(map(tuple, approximate.approx_heavy_hitter_skus(lines).collect()), key=str) == [("a", 0.25), (None, 0.75)]
    assert approximate.approx_heavy_hitter_skus(lines.limit(0)).collect() == []


def test_empty_order_id_counts_as_an_order(spark):
    lines = spark.createDataFrame([("", "s", "20230129"), ("x", "s", "20230129"), (None, "s", "20230129")],
                                  "order_id string, pos_site_id string, fscldt_id string")
    days = spark.createDataFrame([("20230129", "20230129")], "fscldt_id string, week_start_id string")
    assert [round(r.orders_estimate) for r in approximate.approx_distinct_orders(lines, days).collect()] == [2]


def test_price_beyond_the_type_is_not_below_cost(spark):
    lines = spark.createDataFrame([("1", 1, "Sale", "a", "20230129", "s", "FP", "0.0001", "20000000000"), ("2", 1, "Sale", "a", "20230129", "s", "FP", "2", "3")],
                                  "order_id string, line_id int, type string, sku_id string, fscldt_id string, pos_site_id string, "
                                  "price_substate_id string, sales_units string, sales_dollars string")
    cost = spark.createDataFrame([("20230129", "a", "2.00", "2.00")],
                                 "fscldt_id string, sku_id string, average_unit_standardcost string, average_unit_landedcost string")
    assert [r.order_id for r in costs.below_cost_sales(lines, cost).collect()] == ["2"]


def test_measures_are_trimmed_of_tabs(spark):
    assert spark.range(1).select(read_decimal(F.lit("\t12\n"))).first()[0] == 12


def test_rejects_of_an_all_malformed_kind_are_kept_once(spark):
    landing = spark.createDataFrame([("inbound/transactions_1.dlm", 1, "header"), ("inbound/transactions_1.dlm", 2, "short|line")],
                                    "file_name string, line_no long, raw_text string")
    db = new_database(spark, "rejects")
    for _ in range(2):
        loading.load_if_empty(spark, landing, db, f"{db}.quarantine")
        assert spark.table(f"{db}.quarantine").count() == 1
    assert len(FILE_KINDS) == 3


def test_partitioned_export_writes_one_file_per_small_value(spark, scratch):
    df = spark.range(0, 1600, 1, 16).select("id", (F.col("id") % 10).cast("string").alias("week"))
    export_partitioned(df, f"{scratch}/by-week", "week")
    assert len(spark.read.parquet(f"{scratch}/by-week").inputFiles()) == 10
