"""Nearly equal hierarchy labels, and distinct orders from stored sketches."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_folder, duck
from tillroll import jobs
from tillroll.operators import approximate, labels
from tillroll.schemas import HIERARCHY_SCHEMA
from tillroll.sources import read_table


@pytest.mark.parametrize("name", ["sf0.001", "sf0.01"])
def test_similar_labels_equal_all_pairs(spark, name):
    assert_matches_sql(jobs.similar_labels(spark, data_folder(name)), data_folder(name), labels.SIMILAR_LABELS_SQL)


def test_names_typed_in_two_ways_are_found(spark):
    # The department names and their misspellings are made up for this test.
    names = ["Outdoor Living and Garden", "Outdoor Livng and Garden", " outdoor living and garden", "Indoor Games", "  ", "", None, "ab"]
    rows = spark.createDataFrame([(n,) for n in names], "dept_label string")
    hier = rows.select(*[F.col(f.name) if f.name == "dept_label" else F.lit(None).cast(f.dataType).alias(f.name) for f in HIERARCHY_SCHEMA])
    found = {(r.label, r.similar_label): r.similarity for r in labels.similar_labels(hier).collect()}
    assert set(found) == {(names[2], names[0]), (names[2], names[1]), (names[0], names[1])}
    assert found[names[2], names[0]] == 1


def test_orders_of_last_weeks_are_close_to_exact_counts(spark, scratch):
    folder, target = data_folder("sf0.01"), f"{scratch}/order-sketches"
    exact = {(site, weeks): n for site, weeks, n in duck(folder).execute(approximate.EXACT_ORDERS_OF_LAST_WEEKS_SQL).fetchall()}
    for _ in range(2):   # lines that are delivered again change nothing
        found = {(r.pos_site_id, r.weeks): r.orders_estimate for r in jobs.orders_of_last_weeks(spark, folder, target).collect()}
        assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_an_order_in_two_weeks_counts_once(spark):
    days = read_table(spark, data_folder("sf0.001"), "fiscal_days")
    lines = spark.createDataFrame([("a", "s", "20240303"), ("a", "s", "20240311"), ("b", "s", "20240312"), ("c", "s", "20240101")],
                                  "order_id string, pos_site_id string, fscldt_id string")
    out = approximate.orders_of_last_weeks(approximate.order_sketches(lines, days), [1, 2, 52])
    assert {r.weeks: round(r.orders_estimate) for r in out.collect()} == {1: 2, 2: 2, 52: 3}
