"""Parsing delivered lines and reading delivered files, on lines written here (made up for the test)."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import data_folder
from tillroll.schemas import LANDING_SCHEMA, PRODUCT_HIERARCHY, TRANSACTIONS
from tillroll.sources import landing
from tillroll.sources.files import read_delivered_files
from tillroll.sources.tables import read_table

HEADER = "|".join(TRANSACTIONS.columns)
GOOD = "100|1|Sale|2024-01-01 10:00:00|ST0001|40000001|20240101|FP|1|9.99|0.00||"


def _landing(spark, rows):
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def test_reasons_follow_precedence(spark):
    f = "inbound/transactions_x.dlm"
    lines = [(f, 1, HEADER), (f, 2, GOOD), (f, 3, ""), (f, 4, "1|2|3"), (f, 5, GOOD + "|extra"),
             (f, 6, GOOD.replace("|1|Sale", "|x1|Sale")), (f, 7, GOOD.replace("|0.00|", "|\"0.00|")),
             (f, 8, GOOD + "\r"), (f, 9, GOOD.replace("|1|Sale", "|2147483648|Sale")),
             (f, 10, "\"100|1|Sale|2024-01-01 10:00:00|ST0001|40000001|20240101|FP|1|9.99|1e2||")]
    rej = {r.line_no: r.reason for r in landing.rejected_lines(_landing(spark, lines)).collect()}
    assert rej == {3: "empty", 4: "too_few_fields", 5: "too_many_fields", 6: "bad_integer", 7: "bad_number",
                   9: "bad_integer"}
    parsed = landing.parse_delivered(_landing(spark, lines), TRANSACTIONS)
    good = {r.line_no: r for r in landing.well_formed(parsed, TRANSACTIONS).collect()}
    assert sorted(good) == [2, 8, 10]
    assert good[8].original_line_id is None and good[8].discount_dollars == 0.0
    assert good[10].order_id == "\"100" and good[10].discount_dollars == 100.0


def test_audit_counts_add_up(spark):
    path = data_folder("odd")
    audit = landing.load_audit(read_table(spark, path, "landing_lines")).collect()
    for r in audit:
        assert r.loaded + r.rejected == r.data_lines


def test_header_mismatch_flags_case_only_difference(spark):
    rows = [("inbound/transactions_a.dlm", 1, HEADER.upper() + "\r"),
            ("inbound/transactions_b.dlm", 1, HEADER),
            ("inbound/product_hierarchy_c.dlm", 1, "sku_key|" + "|".join(PRODUCT_HIERARCHY.columns[1:]))]
    out = {r.file_name: r.same_ignoring_case for r in landing.header_mismatches(_landing(spark, rows)).collect()}
    assert out == {"inbound/transactions_a.dlm": True, "inbound/product_hierarchy_c.dlm": False}


def test_delivered_files_round_trip(spark, scratch):
    """Writing the landing lines out as files and reading them back gives the same rows."""
    src = read_table(spark, data_folder("odd"), "landing_lines")
    base = os.path.join(scratch, "delivered")
    files = {}
    for r in src.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.raw_text)
    for name, lines in files.items():
        target = os.path.join(base, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    back = read_delivered_files(spark, os.path.join(base, "inbound"), base="file:" + base)
    got = sorted(tuple(r) for r in back.collect())
    want = sorted(tuple(r) for r in src.select("file_name", "line_no", "raw_text").collect())
    assert got == want


def test_delivered_file_split_into_many_blocks_keeps_line_numbers(spark, scratch):
    """A file read in several splits still numbers its lines 1..n in order."""
    path = os.path.join(scratch, "big", "inbound", "transactions_big.dlm")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    n = 60_000
    with open(path, "w") as fh:
        fh.write("\n".join(f"line {i:06d}|x" for i in range(1, n + 1)) + "\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(64 * 1024))
    try:
        back = read_delivered_files(spark, path)
        assert back.rdd.getNumPartitions() > 4
        bad = back.filter(F.col("raw_text") != F.format_string("line %06d|x", F.col("line_no").cast("int")))
        assert back.count() == n and bad.count() == 0
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
