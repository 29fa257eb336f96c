"""Sinks, loads, resumable loads and the nightly run: what they write, and what reruns change."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import data_folder, rows_of
from tillroll.operators.sales import sales_rollup
from tillroll.plans import loading, nightly
from tillroll.plans import tables as sinks
from tillroll.plans.workspace import new_database, new_folder
from tillroll.schemas import LANDING_SCHEMA, STAGED_LEVEL_TABLES, TRANSACTIONS
from tillroll.sources.landing import parse_delivered, well_formed
from tillroll.sources.tables import read_table


def _tables(spark, db):
    return {t.name: rows_of(spark.table(f"{db}.{t.name}")) for t in spark.catalog.listTables(db)}


def test_full_refresh_twice_equals_once(spark):
    hier = read_table(spark, data_folder("odd"), "product_hier")
    staging = new_database(spark, "stages")
    nightly.stage_hierarchy_tables(spark, hier, staging)
    once = _tables(spark, staging)
    nightly.stage_hierarchy_tables(spark, hier, staging)
    assert _tables(spark, staging) == once
    assert set(once) == set(STAGED_LEVEL_TABLES)
    assert all(len(rows) == hier.count() for rows in once.values())


def test_materialize_once_ignores_changed_source(spark):
    lines = read_table(spark, data_folder("sf0.001"), "pos_lines")
    table = f"{new_database(spark, 'refined')}.rollup"
    assert sinks.materialize_once(sales_rollup(lines), table)
    first = rows_of(spark.table(table))
    assert not sinks.materialize_once(sales_rollup(lines.limit(10)), table)
    assert rows_of(spark.table(table)) == first


def test_materialize_strict_fails_and_keeps_content(spark):
    lines = read_table(spark, data_folder("sf0.001"), "pos_lines")
    table = f"{new_database(spark, 'refined')}.rollup"
    sinks.materialize_strict(sales_rollup(lines), table)
    first = rows_of(spark.table(table))
    with pytest.raises(AnalysisException):
        sinks.materialize_strict(sales_rollup(lines.limit(3)), table)
    assert rows_of(spark.table(table)) == first


def test_partitioned_export_overwrites_and_has_null_folder(spark):
    df = spark.createDataFrame([("a", "w1"), ("b", None), ("c", "w2")], "v string, week_start_id string")
    path = new_folder(spark, "export")
    sinks.export_partitioned(df, path, "week_start_id")
    sinks.export_partitioned(df, path, "week_start_id")
    local = path.replace("file:", "")
    subdirs = sorted(d for d in os.listdir(local) if not d.startswith(("_", ".")))
    assert subdirs == ["week_start_id=__HIVE_DEFAULT_PARTITION__", "week_start_id=w1", "week_start_id=w2"]
    assert rows_of(sinks.read_partitioned(spark, path, df.schema)) == rows_of(df)


def test_delimited_export_has_header_per_file_and_keeps_spaces(spark):
    df = spark.createDataFrame([(" a ", None, 1.5), ("b", "x", None)], "k string, v string, n double") \
        .select("k", "v", F.col("n").cast("decimal(28,4)").alias("n")).repartition(2)
    path = new_folder(spark, "export")
    sinks.export_delimited(df, path)
    local = path.replace("file:", "")
    parts = [p for p in os.listdir(local) if p.startswith("part-")]
    for p in parts:
        with open(os.path.join(local, p)) as fh:
            assert fh.readline().rstrip("\n") == "k|v|n"
    back = rows_of(sinks.read_delimited(spark, path, ["k", "v", "n"]))
    assert back == sorted([(" a ", None, "1.5000"), ("b", "x", None)], key=lambda r: str(r))


def test_strict_load_fails_before_writing(spark):
    landing = spark.createDataFrame([("inbound/transactions_x.dlm", 1, "h"), ("inbound/transactions_x.dlm", 2, "1|2")],
                                    LANDING_SCHEMA)
    db = new_database(spark, "raw")
    with pytest.raises(loading.MalformedLinesError):
        loading.load_kind(spark, landing, TRANSACTIONS, f"{db}.transactions", strict=True)
    assert not spark.catalog.tableExists(f"{db}.transactions")


def test_load_quarantines_malformed_lines(spark):
    landing = read_table(spark, data_folder("odd"), "landing_lines")
    db = new_database(spark, "raw")
    loading.load_kind(spark, landing, TRANSACTIONS, f"{db}.transactions", f"{db}.rejects")
    parsed = parse_delivered(landing, TRANSACTIONS)
    assert spark.table(f"{db}.transactions").count() == well_formed(parsed, TRANSACTIONS).count()
    assert spark.table(f"{db}.rejects").count() == parsed.filter(F.col("reason").isNotNull()).count() > 0


def test_load_if_empty_gates_each_table(spark):
    landing = read_table(spark, data_folder("sf0.001"), "landing_lines")
    db = new_database(spark, "raw")
    sinks.ensure_table(spark, f"{db}.average_costs", loading.raw_schema(loading.FILE_KINDS[2]))
    spark.sql(f"INSERT INTO {db}.average_costs VALUES ('f', 2, '20240101', 'x', '1', '1')")
    first = {name: (appended, after) for name, appended, after in loading.load_if_empty(spark, landing, db)}
    assert first["average_costs"] == (0, 1)
    assert first["transactions"][0] == first["transactions"][1] > 0
    second = {name: (appended, after) for name, appended, after in loading.load_if_empty(spark, landing, db)}
    assert all(appended == 0 for appended, _ in second.values())
    assert {k: v[1] for k, v in second.items()} == {k: v[1] for k, v in first.items()}


def test_resumable_load_survives_a_stop_between_stage_and_commit(spark):
    landing = read_table(spark, data_folder("odd"), "landing_lines")
    expected = rows_of(well_formed(parse_delivered(landing, TRANSACTIONS), TRANSACTIONS))
    load = loading.ResumableLoad(spark, new_folder(spark, "resumable"))
    files = [r.file_name for r in landing.select("file_name").distinct().collect() if "transactions" in r.file_name]
    first = landing.filter(F.col("file_name") == files[0])
    load.run(first)
    load.stage(landing)              # stopped before commit: nothing of this batch is visible
    assert rows_of(load.content()) == rows_of(well_formed(parse_delivered(first, TRANSACTIONS), TRANSACTIONS))
    load.run(landing)                # restart picks up every uncommitted file once
    assert rows_of(load.content()) == expected
    load.run(landing)                # nothing new: no change
    assert rows_of(load.content()) == expected


def test_nightly_run_twice_changes_no_table(spark):
    landing = read_table(spark, data_folder("sf0.001"), "landing_lines")
    db = new_database(spark, "warehouse")
    staging = f"{db}_stages"
    nightly.nightly_warehouse_run(spark, landing, db, staging)
    before = (_tables(spark, db), _tables(spark, staging))
    nightly.nightly_warehouse_run(spark, landing, db, staging)
    assert (_tables(spark, db), _tables(spark, staging)) == before
    findings = {(r.table_name, r.check_name, r.columns) for r in spark.table(f"{db}.quality_findings").collect()}
    assert ("transactions", "duplicate_key", "order_id,line_id") in findings


def test_strict_measures_stop_before_the_rollup(spark):
    # The lines are made up for this test; the second one's sales are no number.
    lines = ["|".join(TRANSACTIONS.columns), "100|1|Sale|2024-01-01 10:00:00|ST1|sku|20240101|FP|1|9.99|0.00||",
             "101|1|Sale|2024-01-01 10:00:00|ST1|sku|20240101|FP|2|nine|0.00||"]
    landing = spark.createDataFrame([("transactions_x.dlm", n, text) for n, text in enumerate(lines, 1)], LANDING_SCHEMA)
    db = new_database(spark, "strict")
    with pytest.raises(nightly.UnreadableMeasuresError, match="sales_dollars"):
        nightly.nightly_warehouse_run(spark, landing, db, f"{db}_stages", strict_measures=True)
    assert not spark.catalog.tableExists(f"{db}.{nightly.ROLLUP_TABLE}") and spark.table(f"{db}.transactions").count() == 2
    assert nightly.nightly_warehouse_run(spark, landing, db, f"{db}_stages").count() == 1
    # A stored rollup is not written again, so there is nothing to refuse.
    assert nightly.nightly_warehouse_run(spark, landing, db, f"{db}_stages", strict_measures=True).count() == 1


def test_load_delivered_files_equals_load_of_landing_lines(spark, scratch):
    landing = read_table(spark, data_folder("odd"), "landing_lines")
    base = os.path.join(scratch, "delivered_load")
    files: dict = {}
    for r in landing.orderBy("file_name", "line_no").collect():
        files.setdefault(r.file_name, []).append(r.raw_text)
    for name, lines in files.items():
        target = os.path.join(base, name)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="") as fh:
            fh.write("\n".join(lines) + "\n")
    db = new_database(spark, "raw")
    loading.load_delivered_files(spark, os.path.join(base, "inbound", "transactions_*"), TRANSACTIONS,
                                 f"{db}.transactions", f"{db}.rejects", base="file:" + base)
    expected = well_formed(parse_delivered(landing, TRANSACTIONS), TRANSACTIONS)
    assert rows_of(spark.table(f"{db}.transactions")) == rows_of(expected)
