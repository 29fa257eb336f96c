"""Jobs that write to a named target: repeated runs, keyed merges, refusals and delimited files."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_folder, duck, rows_of, sql_rows
from tillroll import jobs
from tillroll.operators import costs, hierarchy, sales
from tillroll.plans import nightly
from tillroll.plans.tables import export_delimited, read_delimited
from tillroll.plans.workspace import new_database, new_folder
from tillroll.schemas import POS_LINES_SCHEMA
from tillroll.sources.tables import read_table

FOLDER = data_folder("sf0.001")


def _lines(spark, *rows):
    """Made-up transaction lines; columns not given are NULL."""
    return spark.createDataFrame([{f.name: None for f in POS_LINES_SCHEMA.fields} | r for r in rows], POS_LINES_SCHEMA)


def test_a_second_run_replaces_the_target(spark):
    db = new_database(spark, "target")
    for _ in range(2):
        report = jobs.quality_report(spark, FOLDER, db)
        fact = jobs.staged_fact(spark, FOLDER, db)
        jobs.stage_style(spark, FOLDER, db)
    lines, hier = read_table(spark, FOLDER, "pos_lines"), read_table(spark, FOLDER, "product_hier")
    assert rows_of(spark.table(f"{db}.quality_findings")) == rows_of(report)
    assert report.count() == report.select("table_name", "check_name", "columns").distinct().count()
    assert fact.count() + spark.table(f"{db}.fact_orphans").count() == lines.count()
    assert rows_of(spark.table(f"{db}.fact_orphans")) == rows_of(hierarchy.staged_fact_orphans(lines, hierarchy.sku_resolution(hier)))
    assert spark.table(f"{db}.style").count() == hier.count()


def test_delimited_values_are_never_quoted(spark):
    rows = [("#1", None, '"q"'), ("", "a,b", " s ")]
    df = spark.createDataFrame(rows, "a string, b string, c string").coalesce(1)
    path = new_folder(spark, "export")
    export_delimited(df, path)
    assert [r.value for r in spark.read.text(path).collect()] == ["a|b|c", '#1||"q"', "|a,b| s "]
    assert rows_of(read_delimited(spark, path, df.columns)) == rows_of(
        spark.createDataFrame([("#1", None, '"q"'), (None, "a,b", " s ")], df.schema))
    for bad in ("x|y", "x\ny"):
        with pytest.raises(Exception, match="cannot carry"):
            export_delimited(spark.createDataFrame([(bad,)], "a string"), path)


def test_nightly_run_can_refuse_findings_and_refresh_the_rollup(spark):
    landing = read_table(spark, FOLDER, "landing_lines")
    db = new_database(spark, "night")
    with pytest.raises(nightly.QualityFindingsError, match="missing transactions"):
        nightly.nightly_warehouse_run(spark, landing, db, f"{db}_s", fail_on_findings=True)
    stored = nightly.nightly_warehouse_run(spark, landing, db, f"{db}_s")
    before = rows_of(stored)
    spark.sql(f"INSERT INTO {db}.transactions SELECT * FROM {db}.transactions")
    assert rows_of(nightly.nightly_warehouse_run(spark, landing, db, f"{db}_s")) == before
    fresh = nightly.nightly_warehouse_run(spark, landing, db, f"{db}_s", refresh_rollup=True)
    assert rows_of(fresh) == rows_of(sales.sales_rollup(spark.table(f"{db}.transactions"))) != before


def test_cube_and_rollup_keep_real_nulls_apart_from_totals(spark):
    lines = _lines(spark, {"pos_site_id": None, "sku_id": "k", "fscldt_id": "1", "sales_dollars": "2"},
                   {"pos_site_id": "s", "sku_id": "none", "fscldt_id": "1", "sales_dollars": "3"},
                   {"pos_site_id": "s", "sku_id": "k", "fscldt_id": "1", "sales_dollars": "n/a"})
    hier = read_table(spark, FOLDER, "product_hier").limit(1).withColumn("sku_id", F.lit("k")).withColumn("dept_id", F.lit("d"))
    days = read_table(spark, FOLDER, "fiscal_days").limit(1).withColumn("fscldt_id", F.lit("1"))
    cube = sales.site_dept_week_cube(lines, hier, days)
    assert "Expand" in cube._jdf.queryExecution().optimizedPlan().toString()
    got = {(r.pos_site_id, r.dept_id, r.rolled_up): (r.lines, int(r.net_dollars)) for r in cube.where("rolled_up % 2 = 1").collect()}
    assert got == {(None, "d", 1): (1, 2), ("s", None, 1): (1, 3), ("s", "d", 1): (1, 0), (None, None, 3): (1, 2),
                   ("s", None, 3): (2, 3), (None, "d", 5): (2, 2), (None, None, 5): (1, 3), (None, None, 7): (3, 5)}
    levels = sales.sales_hierarchy_rollup(lines, hier, days).where("level IN ('total', 'department')")
    assert sorted((r.level, r.dept_id or "", int(r.net_dollars)) for r in levels.collect()) == [
        ("department", "", 3), ("department", "d", 2), ("total", "", 5)]


def test_cost_in_force_is_found_once_per_sku_and_date(spark):
    lines = _lines(spark, *[{"order_id": str(n), "sku_id": "k", "fscldt_id": d} for n, d in enumerate(["0", "1", "2", "2", "4", None])])
    unit = spark.createDataFrame([("k", "1", "5"), ("k", "3", "7"), ("k", "3", "8")],
                                 "sku_id string, fscldt_id string, average_unit_standardcost string")
    got = {r.order_id: r.unit_cost and int(r.unit_cost) for r in costs.with_unit_cost(lines, unit).collect()}
    assert got == {"0": None, "1": 5, "2": 5, "3": 5, "4": None, "5": None}


def test_new_files_refresh_the_warehouse_once(spark):
    landing = read_table(spark, FOLDER, "landing_lines")
    last = landing.where("file_name LIKE '%transactions%'").agg({"file_name": "max"}).first()[0]
    db, root = new_database(spark, "files"), new_folder(spark, "files")
    first = rows_of(nightly.incremental_warehouse_run(spark, landing.where(landing.file_name != last), root, db, f"{db}_s"))
    second = rows_of(nightly.incremental_warehouse_run(spark, landing, root, db, f"{db}_s"))
    sizes = nightly.table_sizes(spark, db, f"{db}_s")
    assert first != second == rows_of(nightly.incremental_warehouse_run(spark, landing, root, db, f"{db}_s"))
    assert sizes == nightly.table_sizes(spark, db, f"{db}_s") and dict(sizes)["product"] > 0
    assert second == sql_rows(duck(FOLDER), nightly.NIGHTLY_ROLLUP_SQL)[1]
