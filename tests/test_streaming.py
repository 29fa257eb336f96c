"""Streaming jobs: stopped midway and restarted, they end where the batch jobs end.

The tests lay table rows out as files in arrival order; the second half of the
files lands only after the first run has stopped.
"""

from __future__ import annotations

import datetime
import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_matches_sql, data_folder, rows_of
from tillroll.functions import read_decimal
from tillroll.operators.sales import sales_rollup
from tillroll.plans.workspace import new_folder
from tillroll.schemas import POS_LINES_SCHEMA, TRANSACTIONS
from tillroll.sources.landing import parse_delivered, well_formed
from tillroll.sources.tables import read_table
from tillroll.streaming import jobs as stream

FOLDER = data_folder("sf0.001")


def _write_in_order(df, folder, files, sort_cols):
    local = folder.replace("file:", "")
    before = set(os.listdir(local)) if os.path.exists(local) else set()
    df.repartitionByRange(files, *sort_cols).sortWithinPartitions(*sort_cols).write.mode("append").parquet(folder)
    new = sorted(f for f in os.listdir(local) if f.startswith("part-") and f not in before)
    base = time.time() - 1000 + len(before)
    for i, name in enumerate(new):
        os.utime(os.path.join(local, name), (base + i, base + i))


def _halves(spark):
    lines = read_table(spark, FOLDER, "pos_lines")
    mid = lines.select(F.percentile_approx(F.unix_micros(F.col("arrived_at").cast("timestamp")), 0.5)).first()[0]
    stamp = F.unix_micros(F.col("arrived_at").cast("timestamp"))
    return lines, lines.filter(stamp <= mid), lines.filter(stamp > mid)


def _run(q):
    q.processAllAvailable()
    q.stop()


def test_rollup_restart(spark):
    lines, first, second = _halves(spark)
    src, out, cp = (new_folder(spark, n) for n in ("src", "out", "cp"))
    _write_in_order(first, src, 2, ["arrived_at"])
    _run(stream.start_sales_rollup(stream.pos_line_stream(spark, src), out, cp))
    _write_in_order(second, src, 2, ["arrived_at"])
    _run(stream.start_sales_rollup(stream.pos_line_stream(spark, src), out, cp))
    assert rows_of(stream.current_sales_rollup(spark, out)) == rows_of(sales_rollup(lines))


def _expected_days(lines, cal):
    x = lines.join(cal.select("fscldt_id", F.col("cal_date").alias("business_day")), "fscldt_id")
    on_time = x.filter(F.col("arrived_at") < F.date_add("business_day", 4).cast("timestamp_ntz"))
    return on_time.groupBy("pos_site_id", "business_day").agg(
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum(read_decimal("sales_dollars")), F.lit(0)).cast("decimal(28,4)").alias("net_dollars"))


def test_daily_close_restart_and_late_rows_set_aside(spark):
    lines, first, second = _halves(spark)
    cal = read_table(spark, FOLDER, "fiscal_days")
    src, out, cp = (new_folder(spark, n) for n in ("src", "out", "cp"))
    _write_in_order(first, src, 2, ["arrived_at"])
    _run(stream.start_daily_site_sales(stream.pos_line_stream(spark, src), cal, out, cp))
    closed_early = stream.closed_days(spark, out).count()
    _write_in_order(second, src, 2, ["arrived_at"])
    _run(stream.start_daily_site_sales(stream.pos_line_stream(spark, src), cal, out, cp))
    expected = _expected_days(lines, cal)
    last = lines.agg(F.max("arrived_at")).first()[0]
    closed = expected.where(F.col("business_day") <= F.lit((last - datetime.timedelta(days=4)).date()))
    assert 0 < closed_early < closed.count()
    assert rows_of(stream.closed_days(spark, out)) == rows_of(closed)
    assert rows_of(stream.all_days(spark, out)) == rows_of(expected)
    assert stream.late_rows(spark, out).count() + expected.agg(F.sum("lines")).first()[0] == lines.count()


def test_daily_close_keeps_cents_beside_unreadable_amounts(spark):
    # Made-up amounts: a float sum of these would lose the cents.
    cal = spark.createDataFrame([("1", datetime.date(2024, 1, 1))], "fscldt_id string, cal_date date")
    rows = [{f.name: None for f in POS_LINES_SCHEMA.fields}
            | {"pos_site_id": "s", "fscldt_id": "1", "sales_dollars": d, "arrived_at": datetime.datetime(2024, 1, 1, 9)}
            for d in ("99999999999999.01", "0.01", "n/a")]
    src, out, cp = (new_folder(spark, n) for n in ("src", "out", "cp"))
    spark.createDataFrame(rows, POS_LINES_SCHEMA).write.parquet(src)
    _run(stream.start_daily_site_sales(stream.pos_line_stream(spark, src, 100), cal, out, cp))
    assert stream.closed_days(spark, out).count() == 0
    [day] = stream.all_days(spark, out).collect()
    assert (day["lines"], str(day["net_dollars"])) == (3, "99999999999999.0200")


def test_dedup_keeps_its_state_on_disk(spark):
    src, out, cp = (new_folder(spark, n) for n in ("src", "out", "cp"))
    read_table(spark, FOLDER, "pos_lines").limit(10).write.parquet(src)
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    _run(stream.start_dedup(stream.pos_line_stream(spark, src), out, cp))
    assert spark.conf.get(provider, None) == before
    kinds = {os.path.splitext(f)[1] for _, _, files in os.walk(os.path.join(cp.replace("file:", ""), "state")) for f in files}
    assert ".changelog" in kinds and ".delta" not in kinds


def test_quality_monitor_restart(spark):
    lines, first, second = _halves(spark)
    hier = read_table(spark, FOLDER, "product_hier")
    src, metrics, seen, cp = (new_folder(spark, n) for n in ("src", "m", "seen", "cp"))
    _write_in_order(first, src, 2, ["arrived_at"])
    _run(stream.start_quality_monitor(stream.pos_line_stream(spark, src), hier, metrics, seen, cp))
    _write_in_order(second, src, 2, ["arrived_at"])
    _run(stream.start_quality_monitor(stream.pos_line_stream(spark, src), hier, metrics, seen, cp))
    assert_matches_sql(stream.quality_by_arrival_date(spark, metrics), FOLDER, stream.QUALITY_BY_ARRIVAL_DATE_SQL)


def test_file_ingest_restart_and_redelivered_file(spark):
    landing = read_table(spark, data_folder("odd"), "landing_lines").filter(F.col("file_name").contains("transactions"))
    names = sorted(r.file_name for r in landing.select("file_name").distinct().collect())
    src, target, quarantine, committed, cp = (new_folder(spark, n) for n in ("src", "t", "q", "c", "cp"))
    _write_in_order(landing.filter(F.col("file_name") == names[0]), src, 1, ["file_name"])
    _run(stream.start_file_ingest(stream.landing_stream(spark, src), target, quarantine, committed, cp))
    _write_in_order(landing.filter(F.col("file_name") != names[0]), src, 1, ["file_name"])
    _write_in_order(landing.filter(F.col("file_name") == names[0]), src, 1, ["file_name"])  # seen again
    _run(stream.start_file_ingest(stream.landing_stream(spark, src), target, quarantine, committed, cp))
    expected = well_formed(parse_delivered(landing, TRANSACTIONS), TRANSACTIONS)
    assert rows_of(stream.ingested_rows(spark, target, committed)) == rows_of(expected)
