"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every function takes ``(spark, folder)``, where ``folder`` holds one Parquet
dataset per table (``pos_lines.parquet``, ``product_hier.parquet`` and so on),
and returns a DataFrame. Jobs that write take an optional ``target``, a database or
folder whose earlier content they replace or merge into; without one they write to a new
place under the session's shared folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import (
    approximate,
    arrivals,
    baskets,
    costs,
    deliveries,
    hierarchy,
    labels,
    mining,
    pricing,
    promotions,
    quality,
    returns,
    sales,
    share_shifts,
    stockouts,
)
from tillroll.operators.lookups import with_calendar
from tillroll.plans import loading, nightly
from tillroll.plans import tables as sinks
from tillroll.plans.batches import UpsertTarget
from tillroll.plans.versions import VersionedStore
from tillroll.plans.withdrawal import changed_groups, store_merged, withdraw_files
from tillroll.plans.workspace import new_database, new_folder
from tillroll.schemas import AVERAGE_COSTS, POS_LINE_COLUMNS, PRODUCT_HIERARCHY, TRANSACTIONS
from tillroll.sources import landing
from tillroll.sources.tables import TABLE_NAMES, read_table

log = logging.getLogger(__name__)


def _t(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return read_table(spark, folder, name)


def _database(spark: SparkSession, name: str, target: str | None) -> str:
    if target is None:
        return new_database(spark, name)
    sinks.ensure_database(spark, target)
    return target


def _stored(df: DataFrame, table: str) -> DataFrame:
    sinks.full_refresh(df, table)
    return df.sparkSession.table(table)


# ---------------------------------------------------------------- sales reports

def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Units, sales and discounts per site, SKU, fiscal date, price state and type."""
    return sales.sales_rollup(_t(spark, folder, "pos_lines"))


def weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales rollup at fiscal-week grain."""
    return sales.weekly_sales(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def weekly_sales_without_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """The sales rollup per Monday-start week, taken from the dates themselves."""
    return sales.weekly_sales_without_calendar(_t(spark, folder, "pos_lines"))


def sku_substitution_after_stockout(spark: SparkSession, folder: str) -> DataFrame:
    """What sold instead in weeks when a regularly sold SKU did not sell at a site."""
    return stockouts.sku_substitution_after_stockout(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                                     _t(spark, folder, "fiscal_days"))


def restated_weekly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly site sales as first published beside what is known now."""
    return arrivals.restated_weekly_sales(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def site_delivery_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Runs of days for which a site's sales never arrived."""
    return arrivals.site_delivery_gaps(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def typed_measures(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction lines with measures read as decimals and flags for unreadable text."""
    return sales.typed_measures(_t(spark, folder, "pos_lines"))


def daily_site_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Orders, lines, units and sales per site and calendar day."""
    return sales.daily_site_sales(_t(spark, folder, "pos_lines"))


def hourly_sales_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and sales by weekday and hour of day."""
    return sales.hourly_sales_profile(_t(spark, folder, "pos_lines"))


def markdown_share(spark: SparkSession, folder: str) -> DataFrame:
    """Share of net sales per price state and fiscal period."""
    return sales.markdown_share(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def dept_share_of_site_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Each department's share of each site's yearly net sales."""
    return sales.dept_share_of_site_sales(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                          _t(spark, folder, "fiscal_days"))


def sales_by_department_week(spark: SparkSession, folder: str) -> DataFrame:
    """Lines, units and sales per department and fiscal week."""
    return sales.sales_by_department_week(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                          _t(spark, folder, "fiscal_days"))


def sales_hierarchy_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per fiscal year with subtotals down the hierarchy."""
    return sales.sales_hierarchy_rollup(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                        _t(spark, folder, "fiscal_days"))


def site_dept_week_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Lines and sales for every subset of site, department and week."""
    return sales.site_dept_week_cube(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                     _t(spark, folder, "fiscal_days"))


def running_sales_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Daily site sales with period-to-date and year-to-date totals."""
    return sales.running_sales_to_date(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def week_over_week_change(spark: SparkSession, folder: str) -> DataFrame:
    """Department weekly sales beside the previous week's."""
    return sales.week_over_week_change(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                       _t(spark, folder, "fiscal_days"))


def yoy_comparable_weeks(spark: SparkSession, folder: str) -> DataFrame:
    """Site sales of fiscal 2024 weeks beside the same weeks of 2023."""
    return sales.yoy_comparable_weeks(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"), 2024)


def top_skus_per_department(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best-selling SKUs per department and fiscal year."""
    return sales.top_skus_per_department(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                         _t(spark, folder, "fiscal_days"))


def site_sales_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Sites ranked by net sales within each fiscal week."""
    return sales.site_sales_rank(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def basket_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and average basket value and size per site and fiscal week."""
    return sales.basket_metrics(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def sku_sales_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """First and last fiscal date each SKU sold, with its sale lines."""
    return sales.sku_sales_lifecycle(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def inactive_skus(spark: SparkSession, folder: str) -> DataFrame:
    """Hierarchy SKUs that never sold."""
    return sales.inactive_skus(_t(spark, folder, "product_hier"), _t(spark, folder, "pos_lines"))


def discount_depth_by_department(spark: SparkSession, folder: str) -> DataFrame:
    """Discounts as a share of gross sales per fiscal period, department and price state."""
    return sales.discount_depth_by_department(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                              _t(spark, folder, "fiscal_days"))


def abc_classification(spark: SparkSession, folder: str) -> DataFrame:
    """A/B/C classes of SKUs by cumulative share of their department's yearly sales."""
    return sales.abc_classification(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                    _t(spark, folder, "fiscal_days"))


def late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and files per number of days between business date and arrival."""
    return sales.late_arrivals(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def file_freshness(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: rows, span of fiscal dates and arrival times."""
    return sales.file_freshness(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


# ---------------------------------------------------------------- quality checks

def quality_report(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Violation counts of the missing-value, key-uniqueness and foreign-key checks, written as a table."""
    findings = quality.quality_findings(_t(spark, folder, "pos_lines"), _t(spark, folder, "unit_costs"),
                                        _t(spark, folder, "product_hier"))
    return _stored(findings, f"{_database(spark, 'quality', target)}.{nightly.FINDINGS_TABLE}")


def null_check(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values per column of the product hierarchy."""
    return quality.null_check(_t(spark, folder, "product_hier"))


def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Hierarchy rows whose sku_id repeats."""
    return quality.duplicate_rows(_t(spark, folder, "product_hier"), ["sku_id"])


def duplicate_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows whose (order_id, line_id) repeats."""
    return quality.duplicate_rows(_t(spark, folder, "pos_lines"), ["order_id", "line_id"])


def orphan_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Cost rows whose SKU is not in the hierarchy."""
    return quality.orphan_rows(_t(spark, folder, "unit_costs"), _t(spark, folder, "product_hier"))


def orphan_transaction_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows whose SKU is not in the hierarchy."""
    return quality.orphan_rows(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"))


def type_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Text values that do not read as their intended type, with counts."""
    lines = quality.type_violations("pos_lines", _t(spark, folder, "pos_lines"), quality.TYPE_CHECKS["pos_lines"])
    cost = quality.type_violations("unit_costs", _t(spark, folder, "unit_costs"), quality.TYPE_CHECKS["unit_costs"])
    return lines.unionByName(cost)


def cost_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Cost keys carrying more than one different cost."""
    return quality.cost_restatements(_t(spark, folder, "unit_costs"))


def row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of each input table."""
    return quality.row_counts({name: _t(spark, folder, name) for name in TABLE_NAMES})


def preview(spark: SparkSession, folder: str) -> DataFrame:
    """First five hierarchy rows in a repeatable order."""
    return quality.preview(_t(spark, folder, "product_hier"))


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """The product hierarchy with '' values replaced by NULL."""
    return quality.blank_to_null(_t(spark, folder, "product_hier"))


# ---------------------------------------------------------------- delivered files

def rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed data lines of the delivered files, with reasons."""
    return landing.rejected_lines(_t(spark, folder, "landing_lines"))


def load_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per delivered file: data lines loaded and rejected."""
    return landing.load_audit(_t(spark, folder, "landing_lines"))


def header_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Delivered files whose header differs from the expected column names."""
    return landing.header_mismatches(_t(spark, folder, "landing_lines"))


# ---------------------------------------------------------------- hierarchy

def normalize_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct id, label and parent per hierarchy level."""
    return hierarchy.normalize_hierarchy(_t(spark, folder, "product_hier"))


def hierarchy_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Hierarchy ids with more than one label or parent."""
    return hierarchy.hierarchy_conflicts(_t(spark, folder, "product_hier"))


def staged_fact(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write typed transaction lines with every hierarchy level key to ``fact``, unresolved ones to ``fact_orphans``."""
    database = _database(spark, "stages", target)
    lines, skus = _t(spark, folder, "pos_lines"), hierarchy.sku_resolution(_t(spark, folder, "product_hier")).checkpoint()
    sinks.full_refresh(hierarchy.staged_fact_orphans(lines, skus), f"{database}.fact_orphans")
    return _stored(hierarchy.staged_fact(lines, skus), f"{database}.fact")


def staged_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction lines whose SKU is unknown or ambiguous in the hierarchy."""
    return hierarchy.staged_fact_orphans(_t(spark, folder, "pos_lines"), hierarchy.sku_resolution(_t(spark, folder, "product_hier")))


def similar_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of hierarchy labels that are nearly the same."""
    return labels.similar_labels(_t(spark, folder, "product_hier"))


def hierarchy_delivery_changes(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs that the delivered hierarchy adds, changes or contradicts."""
    return arrivals.hierarchy_delivery_changes(_t(spark, folder, "landing_lines"), _t(spark, folder, "product_hier"))


# ---------------------------------------------------------------- costs

def gross_margin_by_sku_week(spark: SparkSession, folder: str) -> DataFrame:
    """Gross margin per SKU and fiscal week at the standard cost in force."""
    return costs.gross_margin_by_sku_week(_t(spark, folder, "pos_lines"), _t(spark, folder, "unit_costs"),
                                          _t(spark, folder, "fiscal_days"))


def lines_without_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Per fiscal week, lines that no known cost covers."""
    return costs.lines_without_cost(_t(spark, folder, "pos_lines"), _t(spark, folder, "unit_costs"),
                                    _t(spark, folder, "fiscal_days"))


def below_cost_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sale lines priced below the standard cost in force."""
    return costs.below_cost_sales(_t(spark, folder, "pos_lines"), _t(spark, folder, "unit_costs"))


# ---------------------------------------------------------------- returns

def return_matching(spark: SparkSession, folder: str) -> DataFrame:
    """Each return linked to its sale, with the days between."""
    return returns.return_matching(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def unmatched_returns(spark: SparkSession, folder: str) -> DataFrame:
    """Returns whose original sale is not in the data."""
    return returns.unmatched_returns(_t(spark, folder, "pos_lines"))


def return_rate_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Units returned over units sold per category and fiscal year."""
    return returns.return_rate_by_category(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                           _t(spark, folder, "fiscal_days"))


def return_lag_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Returns per number of days after the sale."""
    return returns.return_lag_distribution(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def refund_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Returned sale lines beside all their returns, to find refunds beyond the sale."""
    return returns.refund_reconciliation(_t(spark, folder, "pos_lines"))


# ---------------------------------------------------------------- deliveries

def dedup_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Transaction rows with repeated deliveries removed, first arrival kept."""
    return deliveries.dedup_transactions(_t(spark, folder, "pos_lines"))


def transactions_upsert(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Merge all deliveries into a table with one current row per order line; returns its content.

    ``target`` is the table's folder. ``UpsertTarget`` also gives the conflicts and the rows set aside.
    """
    table = UpsertTarget(spark, target or new_folder(spark, "transactions"))
    table.merge(_t(spark, folder, "pos_lines"))
    return table.rows()


# ---------------------------------------------------------------- estimates and mining

def approx_distinct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct orders per site and fiscal week."""
    return approximate.approx_distinct_orders(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def orders_of_last_weeks(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Estimated distinct orders per site in the last 4, 13 and 52 weeks, from weekly sketches kept in the folder ``target``."""
    target = target or new_folder(spark, "order-sketches")
    approximate.order_sketches(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days")).write.mode("append").parquet(target)
    return approximate.orders_of_last_weeks(spark.read.parquet(target), [4, 13, 52])


def approx_basket_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated basket value percentiles per site."""
    return approximate.approx_basket_value_quantiles(_t(spark, folder, "pos_lines"))


def approx_heavy_hitter_skus(spark: SparkSession, folder: str) -> DataFrame:
    """SKUs on at least 1% of lines, with estimated shares."""
    return approximate.approx_heavy_hitter_skus(_t(spark, folder, "pos_lines"))


def sampled_sales_estimate(spark: SparkSession, folder: str) -> DataFrame:
    """Net sales per department and year estimated from a 1% sample."""
    return approximate.sampled_sales_estimate(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"),
                                              _t(spark, folder, "fiscal_days"))


def sku_affinity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """SKU pairs bought together in at least five orders."""
    return baskets.sku_affinity_pairs(_t(spark, folder, "pos_lines"))


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    """SKU sets in at least 0.2% of sale baskets."""
    return baskets.frequent_itemsets(_t(spark, folder, "pos_lines"))


def site_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Sites clustered by department sales mix."""
    return mining.site_clusters(_t(spark, folder, "pos_lines"), _t(spark, folder, "product_hier"))


def weekly_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next four weeks' unit demand per SKU and site."""
    return mining.weekly_demand_forecast(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"),
                                         _t(spark, folder, "product_hier"))


# ---------------------------------------------------------------- loads, stored tables and exports

def _landing(spark: SparkSession, folder: str) -> DataFrame:
    return _t(spark, folder, "landing_lines")


def _load(spark: SparkSession, folder: str, kind) -> DataFrame:
    db = new_database(spark, "raw")
    table = f"{db}.{kind.kind}"
    loading.load_kind(spark, _landing(spark, folder), kind, table, f"{db}.{nightly.QUARANTINE_TABLE}")
    return spark.table(table)


def load_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered transaction files into a new raw table; returns its rows."""
    return _load(spark, folder, TRANSACTIONS)


def load_product_hierarchy(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered hierarchy files into a new raw table; returns its rows."""
    return _load(spark, folder, PRODUCT_HIERARCHY)


def load_average_costs(spark: SparkSession, folder: str) -> DataFrame:
    """Load delivered cost files into a new raw table; returns its rows."""
    return _load(spark, folder, AVERAGE_COSTS)


def load_if_empty(spark: SparkSession, folder: str) -> DataFrame:
    """Run the empty-gated load twice into new raw tables; one row per table and run."""
    db = new_database(spark, "raw")
    landing_lines = _landing(spark, folder)
    rows = []
    for run in (1, 2):
        for name, appended, after in loading.load_if_empty(spark, landing_lines, db,
                                                           f"{db}.{nightly.QUARANTINE_TABLE}"):
            rows.append((name, run, appended, after))
    return spark.createDataFrame(rows, "table_name string, run int, rows_appended bigint, rows_after bigint")


def resumable_file_load(spark: SparkSession, folder: str) -> DataFrame:
    """Whole-file, exactly-once loading of transaction files; a second run finds nothing new."""
    load = loading.ResumableLoad(spark, new_folder(spark, "resumable_load"), TRANSACTIONS)
    landing_lines = _landing(spark, folder)
    load.run(landing_lines)
    load.run(landing_lines)
    return load.content()


def _staged(spark: SparkSession, folder: str, table: str, target: str | None) -> DataFrame:
    level = hierarchy.staged_level(_t(spark, folder, "product_hier"), table)
    return _stored(level, f"{_database(spark, 'stages', target)}.{table}")


def stage_hierarchy_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Full-refresh the six staged level tables; returns the product table."""
    staging = _database(spark, "stages", target)
    nightly.stage_hierarchy_tables(spark, _t(spark, folder, "product_hier"), staging)
    return spark.table(f"{staging}.product")


def stage_style(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The staged style table after a staging run: one row per hierarchy row."""
    return _staged(spark, folder, "style", target)


def stage_style_colour(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The staged style-colour table after a staging run."""
    return _staged(spark, folder, "style_colour", target)


def stage_subcategory(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The staged subcategory table after a staging run."""
    return _staged(spark, folder, "subcategory", target)


def stage_category(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The staged category table after a staging run."""
    return _staged(spark, folder, "category", target)


def stage_department(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The staged department table after a staging run."""
    return _staged(spark, folder, "department", target)


def weekly_sales_mview(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales rollup once; the second run leaves the table untouched. Returns the table."""
    table = f"{new_database(spark, 'refined')}.{nightly.ROLLUP_TABLE}"
    rollup = sales.sales_rollup(_t(spark, folder, "pos_lines"))
    sinks.materialize_once(rollup, table)
    sinks.materialize_once(rollup, table)
    return spark.table(table)


def rollup_strict_write(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sales rollup as a new table, failing if it exists. Returns the table."""
    table = f"{new_database(spark, 'refined')}.{nightly.ROLLUP_TABLE}"
    sinks.materialize_strict(sales.sales_rollup(_t(spark, folder, "pos_lines")), table)
    return spark.table(table)


def partitioned_fact_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Write transaction lines into one sub-folder per fiscal week; returns the folder read back."""
    path = target or new_folder(spark, "fact_by_week")
    rows = with_calendar(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"), "week_start_id",
                         keep_unmatched=True).select(*POS_LINE_COLUMNS, "week_start_id")
    sinks.export_partitioned(rows, path, "week_start_id")
    return sinks.read_partitioned(spark, path, rows.schema)


def rollup_file_export(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Export the sales rollup as '|'-delimited files with headers; returns the files read back."""
    path = target or new_folder(spark, "rollup_export")
    rollup = sales.sales_rollup(_t(spark, folder, "pos_lines"))
    sinks.export_delimited(rollup, path)
    return sinks.read_delimited(spark, path, rollup.columns)


def nightly_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """The nightly run from delivered files into new namespaces; returns the stored rollup."""
    database = new_database(spark, "warehouse")
    return nightly.nightly_warehouse_run(spark, _landing(spark, folder), database, f"{database}_stages")


def pipeline_report(spark: SparkSession, folder: str) -> DataFrame:
    """The quality findings table the nightly run writes over the tables it loaded."""
    database = new_database(spark, "warehouse")
    nightly.nightly_warehouse_run(spark, _landing(spark, folder), database, f"{database}_stages")
    return spark.table(f"{database}.{nightly.FINDINGS_TABLE}")


def strict_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Table sizes after each of three runs: one that stops on findings, one with strict measures, a lenient one."""
    database, rows = new_database(spark, "warehouse"), []
    for run, options in enumerate(({"fail_on_findings": True}, {"strict_measures": True}, {}), 1):
        try:
            nightly.nightly_warehouse_run(spark, _landing(spark, folder), database, f"{database}_stages", **options)
        except (nightly.QualityFindingsError, nightly.UnreadableMeasuresError) as fault:
            log.warning("run %d stopped: %s", run, fault)
        rows += [(run, *size) for size in nightly.table_sizes(spark, database, f"{database}_stages")]
    return spark.createDataFrame(rows, "run int, table_name string, rows_after bigint")


# ---------------------------------------------------------------- prices, promotions, shares, refunds and withdrawn files

def price_elasticity(spark: SparkSession, folder: str) -> DataFrame:
    """How each SKU's weekly units react to its price."""
    return pricing.price_elasticity(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def promotion_uplift(spark: SparkSession, folder: str) -> DataFrame:
    """Units that promotions sold beyond what similar sites sold without them."""
    return promotions.promotion_uplift(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def site_share_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Lasting changes of each site's share of all sales."""
    return share_shifts.site_share_shifts(_t(spark, folder, "pos_lines"), _t(spark, folder, "fiscal_days"))


def unusual_refunds(spark: SparkSession, folder: str) -> DataFrame:
    """Refunds far above what is usual at their site."""
    return returns.unusual_refunds(_t(spark, folder, "pos_lines"))


def withdraw_delivered_files(spark: SparkSession, folder: str, files: list[str] | None = None) -> DataFrame:
    """The rollup groups that change when ``files`` are taken back out of the merged transactions.

    By default these are all correction files (``_c.dlm``) and the file with most rows.
    """
    lines = _t(spark, folder, "pos_lines")
    by_file = lines.groupBy("src_file").agg(F.count("*").alias("n"))
    if files is None:
        largest = by_file.orderBy(F.desc("n"), "src_file").limit(1)
        wrong = by_file.where(F.col("src_file").endswith("_c.dlm")).union(largest)
    else:
        wrong = by_file.where(F.col("src_file").isin(files))
    store = VersionedStore(spark, new_folder(spark, "merged"))
    before = store_merged(store, lines)
    return changed_groups(store, before, withdraw_files(store, wrong))
