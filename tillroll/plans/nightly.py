"""The warehouse's nightly run and its staging step.

In order: load each raw table from the delivered files if it is empty, check
the raw tables and write the findings (by default they never stop the run), refresh
the six staged hierarchy level tables, and store the sales rollup. Each step blocks
until its writes finish and any error fails the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators.hierarchy import staged_level
from tillroll.operators.quality import quality_findings, sql_quality_findings
from tillroll.operators.sales import SALES_ROLLUP_SQL, UNREADABLE_MEASURES_SQL, sales_rollup, unreadable_measures
from tillroll.plans.loading import ResumableLoad, load_if_empty
from tillroll.plans.tables import ensure_database, full_refresh, materialize_once
from tillroll.plans.versions import StoredRollup, VersionedStore
from tillroll.schemas import AVERAGE_COSTS, FILE_KINDS, PRODUCT_HIERARCHY, STAGED_LEVEL_TABLES, TRANSACTIONS
from tillroll.sources.landing import LOAD_AVERAGE_COSTS_SQL, LOAD_PRODUCT_HIERARCHY_SQL, LOAD_TRANSACTIONS_SQL

ROLLUP_TABLE = "sales_rollup"
FINDINGS_TABLE = "quality_findings"
QUARANTINE_TABLE = "load_rejects"


class QualityFindingsError(ValueError):
    """A run that must not go on over bad data found some."""


class UnreadableMeasuresError(ValueError):
    """A run that must read every amount met text that is not a number."""


def stage_hierarchy_tables(spark: SparkSession, product_hier: DataFrame, staging: str) -> None:
    """Full-refresh the six staged level tables in ``staging`` from the flat hierarchy.

    Creates the namespace and each table if absent. Level tables keep one row per
    hierarchy row, repeats included; running twice leaves the same tables.
    """
    ensure_database(spark, staging)
    for table in STAGED_LEVEL_TABLES:
        full_refresh(staged_level(product_hier, table), f"{staging}.{table}")


def _check(trans: DataFrame, costs: DataFrame, hier: DataFrame, database: str, fail_on_findings: bool) -> None:
    """Replace the findings table; then raise if any check found violations and that is to stop the run."""
    table = f"{database}.{FINDINGS_TABLE}"
    full_refresh(quality_findings(trans, costs, hier, (TRANSACTIONS.kind, AVERAGE_COSTS.kind, PRODUCT_HIERARCHY.kind)), table)
    if fail_on_findings:
        failed = trans.sparkSession.table(table).where("violations > 0").orderBy("table_name", "check_name", "columns").collect()
        if failed:
            names = ", ".join(f"{r.check_name} {r.table_name}({r.columns})" for r in failed)
            raise QualityFindingsError(f"checks found violations: {names}; see {table}")


def nightly_warehouse_run(spark: SparkSession, landing: DataFrame, database: str, staging: str,
                          refresh_rollup: bool = False, fail_on_findings: bool = False,
                          strict_measures: bool = False) -> DataFrame:
    """Load if empty, check, stage and build the rollup; returns the stored rollup table.

    An existing rollup stays as it is unless ``refresh_rollup`` is set. With ``fail_on_findings``
    any violation raises :class:`QualityFindingsError` once the findings are written, before
    staging and the rollup. With ``strict_measures`` amounts that are not numbers raise
    :class:`UnreadableMeasuresError` before the rollup is written, instead of being skipped.
    """
    ensure_database(spark, database)
    load_if_empty(spark, landing, database, f"{database}.{QUARANTINE_TABLE}")
    trans = spark.table(f"{database}.{TRANSACTIONS.kind}")
    hier = spark.table(f"{database}.{PRODUCT_HIERARCHY.kind}")
    _check(trans, spark.table(f"{database}.{AVERAGE_COSTS.kind}"), hier, database, fail_on_findings)
    stage_hierarchy_tables(spark, hier.drop("file_name", "line_no"), staging)
    rollup = f"{database}.{ROLLUP_TABLE}"
    if strict_measures and (refresh_rollup or not spark.catalog.tableExists(rollup)):
        unreadable = unreadable_measures(trans)
        if unreadable:
            raise UnreadableMeasuresError(f"{' and '.join(unreadable)} of {database}.{TRANSACTIONS.kind} hold text that is not a number")
    store = full_refresh if refresh_rollup else materialize_once
    store(sales_rollup(trans), rollup)
    return spark.table(rollup)


def incremental_warehouse_run(spark: SparkSession, landing: DataFrame, root: str, database: str, staging: str) -> DataFrame:
    """Load the files of ``landing`` not loaded before, bring findings, stages and the rollup up to date, and return the rollup.

    ``root`` keeps the raw tables, the log of loaded files and the rollup (a :class:`StoredRollup`
    in its folder ``rollup``). Only the lines of new loads are summed, and only the months they
    fall in are written. Each load counts once: one that a stopped run left out of the
    rollup is added by the next run. Without new files the rollup is not touched.
    """
    ensure_database(spark, database)
    loaded = {kind.kind: ResumableLoad(spark, f"{root}/{kind.kind}", kind) for kind in FILE_KINDS}
    for load in loaded.values():
        if not load.pending_files(landing).isEmpty():
            load.run(landing)
    transactions, hier = loaded[TRANSACTIONS.kind], loaded[PRODUCT_HIERARCHY.kind].content()
    _check(transactions.content(), loaded[AVERAGE_COSTS.kind].content(), hier, database, fail_on_findings=False)
    stage_hierarchy_tables(spark, hier.drop("file_name", "line_no"), staging)
    rollup = StoredRollup(spark, f"{root}/rollup")
    added = rollup.applied()
    new = [r.batch for r in transactions.committed().select("batch").distinct().collect() if r.batch not in added]   # one row per load
    if new:
        rollup.add(transactions.content(new), dict.fromkeys(new, ""))
    return rollup.rows()


def refresh_as_one_version(store: VersionedStore, lines: DataFrame, product_hier: DataFrame) -> int:
    """Write the six staged level tables and the sales rollup anew and switch readers to all of them at once.

    Returns the number of the new version. If anything fails, readers keep the old one.
    """
    staged = {table: staged_level(product_hier, table) for table in STAGED_LEVEL_TABLES}
    return store.refresh({**staged, ROLLUP_TABLE: sales_rollup(lines)})


def table_sizes(spark: SparkSession, database: str, staging: str) -> list[tuple[str, int | None]]:
    """Rows of every table that a run writes; None where the table does not exist."""
    tables = ([(kind.kind, f"{database}.{kind.kind}") for kind in FILE_KINDS] + [("findings", f"{database}.{FINDINGS_TABLE}")]
              + [(name, f"{staging}.{name}") for name in STAGED_LEVEL_TABLES] + [("rollup", f"{database}.{ROLLUP_TABLE}")])
    return [(name, spark.table(table).count() if spark.catalog.tableExists(table) else None) for name, table in tables]


def _sql_nightly_rollup() -> str:
    return SALES_ROLLUP_SQL.replace("FROM pos_lines", f"FROM ({LOAD_TRANSACTIONS_SQL})")


# The rollup the nightly run stores: the sales rollup over the loaded transaction lines.
NIGHTLY_ROLLUP_SQL = _sql_nightly_rollup()


# The findings the nightly run writes: the warehouse checks over the tables it loaded.
PIPELINE_REPORT_SQL = (
    f"WITH transactions AS ({LOAD_TRANSACTIONS_SQL}), average_costs AS ({LOAD_AVERAGE_COSTS_SQL}), "
    f"product_hierarchy AS ({LOAD_PRODUCT_HIERARCHY_SQL})\n"
    + sql_quality_findings(TRANSACTIONS.kind, AVERAGE_COSTS.kind, PRODUCT_HIERARCHY.kind))


def _sql_strict_runs() -> str:
    staged = " UNION ALL ".join(f"SELECT '{name}' AS table_name, (SELECT COUNT(*) FROM h) AS n" for name in STAGED_LEVEL_TABLES)
    return f"""
WITH t AS ({LOAD_TRANSACTIONS_SQL}), c AS ({LOAD_AVERAGE_COSTS_SQL}), h AS ({LOAD_PRODUCT_HIERARCHY_SQL}),
f AS ({PIPELINE_REPORT_SQL}), runs AS (SELECT unnest([1, 2, 3]) AS run),
faults AS (SELECT (SELECT MAX(violations) FROM f) > 0 AS found, ({UNREADABLE_MEASURES_SQL.format(lines="t")}) > 0 AS unreadable)
SELECT run, table_name, n AS rows_after FROM runs, (
  SELECT 'transactions' AS table_name, (SELECT COUNT(*) FROM t) AS n UNION ALL SELECT 'product_hierarchy', (SELECT COUNT(*) FROM h)
  UNION ALL SELECT 'average_costs', (SELECT COUNT(*) FROM c) UNION ALL SELECT 'findings', (SELECT COUNT(*) FROM f))
UNION ALL SELECT run, table_name, CASE WHEN run > 1 OR NOT found THEN n END FROM runs, faults, ({staged})
UNION ALL SELECT run, 'rollup', CASE WHEN run = 3 OR NOT found OR (run = 2 AND NOT unreadable) THEN (SELECT COUNT(*) FROM ({NIGHTLY_ROLLUP_SQL})) END
FROM runs, faults
"""


# Table sizes after a run that stops on findings, one that reads amounts strictly, and a lenient one.
STRICT_RUNS_SQL = _sql_strict_runs()
