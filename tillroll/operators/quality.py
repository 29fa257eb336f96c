"""Data quality checks: missing values, duplicate keys, orphaned keys and bad types.

Every check returns a DataFrame; an empty result means the check passed. Counts
are computed with aggregations that combine inside each task before the shuffle,
and rows are matched back to repeated keys with a semi join on the (usually much
smaller) set of repeated keys, never with a window over one hot key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StringType

from tillroll.functions.dates import is_calendar_date_id, is_exact_timestamp_text
from tillroll.functions.numbers import DECIMAL_TEXT, read_decimal


def _null_safe_on(left: DataFrame, right: DataFrame, keys: list[str], right_prefix: str) -> Column:
    return reduce(lambda a, b: a & b,
                  [left[k].eqNullSafe(right[f"{right_prefix}{k}"]) for k in keys])


def blank_to_null(df: DataFrame) -> DataFrame:
    """Every row with each string value that is exactly '' replaced by NULL; spaces stay."""
    cols = [F.when(F.col(f.name) != "", F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType)
            else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


BLANK_TO_NULL_SQL = """
SELECT NULLIF(sku_id, '') AS sku_id, NULLIF(sku_label, '') AS sku_label, NULLIF(stylclr_id, '') AS stylclr_id,
       NULLIF(stylclr_label, '') AS stylclr_label, NULLIF(styl_id, '') AS styl_id, NULLIF(styl_label, '') AS styl_label,
       NULLIF(subcat_id, '') AS subcat_id, NULLIF(subcat_label, '') AS subcat_label, NULLIF(cat_id, '') AS cat_id,
       NULLIF(cat_label, '') AS cat_label, NULLIF(dept_id, '') AS dept_id, NULLIF(dept_label, '') AS dept_label,
       issvc, isasmbly, isnfs
FROM product_hier
"""


def is_missing(df: DataFrame, column: str, nan_is_missing: bool = True) -> Column:
    """NULL, exactly '' for text, or NaN for floating point (when ``nan_is_missing``)."""
    c = F.col(column)
    dtype = df.schema[column].dataType
    if isinstance(dtype, StringType):
        return c.isNull() | (c == "")
    if nan_is_missing and isinstance(dtype, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def missing_counts(df: DataFrame, columns: list[str] | None = None, nan_is_missing: bool = True) -> DataFrame:
    """One row per column: ``column_name`` and ``missing`` (rows NULL, '' or NaN), in one pass."""
    columns = columns or df.columns
    counts = df.agg(*[F.count_if(is_missing(df, c, nan_is_missing)).alias(f"c{i}") for i, c in enumerate(columns)])
    stacked = F.inline(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("missing"))
                                 for i, c in enumerate(columns)]))
    return counts.select(stacked)


def null_check(df: DataFrame) -> DataFrame:
    """Missing values (NULL or exactly '') per column, and whether any exist."""
    return (missing_counts(df, nan_is_missing=False)
            .withColumn("has_missing", F.col("missing") > 0))


NULL_CHECK_SQL = """
SELECT column_name, CAST(missing AS BIGINT) AS missing, missing > 0 AS has_missing FROM (
  UNPIVOT (SELECT
    COUNT(*) FILTER (WHERE sku_id IS NULL OR sku_id = '') AS sku_id,
    COUNT(*) FILTER (WHERE sku_label IS NULL OR sku_label = '') AS sku_label,
    COUNT(*) FILTER (WHERE stylclr_id IS NULL OR stylclr_id = '') AS stylclr_id,
    COUNT(*) FILTER (WHERE stylclr_label IS NULL OR stylclr_label = '') AS stylclr_label,
    COUNT(*) FILTER (WHERE styl_id IS NULL OR styl_id = '') AS styl_id,
    COUNT(*) FILTER (WHERE styl_label IS NULL OR styl_label = '') AS styl_label,
    COUNT(*) FILTER (WHERE subcat_id IS NULL OR subcat_id = '') AS subcat_id,
    COUNT(*) FILTER (WHERE subcat_label IS NULL OR subcat_label = '') AS subcat_label,
    COUNT(*) FILTER (WHERE cat_id IS NULL OR cat_id = '') AS cat_id,
    COUNT(*) FILTER (WHERE cat_label IS NULL OR cat_label = '') AS cat_label,
    COUNT(*) FILTER (WHERE dept_id IS NULL OR dept_id = '') AS dept_id,
    COUNT(*) FILTER (WHERE dept_label IS NULL OR dept_label = '') AS dept_label,
    COUNT(*) FILTER (WHERE issvc IS NULL) AS issvc,
    COUNT(*) FILTER (WHERE isasmbly IS NULL) AS isasmbly,
    COUNT(*) FILTER (WHERE isnfs IS NULL) AS isnfs
  FROM product_hier) ON COLUMNS(*) INTO NAME column_name VALUE missing)
"""


def repeated_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values that occur in two or more rows (NULLs equal), with their row counts as ``rows``."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def duplicate_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """Every row whose key occurs more than once, first occurrence included, columns unchanged.

    Keys compare exactly and NULLs equal each other.
    """
    dup = repeated_keys(df, keys).select(*[F.col(k).alias(f"_k_{k}") for k in keys])
    return df.join(dup, _null_safe_on(df, dup, keys, "_k_"), "left_semi")


DUPLICATE_KEYS_SQL = """
SELECT h.* FROM product_hier h
WHERE (SELECT COUNT(*) FROM product_hier g WHERE g.sku_id IS NOT DISTINCT FROM h.sku_id) > 1
"""

DUPLICATE_TRANSACTION_LINES_SQL = """
SELECT l.* FROM pos_lines l
JOIN (SELECT order_id, line_id FROM pos_lines GROUP BY ALL HAVING COUNT(*) > 1) d
  ON l.order_id IS NOT DISTINCT FROM d.order_id AND l.line_id IS NOT DISTINCT FROM d.line_id
"""


def orphan_rows(fact: DataFrame, dimension: DataFrame, key: str = "sku_id") -> DataFrame:
    """Fact rows whose key equals no dimension key; a NULL key matches only a NULL key."""
    keys = dimension.select(F.col(key).alias("_dim_key")).distinct()
    return fact.join(keys, fact[key].eqNullSafe(keys["_dim_key"]), "left_anti")


ORPHAN_ROWS_SQL = """
SELECT c.* FROM unit_costs c
WHERE NOT EXISTS (SELECT 1 FROM product_hier h WHERE h.sku_id IS NOT DISTINCT FROM c.sku_id)
"""

ORPHAN_TRANSACTION_LINES_SQL = """
SELECT l.* FROM pos_lines l
WHERE NOT EXISTS (SELECT 1 FROM product_hier h WHERE h.sku_id IS NOT DISTINCT FROM l.sku_id)
"""

# Intended types of text columns: decimal measures, fiscal date ids and business timestamps.
NUMBER_CHECK = "number"
DATE_ID_CHECK = "date_id"
TIMESTAMP_CHECK = "timestamp"

TYPE_CHECKS = {
    "pos_lines": [("sales_units", NUMBER_CHECK), ("sales_dollars", NUMBER_CHECK),
                  ("fscldt_id", DATE_ID_CHECK), ("dt", TIMESTAMP_CHECK)],
    "unit_costs": [("fscldt_id", DATE_ID_CHECK), ("average_unit_standardcost", NUMBER_CHECK),
                   ("average_unit_landedcost", NUMBER_CHECK)],
}


def _valid(column: str, check: str) -> Column:
    c = F.col(column)
    if check == NUMBER_CHECK:
        return read_decimal(c).isNotNull()
    if check == DATE_ID_CHECK:
        return is_calendar_date_id(c)
    return is_exact_timestamp_text(c)


def type_violations(table_name: str, df: DataFrame, checks: list[tuple[str, str]]) -> DataFrame:
    """Distinct values that do not read as their column's intended type, with occurrence counts.

    NULL and '' are never violations. One pass over the table for all checked
    columns: each row yields its bad values, which are then counted.
    """
    bad = F.array(*[
        F.when(F.col(c).isNotNull() & (F.col(c) != "") & ~_valid(c, check),
               F.struct(F.lit(c).alias("column_name"), F.col(c).alias("bad_value")))
        for c, check in checks])
    exploded = df.select(F.explode(F.filter(bad, lambda s: s.isNotNull())).alias("v")).select("v.*")
    return (exploded.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("occurrences"))
            .select(F.lit(table_name).alias("table_name"), "column_name", "bad_value", "occurrences"))


def _sql_type_violation(table: str, column: str, check: str) -> str:
    if check == NUMBER_CHECK:
        valid = (f"(regexp_full_match(trim({column}), '{DECIMAL_TEXT}') "
                 f"AND TRY_CAST(trim({column}) AS DECIMAL(18,4)) IS NOT NULL)")
    elif check == DATE_ID_CHECK:
        valid = f"(regexp_full_match({column}, '[0-9]{{8}}') AND try_strptime({column}, '%Y%m%d') IS NOT NULL)"
    else:
        valid = (f"(regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
                 f"AND try_strptime({column}, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, {column} AS bad_value, "
            f"CAST(COUNT(*) AS BIGINT) AS occurrences FROM {table} "
            f"WHERE {column} IS NOT NULL AND {column} <> '' AND NOT {valid} GROUP BY {column}")


TYPE_VIOLATIONS_SQL = "\nUNION ALL\n".join(
    _sql_type_violation(t, c, check) for t, checks in TYPE_CHECKS.items() for c, check in checks)


def cost_restatements(unit_costs: DataFrame) -> DataFrame:
    """(fscldt_id, sku_id) pairs carrying two or more different cost pairs, with version and row counts."""
    keys = ["fscldt_id", "sku_id"]
    versions = unit_costs.groupBy(*keys, "average_unit_standardcost", "average_unit_landedcost") \
        .agg(F.count(F.lit(1)).alias("n"))
    return (versions.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("versions"), F.sum("n").alias("rows"))
            .filter(F.col("versions") >= 2))


COST_RESTATEMENTS_SQL = """
SELECT fscldt_id, sku_id, CAST(COUNT(*) AS BIGINT) AS versions, CAST(SUM(n) AS BIGINT) AS rows FROM (
  SELECT fscldt_id, sku_id, average_unit_standardcost, average_unit_landedcost, COUNT(*) AS n
  FROM unit_costs GROUP BY ALL)
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named table and whether it has rows."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
             for name, df in tables.items()]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("has_rows", F.col("row_count") > 0)


ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count, COUNT(*) > 0 AS has_rows FROM {t}"
    for t in ["pos_lines", "landing_lines", "product_hier", "unit_costs", "fiscal_days"])


def preview(df: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows ordered by every column ascending, NULLs first: a repeatable look at a table."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


PREVIEW_SQL = """
SELECT * FROM product_hier
ORDER BY sku_id NULLS FIRST, sku_label NULLS FIRST, stylclr_id NULLS FIRST, stylclr_label NULLS FIRST,
  styl_id NULLS FIRST, styl_label NULLS FIRST, subcat_id NULLS FIRST, subcat_label NULLS FIRST, cat_id NULLS FIRST,
  cat_label NULLS FIRST, dept_id NULLS FIRST, dept_label NULLS FIRST, issvc NULLS FIRST, isasmbly NULLS FIRST,
  isnfs NULLS FIRST
LIMIT 5
"""

# ---------------------------------------------------------------- the findings table

# Columns of the transaction table that are not checked for missing values:
# return references are empty on sales, and delivery bookkeeping is always set.
MISSING_EXEMPT = ["original_order_id", "original_line_id", "src_file", "arrived_at", "file_name", "line_no"]

# Load bookkeeping columns of raw tables, never missing by construction.
LINEAGE = ["file_name", "line_no"]


def _finding(table: str, check: str, columns: str, violations: Column) -> list[Column]:
    return [F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
            F.lit(columns).alias("columns"), violations.cast("bigint").alias("violations")]


def missing_findings(table: str, df: DataFrame, exempt: list[str] = ()) -> DataFrame:
    cols = [c for c in df.columns if c not in exempt]
    return missing_counts(df, cols).select(
        F.lit(table).alias("table_name"), F.lit("missing").alias("check_name"),
        F.col("column_name").alias("columns"), F.col("missing").cast("bigint").alias("violations"))


def duplicate_key_findings(table: str, df: DataFrame, keys: list[str]) -> DataFrame:
    total = repeated_keys(df, keys).agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("v"))
    return total.select(*_finding(table, "duplicate_key", ",".join(keys), F.col("v")))


def orphan_key_findings(table: str, fact: DataFrame, dimension: DataFrame, key: str = "sku_id") -> DataFrame:
    n = orphan_rows(fact.select(key), dimension, key).agg(F.count(F.lit(1)).alias("v"))
    return n.select(*_finding(table, "orphan_key", key, F.col("v")))


def quality_findings(pos_lines: DataFrame, unit_costs: DataFrame, product_hier: DataFrame,
                     names: tuple[str, str, str] = ("pos_lines", "unit_costs", "product_hier")) -> DataFrame:
    """Violation counts of the warehouse checks, one row per (table, check, columns); 0 when clean.

    ``names`` are the table names reported for the transactions, costs and hierarchy.
    """
    lines_name, costs_name, hier_name = names
    parts = [
        missing_findings(hier_name, product_hier, LINEAGE),
        missing_findings(costs_name, unit_costs, LINEAGE),
        missing_findings(lines_name, pos_lines, MISSING_EXEMPT),
        duplicate_key_findings(hier_name, product_hier, ["sku_id"]),
        duplicate_key_findings(costs_name, unit_costs, ["sku_id"]),
        duplicate_key_findings(costs_name, unit_costs, ["fscldt_id", "sku_id"]),
        duplicate_key_findings(lines_name, pos_lines, ["order_id", "line_id"]),
        orphan_key_findings(costs_name, unit_costs, product_hier),
        orphan_key_findings(lines_name, pos_lines, product_hier),
    ]
    return reduce(DataFrame.unionByName, parts)


def _sql_missing(table: str, columns: list[str], doubles: tuple[str, ...] = (), ints: tuple[str, ...] = ()) -> str:
    def cond(c: str) -> str:
        if c in doubles:
            return f"{c} IS NULL OR isnan({c})"
        if c in ints:
            return f"{c} IS NULL"
        return f"{c} IS NULL OR {c} = ''"
    return "\nUNION ALL\n".join(
        f"SELECT '{table}' AS table_name, 'missing' AS check_name, '{c}' AS columns, "
        f"CAST(COUNT(*) FILTER (WHERE {cond(c)}) AS BIGINT) AS violations FROM {table}" for c in columns)


def _sql_dup(table: str, keys: list[str], source: str | None = None) -> str:
    k = ", ".join(keys)
    return (f"SELECT '{table}', 'duplicate_key', '{','.join(keys)}', CAST(COALESCE(SUM(n), 0) AS BIGINT) FROM "
            f"(SELECT {k}, COUNT(*) AS n FROM {source or table} GROUP BY ALL HAVING COUNT(*) > 1)")


def _sql_orphan(table: str, source: str | None = None, dimension: str = "product_hier") -> str:
    return (f"SELECT '{table}', 'orphan_key', 'sku_id', CAST(COUNT(*) AS BIGINT) FROM {source or table} t "
            f"WHERE NOT EXISTS (SELECT 1 FROM {dimension} h WHERE h.sku_id IS NOT DISTINCT FROM t.sku_id)")


_HIER_COLS = ["sku_id", "sku_label", "stylclr_id", "stylclr_label", "styl_id", "styl_label", "subcat_id",
              "subcat_label", "cat_id", "cat_label", "dept_id", "dept_label", "issvc", "isasmbly", "isnfs"]
_COST_COLS = ["fscldt_id", "sku_id", "average_unit_standardcost", "average_unit_landedcost"]
_LINE_COLS = ["order_id", "line_id", "type", "dt", "pos_site_id", "sku_id", "fscldt_id", "price_substate_id",
              "sales_units", "sales_dollars", "discount_dollars"]


def sql_quality_findings(lines: str, costs: str, hier: str) -> str:
    """SQL of :func:`quality_findings` over tables named ``lines``, ``costs`` and ``hier``."""
    return "\nUNION ALL\n".join([
        _sql_missing(hier, _HIER_COLS, ints=("issvc", "isasmbly", "isnfs")),
        _sql_missing(costs, _COST_COLS),
        _sql_missing(lines, _LINE_COLS, doubles=("discount_dollars",), ints=("line_id",)),
        _sql_dup(hier, ["sku_id"]),
        _sql_dup(costs, ["sku_id"]),
        _sql_dup(costs, ["fscldt_id", "sku_id"]),
        _sql_dup(lines, ["order_id", "line_id"]),
        _sql_orphan(costs, dimension=hier),
        _sql_orphan(lines, dimension=hier),
    ])


QUALITY_REPORT_SQL = sql_quality_findings("pos_lines", "unit_costs", "product_hier")
