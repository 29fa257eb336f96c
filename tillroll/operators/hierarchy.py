"""The product hierarchy: staging per level, normalising, conflicts and the staged fact.

The flat hierarchy carries six levels per row: SKU, style-colour, style,
subcategory, category and department. Staging keeps one row per hierarchy row
for every level table (repeats included); normalising gives distinct rows per
level; conflicts are ids whose label or parent differs between rows. The staged
fact attaches every level key to transaction lines whose SKU has exactly one
distinct hierarchy row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal, round_measure, sql_read_decimal, sql_round_measure
from tillroll.schemas import HIERARCHY_COLUMNS, HIERARCHY_LEVELS, POS_LINE_COLUMNS, STAGED_LEVEL_TABLES

LEVEL_KEYS = ["stylclr_id", "styl_id", "subcat_id", "cat_id", "dept_id"]


def staged_level(product_hier: DataFrame, table: str) -> DataFrame:
    """The rows of one staged level table: the hierarchy projected to that table's columns."""
    return product_hier.select(*STAGED_LEVEL_TABLES[table])


STAGE_HIERARCHY_TABLES_SQL = """
SELECT sku_id, sku_label, stylclr_id, styl_id, subcat_id, issvc, isasmbly, isnfs FROM product_hier
"""

# Rows of each staged level table: the hierarchy projected, repeats kept.
STAGE_STYLE_SQL = "SELECT styl_id, styl_label FROM product_hier"
STAGE_STYLE_COLOUR_SQL = "SELECT stylclr_id, stylclr_label FROM product_hier"
STAGE_SUBCATEGORY_SQL = "SELECT subcat_id, subcat_label, cat_id FROM product_hier"
STAGE_CATEGORY_SQL = "SELECT cat_id, cat_label, dept_id FROM product_hier"
STAGE_DEPARTMENT_SQL = "SELECT dept_id, dept_label FROM product_hier"


def _level_rows(product_hier: DataFrame) -> DataFrame:
    parts = []
    for lv in HIERARCHY_LEVELS:
        parent = F.col(lv.parent_column) if lv.parent_column else F.lit(None).cast("string")
        parts.append(product_hier.select(F.lit(lv.name).alias("level"), F.col(lv.id_column).alias("id"),
                                         F.col(lv.label_column).alias("label"), parent.alias("parent_id")))
    return reduce(DataFrame.unionByName, parts)


def normalize_hierarchy(product_hier: DataFrame) -> DataFrame:
    """Distinct (level, id, label, parent_id) for each level above SKU, values exactly as stored."""
    return _level_rows(product_hier).distinct()


def _sql_level(level: str, id_c: str, label_c: str, parent_c: str | None) -> str:
    parent = parent_c or "NULL::VARCHAR"
    return f"SELECT DISTINCT '{level}' AS level, {id_c} AS id, {label_c} AS label, {parent} AS parent_id FROM product_hier"


NORMALIZE_HIERARCHY_SQL = "\nUNION ALL\n".join(
    _sql_level(lv.name, lv.id_column, lv.label_column, lv.parent_column) for lv in HIERARCHY_LEVELS)


def hierarchy_conflicts(product_hier: DataFrame) -> DataFrame:
    """Ids that carry two or more distinct (label, parent) pairs, or SKUs with two or more distinct rows."""
    levels = (_level_rows(product_hier).filter(F.col("id").isNotNull()).distinct()
              .groupBy("level", "id").agg(F.count(F.lit(1)).alias("variants")))
    skus = (product_hier.filter(F.col("sku_id").isNotNull()).distinct()
            .groupBy("sku_id").agg(F.count(F.lit(1)).alias("variants"))
            .select(F.lit("sku").alias("level"), F.col("sku_id").alias("id"), "variants"))
    return levels.unionByName(skus).filter(F.col("variants") >= 2)


HIERARCHY_CONFLICTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT level, id, CAST(COUNT(*) AS BIGINT) AS variants FROM ({_sql_level(lv.name, lv.id_column, lv.label_column, lv.parent_column)}) "
     f"WHERE id IS NOT NULL GROUP BY level, id HAVING COUNT(*) >= 2" for lv in HIERARCHY_LEVELS]
    + ["SELECT 'sku', sku_id, CAST(COUNT(*) AS BIGINT) FROM (SELECT DISTINCT * FROM product_hier) "
       "WHERE sku_id IS NOT NULL GROUP BY sku_id HAVING COUNT(*) >= 2"])


def sku_resolution(product_hier: DataFrame) -> DataFrame:
    """Per sku_id (NULL included): how many distinct hierarchy rows it has, and its level keys when one."""
    distinct_rows = product_hier.select(*HIERARCHY_COLUMNS).distinct()
    return distinct_rows.groupBy("sku_id").agg(
        F.count(F.lit(1)).alias("_variants"),
        *[F.any_value(c).alias(f"_{c}") for c in LEVEL_KEYS])


STAGED_FACT_COLUMNS = ["order_id", "line_id", "type", "dt", "fscldt_id", "pos_site_id", "price_substate_id",
                       "sku_id", *LEVEL_KEYS, "sales_units", "sales_dollars", "discount_dollars"]


def _resolve(lines: DataFrame, skus: DataFrame) -> DataFrame:
    res = skus.withColumnRenamed("sku_id", "_sku")
    return lines.join(res, lines["sku_id"].eqNullSafe(res["_sku"]), "left")


def staged_fact(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Typed transaction lines whose SKU has one hierarchy row by ``skus`` (from ``sku_resolution``), with every level key."""
    x = _resolve(lines, skus).filter(F.col("_variants") == 1)
    cols = []
    for c in STAGED_FACT_COLUMNS:
        if c in LEVEL_KEYS:
            cols.append(F.col(f"_{c}").alias(c))
        elif c in ("sales_units", "sales_dollars"):
            cols.append(read_decimal(c).alias(c))
        elif c == "discount_dollars":
            cols.append(round_measure(c).alias(c))
        else:
            cols.append(F.col(c))
    return x.select(*cols)


def staged_fact_orphans(lines: DataFrame, skus: DataFrame) -> DataFrame:
    """Transaction lines that cannot be staged by ``skus`` (from ``sku_resolution``): 'unknown_sku' or 'conflicting_sku'."""
    x = _resolve(lines, skus).filter(F.col("_variants").isNull() | (F.col("_variants") > 1))
    reason = F.when(F.col("_variants").isNull(), F.lit("unknown_sku")).otherwise(F.lit("conflicting_sku"))
    return x.select(*[F.col(c) for c in POS_LINE_COLUMNS], reason.alias("reason"))


_SQL_RESOLVED = """
  SELECT sku_id, COUNT(*) AS variants, ANY_VALUE(stylclr_id) AS stylclr_id, ANY_VALUE(styl_id) AS styl_id,
         ANY_VALUE(subcat_id) AS subcat_id, ANY_VALUE(cat_id) AS cat_id, ANY_VALUE(dept_id) AS dept_id
  FROM (SELECT DISTINCT * FROM product_hier) GROUP BY sku_id"""

STAGED_FACT_SQL = f"""
WITH r AS ({_SQL_RESOLVED})
SELECT l.order_id, l.line_id, l.type, l.dt, l.fscldt_id, l.pos_site_id, l.price_substate_id, l.sku_id,
       r.stylclr_id, r.styl_id, r.subcat_id, r.cat_id, r.dept_id,
       {sql_read_decimal('l.sales_units')} AS sales_units, {sql_read_decimal('l.sales_dollars')} AS sales_dollars,
       {sql_round_measure('l.discount_dollars')} AS discount_dollars
FROM pos_lines l JOIN r ON l.sku_id IS NOT DISTINCT FROM r.sku_id
WHERE r.variants = 1
"""

STAGED_FACT_ORPHANS_SQL = f"""
WITH r AS ({_SQL_RESOLVED})
SELECT l.*, CASE WHEN r.variants IS NULL THEN 'unknown_sku' ELSE 'conflicting_sku' END AS reason
FROM pos_lines l LEFT JOIN r ON l.sku_id IS NOT DISTINCT FROM r.sku_id
WHERE r.variants IS NULL OR r.variants > 1
"""
