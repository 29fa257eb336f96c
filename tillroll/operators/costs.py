"""Costing lines at the SKU's standard cost in force on their fiscal date (an as-of join).

A cost row applies from its fiscal date until the SKU's next cost date. Cost rows
with a NULL SKU or an unreadable standard cost are ignored. When several rows of
the latest applicable date disagree, the line has no cost; it does not fall back
to an older date.

The cost table is turned into validity intervals ``[valid_from, valid_to)`` per
SKU (a window over cost dates, bounded by the number of cost dates of one SKU),
and each distinct (SKU, fiscal date) of the lines finds its interval once. Lines then
join these costs on both keys, so a line is never compared with more than one cost and
a SKU with very many lines spreads over its dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal, sql_read_decimal
from tillroll.operators.lookups import with_calendar
from tillroll.operators.sales import TOTAL_TYPE, is_sale


def cost_intervals(unit_costs: DataFrame) -> DataFrame:
    """sku_id, valid_from, valid_to (NULL for the last), unit_cost (NULL when that date's rows disagree)."""
    valid = (unit_costs
             .select("sku_id", "fscldt_id", read_decimal("average_unit_standardcost").alias("cost"))
             .filter(F.col("sku_id").isNotNull() & F.col("fscldt_id").isNotNull() & F.col("cost").isNotNull()))
    per_date = valid.groupBy("sku_id", "fscldt_id").agg(
        F.when(F.min("cost") == F.max("cost"), F.min("cost")).alias("unit_cost"))
    nxt = Window.partitionBy("sku_id").orderBy("fscldt_id")
    return per_date.select("sku_id", F.col("fscldt_id").alias("valid_from"),
                           F.lead("fscldt_id").over(nxt).alias("valid_to"), "unit_cost")


def with_unit_cost(lines: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Lines with ``unit_cost``: the standard cost in force on their fiscal date, or NULL."""
    sold = lines.select(F.col("sku_id").alias("_sku"), F.col("fscldt_id").alias("_date")).distinct()
    in_force = ((F.col("_sku") == F.col("sku_id")) & (F.col("_date") >= F.col("valid_from"))
                & (F.col("valid_to").isNull() | (F.col("_date") < F.col("valid_to"))))
    costs = sold.join(cost_intervals(unit_costs), in_force).select("_sku", "_date", "unit_cost")
    same = (lines["sku_id"] == costs["_sku"]) & (lines["fscldt_id"] == costs["_date"])
    return lines.join(costs, same, "left").drop("_sku", "_date")


_SQL_COSTED = f"""
  SELECT l.*, (SELECT CASE WHEN MIN(c.cost) = MAX(c.cost) THEN MIN(c.cost) END FROM (
       SELECT fscldt_id, {sql_read_decimal('average_unit_standardcost')} AS cost FROM unit_costs u
       WHERE u.sku_id = l.sku_id) c
     WHERE c.cost IS NOT NULL AND c.fscldt_id = (
       SELECT MAX(u2.fscldt_id) FROM unit_costs u2 WHERE u2.sku_id = l.sku_id AND u2.fscldt_id <= l.fscldt_id
         AND {sql_read_decimal('u2.average_unit_standardcost')} IS NOT NULL)) AS unit_cost
  FROM pos_lines l"""


def gross_margin_by_sku_week(lines: DataFrame, unit_costs: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Net sales, costed sales, cost of goods and gross margin per SKU and fiscal week."""
    x = with_calendar(with_unit_cost(lines, unit_costs), fiscal_days, "week_start_id")
    u, d = read_decimal("sales_units"), read_decimal("sales_dollars")
    x = x.select("sku_id", "week_start_id", "unit_cost", u.alias("_u"), d.alias("_d"))
    costed = F.col("unit_cost").isNotNull() & F.col("_u").isNotNull() & F.col("_d").isNotNull()
    agg = x.groupBy("sku_id", "week_start_id").agg(
        F.coalesce(F.sum("_d"), F.lit(0)).cast(TOTAL_TYPE).alias("net_dollars"),
        F.coalesce(F.sum(F.when(costed, F.col("_d"))), F.lit(0)).cast(TOTAL_TYPE).alias("costed_dollars"),
        F.coalesce(F.sum(F.when(costed, F.col("_u") * F.col("unit_cost"))), F.lit(0))
        .cast("decimal(38,4)").alias("cost_of_goods"))
    return agg.withColumn("gross_margin",
                          (F.col("costed_dollars") - F.col("cost_of_goods")).cast("decimal(38,4)"))


GROSS_MARGIN_BY_SKU_WEEK_SQL = f"""
WITH x AS ({_SQL_COSTED}),
y AS (
  SELECT x.sku_id, c.week_start_id, x.unit_cost, {sql_read_decimal('x.sales_units')} AS u,
         {sql_read_decimal('x.sales_dollars')} AS d
  FROM x JOIN fiscal_days c ON x.fscldt_id = c.fscldt_id)
SELECT sku_id, week_start_id,
  CAST(COALESCE(SUM(d), 0) AS DECIMAL(28,4)) AS net_dollars,
  CAST(COALESCE(SUM(d) FILTER (WHERE unit_cost IS NOT NULL AND u IS NOT NULL AND d IS NOT NULL), 0) AS DECIMAL(28,4)) AS costed_dollars,
  CAST(COALESCE(SUM(u * unit_cost) FILTER (WHERE unit_cost IS NOT NULL AND u IS NOT NULL AND d IS NOT NULL), 0) AS DECIMAL(38,4)) AS cost_of_goods,
  CAST(CAST(COALESCE(SUM(d) FILTER (WHERE unit_cost IS NOT NULL AND u IS NOT NULL AND d IS NOT NULL), 0) AS DECIMAL(28,4))
     - CAST(COALESCE(SUM(u * unit_cost) FILTER (WHERE unit_cost IS NOT NULL AND u IS NOT NULL AND d IS NOT NULL), 0) AS DECIMAL(38,4)) AS DECIMAL(38,4)) AS gross_margin
FROM y GROUP BY 1, 2
"""


def lines_without_cost(lines: DataFrame, unit_costs: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Per fiscal week: lines, and lines that no known cost covers on their fiscal date."""
    x = with_calendar(with_unit_cost(lines, unit_costs), fiscal_days, "week_start_id")
    return x.groupBy("week_start_id").agg(F.count(F.lit(1)).alias("lines"),
                                          F.count_if(F.col("unit_cost").isNull()).alias("uncosted_lines"))


LINES_WITHOUT_COST_SQL = f"""
WITH x AS ({_SQL_COSTED})
SELECT c.week_start_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COUNT(*) FILTER (WHERE x.unit_cost IS NULL) AS BIGINT) AS uncosted_lines
FROM x JOIN fiscal_days c ON x.fscldt_id = c.fscldt_id GROUP BY 1
"""


def below_cost_sales(lines: DataFrame, unit_costs: DataFrame) -> DataFrame:
    """Sale lines whose unit price (sales over units, 4 places) is below the standard cost in force."""
    u, d = read_decimal("sales_units"), read_decimal("sales_dollars")
    # A price too large for the type is above any cost, so such lines drop out.
    price = F.when(u > 0, F.round(d / u, 4)).try_cast("decimal(18,4)")
    # Price each line before the join, so it is computed once per line, not per candidate interval.
    sales = lines.filter(is_sale()).withColumn("unit_price", price).filter(F.col("unit_price").isNotNull())
    x = with_unit_cost(sales, unit_costs)
    return (x.filter(F.col("unit_price").isNotNull() & F.col("unit_cost").isNotNull()
                     & (F.col("unit_price") < F.col("unit_cost")))
            .select("order_id", "line_id", "sku_id", "fscldt_id", "pos_site_id", "price_substate_id",
                    "unit_price", F.col("unit_cost").cast("decimal(18,4)").alias("unit_cost")))


BELOW_COST_SALES_SQL = f"""
WITH x AS ({_SQL_COSTED}),
y AS (
  SELECT *, CASE WHEN {sql_read_decimal('sales_units')} > 0 THEN CAST(round(
      CAST({sql_read_decimal('sales_dollars')} AS DECIMAL(38,10)) / {sql_read_decimal('sales_units')}, 4) AS DECIMAL(18,4)) END AS unit_price
  FROM x WHERE lower(trim(type)) = 'sale')
SELECT order_id, line_id, sku_id, fscldt_id, pos_site_id, price_substate_id, unit_price, unit_cost
FROM y WHERE unit_price IS NOT NULL AND unit_cost IS NOT NULL AND unit_price < unit_cost
"""
