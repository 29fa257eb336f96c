"""How unit sales react to prices."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal, sql_read_decimal
from tillroll.operators.lookups import with_calendar
from tillroll.operators.sales import is_sale

LEAST_WEEKS = 3


def price_elasticity(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Per SKU how many percent more units sell in a week when its price is one percent higher.

    It is the slope of the line through the weeks' logarithms of units and average price
    (``elasticity``), with the share of the variation it explains (``r_squared``). Sale lines count
    whose units and dollars are both numbers above 0. A SKU needs ``LEAST_WEEKS`` weeks and
    more than one price, else both are NULL. If its units never change, the slope is 0.

    Lines are summed per SKU and week first, and the slope comes from sums over weeks, so
    no SKU's rows are gathered in one place.
    """
    units, dollars = read_decimal("sales_units"), read_decimal("sales_dollars")
    sold = (with_calendar(lines.where(is_sale() & F.col("sku_id").isNotNull()), fiscal_days, "week_start_id")
            .select("sku_id", "week_start_id", units.alias("units"), dollars.alias("dollars")).where("units > 0 AND dollars > 0"))
    weeks = (sold.groupBy("sku_id", "week_start_id").agg(F.sum("units").alias("units"), F.sum("dollars").alias("dollars"))
             .select("sku_id", "units", F.round(F.col("dollars") / F.col("units"), 4).alias("price")).where("price > 0"))
    x, y = F.log(F.col("price").cast("double")), F.log(F.col("units").cast("double"))
    fitted = weeks.groupBy("sku_id").agg(
        F.count("*").alias("weeks"), F.regr_slope(y, x).alias("slope"), F.regr_r2(y, x).alias("r2"),
        (F.min("price") < F.max("price")).alias("prices_differ"), (F.min("units") < F.max("units")).alias("units_differ"))
    known = (F.col("weeks") >= LEAST_WEEKS) & F.col("prices_differ")
    return fitted.select("sku_id", "weeks",
                         F.when(known, F.when(F.col("units_differ"), F.round("slope", 6)).otherwise(0.0)).alias("elasticity"),
                         F.when(known & F.col("units_differ"), F.round("r2", 6)).alias("r_squared"))


# The price is rounded half up in whole numbers: units and dollars have four decimals each.
PRICE_ELASTICITY_SQL = f"""
WITH s AS (
  SELECT l.sku_id, c.week_start_id, {sql_read_decimal("l.sales_units")} AS u, {sql_read_decimal("l.sales_dollars")} AS d
  FROM pos_lines l JOIN fiscal_days c USING (fscldt_id) WHERE lower(trim(l.type)) = 'sale' AND l.sku_id IS NOT NULL),
w AS (SELECT sku_id, CAST(SUM(u) * 10000 AS HUGEINT) AS u, CAST(SUM(d) * 10000 AS HUGEINT) AS d FROM s WHERE u > 0 AND d > 0 GROUP BY sku_id, week_start_id),
p AS (SELECT sku_id, u, (20000 * d + u) // (2 * u) AS price FROM w),
f AS (SELECT sku_id, COUNT(*) AS weeks, regr_slope(ln(u / 10000), ln(price / 10000)) AS slope, regr_r2(ln(u / 10000), ln(price / 10000)) AS r2,
      COUNT(*) >= {LEAST_WEEKS} AND MIN(price) < MAX(price) AS known, MIN(u) < MAX(u) AS differ FROM p WHERE price > 0 GROUP BY sku_id)
SELECT sku_id, weeks, CASE WHEN known THEN CASE WHEN differ THEN round(slope, 6) ELSE 0 END END AS elasticity,
       CASE WHEN known AND differ THEN round(r2, 6) END AS r_squared FROM f
"""
