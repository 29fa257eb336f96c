"""What a site sells instead when a regularly sold SKU stops selling."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal, sql_read_decimal
from tillroll.operators.lookups import sku_attributes, with_calendar
from tillroll.operators.sales import is_sale

WEEKS_BEFORE = 4


def sku_substitution_after_stockout(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Per site, week and SKU that stopped selling: units of the rest of its subcategory, then and before.

    A SKU stopped selling in a week without sale lines of it, at a site that has some, after
    ``WEEKS_BEFORE`` weeks that all had some. Means before are over those weeks. Lines are summed per site,
    SKU and week first; all later steps work on those sums.
    """
    sold = with_calendar(lines.where(is_sale() & F.col("sku_id").isNotNull() & F.col("pos_site_id").isNotNull()), fiscal_days, "week_start_id")
    weekly = (sold.groupBy("pos_site_id", "sku_id", "week_start_id").agg(F.coalesce(F.sum(read_decimal("sales_units")), F.lit(0)).alias("units"))
              .withColumn("week", F.to_date("week_start_id", "yyyyMMdd")))
    open_weeks = weekly.select("pos_site_id", "week", "week_start_id").distinct()
    known = weekly.join(sku_attributes(product_hier, "subcat_id").where("subcat_id IS NOT NULL"), "sku_id")

    by_week = Window.partitionBy("pos_site_id", "sku_id").orderBy("week")
    missing_week = F.date_add("week", 7)
    stopped = (known.select("pos_site_id", "sku_id", "subcat_id", missing_week.alias("week"),
                            F.lag("week", WEEKS_BEFORE - 1).over(by_week).alias("first"), F.lead("week").over(by_week).alias("next"),
                            F.sum("units").over(by_week.rowsBetween(1 - WEEKS_BEFORE, 0)).alias("own"))
               .where(F.expr(f"datediff(week, first) = {7 * WEEKS_BEFORE} AND (next IS NULL OR next > week)"))
               .join(open_weeks, ["pos_site_id", "week"]))

    # Each weekly sum counts for its own week and as "before" for the weeks after it.
    group = known.groupBy("pos_site_id", "subcat_id", "week").agg(F.sum("units").alias("units"))
    spread = group.select("pos_site_id", "subcat_id", "week", "units", F.explode(F.sequence(F.lit(0), F.lit(WEEKS_BEFORE))).alias("later"))
    around = (spread.groupBy("pos_site_id", "subcat_id", F.expr("date_add(week, 7 * later)").alias("week"))
              .agg(F.coalesce(F.sum(F.when(F.col("later") == 0, F.col("units"))), F.lit(0)).alias("now"),
                   F.coalesce(F.sum(F.when(F.col("later") > 0, F.col("units"))), F.lit(0)).alias("before")))

    others_before = F.col("before") - F.col("own")
    return stopped.join(around, ["pos_site_id", "subcat_id", "week"]).select(
        "pos_site_id", "sku_id", "week_start_id", "subcat_id", (F.col("own").cast("double") / WEEKS_BEFORE).alias("own_units_before"),
        F.col("now").cast("double").alias("other_units"), (others_before.cast("double") / WEEKS_BEFORE).alias("other_units_before"),
        ((F.col("now") * WEEKS_BEFORE - others_before).cast("double") / WEEKS_BEFORE).alias("change"))


# Compares each stopped SKU with the sums of every other SKU of its subcategory.
SKU_SUBSTITUTION_AFTER_STOCKOUT_SQL = f"""
WITH a AS (SELECT sku_id, MIN(subcat_id) AS subcat_id FROM product_hier WHERE sku_id IS NOT NULL
           GROUP BY sku_id HAVING COUNT(DISTINCT subcat_id) = 1),
s AS (SELECT l.pos_site_id, l.sku_id, d.week_start_id, CAST(strptime(d.week_start_id, '%Y%m%d') AS DATE) AS w,
             COALESCE(SUM({sql_read_decimal('l.sales_units')}), 0) AS u
      FROM pos_lines l JOIN fiscal_days d ON l.fscldt_id = d.fscldt_id
      WHERE lower(trim(l.type)) = 'sale' AND l.sku_id IS NOT NULL AND l.pos_site_id IS NOT NULL GROUP BY ALL),
o AS (SELECT DISTINCT pos_site_id, week_start_id, w FROM s),
c AS (SELECT o.pos_site_id, s.sku_id, o.week_start_id, o.w, a.subcat_id, SUM(s.u) AS own
      FROM o JOIN s ON s.pos_site_id = o.pos_site_id AND s.w BETWEEN o.w - 28 AND o.w - 7 JOIN a ON s.sku_id = a.sku_id
      GROUP BY ALL HAVING COUNT(*) = 4),
m AS (SELECT * FROM c WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.pos_site_id = c.pos_site_id AND s.sku_id = c.sku_id AND s.w = c.w)),
b AS (SELECT s.*, a.subcat_id FROM s JOIN a ON s.sku_id = a.sku_id),
r AS (SELECT m.pos_site_id, m.sku_id, m.week_start_id, m.subcat_id, m.own,
             COALESCE(SUM(b.u) FILTER (WHERE b.w = m.w), 0) AS now, COALESCE(SUM(b.u) FILTER (WHERE b.w < m.w), 0) AS before
      FROM m LEFT JOIN b ON b.pos_site_id = m.pos_site_id AND b.subcat_id = m.subcat_id AND b.sku_id <> m.sku_id
                        AND b.w BETWEEN m.w - 28 AND m.w
      GROUP BY ALL)
SELECT pos_site_id, sku_id, week_start_id, subcat_id, CAST(own AS DOUBLE) / 4 AS own_units_before, CAST(now AS DOUBLE) AS other_units,
       CAST(before AS DOUBLE) / 4 AS other_units_before, CAST(4 * now - before AS DOUBLE) / 4 AS change
FROM r
"""
