"""How much more a promotion sells than the same week would have sold without it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal, sql_read_decimal
from tillroll.operators.lookups import with_calendar
from tillroll.operators.sales import is_sale

WEEKS_BEFORE = 8
CONTROLS = 5
PROMOTED = "PR"   # price state of promoted lines


def promotion_uplift(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Per site, SKU and week under promotion: the units sold beyond what similar sites suggest.

    A SKU is promoted at a site in a week when at least half of its sale lines there are. Its units
    are set against its weekly mean of the ``WEEKS_BEFORE`` weeks before, and the change against that of
    up to ``CONTROLS`` sites which sold the SKU that week without promoting it, those with the nearest means
    before. Without such sites ``control_change`` and ``uplift`` are NULL.

    Lines are summed per site, SKU and week first. The nearest sites are found by their place in the order
    of means: only the next few on either side are joined, never all sites with all others.
    """
    weeks = (fiscal_days.agg(F.array_sort(F.collect_set("week_start_id")).alias("weeks"))
             .select(F.posexplode("weeks").alias("week", "week_start_id")))
    sold = with_calendar(lines.where(is_sale() & F.col("sku_id").isNotNull() & F.col("pos_site_id").isNotNull()),
                         fiscal_days.join(weeks, "week_start_id"), "week_start_id", "week")
    weekly = sold.groupBy("pos_site_id", "sku_id", "week_start_id", "week").agg(
        F.coalesce(F.sum(read_decimal("sales_units")), F.lit(0)).alias("units"),
        (F.count_if(F.col("price_substate_id") == PROMOTED) * 2 >= F.count("*")).alias("promoted"))

    # Sums of the weeks before and changes stay whole multiples, so that nothing is rounded before the end.
    earlier = Window.partitionBy("pos_site_id", "sku_id").orderBy("week").rangeBetween(-WEEKS_BEFORE, -1)
    compared = (weekly.withColumn("before", F.coalesce(F.sum("units").over(earlier), F.lit(0)).cast("decimal(38,4)"))
                .withColumn("change", (F.col("units") * WEEKS_BEFORE - F.col("before")).cast("decimal(38,4)"))
                .where(F.col("week") >= WEEKS_BEFORE))

    # Controls with an equal or higher mean follow a promoted site in the one order, those with a lower mean in the other.
    same_week = Window.partitionBy("sku_id", "week")
    rising = same_week.orderBy("before", F.desc("promoted"), "pos_site_id").rowsBetween(Window.unboundedPreceding, 0)
    falling = same_week.orderBy(F.desc("before"), "promoted", "pos_site_id").rowsBetween(Window.unboundedPreceding, 0)
    placed = compared.withColumn("places", F.array(*[F.count_if(~F.col("promoted")).over(order) for order in (rising, falling)]))
    controls = placed.where("NOT promoted").select(
        "sku_id", "week", F.posexplode("places").alias("side", "place"), F.col("pos_site_id").alias("control"),
        F.col("before").alias("control_before"), F.col("change").alias("control_change"))
    wanted = (placed.where("promoted").select("*", F.posexplode("places").alias("side", "passed"))
              .withColumn("place", F.explode(F.sequence(F.col("passed") + 1, F.col("passed") + CONTROLS))))
    candidate = F.struct(F.abs(F.col("control_before") - F.col("before")), "control", F.col("control_change").alias("change"))
    found = (wanted.join(controls, ["sku_id", "week", "side", "place"], "left")
             .groupBy("pos_site_id", "sku_id", "week_start_id", "units", "before", "change")
             .agg(F.slice(F.array_sort(F.collect_list(F.when(F.col("control").isNotNull(), candidate))), 1, CONTROLS).alias("nearest")))

    n = F.size("nearest")
    others = F.aggregate("nearest", F.lit(0).cast("decimal(38,4)"), lambda total, x: (total + x["change"]).cast("decimal(38,4)"))
    weeks_compared = F.when(n > 0, n * WEEKS_BEFORE)
    return found.select("pos_site_id", "sku_id", "week_start_id", F.col("units").cast("double").alias("units"),
                        (F.col("before").cast("double") / WEEKS_BEFORE).alias("units_before"), n.alias("controls"),
                        (others.cast("double") / weeks_compared).alias("control_change"),
                        ((F.col("change") * n - others).cast("double") / weeks_compared).alias("uplift"))


# Ranks every site without promotion by its distance from each promoted one.
PROMOTION_UPLIFT_SQL = f"""
WITH k AS (SELECT week_start_id, row_number() OVER (ORDER BY week_start_id) AS n FROM (SELECT DISTINCT week_start_id FROM fiscal_days)),
s AS (SELECT l.pos_site_id, l.sku_id, k.week_start_id, k.n, COALESCE(SUM({sql_read_decimal('l.sales_units')}), 0) AS u,
             2 * COUNT(*) FILTER (WHERE l.price_substate_id = 'PR') >= COUNT(*) AS promoted
      FROM pos_lines l JOIN fiscal_days d ON l.fscldt_id = d.fscldt_id JOIN k ON k.week_start_id = d.week_start_id
      WHERE lower(trim(l.type)) = 'sale' AND l.sku_id IS NOT NULL AND l.pos_site_id IS NOT NULL GROUP BY ALL),
b AS (SELECT s.pos_site_id, s.sku_id, s.week_start_id, s.n, s.u, s.promoted, COALESCE(SUM(e.u), 0) AS before
      FROM s LEFT JOIN s e ON e.pos_site_id = s.pos_site_id AND e.sku_id = s.sku_id AND e.n BETWEEN s.n - 8 AND s.n - 1
      WHERE s.n > 8 GROUP BY ALL),
r AS (SELECT p.pos_site_id, p.sku_id, p.n, 8 * c.u - c.before AS change,
             row_number() OVER (PARTITION BY p.pos_site_id, p.sku_id, p.n ORDER BY abs(c.before - p.before), c.pos_site_id) AS i
      FROM b p JOIN b c ON c.sku_id = p.sku_id AND c.n = p.n WHERE p.promoted AND NOT c.promoted),
m AS (SELECT pos_site_id, sku_id, n, COUNT(*) AS controls, SUM(change) AS change FROM r WHERE i <= 5 GROUP BY ALL)
SELECT b.pos_site_id, b.sku_id, b.week_start_id, CAST(b.u AS DOUBLE) AS units, CAST(b.before AS DOUBLE) / 8 AS units_before,
       CAST(COALESCE(m.controls, 0) AS INTEGER) AS controls, CAST(m.change AS DOUBLE) / (8 * m.controls) AS control_change,
       CAST(m.controls * (8 * b.u - b.before) - m.change AS DOUBLE) / (8 * m.controls) AS uplift
FROM b LEFT JOIN m ON m.pos_site_id = b.pos_site_id AND m.sku_id = b.sku_id AND m.n = b.n WHERE b.promoted
"""
