"""Cheap estimates with stated error bounds: distinct counts, quantiles, heavy hitters, samples.

All estimators here are mergeable sketches or per-row samples evaluated inside
Spark aggregations, so memory per group is bounded by the sketch size rather
than by the number of rows in the group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal
from tillroll.operators.lookups import with_calendar, with_sku_attributes
from tillroll.operators.sales import TOTAL_TYPE, is_sale

# HyperLogLog sketch size as log2 of its buckets: 2^14 buckets give about 0.8%
# relative standard error, so a 5% bound holds with a wide margin. Small groups
# stay in the sketch's exact list mode and use little memory.
DISTINCT_LG_K = 14

# Relative rank accuracy of the quantile summaries: errors of at most n / 10000.
QUANTILE_ACCURACY = 10_000


def approx_distinct_orders(lines: DataFrame, fiscal_days: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct orders per site and fiscal week, from one HyperLogLog sketch per group."""
    x = with_calendar(lines, fiscal_days, "week_start_id")
    sketch = F.hll_sketch_agg(F.concat(F.lit("o"), "order_id"), lg_k)   # the sketch skips empty text
    return (x.groupBy("pos_site_id", "week_start_id")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("orders_estimate")))


# Exact distinct counts the estimates are checked against.
EXACT_DISTINCT_ORDERS_SQL = """
SELECT l.pos_site_id, c.week_start_id, CAST(COUNT(DISTINCT l.order_id) AS DOUBLE) AS orders_estimate
FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id GROUP BY 1, 2
"""


def order_sketches(lines: DataFrame, fiscal_days: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """``pos_site_id, week_start_id, orders``: a sketch of each site's orders of each fiscal week, to be stored.

    Sketches of later deliveries are simply appended: an order in several of them counts once.
    """
    sketch = F.hll_sketch_agg(F.concat(F.lit("o"), "order_id"), lg_k)   # the sketch skips empty text
    return with_calendar(lines, fiscal_days, "week_start_id").groupBy("pos_site_id", "week_start_id").agg(sketch.alias("orders"))


def orders_of_last_weeks(sketches: DataFrame, spans: list[int]) -> DataFrame:
    """Estimated distinct orders per site in the last ``weeks`` weeks, for each number of weeks in ``spans``.

    Reads stored ``order_sketches`` only, never the lines. Weeks count back from the latest one
    of all sites. Orders cannot be added up over weeks, as returns and late lines carry an order into others.
    """
    week = F.to_date("week_start_id", "yyyyMMdd")
    latest = sketches.agg(F.max(week)).first()[0]
    back = F.datediff(F.lit(latest).cast("date"), week)
    covering = F.filter(F.array(*map(F.lit, spans)), lambda n: back < n * 7)
    return (sketches.select("pos_site_id", "orders", F.explode(covering).alias("weeks")).groupBy("pos_site_id", "weeks")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("orders")).cast("double").alias("orders_estimate")))


# Exact counts for the last 4, 13 and 52 weeks, which the estimates are checked against.
EXACT_ORDERS_OF_LAST_WEEKS_SQL = """
WITH x AS (SELECT l.pos_site_id, l.order_id, strptime(c.week_start_id, '%Y%m%d') AS week
           FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id)
SELECT pos_site_id, weeks, COUNT(DISTINCT order_id) AS orders FROM x, (SELECT unnest([4, 13, 52]) AS weeks)
WHERE date_diff('day', week, (SELECT MAX(week) FROM x)) < weeks * 7 GROUP BY 1, 2
"""


def sale_baskets(lines: DataFrame) -> DataFrame:
    """One row per sale basket (non-NULL order_id): its site and summed sales value."""
    sales = lines.filter(is_sale() & F.col("order_id").isNotNull())
    return sales.groupBy("order_id").agg(
        F.min("pos_site_id").alias("pos_site_id"),
        F.coalesce(F.sum(read_decimal("sales_dollars")), F.lit(0)).cast(TOTAL_TYPE).alias("basket_value"))


def approx_basket_value_quantiles(lines: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Baskets per site and estimated 50th, 90th and 99th percentile basket value."""
    q = F.percentile_approx(F.col("basket_value").cast("double"), [0.5, 0.9, 0.99], accuracy)
    agg = sale_baskets(lines).groupBy("pos_site_id").agg(F.count(F.lit(1)).alias("baskets"), q.alias("_q"))
    return agg.select("pos_site_id", "baskets", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


# Exact basket values per site, the ground truth for the quantile estimates.
EXACT_BASKET_VALUES_SQL = """
WITH b AS (
  SELECT order_id, MIN(pos_site_id) AS pos_site_id,
    CAST(COALESCE(SUM(CASE WHEN regexp_full_match(trim(sales_dollars), '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)([eE][+-]?[0-9]+)?')
                      THEN TRY_CAST(trim(sales_dollars) AS DECIMAL(18,4)) END), 0) AS DOUBLE) AS v
  FROM pos_lines WHERE lower(trim(type)) = 'sale' AND order_id IS NOT NULL GROUP BY order_id)
SELECT pos_site_id, v AS basket_value FROM b
"""

# Items tracked by the frequent-items sketch. Its count error is at most a few
# rows per this many rows, far inside the 0.001 share error allowed.
HEAVY_HITTER_TRACKED = 10_000


def approx_heavy_hitter_skus(lines: DataFrame, min_share: float = 0.01,
                             tracked: int = HEAVY_HITTER_TRACKED) -> DataFrame:
    """SKUs on at least ``min_share`` of all lines, with estimated line shares, in bounded memory.

    A frequent-items sketch keeps at most ``tracked`` SKUs per task and merges
    across tasks; NULL sku_id counts as one of them. An empty table gives no rows. The reporting cut is
    halfway into the allowed error band below ``min_share``, so every SKU at or
    above it is listed and none more than a tenth of it below.
    """
    k = int(1 / (min_share * 0.9)) + 1
    agg = lines.agg(
        F.count(F.lit(1)).alias("n"),
        F.expr(f"approx_top_k(sku_id, {k}, {tracked})").alias("top"))
    cut = min_share * 0.95
    items = agg.select("n", F.explode("top").alias("t")).select(
        F.col("t.item").alias("sku_id"), F.try_divide("t.count", "n").alias("line_share"))
    return items.filter(F.col("line_share") >= cut)


# Exact line share of every SKU value (NULL included), the ground truth for heavy hitters.
EXACT_SKU_LINE_SHARES_SQL = """
SELECT sku_id, COUNT(*) / SUM(COUNT(*)) OVER () AS line_share FROM pos_lines GROUP BY 1
"""


def sampled_sales_estimate(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame,
                           fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Net sales per fiscal year and department estimated from a Bernoulli sample of lines.

    Every group of the full input is listed; ``sampled_lines`` counts its kept
    rows. The sample decision is a seeded per-row draw, so one scan both lists
    the groups and sums the sample.
    """
    x = with_calendar(with_sku_attributes(lines, product_hier, "dept_id"), fiscal_days, "fiscal_year")
    x = x.withColumn("_kept", F.rand(seed) < fraction)
    scale = 1.0 / fraction
    return x.groupBy("fiscal_year", "dept_id").agg(
        F.count_if("_kept").alias("sampled_lines"),
        (F.coalesce(F.sum(F.when(F.col("_kept"), read_decimal("sales_dollars"))), F.lit(0)).cast("double")
         * F.lit(scale)).alias("net_dollars_estimate"))
