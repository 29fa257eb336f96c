"""Market-basket analysis: SKUs bought together.

Baskets are the distinct SKUs of each sale order. Frequent sets are mined with
Spark's FP-growth, which grows conditional pattern trees per item in parallel;
pairs are counted directly.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import is_sale


def sku_baskets(lines: DataFrame) -> DataFrame:
    """One row per sale order with its distinct SKUs as ``items`` (sorted).

    A basket is bounded by the product catalogue, and duplicate SKUs are removed
    within each task before the shuffle.
    """
    sales = lines.filter(is_sale() & F.col("order_id").isNotNull() & F.col("sku_id").isNotNull())
    return (sales.groupBy("order_id")
            .agg(F.array_sort(F.collect_set("sku_id")).alias("items")))


def _mine(baskets: DataFrame, min_count: int, n_baskets: int) -> DataFrame:
    # FP-growth keeps sets seen in at least ceil(min_support * n) baskets; aim the
    # support half a basket below the wanted count so rounding cannot skip it.
    support = (min_count - 0.5) / n_baskets
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(baskets)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))


def _stored_baskets(lines: DataFrame) -> DataFrame:
    # FP-growth passes over the baskets several times; checkpointing them to the
    # shared checkpoint folder builds them once and cuts the lineage back to the lines.
    return sku_baskets(lines).checkpoint()


def frequent_itemsets(lines: DataFrame, min_support: float = 0.002) -> DataFrame:
    """All SKU sets in at least ``ceil(min_support * baskets)`` sale baskets, any size."""
    baskets = _stored_baskets(lines)
    n = baskets.count()
    if n == 0:
        return baskets.select("items", F.lit(0).cast("bigint").alias("orders")).limit(0)
    min_count = max(1, math.ceil(min_support * n - 1e-9))
    return _mine(baskets, min_count, n).filter(F.col("orders") >= min_count)


def sku_affinity_pairs(lines: DataFrame, min_orders: int = 5) -> DataFrame:
    """SKU pairs found together in at least ``min_orders`` sale baskets, with supports and lift.

    SKUs in fewer baskets cannot form such a pair and are dropped first. The others are
    paired by a join on the order, which adaptive execution splits for a very large basket,
    and pairs are counted within each task before they are shuffled.
    """
    sales = lines.filter(is_sale() & F.col("order_id").isNotNull() & F.col("sku_id").isNotNull())
    bought = sales.select("order_id", "sku_id").distinct().checkpoint()
    n = bought.select("order_id").distinct().count()
    singles = bought.groupBy("sku_id").agg(F.count(F.lit(1)).alias("support")).filter(F.col("support") >= min_orders)
    frequent = bought.join(singles, "sku_id")
    a, b = (frequent.select("order_id", F.col("sku_id").alias(f"sku_{x}"), F.col("support").alias(f"support_{x}")) for x in "ab")
    pairs = (a.join(b, "order_id").filter(F.col("sku_a") < F.col("sku_b"))
             .groupBy("sku_a", "sku_b", "support_a", "support_b").agg(F.count(F.lit(1)).alias("orders"))
             .filter(F.col("orders") >= min_orders))
    lift = F.col("orders") * F.lit(float(n)) / (F.col("support_a") * F.col("support_b"))
    return pairs.select("sku_a", "sku_b", "orders", "support_a", "support_b", lift.cast("double").alias("lift"))


SKU_AFFINITY_PAIRS_SQL = """
WITH b AS (SELECT DISTINCT order_id, sku_id FROM pos_lines
           WHERE lower(trim(type)) = 'sale' AND order_id IS NOT NULL AND sku_id IS NOT NULL),
n AS (SELECT COUNT(DISTINCT order_id) AS n FROM b),
s AS (SELECT sku_id, COUNT(*) AS s FROM b GROUP BY 1),
p AS (SELECT x.sku_id AS sku_a, y.sku_id AS sku_b, COUNT(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.sku_id < y.sku_id GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT p.sku_a, p.sku_b, CAST(p.orders AS BIGINT) AS orders, CAST(sa.s AS BIGINT) AS support_a,
       CAST(sb.s AS BIGINT) AS support_b, CAST(p.orders AS DOUBLE) * n.n / (sa.s * sb.s) AS lift
FROM p JOIN s sa ON p.sku_a = sa.sku_id JOIN s sb ON p.sku_b = sb.sku_id, n
"""
