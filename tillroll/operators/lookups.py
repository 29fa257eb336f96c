"""Dimension lookups attached to point-of-sale lines.

The calendar and the SKU attribute tables are one row per key, so joining them to
the lines never multiplies rows. Neither is broadcast by hint: Spark's planner
broadcasts a side whose estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and otherwise shuffles both sides, and
adaptive execution re-checks the real size at run time and splits skewed
partitions. That keeps the broadcast behind a size check with a shuffle join
beyond it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calendar(fiscal_days: DataFrame, *columns: str) -> DataFrame:
    """The fiscal calendar reduced to ``fscldt_id`` and ``columns`` (one row per fscldt_id)."""
    return fiscal_days.select("fscldt_id", *columns)


def with_calendar(lines: DataFrame, fiscal_days: DataFrame, *columns: str, keep_unmatched: bool = False) -> DataFrame:
    """Lines with calendar ``columns`` looked up by exact fscldt_id.

    Lines whose fscldt_id is not in the calendar are dropped, or kept with NULLs
    when ``keep_unmatched``.
    """
    how = "left" if keep_unmatched else "inner"
    return lines.join(calendar(fiscal_days, *columns), "fscldt_id", how)


def sku_attributes(product_hier: DataFrame, *columns: str) -> DataFrame:
    """One row per non-NULL sku_id with, for each column, its single distinct non-NULL value.

    A SKU whose hierarchy rows carry no value, or two different values, gets NULL:
    the hierarchy does not say where it belongs.
    """
    # One distinct non-NULL value exactly when the smallest and greatest agree:
    # a single aggregation, where a distinct count would need two more.
    aggs = [F.when(F.min(c) == F.max(c), F.min(c)).alias(c) for c in columns]
    return product_hier.filter(F.col("sku_id").isNotNull()).groupBy("sku_id").agg(*aggs)


def with_sku_attributes(lines: DataFrame, product_hier: DataFrame, *columns: str) -> DataFrame:
    """Lines with SKU attributes looked up by exact sku_id; unknown or NULL SKUs get NULLs."""
    return lines.join(sku_attributes(product_hier, *columns), "sku_id", "left")
