"""The input tables, stored as one Parquet dataset per table in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Tables the jobs read: point-of-sale lines, delivered file lines, product
# hierarchy, average unit costs and the fiscal calendar.
TABLE_NAMES = ["pos_lines", "landing_lines", "product_hier", "unit_costs", "fiscal_days"]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder/name.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
