"""Where each SKU stood in the hierarchy over time, and sales by where it stood when it sold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal, sql_read_decimal
from tillroll.operators.lookups import sku_attributes, with_calendar
from tillroll.operators.sales import TOTAL_TYPE
from tillroll.plans.versions import APPLIED, VersionedStore

HISTORY = "product_history"
HISTORY_SCHEMA = "sku_id string, valid_from string, valid_to string, dept_id string"


class ProductHistory:
    """Periods of each SKU's department, built from one hierarchy delivery after another.

    Periods that have ended lie in one part per delivery and are never written again; only
    the periods still running are. A delivery and its periods are published together,
    so a stopped run can be repeated, and a delivery not later than the last one applied is passed over.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.store = VersionedStore(spark, root)
        self.schema = spark.createDataFrame([], HISTORY_SCHEMA).schema

    def apply(self, product_hier: DataFrame, valid_from: str) -> None:
        """Take in the hierarchy that holds from ``valid_from`` (``yyyyMMdd``) on.

        A SKU's department is the single distinct one among its rows, else NULL. SKUs that
        the delivery doesn't have keep theirs.
        """
        now = self.store.snapshot()
        if max(now.tables.get(APPLIED, {"": ""})) >= valid_from:
            return
        running = now.table(HISTORY, self.schema, ["running"])
        delivered = sku_attributes(product_hier, "dept_id").select(F.col("sku_id").alias("new_sku"), F.col("dept_id").alias("new_dept"))
        both = running.join(delivered, F.col("sku_id") == F.col("new_sku"), "full")
        moved = F.col("new_sku").isNotNull() & (F.col("sku_id").isNull() | ~F.col("dept_id").eqNullSafe(F.col("new_dept")))
        opened = both.where(moved).select(F.col("new_sku").alias("sku_id"), F.lit(valid_from).alias("valid_from"),
                                          F.lit(None).cast("string").alias("valid_to"), F.col("new_dept").alias("dept_id"))
        ended = both.where(moved & F.col("sku_id").isNotNull()).select("sku_id", "valid_from", F.lit(valid_from).alias("valid_to"), "dept_id")
        parts = {"running": self.store.new_folder(HISTORY), f"ended {valid_from}": self.store.new_folder(HISTORY)}
        both.where(~moved).select(*self.schema.names).union(opened).write.parquet(parts["running"])
        ended.write.parquet(parts[f"ended {valid_from}"])
        self.store.publish({HISTORY: parts, APPLIED: {valid_from: ""}}, now)

    def periods(self) -> DataFrame:
        """``sku_id, valid_from, valid_to, dept_id``; ``valid_to`` is exclusive, and NULL for the period still running."""
        return self.store.snapshot().table(HISTORY, self.schema)


def sales_by_period(periods: DataFrame, lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """The periods with the number of ``lines`` sold in them and their ``net_dollars``.

    Lines without a fiscal date of the calendar are left out. They are summed per SKU
    and date first, so a SKU meets its periods with a row per day at most.
    """
    days = (with_calendar(lines, fiscal_days, "week_start_id").groupBy(F.col("sku_id").alias("sold_sku"), "fscldt_id")
            .agg(F.count("*").alias("day_lines"), F.sum(read_decimal("sales_dollars")).alias("day_dollars")))
    within = ((F.col("sku_id") == F.col("sold_sku")) & (F.col("fscldt_id") >= F.col("valid_from"))
              & (F.col("valid_to").isNull() | (F.col("fscldt_id") < F.col("valid_to"))))
    return periods.join(days, within, "left").groupBy(*periods.columns).agg(
        F.coalesce(F.sum("day_lines"), F.lit(0)).alias("lines"), F.coalesce(F.sum("day_dollars"), F.lit(0)).cast(TOTAL_TYPE).alias("net_dollars"))


# Sales by period, from a table ``deliveries`` with the rows of all hierarchies and the date each holds from.
SALES_BY_PERIOD_SQL = f"""
WITH d AS (SELECT sku_id, valid_from, CASE WHEN COUNT(DISTINCT dept_id) = 1 THEN MIN(dept_id) END AS dept_id
           FROM deliveries WHERE sku_id IS NOT NULL GROUP BY 1, 2),
c AS (SELECT *, lag(valid_from) OVER w IS NULL OR dept_id IS DISTINCT FROM lag(dept_id) OVER w AS opens FROM d
      WINDOW w AS (PARTITION BY sku_id ORDER BY valid_from)),
p AS (SELECT sku_id, valid_from, lead(valid_from) OVER (PARTITION BY sku_id ORDER BY valid_from) AS valid_to, dept_id FROM c WHERE opens),
l AS (SELECT sku_id, fscldt_id, {sql_read_decimal("sales_dollars")} AS dollars FROM pos_lines SEMI JOIN fiscal_days USING (fscldt_id))
SELECT p.*, COUNT(l.sku_id) AS lines, CAST(COALESCE(SUM(l.dollars), 0) AS DECIMAL(28,4)) AS net_dollars
FROM p LEFT JOIN l ON p.sku_id = l.sku_id AND l.fscldt_id >= p.valid_from AND (p.valid_to IS NULL OR l.fscldt_id < p.valid_to)
GROUP BY ALL
"""
