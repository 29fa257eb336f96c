"""What deliveries changed or left out: restated weeks, missing days and hierarchy changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal, sql_read_decimal
from tillroll.operators.deliveries import TRANSACTIONS_UPSERT_SQL, UPSERT_KEYS, delivered_versions, parts_for
from tillroll.operators.lookups import with_calendar
from tillroll.operators.quality import BLANK_TO_NULL_SQL, blank_to_null
from tillroll.operators.sales import TOTAL_TYPE
from tillroll.schemas import HIERARCHY_COLUMNS, PRODUCT_HIERARCHY
from tillroll.sources.landing import LOAD_PRODUCT_HIERARCHY_SQL, parse_delivered, well_formed

PUBLISHED_AFTER_DAYS = 8


def restated_weekly_sales(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Each site's weekly lines and sales as first published, as known now, and the difference.

    A week is published ``PUBLISHED_AFTER_DAYS`` days after it starts. Each delivery of an order
    line holds until the next one arrives, so it was published with its week exactly when it
    arrived before that time and the next one did not. Deliveries with conflicting rows count
    for nothing while they hold.
    """
    following = Window.partitionBy(*UPSERT_KEYS).orderBy("arrived_at", "src_file")
    versions = (delivered_versions(lines, parts_for(lines)).withColumn("next_at", F.lead("arrived_at").over(following))
                .where("lo <=> hi").select("arrived_at", "next_at", "lo.pos_site_id", "lo.fscldt_id", "lo.sales_dollars"))
    publication = F.date_add(F.to_date("week_start_id", "yyyyMMdd"), PUBLISHED_AFTER_DAYS).cast("timestamp_ntz")
    dated = (with_calendar(versions, fiscal_days, "week_start_id").withColumn("publication", publication)
             .withColumn("current", F.col("next_at").isNull())
             .withColumn("published", F.expr("arrived_at < publication AND (next_at IS NULL OR next_at >= publication)")))

    def dollars(held: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col(held), read_decimal("sales_dollars"))), F.lit(0)).cast(TOTAL_TYPE).alias(f"{held}_dollars")

    return (dated.where("published OR current").groupBy("pos_site_id", "week_start_id")
            .agg(F.count_if("published").alias("published_lines"), dollars("published"),
                 F.count_if("current").alias("current_lines"), dollars("current"))
            .withColumn("restated_dollars", F.col("current_dollars") - F.col("published_dollars")))


# Looks up the rows that were known at every week's publication one by one.
RESTATED_WEEKLY_SALES_SQL = f"""
WITH k AS (SELECT DISTINCT * FROM pos_lines WHERE order_id IS NOT NULL AND line_id IS NOT NULL),
w AS (SELECT DISTINCT k.order_id, k.line_id, d.week_start_id AS week,
             strptime(d.week_start_id, '%Y%m%d') + INTERVAL 8 DAY AS publication
      FROM k JOIN fiscal_days d ON k.fscldt_id = d.fscldt_id),
known AS (SELECT k.*, w.week, rank() OVER (PARTITION BY k.order_id, k.line_id, w.week ORDER BY arrived_at DESC, src_file DESC) AS age
          FROM k JOIN w ON k.order_id = w.order_id AND k.line_id = w.line_id AND k.arrived_at < w.publication),
top AS (SELECT *, COUNT(*) OVER (PARTITION BY order_id, line_id, week) AS tied FROM known WHERE age = 1),
x AS (
  SELECT top.pos_site_id, week, TRUE AS old, {sql_read_decimal('sales_dollars')} AS v
  FROM top JOIN fiscal_days d ON top.fscldt_id = d.fscldt_id AND d.week_start_id = week WHERE tied = 1
  UNION ALL
  SELECT u.pos_site_id, d.week_start_id, FALSE, {sql_read_decimal('sales_dollars')}
  FROM ({TRANSACTIONS_UPSERT_SQL}) u JOIN fiscal_days d ON u.fscldt_id = d.fscldt_id),
g AS (SELECT pos_site_id, week AS week_start_id,
             CAST(COUNT(*) FILTER (WHERE old) AS BIGINT) AS published_lines,
             CAST(COALESCE(SUM(v) FILTER (WHERE old), 0) AS DECIMAL(28,4)) AS published_dollars,
             CAST(COUNT(*) FILTER (WHERE NOT old) AS BIGINT) AS current_lines,
             CAST(COALESCE(SUM(v) FILTER (WHERE NOT old), 0) AS DECIMAL(28,4)) AS current_dollars
      FROM x GROUP BY ALL)
SELECT *, current_dollars - published_dollars AS restated_dollars FROM g
"""


def site_delivery_gaps(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Unbroken runs of calendar days for which a site delivered no line at all.

    A site is watched from its first day with lines to the last day on which any site has some.
    Days are counted along the calendar table, which is gathered in one row to number them.
    """
    in_order = F.array_sort(F.collect_list(F.struct("cal_date", "fscldt_id")))
    days = fiscal_days.agg(in_order.alias("days")).select(F.posexplode("days").alias("n", "day")).select("n", "day.fscldt_id")
    seen = lines.select("pos_site_id", "fscldt_id").distinct().join(days, "fscldt_id").select("pos_site_id", "n")
    last = seen.agg(F.max("n")).scalar()
    next_seen = F.lead("n").over(Window.partitionBy("pos_site_id").orderBy("n"))
    gaps = (seen.where("pos_site_id IS NOT NULL").withColumn("last", last)
            .select("pos_site_id", "last", (F.col("n") + 1).alias("start"), (F.coalesce(next_seen, F.col("last") + 1) - 1).alias("end"))
            .where("start <= end"))
    return (gaps.join(days.select(F.col("n").alias("start"), F.col("fscldt_id").alias("gap_start_id")), "start")
            .join(days.select(F.col("n").alias("end"), F.col("fscldt_id").alias("gap_end_id")), "end")
            .select("pos_site_id", "gap_start_id", "gap_end_id", F.expr("end - start + 1").alias("days"),
                    (F.col("end") == F.col("last")).alias("still_open")))


# Lists every watched day of every site and numbers the runs of days without lines.
SITE_DELIVERY_GAPS_SQL = """
WITH c AS (SELECT fscldt_id, row_number() OVER (ORDER BY cal_date) AS n FROM fiscal_days),
s AS (SELECT DISTINCT l.pos_site_id, c.n FROM pos_lines l JOIN c ON l.fscldt_id = c.fscldt_id),
f AS (SELECT pos_site_id, MIN(n) AS first FROM s WHERE pos_site_id IS NOT NULL GROUP BY 1),
m AS (SELECT f.pos_site_id, c.n, c.fscldt_id FROM f JOIN c ON c.n BETWEEN f.first AND (SELECT MAX(n) FROM s)
      WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.pos_site_id = f.pos_site_id AND s.n = c.n)),
r AS (SELECT *, n - row_number() OVER (PARTITION BY pos_site_id ORDER BY n) AS run FROM m)
SELECT pos_site_id, arg_min(fscldt_id, n) AS gap_start_id, arg_max(fscldt_id, n) AS gap_end_id,
       CAST(COUNT(*) AS INTEGER) AS days, MAX(n) = (SELECT MAX(n) FROM s) AS still_open
FROM r GROUP BY pos_site_id, run
"""


def hierarchy_delivery_changes(landing: DataFrame, product_hier: DataFrame) -> DataFrame:
    """SKUs that a delivered hierarchy adds, changes or contradicts, with the columns that change.

    ``conflicting`` SKUs have several different rows in the delivery or in the loaded hierarchy;
    blanks of the loaded hierarchy count as NULL, as the load reads them.
    """
    def by_sku(rows: DataFrame, name: str) -> DataFrame:
        row = F.struct(*HIERARCHY_COLUMNS)
        return (rows.where("sku_id IS NOT NULL").groupBy("sku_id")
                .agg(F.min(row).alias(name), (F.min(row) != F.max(row)).alias(f"{name}_differs")))

    delivered = well_formed(parse_delivered(landing, PRODUCT_HIERARCHY), PRODUCT_HIERARCHY)
    both = by_sku(delivered, "new").join(by_sku(blank_to_null(product_hier), "old"), "sku_id", "left")
    changed = F.array_compact(F.array(*[F.when(~F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")), F.lit(c)) for c in HIERARCHY_COLUMNS]))
    status = (F.when(F.col("new_differs") | F.coalesce("old_differs", F.lit(False)), "conflicting")
              .when(F.col("old").isNull(), "new").when(F.size(changed) > 0, "changed"))
    return (both.select("sku_id", status.alias("status"), changed.alias("changed")).where("status IS NOT NULL")
            .select("sku_id", "status", F.when(F.col("status") == "changed", F.col("changed")).alias("changed_columns")))


def _sql_hierarchy_delivery_changes() -> str:
    columns = ", ".join(HIERARCHY_COLUMNS)
    changed = ", ".join(f"CASE WHEN d.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in HIERARCHY_COLUMNS)
    return f"""
WITH d AS (SELECT DISTINCT {columns} FROM ({LOAD_PRODUCT_HIERARCHY_SQL}) WHERE sku_id IS NOT NULL),
p AS (SELECT DISTINCT {columns} FROM ({BLANK_TO_NULL_SQL}) WHERE sku_id IS NOT NULL),
x AS (SELECT d.sku_id, p.sku_id AS old_id, list_filter([{changed}], lambda c: c IS NOT NULL) AS changed,
             COUNT(*) OVER (PARTITION BY d.sku_id) AS pairs
      FROM d LEFT JOIN p ON d.sku_id = p.sku_id),
s AS (SELECT DISTINCT sku_id, CASE WHEN pairs > 1 THEN 'conflicting' WHEN old_id IS NULL THEN 'new'
                                   WHEN len(changed) > 0 THEN 'changed' END AS status,
             CASE WHEN pairs = 1 AND old_id IS NOT NULL THEN changed END AS changed_columns FROM x)
SELECT * FROM s WHERE status IS NOT NULL
"""


HIERARCHY_DELIVERY_CHANGES_SQL = _sql_hierarchy_delivery_changes()
