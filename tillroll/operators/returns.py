"""Matching return lines to the sale lines they reverse.

A return references its sale by ``original_order_id`` (exact) and
``original_line_id`` (trimmed text of the sale's line number). Sale lines are
first reduced to one row per (order_id, line number) with the earliest fiscal
date, so the join to returns is on a unique key and never multiplies returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import read_decimal, sql_read_decimal, trimmed
from tillroll.operators.deliveries import TRANSACTIONS_UPSERT_SQL, parts_for, transactions_upsert
from tillroll.operators.lookups import sku_attributes, with_calendar
from tillroll.operators.sales import TOTAL_TYPE, is_return, is_sale

MATCH_COLUMNS = ["order_id", "line_id", "sku_id", "fscldt_id", "original_order_id", "original_line_id"]


def _sale_keys(lines: DataFrame) -> DataFrame:
    return (lines.filter(is_sale() & F.col("order_id").isNotNull() & F.col("line_id").isNotNull())
            .groupBy(F.col("order_id").alias("_s_order"), F.col("line_id").cast("string").alias("_s_line"))
            .agg(F.min("fscldt_id").alias("sale_fscldt_id")))


def _returns_joined(lines: DataFrame, how: str) -> DataFrame:
    returns = lines.filter(is_return()).withColumn("_ref_line", trimmed("original_line_id"))
    sales = _sale_keys(lines)
    cond = (returns["original_order_id"] == sales["_s_order"]) & (returns["_ref_line"] == sales["_s_line"])
    return returns.join(sales, cond, how)


def return_matching(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Each return line with whether its sale is found, the sale's fiscal date and the days between."""
    x = _returns_joined(lines, "left")
    cal = fiscal_days.select("fscldt_id", "cal_date")
    ret_cal = cal.select(F.col("fscldt_id").alias("_r_id"), F.col("cal_date").alias("_r_date"))
    sale_cal = cal.select(F.col("fscldt_id").alias("_sl_id"), F.col("cal_date").alias("_sl_date"))
    x = (x.join(ret_cal, x["fscldt_id"] == ret_cal["_r_id"], "left")
         .join(sale_cal, x["sale_fscldt_id"] == sale_cal["_sl_id"], "left"))
    return x.select(*MATCH_COLUMNS, F.col("_s_order").isNotNull().alias("matched"), "sale_fscldt_id",
                    F.datediff("_r_date", "_sl_date").alias("days_to_return"))


_SQL_SALES = """
  SELECT order_id AS s_order, CAST(line_id AS VARCHAR) AS s_line, MIN(fscldt_id) AS sale_fscldt_id
  FROM pos_lines WHERE lower(trim(type)) = 'sale' AND order_id IS NOT NULL AND line_id IS NOT NULL
  GROUP BY 1, 2"""

RETURN_MATCHING_SQL = f"""
WITH s AS ({_SQL_SALES})
SELECT r.order_id, r.line_id, r.sku_id, r.fscldt_id, r.original_order_id, r.original_line_id,
       s.s_order IS NOT NULL AS matched, s.sale_fscldt_id,
       CAST(date_diff('day', cs.cal_date, cr.cal_date) AS INTEGER) AS days_to_return
FROM pos_lines r
LEFT JOIN s ON r.original_order_id = s.s_order AND trim(r.original_line_id) = s.s_line
LEFT JOIN fiscal_days cr ON r.fscldt_id = cr.fscldt_id
LEFT JOIN fiscal_days cs ON s.sale_fscldt_id = cs.fscldt_id
WHERE lower(trim(r.type)) = 'return'
"""


def unmatched_returns(lines: DataFrame) -> DataFrame:
    """Return lines whose referenced sale is not in the data (NULL or blank references included)."""
    return _returns_joined(lines, "left_anti").drop("_ref_line")


UNMATCHED_RETURNS_SQL = f"""
WITH s AS ({_SQL_SALES})
SELECT r.* FROM pos_lines r
WHERE lower(trim(r.type)) = 'return'
  AND NOT EXISTS (SELECT 1 FROM s WHERE r.original_order_id = s.s_order AND trim(r.original_line_id) = s.s_line)
"""


def return_lag_distribution(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """How many return lines come back after each number of days from their sale."""
    return (return_matching(lines, fiscal_days).filter(F.col("days_to_return").isNotNull())
            .groupBy("days_to_return").agg(F.count(F.lit(1)).alias("returns")))


RETURN_LAG_DISTRIBUTION_SQL = f"""
SELECT days_to_return, CAST(COUNT(*) AS BIGINT) AS returns FROM ({RETURN_MATCHING_SQL})
WHERE days_to_return IS NOT NULL GROUP BY 1
"""


def return_rate_by_category(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Units returned as a share of units sold, per fiscal year and category."""
    x = (lines.filter(is_sale() | is_return())
         .join(sku_attributes(product_hier, "cat_id"), "sku_id", "left"))
    x = with_calendar(x, fiscal_days, "fiscal_year").withColumn("_u", read_decimal("sales_units"))
    agg = x.groupBy("fiscal_year", "cat_id").agg(
        F.coalesce(F.sum(F.when(is_sale(), F.col("_u"))), F.lit(0)).cast(TOTAL_TYPE).alias("sold_units"),
        F.coalesce(F.sum(F.when(is_return(), -F.col("_u"))), F.lit(0)).cast(TOTAL_TYPE).alias("returned_units"))
    rate = F.when(F.col("sold_units") != 0,
                  F.col("returned_units").cast("double") / F.col("sold_units").cast("double"))
    return agg.withColumn("return_rate", rate)


RETURN_RATE_BY_CATEGORY_SQL = f"""
WITH a AS (SELECT sku_id, CASE WHEN COUNT(DISTINCT cat_id) = 1 THEN MIN(cat_id) END AS cat_id
           FROM product_hier WHERE sku_id IS NOT NULL GROUP BY sku_id),
x AS (
  SELECT c.fiscal_year, a.cat_id, lower(trim(l.type)) AS t, {sql_read_decimal('l.sales_units')} AS u
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id LEFT JOIN a ON l.sku_id = a.sku_id
  WHERE lower(trim(l.type)) IN ('sale', 'return')),
g AS (
  SELECT fiscal_year, cat_id,
    CAST(COALESCE(SUM(u) FILTER (WHERE t = 'sale'), 0) AS DECIMAL(28,4)) AS sold_units,
    CAST(COALESCE(SUM(-u) FILTER (WHERE t = 'return'), 0) AS DECIMAL(28,4)) AS returned_units
  FROM x GROUP BY 1, 2)
SELECT *, CASE WHEN sold_units <> 0 THEN CAST(returned_units AS DOUBLE) / CAST(sold_units AS DOUBLE) END AS return_rate
FROM g
"""


def refund_reconciliation(lines: DataFrame) -> DataFrame:
    """Every returned sale line beside the sum of its returns, marked when more came back than was sold.

    Works on the current row of each order line, so redeliveries count once. Sales are grouped under
    their own order line and returns under the one they refer to, so all rows are read and merged once.
    """
    returned = is_return() & (trimmed("original_order_id") != "") & (trimmed("original_line_id") != "")
    units, dollars = read_decimal("sales_units"), read_decimal("sales_dollars")
    sale = F.struct("line_id", "sku_id", units.alias("sold_units"), dollars.alias("sold_dollars"))
    grouped = (transactions_upsert(lines, parts_for(lines)).where(is_sale() | returned)
               .groupBy(F.when(is_sale(), F.col("order_id")).otherwise(F.col("original_order_id")).alias("order_id"),
                        F.when(is_sale(), F.col("line_id").cast("string")).otherwise(trimmed("original_line_id")).alias("line"))
               .agg(F.max(F.when(is_sale(), sale)).alias("sale"), F.count_if(is_return()).alias("returns"),
                    *[F.coalesce(F.sum(F.when(is_return(), -x)), F.lit(0)).cast(TOTAL_TYPE).alias(name)
                      for x, name in ((units, "returned_units"), (dollars, "refunded_dollars"))])
               .where("sale IS NOT NULL AND returns > 0").select("order_id", "sale.*", "returns", "returned_units", "refunded_dollars"))
    more = [F.coalesce(F.col(a) > F.col(b), F.lit(False)) for a, b in (("returned_units", "sold_units"), ("refunded_dollars", "sold_dollars"))]
    return grouped.withColumn("over_refunded", more[0] | more[1])


REFUND_RECONCILIATION_SQL = f"""
WITH u AS (SELECT *, lower(trim(type)) AS t, {sql_read_decimal('sales_units')} AS n, {sql_read_decimal('sales_dollars')} AS v
           FROM ({TRANSACTIONS_UPSERT_SQL})),
g AS (SELECT s.order_id, s.line_id, s.sku_id, s.n AS sold_units, s.v AS sold_dollars, CAST(COUNT(*) AS BIGINT) AS returns,
             CAST(COALESCE(SUM(-r.n), 0) AS DECIMAL(28,4)) AS returned_units, CAST(COALESCE(SUM(-r.v), 0) AS DECIMAL(28,4)) AS refunded_dollars
      FROM u s JOIN u r ON r.original_order_id = s.order_id AND trim(r.original_line_id) = CAST(s.line_id AS VARCHAR)
      WHERE s.t = 'sale' AND r.t = 'return' AND trim(r.original_order_id) <> '' GROUP BY ALL)
SELECT *, COALESCE(returned_units > sold_units, FALSE) OR COALESCE(refunded_dollars > sold_dollars, FALSE) AS over_refunded FROM g
"""


UNUSUAL_SCORE = 3.5
_SPREAD = 1.4826   # makes the median distance comparable to a standard deviation


def unusual_refunds(lines: DataFrame) -> DataFrame:
    """Refunds far above what is usual at their site, with the usual refund there and how far above it they are.

    Works on the current row of every order line, so redelivered rows count once. The
    logarithms of a site's refunds are compared with their median, in units of their median
    distance from it, which a few very large refunds can't shift. Sites where that distance
    is 0 have no unusual refunds. A NULL site is a site of its own.

    Medians are taken over the counts of equal refunds, so a busy site is a list of amounts and not of rows.
    """
    refund = (-read_decimal("sales_dollars")).cast("decimal(18,4)")
    refunds = (transactions_upsert(lines, parts_for(lines)).where(is_return()).select("order_id", "line_id", "pos_site_id", "sku_id", refund.alias("refund"))
               .where("refund > 0").withColumn("size", F.log(F.col("refund").cast("double"))))
    amounts = refunds.groupBy("pos_site_id", "size").agg(F.count("*").alias("times"))
    middles = amounts.groupBy(F.col("pos_site_id").alias("m_site")).agg(F.percentile("size", 0.5, F.col("times")).alias("middle"))
    away = amounts.join(middles, F.col("pos_site_id").eqNullSafe(F.col("m_site"))).withColumn("away", F.abs(F.col("size") - F.col("middle")))
    usual = (away.groupBy(F.col("pos_site_id").alias("u_site"), "middle")
             .agg((_SPREAD * F.percentile("away", 0.5, F.col("times"))).alias("spread")).where("spread > 0"))
    scored = refunds.join(usual, F.col("pos_site_id").eqNullSafe(F.col("u_site")))
    return (scored.withColumn("score", (F.col("size") - F.col("middle")) / F.col("spread")).where(F.col("score") > UNUSUAL_SCORE)
            .select("order_id", "line_id", "pos_site_id", "sku_id", "refund", F.exp("middle").alias("usual_refund"), "score"))


UNUSUAL_REFUNDS_SQL = f"""
WITH r AS (SELECT order_id, line_id, pos_site_id, sku_id, CAST(-({sql_read_decimal("sales_dollars")}) AS DECIMAL(18,4)) AS refund
           FROM ({TRANSACTIONS_UPSERT_SQL}) WHERE lower(trim(type)) = 'return'),
p AS (SELECT *, ln(CAST(refund AS DOUBLE)) AS size FROM r WHERE refund > 0),
m AS (SELECT pos_site_id, median(size) AS middle FROM p GROUP BY 1),
s AS (SELECT p.*, m.middle FROM p JOIN m ON p.pos_site_id IS NOT DISTINCT FROM m.pos_site_id),
d AS (SELECT pos_site_id, {_SPREAD} * median(abs(size - middle)) AS spread FROM s GROUP BY 1)
SELECT order_id, line_id, s.pos_site_id, sku_id, refund, exp(middle) AS usual_refund, (size - middle) / spread AS score
FROM s JOIN d ON s.pos_site_id IS NOT DISTINCT FROM d.pos_site_id WHERE spread > 0 AND (size - middle) / spread > {UNUSUAL_SCORE}
"""
