"""Sales rollups and reports over point-of-sale lines.

Measures are read with :func:`tillroll.functions.read_decimal`; blank or
unreadable text is skipped. Every aggregation here is a hash aggregate with a
partial (map-side) step, so a hot site or SKU is combined inside each task
before the shuffle and cannot overload one reducer. Windows run only over
already aggregated rows, partitioned by keys whose row counts are bounded by the
calendar or the site list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillroll.functions.dates import timestamp_text_date, timestamp_text_hour
from tillroll.functions.numbers import (
    is_unreadable_number,
    read_decimal,
    round_measure,
    sql_read_decimal,
    sql_round_measure,
)
from tillroll.functions.text import normalized_type
from tillroll.operators.lookups import with_calendar, with_sku_attributes
from tillroll.schemas import ROLLUP_KEYS

TOTAL_TYPE = DecimalType(28, 4)

_UNITS = sql_read_decimal("sales_units")
_DOLLARS = sql_read_decimal("sales_dollars")
_DISCOUNT = sql_round_measure("discount_dollars")


def _sum0(c: Column) -> Column:
    """Sum of a measure, 0 when nothing is readable."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(TOTAL_TYPE)


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part.cast("double") / whole.cast("double"))


def net_dollars() -> Column:
    return read_decimal("sales_dollars")


def net_units() -> Column:
    return read_decimal("sales_units")


# ---------------------------------------------------------------- flagship rollup

def _readable(name: str) -> Column:
    """The measure, failing the job on text that does not read as a number."""
    return F.when(is_unreadable_number(name), F.raise_error(F.concat(F.lit(f"{name} is not a number: "), F.col(name)))
                  ).otherwise(read_decimal(name))


def sales_rollup(lines: DataFrame, keys: list[str] | None = None, strict: bool = False) -> DataFrame:
    """Units, sales and discounts summed per site, SKU, fiscal date, price state and type.

    Keys compare exactly as stored and NULL keys form their own groups. A total
    is NULL when none of its inputs reads as a number. With ``strict``, text that
    is neither blank nor a number fails the job instead of being skipped.
    """
    keys, measure = keys or ROLLUP_KEYS, _readable if strict else read_decimal
    return lines.groupBy(*keys).agg(
        F.sum(measure("sales_units")).alias("total_sales_units"),
        F.sum(measure("sales_dollars")).alias("total_sales_dollars"),
        F.sum(round_measure("discount_dollars")).alias("total_discount_dollars"),
    )


SALES_ROLLUP_SQL = f"""
SELECT pos_site_id, sku_id, fscldt_id, price_substate_id, type,
       CAST(SUM({_UNITS}) AS DECIMAL(28,4)) AS total_sales_units,
       CAST(SUM({_DOLLARS}) AS DECIMAL(28,4)) AS total_sales_dollars,
       CAST(SUM({_DISCOUNT}) AS DECIMAL(28,4)) AS total_discount_dollars
FROM pos_lines
GROUP BY pos_site_id, sku_id, fscldt_id, price_substate_id, type
"""


def unreadable_measures(lines: DataFrame) -> list[str]:
    """The text measures of which some value is neither blank nor a number."""
    names = ["sales_units", "sales_dollars"]
    found = lines.agg(*[F.count_if(is_unreadable_number(c)).alias(c) for c in names]).first()
    return [c for c in names if found[c]]


# How many lines of the table ``{lines}`` have such a value.
UNREADABLE_MEASURES_SQL = (
    f"SELECT COUNT(*) FROM {{lines}} WHERE (trim(sales_units) <> '' AND ({_UNITS}) IS NULL) "
    f"OR (trim(sales_dollars) <> '' AND ({_DOLLARS}) IS NULL)")


def weekly_sales(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """The sales rollup at fiscal-week grain; lines with an unknown fiscal date fall in the NULL week."""
    weeks = with_calendar(lines, fiscal_days, "week_start_id", keep_unmatched=True)
    out = sales_rollup(weeks, ["pos_site_id", "sku_id", "week_start_id", "price_substate_id", "type"])
    return out


WEEKLY_SALES_SQL = f"""
SELECT l.pos_site_id, l.sku_id, c.week_start_id, l.price_substate_id, l.type,
       CAST(SUM({_UNITS}) AS DECIMAL(28,4)) AS total_sales_units,
       CAST(SUM({_DOLLARS}) AS DECIMAL(28,4)) AS total_sales_dollars,
       CAST(SUM({_DISCOUNT}) AS DECIMAL(28,4)) AS total_discount_dollars
FROM pos_lines l LEFT JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
GROUP BY l.pos_site_id, l.sku_id, c.week_start_id, l.price_substate_id, l.type
"""


def weekly_sales_without_calendar(lines: DataFrame, date_format: str = "yyyyMMdd") -> DataFrame:
    """The sales rollup per calendar week, where no fiscal calendar is loaded.

    ``week_start`` is the Monday on or before the date that ``fscldt_id`` spells in
    ``date_format``; text that is not exactly such a date falls in the NULL week.
    """
    date = F.try_to_date("fscldt_id", date_format)
    week = F.when(F.date_format(date, date_format) == F.col("fscldt_id"), F.trunc(date, "week"))
    return sales_rollup(lines.withColumn("week_start", week), ["pos_site_id", "sku_id", "week_start", "price_substate_id", "type"])


WEEKLY_SALES_WITHOUT_CALENDAR_SQL = f"""
SELECT pos_site_id, sku_id,
       CASE WHEN regexp_full_match(fscldt_id, '[0-9]{{8}}')
            THEN CAST(date_trunc('week', try_strptime(fscldt_id, '%Y%m%d')) AS DATE) END AS week_start,
       price_substate_id, type,
       CAST(SUM({_UNITS}) AS DECIMAL(28,4)) AS total_sales_units,
       CAST(SUM({_DOLLARS}) AS DECIMAL(28,4)) AS total_sales_dollars,
       CAST(SUM({_DISCOUNT}) AS DECIMAL(28,4)) AS total_discount_dollars
FROM pos_lines
GROUP BY ALL
"""


def typed_measures(lines: DataFrame) -> DataFrame:
    """Every line with its measures as DECIMAL(18,4), and flags for text that did not read."""
    cols = []
    for c in lines.columns:
        if c in ("sales_units", "sales_dollars"):
            cols.append(read_decimal(c).alias(c))
        elif c == "discount_dollars":
            cols.append(round_measure(c).alias(c))
        else:
            cols.append(F.col(c))
    cols.append((~is_unreadable_number("sales_units")).alias("units_ok"))
    cols.append((~is_unreadable_number("sales_dollars")).alias("dollars_ok"))
    return lines.select(*cols)


TYPED_MEASURES_SQL = f"""
SELECT order_id, line_id, type, dt, pos_site_id, sku_id, fscldt_id, price_substate_id,
       {_UNITS} AS sales_units, {_DOLLARS} AS sales_dollars, {_DISCOUNT} AS discount_dollars,
       original_order_id, original_line_id, src_file, arrived_at,
       NOT (sales_units IS NOT NULL AND trim(sales_units) <> '' AND {_UNITS} IS NULL) AS units_ok,
       NOT (sales_dollars IS NOT NULL AND trim(sales_dollars) <> '' AND {_DOLLARS} IS NULL) AS dollars_ok
FROM pos_lines
"""

# ---------------------------------------------------------------- by calendar day and hour

_SQL_DT_OK = ("(regexp_full_match(dt, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') "
              "AND try_strptime(dt, '%Y-%m-%d %H:%M:%S') IS NOT NULL)")


def daily_site_sales(lines: DataFrame) -> DataFrame:
    """Orders, lines, net units and net sales per site and calendar day of the transaction time."""
    dated = lines.withColumn("sale_date", timestamp_text_date("dt")).filter(F.col("sale_date").isNotNull())
    return dated.groupBy("pos_site_id", "sale_date").agg(
        F.count_distinct("order_id").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        _sum0(net_units()).alias("net_units"),
        _sum0(net_dollars()).alias("net_dollars"),
    )


DAILY_SITE_SALES_SQL = f"""
SELECT pos_site_id, CAST(substr(dt, 1, 10) AS DATE) AS sale_date,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM({_UNITS}), 0) AS DECIMAL(28,4)) AS net_units,
       CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
FROM pos_lines WHERE {_SQL_DT_OK}
GROUP BY 1, 2
"""


def hourly_sales_profile(lines: DataFrame) -> DataFrame:
    """Lines and net sales by weekday (1 = Sunday) and hour of the transaction time as written."""
    dated = (lines.withColumn("_d", timestamp_text_date("dt"))
             .filter(F.col("_d").isNotNull())
             .select(F.dayofweek("_d").alias("day_of_week"), timestamp_text_hour("dt").alias("hour"),
                     "sales_dollars"))
    return dated.groupBy("day_of_week", "hour").agg(
        F.count(F.lit(1)).alias("lines"), _sum0(net_dollars()).alias("net_dollars"))


HOURLY_SALES_PROFILE_SQL = f"""
SELECT CAST(dayofweek(CAST(substr(dt, 1, 10) AS DATE)) + 1 AS INTEGER) AS day_of_week,
       CAST(substr(dt, 12, 2) AS INTEGER) AS hour,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
FROM pos_lines WHERE {_SQL_DT_OK}
GROUP BY 1, 2
"""

# ---------------------------------------------------------------- shares and mixes


def markdown_share(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Net sales per fiscal period and price state, with each state's share of the period."""
    cal = with_calendar(lines, fiscal_days, "fiscal_year", "fiscal_period")
    agg = cal.groupBy("fiscal_year", "fiscal_period", "price_substate_id").agg(
        _sum0(net_dollars()).alias("net_dollars"))
    period = Window.partitionBy("fiscal_year", "fiscal_period")
    return agg.withColumn("share", _share(F.col("net_dollars"), F.sum("net_dollars").over(period)))


MARKDOWN_SHARE_SQL = f"""
WITH a AS (
  SELECT c.fiscal_year, c.fiscal_period, l.price_substate_id,
         CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(net_dollars) OVER (PARTITION BY fiscal_year, fiscal_period) <> 0
          THEN CAST(net_dollars AS DOUBLE) / CAST(SUM(net_dollars) OVER (PARTITION BY fiscal_year, fiscal_period) AS DOUBLE)
          END AS share
FROM a
"""

_SQL_SKU_ATTR = """
  SELECT sku_id, CASE WHEN COUNT(DISTINCT {c}) = 1 THEN MIN({c}) END AS {c}
  FROM product_hier WHERE sku_id IS NOT NULL GROUP BY sku_id"""


def dept_share_of_site_sales(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Each department's net sales per site and fiscal year, and its share of the site's year."""
    x = with_calendar(with_sku_attributes(lines, product_hier, "dept_id"), fiscal_days, "fiscal_year")
    agg = x.groupBy("pos_site_id", "fiscal_year", "dept_id").agg(_sum0(net_dollars()).alias("net_dollars"))
    site_year = Window.partitionBy("pos_site_id", "fiscal_year")
    return agg.withColumn("share", _share(F.col("net_dollars"), F.sum("net_dollars").over(site_year)))


DEPT_SHARE_OF_SITE_SALES_SQL = f"""
WITH d AS ({_SQL_SKU_ATTR.format(c='dept_id')}),
a AS (
  SELECT l.pos_site_id, c.fiscal_year, d.dept_id,
         CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
  LEFT JOIN d ON l.sku_id = d.sku_id
  GROUP BY 1, 2, 3)
SELECT *, CASE WHEN SUM(net_dollars) OVER w <> 0
          THEN CAST(net_dollars AS DOUBLE) / CAST(SUM(net_dollars) OVER w AS DOUBLE) END AS share
FROM a WINDOW w AS (PARTITION BY pos_site_id, fiscal_year)
"""


def sales_by_department_week(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Lines, net units and net sales per fiscal year, fiscal week and department."""
    x = with_calendar(with_sku_attributes(lines, product_hier, "dept_id"), fiscal_days,
                      "fiscal_year", "fiscal_week")
    return x.groupBy("fiscal_year", "fiscal_week", "dept_id").agg(
        F.count(F.lit(1)).alias("lines"), _sum0(net_units()).alias("net_units"),
        _sum0(net_dollars()).alias("net_dollars"))


SALES_BY_DEPARTMENT_WEEK_SQL = f"""
WITH d AS ({_SQL_SKU_ATTR.format(c='dept_id')})
SELECT c.fiscal_year, c.fiscal_week, d.dept_id, CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM({_UNITS}), 0) AS DECIMAL(28,4)) AS net_units,
       CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
LEFT JOIN d ON l.sku_id = d.sku_id
GROUP BY 1, 2, 3
"""


def sales_hierarchy_rollup(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Net sales per fiscal year at total, department, category and subcategory level (ROLLUP)."""
    x = with_calendar(with_sku_attributes(lines, product_hier, "dept_id", "cat_id", "subcat_id"),
                      fiscal_days, "fiscal_year")
    levels = ["fiscal_year", "dept_id", "cat_id", "subcat_id"]
    # Sum to the finest level first: the rollup copies its input once per level.
    finest = x.groupBy(*levels).agg(F.sum(net_dollars()).alias("_net"))
    agg = finest.rollup(*levels).agg(
        _sum0(F.col("_net")).alias("net_dollars"),
        F.grouping("fiscal_year").alias("_gy"), F.grouping("dept_id").alias("_gd"),
        F.grouping("cat_id").alias("_gc"), F.grouping("subcat_id").alias("_gs"))
    level = (F.when(F.col("_gd") == 1, F.lit("total"))
             .when(F.col("_gc") == 1, F.lit("department"))
             .when(F.col("_gs") == 1, F.lit("category"))
             .otherwise(F.lit("subcategory")))
    return (agg.filter(F.col("_gy") == 0)
            .select("fiscal_year", level.alias("level"), "dept_id", "cat_id", "subcat_id", "net_dollars"))


SALES_HIERARCHY_ROLLUP_SQL = f"""
WITH a AS (
  SELECT sku_id,
         CASE WHEN COUNT(DISTINCT dept_id) = 1 THEN MIN(dept_id) END AS dept_id,
         CASE WHEN COUNT(DISTINCT cat_id) = 1 THEN MIN(cat_id) END AS cat_id,
         CASE WHEN COUNT(DISTINCT subcat_id) = 1 THEN MIN(subcat_id) END AS subcat_id
  FROM product_hier WHERE sku_id IS NOT NULL GROUP BY sku_id),
x AS (
  SELECT c.fiscal_year, a.dept_id, a.cat_id, a.subcat_id, {_DOLLARS} AS d
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id LEFT JOIN a ON l.sku_id = a.sku_id)
SELECT fiscal_year, 'total' AS level, NULL::VARCHAR AS dept_id, NULL::VARCHAR AS cat_id, NULL::VARCHAR AS subcat_id,
       CAST(COALESCE(SUM(d), 0) AS DECIMAL(28,4)) AS net_dollars FROM x GROUP BY 1
UNION ALL
SELECT fiscal_year, 'department', dept_id, NULL, NULL, CAST(COALESCE(SUM(d), 0) AS DECIMAL(28,4)) FROM x GROUP BY 1, 3
UNION ALL
SELECT fiscal_year, 'category', dept_id, cat_id, NULL, CAST(COALESCE(SUM(d), 0) AS DECIMAL(28,4)) FROM x GROUP BY 1, 3, 4
UNION ALL
SELECT fiscal_year, 'subcategory', dept_id, cat_id, subcat_id, CAST(COALESCE(SUM(d), 0) AS DECIMAL(28,4)) FROM x GROUP BY 1, 3, 4, 5
"""


def site_dept_week_cube(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Lines and net sales for every subset of (site, department, fiscal week) (CUBE).

    rolled_up has bit 4 for site, 2 for department and 1 for week when that
    column is rolled up; a real NULL value keeps its bit clear.
    """
    x = with_calendar(with_sku_attributes(lines, product_hier, "dept_id"), fiscal_days, "week_start_id")
    levels = ["pos_site_id", "dept_id", "week_start_id"]
    # Sum to the finest level first: the cube copies its input eight times.
    finest = x.groupBy(*levels).agg(F.count(F.lit(1)).alias("_lines"), F.sum(net_dollars()).alias("_net"))
    return (finest.cube(*levels)
            .agg(F.grouping_id().cast("int").alias("rolled_up"),
                 F.sum("_lines").alias("lines"), _sum0(F.col("_net")).alias("net_dollars"))
            .select("pos_site_id", "dept_id", "week_start_id", "rolled_up", "lines", "net_dollars"))


SITE_DEPT_WEEK_CUBE_SQL = f"""
WITH d AS ({_SQL_SKU_ATTR.format(c='dept_id')})
SELECT l.pos_site_id, d.dept_id, c.week_start_id,
       CAST(GROUPING(l.pos_site_id) * 4 + GROUPING(d.dept_id) * 2 + GROUPING(c.week_start_id) AS INTEGER) AS rolled_up,
       CAST(COUNT(*) AS BIGINT) AS lines,
       CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
LEFT JOIN d ON l.sku_id = d.sku_id
GROUP BY CUBE (l.pos_site_id, d.dept_id, c.week_start_id)
"""

# ---------------------------------------------------------------- running totals and comparisons


def running_sales_to_date(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Daily net sales per site with fiscal period-to-date and year-to-date running totals."""
    x = with_calendar(lines, fiscal_days, "fiscal_year", "fiscal_period")
    days = x.groupBy("pos_site_id", "fscldt_id", "fiscal_year", "fiscal_period").agg(
        _sum0(net_dollars()).alias("day_dollars"))
    to_date = Window.unboundedPreceding, Window.currentRow
    period = Window.partitionBy("pos_site_id", "fiscal_year", "fiscal_period").orderBy("fscldt_id") \
        .rowsBetween(*to_date)
    year = Window.partitionBy("pos_site_id", "fiscal_year").orderBy("fscldt_id").rowsBetween(*to_date)
    return days.select("pos_site_id", "fscldt_id", "fiscal_year", "fiscal_period", "day_dollars",
                       F.sum("day_dollars").over(period).cast("decimal(38,4)").alias("period_to_date"),
                       F.sum("day_dollars").over(year).cast("decimal(38,4)").alias("year_to_date"))


RUNNING_SALES_TO_DATE_SQL = f"""
WITH d AS (
  SELECT l.pos_site_id, l.fscldt_id, c.fiscal_year, c.fiscal_period,
         CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS day_dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
  GROUP BY 1, 2, 3, 4)
SELECT *,
  CAST(SUM(day_dollars) OVER (PARTITION BY pos_site_id, fiscal_year, fiscal_period ORDER BY fscldt_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS period_to_date,
  CAST(SUM(day_dollars) OVER (PARTITION BY pos_site_id, fiscal_year ORDER BY fscldt_id
       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,4)) AS year_to_date
FROM d
"""


def week_over_week_change(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Each department's weekly net sales beside the week starting 7 days earlier, and the change."""
    x = with_calendar(with_sku_attributes(lines, product_hier, "dept_id"), fiscal_days, "week_start_id")
    weeks = x.groupBy("dept_id", "week_start_id").agg(_sum0(net_dollars()).alias("net_dollars"))
    prev = weeks.select(
        F.col("dept_id").alias("p_dept_id"),
        F.date_format(F.date_add(F.to_date("week_start_id", "yyyyMMdd"), 7), "yyyyMMdd").alias("p_week"),
        F.col("net_dollars").alias("prev_dollars"))
    joined = weeks.join(prev, weeks["dept_id"].eqNullSafe(prev["p_dept_id"])
                        & (weeks["week_start_id"] == prev["p_week"]), "left")
    return joined.select("dept_id", "week_start_id", "net_dollars", "prev_dollars",
                         (F.col("net_dollars") - F.col("prev_dollars")).alias("change"))


WEEK_OVER_WEEK_CHANGE_SQL = f"""
WITH d AS ({_SQL_SKU_ATTR.format(c='dept_id')}),
w AS (
  SELECT d.dept_id, c.week_start_id, CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id LEFT JOIN d ON l.sku_id = d.sku_id
  GROUP BY 1, 2)
SELECT a.dept_id, a.week_start_id, a.net_dollars, b.net_dollars AS prev_dollars,
       CAST(a.net_dollars - b.net_dollars AS DECIMAL(29,4)) AS change
FROM w a LEFT JOIN w b ON a.dept_id IS NOT DISTINCT FROM b.dept_id
  AND strftime(strptime(a.week_start_id, '%Y%m%d') - INTERVAL 7 DAY, '%Y%m%d') = b.week_start_id
"""


def yoy_comparable_weeks(lines: DataFrame, fiscal_days: DataFrame, year: int = 2024) -> DataFrame:
    """Each site's net sales per fiscal week of ``year`` beside the same week of the year before.

    Only weeks 1 to 52 compare, since a 53-week year has no match for week 53.
    Columns are named ``sales_<year>`` and ``sales_<year - 1>``.
    """
    base = year - 1
    x = (with_calendar(lines, fiscal_days, "fiscal_year", "fiscal_week")
         .filter(F.col("fiscal_year").isin(year, base) & F.col("fiscal_week").between(1, 52))
         .withColumn("_d", net_dollars()))

    def year_total(y: int) -> Column:
        in_year = F.col("fiscal_year") == y
        return F.when(F.count_if(in_year) > 0,
                      F.coalesce(F.sum(F.when(in_year, F.col("_d"))), F.lit(0))).cast(TOTAL_TYPE)

    cur, prev = f"sales_{year}", f"sales_{base}"
    agg = x.groupBy("pos_site_id", "fiscal_week").agg(year_total(year).alias(cur), year_total(base).alias(prev))
    growth = F.when(F.col(prev) != 0, (F.col(cur) - F.col(prev)).cast("double") / F.col(prev).cast("double"))
    return agg.withColumn("growth", growth)


YOY_COMPARABLE_WEEKS_SQL = f"""
WITH x AS (
  SELECT l.pos_site_id, c.fiscal_week, c.fiscal_year, {_DOLLARS} AS d
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
  WHERE c.fiscal_year IN (2023, 2024) AND c.fiscal_week BETWEEN 1 AND 52),
a AS (
  SELECT pos_site_id, fiscal_week,
    CAST(CASE WHEN COUNT(*) FILTER (WHERE fiscal_year = 2024) > 0
         THEN COALESCE(SUM(d) FILTER (WHERE fiscal_year = 2024), 0) END AS DECIMAL(28,4)) AS sales_2024,
    CAST(CASE WHEN COUNT(*) FILTER (WHERE fiscal_year = 2023) > 0
         THEN COALESCE(SUM(d) FILTER (WHERE fiscal_year = 2023), 0) END AS DECIMAL(28,4)) AS sales_2023
  FROM x GROUP BY 1, 2)
SELECT *, CASE WHEN sales_2023 <> 0
  THEN CAST(sales_2024 - sales_2023 AS DOUBLE) / CAST(sales_2023 AS DOUBLE) END AS growth
FROM a
"""

# ---------------------------------------------------------------- rankings


def top_skus_per_department(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame,
                            top: int = 10) -> DataFrame:
    """The ``top`` SKUs by net sales per department and fiscal year (ties by sku_id).

    The rank filter sits right on the window, so Spark limits each department's
    rows before the window sort.
    """
    x = with_calendar(with_sku_attributes(lines.filter(F.col("sku_id").isNotNull()), product_hier, "dept_id"),
                      fiscal_days, "fiscal_year").filter(F.col("dept_id").isNotNull())
    agg = x.groupBy("fiscal_year", "dept_id", "sku_id").agg(_sum0(net_dollars()).alias("net_dollars"))
    order = Window.partitionBy("fiscal_year", "dept_id").orderBy(F.col("net_dollars").desc(), F.col("sku_id"))
    return (agg.withColumn("rank", F.row_number().over(order))
            .filter(F.col("rank") <= top)
            .select("fiscal_year", "dept_id", "rank", "sku_id", "net_dollars"))


TOP_SKUS_PER_DEPARTMENT_SQL = f"""
WITH d AS ({_SQL_SKU_ATTR.format(c='dept_id')}),
a AS (
  SELECT c.fiscal_year, d.dept_id, l.sku_id, CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id JOIN d ON l.sku_id = d.sku_id
  WHERE d.dept_id IS NOT NULL
  GROUP BY 1, 2, 3),
r AS (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY fiscal_year, dept_id ORDER BY net_dollars DESC, sku_id) AS INTEGER) AS rank FROM a)
SELECT fiscal_year, dept_id, rank, sku_id, net_dollars FROM r WHERE rank <= 10
"""


def site_sales_rank(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Sites ranked by net sales within each fiscal week (dense rank, highest first)."""
    x = with_calendar(lines.filter(F.col("pos_site_id").isNotNull()), fiscal_days, "week_start_id")
    agg = x.groupBy("week_start_id", "pos_site_id").agg(_sum0(net_dollars()).alias("net_dollars"))
    order = Window.partitionBy("week_start_id").orderBy(F.col("net_dollars").desc())
    return agg.withColumn("rank", F.dense_rank().over(order))


SITE_SALES_RANK_SQL = f"""
WITH a AS (
  SELECT c.week_start_id, l.pos_site_id, CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
  WHERE l.pos_site_id IS NOT NULL GROUP BY 1, 2)
SELECT *, CAST(DENSE_RANK() OVER (PARTITION BY week_start_id ORDER BY net_dollars DESC) AS INTEGER) AS rank FROM a
"""

# ---------------------------------------------------------------- baskets and SKU activity

_SALE = "lower(trim(type)) = 'sale'"


def is_sale() -> Column:
    return normalized_type() == "sale"


def is_return() -> Column:
    return normalized_type() == "return"


def basket_metrics(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Orders, lines and sales of sale baskets per site and fiscal week, with per-basket averages."""
    sales = lines.filter(is_sale() & F.col("order_id").isNotNull())
    x = with_calendar(sales, fiscal_days, "week_start_id")
    agg = x.groupBy("pos_site_id", "week_start_id").agg(
        F.count_distinct("order_id").alias("orders"), F.count(F.lit(1)).alias("lines"),
        _sum0(net_dollars()).alias("dollars"))
    return agg.select("pos_site_id", "week_start_id", "orders", "lines", "dollars",
                      (F.col("dollars").cast("double") / F.col("orders")).alias("avg_basket_dollars"),
                      (F.col("lines") / F.col("orders")).cast("double").alias("avg_basket_lines"))


BASKET_METRICS_SQL = f"""
WITH a AS (
  SELECT l.pos_site_id, c.week_start_id, CAST(COUNT(DISTINCT l.order_id) AS BIGINT) AS orders,
         CAST(COUNT(*) AS BIGINT) AS lines, CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
  WHERE {_SALE} AND l.order_id IS NOT NULL
  GROUP BY 1, 2)
SELECT *, CAST(dollars AS DOUBLE) / orders AS avg_basket_dollars, CAST(lines AS DOUBLE) / orders AS avg_basket_lines
FROM a
"""


def sku_sales_lifecycle(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """First and last fiscal date each SKU sold, and its count of sale lines."""
    sales = lines.filter(is_sale() & F.col("sku_id").isNotNull())
    x = sales.join(fiscal_days.select("fscldt_id"), "fscldt_id", "left_semi")
    return x.groupBy("sku_id").agg(F.min("fscldt_id").alias("first_fscldt_id"),
                                   F.max("fscldt_id").alias("last_fscldt_id"),
                                   F.count(F.lit(1)).alias("sale_lines"))


SKU_SALES_LIFECYCLE_SQL = f"""
SELECT l.sku_id, MIN(l.fscldt_id) AS first_fscldt_id, MAX(l.fscldt_id) AS last_fscldt_id,
       CAST(COUNT(*) AS BIGINT) AS sale_lines
FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
WHERE {_SALE} AND l.sku_id IS NOT NULL
GROUP BY 1
"""


def inactive_skus(product_hier: DataFrame, lines: DataFrame) -> DataFrame:
    """Hierarchy SKUs that appear on no transaction line (exact comparison)."""
    sold = lines.select("sku_id").filter(F.col("sku_id").isNotNull()).distinct()
    return (product_hier.select("sku_id").filter(F.col("sku_id").isNotNull()).distinct()
            .join(sold, "sku_id", "left_anti"))


INACTIVE_SKUS_SQL = """
SELECT DISTINCT sku_id FROM product_hier h
WHERE sku_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM pos_lines l WHERE l.sku_id = h.sku_id)
"""

# ---------------------------------------------------------------- arrivals


def late_arrivals(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """How many rows, and from how many files, arrive each number of days after their business date."""
    x = with_calendar(lines, fiscal_days, "cal_date")
    lag = F.datediff(F.to_date("arrived_at"), F.col("cal_date")).alias("lag_days")
    return (x.select(lag, "src_file").groupBy("lag_days")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("src_file").alias("files")))


LATE_ARRIVALS_SQL = """
SELECT CAST(date_diff('day', c.cal_date, CAST(l.arrived_at AS DATE)) AS INTEGER) AS lag_days,
       CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(DISTINCT l.src_file) AS BIGINT) AS files
FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
GROUP BY 1
"""


def file_freshness(lines: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Per delivered file: rows, span of known fiscal dates carried, first and last arrival."""
    x = with_calendar(lines, fiscal_days, "cal_date", keep_unmatched=True)
    known = F.when(F.col("cal_date").isNotNull(), F.col("fscldt_id"))
    return x.groupBy("src_file").agg(
        F.count(F.lit(1)).alias("rows"), F.min(known).alias("min_fscldt_id"), F.max(known).alias("max_fscldt_id"),
        F.min("arrived_at").alias("first_arrived_at"), F.max("arrived_at").alias("last_arrived_at"))


FILE_FRESHNESS_SQL = """
SELECT l.src_file, CAST(COUNT(*) AS BIGINT) AS rows,
       MIN(c.fscldt_id) AS min_fscldt_id, MAX(c.fscldt_id) AS max_fscldt_id,
       MIN(l.arrived_at) AS first_arrived_at, MAX(l.arrived_at) AS last_arrived_at
FROM pos_lines l LEFT JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
GROUP BY 1
"""

# ---------------------------------------------------------------- discounts and assortment classes


def discount_depth_by_department(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame) -> DataFrame:
    """Discounts given as a share of gross sales per fiscal period, department and price state.

    Gross sales are net sales plus discounts. Lines without a known fiscal date
    are left out; returns count with their negative amounts.
    """
    x = with_calendar(with_sku_attributes(lines, product_hier, "dept_id"), fiscal_days,
                      "fiscal_year", "fiscal_period")
    agg = x.groupBy("fiscal_year", "fiscal_period", "dept_id", "price_substate_id").agg(
        F.count(F.lit(1)).alias("lines"),
        _sum0(net_dollars()).alias("net_dollars"),
        _sum0(round_measure("discount_dollars")).alias("discount_dollars"))
    gross = F.col("net_dollars") + F.col("discount_dollars")
    return agg.withColumn("discount_rate", _share(F.col("discount_dollars"), gross))


DISCOUNT_DEPTH_BY_DEPARTMENT_SQL = f"""
WITH d AS ({_SQL_SKU_ATTR.format(c='dept_id')}),
a AS (
  SELECT c.fiscal_year, c.fiscal_period, d.dept_id, l.price_substate_id, CAST(COUNT(*) AS BIGINT) AS lines,
         CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars,
         CAST(COALESCE(SUM({_DISCOUNT}), 0) AS DECIMAL(28,4)) AS discount_dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id LEFT JOIN d ON l.sku_id = d.sku_id
  GROUP BY 1, 2, 3, 4)
SELECT *, CASE WHEN net_dollars + discount_dollars <> 0
  THEN CAST(discount_dollars AS DOUBLE) / CAST(net_dollars + discount_dollars AS DOUBLE) END AS discount_rate
FROM a
"""

# Cumulative shares of a department's sales that bound the A and B classes.
ABC_LIMITS = (0.80, 0.95)


def abc_classification(lines: DataFrame, product_hier: DataFrame, fiscal_days: DataFrame,
                       limits: tuple[float, float] = ABC_LIMITS) -> DataFrame:
    """Pareto classes of SKUs by net sales within each department and fiscal year.

    SKUs are ordered by net sales, highest first (ties by sku_id). A SKU with
    positive sales is 'A' when the SKUs before it hold less than the first limit
    of the department's positive sales, 'B' when they hold less than the second,
    and 'C' otherwise; SKUs without positive sales are 'C'. SKUs without a
    department are left out. The window runs per department over SKU totals.
    """
    x = with_calendar(with_sku_attributes(lines.filter(F.col("sku_id").isNotNull()), product_hier, "dept_id"),
                      fiscal_days, "fiscal_year").filter(F.col("dept_id").isNotNull())
    skus = x.groupBy("fiscal_year", "dept_id", "sku_id").agg(_sum0(net_dollars()).alias("net_dollars"))
    positive = F.when(F.col("net_dollars") > 0, F.col("net_dollars")).otherwise(F.lit(0))
    dept = Window.partitionBy("fiscal_year", "dept_id")
    ordered = dept.orderBy(F.col("net_dollars").desc(), F.col("sku_id")) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    y = (skus.withColumn("_p", positive)
         .withColumn("_total", F.sum("_p").over(dept))
         .withColumn("_run", F.sum("_p").over(ordered)))
    # A department without positive sales has a total of zero and so no shares.
    before = F.try_divide((F.col("_run") - F.col("_p")).cast("double"), F.col("_total").cast("double"))
    is_pos = F.col("net_dollars") > 0
    klass = (F.when(is_pos & (before < limits[0]), F.lit("A"))
             .when(is_pos & (before < limits[1]), F.lit("B"))
             .otherwise(F.lit("C")))
    cum = F.when(is_pos, F.try_divide(F.col("_run").cast("double"), F.col("_total").cast("double")))
    return y.select("fiscal_year", "dept_id", "sku_id", "net_dollars", cum.alias("cumulative_share"),
                    klass.alias("abc_class"))


ABC_CLASSIFICATION_SQL = f"""
WITH d AS ({_SQL_SKU_ATTR.format(c='dept_id')}),
s AS (
  SELECT c.fiscal_year, d.dept_id, l.sku_id, CAST(COALESCE(SUM({_DOLLARS}), 0) AS DECIMAL(28,4)) AS net_dollars
  FROM pos_lines l JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id JOIN d ON l.sku_id = d.sku_id
  WHERE d.dept_id IS NOT NULL GROUP BY 1, 2, 3),
y AS (
  SELECT *, CASE WHEN net_dollars > 0 THEN net_dollars ELSE 0 END AS p FROM s),
z AS (
  SELECT *, SUM(p) OVER (PARTITION BY fiscal_year, dept_id) AS total,
         SUM(p) OVER (PARTITION BY fiscal_year, dept_id ORDER BY net_dollars DESC, sku_id
                      ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
  FROM y)
SELECT fiscal_year, dept_id, sku_id, net_dollars,
  CASE WHEN net_dollars > 0 THEN CAST(run AS DOUBLE) / CAST(total AS DOUBLE) END AS cumulative_share,
  CASE WHEN net_dollars > 0 AND CAST(run - p AS DOUBLE) / CAST(total AS DOUBLE) < 0.80 THEN 'A'
       WHEN net_dollars > 0 AND CAST(run - p AS DOUBLE) / CAST(total AS DOUBLE) < 0.95 THEN 'B'
       ELSE 'C' END AS abc_class
FROM z
"""
