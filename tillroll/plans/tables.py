"""Table and folder sinks: full refresh, write-once, strict create and exports.

Writes bind by column name order of the target, never by chance: every insert
selects the target's columns in table order first.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillroll.operators.sales import SALES_ROLLUP_SQL


def ensure_database(spark: SparkSession, database: str) -> None:
    """Create the namespace if it is absent."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")


def ensure_table(spark: SparkSession, table: str, schema: StructType) -> None:
    """Create an empty Parquet table with ``schema`` if it is absent; an existing table is left as it is."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, schema=schema, source="parquet")


def append(df: DataFrame, table: str) -> None:
    """Append rows to an existing table, columns matched by name."""
    cols = df.sparkSession.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=False)


def _location(spark: SparkSession, table: str) -> str:
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table}").where("col_name = 'Location'").first()["data_type"].rstrip("/")


def full_refresh(df: DataFrame, table: str) -> None:
    """Create the unpartitioned table if absent, then replace its whole content with ``df``.

    The new rows are written beside the old ones first, and the table is pointed to them when
    they are complete. Readers see the old content until then, also after a refresh that
    failed. ``df`` may read the table itself. Replaced files stay on disk and may be expired by age.
    """
    spark = df.sparkSession
    ensure_table(spark, table, df.schema)
    columns = [F.col(f"`{c.name}`").cast(c.dataType).alias(c.name) for c in spark.table(table).schema]
    folder = f"{_location(spark, table).rpartition('/')[0]}/{table.rpartition('.')[2]}-{uuid.uuid4().hex}"
    df.select(*columns).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table)


def materialize_once(df: DataFrame, table: str) -> bool:
    """Store ``df`` as a new table unless the table exists; returns whether it was written.

    An existing table is left untouched, even when its source has changed since.
    """
    spark = df.sparkSession
    if spark.catalog.tableExists(table):
        return False
    df.write.mode("ignore").format("parquet").saveAsTable(table)
    return True


def materialize_strict(df: DataFrame, table: str) -> None:
    """Store ``df`` as a new table; raise if the table already exists, leaving it unchanged."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)


def export_partitioned(df: DataFrame, path: str, column: str) -> None:
    """Replace the folder at ``path`` with ``df`` split into one sub-folder per value of ``column``.

    NULL values get their own sub-folder. Rows are first rebalanced by the value, so a small
    sub-folder gets one file and adaptive execution splits a large one over several tasks.
    """
    df.hint("rebalance", column).write.mode("overwrite").partitionBy(column).parquet(path)


def read_partitioned(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read back a partitioned export with its declared schema (partition values stay text)."""
    return spark.read.schema(schema).parquet(path)


def export_delimited(df: DataFrame, path: str) -> None:
    """Replace the folder at ``path`` with '|'-delimited text files, one header line each.

    No quoting and no trimming; NULL is an empty field. Decimal columns are written as text with
    all their scale digits. The format has no way to hold a delimiter, a line break or the control
    characters 1 and 2 inside a value; such a value fails the export.
    """
    def field(name: str) -> Column:
        text = F.coalesce(F.col(name).cast("string"), F.lit(""))
        return F.when(text.rlike(r"[|\r\n\x01\x02]"), F.raise_error(F.concat(
            F.lit(f"{name} holds a character that delimited files cannot carry: "), text))).otherwise(text)

    # One joined value per line, so the writer finds no delimiter or comment sign to quote.
    lines = df.select(F.concat_ws("|", *[field(c) for c in df.columns]).alias("|".join(df.columns)))
    (lines.write.mode("overwrite")
     .option("sep", "\x02").option("comment", "\x01").option("header", True).option("quote", "")
     .option("nullValue", "").option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_delimited(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read '|'-delimited files with a header line back as text columns; empty fields are NULL."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    return (spark.read.schema(schema).option("sep", "|").option("header", True).option("quote", "")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("mode", "FAILFAST").csv(path))


# Transaction lines with their fiscal week, as the weekly partitioned export holds them.
FACT_BY_WEEK_SQL = """
SELECT l.*, c.week_start_id FROM pos_lines l LEFT JOIN fiscal_days c ON l.fscldt_id = c.fscldt_id
"""


def _sql_rollup_text() -> str:
    return ("SELECT pos_site_id, sku_id, fscldt_id, price_substate_id, type, "
            "CAST(total_sales_units AS VARCHAR) AS total_sales_units, "
            "CAST(total_sales_dollars AS VARCHAR) AS total_sales_dollars, "
            "CAST(total_discount_dollars AS VARCHAR) AS total_discount_dollars "
            f"FROM ({SALES_ROLLUP_SQL})")


# The sales rollup as the delimited export writes it: totals as text with four decimals.
ROLLUP_TEXT_SQL = _sql_rollup_text()
