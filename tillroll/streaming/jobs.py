"""Streaming rollup, daily close, dedup, upsert, quality monitor and file ingest.

Outputs are folders. Sinks written from ``foreachBatch`` put each micro-batch
in its own ``batch_id=<n>`` partition with dynamic partition overwrite, so a
batch replayed after a failure replaces its own earlier output and nothing else.
Readers combine the batches into the current result.

Sinks read their batch from the source each time they use it, and only the columns they need.
A cached batch takes many times the room of its Parquet files, and one task would hold a whole
input split of it.
"""

from __future__ import annotations

import contextlib
import datetime
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tillroll.functions.numbers import is_unreadable_number, read_decimal, sql_read_decimal
from tillroll.operators.sales import TOTAL_TYPE
from tillroll.plans.batches import UpsertTarget, ensure_folder, read_batches, write_batch
from tillroll.plans.loading import QUARANTINE_SCHEMA, raw_schema
from tillroll.plans.versions import StoredRollup
from tillroll.schemas import (
    LANDING_SCHEMA,
    POS_LINE_COLUMNS,
    POS_LINES_SCHEMA,
    TRANSACTION_COLUMNS,
    TRANSACTIONS,
)
from tillroll.sources.landing import parse_delivered, well_formed


def pos_line_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Point-of-sale rows arriving as Parquet files in ``path``, taken in file arrival order."""
    return (spark.readStream.schema(POS_LINES_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


def landing_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Delivered file lines arriving as Parquet files in ``path``; each delivered file lands whole."""
    return (spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
            .parquet(path))


# ---------------------------------------------------------------- sales rollup kept current

def start_sales_rollup(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Keep the sales rollup in ``output`` current: each batch is added to the months its rows fall in.

    Nothing is kept in memory between batches, and a row for an old fiscal date still
    counts in its old group. A batch that is repeated after a stop counts once; ``output`` and
    ``checkpoint`` belong together.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        rollup = StoredRollup(batch.sparkSession, output)
        if int(rollup.applied().get("stream", -1)) < batch_id:
            rollup.add(batch, {"stream": str(batch_id)})

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def current_sales_rollup(spark: SparkSession, output: str) -> DataFrame:
    """The rollup of all batches so far."""
    return StoredRollup(spark, output).rows()


# ---------------------------------------------------------------- daily site sales closed after a lateness

DAILY_SCHEMA = StructType([StructField("pos_site_id", StringType(), True),
                           StructField("business_day", DateType(), True),
                           StructField("lines", LongType(), True),
                           StructField("net_dollars", DecimalType(28, 4), True)])
# Sums of days still open lie in one folder per month, so that closing a day opens few files.
_OPEN_SCHEMA = StructType([*DAILY_SCHEMA.fields, StructField("business_month", DateType(), True)])
_CLOCK_SCHEMA = StructType([StructField("arrived_at", TimestampNTZType(), True)])


def _last_closed_day(clock: datetime.datetime, lateness_days: int) -> datetime.date:
    """The latest business day whose close time is not after ``clock``."""
    return (clock - datetime.timedelta(days=lateness_days + 1)).date()


def _open_days(spark: SparkSession, output: str, after: datetime.date | None, until: datetime.date | None) -> DataFrame:
    """The batches' sums of the business days after ``after`` and up to ``until``; None sets no bound."""
    parts = read_batches(spark, f"{output}/open", _OPEN_SCHEMA)
    if after is not None:
        parts = parts.where((F.col("business_month") >= F.lit(after.replace(day=1))) & (F.col("business_day") > F.lit(after)))
    if until is not None:
        parts = parts.where((F.col("business_month") <= F.lit(until.replace(day=1))) & (F.col("business_day") <= F.lit(until)))
    return parts


def _site_days(parts: DataFrame) -> DataFrame:
    return parts.groupBy("pos_site_id", "business_day").agg(
        F.sum("lines").alias("lines"), F.sum("net_dollars").cast(TOTAL_TYPE).alias("net_dollars"))


def start_daily_site_sales(lines: DataFrame, fiscal_days: DataFrame, output: str, checkpoint: str,
                           lateness_days: int = 3) -> StreamingQuery:
    """Close each site's business day once arrivals pass its start plus ``lateness_days + 1`` days.

    Rows must stream in arrival order; the latest arrival is the clock. A row is on time when
    it arrives before its day closes. Each batch adds its on-time rows' sums per site and day
    to ``output``/open, then writes the days that its arrivals close to ``output``/closed,
    reading only those days' months. Late rows and rows without a known business day go to
    ``output``/late.
    """
    days = fiscal_days.select("fscldt_id", F.col("cal_date").alias("business_day"))
    spark = lines.sparkSession
    for name, schema in (("open", _OPEN_SCHEMA), ("closed", DAILY_SCHEMA), ("late", POS_LINES_SCHEMA),
                         ("clock", _CLOCK_SCHEMA)):
        ensure_folder(spark, f"{output}/{name}", schema)

    def sink(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        before = _clock(session, output, batch_id - 1)
        clock = max((t for t in (before, batch.agg(F.max("arrived_at")).first()[0]) if t is not None), default=None)
        dated = batch.join(days, "fscldt_id", "left")
        on_time = F.col("arrived_at") < F.date_add("business_day", lateness_days + 1).cast("timestamp_ntz")
        closed = None if before is None else _last_closed_day(before, lateness_days)
        if closed is not None:
            on_time = on_time & (F.col("business_day") > F.lit(closed))
        on_time = F.coalesce(on_time, F.lit(False))
        write_batch(dated.where(~on_time).select(*POS_LINE_COLUMNS), f"{output}/late", batch_id)
        sums = dated.where(on_time).groupBy("pos_site_id", "business_day").agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum(read_decimal("sales_dollars")), F.lit(0)).cast(TOTAL_TYPE).alias("net_dollars"))
        write_batch(sums.withColumn("business_month", F.trunc("business_day", "month")).hint("rebalance", "business_month"),
                    f"{output}/open", batch_id, ["business_month"])
        if clock is not None:
            parts = _open_days(session, output, closed, _last_closed_day(clock, lateness_days)).where(F.col("batch_id") <= batch_id)
            write_batch(_site_days(parts), f"{output}/closed", batch_id)
        write_batch(session.createDataFrame([(clock,)], _CLOCK_SCHEMA), f"{output}/clock", batch_id)

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def _clock(spark: SparkSession, output: str, batch_id: int | None = None) -> datetime.datetime | None:
    """The latest arrival up to ``batch_id`` (default: so far)."""
    clocks = read_batches(spark, f"{output}/clock", _CLOCK_SCHEMA)
    if batch_id is not None:
        clocks = clocks.where(F.col("batch_id") == batch_id)
    return clocks.agg(F.max("arrived_at")).first()[0]


def closed_days(spark: SparkSession, output: str) -> DataFrame:
    """Days closed so far, one row per site and day."""
    return read_batches(spark, f"{output}/closed", DAILY_SCHEMA).drop("batch_id")


def late_rows(spark: SparkSession, output: str) -> DataFrame:
    """Rows that arrived after their day closed, or have no known business day."""
    return read_batches(spark, f"{output}/late", POS_LINES_SCHEMA).drop("batch_id")


def all_days(spark: SparkSession, output: str, lateness_days: int = 3) -> DataFrame:
    """The closed days and those still open, for when the input has ended."""
    clock = _clock(spark, output)
    still_open = _open_days(spark, output, None if clock is None else _last_closed_day(clock, lateness_days), None)
    return closed_days(spark, output).unionByName(_site_days(still_open))


# ---------------------------------------------------------------- dedup as rows stream in

_STATE_STORE = "spark.sql.streaming.stateStore"
_ON_DISK = {f"{_STATE_STORE}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
            f"{_STATE_STORE}.rocksdb.changelogCheckpointing.enabled": "true",
            f"{_STATE_STORE}.rocksdb.boundedMemoryUsage": "true"}


@contextlib.contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state on disk; a query takes over the session's settings when it starts."""
    added = [name for name in _ON_DISK if spark.conf.get(name, None) is None]
    for name in added:
        spark.conf.set(name, _ON_DISK[name])
    try:
        yield
    finally:
        for name in added:
            spark.conf.unset(name)


def start_dedup(lines: DataFrame, output: str, checkpoint: str) -> StreamingQuery:
    """Pass each distinct business row on once, with its first arrival.

    Spark's state holds the business rows seen (13 columns, NULLs and NaNs equal), so a batch
    costs as much as its own rows, whatever came before. State grows with the distinct rows, so
    it is kept on disk by Spark's RocksDB provider, unless the session names another one in
    ``spark.sql.streaming.stateStore.providerClass``. Rows must stream in arrival order.
    """
    ensure_folder(lines.sparkSession, output, POS_LINES_SCHEMA)
    # The timestamp is the same for all rows of a batch, and for that batch when it is repeated.
    seen = (lines.withColumn("_batch_time", F.current_timestamp()).groupBy(*TRANSACTION_COLUMNS)
            .agg(F.min(F.struct("arrived_at", "src_file")).alias("_first"),
                 F.min("_batch_time").alias("_since"), F.max("_batch_time").alias("_until")))

    def sink(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.where("_since = _until").select(*TRANSACTION_COLUMNS, "_first.src_file", "_first.arrived_at")
        write_batch(fresh, output, batch_id)

    with _state_on_disk(lines.sparkSession):
        return (seen.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                .foreachBatch(sink).start())


def deduplicated_rows(spark: SparkSession, output: str) -> DataFrame:
    """Rows passed on so far."""
    return read_batches(spark, output, POS_LINES_SCHEMA).select(*POS_LINE_COLUMNS)


# ---------------------------------------------------------------- upsert as rows stream in

def start_transactions_upsert(lines: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Merge streaming rows into the :class:`~tillroll.plans.batches.UpsertTarget` in folder ``target``.

    Rows with a NULL key are set aside there. A replayed batch changes nothing.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        UpsertTarget(batch.sparkSession, target).merge(batch, batch_id)

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


# ---------------------------------------------------------------- quality of arriving rows

MONITOR_SCHEMA = StructType([StructField("arrival_date", DateType(), True),
                             *[StructField(c, LongType(), True)
                               for c in ("rows", "null_sku", "orphan_sku", "bad_dollars", "distinct_rows")]])


def start_quality_monitor(lines: DataFrame, product_hier: DataFrame, metrics: str, seen: str,
                          checkpoint: str) -> StreamingQuery:
    """Count quality problems of arriving rows per arrival date, batch by batch.

    Each batch writes per-date counts of rows, NULL SKUs, SKUs unknown to the
    hierarchy, unreadable sales_dollars and rows not seen before. Identical rows
    always share their arrival date, so a batch compares only with earlier rows
    of its own arrival dates: digests of the rows seen are stored sorted by arrival
    date, and the batch's date range prunes their Parquet row groups.
    """
    spark = lines.sparkSession
    seen_schema = StructType([StructField("arrival_date", DateType()), StructField("digest", StringType())])
    ensure_folder(spark, seen, seen_schema)
    # Adding 0 makes -0.0 and 0.0 the same text; the time is cast because JSON would cut its microseconds.
    values = {"discount_dollars": F.col("discount_dollars") + F.lit(0.0), "arrived_at": F.col("arrived_at").cast("string")}
    digest = F.sha2(F.to_json(F.struct(*[values.get(c, F.col(c)).alias(c) for c in POS_LINE_COLUMNS])), 256)
    skus = product_hier.select(F.col("sku_id").alias("_known")).filter(F.col("_known").isNotNull()).distinct()

    def sink(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("arrival_date", F.to_date("arrived_at"))
        first_day, last_day = b.agg(F.min("arrival_date"), F.max("arrival_date")).first()
        earlier = (read_batches(batch.sparkSession, seen, seen_schema)
                   .filter((F.col("batch_id") < batch_id)
                           & F.col("arrival_date").between(F.lit(first_day), F.lit(last_day)))
                   .drop("batch_id"))
        d = b.select("arrival_date", digest.alias("digest")).distinct()
        new_rows = d.join(earlier, "digest", "left_anti")
        write_batch(new_rows.sortWithinPartitions("arrival_date"), seen, batch_id)
        # Count the new rows from what was just written rather than joining again.
        written = read_batches(batch.sparkSession, seen, seen_schema).filter(F.col("batch_id") == batch_id)
        flagged = (b.join(skus, b["sku_id"] == skus["_known"], "left")
                   .groupBy("arrival_date").agg(
                       F.count(F.lit(1)).alias("rows"),
                       F.count_if(F.col("sku_id").isNull()).alias("null_sku"),
                       F.count_if(F.col("sku_id").isNotNull() & F.col("_known").isNull()).alias("orphan_sku"),
                       F.count_if(is_unreadable_number("sales_dollars")).alias("bad_dollars")))
        fresh = written.groupBy("arrival_date").agg(F.count(F.lit(1)).alias("distinct_rows"))
        out = flagged.join(fresh, "arrival_date", "left").fillna(0, ["distinct_rows"])
        write_batch(out.select(*MONITOR_SCHEMA.names), metrics, batch_id)

    return lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


# Per arrival date: rows, NULL SKUs, orphan SKUs, unreadable dollars and repeated rows, over the whole table.
QUALITY_BY_ARRIVAL_DATE_SQL = f"""
WITH b AS (SELECT *, CAST(arrived_at AS DATE) AS arrival_date FROM pos_lines),
k AS (SELECT DISTINCT sku_id FROM product_hier WHERE sku_id IS NOT NULL),
d AS (SELECT arrival_date, COUNT(*) AS n FROM (SELECT DISTINCT * FROM b) GROUP BY 1)
SELECT b.arrival_date, CAST(COUNT(*) AS BIGINT) AS rows,
  CAST(COUNT(*) FILTER (WHERE b.sku_id IS NULL) AS BIGINT) AS null_sku,
  CAST(COUNT(*) FILTER (WHERE b.sku_id IS NOT NULL AND k.sku_id IS NULL) AS BIGINT) AS orphan_sku,
  CAST(COUNT(*) FILTER (WHERE b.sales_dollars IS NOT NULL AND trim(b.sales_dollars) <> ''
                        AND {sql_read_decimal('b.sales_dollars')} IS NULL) AS BIGINT) AS bad_dollars,
  CAST(COUNT(*) - ANY_VALUE(d.n) AS BIGINT) AS repeated
FROM b LEFT JOIN k ON b.sku_id = k.sku_id JOIN d ON b.arrival_date = d.arrival_date
GROUP BY 1
"""


def quality_by_arrival_date(spark: SparkSession, metrics: str) -> DataFrame:
    """Per arrival date: rows, NULL SKUs, orphan SKUs, unreadable dollars and repeated rows."""
    m = read_batches(spark, metrics, MONITOR_SCHEMA)
    agg = m.groupBy("arrival_date").agg(*[F.sum(c).cast("long").alias(c) for c in
                                          ("rows", "null_sku", "orphan_sku", "bad_dollars", "distinct_rows")])
    return agg.select("arrival_date", "rows", "null_sku", "orphan_sku", "bad_dollars",
                      (F.col("rows") - F.col("distinct_rows")).alias("repeated"))


# ---------------------------------------------------------------- delivered files as they land

_COMMIT_SCHEMA = StructType([StructField("file_name", StringType(), True)])


def start_file_ingest(files: DataFrame, target: str, quarantine: str, committed: str,
                      checkpoint: str) -> StreamingQuery:
    """Ingest transaction files as they land, each file exactly once, malformed lines quarantined.

    Each batch drops files already committed by earlier batches, writes the new
    files' well-formed rows to ``target`` and malformed lines to ``quarantine``,
    then records the files in ``committed``. Readers take target rows only from
    the batch that committed their file.
    """
    spark = files.sparkSession
    ensure_folder(spark, committed, _COMMIT_SCHEMA)

    def sink(batch: DataFrame, batch_id: int) -> None:
        done = read_batches(batch.sparkSession, committed, _COMMIT_SCHEMA).filter(F.col("batch_id") < batch_id)
        new = (batch.filter(F.col("file_name").contains(TRANSACTIONS.name_part))
               .join(done.select("file_name"), "file_name", "left_anti"))
        parsed = parse_delivered(new, TRANSACTIONS)
        write_batch(well_formed(parsed, TRANSACTIONS), target, batch_id)
        write_batch(parsed.filter(F.col("reason").isNotNull()).select(*QUARANTINE_SCHEMA.names), quarantine,
                     batch_id)
        write_batch(new.select("file_name").distinct(), committed, batch_id)

    return files.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink).start()


def ingested_rows(spark: SparkSession, target: str, committed: str) -> DataFrame:
    """The raw transactions loaded so far: rows of committed files from their committing batch."""
    rows = read_batches(spark, target, raw_schema(TRANSACTIONS))
    done = read_batches(spark, committed, _COMMIT_SCHEMA)
    return rows.join(done, ["file_name", "batch_id"], "left_semi").drop("batch_id")
