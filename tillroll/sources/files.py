"""Reading delivered text files into rows of (file_name, line_no, raw_text).

Spark's text source splits large files across tasks, so line numbers cannot come
from one sequential pass. Each row keeps the byte offset of the split that read
it and an id that grows by one per row within a task. Rows of one split are read
in order by one task, so a line's number is its position within its split plus
the line count of the file's earlier splits. Only the small per-split count table
is aggregated; the lines themselves never leave their task except through the
join back to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def read_delivered_files(spark: SparkSession, paths: str | list[str], base: str | None = None) -> DataFrame:
    """Lines of the delivered files at ``paths``, numbered from 1 per file.

    Lines split on '\\n' only, so a carriage return stays at the end of
    ``raw_text`` as delivered. ``file_name`` is the file's path, relative to
    ``base`` when the path starts with it.
    """
    raw = (spark.read.option("lineSep", "\n").text(paths)
           .select(F.col("value").alias("raw_text"),
                   F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_pos")))
    splits = (raw.groupBy("file_path", "block_start")
              .agg(F.min("row_pos").alias("first_pos"), F.count(F.lit(1)).alias("n")))
    earlier = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.withColumn("lines_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    name = F.col("file_path")
    if base is not None:
        prefix = base.rstrip("/") + "/"
        name = F.when(name.startswith(prefix), F.substring(name, len(prefix) + 1, 1 << 30)).otherwise(name)
    return (raw.join(offsets, ["file_path", "block_start"])
            .select(name.alias("file_name"),
                    (F.col("row_pos") - F.col("first_pos") + F.col("lines_before") + 1).alias("line_no"),
                    "raw_text"))
