"""Repeated passages found as overlapping windows of three lines."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WINDOW_LINES = 3


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _line_windows(docs: DataFrame) -> DataFrame:
    """One row per window: its document (``doc_id``, ``text_hash``), the window's number, and a 128-bit hash."""
    split = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                        F.filter(F.transform(_lines(F.col("text")), lambda x: F.trim(x)), lambda x: x != "").alias("lines"))
    full = split.where(F.size("lines") >= WINDOW_LINES)

    def window_hash(at: Column) -> Column:
        window = [F.get("lines", at + k) for k in range(WINDOW_LINES)]
        return F.struct(F.xxhash64(*window).alias("h1"), F.xxhash64(F.lit("second"), *window).alias("h2"))

    hashes = F.transform(F.sequence(F.lit(0), F.size("lines") - WINDOW_LINES), window_hash)
    return full.select("doc_id", "text_hash", F.posexplode(hashes).alias("at", "h")).select(
        "doc_id", "text_hash", "at", "h.h1", "h.h2")


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """The documents with every later occurrence of a repeated three-line passage removed from ``text``.

    Returns all rows and columns of ``docs`` with the shortened ``text``, and
    ``lines_removed`` (long), which replaces a column of that name.

    Lines are compared without leading and trailing spaces; blank lines are skipped by
    the windows and stay. The first occurrence, by ``doc_id`` (NULL last) and then
    position, stays unless an earlier window covers its lines as well. Texts with fewer
    than three lines, empty and NULL texts are unchanged. Rows that repeat both
    ``doc_id`` and ``text`` count as one document and are all shortened alike.

    Counting repeats is an aggregation that combines inside each task, so a passage
    found in a third of all documents is one row per task. The windows then join the
    repeated hashes, a join whose large partitions adaptive execution can split. The
    texts themselves are shuffled once, with the list of lines to remove.
    """
    windows = _line_windows(docs)
    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "at")
    # Repeated rows put the same place twice, so the first and last place decide, not the count.
    repeated = (windows.groupBy("h1", "h2").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                .where("first != last").select("h1", "h2", "first"))
    later = windows.join(repeated, ["h1", "h2"]).where(~place.eqNullSafe(F.col("first")))
    covered = (later.groupBy(F.col("doc_id").alias("covered_id"), F.col("text_hash").alias("covered_hash"))
               .agg(F.collect_set("at").alias("starts")))
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       F.xxhash64("text").alias("text_hash"))
    joined = rows.join(covered, F.col("row.doc_id").eqNullSafe(F.col("covered_id"))
                       & (F.col("text_hash") == F.col("covered_hash")), "left")
    lines = joined.select("row", "starts", _lines(F.col("row.text")).alias("lines"))
    numbers = F.sequence(F.lit(0), F.size("lines") - 1)
    solid = F.filter(numbers, lambda i: F.trim(F.get("lines", i)) != "")
    numbered = lines.select("row", "starts", "lines", F.when(F.isnotnull("starts"), solid).alias("solid"))
    removed = F.array_distinct(F.flatten(F.transform(
        "starts", lambda s: F.slice("solid", s + 1, F.lit(WINDOW_LINES)))))
    marked = numbered.select("row", "lines", F.when(F.isnotnull("starts"), removed).alias("removed"))
    kept = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "removed")
    text = F.when(F.isnull("removed"), F.col("row.text")).otherwise(
        F.array_join(F.transform(kept, lambda i: F.get("lines", i)), "\n"))
    others = [F.col(f"row.`{c}`") if c != "text" else text.alias("text") for c in docs.columns if c != "lines_removed"]
    return marked.select(*others, F.coalesce(F.size("removed"), F.lit(0)).cast("long").alias("lines_removed"))
