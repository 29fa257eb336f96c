"""Exact duplicates by sorting content: equal texts end up side by side and are compared in full."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def mark_exact_copies(docs: DataFrame, slices: int = 64) -> DataFrame:
    """One row per document: which document of its group of equal texts stays.

    Texts are equal when they match after white space is removed; NULL counts as
    empty, and all empty texts are equal. The row with the longest original text
    stays, then the smallest ``doc_id`` (NULL last). Of fully repeated rows one stays.
    An empty table gives no rows. Columns other than ``doc_id`` and ``text`` are ignored.

    Spark samples splitters over the start of the normalised text and deals the texts
    out by range; each task sorts its range (spilling to disk) and compares neighbours
    over their whole length. A text with very many copies is cut into ``slices`` runs,
    so its rows spread over several ranges; only one row per run takes part in the
    merge of the runs. The splitters' keys have a bounded length, whatever the texts.
    The sorted rows, without their texts, go to the checkpoint folder.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bodies = texts.select("doc_id", F.char_length("text").alias("n_chars"),
                          F.regexp_replace("text", WHITE_SPACE, "").alias("body"))
    keyed = bodies.select("*", F.left("body", F.lit(32)).alias("head"), F.xxhash64("body").alias("mix"),
                          F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"))
    place = ["head", "mix", "slice"]
    run = Window.partitionBy(*place, "body")
    best_first = run.orderBy(F.desc("n_chars"), F.asc_nulls_last("doc_id"))
    sorted_runs = (keyed.repartitionByRange(*place)
                   .withColumn("place_in_run", F.row_number().over(best_first))
                   .withColumn("run_size", F.count("*").over(run))
                   .select("doc_id", "n_chars", "place_in_run", "run_size",
                           F.sha2("body", 256).alias("text_sha256")).checkpoint())
    best = F.min(F.struct(-F.col("n_chars"), F.isnull("doc_id"), F.col("doc_id")))
    groups = (sorted_runs.where("place_in_run = 1").groupBy("text_sha256")
              .agg(best.alias("best"), F.sum("run_size").alias("group_size")))
    stays = ((F.col("place_in_run") == 1) & F.col("doc_id").eqNullSafe(F.col("best.doc_id"))
             & (F.col("n_chars") == -F.col("best.col1")))
    return (sorted_runs.join(groups, "text_sha256")
            .select("doc_id", F.col("best.doc_id").alias("keep_id"), "group_size", stays.alias("kept"), "text_sha256"))
