"""From raw documents to training tokens: language filter, repeated lines, near copies, source mix, piece ids.

Every stage is a function ``(spark, docs, folder) -> DataFrame``. ``run`` writes each
stage's result as Parquet to the shared folder and reads it again for the next one, so a
lost executor costs at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import language, line_repeats, mixing, near_copies, piece_codec
from tillroll.llm.jobs import tokenizer_file
from tillroll.plans.workspace import new_folder
from tillroll.sources import read_table

LEAST_CONFIDENCE = 0.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents without letters, and those whose words the model does not recognise as any language.

    Text in several languages stays if its words are clear. Without any labelled document
    there is nothing to recognise, and all documents with letters stay.
    """
    model = language.fit_on_sample(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    rows = docs.select("text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document"))
    found = language.detect_languages(rows, model, ["document"])
    clear = (F.col("lang_pred") != language.UNDETERMINED) & (F.col("confidence") >= LEAST_CONFIDENCE)
    return found.where(clear).select(*[F.col(f"document.`{c}`").alias(c) for c in docs.columns])


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Shortens texts by passages that stand in an earlier document."""
    return line_repeats.drop_repeated_lines(docs).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each class of near copies."""
    return near_copies.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that the sources reach their weights."""
    return mixing.Mix(docs).documents()


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Adds each text's piece ids."""
    return piece_codec.encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", remove_repeated_lines),
    ("near copies", keep_one_near_copy),
    ("source mix", mix_sources),
    ("piece ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of ``folder`` after all stages."""
    docs, target = read_table(spark, folder, "documents"), new_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{target}/{number}")
        docs = spark.read.parquet(f"{target}/{number}")
    return docs
