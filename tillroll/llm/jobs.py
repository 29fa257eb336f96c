"""One function per corpus report: ``(spark, folder) -> DataFrame``, reading whole tables from ``folder``.

Tokenizer files come from ``tokenizers``, a folder that every executor can read; it
defaults to the one that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import (
    disclosure,
    exact_copies,
    language,
    lexical_search,
    line_repeats,
    mixing,
    near_copies,
    piece_codec,
    repeated_bytes,
    repeated_passages,
    token_counts,
    vector_copies,
)
from tillroll.sources import read_table


def tokenizer_file(name: str, tokenizers: str | None = None) -> str:
    return os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], name)


def remove_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the later occurrences of repeated three-line passages, and how many lines went."""
    return line_repeats.drop_repeated_lines(read_table(spark, folder, "documents"))


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, by a model that has not seen the held-out quarter of the documents.

    Columns: ``doc_id, held_out, lang_pred, score, runs``.
    """
    docs = read_table(spark, folder, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = language.fit_on_sample(docs.where(~held_out))
    return language.detect_languages(docs, model, ["doc_id"]).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "runs")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near copies and whether it is the one that stays."""
    return near_copies.near_copy_classes(read_table(spark, folder, "documents"))


def mixed_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.Mix(read_table(spark, folder, "documents")).shares()


def count_tokens(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Each document's number of byte-level BPE tokens."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), tokenizer_file("byte_bpe_50k.json", tokenizers))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data or words that give it away."""
    docs = read_table(spark, folder, "documents")
    return disclosure.span_digests(disclosure.find_personal_data(docs, carried=["doc_id"]))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of texts that are equal but for white space, and the document that stays."""
    return exact_copies.mark_exact_copies(read_table(spark, folder, "documents"))


def linked_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each embedding's near duplicates by cosine, counted and grouped."""
    return vector_copies.vector_copies(read_table(spark, folder, "embeddings"))


def piece_round_trip(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    return piece_codec.round_trip_digests(read_table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model", tokenizers))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 100-byte strings that stand earlier in the corpus."""
    docs = read_table(spark, folder, "documents")
    return repeated_bytes.removal_digests(repeated_bytes.drop_repeated_bytes(docs, carried=["doc_id"]))


def search_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share the most telling words with each benchmark item, to find leaked ones."""
    return lexical_search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the passages of 13 or more words that stand in an earlier one.

    Columns: ``doc_id, n_words, n_removed, kept_sha256``.
    """
    left = repeated_passages.drop_repeated_passages(read_table(spark, folder, "documents"), carried=["doc_id"])
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
