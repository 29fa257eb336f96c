"""Language of every word by a linear-chain conditional random field, and of every document from its words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StringType, StructField, StructType

from tillroll.llm.arrow_text import mixed, prefix_hashes, range_hashes, ranges, text_bytes, text_slices, words

TABLE_BITS = 16   # entries of each hashed feature table
CHAIN_WORDS = 64   # longest chain of words labelled together
UNDETERMINED = "und"


@dataclass
class Words:
    """The words of a slice of texts: features of the distinct ones, and where each of them stands."""

    table: np.ndarray      # feature numbers of all distinct words, one after the other
    per_word: np.ndarray   # features of each distinct word
    letters: np.ndarray    # letters of each distinct word
    which: np.ndarray      # distinct word at every place
    per_text: np.ndarray   # words of each text


def read_words(data: np.ndarray, offsets: np.ndarray) -> Words:
    """Splits UTF-8 texts into words and finds their features.

    A word's features are its character bigrams and trigrams, of which those that touch
    the word's edges are its affixes, and the word itself (the lexicon).
    """
    starts, ends, of_text = words(data, offsets)
    lexicon, first, which = np.unique(range_hashes(prefix_hashes(data), starts, ends), return_index=True, return_inverse=True)
    starts, ends = starts[first], ends[first]
    framed = np.full(len(data) + 3, 32, np.int64)
    framed[1:-2] = data
    at = ranges(starts, ends - starts + 1)   # every byte of a word and the end of the word
    edge = np.cumsum(ends - starts + 1) - 1
    two = (framed[at] << 8) | framed[at + 1]
    inside = np.ones(len(at), bool)
    inside[edge] = False
    three = (two << 8) | framed[at + 2]
    # The byte before a word and the one after it count as a space, whatever separates the words.
    front = edge - (ends - starts)
    two[front] = (32 << 8) | (two[front] & 255)
    three[front] = (32 << 16) | (three[front] & 0xFFFF)
    two[edge] = (two[edge] & ~np.int64(255)) | 32
    size = 1 << TABLE_BITS
    table = np.empty(2 * len(at), np.int64)
    table[0::2] = two & (size - 1)
    table[1::2] = np.where(inside, size + (mixed(three) & np.uint64(size - 1)).astype(np.int64), 0)
    table[2 * edge + 1] = 2 * size + (lexicon & np.uint64(size - 1)).astype(np.int64)
    letters = (data >= 128) | ((data | 32) >= 97) & ((data | 32) <= 122)
    counted = np.r_[0, np.cumsum(letters)]
    return Words(table, 2 * (ends - starts + 1), counted[ends] - counted[starts], which, np.diff(of_text))


def chains(n_words: np.ndarray) -> np.ndarray:
    """Word numbers laid out as (chains, CHAIN_WORDS); -1 after a chain's end. No chain crosses texts."""
    first = np.cumsum(n_words) - n_words
    per_text = -(-n_words // CHAIN_WORDS)
    part = ranges(np.zeros_like(per_text), per_text)
    start = np.repeat(first, per_text) + part * CHAIN_WORDS
    length = np.minimum(CHAIN_WORDS, np.repeat(first + n_words, per_text) - start)
    grid = start[:, None] + np.arange(CHAIN_WORDS)
    grid[np.arange(CHAIN_WORDS) >= length[:, None]] = -1
    return grid


@dataclass
class WordTagger:
    """Learned weights: ``emission[feature, language]`` and ``transition[language, next language]``."""

    languages: list[str]
    emission: np.ndarray
    transition: np.ndarray

    def word_scores(self, found: Words) -> np.ndarray:
        """Each word's score for each language, at every place where it stands."""
        if not len(found.which):
            return np.zeros((0, len(self.languages)))
        starts = np.cumsum(found.per_word) - found.per_word
        return (np.add.reduceat(self.emission[found.table], starts) / np.sqrt(found.per_word)[:, None])[found.which]

    def marginals(self, scores: np.ndarray, grid: np.ndarray, count_moves: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Forward-backward: each word's probability of each language, and the expected transitions if wanted."""
        n = len(self.languages)
        out, moves = np.zeros_like(scores), np.zeros((n, n))
        if not len(grid):
            return out, moves
        real = (grid >= 0).T
        local = np.exp(scores - scores.max(axis=1, keepdims=True))[grid.T]   # (place, chain, language)
        local[~real] = 1.0
        step = np.exp(self.transition)
        forward, backward = np.empty_like(local), np.ones_like(local)
        forward[0] = local[0] / local[0].sum(1, keepdims=True)
        for t in range(1, CHAIN_WORDS):
            forward[t] = (forward[t - 1] @ step) * local[t]
            forward[t] /= forward[t].sum(1, keepdims=True)
        for t in range(CHAIN_WORDS - 2, -1, -1):
            ahead = (local[t + 1] * backward[t + 1]) @ step.T
            ahead /= ahead.sum(1, keepdims=True)
            backward[t] = np.where(real[t + 1][:, None], ahead, 1.0)
        both = forward * backward
        out[grid.T[real]] = (both / both.sum(2, keepdims=True))[real]
        if not count_moves:
            return out, moves
        pairs = forward[:-1, :, :, None] * step * (local[1:] * backward[1:])[:, :, None, :]
        pairs /= pairs.sum((2, 3), keepdims=True)
        return out, pairs[real[1:]].sum(0)


def train_tagger(texts: list[str], langs: list[str], rounds: int = 15, rate: float = 0.5) -> WordTagger:
    """Fit the field to texts whose words all carry their text's language, by AdaGrad on the likelihood."""
    languages = sorted(set(langs))
    n = len(languages)
    seen = read_words(*text_bytes(pa.array(texts, pa.string())))
    truth = np.repeat([languages.index(x) for x in langs], seen.per_text).astype(np.int64)
    grid = chains(seen.per_text)
    model = WordTagger(languages, np.zeros((3 << TABLE_BITS, n), np.float32), np.zeros((n, n)))
    if not len(truth):
        return model
    joined = (grid[:, 1:] >= 0).ravel()
    follows = truth[grid[:, :-1]].ravel()[joined] * n + truth[grid[:, 1:]].ravel()[joined]
    true_moves = np.bincount(follows, minlength=n * n).reshape(n, n)
    weight = np.repeat(1 / np.sqrt(seen.per_word), seen.per_word)
    past, past_moves = np.full(model.emission.shape, 1e-6), np.full((n, n), 1e-6)
    for _ in range(rounds):
        found, moves = model.marginals(model.word_scores(seen), grid, count_moves=True)
        found[np.arange(len(truth)), truth] -= 1
        per_word = [np.bincount(seen.which, weights=found[:, k]) for k in range(n)]
        slope = np.stack([np.bincount(seen.table, weights=weight * np.repeat(x, seen.per_word), minlength=len(past))
                          for x in per_word], axis=1) / len(truth)
        slope_moves = (moves - true_moves) / len(truth) + 1e-3 * model.transition
        past += slope ** 2
        past_moves += slope_moves ** 2
        model.emission -= (rate * slope / np.sqrt(past)).astype(np.float32)
        model.transition -= rate * slope_moves / np.sqrt(past_moves)
    return model


def fit_on_sample(labelled: DataFrame, rows_per_language: int = 200, most_chars: int = 20_000) -> WordTagger:
    """Train on a bounded sample of ``labelled`` (``doc_id, text, lang``).

    Per language ``rows_per_language`` rows in the order of a hash of ``doc_id`` come to
    Spark's driver, first those with at most ``most_chars`` characters. Of longer texts, which
    count only where there are not enough others, the first ``most_chars`` characters are
    learned from. Rows without language or text are left out.
    """
    order = Window.partitionBy("lang").orderBy(F.length("text") > most_chars, F.xxhash64("doc_id"), "doc_id", F.xxhash64("text"))
    sample = (labelled.where("lang IS NOT NULL AND text IS NOT NULL")
              .withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= rows_per_language)
              .select("lang", F.lower(F.left("text", F.lit(most_chars))).alias("text"), "doc_id").collect())
    sample.sort(key=lambda r: (r["lang"], str(r["doc_id"]), r["text"]))
    return train_tagger([r["text"] for r in sample], [r["lang"] for r in sample])


def detect_languages(docs: DataFrame, model: WordTagger, carried: list[str] | None = None) -> DataFrame:
    """The ``carried`` columns of ``docs`` (default: all) with ``lang_pred, score, runs, confidence``, found from ``text`` alone.

    Carried columns of these four names are replaced.

    ``runs`` lists the stretches of words in one language, as ``lang`` and number of
    ``words``. ``lang_pred`` has the largest share of the text's letters, by the words'
    probabilities, and ``score`` (0 to 1) is that share. ``confidence`` (0 to 1) is the
    probability of each word's own likeliest language, averaged over the letters, so it is
    high for clear text in several languages too. Texts that are NULL or have no
    letter are ``und`` with score and confidence 0, and so is everything if the model knows no language.
    Every row gives one row, repeated ones too. All words count; they are labelled in
    chains of up to ``CHAIN_WORDS``, in slices of a few MB, without a shuffle.
    """
    names = pa.array([*model.languages, UNDETERMINED])
    run_type = pa.struct([("lang", pa.string()), ("words", pa.int32())])

    def detect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            seen = read_words(*text_bytes(part["text"]))
            text_of = np.repeat(np.arange(part.num_rows), seen.per_text)
            share = np.zeros((part.num_rows, len(names)))
            best_word = np.zeros(len(text_of), np.int64)
            sure = np.zeros(part.num_rows)
            if model.languages and len(text_of):
                found, _ = model.marginals(model.word_scores(seen), chains(seen.per_text))
                best_word = found.argmax(1)
                sure = np.bincount(text_of, weights=found.max(1) * seen.letters[seen.which], minlength=part.num_rows)
                for k in range(found.shape[1]):
                    share[:, k] = np.bincount(text_of, weights=found[:, k] * seen.letters[seen.which], minlength=part.num_rows)
            lettered = part["lettered"].to_numpy(zero_copy_only=False).astype(bool) & (share.sum(1) > 0)
            best = np.where(lettered, share.argmax(1), len(names) - 1)
            score = np.where(lettered, share.max(1) / np.maximum(share.sum(1), 1e-9), 0.0)
            confidence = np.where(lettered, sure / np.maximum(share.sum(1), 1e-9), 0.0)
            new = np.flatnonzero(np.r_[True, (np.diff(text_of) != 0) | (np.diff(best_word) != 0)][:len(best_word)])
            runs = pa.StructArray.from_arrays(
                [names.take(pa.array(best_word[new])), pa.array(np.diff(np.r_[new, len(best_word)]), pa.int32())],
                fields=list(run_type))
            edges = pa.array(np.searchsorted(text_of[new], np.arange(part.num_rows + 1)), pa.int32())
            yield pa.record_batch({"row": part["row"], "lang_pred": names.take(pa.array(best)),
                                   "score": pa.array(np.clip(score, 0, 1)), "runs": pa.ListArray.from_arrays(edges, runs),
                                   "confidence": pa.array(np.clip(confidence, 0, 1))})

    names_out = [c for c in carried or docs.columns if c not in ("lang_pred", "score", "runs", "confidence")]
    columns = docs.select(F.struct(*[F.col(f"`{c}`") for c in names_out]).alias("row"), F.lower("text").alias("text"),
                          F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    schema = StructType([columns.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType()),
                         StructField("runs", ArrayType(StructType([StructField("lang", StringType()), StructField("words", IntegerType())]))),
                         StructField("confidence", DoubleType())])
    return columns.mapInArrow(detect, schema).select(*[F.col(f"row.`{c}`").alias(c) for c in names_out], "lang_pred", "score", "runs", "confidence")
