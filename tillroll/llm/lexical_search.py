"""Ranked search for the documents that share the most telling words with a query, through bit-sliced signatures."""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import mixed, prefix_hashes, range_hashes, ranges, text_bytes, text_slices, words
from tillroll.llm.joining import broadcast_if_short
from tillroll.plans.workspace import new_folder

ITEMS_AT_ONCE = 1000   # queries that are worked through together
FREQUENCIES = (1, 2, 3, 5, 9)   # a signature holds a term once for each of these that its frequency reaches
SIGNATURE_HASHES, BITS_PER_ENTRY = 3, 8
ROW_BYTES = 1 << 20   # signatures in one row of the index
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
_IN_TERMS = np.arange(256) >= 128
_IN_TERMS[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True


def term_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all terms, and the ``n + 1`` offsets of each text's terms.

    Terms are runs of ASCII letters and digits and of all characters beyond ASCII; A to Z count as small letters.
    """
    starts, ends, of_text = words(data, offsets, _IN_TERMS[data])
    return range_hashes(prefix_hashes(_FOLDED[data]), starts, ends), of_text


def _frequencies(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, hash and frequency of each text's different terms, by text and hash; and the number of terms of each text."""
    code, of_text = term_codes(data, offsets)
    n_terms = np.diff(of_text)
    text = np.repeat(np.arange(len(n_terms)), n_terms)
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    first = np.flatnonzero(np.r_[True, (np.diff(text) != 0) | (np.diff(code) != 0)][:len(text)])
    return text[first], code[first], np.diff(np.r_[first, len(text)]), n_terms


def _slots(code: np.ndarray, frequency: int, width: int) -> np.ndarray:
    """Where a signature of ``width`` bits notes that the terms occur ``frequency`` times or more; one column per hash."""
    salted = mixed(code + np.uint64(frequency))
    return np.stack([mixed(salted + np.uint64(k)) % np.uint64(width) for k in range(SIGNATURE_HASHES)], axis=1).astype(np.int64)


class _Signatures:
    """Collects documents of about the same number of terms until their signatures fill a row of the index."""

    def __init__(self, width: int):
        self.width, self.most = width, max(8, 8 * ROW_BYTES // width)
        self.docs: list[tuple[int, int]] = []
        self.bits: list[np.ndarray] = []

    def add(self, key: int, n_terms: int, slots: np.ndarray) -> dict | None:
        self.bits.append(slots * self.most + len(self.docs))
        self.docs.append((key, n_terms))
        return self.row() if len(self.docs) == self.most else None

    def row(self) -> dict:
        """One row: for every bit of the signatures a bitmap of the documents that have it set."""
        table = np.zeros((self.width, self.most), bool)
        table.reshape(-1)[np.concatenate(self.bits)] = True
        keys, n_terms = zip(*self.docs)
        out = {"width": self.width, "keys": list(keys), "n_terms": list(n_terms), "slices": np.packbits(table[:, :len(keys)], axis=1).tobytes()}
        self.docs, self.bits = [], []
        return out


def _index_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    open_rows: dict[int, _Signatures] = {}

    def batch(rows: list[dict]) -> pa.RecordBatch:
        kinds = {"width": pa.int32(), "keys": pa.list_(pa.int64()), "n_terms": pa.list_(pa.int64()), "slices": pa.binary()}
        return pa.record_batch({c: pa.array([r[c] for r in rows], kind) for c, kind in kinds.items()})

    for part in text_slices(batches):
        text, code, times, n_terms = _frequencies(*text_bytes(part["text"]))
        noted = [(text[times >= f], code[times >= f], f) for f in FREQUENCIES]
        entries = np.bincount(np.concatenate([t for t, _, _ in noted]), minlength=part.num_rows)
        widths = 1 << np.ceil(np.log2(np.maximum(entries * BITS_PER_ENTRY, 64))).astype(np.int64)
        owner = np.concatenate([np.repeat(t, SIGNATURE_HASHES) for t, _, _ in noted])
        slots = np.concatenate([_slots(c, f, 1 << 62).ravel() for _, c, f in noted])
        order = np.argsort(owner, kind="stable")
        slots, edges = slots[order], np.searchsorted(owner[order], np.arange(part.num_rows + 1))
        keys, full = part["doc_key"].to_pylist(), []
        for i in np.flatnonzero(n_terms).tolist():
            width = int(widths[i])
            held = open_rows.setdefault(width, _Signatures(width))
            if row := held.add(keys[i], int(n_terms[i]), slots[edges[i]:edges[i + 1]] % width):
                full.append(row)
        if full:
            yield batch(full)
    yield batch([s.row() for s in open_rows.values() if s.docs])


@dataclass
class _Queries:
    """A block of queries as numbers: each one's terms, with repeats."""

    names: list   # (item_id, text) of each query
    term: np.ndarray   # number of every term in ``known``
    edges: np.ndarray   # where each query's terms begin
    known: np.ndarray   # hashes of all different terms, ascending
    weight: np.ndarray | None = None   # of each different term
    n_docs: int = 0
    all_terms: int = 0

    def length_factor(self, n_terms: np.ndarray) -> np.ndarray:
        return 75 + (25 * n_terms * self.n_docs) // self.all_terms


def _read_queries(rows: list) -> _Queries:
    code, edges = term_codes(*text_bytes(pa.array([r["text"] for r in rows], pa.string())))
    known, term = np.unique(code, return_inverse=True)
    return _Queries([r["item_id"] for r in rows], term, edges, known)


def _saturated(frequency: int | np.ndarray, length: np.ndarray) -> np.ndarray:
    return (1_000_000_000 * frequency) // (1000 * frequency + 12 * length)


def _upper_bounds(row: dict, queries: _Queries) -> np.ndarray:
    """For every query and document of an index row, a score that the document cannot exceed.

    A term's slices are combined to the documents that may have it so often; what one more
    step in frequency may add, given the document's length, is weighted and summed.
    """
    n_docs = len(row["keys"])
    slices = np.frombuffer(row["slices"], np.uint8).reshape(row["width"], -1)
    length = queries.length_factor(np.array(row["n_terms"]))
    bounds, before = np.zeros((len(queries.names), n_docs)), 0
    for step, frequency in enumerate(FREQUENCIES):
        most = _saturated(FREQUENCIES[step + 1] - 1, length) if step + 1 < len(FREQUENCIES) else np.full(n_docs, 1_000_000)
        slots = _slots(queries.known, frequency, 1 << 62) % row["width"]
        maybe = functools.reduce(np.bitwise_and, (slices[slots[:, k]] for k in range(SIGNATURE_HASHES)))
        some = np.flatnonzero(maybe.any(axis=1))
        weights = np.zeros(len(queries.known))
        weights[some] = queries.weight[some]
        present = np.unpackbits(maybe, axis=1, count=n_docs)
        for item, (low, high) in enumerate(zip(queries.edges, queries.edges[1:])):
            terms = queries.term[low:high]
            terms = terms[weights[terms] > 0]
            if len(terms):
                bounds[item] += weights[terms] @ present[terms] * (most - before)
        before = most
    return bounds


def _candidates(index: DataFrame, queries: _Queries, choose: Callable[[np.ndarray], np.ndarray]) -> DataFrame:
    """``item, doc_key, bound`` of the documents that ``choose`` picks by their upper bounds."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            for k in range(part.num_rows):
                row = part.slice(k, 1).to_pylist()[0]
                bounds = _upper_bounds(row, queries)
                item, doc = np.nonzero(choose(bounds))
                yield pa.record_batch({"item": pa.array(item, pa.int32()), "doc_key": pa.array(np.array(row["keys"], np.int64)[doc]), "bound": pa.array(bounds[item, doc])})

    return index.mapInArrow(search, "item int, doc_key long, bound double")


def _scored(docs: DataFrame, candidates: DataFrame, queries: _Queries) -> DataFrame:
    """``item, doc_id, score`` of all candidates, computed from their whole texts."""
    wanted = candidates.groupBy(F.col("doc_key").alias("wanted_key")).agg(F.collect_set("item").alias("items"))
    rows = docs.join(broadcast_if_short(wanted, "sum(size(items))"), F.col("doc_key") == F.col("wanted_key"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, code, times, n_terms = _frequencies(*text_bytes(part["text"]))
            at = np.minimum(np.searchsorted(queries.known, code), len(queries.known) - 1)
            use = queries.known[at] == code
            held = text[use] * len(queries.known) + at[use]   # ascending, like the hashes
            items = part["items"].flatten().to_numpy().astype(np.int64)
            owner = np.repeat(np.arange(part.num_rows), np.array(part["items"].value_lengths(), np.int64))
            sizes = np.diff(queries.edges)[items]
            pair = np.repeat(np.arange(len(items)), sizes)
            term = queries.term[ranges(queries.edges[items], sizes)]
            key = owner[pair] * len(queries.known) + term
            place = np.minimum(np.searchsorted(held, key), max(0, len(held) - 1))
            found = np.flatnonzero(held[place] == key) if len(held) else np.zeros(0, np.int64)
            length = queries.length_factor(n_terms)[owner[pair[found]]]
            scores = np.zeros(len(items), np.int64)
            np.add.at(scores, pair[found], queries.weight[term[found]] * _saturated(times[use][place[found]], length))
            good = np.flatnonzero(scores)
            yield pa.record_batch({"item": pa.array(items[good], pa.int32()), "doc_id": part["doc_id"].take(pa.array(owner[good])), "score": pa.array(scores[good])})

    return rows.select("doc_id", "text", "items").mapInArrow(score, f"item int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")


def _best(scored: DataFrame, most: int, *order: Column) -> DataFrame:
    return scored.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(*order))).where(F.col("rank") <= most)


def _weighted(docs: DataFrame, queries: _Queries) -> _Queries:
    """The queries with the weights of their terms, from counts over all documents."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(len(queries.known) + 2, np.int64)   # documents with each term, then documents with terms and all terms
        for part in text_slices(batches):
            _, code, _, n_terms = _frequencies(*text_bytes(part["text"]))
            at = np.minimum(np.searchsorted(queries.known, code), len(queries.known) - 1)
            held[:-2] += np.bincount(at[queries.known[at] == code], minlength=len(queries.known))
            held[-2:] += np.count_nonzero(n_terms), n_terms.sum()
        some = np.flatnonzero(held)
        yield pa.record_batch({"number": pa.array(some, pa.int32()), "times": pa.array(held[some])})

    counts = docs.select("text").mapInArrow(count, "number int, times long").groupBy("number").agg(F.sum("times")).collect()
    held = np.zeros(len(queries.known) + 2, np.int64)
    for number, times in counts:   # one row per term of the block of queries
        held[number] = times
    queries.n_docs, queries.all_terms = held[-2:].tolist()
    queries.weight = np.array([math.floor(1000 * math.log((2 * queries.n_docs + 2) / (2 * df + 1))) for df in held[:-2].tolist()], np.int64)
    return queries


def rank_documents(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: for each query text in ``items`` the ``most`` documents with the highest scores above 0.

    ``items`` has the columns ``item_id`` and ``text``. Equal rows of it count once, and queries
    without terms have no results. A document's score is the sum over the query's terms,
    repeats included, of a weight that falls with the number of documents that have the term,
    times a share that rises with its frequency in the document and falls with the document's
    length. Equal scores rank by ascending ``doc_id`` (NULL last). Repeated documents
    are ranked one by one. Documents without terms are never found. All of it is in whole
    numbers, so that results do not depend on the order of sums. Empty tables give no rows.

    The index holds a signature of every document: a row of bits in which each term sets
    a few, stored bit by bit, as bitmaps of documents. Combined bitmaps name all documents
    that may have a term, and some that don't, which gives every document an upper bound. For each query
    the documents with the highest bounds are scored from their texts. The score in place
    ``most`` is then a floor: all documents whose bounds reach it are scored as well, however
    many there are, and nothing else can be among the best.

    Queries go in blocks of about ``ITEMS_AT_ONCE``, so what tasks get of them is bounded.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    folder = new_folder(spark, "signatures")
    docs.select("text", "doc_key").mapInArrow(_index_rows, "width int, keys array<long>, n_terms array<long>, slices binary").write.parquet(folder)
    index, items = spark.read.parquet(folder), items.select("item_id", "text").distinct()
    blocks = items.count() // ITEMS_AT_ONCE + 1
    found = [_ranked_block(docs, index, items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k), most) for k in range(blocks)]
    return functools.reduce(DataFrame.union, found)


def _ranked_block(docs: DataFrame, index: DataFrame, items: DataFrame, most: int) -> DataFrame:
    queries = _read_queries(items.orderBy("item_id", "text").collect())
    spark, id_type = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    names = spark.createDataFrame(list(enumerate(queries.names)), f"item int, item_id {items.schema['item_id'].dataType.simpleString()}")
    if not len(queries.known) or not _weighted(docs, queries).n_docs:
        return spark.createDataFrame([], f"item_id {items.schema['item_id'].dataType.simpleString()}, rank int, doc_id {id_type}, score long")

    def highest(bounds: np.ndarray) -> np.ndarray:
        if bounds.shape[1] <= most:
            return bounds > 0
        return (bounds > 0) & (bounds >= np.partition(bounds, -most, axis=1)[:, -most, None])

    likely = _best(_candidates(index, queries, highest), most, F.desc("bound"), F.col("doc_key"))
    last = _best(_scored(docs, likely, queries), most, F.desc("score")).where(F.col("rank") == most).select("item", "score").collect()
    floor = np.ones(len(queries.names))
    for item, score in last:   # one row per query of the block
        floor[item] = score
    possible = _candidates(index, queries, lambda bounds: bounds >= floor[:, None])
    best = _best(_scored(docs, possible, queries), most, F.desc("score"), F.asc_nulls_last("doc_id"))
    return best.join(F.broadcast(names), "item").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")
