"""Near-duplicate documents by weighted MinHash signatures made of hashed darts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.arrow_text import mixed, prefix_hashes, range_hashes, ranges, text_bytes, text_slices, words
from tillroll.llm.cells import place_in_parts, walk_parts
from tillroll.llm.components import components
from tillroll.plans.workspace import new_folder

SHINGLE_WORDS = 5
BANDS, BAND_DARTS = 24, 5   # two texts of similarity 0.8 share no band with probability 7e-5
COORDINATES = BANDS * BAND_DARTS
PART_TEXTS, PART_BYTES = 1024, 2 << 20   # texts of a bucket that a task holds at a time, and their size
SKETCH_LONGS = -(-COORDINATES // 16)   # four bits of every dart
SIGNED_BYTES, DART_BYTES = 1 << 19, 1 << 11   # text signed at a time; what each text counts for, as even a short one gets about 900 darts


def _number(x: np.ndarray, salt: int) -> np.ndarray:
    """A number between 0 and 1 (never 0) for each hash."""
    return (mixed(x + np.uint64(salt)) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54


def weighted_shingles(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and frequency of every distinct five-word shingle, ordered by text and hash.

    A text with one to four words has a single shingle of all of them.
    """
    starts, ends, of_text = words(data, offsets)
    n_words = np.diff(of_text)
    code = np.r_[range_hashes(prefix_hashes(data), starts, ends), np.zeros(SHINGLE_WORDS, np.uint64)]
    n_shingles = np.where(n_words > 0, np.maximum(n_words - SHINGLE_WORDS + 1, 1), 0)
    text = np.repeat(np.arange(len(n_words)), n_shingles)
    at = ranges(of_text[:-1], n_shingles)
    shingle = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE_WORDS):
        shingle = mixed(shingle + np.where(at + k < of_text[text + 1], code[at + k], np.uint64(k)))
    order = np.lexsort((shingle, text))
    text, shingle = text[order], shingle[order]
    first = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (shingle[1:] != shingle[:-1])][:len(text)])
    return text[first], shingle[first], np.diff(np.r_[first, len(text)])


def dart_signatures(text: np.ndarray, element: np.ndarray, weight: np.ndarray, n_texts: int) -> np.ndarray:
    """The earliest dart in each of ``COORDINATES`` places for every weighted set, as an array (texts, places).

    Every element has its own endless sequence of darts, made by hashing, with a rank, a
    height and a place; a set is hit by the darts below its elements' weights. Heights
    are thrown in layers that double (0-1, 1-3, 3-7, ...), each with as many darts per
    rank as it is high, so large weights cost little. Darts are thrown up to the rank at
    which a set should have about enough of them; sets with an empty place go on further.
    Two sets agree in a place with the probability of their weighted Jaccard similarity.
    """
    best = np.zeros((n_texts, COORDINATES), np.uint64)
    total = np.bincount(text, weights=weight, minlength=n_texts)
    reach = COORDINATES * (np.log(COORDINATES) + 2.5) / np.maximum(total, 1e-9)
    while len(text):
        layers = np.floor(np.log2(weight + 1 - 1e-12)).astype(np.int64) + 1
        owner = np.repeat(np.arange(len(text)), layers)
        layer = ranges(np.zeros(len(text), np.int64), layers)
        seed, rate = mixed(element[owner] + mixed(layer)), 2.0 ** layer
        rank, turn, thrown = np.zeros(len(owner)), 0, []
        while len(owner):
            dart = mixed(seed + np.uint64(turn * 4 + 1))
            rank = rank - np.log(_number(dart, 1)) / rate
            near = rank <= reach[text[owner]]
            owner, seed, rate, rank, dart = owner[near], seed[near], rate[near], rank[near], dart[near]
            hit = rate - 1 + _number(dart, 2) * rate <= weight[owner]
            thrown.append((text[owner[hit]], rank[hit], dart[hit]))
            turn += 1
        of, ranks, darts = (np.concatenate(x) for x in zip(*thrown))
        slot = of * COORDINATES + (mixed(darts + np.uint64(3)) % np.uint64(COORDINATES)).astype(np.int64)
        late_first = np.argsort(-ranks, kind="stable")
        flat = best.reshape(-1)
        flat[slot[late_first]] = darts[late_first]   # the earliest dart is written last
        short = (best == 0).any(axis=1) & (total > 0)
        again = short[text]
        text, element, weight = text[again], element[again], weight[again]
        reach *= 2
    return best


def _signatures(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, content, bands, sketch``; ``content`` is equal for equal weighted sets, NULL without words."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, most=SIGNED_BYTES, least=DART_BYTES):
            text, shingle, times = weighted_shingles(*text_bytes(part["text"]))
            darts = dart_signatures(text, shingle, times.astype(np.float64), part.num_rows)
            bands = np.zeros((part.num_rows, BANDS), np.uint64)
            for k in range(BAND_DARTS):
                bands = mixed(bands + darts[:, k::BAND_DARTS])
            content = np.zeros((part.num_rows, 2), np.uint64)
            for k in range(2):   # sums of hashes, whatever the order of the elements
                sums = np.r_[np.uint64(0), np.cumsum(mixed(shingle + np.uint64(k + 7)) * times.astype(np.uint64), dtype=np.uint64)]
                edges = np.searchsorted(text, np.arange(part.num_rows + 1))
                content[:, k] = sums[edges[1:]] - sums[edges[:-1]]
            worded = np.bincount(text, minlength=part.num_rows) > 0
            keys = [c.tobytes() if w else None for c, w in zip(content, worded)]
            digits = np.zeros((part.num_rows, SKETCH_LONGS * 16), np.uint64)
            digits[:, :COORDINATES] = mixed(darts) >> np.uint64(60)
            sketch = (digits.reshape(part.num_rows, SKETCH_LONGS, 16) << (np.arange(16, dtype=np.uint64) * np.uint64(4))).sum(2)

            def lists(rows: np.ndarray) -> pa.ListArray:
                return pa.ListArray.from_arrays(pa.array(np.arange(len(rows) + 1) * rows.shape[1], pa.int32()),
                                                pa.array(rows.astype(np.uint64).ravel().view(np.int64)))

            yield pa.record_batch({"doc_id": part["doc_id"], "text_hash": part["text_hash"],
                                   "content": pa.array(keys, pa.binary()), "bands": lists(bands), "sketch": lists(sketch)})

    columns = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.lower("text").alias("text"))
    return columns.mapInArrow(sign, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, "
                                    "text_hash long, content binary, bands array<long>, sketch array<long>")


def _may_be_alike(a: str, b: str, threshold: float) -> Column:
    """Whether the sketches agree in about as many darts as texts of similarity ``threshold`` do.

    The limit lies five standard deviations below what such texts have, so of a million
    pairs at the threshold itself a few are missed, and fewer above it.
    """
    differ = F.lit(0)
    for k in range(SKETCH_LONGS):
        x = F.get(a, k).bitwiseXOR(F.get(b, k))
        low = x.bitwiseOR(F.shiftrightunsigned(x, 1))
        low = low.bitwiseOR(F.shiftrightunsigned(low, 2)).bitwiseAND(F.lit(0x1111111111111111))
        differ = differ + F.bit_count(low)
    equal = threshold + (1 - threshold) / 16
    return differ <= COORDINATES * (1 - equal) + 5 * (COORDINATES * equal * (1 - equal)) ** 0.5


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the word shingles of each pair of texts."""
    sides = [weighted_shingles(*text_bytes(x)) for x in (left, right)]
    pair, shingle, times = (np.concatenate(x) for x in zip(*sides))
    order = np.lexsort((shingle, pair))
    pair, shingle, times = pair[order], shingle[order], times[order]
    both = np.flatnonzero((pair[1:] == pair[:-1]) & (shingle[1:] == shingle[:-1]))
    shared = np.bincount(pair[both], weights=np.minimum(times[both], times[both + 1]), minlength=len(left))
    total = np.bincount(pair, weights=times, minlength=len(left))
    return shared / np.maximum(total - shared, 1)


def _compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of contents with the similarity of their texts, ``alike``."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(text_slices(batches, "text_a"), "text_b"):
            yield pa.record_batch({"a": part["a"], "b": part["b"],
                                   "alike": pa.array(similarities(part["text_a"], part["text_b"]))})

    sided = (pairs.join(texts.select(F.col("content").alias("a"), F.col("text").alias("text_a")), "a")
             .join(texts.select(F.col("content").alias("b"), F.col("text").alias("text_b")), "b"))
    return sided.select("a", "b", "text_a", "text_b").mapInArrow(check, "a binary, b binary, alike double")


class _Bucket:
    """Some texts of a bucket, compared with texts of other classes that stream past."""

    def __init__(self, rows: pa.RecordBatch, threshold: float):
        order = pc.sort_indices(rows["root"])
        self.roots, self.names = (rows[c].take(order).to_numpy(zero_copy_only=False) for c in ("root", "content"))
        text, shingle, self.times = weighted_shingles(*text_bytes(rows["text"].take(order)))
        self.known, self.code = np.unique(shingle, return_inverse=True)
        self.edges = np.searchsorted(text, np.arange(len(self.names) + 1))
        self.total = np.add.reduceat(self.times, self.edges[:-1])
        self.threshold = threshold

    def compare(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """One link of each probe to every smaller-named class that has a text like it."""
        text, shingle, times = weighted_shingles(*text_bytes(probes["text"]))
        code = np.minimum(np.searchsorted(self.known, shingle), len(self.known) - 1)
        shared, edges = self.known[code] == shingle, np.searchsorted(text, np.arange(probes.num_rows + 1))
        names, links = probes["content"].to_pylist(), []
        for row, root in enumerate(probes["root"].to_pylist()):
            n, own = int(np.searchsorted(self.roots, root)), slice(edges[row], edges[row + 1])
            if not n:
                continue
            weight = np.zeros(len(self.known), np.int64)
            weight[code[own][shared[own]]] = times[own][shared[own]]
            until = self.edges[n]
            both = np.add.reduceat(np.minimum(weight[self.code[:until]], self.times[:until]), self.edges[:n])
            alike = np.flatnonzero(both >= self.threshold * (self.total[:n] + times[own].sum() - both))
            _, first = np.unique(self.roots[alike], return_index=True)
            links += [(names[row], name) for name in self.names[alike[first]]]
        return pa.record_batch({"a": pa.array([a for a, _ in links], pa.binary()), "b": pa.array([b for _, b in links], pa.binary())})


def _links_between_classes(members: DataFrame, texts: DataFrame, threshold: float) -> DataFrame:
    """Links ``a, b`` between different classes (``root``) within the buckets (``band``, ``key``) of ``members``."""
    place = ["band", "key"]
    sizes = members.join(texts.select("content", "n_bytes"), "content").groupBy(*place).agg(
        F.ceil(F.greatest(F.count("*") / PART_TEXTS, F.sum("n_bytes") / PART_BYTES)).alias("n_parts"))
    rows = members.join(sizes, place).join(texts.select("content", "text"), "content")
    placed = place_in_parts(rows, place, "content", F.col("n_parts"), F.lit(True))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return walk_parts(text_slices(batches), place, lambda homes: _Bucket(homes, threshold).compare)

    return placed.select(*place, "part", "probe", "content", "root", "text").mapInArrow(compare, "a binary, b binary").distinct()


def _rooted(docs: DataFrame, threshold: float, wordless: Column) -> DataFrame:
    """Per row ``place`` and ``root``, equal for linked documents; texts without words have the root ``wordless``.

    ``place`` orders the rows by ``doc_id`` (NULL last), text and a number of the row's own.

    Equal sets of shingles are one node of the graph, however many copies there are.
    Signatures are cut into bands, and texts that share a band are candidates. In each
    band's bucket all texts are first compared with one centre, the text that shares most
    buckets, so a large group of near copies costs one comparison per text and not one per
    pair. Afterwards the texts that may still have a link to another class in their bucket,
    going by the distances to the centre and the signatures, are compared with all of that kind,
    so no link between classes is lost to the shortcut. Large buckets are compared part by part. Comparisons use the whole texts.
    """
    spark = docs.sparkSession
    folder = new_folder(spark, "near-copies")
    _signatures(docs).withColumn("row", F.monotonically_increasing_id()).write.parquet(f"{folder}/signatures")
    signed = spark.read.parquet(f"{folder}/signatures")
    nodes = signed.where("content IS NOT NULL").groupBy("content").agg(
        F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")).alias("first"), F.first("bands").alias("bands"))
    in_bucket = nodes.select("content", "first", F.posexplode("bands").alias("band", "key"))
    shared = in_bucket.groupBy("band", "key").agg(F.count("*").alias("members")).where("members > 1")
    in_bucket.join(shared, ["band", "key"]).write.parquet(f"{folder}/buckets")
    buckets = spark.read.parquet(f"{folder}/buckets")

    wanted = buckets.groupBy("content").agg(F.first("first").alias("first"), F.sum("members").alias("popularity"))
    rows = docs.select(F.col("doc_id").alias("row_id"), F.xxhash64("text").alias("row_hash"), F.lower("text").alias("text"))
    (wanted.join(rows, F.col("first.doc_id").eqNullSafe(F.col("row_id")) & (F.col("first.text_hash") == F.col("row_hash")))
     .dropDuplicates(["content"]).select("content", "text", F.octet_length("text").alias("n_bytes")).write.parquet(f"{folder}/texts"))
    texts = spark.read.parquet(f"{folder}/texts")

    ranked = buckets.join(wanted.select("content", "popularity"), "content")
    centres = ranked.groupBy("band", "key").agg(F.max(F.struct("popularity", "content"))["content"].alias("centre"))
    placed = buckets.select("band", "key", "content").join(centres, ["band", "key"])
    to_centre = placed.where("content != centre").select(F.col("content").alias("a"), F.col("centre").alias("b")).distinct()
    compared = _compared(to_centre, texts).checkpoint()
    found = compared.where(F.col("alike") >= threshold).select("a", "b")
    classes = components(found)

    away = compared.select(F.col("a").alias("content"), F.col("b").alias("centre"), (1 - F.col("alike")).alias("away"))
    rooted = (placed.join(classes, F.col("content") == F.col("node"), "left")
              .select("band", "key", "content", "centre", F.coalesce("root", "content").alias("root")))
    split = rooted.groupBy("band", "key").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    sketches = signed.where("content IS NOT NULL").groupBy("content").agg(F.first("sketch").alias("sketch"))
    left = (rooted.join(split.select("band", "key"), ["band", "key"]).join(sketches, "content")
            .join(away, ["content", "centre"], "left").fillna(0.0, ["away"])
            .select("band", "key", F.col("content").alias("a"), "centre", "root", "sketch", "away"))
    right = left.select("band", "key", *[F.col(c).alias(f"{c}_b") for c in ("a", "root", "sketch", "away")])
    # One minus the similarity is a metric: texts whose distances to the centre differ by more cannot be linked.
    close = F.abs(F.col("away") - F.col("away_b")) <= 1 - threshold + 1e-9
    open_texts = left.join(right.withColumnsRenamed({"band": "band_b", "key": "key_b"}),
                           (F.col("band") == F.col("band_b")) & (F.col("key") == F.col("key_b")) & (F.col("root") != F.col("root_b"))
                           & close & _may_be_alike("sketch", "sketch_b", threshold), "left_semi")
    open_texts = open_texts.select("band", "key", F.col("a").alias("content"), "root").checkpoint()
    more = _links_between_classes(open_texts, texts, threshold)
    classes = components(found.union(more)).withColumnRenamed("node", "content")

    place = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_hash", "row")
    return signed.join(classes, "content", "left").select(place.alias("place"), F.coalesce("root", "content", wordless).alias("root"))


def near_copy_classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Per document ``doc_id, class_id, class_size, kept, text_hash``: its class of near copies, named by the smallest ``doc_id``.

    Documents whose five-word shingles, weighted by frequency, have a Jaccard similarity of
    at least ``threshold`` are linked, and linked documents form a class. Case is ignored.
    One row of each class is ``kept``, also of rows that repeat both ``doc_id`` and text. A
    text without words (NULL, empty) is in a class with rows that repeat it only. NULL
    ``doc_id`` comes last. Every row gives one row. ``text_hash`` tells texts with the same
    ``doc_id`` apart. An empty table gives no rows.
    """
    rooted = _rooted(docs, threshold, F.encode(F.concat_ws(":", "text_hash", "doc_id"), "utf-8"))
    sizes = rooted.groupBy("root").agg(F.min("place").alias("first"), F.count("*").alias("class_size"))
    return rooted.join(sizes, "root").select("place.doc_id", F.col("first.doc_id").alias("class_id"), "class_size",
                                             (F.col("place.row") == F.col("first.row")).alias("kept"), "place.text_hash")


def drop_near_copies(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """One row of ``docs`` for each class of ``near_copy_classes``, and one for all texts without words together.

    It is the one with the smallest ``doc_id`` (NULL last). Of rows that repeat both ``doc_id``
    and text any one stays.
    """
    rooted = _rooted(docs, threshold, F.lit(b"")).checkpoint()
    first = rooted.groupBy("root").agg(F.min("place").alias("place")).select("place.doc_id", "place.text_hash", F.lit(1).alias("first"))
    # Rows are told apart by doc_id and text only, so repeated ones are thinned out afterwards.
    rows = rooted.select("place.doc_id", "place.text_hash", F.lit(0).alias("first")).union(first)
    touched = (rows.groupBy("doc_id", "text_hash")
               .agg(F.max("first").alias("stays"), F.count_if(F.col("first") == 0).alias("times")).where("stays = 0 OR times > 1").checkpoint())
    # The columns of docs stay in a struct here, whatever their names.
    held = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    is_touched = F.col("own_id").eqNullSafe(F.col("doc_id")) & (F.col("own_hash") == F.col("text_hash"))
    single = held.join(touched, is_touched, "left_anti")
    repeated = held.join(touched.where("stays = 1"), is_touched, "left_semi").dropDuplicates(["own_id", "own_hash"])
    return single.union(repeated).select(*[F.col(f"row.`{c}`").alias(c) for c in docs.columns])
