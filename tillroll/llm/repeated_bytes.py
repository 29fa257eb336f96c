"""Byte strings that repeat across a collection, by sorting many documents' suffixes column by column."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from tillroll.llm.arrow_text import mixed, prefix_hashes, range_hashes, ranges, text_bytes, text_slices

SEED_BYTES = 24   # length of the strings by which repeats are aligned
CHUNK_ROWS = 100_000
ONLY_ONE, FIRST, FURTHER = range(3)   # a seed's place in its slice of texts, held in the two lowest bits of its hash


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text number, hash, place, and first and last string start of every anchor.

    Each string of ``length`` bytes is anchored at the seed with the smallest hash in it
    (the leftmost of equal ones), so equal strings have equal anchors at the same distance.
    The two lowest bits of the hashes are 0.
    """
    n, width = len(data), length - SEED_BYTES + 1
    if n < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = prefix_hashes(data)
    place = np.arange(n - SEED_BYTES + 1)
    least = (range_hashes(hashes, place, place + SEED_BYTES) >> np.uint64(32) << np.uint64(32)) | place.astype(np.uint64)
    have = 1   # minimum over `have` seeds from each place on
    while have < width:
        step = min(have, width - have)
        least = np.minimum(least[:len(least) - step], least[step:])
        have += step
    anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)   # of the string that starts at each place
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(anchor)]
    inside = np.flatnonzero(np.arange(len(anchor)) + length <= offsets[text + 1])
    anchor, text = anchor[inside], text[inside]
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])][:len(anchor)])
    last = np.r_[first[1:], len(anchor)][:len(first)] - 1
    at = anchor[first]
    return text[first], range_hashes(hashes, at, at + SEED_BYTES).view(np.int64) & -4, at, inside[first], inside[last]


def _places_in_slice(seed: np.ndarray) -> np.ndarray:
    """For each seed whether it is the only one of its kind, the first of several or a further one."""
    _, first, kind, times = np.unique(seed, return_index=True, return_inverse=True, return_counts=True)
    place = np.where(times[kind] > 1, FURTHER, ONLY_ONE)
    place[first[times > 1]] = FIRST
    return place


def _shared_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted seeds without those that occur only once in all texts."""
    last, before = None, 1   # the row held back until the next one is known, and the hash before it; no hash is odd
    for batch in itertools.chain(batches, [None]):
        known = [b for b in (last, batch) if b is not None and b.num_rows]
        if not known:
            continue
        rows = pa.Table.from_batches(known)
        marked = rows["seed"].to_numpy()
        around = np.r_[before, marked & -4, 1]
        same = around[1:] == around[:-1]
        keep = same[1:] | same[:-1] | (marked & 3 != ONLY_ONE)
        if batch is not None:
            keep[-1], before = False, around[-3]
            last = rows.slice(len(marked) - 1).combine_chunks().to_batches()[0]
        kept = np.flatnonzero(keep)
        yield pa.record_batch({"seed": pa.array(marked[kept] & -4), "doc_key": pa.array(rows["doc_key"].to_numpy()[kept])})


def repeated_strings(group: np.ndarray, columns: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest column at which each row starts a string that an earlier row of its group has there as well.

    ``columns[c, r]`` is byte ``c`` of row ``r``, 256 where the row has none; ``group`` is ascending.
    A row without such a start gets the number of columns and -1.

    From the last column to the first, every row gets one more symbol in front. The rows
    of a group are kept in the order of their suffixes, with the common prefix of
    neighbours: the next order is that of the new symbols, then the old order, and a common
    prefix is one longer than the smallest one between the two rows before.
    """
    n_columns, n = columns.shape
    low, high = np.full(n, n_columns), np.full(n, -1)
    order, common = np.arange(n), np.zeros(n, np.int64)
    for c in range(n_columns - 1, -1, -1):
        symbol = columns[c, order].astype(np.int64)
        key = group[order] * 512 + symbol
        sort = np.argsort(key, kind="stable")
        before, now = sort[:-1], sort[1:]
        same = (key[now] == key[before]) & (symbol[now] < 256)
        longer = np.where(same, common[now] + 1, 0)
        far = np.flatnonzero(same & (now != before + 1))
        if len(far):
            edges = np.stack([before[far] + 1, now[far] + 1], axis=1).ravel()
            longer[far] = np.minimum.reduceat(np.r_[common, 0], edges)[::2] + 1
        order, common = order[sort], np.r_[0, longer]
        if n_columns - c >= length and (common >= length).any():
            first = np.flatnonzero(common < length)
            earliest = np.repeat(np.minimum.reduceat(order, first), np.diff(np.r_[first, n]))
            later = order[order != earliest]
            low[later], high[later] = c, np.maximum(high[later], c)
    return low, high


def _copied_in_slice(data: np.ndarray, seed: np.ndarray, at: np.ndarray, first: np.ndarray, sizes: np.ndarray, place: list[np.ndarray]) -> np.ndarray:
    """Which segments equal one around the same seed in an earlier place among those at hand, byte for byte."""
    if not len(seed):
        return np.zeros(0, bool)
    content = mixed(range_hashes(prefix_hashes(data), first, first + sizes) + mixed(seed.view(np.uint64) + (at - first).astype(np.uint64)))
    order = np.lexsort((*place[::-1], content))
    opens = np.r_[True, np.diff(content[order]) != 0]
    earliest = np.zeros(len(order), np.int64)
    earliest[order] = order[np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    copied = (sizes == sizes[earliest]) & np.any([x != x[earliest] for x in place], axis=0)
    some = np.flatnonzero(copied)
    if len(some):
        differs = data[ranges(first[some], sizes[some])] != data[ranges(first[earliest[some]], sizes[some])]
        copied[some[np.add.reduceat(differs, np.cumsum(sizes[some]) - sizes[some]) > 0]] = False
    return copied


def _without_repeats(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Sorted segments without those at the same place of the same document as the one before, which come from repeated rows."""
    now, before = rows.slice(1), rows.slice(0, rows.num_rows - 1)
    again = pc.or_(pc.fill_null(pc.equal(now["doc_id"], before["doc_id"]), False), pc.and_(pc.is_null(now["doc_id"]), pc.is_null(before["doc_id"])))
    for name in ("seed", "text_hash", "at"):
        again = pc.and_(again, pc.equal(now[name], before[name]))
    return rows.filter(pa.concat_arrays([pa.array([True]), pc.invert(again)]))


def _covered(length: int):
    """Sorted segments in, covered byte ranges out. Whole groups are worked through together, about ``CHUNK_ROWS`` at a time."""
    lead = length - SEED_BYTES

    def spans(rows: pa.Table) -> pa.RecordBatch:
        rows = _without_repeats(rows.combine_chunks().to_batches()[0])
        seed, at = rows["seed"].to_numpy(), rows["at"].to_numpy().astype(np.int64)
        start = rows["start"].to_numpy().astype(np.int64)
        data, offsets = text_bytes(rows["segment"].cast(pa.large_binary()).view(pa.large_string()))
        columns = np.full((lead + length, len(seed)), 256, np.uint16)
        sizes = np.diff(offsets)
        columns[ranges(lead - (at - start), sizes), np.repeat(np.arange(len(seed)), sizes)] = data
        low, high = repeated_strings(np.cumsum(np.r_[0, seed[1:] != seed[:-1]]), columns, length)
        found = np.flatnonzero(high >= 0)
        begin = at[found] - lead + low[found]
        end = at[found] - lead + high[found] + length
        picked = rows.take(pa.array(found))
        return pa.record_batch({"doc_id": picked["doc_id"], "text_hash": picked["text_hash"],
                                "start": pa.array(begin), "end": pa.array(end)})

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            known = batch.filter(pc.is_null(batch["segment"]))   # covered whole, as found before
            if known.num_rows:
                yield pa.record_batch({"doc_id": known["doc_id"], "text_hash": known["text_hash"], "start": known["start"].cast(pa.int64()),
                                       "end": pc.add(known["start"], known["size"]).cast(pa.int64())})
                batch = batch.filter(pc.is_valid(batch["segment"]))
            if not batch.num_rows:
                continue
            seed = batch["seed"].to_numpy()
            if held and sum(b.num_rows for b in held) >= CHUNK_ROWS:
                last = held[-1]["seed"][-1].as_py()
                cut = int(np.searchsorted(seed, last, "right"))
                if cut < batch.num_rows:
                    yield spans(pa.Table.from_batches([*held, batch.slice(0, cut)]))
                    held, batch = [], batch.slice(cut)
            held.append(batch)
        if held:
            yield spans(pa.Table.from_batches(held))
    return walk


REMOVAL = [StructField("removed", ArrayType(StructType([StructField("start", LongType()), StructField("end", LongType())]))),
           StructField("kept", BinaryType())]


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merges each text's covered ranges and cuts them out."""
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    for part in text_slices(batches):
        removed, kept = [], []
        for text, own, found in zip(part["text"].cast(pa.binary()).to_pylist(), part["text_hash"].to_pylist(), part["covered"].to_pylist()):
            merged: list[dict] = []
            for x in found or ():
                if x["text_hash"] != own:
                    continue   # another text with the same key
                if merged and x["start"] <= merged[-1]["end"]:
                    merged[-1]["end"] = max(merged[-1]["end"], x["end"])
                else:
                    merged.append({"start": x["start"], "end": x["end"]})
            text = text or b""
            edges = [0, *(e for x in merged for e in (x["start"], x["end"])), len(text)]
            removed.append(merged)
            kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        columns = [c for c in part.schema.names if c not in ("covered", "covered_key")]
        yield pa.RecordBatch.from_arrays([*(part[c] for c in columns), pa.array(removed, span), pa.array(kept, pa.binary())],
                                         [*columns, "removed", "kept"])


def drop_repeated_bytes(docs: DataFrame, length: int = 100, carried: list[str] | None = None) -> DataFrame:
    """The ``carried`` columns of ``docs`` (default: all) with ``removed`` and ``kept``: the byte ranges that repeat earlier text, and the bytes that are left.

    A byte of the UTF-8 text is removed if a string of ``length`` bytes covers it that also
    starts earlier: in a document with a smaller ``doc_id`` (NULL last), or earlier in the same
    one. ``removed`` lists the merged ranges as ``start`` and ``end`` (exclusive) and ``kept`` is
    binary, as a range may cut a character. Columns of these names are replaced. Strings are
    judged on the input, and none crosses documents. NULL counts as empty. Rows that repeat both
    ``doc_id`` and ``text`` count as one document and lose the same bytes. Empty tables give no rows.

    Equal strings share an anchor, a short seed chosen by its hash, about every 39 bytes. Only
    seeds that occur more than once go on: their surroundings are gathered by seed, where
    ``repeated_strings`` sorts them column by column, all documents at once. Spark sorts the
    segments (on disk where needed), so a task reads them one after the other. Of equal segments
    in a slice of texts only the earliest is sent; the others are covered whole. So a
    passage that a third of all documents share reaches its seed's task about once per slice.
    The same holds for counting seeds.
    """
    names = [c for c in carried or docs.columns if c not in ("removed", "kept")]
    extra = [F.col(f"`{c}`") for c in names if c not in ("doc_id", "text")]
    # Both joins below use the same columns and key, so that Spark shuffles the texts once.
    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.xxhash64("doc_id", F.xxhash64("text")).alias("doc_key"),
                        *([F.struct(*extra).alias("extra")] if extra else []))

    def list_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            text, seed, *_ = _anchors(*text_bytes(part["text"]), length)
            yield pa.record_batch({"seed": pa.array(seed | _places_in_slice(seed), pa.int64()), "doc_key": part["doc_key"].take(pa.array(text))})

    seeds = keyed.select("text", "doc_key").mapInArrow(list_seeds, "seed long, doc_key long")
    # A further seed of a slice is known to be shared: it needn't meet the others, and goes with its document.
    further = F.col("seed").bitwiseAND(3) == FURTHER
    met = seeds.repartition(F.when(further, F.col("doc_key")).otherwise(F.col("seed").bitwiseAND(-4))).sortWithinPartitions("seed")
    shared = (met.mapInArrow(_shared_seeds, "seed long, doc_key long")
              .groupBy(F.col("doc_key").alias("sharing")).agg(F.collect_set("seed").alias("seeds")))
    id_type = docs.schema["doc_id"].dataType.simpleString()

    def cut_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part["text"])
            text, seed, at, first, last = _anchors(data, offsets, length)
            lists = part["seeds"]
            wanted = np.unique(lists.flatten().to_numpy())
            use = np.flatnonzero(np.isin(seed, wanted))
            text, seed, at, first, last = (x[use] for x in (text, seed, at, first, last))
            sizes, rows = last - first + length, pa.array(text)
            document = pc.rank(part["doc_id"], null_placement="at_end", tiebreaker="dense").to_numpy().astype(np.int64)
            copied = _copied_in_slice(data, seed, at, first, sizes, [document[text], part["text_hash"].to_numpy()[text], at - offsets[text]])
            sent = np.flatnonzero(~copied)
            segments = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(sent), [
                None, pa.py_buffer(np.r_[0, np.cumsum(sizes[sent])].astype(np.int64)), pa.py_buffer(data[ranges(first[sent], sizes[sent])])])
            segments = segments.take(pa.array(np.cumsum(~copied) - 1, mask=copied))
            yield pa.record_batch({"seed": pa.array(seed, pa.int64()), "doc_id": part["doc_id"].take(rows), "text_hash": part["text_hash"].take(rows),
                                   "at": pa.array(at - offsets[text], pa.int32()), "start": pa.array(first - offsets[text], pa.int32()),
                                   "size": pa.array(sizes, pa.int32()), "segment": segments.cast(pa.binary())})

    segments = (keyed.join(shared, F.col("doc_key") == F.col("sharing")).select("doc_id", "text_hash", "text", "seeds")
                .mapInArrow(cut_segments, f"seed long, doc_id {id_type}, text_hash long, at int, start int, size int, segment binary"))
    spread = F.when(F.isnull("segment"), F.xxhash64("doc_id", "text_hash", "at")).otherwise(F.col("seed"))
    in_order = (segments.repartition(spread)
                .sortWithinPartitions("seed", F.isnull("doc_id"), "doc_id", "text_hash", "at"))
    spans = F.sort_array(F.collect_list(F.struct("start", "end", "text_hash")))
    covered = (in_order.mapInArrow(_covered(length), f"doc_id {id_type}, text_hash long, start long, end long")
               .groupBy(F.xxhash64("doc_id", "text_hash").alias("covered_key")).agg(spans.alias("covered")))
    joined = keyed.join(covered, F.col("doc_key") == F.col("covered_key"), "left")
    out = joined.mapInArrow(_remove, StructType([*keyed.schema.fields, *REMOVAL]))
    return out.select(*[F.col(c) if c in ("doc_id", "text") else F.col(f"extra.`{c}`").alias(c) for c in names], "removed", "kept")


def removal_digests(cleaned: DataFrame) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``, from ``drop_repeated_bytes``."""
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return cleaned.select("doc_id", (n_removed + F.octet_length("kept")).alias("n_bytes"), n_removed.alias("n_removed"),
                          F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
