"""Passages of words that stand in an earlier document already, found level by level with windows of doubling length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.llm.arrow_text import joined_words, mixed, prefix_hashes, range_hashes, text_bytes, words

WINDOW_WORDS = 13
SHORTEST_LEVEL = 7   # windows of so many words or fewer are the first level
SHEET_BYTES, SHELF_BYTES = 1 << 20, 24 << 20   # text of a sheet, and text whose windows meet on one shelf
WINDOWS = "shelf int, sheet int, hashes binary, places binary"


def levels(window: int) -> list[int]:
    """Window lengths of the levels: each is at most twice the one before, and the last is ``window``."""
    out = [window]
    while out[0] > SHORTEST_LEVEL:
        out.insert(0, -(-out[0] // 2))
    return out


class _Sheet:
    """The words of some documents and the hashes of all their windows."""

    def __init__(self, rows: pa.Table):
        self.data, offsets = text_bytes(rows["text"].combine_chunks())
        self.starts, self.ends, self.of_text = words(self.data, offsets)
        self.text = np.repeat(np.arange(rows.num_rows), np.diff(self.of_text))
        # Later documents have larger places; those without an id come last, all in one place.
        self.place = rows["doc_id"].combine_chunks().cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        self.code = range_hashes(prefix_hashes(self.data), self.starts, self.ends)

    def hashes(self, length: int) -> np.ndarray:
        """The hash of the window of ``length`` words from every word on, across documents too."""
        out, have = self.code, 1
        while have < length:
            step = min(have, length - have)
            out = mixed(mixed(out[:max(0, len(out) - step)]) + out[step:])
            have += step
        return out

    def inside(self, length: int) -> np.ndarray:
        """Whether the window from each word on lies in one document."""
        return self.text[:max(0, len(self.text) - length + 1)] == self.text[length - 1:]

    def anchors(self, half: np.ndarray, n_halves: int) -> np.ndarray:
        """Where the smallest of the ``n_halves`` hashes from every word on stands, the first of equal ones."""
        at, have = np.arange(len(half)), 1
        while have < n_halves:
            step = min(have, n_halves - have)
            left, right = at[:max(0, len(at) - step)], at[step:]
            at = np.where(half[right] < half[left], right, left)
            have += step
        return at

    def candidates(self, length: int, shorter: int, shared: np.ndarray, first: bool) -> np.ndarray:
        """The windows of ``length`` words that may stand in several documents, as their parts of ``shorter`` words do."""
        half, inside = self.hashes(shorter), self.inside(length)
        repeated = np.isin(half, shared)
        if first:   # of the parts only the anchor was looked up
            return np.flatnonzero(repeated[self.anchors(half, length - shorter + 1)] & inside)
        return np.flatnonzero(repeated[:len(inside)] & repeated[length - shorter:] & inside)


def _least(hashes: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For every entry the smallest place of its hash."""
    order = np.lexsort((places, hashes))
    opens = np.r_[True, np.diff(hashes[order]) != 0][:len(order)]
    out = np.zeros(len(order), np.int64)
    out[order] = places[order][np.maximum.accumulate(np.where(opens, np.arange(len(order)), 0))]
    return out


def _sent(name: int, shelves: int, hashes: np.ndarray, places: np.ndarray, last: bool) -> pa.Table:
    """What sheet ``name`` sends of its windows, one row per shelf.

    Every hash goes once, at the last level with its earliest document's place. At the
    others it goes a second time if several documents of the sheet have it.
    """
    order = np.lexsort((places, hashes))
    hashes, places = hashes[order], places[order]
    new = np.r_[True, (np.diff(hashes) != 0) | (np.diff(places) != 0)][:len(hashes)]
    hashes, places = hashes[new], places[new]
    opens = np.r_[True, np.diff(hashes) != 0][:len(hashes)]
    if not last:
        opens |= np.r_[False, opens[:-1]][:len(hashes)]
    hashes, places = hashes[opens], places[opens]
    shelf = (hashes % np.uint64(shelves)).astype(np.int64)
    order = np.argsort(shelf, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(shelf[order]) > 0][:len(order)]).tolist()
    parts = [order[a:b] for a, b in zip(edges, [*edges[1:], len(order)])]
    return pa.table({"shelf": pa.array([int(shelf[p[0]]) for p in parts], pa.int32()), "sheet": pa.array([name] * len(parts), pa.int32()),
                     "hashes": pa.array([hashes[p].tobytes() for p in parts], pa.binary()),
                     "places": pa.array([places[p].tobytes() if last else None for p in parts], pa.binary())})


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _returned(rows: pa.Table, hashes: np.ndarray, chosen: np.ndarray) -> pa.Table:
    """The chosen hashes, each to the sheet that sent it."""
    ends = np.cumsum([len(h) // 8 for h in rows["hashes"].to_pylist()]).tolist()
    parts = [hashes[a:b][chosen[a:b]].tobytes() for a, b in zip([0, *ends], ends)]
    return pa.table({"sheet": rows["sheet"], "hashes": pa.array(parts, pa.binary())})


def _shared(rows: pa.Table) -> pa.Table:
    """The hashes of a shelf that several documents have."""
    hashes = _numbers(rows["hashes"], np.uint64)
    _, which, times = np.unique(hashes, return_inverse=True, return_counts=True)
    return _returned(rows, hashes, (times > 1)[which])


def _earlier(rows: pa.Table) -> pa.Table:
    """The hashes of a shelf that stand in an earlier document than in the sheet that sent them."""
    hashes, places = _numbers(rows["hashes"], np.uint64), _numbers(rows["places"], np.int64)
    return _returned(rows, hashes, places > _least(hashes, places))


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, carried: list[str] | None = None) -> DataFrame:
    """The ``carried`` columns of ``docs`` (default: all) with ``n_words``, ``n_removed`` and ``kept``: the words that repeat no earlier document.

    A word is removed if ``window`` consecutive words around it also stand, in this order, in a
    document with a smaller ``doc_id`` (an integer; NULL comes last, and rows without an id or
    with the same one remove nothing from one another). Words are what stands between white
    space, compared exactly. ``kept`` joins the words that are left with one space. Windows are
    judged on the input. Columns of the three names are replaced. NULL and empty texts have no
    words. Every row gives one row, repeated ones too; an empty table gives none.

    The levels start with short windows. Only those that several documents share are
    looked at again at twice the length, until the length is ``window`` or none survives. At the
    first level the part with the smallest hash stands for all parts of a longer window,
    so one word in four is looked up, and equal windows still meet.

    Documents are dealt to sheets of about a megabyte. A sheet sends every hash once,
    packed by shelf (a share of all hashes), so a passage in a third of all documents is one
    entry per sheet. Shelves send back the hashes that go on. All levels read the texts
    from the same shuffle.
    """
    names = [c for c in carried or docs.columns if c not in ("n_words", "n_removed", "kept")]
    size = docs.select(F.sum(F.octet_length("text"))).first()[0] or 0
    sheets, shelves, lengths = size // SHEET_BYTES + 1, size // SHELF_BYTES + 1, levels(window)
    rows = docs.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(sheets)).cast("int").alias("sheet"), "doc_id", "text",
                       F.struct("doc_id", *[F.col(f"`{c}`") for c in names if c not in ("doc_id", "text")]).alias("row"))
    texts = rows.groupBy("sheet")

    def first_level(table: pa.Table) -> pa.Table:
        sheet, length = _Sheet(table), lengths[0]
        hashes, at = sheet.hashes(length), np.flatnonzero(sheet.inside(length))
        if len(lengths) > 1:
            at = np.unique(sheet.anchors(hashes, lengths[1] - length + 1)[sheet.inside(lengths[1])])
        return _sent(table["sheet"][0].as_py(), shelves, hashes[at], sheet.place[sheet.text[at]], len(lengths) == 1)

    def next_level(level: int):
        def look(table: pa.Table, shared: pa.Table) -> pa.Table:
            sheet, length = _Sheet(table), lengths[level]
            at = sheet.candidates(length, lengths[level - 1], _numbers(shared["hashes"], np.uint64), level == 1)
            return _sent(table["sheet"][0].as_py(), shelves, sheet.hashes(length)[at], sheet.place[sheet.text[at]], length == window)
        return look

    def remove(table: pa.Table, earlier: pa.Table) -> pa.Table:
        sheet = _Sheet(table)
        at = np.flatnonzero(sheet.inside(window))
        hashes, places = sheet.hashes(window)[at], sheet.place[sheet.text[at]]
        gone = at[np.isin(hashes, _numbers(earlier["hashes"], np.uint64)) | (places > _least(hashes, places))]
        change = np.zeros(len(sheet.text) + 1, np.int64)
        change[gone] += 1
        change[gone + window] -= 1
        keep = np.cumsum(change)[:-1] == 0
        n_removed = np.diff(np.r_[0, np.cumsum(~keep)][sheet.of_text])
        return pa.table({"row": table["row"], **({"text": table["text"]} if "text" in names else {}), "n_words": np.diff(sheet.of_text),
                         "n_removed": n_removed, "kept": joined_words(sheet.data, sheet.starts, sheet.ends, sheet.of_text, keep)})

    sent = texts.applyInArrow(first_level, WINDOWS)
    for level in range(1, len(lengths)):
        shared = sent.groupBy("shelf").applyInArrow(_shared, "sheet int, hashes binary")
        sent = texts.cogroup(shared.groupBy("sheet")).applyInArrow(next_level(level), WINDOWS)
    earlier = sent.groupBy("shelf").applyInArrow(_earlier, "sheet int, hashes binary")
    own = [rows.schema["row"], *([rows.schema["text"]] if "text" in names else [])]
    out = texts.cogroup(earlier.groupBy("sheet")).applyInArrow(remove, StructType([
        *own, StructField("n_words", LongType()), StructField("n_removed", LongType()), StructField("kept", StringType())]))
    return out.select(*["text" if c == "text" else F.col(f"row.`{c}`").alias(c) for c in names], "n_words", "n_removed", "kept")
