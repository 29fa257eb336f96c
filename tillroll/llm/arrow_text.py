"""Text columns of Arrow batches as flat numpy arrays, in pieces of bounded size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BATCH_BYTES = 1 << 20   # several workers share an executor's memory


def text_slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = BATCH_BYTES, least: int = 0) -> Iterator[pa.RecordBatch]:
    """The batches cut into slices of about ``most`` bytes of text; one longer text is a slice of its own.

    Every text counts as ``least`` bytes at least, for work that needs memory for each text however short it is.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.maximum(np.array(pc.binary_length(batch[column]).fill_null(0), dtype=np.int64), least)
        piece = np.cumsum(sizes) // most
        edges = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for low, high in zip(edges, edges[1:]):
            yield batch.slice(low, high - low)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts one after the other, and the ``n + 1`` offsets between them; NULL is empty."""
    texts = column.fill_null("").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    flat = np.frombuffer(data, np.uint8)[at[0]:at[-1]] if data is not None else np.zeros(0, np.uint8)
    return flat, at - at[0]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - (ends - lengths), lengths) + np.arange(ends[-1] if len(ends) else 0)


def words(data: np.ndarray, offsets: np.ndarray, solid: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words between white space: byte starts, byte ends, and the ``n + 1`` offsets of each text's words.

    ``solid`` says which bytes belong to words, if not all but white space do.
    """
    if solid is None:
        solid = (data != 32) & ((data < 9) | (data > 13))
    first, last = solid.copy(), solid.copy()
    first[1:] &= ~solid[:-1]
    last[:-1] &= ~solid[1:]
    inner = offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    first[inner] = solid[inner]
    last[inner - 1] = solid[inner - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def joined_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, of_text: np.ndarray, keep: np.ndarray) -> pa.Array:
    """The words of each text that are to ``keep``, joined by one space."""
    kept = np.flatnonzero(keep)
    sizes = ends[kept] - starts[kept] + 1
    out = np.append(data, np.uint8(32))[ranges(starts[kept], sizes)]
    after = np.cumsum(sizes)
    out[after - 1] = 32
    edges = np.r_[0, after][np.searchsorted(kept, of_text)]
    last = edges[1:][edges[1:] > edges[:-1]] - 1   # no space after the last word of a text
    edges -= np.searchsorted(last, edges)
    out = np.delete(out, last)
    return pa.LargeStringArray.from_buffers(len(of_text) - 1, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(out)).cast(pa.string())


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each 64-bit number."""
    x = x.astype(np.uint64, copy=True)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x ^= x >> np.uint64(shift)
        x *= np.uint64(factor)
    return x ^ (x >> np.uint64(31))


_BYTE_CODES = np.random.default_rng(5).integers(0, 1 << 64, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15


def prefix_hashes(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running polynomial hashes of ``data`` and the inverse powers that ``range_hashes`` needs."""
    powers = np.full(len(data) + 1, _BASE, np.uint64)
    inverse = np.full(len(data) + 1, pow(_BASE, -1, 1 << 64), np.uint64)
    powers[:1] = inverse[:1] = 1
    np.multiply.accumulate(powers, out=powers)
    np.multiply.accumulate(inverse, out=inverse)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    return sums, inverse


def range_hashes(hashes: tuple[np.ndarray, np.ndarray], starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte range: equal ranges have equal hashes wherever they stand."""
    sums, inverse = hashes
    return mixed((sums[ends] - sums[starts]) * inverse[starts])
