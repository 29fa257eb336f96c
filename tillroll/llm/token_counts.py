"""Token counts of documents without their token ids."""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillroll.llm.arrow_text import mixed, prefix_hashes, range_hashes, ranges, text_bytes, text_slices

SLICE_BYTES = 4 << 20   # larger slices repeat fewer pre-tokens
PART_BYTES = 32 << 20
COMMON_TEXTS = 64
# The split pattern of byte-level BPE vocabularies of this kind.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


@functools.cache
def _tokenizer(path: str) -> tuple[Tokenizer, regex.Pattern | None]:
    """The tokenizer, and a pattern for the special strings it takes out of texts first."""
    tokenizer = Tokenizer.from_file(path)
    special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
    return tokenizer, regex.compile("|".join(map(regex.escape, special))) if special else None


def pre_tokens(text: str, special: regex.Pattern | None) -> list[str]:
    """The text's pre-tokens; a special string is one of its own."""
    if special is None or not (found := list(special.finditer(text))):
        return PRE_TOKEN.findall(text)
    out, end = [], 0
    for match in found:
        out += [*PRE_TOKEN.findall(text, end, match.start()), match[0]] if match.start() > end else [match[0]]
        end = match.end()
    return out + PRE_TOKEN.findall(text[end:])


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers from 0 on, each in as few bytes as the largest needs, after one byte with that width."""
    small = numbers.astype(np.min_scalar_type(int(numbers.max(initial=0))))
    return bytes([small.itemsize]) + small.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    return np.frombuffer(packed, f"u{packed[0]}", offset=1).astype(np.int64)


def _frequencies(path: str, parts: int):
    """Per slice of texts a row that names its documents, and one for each part of the vocabulary with the frequencies of its pre-tokens."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        _, special = _tokenizer(path)
        for piece in text_slices(batches, most=SLICE_BYTES):
            split = [pre_tokens(t, special) if t else [] for t in piece["text"].to_pylist()]
            coded = pa.array(itertools.chain.from_iterable(split), pa.string()).dictionary_encode()
            number, n_texts = piece["row"][0].as_py(), len(split)
            text_of = np.repeat(np.arange(n_texts), [len(s) for s in split])
            pairs, times = np.unique(coded.indices.to_numpy().astype(np.int64) * n_texts + text_of, return_counts=True)
            word, text = np.divmod(pairs, n_texts)
            data, offsets = text_bytes(coded.dictionary)
            spread = np.bincount(word, minlength=len(offsets) - 1)
            key = range_hashes(prefix_hashes(data), offsets[:-1], offsets[1:])
            key = np.where(spread > COMMON_TEXTS, mixed(key + np.uint64(number)), key)
            part = (key % np.uint64(parts)).astype(np.int64)
            by_part, pairs_by_part = np.argsort(part, kind="stable"), np.argsort(part[word], kind="stable")
            used = np.unique(part)
            rows = []
            for words, own in zip(np.split(by_part, np.searchsorted(part[by_part], used[1:])),
                                  np.split(pairs_by_part, np.searchsorted(part[word][pairs_by_part], used[1:]))):
                lengths = offsets[words + 1] - offsets[words]
                if len(words):
                    rows.append((data[ranges(offsets[words], lengths)].tobytes(), *map(_packed, (lengths, spread[words], text[own], times[own]))))
            sizes = _packed(pc.binary_length(piece["text"]).fill_null(0).to_numpy())
            names = pa.array(np.r_[0, np.full(len(rows) + 1, n_texts)], pa.int32())
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(rows) + 1, number)), pa.array([number % parts, *used.tolist()], pa.int64()),
                 *(pa.array(c, pa.binary()) for c in zip((None, None, None, None, sizes), *rows)),
                 pa.ListArray.from_arrays(names, piece["doc_id"])], ["slice", "part", "letters", "lengths", "spread", "texts", "times", "doc_ids"])
    return count


def _pieces(path: str):
    """For each part of a slice's vocabulary the pieces that it gives every text, counting those of a pre-token once per part."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, _ = _tokenizer(path)
        known: dict[str, int] = {}
        here = None
        for batch in batches:
            texts, pieces = [], []
            for part, letters, *numbers in zip(*(batch[c].to_pylist() for c in ("part", "letters", "lengths", "spread", "texts", "times"))):
                if letters is None:
                    texts.append(None)
                    pieces.append(numbers[-1])
                    continue
                if part != here:
                    here, known = part, {}
                lengths, spread, text, times = map(_unpacked, numbers)
                ends = pa.py_buffer(np.r_[0, np.cumsum(lengths)].astype(np.int32))
                words = pa.StringArray.from_buffers(len(lengths), ends, pa.py_buffer(letters)).to_pylist()
                new = [w for w in words if w not in known]
                known.update(zip(new, map(len, tokenizer.encode_batch_fast(new, add_special_tokens=False))))
                n = np.bincount(text, weights=np.repeat([known[w] for w in words], spread) * times)
                some = np.flatnonzero(n)
                texts.append(_packed(some))
                pieces.append(_packed(n[some]))
            yield pa.record_batch({"slice": batch["slice"], "texts": pa.array(texts, pa.binary()), "pieces": pa.array(pieces, pa.binary()),
                                   "doc_ids": batch["doc_ids"]})
    return count


def _sums(limit: int):
    """The documents of one slice with the sums of their pieces."""
    def add(rows: pa.Table) -> pa.Table:
        head = rows.filter(pc.is_null(rows["texts"]))
        sizes = _unpacked(head["pieces"][0].as_py())
        n = np.zeros(len(sizes), np.int64)
        for texts, pieces in zip(rows["texts"].to_pylist(), rows["pieces"].to_pylist()):
            if texts is not None:
                n[_unpacked(texts)] += _unpacked(pieces)
        return pa.table({"doc_id": pc.list_flatten(head["doc_ids"]), "n_bytes": pa.array(sizes), "n_tokens": pa.array(n), "over_limit": pa.array(n > limit)})
    return add


def token_counts(docs: DataFrame, path: str, limit: int = 512) -> DataFrame:
    """Per document ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit`` tokens).

    ``path`` names a byte-level BPE file of the tokenizers library, readable on every
    executor. Counts equal the library's, without begin, end or added tokens; special
    strings inside a text count as their one token. NULL and empty texts have none.
    Every row gives one row, repeated ones too; an empty table gives none. ``docs`` must give
    the same rows in the same order when it is read again, as a stored table does.

    The vocabulary of the whole collection is dealt to parts by hash, one for every
    ``PART_BYTES`` of text. There the pieces of each distinct pre-token are counted once and joined
    to its frequencies in the documents, which arrive as one row per part and slice of
    ``SLICE_BYTES`` of text. Pre-tokens in more than ``COMMON_TEXTS`` texts of a slice would pile up in
    their part, so these few are spread over all parts, and counted once in each.
    """
    columns = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    id_type = columns.schema["doc_id"].dataType.simpleString()
    parts = 1 + (docs.select(F.sum(F.octet_length("text"))).first()[0] or 0) // PART_BYTES
    frequencies = columns.mapInArrow(_frequencies(path, parts), "slice long, part long, letters binary, lengths binary, spread binary, "
                                                                f"texts binary, times binary, doc_ids array<{id_type}>")
    pieces = frequencies.repartition("part").sortWithinPartitions("part").mapInArrow(
        _pieces(path), f"slice long, texts binary, pieces binary, doc_ids array<{id_type}>")
    return pieces.groupBy("slice").applyInArrow(_sums(limit), f"doc_id {id_type}, n_bytes long, n_tokens long, over_limit boolean")
