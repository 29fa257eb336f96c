"""SentencePiece BPE encoding and decoding with numpy, many words at a time."""

from __future__ import annotations

import functools
import hashlib
import heapq
import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from tillroll.llm.arrow_text import ranges, text_slices

SPACE = "▁"   # how the vocabulary writes a space
NO_RANK = np.iinfo(np.int32).max
LONG_WORD = 512   # characters from which on a word is merged rank by rank


class PairTable:
    """Looks up what an adjacent pair of pieces merges into, for whole arrays of pairs.

    Hash tables of falling size without chains: a key that finds its slot taken goes to the next table.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.levels, bits = [], 20
        while len(keys):
            slots = self._slots(keys, bits, len(self.levels))
            table_keys, table_values = np.full(1 << bits, -1, np.int64), np.full(1 << bits, -1, np.int32)
            _, first = np.unique(slots, return_index=True)
            table_keys[slots[first]], table_values[slots[first]] = keys[first], values[first]
            self.levels.append((bits, table_keys, table_values))
            rest = np.ones(len(keys), bool)
            rest[first] = False
            keys, values, bits = keys[rest], values[rest], max(10, bits - 4)

    @staticmethod
    def _slots(keys: np.ndarray, bits: int, level: int) -> np.ndarray:
        factor = np.uint64((0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)[level % 3] + 2 * level)
        return ((keys.astype(np.uint64) * factor) >> np.uint64(64 - bits)).astype(np.int64)

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The merged piece of each pair, or -1."""
        found = np.full(len(keys), -1, np.int32)
        for level, (bits, table_keys, table_values) in enumerate(self.levels):
            slots = self._slots(keys, bits, level)
            hit = table_keys[slots] == keys
            found[hit] = table_values[slots[hit]]
        return found


class PieceCodec:
    """Encodes and decodes as the sentencepiece library does, for BPE models with byte fallback.

    Works for models that leave texts as they are but for spaces, which become ``SPACE``,
    and whose pieces hold a space at their start only, so that no merge crosses words.
    """

    def __init__(self, path: str):
        library = sentencepiece.SentencePieceProcessor(model_file=path)
        size = library.get_piece_size()
        pieces = [library.id_to_piece(i) for i in range(size)]
        plain = [i for i in range(size) if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))]
        if any(SPACE in pieces[i].lstrip(SPACE) for i in plain) or library.normalize(" ﬁ  a ") != f"{SPACE * 2}ﬁ{SPACE * 2}a{SPACE}":
            raise ValueError("the model rewrites texts or has pieces that span words")
        ids = {pieces[i]: i for i in plain}
        self.size, self.end_id = size, library.eos_id()
        self.first_byte = library.piece_to_id("<0x00>")
        order = sorted({-library.get_score(i) for i in plain})
        rank_of = {score: k for k, score in enumerate(order)}
        self.rank = np.full(size + 1, NO_RANK, np.int32)   # the last entry answers for "no merge"
        self.rank[plain] = [rank_of[-library.get_score(i)] for i in plain]
        self.letters = np.arange(-1, -0x110001, -1, dtype=np.int32)   # unknown characters: minus code point minus one
        for piece, i in ids.items():
            if len(piece) == 1:
                self.letters[ord(piece)] = i
        pairs = [(ids[p[:k]], ids[p[k:]], i) for p, i in ids.items() for k in range(1, len(p))
                 if p[:k] in ids and p[k:] in ids]
        left, right, merged = (np.array(x, dtype=np.int64) for x in zip(*pairs))
        self.pairs = PairTable(left * size + right, merged.astype(np.int32))
        # Pieces after whose making a better merge may come up; these are made one at a time in a word.
        self.one_by_one = np.zeros(size + 1, bool)
        for part in (left, right):
            self.one_by_one[part[self.rank[part] >= self.rank[merged]]] = True
        scores, times = np.unique(self.rank[plain], return_counts=True)
        self.one_by_one[:-1] |= np.isin(self.rank[:-1], scores[times > 1])
        self.longest = max(len(p) for p in ids)
        self.as_bytes = [p.replace(SPACE, " ").encode() for p in pieces]
        for i in range(size):
            if library.is_byte(i):
                self.as_bytes[i] = bytes([int(pieces[i][3:5], 16)])
            elif library.is_control(i):
                self.as_bytes[i] = b""
        self.id_text = [str(i) for i in range(size)]

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words one after the other, and the number of ids of each word (none may be empty).

        In every round each word finds the best rank among its adjacent pairs and merges
        that pair, leftmost first; words without a pair left drop out of the rounds.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.letters[np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)]
        owner = np.repeat(np.arange(len(words)), lengths)
        long = (lengths >= LONG_WORD)[owner]
        done = [self._merge_by_rank(symbols[long], owner[long])] if long.any() else []
        symbols, owner = symbols[~long], owner[~long]
        joined = np.full(len(symbols), -1, np.int32)   # what each symbol and the next one merge into
        self._join(symbols, owner, joined, np.arange(len(symbols) - 1))
        while len(symbols):
            rank = self.rank[joined]
            starts = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            sizes = np.diff(np.r_[starts, len(symbols)])
            best = np.repeat(np.minimum.reduceat(rank, starts), sizes)
            live = best < NO_RANK
            if not live.all():
                done.append((owner[~live], symbols[~live]))
            at = np.flatnonzero(live & (rank == best))
            if not len(at):
                break
            new_word = np.r_[True, owner[at[1:]] != owner[at[:-1]]]
            new_run = new_word | np.r_[True, np.diff(at) > 1]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            # Of overlapping pairs every second one; of pieces to be made alone the first in the word.
            at = at[((np.arange(len(at)) - run_start) % 2 == 0) & (new_word | ~self.one_by_one[joined[at]])]
            symbols[at] = joined[at]
            live[at + 1] = False
            at = (np.cumsum(live) - 1)[at]
            symbols, owner, joined = symbols[live], owner[live], joined[live]
            self._join(symbols, owner, joined, np.r_[at, at[at > 0] - 1])
        owner, symbols = (np.concatenate(x) for x in zip(*done)) if done else (owner, symbols)
        order = np.argsort(owner, kind="stable")
        return self._with_bytes(owner[order], symbols[order], len(words))

    def _merge_by_rank(self, symbols: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merges the pairs of long words in the order of their ranks; returns the owners and symbols left.

        A merged symbol is skipped by links between its neighbours, and only the pairs beside it are looked up anew, so the
        work does not grow with the square of a word's length. All pairs of the best rank are
        merged at once, but for those close behind one after which a better merge comes up.
        That merge and what follows from it stay within one piece, so farther ones can't be touched.
        """
        n = len(symbols)
        after, before = np.arange(1, n + 1), np.arange(-1, n - 1)
        alive, joined = np.ones(n, bool), np.full(n, -1, np.int32)
        waiting: dict[int, list[np.ndarray]] = {}
        ranks: list[int] = []

        def look_up(at: np.ndarray) -> None:
            joined[at] = -1
            at = at[after[at] < n]
            right = after[at]
            fit = (owner[at] == owner[right]) & (symbols[at] >= 0) & (symbols[right] >= 0)
            at, right = at[fit], right[fit]
            joined[at] = self.pairs.get(symbols[at].astype(np.int64) * self.size + symbols[right])
            wait(at[joined[at] >= 0])

        def wait(at: np.ndarray) -> None:
            rank = self.rank[joined[at]]
            order = np.argsort(rank, kind="stable")
            for part in np.split(at[order], np.flatnonzero(np.diff(rank[order])) + 1) if len(at) else ():
                best = int(self.rank[joined[part[0]]])
                if best not in waiting:
                    waiting[best] = []
                    heapq.heappush(ranks, best)
                waiting[best].append(part)

        def brings_better(at: np.ndarray, rank: int) -> np.ndarray:
            """Whether a merge at each place may bring up a pair of the same or a better rank."""
            merged, left, right = joined[at], before[at], after[after[at]]
            out = np.zeros(len(at), bool)
            has_left, has_right = np.flatnonzero(left >= 0), np.flatnonzero(right < n)
            pairs = [(has_left, symbols[left[has_left]], merged[has_left]), (has_right, merged[has_right], symbols[right[has_right]])]
            # The neighbour may be a pair of this rank too, and be merged just before.
            far_left = np.where(left >= 0, before[left], -1)
            twice = np.flatnonzero((far_left >= 0) & (self.rank[joined[far_left]] == rank))
            pairs.append((twice, joined[far_left[twice]], merged[twice]))
            for which, a, b in pairs:
                known = (a >= 0) & (b >= 0)
                found = self.pairs.get(a[known].astype(np.int64) * self.size + b[known])
                out[which[known]] |= self.rank[found] <= rank
            return out

        look_up(np.arange(n))
        while ranks:
            rank = heapq.heappop(ranks)
            at = np.unique(np.concatenate(waiting.pop(rank)))
            at = at[alive[at] & (self.rank[joined[at]] == rank)]
            if not len(at):
                continue
            new_run = np.r_[True, after[at[:-1]] != at[1:]]
            run_start = np.maximum.accumulate(np.where(new_run, np.arange(len(at)), 0))
            second = (np.arange(len(at)) - run_start) % 2 == 1   # overlaps the pair before
            later, at = at[second], at[~second]
            opens = np.flatnonzero(self.one_by_one[joined[at]])
            opens = opens[brings_better(at[opens], rank)]
            latest = np.r_[-1, opens][np.searchsorted(opens, np.arange(len(at)))]
            close = (latest >= 0) & (at - at[latest] < 4 * self.longest)
            later, at = np.r_[later, at[close]], at[~close]
            right = after[at]
            symbols[at], alive[right] = joined[at], False
            after[at] = after[right]
            linked = after[at] < n
            before[after[at[linked]]] = at[linked]
            wait(later[alive[later]])
            look_up(np.unique(np.r_[at, before[at][before[at] >= 0]]))
        return owner[alive], symbols[alive]

    def _join(self, symbols: np.ndarray, owner: np.ndarray, joined: np.ndarray, at: np.ndarray) -> None:
        """Sets ``joined`` anew at the given places."""
        joined[at] = -1
        at = at[at < len(symbols) - 1]
        at = at[(owner[at] == owner[at + 1]) & (symbols[at] >= 0) & (symbols[at + 1] >= 0)]
        joined[at] = self.pairs.get(symbols[at].astype(np.int64) * self.size + symbols[at + 1])

    def _with_bytes(self, owner: np.ndarray, symbols: np.ndarray, n_words: int) -> tuple[np.ndarray, np.ndarray]:
        """Unknown characters become the ids of their UTF-8 bytes."""
        unknown = np.flatnonzero(symbols < 0)
        if len(unknown):
            raw = [np.frombuffer(chr(-1 - s).encode("utf-8", "surrogatepass"), np.uint8) for s in symbols[unknown].tolist()]
            times = np.ones(len(symbols), np.int64)
            times[unknown] = [len(r) for r in raw]
            owner, symbols = np.repeat(owner, times), np.repeat(symbols, times)
            symbols[symbols < 0] = np.concatenate(raw).astype(np.int32) + self.first_byte
        return symbols, np.bincount(owner, minlength=n_words)

    def encode(self, texts: list[str | None], end: bool = True) -> tuple[np.ndarray, np.ndarray, list[str]]:
        """Ids of all texts one after the other, the number of ids of each, and each text's ids as a line of text."""
        split = [_words(t) if t else [] for t in texts]
        coded = pa.array(itertools.chain.from_iterable(split), pa.string()).dictionary_encode()
        distinct = [SPACE + w for w in coded.dictionary.to_pylist()]
        ids, n_ids = self.encode_words(distinct) if distinct else (np.zeros(0, np.int32), np.zeros(0, np.int64))
        first = np.cumsum(n_ids) - n_ids
        as_text = [self.id_text[i] for i in ids.tolist()]
        lines = [" ".join(as_text[a:a + n]) for a, n in zip(first.tolist(), n_ids.tolist())]
        distinct.append("")   # the end id, after every text
        n_ids, first = np.r_[n_ids, int(end)], np.r_[first, len(ids)]
        ids = np.r_[ids, np.array([self.end_id] * end, np.int32)]
        codes = np.insert(coded.indices.to_numpy().astype(np.int64), np.cumsum([len(s) for s in split]), len(distinct) - 1)
        flat = ids[ranges(first[codes], n_ids[codes])]
        words_of = np.array([len(s) + 1 for s in split])
        ends = np.r_[0, np.cumsum(n_ids[codes])][np.r_[0, np.cumsum(words_of)]]
        lines.append(self.id_text[self.end_id] if end else "")
        texts_of = [lines[i] for i in codes.tolist()]
        edges = np.r_[0, np.cumsum(words_of)].tolist()
        return flat, np.diff(ends), [" ".join(texts_of[a:b]).rstrip() for a, b in zip(edges, edges[1:])]

    def decode(self, ids: np.ndarray, n_ids: np.ndarray) -> list[bytes]:
        """The UTF-8 text of each run of ids, without the space that encoding puts first."""
        pieces, edges = self.as_bytes, np.r_[0, np.cumsum(n_ids)].tolist()
        return [b"".join([pieces[i] for i in ids[a:b].tolist()]).removeprefix(b" ") for a, b in zip(edges, edges[1:])]


_RUNS = re.compile(f"{SPACE}[{SPACE}]*[^{SPACE}]*")


def _words(text: str) -> list[str]:
    """The text's words without the one space before each; further spaces stay with the word they precede."""
    if "  " in text or SPACE in text or text[0] == " ":
        return [w[1:] for w in _RUNS.findall(SPACE + text.replace(" ", SPACE))]
    return text.split(" ")


@functools.cache
def codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``ids`` (array of int): each text's piece ids and the end id; replaces a column ``ids``.

    NULL and empty texts have the end id only. ``path`` names a model file readable on
    every executor. Tasks encode their own rows, in slices of a few MB; nothing is shuffled.
    """
    kept = docs.drop("ids")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            flat, n_ids, _ = codec(path).encode(part["text"].to_pylist())
            lists = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(n_ids)], pa.int32()), pa.array(flat, pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "ids"])

    return kept.mapInArrow(encode, StructType([*kept.schema.fields, StructField("ids", ArrayType(IntegerType()))]))


def decode_documents(encoded: DataFrame, path: str) -> DataFrame:
    """``encoded`` with ``text`` made from ``ids`` (replacing a column ``text``); NULL ids give an empty text."""
    kept = encoded.drop("text")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            lists = [np.array(x or [], np.int64) for x in part["ids"].to_pylist()]
            flat = np.concatenate(lists) if lists else np.zeros(0, np.int64)
            texts = codec(path).decode(flat, np.array([len(x) for x in lists], np.int64))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array([t.decode("utf-8", "replace") for t in texts], pa.string())],
                                             [*part.schema.names, "text"])

    return kept.mapInArrow(decode, StructType([*kept.schema.fields, StructField("text", StringType())]))


def round_trip_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document ``doc_id, n_tokens, ids_sha256, decoded_sha256``: encoded, then decoded from its ids.

    The first digest is over the decimal ids joined by one space, the second over the
    decoded text in UTF-8, both in lower-case hex. One row per row of ``docs``.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def hexes(texts):
            return pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())

        for part in text_slices(batches):
            flat, n_ids, lines = codec(path).encode(part["text"].to_pylist())
            yield pa.record_batch({"doc_id": part["doc_id"], "n_tokens": pa.array(n_ids, pa.int64()),
                                   "ids_sha256": hexes(line.encode() for line in lines),
                                   "decoded_sha256": hexes(codec(path).decode(flat, n_ids))})

    columns = docs.select("doc_id", "text")
    return columns.mapInArrow(digest, f"doc_id {columns.schema['doc_id'].dataType.simpleString()}, "
                                      "n_tokens long, ids_sha256 string, decoded_sha256 string")
