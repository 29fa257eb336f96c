"""Stretches of text that repeat with a period, such as looped passages, and texts without the repeats."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.llm.arrow_text import joined_words, mixed, prefix_hashes, range_hashes, ranges, text_bytes, text_slices, words
from tillroll.llm.joining import broadcast_if_short

LEAST_WORDS, LEAST_PERIODS = 24, 3   # how long a run is at least
FIRST_STEP = 8   # boundaries are this many words apart for all periods below twice the number
TILE_STEPS = 64   # boundaries in a tile


@functools.cache
def _least_factors(below: int) -> np.ndarray:
    """The smallest prime factor of every number below ``below``."""
    factor = np.arange(below)
    for p in range(2, int(below ** 0.5) + 1):
        multiples = np.arange(p * p, below, p)
        factor[multiples] = np.minimum(factor[multiples], p)
    return factor


class _Sequence:
    """Word codes with hashes of all their windows of 1, 2, 4, ... words, for comparing many stretches at once."""

    def __init__(self, code: np.ndarray):
        self.windows = [code]

    def hashes(self, length: int) -> np.ndarray:
        """Hashes of the windows of ``length`` words (a power of two) from every place on."""
        while len(self.windows) < length.bit_length():
            half, step = self.windows[-1], 1 << len(self.windows) - 1
            self.windows.append(mixed(mixed(half[:max(0, len(half) - step)]) + half[step:]))
        return self.windows[length.bit_length() - 1]

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether the windows of ``length`` words (a power of two) at ``a`` and ``b`` are equal; those that stick out are not."""
        hashes = self.hashes(length)
        inside = np.flatnonzero((np.minimum(a, b) >= 0) & (np.maximum(a, b) < len(hashes)))
        out = np.zeros(len(a), bool)
        out[inside] = hashes[a[inside]] == hashes[b[inside]]
        return out

    def reach(self, at: np.ndarray, shift: np.ndarray, below: int, back: bool) -> np.ndarray:
        """How many words from ``at`` on (or before it, going ``back``) stand ``shift`` words later again, up to ``below - 1``."""
        found, size = np.zeros(len(at), np.int64), below // 2
        while size:
            start = at - found - size if back else at + found
            found += size * self.equal(start, start + shift, size)
            size //= 2
        return found

    def repeats(self, start: np.ndarray, period: np.ndarray) -> np.ndarray:
        """Whether the ``period`` words from each ``start`` on are a shorter string several times over."""
        out, rest = np.zeros(len(start), bool), period.copy()
        power = 1 << (np.frexp(period.astype(float))[1] - 1)
        while (rest > 1).any():
            prime = _least_factors(1 << int(rest.max()).bit_length())[rest]
            for size in np.unique(power[rest > 1]).tolist():
                some = np.flatnonzero((rest > 1) & (power == size))
                a, b = start[some], start[some] + period[some] // prime[some]
                tail = period[some] - size   # two windows of a power of two cover the period
                out[some] |= self.equal(a, b, size) & self.equal(a + tail, b + tail, size)
            rest = rest // np.maximum(prime, 1)
        return out


def _boundary_matches(text: _Sequence, step: int) -> tuple[np.ndarray, np.ndarray]:
    """All ``(boundary, period)`` of an octave for which ``step`` words from the boundary on stand there again a period later.

    Boundaries are ``step`` words apart. The octave holds the periods from ``step`` to below
    twice ``step``, so every place is compared with one boundary; the first octave holds
    all smaller periods too.
    """
    hashes = text.hashes(step)
    rows = -(-len(hashes) // step)
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    table = np.zeros((rows, step), np.uint64)
    table.reshape(-1)[:len(hashes)] = hashes
    row, column = np.nonzero(table[1:] == table[:-1, :1])
    found = [(row * step, column + step)]
    if step == FIRST_STEP:
        row, column = np.nonzero(table[:, 1:] == table[:, :1])
        found.append((row * step, column + 1))
    return tuple(np.concatenate(x) for x in zip(*found))


def tile_fragments(code: np.ndarray, longest: int, tile_steps: int = TILE_STEPS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of stretches whose words stand there again a period later, in texts of up to ``longest`` words.

    Every octave of periods has tiles of its own, in proportion to the periods. A run of three
    periods matches itself over two or more of them, so it passes a boundary from which a
    whole step matches (the Z-function there, for all periods of the octave at once). From
    the first and last such boundary in a tile the match is followed for less than a step,
    beyond the tile if need be, so fragments of one run in neighbouring tiles touch or
    overlap. Strings that repeat within the period belong to a smaller period and are left out.
    """
    text, found, step = _Sequence(code), [], FIRST_STEP
    while step == FIRST_STEP or step * LEAST_PERIODS <= longest:
        boundary, period = _boundary_matches(text, step)
        order = np.lexsort((boundary, period))
        boundary, period = boundary[order], period[order]
        goes_on = (period[1:] == period[:-1]) & (boundary[1:] == boundary[:-1] + step)
        same_tile = np.diff(boundary // (step * tile_steps)) == 0
        edge = np.ones(min(1, len(boundary)), bool)
        first, last = np.flatnonzero(np.r_[edge, ~(goes_on & same_tile)]), np.flatnonzero(np.r_[~(goes_on & same_tile), edge])
        cut = np.r_[~edge, goes_on][first] | np.r_[goes_on, ~edge][last]   # the match goes on in another tile
        q = period[first]
        start = boundary[first] - text.reach(boundary[first], q, step, back=True)
        end = boundary[last] + step
        end = end + text.reach(end, q, step, back=False)
        use = cut | (end - start >= np.maximum((LEAST_PERIODS - 1) * q, LEAST_WORDS - q))
        start, end, q = start[use], end[use], q[use]
        once = ~text.repeats(start, q)
        found.append((start[once], end[once], q[once]))
        step *= 2
    return tuple(np.concatenate(x) for x in zip(*found))


def _fragments(docs: DataFrame, tile_steps: int) -> DataFrame:
    """``run_key, period, start, end`` (word numbers, end exclusive) of all tiles' fragments, shared out by document and period."""
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part["text"])
            starts, ends, of_text = words(data, offsets)
            n_words = np.diff(of_text)
            # Between texts stands a code of its own, so that no match crosses them.
            first = of_text[:-1] + np.arange(len(n_words)) + 1
            code = mixed(np.arange(1, len(starts) + len(n_words) + 2))
            code[ranges(first, n_words)] = range_hashes(prefix_hashes(data), starts, ends)
            start, end, period = tile_fragments(code, int(n_words.max()), tile_steps)
            text = np.searchsorted(first, start, "right") - 1
            yield pa.record_batch({"run_key": part["run_key"].take(pa.array(text)), "period": pa.array(period),
                                   "start": pa.array(start - first[text]), "end": pa.array(end - first[text])})

    return docs.select("text", _key().alias("run_key")).mapInArrow(solve, "run_key long, period long, start long, end long")


def _key():
    return F.xxhash64("doc_id", F.xxhash64("text"))


def periodic_runs(docs: DataFrame, tile_steps: int = TILE_STEPS) -> DataFrame:
    """``run_key, runs``: the runs of every document that has any, as ``start, length, period`` in words.

    Fragments meet by document and period, where those that touch are joined to whole runs.
    """
    by_period = Window.partitionBy("run_key", "period").orderBy("start", "end")
    before = F.max("end").over(by_period.rowsBetween(Window.unboundedPreceding, -1))
    pieces = (_fragments(docs, tile_steps).distinct().withColumn("opens", F.coalesce(F.col("start") > before, F.lit(True)).cast("int"))
              .withColumn("run", F.sum("opens").over(by_period)))
    length = F.max("end") - F.min("start") + F.col("period")
    whole = pieces.groupBy("run_key", "period", "run").agg(F.min("start").alias("start"), length.alias("length"))
    long_enough = whole.where(F.col("length") >= F.greatest(F.lit(LEAST_WORDS), LEAST_PERIODS * F.col("period")))
    return long_enough.groupBy("run_key").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def collapse_runs(docs: DataFrame, carried: list[str] | None = None, tile_steps: int = TILE_STEPS) -> DataFrame:
    """The ``carried`` columns of ``docs`` (default: all) with ``runs`` and ``collapsed``, the text with every run cut to its first period.

    A run is a stretch of words with smallest period ``p`` that is at least three periods and 24
    words long and that no neighbouring word extends. ``runs`` lists ``start, length, period`` in
    words, by start; ``collapsed`` holds the words that are left, joined by one space. Columns
    of these names are replaced. A word goes if any run has it after its first period. NULL and
    empty texts have no runs and an empty ``collapsed``. Every row gives one row, repeated
    ones too; an empty table gives none.

    Only the fragments travel, by document and period. The list of runs then joins the
    texts, and is broadcast if it is short.
    """
    names = [c for c in carried or docs.columns if c not in ("runs", "collapsed")]
    runs = broadcast_if_short(periodic_runs(docs, tile_steps), "sum(size(runs))").withColumnRenamed("run_key", "found_key")
    rows = docs.select("text", _key().alias("run_key"), F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"))
    joined = rows.join(runs, F.col("run_key") == F.col("found_key"), "left").select("row", "text", "runs")

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            data, offsets = text_bytes(part["text"])
            starts, ends, of_text = words(data, offsets)
            lists = part["runs"]
            found = lists.flatten()
            text = np.repeat(np.arange(part.num_rows), np.array(lists.value_lengths().fill_null(0), np.int64))
            start, length, period = (found.field(k).to_numpy() for k in range(3))
            change = np.zeros(len(starts) + 1, np.int64)
            np.add.at(change, of_text[text] + start + period, 1)
            np.add.at(change, of_text[text] + start + length, -1)
            kept = joined_words(data, starts, ends, of_text, np.cumsum(change)[:-1] == 0)
            yield pa.RecordBatch.from_arrays([part["row"], lists, kept], ["row", "runs", "collapsed"])

    schema = StructType([joined.schema["row"], joined.schema["runs"], StructField("collapsed", StringType())])
    out = joined.mapInArrow(collapse, schema)
    return out.select(*[F.col(f"row.`{c}`").alias(c) for c in names], F.coalesce("runs", F.array().cast(joined.schema["runs"].dataType)).alias("runs"), "collapsed")


def run_digests(found: DataFrame) -> DataFrame:
    """Per document its number of runs, the one with most periods, and digests of all runs and of the text left, from ``collapse_runs``.

    Columns ``doc_id, n_runs, start, length, period, exponent_milli, runs_sha256,
    collapsed_sha256``. Of runs with equally many periods the first counts, then the one with
    the smallest period; without runs the four columns are NULL.
    """
    # Quotients of word numbers below 2 ** 26 are equal as doubles only if they are equal.
    best = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("most"), r["start"].alias("start"),
                                                              r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    with_best = found.select("doc_id", "runs", "collapsed", best.alias("best"))
    return with_best.select(
        "doc_id", F.size("runs").cast(LongType()).alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        F.sha2(F.when(F.size("runs") > 0, F.concat(lines, F.lit("\n"))).otherwise(""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
