"""Near-duplicate vectors by an exact range join over cells around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.cells import place_in_parts, walk_parts
from tillroll.llm.components import components
from tillroll.plans.workspace import new_folder

LEAST_CELL_ROWS, MOST_CELL_ROWS = 4096, 32_768
MOST_PIVOTS = 1024
DEALT_VALUES = 1 << 21   # numbers in the vectors that are dealt at once


def _unit(column: pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one, in double precision."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    flat = flat / np.abs(flat).max(axis=1, keepdims=True)
    return flat / np.linalg.norm(flat, axis=1, keepdims=True)


def _by_length(part: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    lengths = pc.list_value_length(part["embedding"]).to_numpy(zero_copy_only=False)
    for n in np.unique(lengths):
        yield part.filter(pa.array(lengths == n))


def _cell_rows(vectors: int) -> int:
    """Vectors in a cell: more of them when there are many, as every vector may have to visit every cell."""
    return min(MOST_CELL_ROWS, max(LEAST_CELL_ROWS, int(16 * vectors ** 0.5)))


def _slices(batch: pa.RecordBatch, pivots: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Vectors of one length, so few at a time that ``DEALT_VALUES`` hold them even if each goes to every cell."""
    for part in _by_length(batch) if batch.num_rows else ():
        length = len(part["embedding"][0])
        rows = max(1, DEALT_VALUES // (length * len(pivots.get(length, [0]))))
        for at in range(0, part.num_rows, rows):
            yield part.slice(at, rows)


def _cells(pivots: dict[int, np.ndarray], reach: float):
    """Deals each vector to the cell of its nearest pivot, and to every other cell where a partner may live.

    Let x be nearest to pivot p, and y to pivot q. They lie on different sides of the plane halfway between
    p and q, from which x is (d(x, q)^2 - d(x, p)^2) / (2 * d(p, q)) away, so if that is more than
    ``reach``, x has no partner in the cell of q. As d(p, q) <= d(x, p) + d(x, q), this rules out all
    that the triangle inequality does on the distances alone, and more. Vectors whose length no pivot has
    share one cell.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch, pivots):
                units = _unit(part["embedding"])
                own = pivots.get(units.shape[1], units[:1])
                away = 2 - 2 * units @ own.T   # squared distances
                home = away.argmin(1)
                apart = np.sqrt(np.maximum(0, 2 - 2 * own @ own.T))
                needed = away - away.min(1, keepdims=True) <= 2 * reach * apart[home] + 1e-9
                row, cell = np.nonzero(needed)
                taken = part.take(pa.array(row))
                yield pa.record_batch({"length": pa.array(np.full(len(row), units.shape[1], np.int32)),
                                       "cell": pa.array(cell.astype(np.int32)), "at_home": pa.array(cell == home[row]),
                                       "node": taken["node"], "copies": taken["copies"], "embedding": taken["embedding"]})
    return deal


class _Cell:
    """The home vectors of one part of a cell, compared with the vectors that stream past."""

    def __init__(self, rows: pa.RecordBatch, least: float):
        self.units, self.least = _unit(rows["embedding"]), least
        self.names = rows["node"].to_numpy(zero_copy_only=False)
        self.copies = rows["copies"].to_numpy()
        self.label = np.arange(len(self.names))

    def compare(self, probes: pa.RecordBatch) -> pa.RecordBatch:
        """Linked copies of every probe, and links enough to connect all that is connected."""
        near = _unit(probes["embedding"]) @ self.units.T >= self.least
        names = probes["node"].to_numpy(zero_copy_only=False)
        counts = near @ self.copies
        some, home = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
        near, edges = near[np.ix_(some, home)], []
        while len(some):   # the smallest label spreads over the links between probes and home vectors
            low = np.where(near, self.label[home], len(self.label)).min(1)
            label = np.minimum(self.label[home], np.where(near, low[:, None], len(self.label)).min(0))
            if (label == self.label[home]).all():
                edges.append((names[some], self.names[low]))
                break
            edges.append((self.names[self.label[home]], self.names[label]))
            self.label[home] = label
        a, b = (np.concatenate(x) for x in zip(*edges)) if edges else (names[:0], names[:0])
        differ = a != b
        pairs = set(zip(a[differ].tolist(), b[differ].tolist()))
        linked = np.flatnonzero(counts)
        return pa.record_batch({
            "a": pa.array([*names[linked], *(x for x, _ in pairs)], pa.string()),
            "b": pa.array([*[None] * len(linked), *(y for _, y in pairs)], pa.string()),
            "links": pa.array([*counts[linked].tolist(), *[0] * len(pairs)], pa.int64())})


def vector_copies(vectors: DataFrame, least: float = 0.95, cell_rows: int | None = None) -> DataFrame:
    """Per vector ``vec_id, n_links, component_id, kept``: its links to others with cosine ``least`` or more.

    Reads ``vec_id`` and ``embedding``. ``component_id`` is the smallest ``vec_id`` reachable
    over links (NULL counts last), and one vector of each component is kept. Vectors that are NULL,
    empty or zero, or have components that are NULL or not finite, have no links; neither have vectors
    of different lengths with each other. Equal vectors are links as well. Every row gives one row,
    and an empty table gives none. Cosines are computed in double precision.

    Equal vectors are compared once and counted by their number. Up to ``MOST_PIVOTS`` vectors,
    one per ``cell_rows`` vectors (by default more for larger tables), serve as pivots. A cell with more home vectors than ``cell_rows``
    is split into parts, each of which sees all vectors that its cell needs; these stream past the
    part, so memory is bounded. Results name a vector's number of links and a few connecting links, never all pairs.
    """
    spark = vectors.sparkSession
    folder = new_folder(spark, "vector-copies")
    x = F.col("embedding")
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    sound = (F.size(x) > 0) & F.forall(x, lambda v: v.isNotNull() & (F.abs(v) < float("inf")) & ~F.isnan(v)) & F.exists(x, lambda v: v != 0)
    keyed = vectors.select("vec_id", x.cast(kind).alias("embedding")).withColumn("sound", F.coalesce(sound, F.lit(False)))
    keyed = keyed.withColumn("node", F.when(F.col("sound"), F.concat(F.hex(F.xxhash64("embedding")), F.lit("-"),
                                                              F.hex(F.xxhash64(F.lit(1), "embedding")))))
    (keyed.where("sound").groupBy("node").agg(F.count("*").alias("copies"), F.first("embedding").alias("embedding"))
     .write.parquet(f"{folder}/distinct"))
    distinct = spark.read.parquet(f"{folder}/distinct")

    n = distinct.count()
    cell_rows = cell_rows or _cell_rows(n)
    wanted = min(MOST_PIVOTS, max(1, -(-n // cell_rows)))
    chosen = [r["embedding"] for r in distinct.orderBy(F.xxhash64("node"), "node").limit(wanted).select("embedding").collect()]
    pivots = {k: _unit(pa.array([c for c in chosen if len(c) == k])) for k in {len(c) for c in chosen}}
    dealt = distinct.mapInArrow(_cells(pivots, (2 - 2 * least) ** 0.5),
                                f"length int, cell int, at_home boolean, node string, copies long, embedding {kind}")
    homes = dealt.where("at_home").groupBy("length", "cell").agg(F.ceil(F.count("*") / cell_rows).cast("int").alias("parts"))
    sent = dealt.join(homes, ["length", "cell"])
    place = ["length", "cell"]
    placed = place_in_parts(sent, place, "node", F.col("parts"), F.col("at_home"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return walk_parts(batches, place, lambda homes: _Cell(homes, least).compare)

    found = placed.mapInArrow(compare, "a string, b string, links long").checkpoint()

    # Each vector met itself once; its further copies are links.
    links = found.where("b IS NULL").groupBy(F.col("a").alias("node")).agg((F.sum("links") - 1).alias("n_links"))
    roots = components(found.where("b IS NOT NULL").select("a", "b"))
    rooted = (keyed.select("vec_id", "node").join(links, "node", "left").join(roots, "node", "left")
              .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "node").alias("root")))
    lowest = rooted.where("root IS NOT NULL").groupBy("root").agg(F.min("vec_id").alias("lowest"))
    own = F.when(F.isnull("root"), F.col("vec_id")).otherwise(F.col("lowest"))
    return rooted.join(lowest, "root", "left").select(
        "vec_id", "n_links", own.alias("component_id"), F.col("vec_id").eqNullSafe(own).alias("kept"))
