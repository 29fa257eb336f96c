"""Mixing sources to target weights, as blocks of documents dealt out over output shards."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WHITE_SPACE = r"[\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MOST_REPEATS = 3
BLOCK_ROWS = 1024
BROADCAST_SOURCES = 10_000


def word_count(text: Column) -> Column:
    """Number of words between white space; 0 for NULL."""
    parts = F.split(text, WHITE_SPACE)
    edges = (F.element_at(parts, 1) == "").cast("long") + (F.element_at(parts, -1) == "").cast("long")
    return F.greatest(F.lit(0), F.coalesce(F.size(parts) - edges, F.lit(0))).cast("long")


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...] = WEIGHTS,
                   most_repeats: int = MOST_REPEATS) -> dict[str | None, float]:
    """Words to take from each source: the total shared by weight, none above ``most_repeats`` times its size.

    ``weights`` repeat over the sources in code point order, NULL last. What a source
    cannot take is shared again by weight among the others.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    targets: dict[str | None, float] = {}
    left, open_names = float(sum(sizes.values())), names
    while open_names:
        share = left / sum(weight[s] for s in open_names)
        full = [s for s in open_names if share * weight[s] > most_repeats * sizes[s]]
        if not full:
            return targets | {s: share * weight[s] for s in open_names}
        targets |= {s: float(most_repeats * sizes[s]) for s in full}
        left -= sum(targets[s] for s in full)
        open_names = [s for s in open_names if s not in targets]
    return targets


def shard_quotas(shard: int, n_shards: int, blocks: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """First draw and number of draws of every source in one output shard.

    Walks the splitting tree from its root to the shard. Each node splits its blocks
    between its two halves by a multivariate hypergeometric draw seeded by the node, so
    shards work out their quotas apart and yet these add up to ``blocks`` exactly.
    """
    low, high = 0, n_shards
    first, have = np.zeros_like(blocks), blocks.copy()
    while high - low > 1:
        middle = (low + high) // 2
        rng = np.random.default_rng([seed, low, high])
        want = int(have.sum()) * (middle - low) // (high - low)
        left, rest, pool = np.zeros_like(have), want, int(have.sum())
        for s, n in enumerate(have):   # one source after the other: its draw given what the others took
            pool -= int(n)
            left[s] = rng.hypergeometric(int(n), pool, rest) if rest and n else 0
            rest -= int(left[s])
        if shard < middle:
            have, high = left, middle
        else:
            first, have, low = first + left, have - left, middle
    return first, have


class Mix:
    """A planned mix of ``docs``: every document's share, and the mixed documents themselves.

    Sizes are words. Each source's documents are permuted by a seeded hash and cut into
    blocks of about ``BLOCK_ROWS`` documents. A source gives as many whole passes over
    its blocks as fit into its target, then further blocks in order; the last document
    taken is cut after the word that reaches the target. Reruns give the same mix.

    NULL texts have size 0 and NULL sources form a source of their own. Rows that repeat
    count as separate documents. An empty table gives an empty mix.

    Through Spark's driver go one row per source (name, size, number of blocks); documents
    and blocks stay distributed, and every block belongs to one source only, so a source
    with a third of all rows is just many blocks.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most_repeats: int = MOST_REPEATS,
                 shard_words: int = 2_000_000, seed: int = 17):
        self.docs, self.seed = docs, seed
        spark = docs.sparkSession
        totals = (docs.groupBy("source").agg(F.sum(word_count(F.col("text"))).alias("words"), F.count("*").alias("n"))
                  .collect())
        sizes = {r["source"]: r["words"] for r in totals}
        targets = source_targets(sizes, weights, most_repeats)
        order = sorted(sizes, key=lambda s: (s is None, s or ""))
        rows_of = {r["source"]: r["n"] for r in totals}
        passes = [min(most_repeats, int(targets[s] // sizes[s])) if sizes[s] else 0 for s in order]
        listed = pa.table({
            "source": pa.array(order, pa.string()), "source_no": pa.array(range(len(order)), pa.int32()),
            "source_size": pa.array([sizes[s] for s in order], pa.int64()), "target": pa.array([targets[s] for s in order], pa.float64()),
            "blocks": pa.array([-(-rows_of[s] // BLOCK_ROWS) for s in order], pa.int64()), "passes": pa.array(passes, pa.int32()),
            "rest": pa.array([round(targets[s]) - n * sizes[s] for s, n in zip(order, passes)], pa.int64())})
        sources = spark.createDataFrame(listed)   # from Arrow: a list would start further Python workers that stay in memory
        self.sources = F.broadcast(sources) if len(listed) <= BROADCAST_SOURCES else sources
        self.sized = self._sized_documents()
        self.draws = self._draws(max(1, -(-sum(sizes.values()) // shard_words)), len(listed))

    def _sized_documents(self) -> DataFrame:
        """Documents with source facts, block, and the words before them in the block."""
        sized = self.docs.select(F.struct(*[F.col(f"`{c}`") for c in self.docs.columns]).alias("row"),
                                 F.col("source").alias("mix_source"), word_count(F.col("text")).alias("size"),
                                 F.xxhash64(F.lit(self.seed), "doc_id", F.length("text")).alias("place"))
        facts = self.sources.withColumnRenamed("source", "named")
        placed = (sized.join(facts, F.col("mix_source").eqNullSafe(F.col("named")))
                  .withColumn("block", F.pmod(F.col("place"), F.col("blocks"))))
        before = (Window.partitionBy("source_no", "block").orderBy("place", "row.doc_id", "size")
                  .rowsBetween(Window.unboundedPreceding, -1))
        return placed.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))

    def _draws(self, n_shards: int, n_sources: int) -> DataFrame:
        """One row per drawn block: source, block, pass, output shard, and the words to take if not all."""
        block_words = self.sized.groupBy("source_no", "block", "blocks", "passes", "rest").agg(F.sum("size").alias("words"))
        earlier = (Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1))
        left = F.col("rest") - F.coalesce(F.sum("words").over(earlier), F.lit(0))
        last_pass = block_words.withColumn("left", left)
        whole = last_pass.where("passes > 0").select(
            "source_no", "block", "blocks", F.explode(F.sequence(F.lit(0), F.col("passes") - 1)).alias("pass"),
            F.lit(None).cast("long").alias("limit"))
        part = last_pass.where("left > 0").select(
            "source_no", "block", "blocks", F.col("passes").alias("pass"),
            F.when(F.col("left") < F.col("words"), F.col("left")).alias("limit"))
        drawn = whole.union(part).withColumn("draw", F.col("pass") * F.col("blocks") + F.col("block"))
        drawn = drawn.checkpoint()
        counted = {r["source_no"]: r["n"] for r in
                   drawn.groupBy("source_no").agg((F.max("draw") + 1).alias("n")).collect()}
        blocks, seed = np.array([counted.get(i, 0) for i in range(n_sources)], dtype=np.int64), self.seed

        def quotas(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in parts:
                for shard in part["id"].to_pylist():
                    first, n = shard_quotas(shard, n_shards, blocks, seed)
                    given = np.flatnonzero(n > 0)
                    yield pa.record_batch({"source_no": pa.array(given, pa.int32()), "shard": pa.array(np.full(len(given), shard), pa.int64()),
                                           "first": pa.array(first[given], pa.int64()), "n": pa.array(n[given], pa.int64())})

        dealt = self.docs.sparkSession.range(n_shards).mapInArrow(
            quotas, "source_no int, shard long, first long, n long")
        places = dealt.select("source_no", "shard",
                              F.explode(F.sequence("first", F.col("first") + F.col("n") - 1)).alias("draw"))
        return drawn.join(places, ["source_no", "draw"]).select("source_no", "block", "pass", "limit", "shard")

    def shares(self) -> DataFrame:
        """Per document: ``doc_id, size, source_size, target, taken`` (words the mix takes, repeats counted)."""
        per_block = self.draws.groupBy("source_no", "block").agg(
            F.count_if(F.isnull("limit")).alias("copies"), F.max("limit").alias("limit"))
        cut = F.greatest(F.lit(0), F.least("size", F.col("limit") - F.col("before")))
        taken = F.coalesce("copies", F.lit(0)) * F.col("size") + F.when(F.isnotnull("limit"), cut).otherwise(0)
        return self.sized.join(per_block, ["source_no", "block"], "left").select(
            F.col("row.doc_id").alias("doc_id"), "size", "source_size", "target", taken.cast("long").alias("taken"))

    def documents(self) -> DataFrame:
        """The mixed documents with the columns of the input, one output shard per partition, shuffled inside it.

        A document comes once per pass; the one that reaches its source's target has its
        text cut after the last word taken. Documents without words come with their block.
        """
        rows = self.sized.join(self.draws, ["source_no", "block"])
        words = F.when(F.isnotnull("limit"), F.col("limit") - F.col("before"))
        taken = rows.withColumn("words", words).where("words IS NULL OR words > 0")
        # Up to `words` words with the white space before each.
        cut = F.array_join(F.slice(F.split(F.ltrim(F.col("row.text")), "(?<=[^\\x20\\x09-\\x0D])(?=[\\x20\\x09-\\x0D])"),
                                   F.lit(1), F.col("words").cast("int")), "")
        text = F.when(F.col("words") < F.col("size"), cut).otherwise(F.col("row.text"))
        shuffled = taken.repartition("shard").sortWithinPartitions("shard", F.xxhash64("place", "pass"))
        return shuffled.select(*[text.alias("text") if c == "text" else F.col(f"row.`{c}`").alias(c)
                                 for c in self.docs.columns])
