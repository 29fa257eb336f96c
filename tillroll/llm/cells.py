"""Comparing the rows of large groups in bounded memory: some rows live in a part, the others stream past it."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PROBES = 512


def place_in_parts(rows: DataFrame, keys: list[str], name: str, parts: Column, at_home: Column) -> DataFrame:
    """``rows`` dealt to the ``parts`` of their group: once as a resident, if ``at_home``, and once as a probe for every part.

    Adds ``part`` and ``probe``. A group's residents are spread over its parts by the hash of
    ``name``. Each part's residents come first in its partition, then the probes.
    """
    rows = rows.withColumn("parts", parts.cast("int"))
    everywhere = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: F.struct(p.alias("part"), F.lit(True).alias("probe")))
    own = F.array(F.struct(F.pmod(F.xxhash64(name), F.col("parts")).cast("int").alias("part"), F.lit(False).alias("probe")))
    placed = rows.select(*[c for c in rows.columns if c != "parts"], F.inline(F.concat(F.when(at_home, own).otherwise(F.slice(own, 1, 0)), everywhere)))
    return placed.repartition(*keys, "part").sortWithinPartitions(*keys, "part", "probe")


def walk_parts(batches: Iterable[pa.RecordBatch], keys: list[str],
               settle: Callable[[pa.RecordBatch], Callable[[pa.RecordBatch], pa.RecordBatch]]) -> Iterator[pa.RecordBatch]:
    """Calls ``settle`` with each part's residents, and what it returns with the probes, some hundred at a time."""
    place, homes, compare = None, [], None
    for batch in batches:
        key = np.stack([batch[k].to_numpy(zero_copy_only=False).astype(np.int64) for k in (*keys, "part", "probe")], axis=1)
        edges = [0, *(np.flatnonzero((key[1:] != key[:-1]).any(1)) + 1).tolist(), batch.num_rows]
        for low, high in zip(edges, edges[1:]):
            if low == high:
                continue
            here, piece = tuple(key[low, :-1]), batch.slice(low, high - low)
            if here != place:
                place, homes, compare = here, [], None
            if not key[low, -1]:
                homes.append(piece)
            elif homes:
                compare = compare or settle(pa.Table.from_batches(homes).combine_chunks().to_batches()[0])
                for at in range(0, piece.num_rows, PROBES):
                    yield compare(piece.slice(at, PROBES))
