"""Loading delivered files into raw tables.

A load reads the delivered lines of one file kind, appends the well-formed lines
to the raw table (with their file name and line number) and puts malformed lines
with their reason into a quarantine table. In strict mode a malformed line fails
the load before anything is written.

Resumable loads commit whole files: a run writes the rows of all pending files
into a batch folder of its own, then records those files in a commit log. The
table's content is the batches' rows of committed files only, so a run stopped at
any point leaves nothing half-visible, and the next run loads the uncommitted
files again into a new batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tillroll.plans.tables import append, ensure_table
from tillroll.schemas import FILE_KINDS, TRANSACTIONS, FileKind
from tillroll.sources.files import read_delivered_files
from tillroll.sources.landing import parse_delivered, sql_loaded, well_formed

QUARANTINE_SCHEMA = StructType([
    StructField("file_name", StringType(), True),
    StructField("line_no", LongType(), True),
    StructField("raw_text", StringType(), True),
    StructField("reason", StringType(), True),
])


class MalformedLinesError(ValueError):
    """A strict load met malformed lines."""


def raw_schema(kind: FileKind) -> StructType:
    """Schema of a raw table: file name and line number, then the kind's fields in file order."""
    return StructType([StructField("file_name", StringType(), True), StructField("line_no", LongType(), True),
                       *kind.schema.fields])


def load_kind(spark: SparkSession, landing: DataFrame, kind: FileKind, table: str,
              quarantine: str | None = None, strict: bool = False) -> None:
    """Append the well-formed lines of ``kind``'s files to ``table``; quarantine the rest.

    Creates the raw and quarantine tables if absent. In strict mode any
    malformed line raises :class:`MalformedLinesError` and nothing is written.
    """
    parsed = parse_delivered(landing, kind)
    bad = parsed.filter(F.col("reason").isNotNull())
    if strict and not bad.isEmpty():
        sample = bad.select("file_name", "line_no", "reason").limit(5).collect()
        raise MalformedLinesError(f"malformed {kind.kind} lines, for example {[tuple(r) for r in sample]}")
    ensure_table(spark, table, raw_schema(kind))
    if quarantine is not None:
        # Before the good rows, so a run that stops in between is repeated in full and loses no
        # reject; lines already set aside by an earlier run are not added again.
        ensure_table(spark, quarantine, QUARANTINE_SCHEMA)
        rejects = bad.select("file_name", "line_no", "raw_text", "reason")
        append(rejects.join(spark.table(quarantine), ["file_name", "line_no"], "left_anti"), quarantine)
    append(well_formed(parsed, kind), table)


def load_delivered_files(spark: SparkSession, paths: str | list[str], kind: FileKind, table: str,
                         quarantine: str | None = None, strict: bool = False, base: str | None = None) -> None:
    """Load delivered text files of ``kind`` straight from storage into ``table``.

    Lines are numbered per file as delivered (see
    :func:`tillroll.sources.files.read_delivered_files`), then loaded as
    :func:`load_kind` does.
    """
    load_kind(spark, read_delivered_files(spark, paths, base), kind, table, quarantine, strict)


def load_if_empty(spark: SparkSession, landing: DataFrame, database: str,
                  quarantine: str | None = None) -> list[tuple[str, int, int]]:
    """Create each raw table if absent and load it only when it holds no rows.

    Tables are gated one by one. Returns ``(table_name, rows_appended,
    rows_after)`` per table. An error while testing a table's emptiness
    propagates; it never counts as empty.
    """
    out = []
    for kind in FILE_KINDS:
        table = f"{database}.{kind.kind}"
        ensure_table(spark, table, raw_schema(kind))
        before = 0
        if spark.table(table).isEmpty():
            load_kind(spark, landing, kind, table, quarantine)
        else:
            before = spark.table(table).count()
        after = spark.table(table).count()
        out.append((kind.kind, after - before, after))
    return out


MANIFEST_SCHEMA = StructType([StructField("file_name", StringType(), True)])
LOG_SCHEMA = StructType([StructField("file_name", StringType(), False), StructField("batch", StringType(), False)])


class ResumableLoad:
    """Exactly-once, whole-file loading of one file kind into a folder-backed table.

    Layout under ``root``: ``data/batch=<id>/`` holds each run's parsed rows,
    ``manifest/batch=<id>/`` the files that run took, ``committed/`` the commit
    log of (file_name, batch), and ``quarantine/batch=<id>/`` malformed lines.
    """

    def __init__(self, spark: SparkSession, root: str, kind: FileKind = TRANSACTIONS):
        self.spark, self.root, self.kind = spark, root.rstrip("/"), kind
        self.data, self.manifest = f"{self.root}/data", f"{self.root}/manifest"
        self.log, self.quarantine = f"{self.root}/committed", f"{self.root}/quarantine"
        spark.createDataFrame([], LOG_SCHEMA).write.mode("append").parquet(self.log)

    def committed(self) -> DataFrame:
        """The commit log: one row per loaded file and the batch that holds its rows."""
        return self.spark.read.schema(LOG_SCHEMA).parquet(self.log)

    def pending_files(self, landing: DataFrame) -> DataFrame:
        """File names of this kind present in ``landing`` and not yet committed."""
        files = landing.filter(F.col("file_name").contains(self.kind.name_part)).select("file_name").distinct()
        return files.join(self.committed(), "file_name", "left_anti")

    def stage(self, landing: DataFrame) -> str:
        """Write the pending files' rows and manifest into a new batch; returns the batch id.

        Staged rows are invisible until :meth:`commit`.
        """
        batch = uuid.uuid4().hex
        pending = self.pending_files(landing)
        pending.write.mode("overwrite").parquet(f"{self.manifest}/batch={batch}")
        taken = self._manifest(batch)
        lines = landing.join(taken, "file_name", "left_semi")
        parsed = parse_delivered(lines, self.kind)
        well_formed(parsed, self.kind).write.mode("overwrite").parquet(f"{self.data}/batch={batch}")
        (parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "raw_text", "reason")
         .write.mode("overwrite").parquet(f"{self.quarantine}/batch={batch}"))
        return batch

    def _manifest(self, batch: str) -> DataFrame:
        return self.spark.read.schema(MANIFEST_SCHEMA).parquet(f"{self.manifest}/batch={batch}")

    def commit(self, batch: str) -> None:
        """Record the batch's files as loaded; from now on their rows are part of the table."""
        taken = self._manifest(batch)
        taken.select("file_name", F.lit(batch).alias("batch")).write.mode("append").parquet(self.log)

    def run(self, landing: DataFrame) -> str:
        """Stage and commit all pending files; a run with nothing pending commits an empty batch."""
        batch = self.stage(landing)
        self.commit(batch)
        return batch

    def content(self, batches: list[str] | None = None) -> DataFrame:
        """The loaded table: rows of committed files from the batch that committed them; of some ``batches`` only, if named."""
        schema = raw_schema(self.kind).add("batch", StringType())
        folders = [f"{self.data}/batch={b}" for b in (["*"] if batches is None else batches)]
        data = self.spark.read.schema(schema).option("basePath", self.data).parquet(*folders) \
            if self._has_batches() else self.spark.createDataFrame([], schema)
        return data.join(self.committed(), ["file_name", "batch"], "left_semi").drop("batch")

    def _has_batches(self) -> bool:
        return not self.committed().isEmpty()


def _sql_load_if_empty() -> str:
    parts = []
    for kind in FILE_KINDS:
        n = f"(SELECT COUNT(*) FROM ({sql_loaded(kind)}))"
        parts.append(f"SELECT '{kind.kind}' AS table_name, 1 AS run, CAST({n} AS BIGINT) AS rows_appended, "
                     f"CAST({n} AS BIGINT) AS rows_after")
        parts.append(f"SELECT '{kind.kind}', 2, CAST(0 AS BIGINT), CAST({n} AS BIGINT)")
    return "\nUNION ALL\n".join(parts)


# Row counts the empty-gated load reports over two runs: everything in run 1, nothing in run 2.
LOAD_IF_EMPTY_SQL = _sql_load_if_empty()
