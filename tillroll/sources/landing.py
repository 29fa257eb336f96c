"""Parsing delivered '|'-delimited files held as one row per physical line.

A delivered file arrives as rows ``(file_name, line_no, raw_text)``. Line 1 is a
header and is ignored when loading: fields bind by position. A trailing carriage
return is dropped, fields split on '|' with no quoting (a '"' is data), and an
empty field is NULL. A data line is malformed, in this order of precedence, when
it is empty, has too few or too many fields, has an integer field that is neither
empty nor a minus sign and digits within int range, or has a number field that
is neither empty nor decimal-number text.

Everything here is a per-row expression on the line text, so parsing runs in the
scan stage with no shuffle, and every field of every line is parsed before lines
are counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.numbers import (
    DECIMAL_TEXT,
    is_valid_int_field,
    is_valid_number_field,
    read_int_field,
)
from tillroll.functions.text import drop_trailing_cr
from tillroll.schemas import AVERAGE_COSTS, FILE_KINDS, PRODUCT_HIERARCHY, TRANSACTIONS, FileKind

REASONS = ["empty", "too_few_fields", "too_many_fields", "bad_integer", "bad_number"]


def _fields(text: Column) -> Column:
    return F.split(text, r"\|", -1)


def _field(fields: Column, column: str, kind: FileKind) -> Column:
    return F.try_element_at(fields, F.lit(kind.columns.index(column) + 1))


def malformed_reason(text: Column, kind: FileKind) -> Column:
    """Why a data line of a file of ``kind`` cannot be loaded; NULL when it is well formed."""
    fields = _fields(text)
    n = F.size(fields)
    expected = len(kind.columns)
    reason = (F.when(text == "", F.lit("empty"))
              .when(n < expected, F.lit("too_few_fields"))
              .when(n > expected, F.lit("too_many_fields")))
    if kind.int_columns:
        ok = F.lit(True)
        for c in kind.int_columns:
            ok = ok & is_valid_int_field(_field(fields, c, kind))
        reason = reason.when(~ok, F.lit("bad_integer"))
    if kind.number_columns:
        ok = F.lit(True)
        for c in kind.number_columns:
            ok = ok & is_valid_number_field(_field(fields, c, kind))
        reason = reason.when(~ok, F.lit("bad_number"))
    return reason


def file_kind_of(file_name: Column) -> Column:
    """'transactions', 'product_hierarchy' or 'average_costs' by what the file name contains; else NULL."""
    out = None
    for kind in FILE_KINDS:
        cond = file_name.contains(kind.name_part)
        out = F.when(cond, F.lit(kind.kind)) if out is None else out.when(cond, F.lit(kind.kind))
    return out


def parse_delivered(landing: DataFrame, kind: FileKind) -> DataFrame:
    """Data lines of the files of one kind, with typed fields and ``reason`` (NULL when well formed).

    Columns: file_name, line_no, raw_text, the kind's columns in file order, reason.
    """
    text = drop_trailing_cr(F.col("raw_text"))
    lines = (landing
             .filter(F.col("file_name").contains(kind.name_part) & (F.col("line_no") > 1))
             .withColumn("_text", text))
    fields = _fields(F.col("_text"))
    typed = []
    for c in kind.columns:
        value = F.nullif(_field(fields, c, kind), F.lit(""))
        if c in kind.int_columns:
            value = read_int_field(value)
        elif c in kind.number_columns:
            value = value.try_cast("double")
        typed.append(value.alias(c))
    return lines.select("file_name", "line_no", "raw_text", *typed,
                        malformed_reason(F.col("_text"), kind).alias("reason"))


def well_formed(parsed: DataFrame, kind: FileKind) -> DataFrame:
    """Rows of :func:`parse_delivered` that load: file_name, line_no and the kind's columns."""
    return parsed.filter(F.col("reason").isNull()).select("file_name", "line_no", *kind.columns)


def classify_lines(landing: DataFrame) -> DataFrame:
    """Every line with its file kind, whether it is a data line, and the malformed reason of data lines.

    One pass over the lines for all kinds at once.
    """
    text = drop_trailing_cr(F.col("raw_text"))
    kind_col = file_kind_of(F.col("file_name"))
    reason = None
    for kind in FILE_KINDS:
        cond = kind_col == kind.kind
        r = malformed_reason(F.col("_text"), kind)
        reason = F.when(cond, r) if reason is None else reason.when(cond, r)
    return (landing
            .withColumn("_text", text)
            .select("file_name", "line_no", "raw_text",
                    kind_col.alias("kind"),
                    (F.col("line_no") > 1).alias("is_data"),
                    F.when(F.col("line_no") > 1, reason).alias("reason")))


def rejected_lines(landing: DataFrame) -> DataFrame:
    """Every malformed data line: file_name, line_no, raw_text (as delivered) and reason."""
    return (classify_lines(landing)
            .filter(F.col("is_data") & F.col("reason").isNotNull())
            .select("file_name", "line_no", "raw_text", "reason"))


def load_audit(landing: DataFrame) -> DataFrame:
    """Per delivered file: kind, data lines, lines loaded and lines rejected.

    Files of no known kind load nothing, so all their data lines count as rejected.
    """
    c = classify_lines(landing)
    data = F.col("is_data")
    good = data & F.col("kind").isNotNull() & F.col("reason").isNull()
    return (c.groupBy("file_name", "kind")
            .agg(F.count_if(data).alias("data_lines"),
                 F.count_if(good).alias("loaded"),
                 F.count_if(data & ~good).alias("rejected")))


def header_mismatches(landing: DataFrame) -> DataFrame:
    """Files whose header line differs from the expected column names of their kind.

    Loading binds by position and ignores the header, so a renamed or reordered
    header would otherwise go unnoticed. same_ignoring_case is true when only
    letter case differs.
    """
    expected = None
    for kind in FILE_KINDS:
        cond = F.col("file_name").contains(kind.name_part)
        value = F.lit(kind.expected_header)
        expected = F.when(cond, value) if expected is None else expected.when(cond, value)
    headers = (landing.filter(F.col("line_no") == 1)
               .select("file_name",
                       drop_trailing_cr(F.col("raw_text")).alias("header"),
                       expected.alias("expected")))
    return (headers
            .filter(F.col("expected").isNotNull() & (F.col("header") != F.col("expected")))
            .withColumn("same_ignoring_case", F.lower("header") == F.lower("expected")))


# ---------------------------------------------------------------- reference SQL of the parsing rules

def _sql_text() -> str:
    return "CASE WHEN ends_with(raw_text, chr(13)) THEN left(raw_text, length(raw_text) - 1) ELSE raw_text END"


def _sql_reason(kind: FileKind, fields: str = "f", text: str = "t") -> str:
    n = len(kind.columns)
    parts = [f"WHEN {text} = '' THEN 'empty'", f"WHEN len({fields}) < {n} THEN 'too_few_fields'",
             f"WHEN len({fields}) > {n} THEN 'too_many_fields'"]
    if kind.int_columns:
        bad = " OR ".join(
            f"NOT ({fields}[{kind.columns.index(c) + 1}] = '' OR (regexp_full_match({fields}[{kind.columns.index(c) + 1}], "
            f"'-?[0-9]+') AND TRY_CAST({fields}[{kind.columns.index(c) + 1}] AS INTEGER) IS NOT NULL))"
            for c in kind.int_columns)
        parts.append(f"WHEN {bad} THEN 'bad_integer'")
    if kind.number_columns:
        bad = " OR ".join(
            f"NOT ({fields}[{kind.columns.index(c) + 1}] = '' OR regexp_full_match({fields}[{kind.columns.index(c) + 1}], "
            f"'{DECIMAL_TEXT}'))" for c in kind.number_columns)
        parts.append(f"WHEN {bad} THEN 'bad_number'")
    return "CASE " + " ".join(parts) + " END"


def sql_parsed(kind: FileKind) -> str:
    """SQL over ``landing_lines`` giving the data lines of ``kind`` with typed fields and reason."""
    cols = []
    for i, c in enumerate(kind.columns, start=1):
        v = f"NULLIF(f[{i}], '')"
        if c in kind.int_columns:
            v = f"TRY_CAST({v} AS INTEGER)"
        elif c in kind.number_columns:
            v = f"TRY_CAST({v} AS DOUBLE)"
        cols.append(f"{v} AS {c}")
    return (f"SELECT file_name, line_no, raw_text, {', '.join(cols)}, {_sql_reason(kind)} AS reason FROM ("
            f"SELECT *, string_split(t, '|') AS f FROM (SELECT *, {_sql_text()} AS t FROM landing_lines "
            f"WHERE contains(file_name, '{kind.name_part}') AND line_no > 1))")


def sql_loaded(kind: FileKind) -> str:
    """SQL of the rows a load of ``kind`` appends: file_name, line_no and the kind's columns."""
    return f"SELECT file_name, line_no, {', '.join(kind.columns)} FROM ({sql_parsed(kind)}) WHERE reason IS NULL"


LOAD_TRANSACTIONS_SQL = sql_loaded(TRANSACTIONS)
LOAD_PRODUCT_HIERARCHY_SQL = sql_loaded(PRODUCT_HIERARCHY)
LOAD_AVERAGE_COSTS_SQL = sql_loaded(AVERAGE_COSTS)

REJECTED_LINES_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, line_no, raw_text, reason FROM ({sql_parsed(k)}) WHERE reason IS NOT NULL" for k in FILE_KINDS)

LOAD_AUDIT_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, '{k.kind}' AS kind, CAST(COUNT(*) AS BIGINT) AS data_lines, "
    f"CAST(COUNT(*) FILTER (WHERE reason IS NULL) AS BIGINT) AS loaded, "
    f"CAST(COUNT(*) FILTER (WHERE reason IS NOT NULL) AS BIGINT) AS rejected FROM ({sql_parsed(k)}) GROUP BY file_name"
    for k in FILE_KINDS)

HEADER_MISMATCHES_SQL = "\nUNION ALL\n".join(
    f"SELECT file_name, {_sql_text()} AS header, '{k.expected_header}' AS expected, "
    f"lower({_sql_text()}) = lower('{k.expected_header}') AS same_ignoring_case FROM landing_lines "
    f"WHERE line_no = 1 AND contains(file_name, '{k.name_part}') AND {_sql_text()} <> '{k.expected_header}'"
    for k in FILE_KINDS)
