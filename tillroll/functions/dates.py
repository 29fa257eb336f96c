"""Reading business timestamps and fiscal date ids that arrive as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions.numbers import full_match

TIMESTAMP_TEXT = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"
DATE_ID_TEXT = r"[0-9]{8}"
DATE_ID_FORMAT = "yyyyMMdd"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_exact_timestamp_text(c: Column | str) -> Column:
    """True when text is exactly a real local time written 'yyyy-MM-dd HH:mm:ss'."""
    c = _col(c)
    parsed = F.try_to_timestamp(c, F.lit(TIMESTAMP_FORMAT))
    return F.coalesce(full_match(c, TIMESTAMP_TEXT) & parsed.isNotNull(), F.lit(False))


def timestamp_text_date(c: Column | str) -> Column:
    """Calendar date of a 'yyyy-MM-dd HH:mm:ss' text as written (no time zone shift); NULL if malformed."""
    c = _col(c)
    return F.when(is_exact_timestamp_text(c), F.to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def timestamp_text_hour(c: Column | str) -> Column:
    """Hour of day of a 'yyyy-MM-dd HH:mm:ss' text as written; NULL if malformed."""
    c = _col(c)
    return F.when(is_exact_timestamp_text(c), F.substring(c, 12, 2).cast("int"))


def is_calendar_date_id(c: Column | str) -> Column:
    """True when text is 8 digits forming a real calendar date yyyyMMdd."""
    c = _col(c)
    parsed = F.try_to_date(c, DATE_ID_FORMAT)
    return F.coalesce(full_match(c, DATE_ID_TEXT) & parsed.isNotNull(), F.lit(False))
