"""Small text normalisations used when matching codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalized_type(c: Column | str = "type") -> Column:
    """Transaction type trimmed of white space and lower-cased, so 'Sale', 'SALE ' and 'sale' agree."""
    c = F.col(c) if isinstance(c, str) else c
    return F.lower(F.btrim(c, F.lit(" \t\n\x0b\x0c\r")))


def drop_trailing_cr(c: Column | str) -> Column:
    """The text without one trailing carriage return."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.endswith("\r"), c.substr(F.lit(1), F.length(c) - 1)).otherwise(c)
