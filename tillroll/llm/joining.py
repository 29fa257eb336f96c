"""Choosing how a table of results joins the documents it came from."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROWS = 500_000


def broadcast_if_short(rows: DataFrame, entries: str = "count(*)") -> DataFrame:
    """``rows``, stored, and sent to every task if they hold few ``entries``; otherwise joins shuffle both sides."""
    rows = rows.checkpoint()
    return F.broadcast(rows) if (rows.select(F.expr(entries)).first()[0] or 0) <= BROADCAST_ROWS else rows
