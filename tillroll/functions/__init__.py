"""Column expressions shared by the jobs: reading numbers and dates out of text."""

from tillroll.functions.numbers import (
    DECIMAL_TEXT,
    MEASURE_TYPE,
    full_match,
    is_unreadable_number,
    read_decimal,
    round_measure,
)
from tillroll.functions.dates import (
    is_calendar_date_id,
    is_exact_timestamp_text,
    timestamp_text_date,
    timestamp_text_hour,
)
from tillroll.functions.text import drop_trailing_cr, normalized_type

__all__ = [
    "DECIMAL_TEXT", "MEASURE_TYPE", "full_match", "is_unreadable_number", "read_decimal",
    "round_measure", "is_calendar_date_id", "is_exact_timestamp_text", "timestamp_text_date",
    "timestamp_text_hour", "drop_trailing_cr", "normalized_type",
]
