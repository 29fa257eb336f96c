"""Reading money and unit measures that arrive as text.

Measures are delivered as text and may hold stray spaces, blanks and junk such as
``N/A``, ``$12.00``, ``1,299.00`` or ``NaN``. A value reads as a number when,
trimmed of white space, it is an optional sign, digits with an optional decimal point,
and an optional exponent, and it fits ``DECIMAL(18,4)`` after rounding half up.
Everything else reads as NULL, so sums skip it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Decimal number text: optional sign, digits with an optional point, optional exponent.
DECIMAL_TEXT = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Optional minus sign and digits, as integer fields of the delivered files are written.
INTEGER_TEXT = r"-?[0-9]+"

# Type of a read measure.
MEASURE_TYPE = DecimalType(18, 4)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def full_match(c: Column | str, pattern: str) -> Column:
    """True when the whole text matches ``pattern`` (no trailing newline slack)."""
    return _col(c).rlike(rf"^(?:{pattern})\z")


def trimmed(c: Column | str) -> Column:
    """Text without leading and trailing white space (spaces, tabs and line breaks)."""
    return F.btrim(_col(c), F.lit(" \t\n\x0b\x0c\r"))


def read_decimal(c: Column | str, dtype: DecimalType = MEASURE_TYPE) -> Column:
    """Text trimmed of white space and read as a decimal rounded half up; NULL when unreadable."""
    text = trimmed(c)
    return F.when(full_match(text, DECIMAL_TEXT), text.try_cast(dtype))


def is_unreadable_number(c: Column | str) -> Column:
    """True for text that is neither NULL nor blank but does not read as a decimal."""
    c = _col(c)
    return c.isNotNull() & (trimmed(c) != "") & read_decimal(c).isNull()


def round_measure(c: Column | str, dtype: DecimalType = MEASURE_TYPE) -> Column:
    """A double rounded half up to the measure's scale; NaN and NULL become NULL."""
    c = _col(c)
    return F.when(~F.isnan(c), c.try_cast(dtype))


def read_int_field(c: Column | str) -> Column:
    """An integer field of a delivered file: NULL when empty, else the int it spells (NULL if bad)."""
    c = _col(c)
    return F.when(full_match(c, INTEGER_TEXT), c.try_cast("int"))


def is_valid_int_field(c: Column | str) -> Column:
    """True when a delivered integer field is empty/NULL or a minus sign and digits within int range."""
    c = _col(c)
    return c.isNull() | (c == "") | (full_match(c, INTEGER_TEXT) & c.try_cast("int").isNotNull())


def is_valid_number_field(c: Column | str) -> Column:
    """True when a delivered number field is empty/NULL or decimal-number text."""
    c = _col(c)
    return c.isNull() | (c == "") | full_match(c, DECIMAL_TEXT)


def sql_read_decimal(column: str) -> str:
    """The same reading rule as SQL text, for reference queries in other SQL engines."""
    text = f"trim({column}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"
    return f"CASE WHEN regexp_full_match({text}, '{DECIMAL_TEXT}') THEN TRY_CAST({text} AS DECIMAL(18,4)) END"


def sql_round_measure(column: str) -> str:
    """SQL text of :func:`round_measure`."""
    return f"CASE WHEN NOT isnan({column}) THEN TRY_CAST({column} AS DECIMAL(18,4)) END"
