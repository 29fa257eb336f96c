"""Reading the retail tables and the delivered delimited files."""

from tillroll.sources.tables import TABLE_NAMES, read_table
from tillroll.sources.landing import (
    classify_lines,
    header_mismatches,
    load_audit,
    parse_delivered,
    rejected_lines,
)
from tillroll.sources.files import read_delivered_files

__all__ = [
    "TABLE_NAMES", "read_table", "classify_lines", "header_mismatches", "load_audit",
    "parse_delivered", "rejected_lines", "read_delivered_files",
]
