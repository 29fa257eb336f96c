"""Column layouts of the retail tables and the delivered files.

Fields of the delivered files bind by position, so the order of every list here
is significant.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Columns of a delivered transaction file, in file order.
TRANSACTION_COLUMNS = [
    "order_id", "line_id", "type", "dt", "pos_site_id", "sku_id", "fscldt_id",
    "price_substate_id", "sales_units", "sales_dollars", "discount_dollars",
    "original_order_id", "original_line_id",
]

# Columns of a delivered product hierarchy file, in file order.
HIERARCHY_COLUMNS = [
    "sku_id", "sku_label", "stylclr_id", "stylclr_label", "styl_id", "styl_label",
    "subcat_id", "subcat_label", "cat_id", "cat_label", "dept_id", "dept_label",
    "issvc", "isasmbly", "isnfs",
]

# Columns of a delivered average cost file, in file order.
COST_COLUMNS = ["fscldt_id", "sku_id", "average_unit_standardcost", "average_unit_landedcost"]

# Point-of-sale lines as loaded: the transaction columns plus their delivery.
POS_LINE_COLUMNS = TRANSACTION_COLUMNS + ["src_file", "arrived_at"]

# The five grouping keys of the sales rollup.
ROLLUP_KEYS = ["pos_site_id", "sku_id", "fscldt_id", "price_substate_id", "type"]

_INT_COLUMNS = {"line_id", "issvc", "isasmbly", "isnfs"}
_DOUBLE_COLUMNS = {"discount_dollars"}


def _type_of(name: str):
    if name in _INT_COLUMNS:
        return IntegerType()
    if name in _DOUBLE_COLUMNS:
        return DoubleType()
    if name == "arrived_at":
        return TimestampNTZType()
    return StringType()


def struct_of(columns: list[str]) -> StructType:
    """Nullable StructType for a list of the retail column names above."""
    return StructType([StructField(c, _type_of(c), True) for c in columns])


POS_LINES_SCHEMA = struct_of(POS_LINE_COLUMNS)
HIERARCHY_SCHEMA = struct_of(HIERARCHY_COLUMNS)
COST_SCHEMA = struct_of(COST_COLUMNS)

LANDING_SCHEMA = StructType([
    StructField("file_name", StringType(), False),
    StructField("line_no", LongType(), False),
    StructField("raw_text", StringType(), False),
])


@dataclass(frozen=True)
class FileKind:
    """One kind of delivered file: how to recognise it and how its fields bind."""

    kind: str            # name used in audits and as the raw table's name
    name_part: str       # text the file name contains
    columns: list[str]   # field order
    int_columns: list[str]
    number_columns: list[str]  # fields that must read as a decimal number when not blank

    @property
    def expected_header(self) -> str:
        return "|".join(self.columns)

    @property
    def schema(self) -> StructType:
        return struct_of(self.columns)


TRANSACTIONS = FileKind("transactions", "transactions", TRANSACTION_COLUMNS, ["line_id"], ["discount_dollars"])
PRODUCT_HIERARCHY = FileKind("product_hierarchy", "product_hierarchy", HIERARCHY_COLUMNS,
                             ["issvc", "isasmbly", "isnfs"], [])
AVERAGE_COSTS = FileKind("average_costs", "average_costs", COST_COLUMNS, [], [])

FILE_KINDS = [TRANSACTIONS, PRODUCT_HIERARCHY, AVERAGE_COSTS]


@dataclass(frozen=True)
class Level:
    """One level of the product hierarchy above SKU."""

    name: str
    id_column: str
    label_column: str
    parent_column: str | None


# Levels above SKU, finest first, with the parent key each carries in the flat hierarchy.
HIERARCHY_LEVELS = [
    Level("style_colour", "stylclr_id", "stylclr_label", None),
    Level("style", "styl_id", "styl_label", None),
    Level("subcategory", "subcat_id", "subcat_label", "cat_id"),
    Level("category", "cat_id", "cat_label", "dept_id"),
    Level("department", "dept_id", "dept_label", None),
]

# Staged level tables: table name and its columns, as the staging step writes them.
STAGED_LEVEL_TABLES = {
    "product": ["sku_id", "sku_label", "stylclr_id", "styl_id", "subcat_id", "issvc", "isasmbly", "isnfs"],
    "style": ["styl_id", "styl_label"],
    "style_colour": ["stylclr_id", "stylclr_label"],
    "subcategory": ["subcat_id", "subcat_label", "cat_id"],
    "category": ["cat_id", "cat_label", "dept_id"],
    "department": ["dept_id", "dept_label"],
}
