"""Raw sheet exports.

Every exported table is a set of Parquet files whose columns are all nullable
strings, exactly as typed into the sheet.  Tables are read with a declared
all-string schema, so a column missing from the files (such as the optional
customer note) comes back as NULL, a table with no rows keeps its columns, and
nothing is inferred from the data.  An export folder holds one
``<table>.parquet`` dataset per table.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

# Column names of each raw table, in sheet order; the first column is the row key.
RAW_COLUMNS: dict[str, list[str]] = {
    "open_sales": ["sale_id", "sold_at", "payment_method", "customer"],
    "archived_sales": ["sale_id", "sold_at", "payment_method", "customer"],
    "open_lines": ["line_id", "sale_id", "product_id", "quantity", "subtotal", "unit_cost", "unit_price"],
    "archived_lines": ["line_id", "sale_id", "product_id", "quantity", "subtotal", "unit_cost", "unit_price"],
    "products": ["product_id", "category_id", "product_name", "list_cost", "list_price", "initial_stock", "min_stock"],
    "categories": ["category_id", "category_name"],
    "expenses": ["expense_id", "spent_on", "expense_type", "description", "amount"],
    "stock_snapshots": ["product_id", "period", "closing_stock"],
    "stock_counts": ["product_id", "counted_stock", "counted_on"],
    "repayments": ["customer", "paid_on", "amount"],
    "purchases": ["product_id", "received_on", "quantity", "unit_cost"],
}

# Tables that are typed by hand into sheets (categories is a fixed lookup).
SHEET_TABLES = [
    "open_sales",
    "archived_sales",
    "open_lines",
    "archived_lines",
    "products",
    "expenses",
    "stock_snapshots",
    "stock_counts",
]

# Tables that may legitimately be absent: the archive before the first close,
# and the optional history tables.
OPTIONAL_TABLES = {"archived_sales", "archived_lines", "stock_snapshots", "stock_counts", "repayments", "purchases"}


def raw_schema(table: str) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in RAW_COLUMNS[table]])


def table_path(root: str, table: str) -> str:
    return f"{root.rstrip('/')}/{table}.parquet"


def is_missing_path(err: AnalysisException) -> bool:
    return "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err)


def read_raw(spark: SparkSession, root: str, table: str, missing_ok: bool | None = None) -> DataFrame:
    """Read one raw table under ``root`` with its declared all-string schema.

    A missing optional table is an empty table with all its columns; any other
    read error is raised.
    """
    if missing_ok is None:
        missing_ok = table in OPTIONAL_TABLES
    schema = raw_schema(table)
    try:
        return spark.read.schema(schema).parquet(table_path(root, table))
    except AnalysisException as err:
        if missing_ok and is_missing_path(err):
            return spark.createDataFrame([], schema)
        raise


def read_raw_tables(spark: SparkSession, root: str, tables: list[str] | None = None) -> dict[str, DataFrame]:
    """Read several raw tables at once, keyed by table name."""
    return {t: read_raw(spark, root, t) for t in (tables or list(RAW_COLUMNS))}
