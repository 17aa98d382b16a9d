"""Raw tables from CSV exports of the capture sheets.

A sheet tab exports as text with a header row, and its columns may stand in any order.
Columns are therefore bound by their header names and kept as text: leading zeros, commas,
quotes, line breaks and accents stay as typed.  Cells may hold line breaks, so a file is read
by one task; a large table is best exported as a folder of several files.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.sources.raw import RAW_COLUMNS, is_missing_path, raw_schema

# The archive has no export before the first month close.
OPTIONAL_FILES = {"archived_sales", "archived_lines"}
# Columns that a sheet may lack; all their cells then count as blank.
OPTIONAL_COLUMNS = {"customer"}
# Quotes in a cell are doubled; white space around a value belongs to it.
CSV_FORMAT = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class MissingColumnError(ValueError):
    """A sheet export lacks a column that the jobs need."""


def read_csv_table(spark: SparkSession, root: str, table: str) -> DataFrame:
    """``<root>/<table>.csv``, a file or a folder of files, with the table's declared columns.

    Unknown columns are ignored.  A file with only a header is an empty table, and so is a
    missing archive; any other missing file or column is an error.
    """
    options = CSV_FORMAT | {"multiLine": True, "inferSchema": False, "enforceSchema": False}
    try:
        rows = spark.read.options(**options).csv(f"{root.rstrip('/')}/{table}.csv")
    except AnalysisException as err:
        if table in OPTIONAL_FILES and is_missing_path(err):
            return spark.createDataFrame([], raw_schema(table))
        raise
    headers = {name.strip("﻿ \t"): name for name in rows.columns}
    missing = [c for c in RAW_COLUMNS[table] if c not in headers and c not in OPTIONAL_COLUMNS]
    if missing:
        raise MissingColumnError(f"{table}.csv has no column {', '.join(missing)}")
    return rows.select(
        *(
            (F.col(f"`{headers[c]}`") if c in headers else F.lit(None)).cast("string").alias(c)
            for c in RAW_COLUMNS[table]
        )
    )
