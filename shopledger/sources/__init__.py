"""Readers for the raw sheet exports and for the file warehouse."""

from shopledger.sources.raw import (
    RAW_COLUMNS,
    SHEET_TABLES,
    raw_schema,
    read_raw,
    read_raw_tables,
)

__all__ = ["RAW_COLUMNS", "SHEET_TABLES", "raw_schema", "read_raw", "read_raw_tables"]
