"""Small hand-made shops written as raw exports for the tests.

All names, customers and amounts below are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from shopledger.sources.raw import RAW_COLUMNS, raw_schema

GOLDEN_AS_OF = "2024-04-01 08:00:00"

# The golden shop: archived (February) and open (March) tiers with odd rows.
GOLDEN = {
    "archived_sales": [
        ("S1", "10/02/2024 15:00:00", "Tarjeta", None),
        ("S2", "11/02/2024 16:00:00", "Fiado", "Ana"),
    ],
    "open_sales": [
        ("S3", "05/03/2024 09:00:00", "Efectivo", None),
        ("S4", "06/03/2024 10:30:00", " FIADO ", "Ana"),
        ("S5", "07/03/2024 11:00:00", "", ""),
        ("S6", "08/03/2024 12:00:00", "fiado", None),
        ("S7", "not a date", "QR", None),
        ("", "09/03/2024 08:00:00", "QR", None),
    ],
    "archived_lines": [
        ("L1", "S1", "P1", "10", None, "3.50", "5.00"),
        ("L2", "S2", "P2", "4", None, "1.00", "1.50"),
    ],
    "open_lines": [
        ("L3", "S3", " P1 ", "2", None, "4.00", "5.50"),
        ("L4", "S3", "P2", "3", None, "1.00", "1.75"),
        ("L5", "S4", "P3", "3", None, "6.00", "7.00"),
        ("L6", "S4", "P1", "x", None, "4.00", "5.50"),
        ("L7", "S6", "P9", "1", None, "2.00", "3.00"),
        ("L8", "S7", "P1", "1", None, "4.00", ""),
        ("L9", "S99", "P1", "4", None, "4.00", "5.50"),
    ],
    "products": [
        ("P1", "1", "Rice", "4.00", "5.50", "100", "10"),
        ("P2", "1", "Soap", "1.00", "1.75", "20", "5"),
        ("P3", "2", "Milk", "6.00", "7.00", "2", "1"),
        ("P4", "1", "Salt", "1.00", "1.20", "n/a", ""),
        ("", "1", "Ghost", "1.00", "1.00", "9", "1"),
    ],
    "categories": [("1", "Abarrotes"), ("2", "Lacteos")],
    "expenses": [
        ("E1", "15/01/2024", "Fijo", "Rent", "30"),
        ("E2", "15/02/2024", "Variable", "Bags", "20.50"),
        ("E3", "20/02/2024", "Variable", "Gas", "abc"),
        ("E4", "2024-03-01", "Fijo", "Water", "7"),
    ],
    "stock_snapshots": [("P1", "2024-02", "50"), ("P2", "2024-02", "8")],
    "stock_counts": [("P1", "40", "31/03/2024"), ("P2", "abc", "31/03/2024")],
}


def write_export(spark: SparkSession, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table as ``<root>/<table>.parquet`` with the all-string raw schema."""
    for table in RAW_COLUMNS:
        rows = tables.get(table, [])
        spark.createDataFrame(rows, raw_schema(table)).coalesce(1).write.parquet(f"{root}/{table}.parquet")
    return root
