"""Quality reports over one export folder.

Each ``run_*`` function reads the raw tables under ``root`` and returns the
report; the two that produce cleaned or quarantined copies also write them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.operators import quality
from shopledger.plans.shop import Shop
from shopledger.session import new_workspace
from shopledger.sinks.tables import read_table, write_table
from shopledger.sources import SHEET_TABLES, read_raw, read_raw_tables


def write_without_blank_rows(spark: SparkSession, root: str, out_root: str) -> DataFrame:
    """Write every sheet table without its cleared rows under ``out_root``; return the counts."""
    tables = read_raw_tables(spark, root, SHEET_TABLES)
    for name, raw in tables.items():
        write_table(quality.drop_blank_rows(raw), f"{out_root}/{name}.parquet")
    return quality.blank_row_counts(tables)


def run_drop_blank_rows(spark: SparkSession, root: str, out_root: str | None = None) -> DataFrame:
    return write_without_blank_rows(spark, root, out_root or new_workspace(spark, "without-blank-rows"))


def write_malformed_cells(spark: SparkSession, root: str, out_path: str) -> DataFrame:
    """Write the quarantine list of unreadable cells to ``out_path`` and read it back."""
    write_table(quality.malformed_cells(read_raw_tables(spark, root, SHEET_TABLES)), out_path)
    return read_table(spark, out_path)


def run_malformed_cells(spark: SparkSession, root: str, out_path: str | None = None) -> DataFrame:
    return write_malformed_cells(
        spark, root, out_path or f"{new_workspace(spark, 'quarantine')}/malformed_cells.parquet"
    )


def run_constraint_violations(spark: SparkSession, root: str) -> DataFrame:
    names = ["open_sales", "archived_sales", "open_lines", "archived_lines", "products", "categories", "expenses"]
    return quality.constraint_violations(read_raw_tables(spark, root, names))


def run_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(read_raw_tables(spark, root, quality.DUPLICATE_KEY_TABLES))


def run_orphan_lines(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.orphan_lines(shop.sales, shop.lines, shop.products)


def run_products_without_category(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return quality.products_without_category(shop.products, shop.categories)


def run_close_readiness(spark: SparkSession, root: str) -> DataFrame:
    return quality.close_readiness(
        read_raw(spark, root, "open_sales"),
        read_raw(spark, root, "open_lines"),
        read_raw(spark, root, "archived_sales"),
    )


def run_verify_archive_copy(spark: SparkSession, root: str) -> DataFrame:
    t = read_raw_tables(spark, root, ["open_sales", "archived_sales", "open_lines", "archived_lines"])
    return quality.verify_copy(
        {
            "sales": (t["open_sales"], t["archived_sales"]),
            "lines": (t["open_lines"], t["archived_lines"]),
        }
    )
