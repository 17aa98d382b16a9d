"""The nightly refresh: clean every raw table, build the four marts, publish each.

All four marts are planned from one ``Shop``, so every raw table is listed and
read once and all marts see the same files.  Each mart is published on its own
through :mod:`shopledger.sinks.publish`; a mart that fails keeps its previous
version readable, the others are still published, and the run then raises.
Optionally the published marts are exported as dashboard text files.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from shopledger import DEFAULT_AS_OF
from shopledger.operators.gathering import gathered, tasks_for
from shopledger.operators.pairing import keyed_sales
from shopledger.plans.marts import debtors, inventory_status, monthly_pnl, sales_facts
from shopledger.plans.shop import Shop
from shopledger.session import new_workspace
from shopledger.sinks.export import export_mart, read_export
from shopledger.sinks.publish import publish_mart, published_version, read_published
from shopledger.sources.csv_exports import read_csv_table

MARTS = ["sales_facts", "inventory_status", "monthly_pnl", "debtors"]


# Raw tables that the marts are built from.
MART_TABLES = ["open_sales", "archived_sales", "open_lines", "archived_lines", "products", "expenses", "stock_snapshots"]

# What the marts use of sales and lines.  Line ids, above all, are long and do not compress.
SALE_COLUMNS = ["sale_id", "sold_at", "payment_method", "customer"]
LINE_COLUMNS = ["sale_id", "product_id", "quantity", "unit_cost", "unit_price"]


class RefreshError(RuntimeError):
    """One or more marts could not be published; the others were."""


def build_marts(shop: Shop) -> dict[str, DataFrame]:
    """The plans of the four marts."""
    return {
        "sales_facts": sales_facts(shop.sales, shop.lines, shop.products),
        "inventory_status": inventory_status(shop.products, shop.snapshots, shop.open_lines),
        "monthly_pnl": monthly_pnl(shop.sales, shop.lines, shop.expenses),
        "debtors": debtors(shop.sales, shop.lines),
    }


def by_sale(shop: Shop) -> list[DataFrame]:
    """Cleaned sales and lines, dealt and sorted by sale id alike, so that joining them moves no row.

    Rows without a sale id are left out, since no mart pairs them, and so are columns that no
    mart uses: rows kept for several marts would carry them all the way.
    """
    tasks = tasks_for(*map(shop.raw, ["open_sales", "archived_sales", "open_lines", "archived_lines"]))
    used = [shop.sales.select(SALE_COLUMNS), shop.lines.select(LINE_COLUMNS)]
    return [gathered(keyed_sales(t), tasks, "sale_id").sortWithinPartitions("sale_id") for t in used]


def daily_refresh(shop: Shop, marts_root: str, export_root: str | None = None) -> DataFrame:
    """Publish the four marts built from ``shop``; returns (mart, row_count).

    The cleaned sales and lines feed three marts, so they are parsed, shuffled and sorted
    once and persisted (memory, spilling to disk) for the run; a lost executor's
    blocks are simply recomputed from the raw files.
    """
    spark = shop.spark
    counts: dict[str, int] = {}
    failures: dict[str, Exception] = {}
    shared = [t.persist(StorageLevel.MEMORY_AND_DISK) for t in by_sale(shop)]
    sales, lines = shared
    try:
        for name, df in build_marts(shop.replacing(sales=sales, lines=lines)).items():
            try:
                counts[name] = publish_mart(df, marts_root, name)
            except Exception as err:  # every mart is attempted before the run fails
                failures[name] = err
    finally:
        for df in shared:
            df.unpersist()
    if export_root is not None:
        export_dashboard(spark, marts_root, export_root, [m for m in MARTS if m in counts])
    if failures:
        raise RefreshError(f"marts not published: {sorted(failures)}") from next(iter(failures.values()))
    return spark.createDataFrame([(m, counts[m]) for m in MARTS], "mart string, row_count bigint")


def refresh_from_csv(
    spark: SparkSession, csv_root: str, marts_root: str, as_of: str | dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """The nightly refresh over a folder of CSV sheet exports; returns (mart, row_count).

    The headers of all tables are checked before anything is built, so a missing file or
    column ends the run with the published marts as they were.
    """
    tables = {t: read_csv_table(spark, csv_root, t) for t in MART_TABLES}
    return daily_refresh(Shop(spark, as_of=as_of, tables=tables), marts_root)


def export_dashboard(spark: SparkSession, marts_root: str, export_root: str, marts: list[str] = MARTS) -> None:
    """Write each published mart as a new version of its CSV text file set under ``export_root``."""
    for name in marts:
        rows = published_version(spark, marts_root, name)["row_count"]
        export_mart(read_published(spark, marts_root, name), export_root, name, rows)


def run_daily_refresh(
    spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF, marts_root: str | None = None
) -> DataFrame:
    marts_root = marts_root or new_workspace(spark, "marts")
    return daily_refresh(Shop(spark, root, as_of), marts_root, export_root=f"{marts_root}/_dashboard")


def run_publish_mart(spark: SparkSession, root: str, marts_root: str | None = None) -> DataFrame:
    """Build the monthly P&L, publish it as ``monthly_pnl`` and read it back by name."""
    marts_root = marts_root or new_workspace(spark, "marts")
    shop = Shop(spark, root)
    publish_mart(monthly_pnl(shop.sales, shop.lines, shop.expenses), marts_root, "monthly_pnl")
    return read_published(spark, marts_root, "monthly_pnl")


def run_export_dashboard_csv(spark: SparkSession, root: str, work_root: str | None = None) -> DataFrame:
    """Refresh and publish the marts, export them as text and read the P&L export back."""
    work_root = work_root or new_workspace(spark, "dashboard")
    marts_root, export_root = f"{work_root}/marts", f"{work_root}/export"
    daily_refresh(Shop(spark, root), marts_root, export_root=export_root)
    columns = read_published(spark, marts_root, "monthly_pnl").columns
    return read_export(spark, export_root, "monthly_pnl", columns)
