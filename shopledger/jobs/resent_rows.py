"""Sales and lines without the copies that a re-sent sync left behind.

The capture app sometimes sends rows twice, and a close may archive the first copy while the
second stays open.  Rows that agree in every cell are copies, whichever tier they are in.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import DEFAULT_AS_OF
from shopledger.operators.cleaning import tag_tiers
from shopledger.operators.gathering import gathered, tasks_for
from shopledger.operators.quality import blank_row
from shopledger.plans.marts import monthly_revenue
from shopledger.plans.shop import Shop
from shopledger.session import new_workspace
from shopledger.sinks.tables import write_table
from shopledger.sources.raw import RAW_COLUMNS, table_path


def without_copies(open_rows: DataFrame, archived_rows: DataFrame) -> DataFrame:
    """The distinct rows of both tiers, without cleared ones; ``tier`` is ``archived`` if any copy is."""
    cells = open_rows.columns
    rows = tag_tiers(open_rows, archived_rows).where(~blank_row(cells))
    rows = gathered(rows, tasks_for(open_rows, archived_rows), *cells)
    stays_open = F.min(F.col("tier") == "open")
    return rows.groupBy(*cells).agg(F.when(stays_open, "open").otherwise("archived").alias("tier"))


def remove_resent_rows(shop: Shop, out_root: str) -> DataFrame:
    """Write the four reduced tables under ``out_root``; return what the copies had added to revenue.

    The tables are laid out like an export folder.  The result has one row per month with
    settled sales: ``revenue_before``, ``revenue_after`` and their difference.
    """
    spark = shop.spark
    for kind in ("sales", "lines"):
        rows = without_copies(shop.raw(f"open_{kind}"), shop.raw(f"archived_{kind}")).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for tier in ("open", "archived"):
                table = f"{tier}_{kind}"
                write_table(rows.where(F.col("tier") == tier).select(*RAW_COLUMNS[table]), table_path(out_root, table))
        finally:
            rows.unpersist()
    reduced = Shop(spark, out_root, shop.as_of)
    before, after = (
        monthly_revenue(s.sales, s.lines).select("month", F.col("revenue").alias(name))
        for s, name in ((shop, "revenue_before"), (reduced, "left"))
    )
    left = F.coalesce("left", F.lit(0)).cast("decimal(18,2)")
    return before.join(after, "month", "left").select(
        "month",
        "revenue_before",
        left.alias("revenue_after"),
        (F.col("revenue_before") - left).cast("decimal(18,2)").alias("copied_revenue"),
    )


def run_remove_resent_rows(
    spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    return remove_resent_rows(Shop(spark, root, as_of), out_root or new_workspace(spark, "without-copies"))
