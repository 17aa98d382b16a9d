"""Stock snapshot history: the latest closing stock and month-on-month changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def usable_snapshots(snapshots: DataFrame) -> DataFrame:
    return snapshots.where(
        F.col("product_id").isNotNull()
        & F.col("period").isNotNull()
        & F.col("closing_stock").isNotNull()
    )


def latest_snapshot(snapshots: DataFrame) -> DataFrame:
    """One row per product: its greatest period, ties broken by the lowest stock.

    Written as a plain aggregate (max of a (period, -stock) struct) rather than a
    ranking window, so it combines map-side and never sorts a product's history.
    """
    best = F.max(F.struct(F.col("period"), (-F.col("closing_stock")).alias("neg_stock")))
    return (
        usable_snapshots(snapshots)
        .groupBy("product_id")
        .agg(best.alias("best"))
        .select(
            "product_id",
            F.col("best.period").alias("period"),
            (-F.col("best.neg_stock")).cast(DecimalType(12, 3)).alias("closing_stock"),
        )
    )


def snapshot_changes(snapshots: DataFrame) -> DataFrame:
    """Closing stock per product and period with the change since the previous period.

    Repeated rows of one product and period (a retried close) count once, with
    the lowest stock.  The window is partitioned by product, so each task holds
    at most one product's closed months.
    """
    per_period = (
        usable_snapshots(snapshots)
        .groupBy("product_id", "period")
        .agg(F.min("closing_stock").alias("closing_stock"))
    )
    w = Window.partitionBy("product_id").orderBy("period")
    return per_period.select(
        "product_id",
        "period",
        "closing_stock",
        F.lag("period").over(w).alias("previous_period"),
        F.lag("closing_stock").over(w).alias("previous_stock"),
    ).withColumn(
        "change", (F.col("closing_stock") - F.col("previous_stock")).cast(DecimalType(13, 3))
    )
