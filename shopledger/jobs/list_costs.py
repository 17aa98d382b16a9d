"""Bring the catalogue's costs up to the latest deliveries.

Each sale freezes the list cost of that moment, so a stale one falsifies the profit of all
sales to come.  Costs already frozen on sale lines never change.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import DEFAULT_AS_OF
from shopledger.functions import clean_text, read_decimal_or_zero
from shopledger.plans.cost_reports import latest_costs
from shopledger.plans.shop import Shop
from shopledger.session import new_workspace
from shopledger.sinks.tables import write_table
from shopledger.sources.raw import RAW_COLUMNS, table_path


def update_list_costs(shop: Shop, out_root: str) -> DataFrame:
    """Write the catalogue with updated costs under ``out_root``; return the changed rows.

    The written table has every row and cell of the old one but for changed costs.
    ``new_margin`` shows the products whose shelf price no longer covers their cost.
    """
    costs = latest_costs(shop.purchases, shop.as_of).select(F.col("product_id").alias("code"), F.col("last_cost").alias("new_cost"))
    priced = shop.raw("products").join(costs, clean_text("product_id") == F.col("code"), "left")
    old_cost = read_decimal_or_zero("list_cost", 10, 2)
    changed = F.coalesce(old_cost != F.col("new_cost"), F.lit(False))
    updated = priced.withColumn("list_cost", F.when(changed, F.col("new_cost").cast("string")).otherwise(F.col("list_cost")))
    write_table(updated.select(*RAW_COLUMNS["products"]), table_path(out_root, "products"))

    price, cost = F.col("list_price"), F.col("new_cost")
    margin = F.when(price > 0, F.round((price - cost) / price, 4)).otherwise(0).cast("decimal(18,4)")
    return (
        priced.where(changed)
        .select("code", old_cost.alias("old_cost"), "new_cost", read_decimal_or_zero("list_price", 10, 2).alias("list_price"))
        .withColumnRenamed("code", "product_id")
        .withColumn("new_margin", margin)
    )


def run_update_list_costs(
    spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF, out_root: str | None = None
) -> DataFrame:
    return update_list_costs(Shop(spark, root, as_of), out_root or new_workspace(spark, "list-costs"))
