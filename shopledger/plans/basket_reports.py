"""Products that customers put into the same basket."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.operators.pairing import keyed_sales
from shopledger.plans.shop import Shop
from shopledger.sinks.tables import stored

# Products of one sale whose pairs are formed in one task.
PRODUCTS_AT_ONCE = 200


def sale_baskets(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per sale id with the distinct products sold in it (quantity above 0)."""
    sold = lines.where((F.col("quantity") > 0) & F.col("product_id").isNotNull())
    return (
        sold.join(keyed_sales(sales).select("sale_id").distinct(), "sale_id", "left_semi")
        .groupBy("sale_id")
        .agg(F.collect_set("product_id").alias("products"))
    )


def products_bought_together(
    sales: DataFrame, lines: DataFrame, min_sales: int = 10, products_at_once: int = PRODUCTS_AT_ONCE
) -> DataFrame:
    """Pairs of products that share at least ``min_sales`` sales, and how far above chance that is.

    A product in fewer sales cannot be in such a pair, so it leaves the baskets before pairs
    are formed.  Pairs are added up in the task that forms them.  The baskets with more than
    ``products_at_once`` products are cut into parts, each pairing some products with all
    that follow them, and dealt over the cluster.  The baskets are written once, since sales
    and lines are read and joined for them.
    """
    baskets = stored(sales.sparkSession, sale_baskets(sales, lines), "baskets")
    counts = baskets.select(F.explode("products").alias("product_id")).groupBy("product_id").agg(F.count("*").alias("sales"))
    frequent = counts.where(F.col("sales") >= min_sales)
    kept = (
        baskets.select("sale_id", F.explode("products").alias("product_id"))
        .join(frequent.select("product_id"), "product_id")
        .groupBy("sale_id")
        .agg(F.array_sort(F.collect_list("product_id")).alias("products"))
    )
    size = F.size("products")
    small = kept.where(size.between(2, products_at_once)).select("products", F.lit(0).alias("start"))
    starts = F.sequence(F.lit(0), size - 1, F.lit(products_at_once))
    large = kept.where(size > products_at_once).select("sale_id", "products", F.explode(starts).alias("start"))
    large = large.repartition("sale_id", "start").select("products", "start")
    firsts = small.union(large).select(
        "products", "start", F.posexplode(F.slice("products", F.col("start") + 1, products_at_once)).alias("at", "product_a")
    )
    following = F.slice("products", F.col("start") + F.col("at") + 2, F.size("products"))
    pairs = (
        firsts.select("product_a", F.explode(following).alias("product_b"))
        .groupBy("product_a", "product_b")
        .agg(F.count("*").alias("sales_together"))
        .where(F.col("sales_together") >= min_sales)
    )
    all_sales = baskets.select(F.count("*")).scalar()
    by_a, by_b = (frequent.select(F.col("product_id").alias(f"product_{s}"), F.col("sales").alias(f"sales_{s}")) for s in "ab")
    lift = (F.col("sales_together") * all_sales).cast("double") / (F.col("sales_a") * F.col("sales_b")).cast("double")
    return pairs.join(by_a, "product_a").join(by_b, "product_b").select(
        "product_a", "product_b", "sales_together", lift.alias("lift")
    )


def run_products_bought_together(spark: SparkSession, root: str, min_sales: int = 10) -> DataFrame:
    shop = Shop(spark, root)
    return products_bought_together(shop.sales, shop.lines, min_sales)
