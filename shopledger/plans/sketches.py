"""Approximate dashboard measures backed by mergeable sketches.

Distinct counts use Spark's DataSketches HLL aggregate: its sketches are a
few kilobytes whatever the group size, merge across partitions, and stay exact
for small groups (they keep the individual hashes until the group grows),
which plain ``approx_count_distinct`` does not guarantee.  Quantiles use
``percentile_approx`` with a rank error far below one percent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.functions import month_key
from shopledger.labels import NO_CUSTOMER
from shopledger.operators.pairing import keyed_sales, pair_lines
from shopledger.plans.sales_reports import sale_totals
from shopledger.plans.shop import Shop

# log2 of the sketch's bucket count: about 0.6% standard error at large counts.
SKETCH_LG_K = 15
QUANTILE_ACCURACY = 10000


def approx_distinct(c: Column | str) -> Column:
    return F.round(F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_LG_K))).cast("bigint")


def approx_distinct_products_monthly(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """About how many different products sold (quantity > 0) in each month."""
    pairs = pair_lines(sales, lines).where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    return pairs.groupBy(month_key("sold_at").alias("month")).agg(
        approx_distinct("product_id").alias("products")
    )


def run_approx_distinct_products_monthly(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return approx_distinct_products_monthly(shop.sales, shop.lines)


def approx_customers_monthly(sales: DataFrame) -> DataFrame:
    """About how many distinct named customers bought in each month."""
    named = keyed_sales(sales).where(F.col("customer") != NO_CUSTOMER)
    return named.groupBy(month_key("sold_at").alias("month")).agg(
        approx_distinct("customer").alias("customers")
    )


def run_approx_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx_customers_monthly(Shop(spark, root).sales)


def approx_ticket_quantiles(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Exact count and approximate median and 90th percentile of sale totals per month."""
    totals = sale_totals(sales, lines).where(F.col("line_count") > 0)
    q = F.percentile_approx("total", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        totals.groupBy(month_key("sold_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("sales"), q.alias("q"))
        .select("month", "sales", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def run_approx_ticket_quantiles(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return approx_ticket_quantiles(shop.sales, shop.lines)
