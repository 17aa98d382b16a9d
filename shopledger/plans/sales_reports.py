"""Sales reports: products, baskets, payment methods, categories, time of day.

All of them start from the pairing of sale headers and lines (or from the
sales facts built on it) and reduce it with one grouped aggregate.  Measures
are summed exactly as decimals and rounded to cents only at the end.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger import DEFAULT_AS_OF
from shopledger.functions import as_timestamp, label_key, month_key, money
from shopledger.operators.pairing import (
    credit_sales,
    is_credit,
    keyed_sales,
    line_amount,
    line_profit,
    pair_lines,
    settled_sales,
)
from shopledger.plans.marts import dec, margin, sales_facts, zero_if_null
from shopledger.plans.shop import Shop


def amount_sum() -> Column:
    """Exact Σ quantity x unit_price rounded to cents; 0 when the group has no lines."""
    return money(zero_if_null(F.sum(line_amount()), 38, 5))


def keyed_facts(facts: DataFrame) -> DataFrame:
    return facts.where(F.col("product_id").isNotNull())


# ------------------------------------------------------------ product views


def product_sales_monthly(facts: DataFrame) -> DataFrame:
    """Units, revenue and gross profit per product and month, from the facts' rounded values."""
    return (
        keyed_facts(facts)
        .groupBy("product_id", "month")
        .agg(
            F.sum("quantity").cast(dec(20, 3)).alias("units"),
            F.sum("subtotal").cast(dec(20, 2)).alias("revenue"),
            F.sum("gross_profit").cast(dec(20, 2)).alias("gross_profit"),
            F.count(F.lit(1)).alias("facts_rows"),
        )
    )


def run_product_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return product_sales_monthly(sales_facts(shop.sales, shop.lines, shop.products))


def top_products_monthly(facts: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` products by revenue per month, ties by product id.

    The rank filter sits directly on a month-partitioned ``row_number``, which
    Spark plans as a per-partition group limit before the shuffle, so at most
    ``top`` rows per month and map task cross the network.
    """
    per_product = (
        keyed_facts(facts)
        .groupBy("month", "product_id")
        .agg(
            F.sum("subtotal").cast(dec(20, 2)).alias("revenue"),
            F.sum("quantity").cast(dec(20, 3)).alias("units"),
        )
    )
    w = Window.partitionBy("month").orderBy(F.desc("revenue"), F.asc("product_id"))
    return (
        per_product.withColumn("product_rank", F.row_number().over(w))
        .where(F.col("product_rank") <= top)
        .select("month", F.col("product_rank").cast("int"), "product_id", "revenue", "units")
    )


def run_top_products_monthly(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return top_products_monthly(sales_facts(shop.sales, shop.lines, shop.products))


def below_cost_lines(facts: DataFrame) -> DataFrame:
    """Fact rows sold at or below a positive frozen cost."""
    return keyed_facts(facts).where(
        (F.col("quantity") > 0) & (F.col("unit_cost") > 0) & (F.col("unit_price") <= F.col("unit_cost"))
    ).select(
        "month", "sold_at", "payment_method", "product_id", "quantity", "unit_cost", "unit_price", "gross_profit"
    )


def run_below_cost_lines(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return below_cost_lines(sales_facts(shop.sales, shop.lines, shop.products))


def price_history(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Smallest, largest and number of distinct frozen selling prices per product and month."""
    pairs = pair_lines(sales, lines).where(
        F.col("product_id").isNotNull() & (F.col("unit_price") > 0)
    )
    return pairs.groupBy("product_id", month_key("sold_at").alias("month")).agg(
        F.min("unit_price").alias("min_price"),
        F.max("unit_price").alias("max_price"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("unit_price").alias("distinct_prices"),
    )


def run_price_history(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return price_history(shop.sales, shop.lines)


def category_sales_monthly(
    sales: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Units, revenue and gross profit per month and category name, all payment methods.

    Each fact row keeps the category of the product row it was joined to (NULL
    for an unknown product or category); the categories lookup is a fixed,
    16-row table.
    """
    names = categories.where(F.col("category_id").isNotNull()).select("category_id", "category_name")
    product_categories = (
        products.where(F.col("product_id").isNotNull())
        .join(names, "category_id", "left")
        .select("product_id", "category_name")
    )
    facts = pair_lines(sales, lines).where(F.col("product_id").isNotNull()).join(
        product_categories, "product_id", "left"
    )
    return facts.groupBy(month_key("sold_at").alias("month"), "category_name").agg(
        F.sum("quantity").cast(dec(20, 3)).alias("units"),
        F.sum(money(line_amount())).cast(dec(20, 2)).alias("revenue"),
        F.sum(money(line_profit())).cast(dec(20, 2)).alias("gross_profit"),
    )


def run_category_sales_monthly(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return category_sales_monthly(shop.sales, shop.lines, shop.products, shop.categories)


# ----------------------------------------------------------- basket views


def basket_stats_monthly(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Sales, lines per sale and average ticket per month, all payment methods."""
    pairs = pair_lines(sales, lines)
    return (
        pairs.groupBy(month_key("sold_at").alias("month"))
        .agg(
            F.count_distinct("sale_id").alias("sales"),
            F.count("has_line").alias("lines"),
            amount_sum().alias("amount"),
        )
        .select(
            "month",
            "sales",
            "lines",
            "amount",
            (F.col("lines") / F.col("sales")).cast("double").alias("lines_per_sale"),
            (F.col("amount").cast("double") / F.col("sales")).alias("avg_ticket"),
        )
    )


def run_basket_stats_monthly(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return basket_stats_monthly(shop.sales, shop.lines)


def credit_share_monthly(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Amount sold and amount sold on credit per month, with the credit share."""
    pairs = pair_lines(sales, lines)
    credit_amount = F.when(is_credit(), line_amount())
    return (
        pairs.groupBy(month_key("sold_at").alias("month"))
        .agg(
            amount_sum().alias("total_amount"),
            money(zero_if_null(F.sum(credit_amount), 38, 5)).alias("credit_amount"),
        )
        .withColumn(
            "credit_share",
            F.when(
                F.col("total_amount") > 0,
                F.col("credit_amount").cast("double") / F.col("total_amount").cast("double"),
            ).otherwise(F.lit(0.0)),
        )
    )


def run_credit_share_monthly(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return credit_share_monthly(shop.sales, shop.lines)


def revenue_by_payment_month(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct sales and amount per month and lower-cased payment method."""
    return (
        pair_lines(sales, lines)
        .groupBy(month_key("sold_at").alias("month"), label_key("payment_method").alias("method"))
        .agg(F.count_distinct("sale_id").alias("sales"), amount_sum().alias("amount"))
    )


def run_revenue_by_payment_month(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return revenue_by_payment_month(shop.sales, shop.lines)


def daily_cash_audit(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct sales and amount per calendar day and payment method, for the till check."""
    return (
        pair_lines(sales, lines)
        .groupBy(F.to_date("sold_at").alias("day"), label_key("payment_method").alias("method"))
        .agg(F.count_distinct("sale_id").alias("sales"), amount_sum().alias("amount"))
    )


def run_daily_cash_audit(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return daily_cash_audit(shop.sales, shop.lines)


def hourly_traffic(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Distinct sales and amount by ISO weekday (1 = Monday) and hour, readable times only."""
    pairs = pair_lines(sales.where(~F.col("time_imputed")), lines)
    return pairs.groupBy(
        (F.weekday("sold_at") + 1).cast("int").alias("weekday"),
        F.hour("sold_at").cast("int").alias("hour"),
    ).agg(F.count_distinct("sale_id").alias("sales"), amount_sum().alias("amount"))


def run_hourly_traffic(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return hourly_traffic(shop.sales, shop.lines)


# ----------------------------------------------------------- per-sale views


def line_totals(lines: DataFrame) -> DataFrame:
    """Line count and exact amount per sale id, reduced before any join to headers."""
    return (
        lines.where(F.col("sale_id").isNotNull())
        .groupBy("sale_id")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum(line_amount()).alias("amount_exact"))
    )


def sale_totals(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per keyed sale row with its line count and total (0 and 0 without lines)."""
    return keyed_sales(sales).join(line_totals(lines), "sale_id", "left").select(
        "tier",
        "sale_id",
        "sold_at",
        "payment_method",
        "customer",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("bigint").alias("line_count"),
        money(zero_if_null(F.col("amount_exact"), 38, 5)).alias("total"),
    )


def run_sale_totals(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return sale_totals(shop.sales, shop.lines)


def late_sales(sales: DataFrame, open_lines: DataFrame, open_start: str | dt.datetime) -> DataFrame:
    """Open-tier sales with a readable time before the start of the open month."""
    late = keyed_sales(sales).where(
        (F.col("tier") == "open") & ~F.col("time_imputed") & (F.col("sold_at") < as_timestamp(open_start))
    )
    return late.join(line_totals(open_lines), "sale_id", "left").select(
        "sale_id",
        "sold_at",
        month_key("sold_at").alias("month"),
        "payment_method",
        money(zero_if_null(F.col("amount_exact"), 38, 5)).alias("amount"),
    )


def run_late_sales(spark: SparkSession, root: str, open_start: str = "2024-06-01 00:00:00") -> DataFrame:
    shop = Shop(spark, root)
    return late_sales(shop.sales, shop.open_lines, open_start)


def revenue_reconciliation(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Per month: all line amounts against settled plus credit amounts; difference must be 0.

    The settled and the credit sales are chosen as the marts choose them, each on its own,
    so a sale that both or neither of them take shows as a difference.
    """
    totals = line_totals(lines)
    parts = {"a": keyed_sales(sales), "s": settled_sales(sales), "c": credit_sales(sales)}
    stacked = reduce(
        DataFrame.unionByName,
        [rows.select("sale_id", month_key("sold_at").alias("month"), F.lit(part).alias("part")) for part, rows in parts.items()],
    ).join(totals, "sale_id", "left")
    sums = stacked.groupBy("month").agg(
        *(zero_if_null(F.sum(F.when(F.col("part") == part, F.col("amount_exact"))), 38, 5).alias(part) for part in parts)
    )
    return sums.select(
        "month",
        money(F.col("a")).alias("all_amount"),
        money(F.col("s")).alias("settled_amount"),
        money(F.col("c")).alias("credit_amount"),
        money(F.col("a") - F.col("s") - F.col("c")).alias("difference"),
    )


class ReconciliationError(RuntimeError):
    """Raised when line-level sales do not equal settled revenue plus credit sales."""


def checked_revenue_reconciliation(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """The reconciliation, persisted to the checkpoint folder and failing on any difference."""
    result = revenue_reconciliation(sales, lines).checkpoint(eager=True)
    bad = result.where(F.col("difference") != 0).limit(1).count()
    if bad:
        raise ReconciliationError("line-level sales differ from settled revenue plus credit sales")
    return result


def run_revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    from shopledger.session import shared_dir

    shared_dir(spark)
    shop = Shop(spark, root)
    return checked_revenue_reconciliation(shop.sales, shop.lines)


def margin_by_category_monthly(
    sales: DataFrame, lines: DataFrame, products: DataFrame, categories: DataFrame
) -> DataFrame:
    """Gross margin per month and category, as a fraction of revenue; negative if sold below cost."""
    return category_sales_monthly(sales, lines, products, categories).select(
        "month",
        "category_name",
        "revenue",
        "gross_profit",
        margin(F.col("gross_profit"), F.col("revenue")).alias("gross_margin"),
    )


def run_margin_by_category_monthly(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return margin_by_category_monthly(shop.sales, shop.lines, shop.products, shop.categories)


def payment_mix_trend(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Each payment method's share of a month's settled revenue, and its change since the month before.

    A method that the month before lacks had a share of 0 there; without any sales in that
    month the change is unknown.  Each share is stacked once as its own month's and once as
    the next month's earlier share, so sales are summed only once.
    """
    amounts = (
        pair_lines(settled_sales(sales), lines)
        .groupBy(month_key("sold_at").alias("month"), label_key("payment_method").alias("method"))
        .agg(amount_sum().alias("amount"))
    )
    month = Window.partitionBy("month")
    total = F.sum("amount").over(month)
    shares = amounts.withColumn(
        "share", F.when(total > 0, F.col("amount").cast("double") / total.cast("double")).otherwise(F.lit(0.0))
    )
    next_month = month_key(F.add_months(F.to_date(F.concat("month", F.lit("-01"))), 1))
    unknown = F.lit(None)
    own = F.struct("month", "amount", "share", unknown.cast("double").alias("earlier"))
    later = F.struct(
        next_month.alias("month"),
        unknown.cast(dec(18, 2)).alias("amount"),
        unknown.cast("double").alias("share"),
        F.col("share").alias("earlier"),
    )
    both = shares.select("method", F.inline(F.array(own, later))).groupBy("month", "method").agg(
        *[F.max(c).alias(c) for c in ("amount", "share", "earlier")]
    )
    follows = F.count("earlier").over(month) > 0
    change = F.when(follows, F.col("share") - F.coalesce("earlier", F.lit(0.0)))
    return both.withColumn("share_change", change).where("share IS NOT NULL").drop("earlier")


def run_payment_mix_trend(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return payment_mix_trend(shop.sales, shop.lines)
