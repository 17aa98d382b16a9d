"""The four published marts and the building blocks they share.

* ``sales_facts``      - line-level revenue and profit at frozen prices.
* ``inventory_status`` - current stock per product with a low/negative status.
* ``monthly_pnl``      - settled revenue, gross profit, expenses and net profit per month.
* ``debtors``          - all-time credit amount and credit sale count per customer.

Aggregation always happens before joining: units sold, the latest snapshot and
the monthly sums are reduced to one row per key first, so joins only see
bounded right-hand sides and a best-selling product never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopledger import DEFAULT_AS_OF, DEFAULT_CLOSE_AS_OF
from shopledger.functions import month_key, money, previous_period
from shopledger.labels import STATUS_LOW, STATUS_NEGATIVE, STATUS_OK
from shopledger.operators.pairing import (
    credit_sales,
    keyed_sales,
    line_amount,
    line_profit,
    pair_lines,
    settled_sales,
)
from shopledger.operators.snapshots import latest_snapshot
from shopledger.plans.shop import Shop


FACT_COLUMNS = [
    "month",
    "sold_at",
    "payment_method",
    "product_id",
    "product_name",
    "quantity",
    "unit_cost",
    "unit_price",
    "subtotal",
    "gross_profit",
]


def dec(precision: int, scale: int) -> DecimalType:
    return DecimalType(precision, scale)


def zero_if_null(c: Column, precision: int, scale: int) -> Column:
    return F.coalesce(c, F.lit(0)).cast(dec(precision, scale))


# ---------------------------------------------------------------- sales facts


def fact_rows(sales: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Sale-line pairs with the product name, before projection to the fact columns."""
    names = products.where(F.col("product_id").isNotNull()).select("product_id", "product_name")
    return pair_lines(sales, lines).join(names, "product_id", "left")


def sales_facts(sales: DataFrame, lines: DataFrame, products: DataFrame) -> DataFrame:
    """Line-level facts over both tiers, credit included, at frozen prices."""
    return fact_rows(sales, lines, products).select(
        month_key("sold_at").alias("month"),
        "sold_at",
        "payment_method",
        "product_id",
        "product_name",
        "quantity",
        "unit_cost",
        "unit_price",
        money(line_amount()).alias("subtotal"),
        money(line_profit()).alias("gross_profit"),
    )


def run_sales_facts(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return sales_facts(shop.sales, shop.lines, shop.products)


# ------------------------------------------------------------------ inventory


def units_sold(open_lines: DataFrame) -> DataFrame:
    """Quantity per product over open lines: no date, payment or sale filter; returns count."""
    return (
        open_lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast(dec(18, 3)).alias("units_sold"))
    )


def run_units_sold(spark: SparkSession, root: str) -> DataFrame:
    return units_sold(Shop(spark, root).open_lines)


def stock_status(current: Column, minimum: Column) -> Column:
    return (
        F.when(current < 0, F.lit(STATUS_NEGATIVE))
        .when(current <= minimum, F.lit(STATUS_LOW))
        .otherwise(F.lit(STATUS_OK))
    )


def _inventory_from_opening(
    keyed_products: DataFrame, open_lines: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    sold = units_sold(open_lines)
    units = zero_if_null(F.col("units_sold"), 18, 3)
    current = (F.col("opening_stock") - units).cast(dec(18, 3))
    return keyed_products.join(sold, "product_id", "left").select(
        "product_id",
        "product_name",
        "opening_stock",
        "min_stock",
        units.alias("units_sold"),
        current.alias("current_stock"),
        stock_status(current, F.col("min_stock")).alias("status"),
        *carry,
    )


def inventory_status(
    products: DataFrame,
    snapshots: DataFrame,
    open_lines: DataFrame,
    policy: str = "latest",
    carry: tuple[str, ...] = (),
) -> DataFrame:
    """Opening stock (latest snapshot, else initial stock) minus open-tier units sold.

    ``policy='latest'`` uses each product's latest usable snapshot.
    ``policy='all'`` pairs each product with every one of its snapshot rows,
    which repeats a product once per close it went through.  ``carry`` names
    further product columns to keep, for reports that value stock.
    """
    keyed = products.where(F.col("product_id").isNotNull())
    if policy == "latest":
        base = latest_snapshot(snapshots).select("product_id", "closing_stock")
    elif policy == "all":
        base = snapshots.where(F.col("product_id").isNotNull()).select("product_id", "closing_stock")
    else:
        raise ValueError(f"unknown snapshot policy {policy!r}")
    opening = F.coalesce(F.col("closing_stock"), F.col("initial_stock")).cast(dec(12, 3))
    with_opening = keyed.join(base, "product_id", "left").select(
        "product_id", "product_name", opening.alias("opening_stock"), "min_stock", *carry
    )
    return _inventory_from_opening(with_opening, open_lines, carry)


def run_inventory_status(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return inventory_status(shop.products, shop.snapshots, shop.open_lines)


def run_inventory_status_all_snapshots(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return inventory_status(shop.products, shop.snapshots, shop.open_lines, policy="all")


def run_latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    return latest_snapshot(Shop(spark, root).snapshots)


def inventory_simple(products: DataFrame, open_lines: DataFrame) -> DataFrame:
    """Initial stock minus open units per (id, name, initial stock) group of product rows.

    Each product row counts the product's lines once, so a group of n rows
    subtracts n times the product's units; lines are summed per product first.
    """
    groups = products.groupBy("product_id", "product_name", "initial_stock").agg(
        F.count(F.lit(1)).alias("product_rows")
    )
    units = zero_if_null(F.col("units_sold") * F.col("product_rows"), 18, 3)
    return groups.join(units_sold(open_lines), "product_id", "left").select(
        "product_id",
        "product_name",
        "initial_stock",
        units.alias("units_sold"),
        (F.col("initial_stock") - units).cast(dec(18, 3)).alias("current_stock"),
    )


def build_snapshot(inventory: DataFrame, period: str) -> DataFrame:
    """One snapshot row per inventory row for ``period``; negative stock carries over."""
    return inventory.select(
        "product_id",
        F.lit(period).alias("period"),
        F.col("current_stock").cast(dec(18, 3)).alias("closing_stock"),
    )


def run_build_snapshot(
    spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_CLOSE_AS_OF
) -> DataFrame:
    shop = Shop(spark, root)
    inventory = inventory_status(shop.products, shop.snapshots, shop.open_lines)
    return build_snapshot(inventory, previous_period(as_of))


# ------------------------------------------------------------------------ P&L


def _month_sums(sales: DataFrame, lines: DataFrame) -> DataFrame:
    return pair_lines(settled_sales(sales), lines).select(
        month_key("sold_at").alias("month"),
        line_amount().alias("revenue"),
        line_profit().alias("gross_profit"),
    )


def monthly_revenue(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Settled revenue and gross profit per month; a month whose sales have no lines has 0."""
    return (
        _month_sums(sales, lines)
        .groupBy("month")
        .agg(
            money(zero_if_null(F.sum("revenue"), 38, 5)).alias("revenue"),
            money(zero_if_null(F.sum("gross_profit"), 38, 5)).alias("gross_profit"),
        )
    )


def run_monthly_revenue(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return monthly_revenue(shop.sales, shop.lines)


def monthly_expenses(expenses: DataFrame) -> DataFrame:
    """Expenses per month of ``spent_on``; unreadable dates form the NULL month."""
    return (
        expenses.groupBy(month_key("spent_on").alias("month"))
        .agg(money(F.sum("amount")).alias("expenses"), F.count(F.lit(1)).alias("expense_rows"))
    )


def run_monthly_expenses(spark: SparkSession, root: str) -> DataFrame:
    return monthly_expenses(Shop(spark, root).expenses)


def margin(profit: Column, revenue: Column) -> Column:
    """profit / revenue to 4 places when revenue > 0, else 0; inputs are exact sums."""
    ratio = profit.cast(dec(20, 5)) / revenue.cast(dec(20, 5))
    return F.when(revenue > 0, F.round(ratio, 4)).otherwise(F.lit(0)).cast(dec(10, 4))


def monthly_pnl(sales: DataFrame, lines: DataFrame, expenses: DataFrame) -> DataFrame:
    """Monthly profit and loss, newest month first and the NULL month last.

    Revenue and expense rows are stacked and reduced in a single aggregation by
    month, which replaces two aggregations and a full outer join; a month that
    appears on either side gets one row with the missing side as 0.
    """
    wide = dec(23, 5)
    sold = _month_sums(sales, lines).select(
        "month",
        F.col("revenue").cast(wide).alias("revenue"),
        F.col("gross_profit").cast(wide).alias("gross_profit"),
        F.lit(None).cast(wide).alias("expenses"),
    )
    spent = expenses.select(
        month_key("spent_on").alias("month"),
        F.lit(None).cast(wide).alias("revenue"),
        F.lit(None).cast(wide).alias("gross_profit"),
        F.col("amount").cast(wide).alias("expenses"),
    )
    sums = sold.unionByName(spent).groupBy("month").agg(
        zero_if_null(F.sum("revenue"), 38, 5).alias("r"),
        zero_if_null(F.sum("gross_profit"), 38, 5).alias("g"),
        zero_if_null(F.sum("expenses"), 38, 5).alias("e"),
    )
    return sums.select(
        "month",
        money(F.col("r")).alias("revenue"),
        money(F.col("g")).alias("gross_profit"),
        money(F.col("e")).alias("expenses"),
        money(F.col("g") - F.col("e")).alias("net_profit"),
        margin(F.col("g"), F.col("r")).alias("gross_margin"),
    ).orderBy(F.desc_nulls_last("month"))


def run_monthly_pnl(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return monthly_pnl(shop.sales, shop.lines, shop.expenses)


# -------------------------------------------------------------------- debtors


def debtors(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """All-time credit amount (exact, NULL when no line) and distinct credit sales per customer."""
    return (
        pair_lines(credit_sales(sales), lines)
        .groupBy("customer")
        .agg(
            F.sum(line_amount()).cast(dec(28, 5)).alias("credit_total"),
            F.count_distinct("sale_id").alias("credit_sales"),
        )
    )


def run_debtors(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return debtors(shop.sales, shop.lines)


__all__ = [
    "FACT_COLUMNS",
    "build_snapshot",
    "debtors",
    "fact_rows",
    "inventory_simple",
    "inventory_status",
    "keyed_sales",
    "monthly_expenses",
    "monthly_pnl",
    "monthly_revenue",
    "sales_facts",
    "units_sold",
]
