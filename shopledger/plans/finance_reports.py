"""Profit reports built on the monthly P&L and revenue marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger import DEFAULT_AS_OF
from shopledger.functions import label_key, month_key, money, trim_text
from shopledger.labels import FIXED_EXPENSE, MONTH_NAMES
from shopledger.plans.marts import dec, monthly_pnl, monthly_revenue
from shopledger.plans.shop import Shop


def yoy_revenue(revenue: DataFrame) -> DataFrame:
    """Each month's settled revenue against the same month a year earlier.

    A join on the shifted month key, not a lag, so that a gap in the months gives NULL.
    """
    prior = revenue.select(
        F.date_format(F.add_months(F.to_date(F.concat(F.col("month"), F.lit("-01"))), 12), "yyyy-MM").alias("month"),
        F.col("revenue").alias("prior_revenue"),
    )
    return revenue.select("month", "revenue").join(prior, "month", "left").select(
        "month",
        "revenue",
        "prior_revenue",
        F.when(
            F.col("prior_revenue") > 0,
            (F.col("revenue") - F.col("prior_revenue")).cast("double") / F.col("prior_revenue").cast("double"),
        ).alias("change_ratio"),
    )


def run_yoy_revenue(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return yoy_revenue(monthly_revenue(shop.sales, shop.lines))


def cumulative_net_profit(pnl: DataFrame) -> DataFrame:
    """Net profit per dated month with its running total since the first month.

    The running sum is a window over the whole P&L, which holds one row per
    calendar month (a few dozen rows however large the shop), so gathering it
    in one task is bounded by the calendar, not by the data.
    """
    w = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return pnl.where(F.col("month").isNotNull()).select(
        "month",
        "net_profit",
        F.sum("net_profit").over(w).cast(dec(20, 2)).alias("running_net_profit"),
    )


def run_cumulative_net_profit(spark: SparkSession, root: str) -> DataFrame:
    shop = Shop(spark, root)
    return cumulative_net_profit(monthly_pnl(shop.sales, shop.lines, shop.expenses))


def net_profit_kpi(pnl: DataFrame, months: list[str | None] | None = None) -> DataFrame:
    """Total revenue, expenses and net profit over the chosen months (all months by default).

    ``None`` inside ``months`` selects the month of unreadable expense dates.
    Always one row; with no matching month the counts and sums are 0.
    """
    chosen = pnl
    if months is not None:
        dated = [m for m in months if m is not None]
        cond = F.col("month").isin(dated) if dated else F.lit(False)
        if any(m is None for m in months):
            cond = cond | F.col("month").isNull()
        chosen = pnl.where(cond)
    return chosen.agg(
        F.count(F.lit(1)).alias("month_count"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(dec(20, 2)).alias("revenue"),
        F.coalesce(F.sum("expenses"), F.lit(0)).cast(dec(20, 2)).alias("expenses"),
        F.coalesce(F.sum("net_profit"), F.lit(0)).cast(dec(20, 2)).alias("net_profit"),
    )


def run_net_profit_kpi(spark: SparkSession, root: str, months: list[str | None] | None = None) -> DataFrame:
    shop = Shop(spark, root)
    return net_profit_kpi(monthly_pnl(shop.sales, shop.lines, shop.expenses), months)


def expense_breakdown_monthly(expenses: DataFrame) -> DataFrame:
    """Expenses per month and lower-cased expense type (fixed, variable or other)."""
    return expenses.groupBy(
        month_key("spent_on").alias("month"), label_key("expense_type").alias("expense_type")
    ).agg(money(F.sum("amount")).alias("amount"), F.count(F.lit(1)).alias("expense_rows"))


def run_expense_breakdown_monthly(spark: SparkSession, root: str) -> DataFrame:
    return expense_breakdown_monthly(Shop(spark, root).expenses)


# The text before the first month name that stands as a word of its own.
BEFORE_MONTH = rf"(?s)^(.*?(?:^|[^\pL\pM\pN_]))(?:{'|'.join(MONTH_NAMES)})(?:[^\pL\pM\pN_]|$)"


def fixed_expense_gaps(expenses: DataFrame) -> DataFrame:
    """Fixed costs per item and month, from the item's first month to the last month of any.

    Descriptions name the month (``Luz Marzo``), so the item is the text before it.  A month
    without a row for the item has amount 0 and ``recorded`` false: rent or power that was
    never typed in makes that month's profit look too high.
    """
    described = expenses.where(
        (label_key("expense_type") == FIXED_EXPENSE) & F.col("description").isNotNull() & F.col("spent_on").isNotNull()
    ).withColumn("text", F.lower("description"))
    named = trim_text(F.regexp_extract("text", BEFORE_MONTH, 1))
    monthly = (
        described.select(
            F.when(named != "", named).otherwise(F.col("text")).alias("item"),
            F.trunc("spent_on", "month").alias("first_day"),
            "amount",
        )
        .groupBy("item", "first_day")
        .agg(F.sum("amount").alias("amount"))
    )
    last = monthly.select(F.max("first_day")).scalar()
    calendar = monthly.groupBy("item").agg(F.min("first_day").alias("start")).select(
        "item", F.explode(F.sequence("start", last, F.expr("INTERVAL 1 MONTH"))).alias("first_day")
    )
    return calendar.join(monthly, ["item", "first_day"], "left").select(
        "item",
        month_key("first_day").alias("month"),
        money(F.coalesce("amount", F.lit(0).cast("decimal(20,2)"))).alias("amount"),
        F.col("amount").isNotNull().alias("recorded"),
    )


def run_fixed_expense_gaps(spark: SparkSession, root: str) -> DataFrame:
    return fixed_expense_gaps(Shop(spark, root).expenses)
