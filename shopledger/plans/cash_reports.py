"""Where the money is: the till's balance by day, and what became of each month's profit."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopledger import DEFAULT_AS_OF
from shopledger.functions import label_key, money, month_key
from shopledger.labels import CASH_METHOD
from shopledger.operators.pairing import is_credit, line_amount, line_profit, pair_lines
from shopledger.plans.marts import dec, zero_if_null
from shopledger.plans.sales_reports import daily_cash_audit
from shopledger.plans.shop import Shop


def _stacked_sums(key: str, names: tuple[str, ...], parts: list[tuple[DataFrame, Column, dict[str, Column]]]) -> DataFrame:
    """Sum measures of several tables by one key; each part gives its key and the measures it has.

    Stacking the tables and summing once takes the place of full outer joins.
    """
    missing = F.lit(None)
    stacked = [
        rows.select(group.alias(key), *[measures.get(n, missing).cast(dec(26, 5)).alias(n) for n in names])
        for rows, group, measures in parts
    ]
    return reduce(DataFrame.union, stacked).groupBy(key).agg(*[zero_if_null(F.sum(n), 38, 5).alias(n) for n in names])


def till_balance_daily(sales: DataFrame, lines: DataFrame, expenses: DataFrame, repayments: DataFrame) -> DataFrame:
    """Cash that should be in the till each day; a lower count means costs paid without record.

    Cash sales and repayments come in, expenses go out, and ``balance`` adds up all days so
    far from 0.  Repayments and expenses without a readable date share one row without a day
    or balance.  The running sum sees one row per calendar day, however large the shop.
    """
    cash = daily_cash_audit(sales.where(label_key("payment_method") == CASH_METHOD), lines)
    moved = _stacked_sums(
        "day",
        ("cash_sales", "repaid", "paid_out"),
        [
            (cash, F.col("day"), {"cash_sales": F.col("amount")}),
            (repayments, F.col("paid_on"), {"repaid": F.col("amount")}),
            (expenses, F.col("spent_on"), {"paid_out": F.col("amount")}),
        ],
    )
    dated = F.col("day").isNotNull()
    so_far = F.sum("net_cash").over(Window.partitionBy(dated).orderBy("day"))
    return moved.select(
        "day",
        *[money(n).alias(n) for n in ("cash_sales", "repaid", "paid_out")],
        money(F.col("cash_sales") + F.col("repaid") - F.col("paid_out")).alias("net_cash"),
    ).withColumn("balance", F.when(dated, so_far).cast(dec(20, 2)))


def run_till_balance_daily(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return till_balance_daily(shop.sales, shop.lines, shop.expenses, shop.repayments)


def profit_to_cash_monthly(
    sales: DataFrame, lines: DataFrame, expenses: DataFrame, repayments: DataFrame, purchases: DataFrame
) -> DataFrame:
    """Where each month's profit went: into customers' debts, into stock, or into cash.

    Credit sales count as profit when they are made.  What is left of the profit after the
    growth of debts and of stock is the change in cash.  Rows without a readable date share
    the month NULL.
    """
    sold_cost = F.col("quantity") * F.col("unit_cost")
    sums = _stacked_sums(
        "month",
        ("net_profit", "debt_growth", "stock_growth"),
        [
            (
                pair_lines(sales, lines),
                month_key("sold_at"),
                {"net_profit": line_profit(), "debt_growth": F.when(is_credit(), line_amount()), "stock_growth": -sold_cost},
            ),
            (expenses, month_key("spent_on"), {"net_profit": -F.col("amount")}),
            (repayments, month_key("paid_on"), {"debt_growth": -F.col("amount")}),
            (purchases, month_key("received_on"), {"stock_growth": sold_cost}),
        ],
    )
    rounded = sums.select("month", *[money(n, 20).alias(n) for n in ("net_profit", "debt_growth", "stock_growth")])
    cash = F.col("net_profit") - F.col("debt_growth") - F.col("stock_growth")
    return rounded.withColumn("cash_change", cash.cast(dec(20, 2)))


def run_profit_to_cash_monthly(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return profit_to_cash_monthly(shop.sales, shop.lines, shop.expenses, shop.repayments, shop.purchases)
