"""Typed, trimmed versions of the raw tables.

Every cleaning function keeps one output row per input row: repeated rows and
cleared rows stay, so counts downstream match what was captured.  Keys stay
text ('007' and '7' are different products); unreadable numbers become 0,
except snapshot and count figures, which become NULL so that callers can fall
back to another source.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger import DEFAULT_AS_OF
from shopledger.functions import (
    as_timestamp,
    clean_text,
    read_decimal,
    read_decimal_or_zero,
    text_or_default,
    trim_text,
    with_day_month_year,
    with_sale_time,
)
from shopledger.labels import NO_CUSTOMER, NO_PAYMENT_METHOD



def trimmed(raw: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every text column trimmed once, in its own projection, before it is parsed."""
    return raw.select(*keep, *[trim_text(c).alias(c) for c in raw.columns if c not in keep])


def tag_tiers(open_df: DataFrame, archived_df: DataFrame) -> DataFrame:
    """Union the open and archived tiers by column name, with a ``tier`` column."""
    return open_df.withColumn("tier", F.lit("open")).unionByName(
        archived_df.withColumn("tier", F.lit("archived")), allowMissingColumns=True
    )


def clean_sales(
    open_sales: DataFrame,
    archived_sales: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Sale headers of both tiers: trimmed ids, default labels, day-first times.

    An unreadable or blank time becomes ``as_of`` and is flagged ``time_imputed``.
    """
    return clean_sale_rows(tag_tiers(open_sales, archived_sales), as_of)


def clean_sale_rows(raw: DataFrame, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Type raw sale header rows that already carry a ``tier`` column."""
    parsed = F.col("_sold_at")
    return with_sale_time(trimmed(raw, ("tier",)), "sold_at", "_sold_at").select(
        "tier",
        clean_text("sale_id", True).alias("sale_id"),
        F.coalesce(parsed, as_timestamp(as_of)).alias("sold_at"),
        parsed.isNull().alias("time_imputed"),
        text_or_default("payment_method", NO_PAYMENT_METHOD, True).alias("payment_method"),
        text_or_default("customer", NO_CUSTOMER, True).alias("customer"),
    )


def clean_sale_lines(open_lines: DataFrame, archived_lines: DataFrame) -> DataFrame:
    """Sale lines of both tiers, with quantity and frozen cost and price typed."""
    return clean_line_rows(tag_tiers(open_lines, archived_lines))


def clean_line_rows(raw: DataFrame) -> DataFrame:
    """Type raw line rows that already carry a ``tier`` column."""
    return trimmed(raw.drop("subtotal"), ("tier",)).select(
        "tier",
        clean_text("line_id", True).alias("line_id"),
        clean_text("sale_id", True).alias("sale_id"),
        clean_text("product_id", True).alias("product_id"),
        read_decimal_or_zero("quantity", 12, 3, True).alias("quantity"),
        read_decimal_or_zero("unit_cost", 10, 2, True).alias("unit_cost"),
        read_decimal_or_zero("unit_price", 10, 2, True).alias("unit_price"),
    )


def clean_open_lines(open_lines: DataFrame) -> DataFrame:
    """Open-tier lines only, typed as in :func:`clean_sale_lines`."""
    return clean_line_rows(open_lines.withColumn("tier", F.lit("open")))


def clean_products(products: DataFrame) -> DataFrame:
    """Product catalogue with list prices and stock levels typed; nothing deduplicated."""
    return trimmed(products).select(
        clean_text("product_id", True).alias("product_id"),
        clean_text("category_id", True).alias("category_id"),
        clean_text("product_name", True).alias("product_name"),
        read_decimal_or_zero("list_cost", 10, 2, True).alias("list_cost"),
        read_decimal_or_zero("list_price", 10, 2, True).alias("list_price"),
        read_decimal_or_zero("initial_stock", 12, 3, True).alias("initial_stock"),
        read_decimal_or_zero("min_stock", 12, 3, True).alias("min_stock"),
    )


def clean_categories(categories: DataFrame) -> DataFrame:
    return trimmed(categories).select(
        clean_text("category_id", True).alias("category_id"),
        clean_text("category_name", True).alias("category_name"),
    )


def clean_expenses(expenses: DataFrame) -> DataFrame:
    """Expenses with strict day/month/year dates (NULL when unreadable) and amounts in cents."""
    return with_day_month_year(trimmed(expenses), "spent_on", "_spent_on").select(
        clean_text("expense_id", True).alias("expense_id"),
        F.col("_spent_on").alias("spent_on"),
        clean_text("expense_type", True).alias("expense_type"),
        clean_text("description", True).alias("description"),
        read_decimal_or_zero("amount", 10, 2, True).alias("amount"),
    )


def clean_repayments(repayments: DataFrame) -> DataFrame:
    """Payments of customers towards their credit; names default as on sales, amounts in cents."""
    return with_day_month_year(trimmed(repayments), "paid_on", "_paid_on").select(
        text_or_default("customer", NO_CUSTOMER, True).alias("customer"),
        F.col("_paid_on").alias("paid_on"),
        read_decimal_or_zero("amount", 10, 2, True).alias("amount"),
    )


def clean_purchases(purchases: DataFrame) -> DataFrame:
    """Deliveries to the shop, with quantities and costs typed as on sale lines."""
    return with_day_month_year(trimmed(purchases), "received_on", "_received_on").select(
        clean_text("product_id", True).alias("product_id"),
        F.col("_received_on").alias("received_on"),
        read_decimal_or_zero("quantity", 12, 3, True).alias("quantity"),
        read_decimal_or_zero("unit_cost", 10, 2, True).alias("unit_cost"),
    )


def clean_stock_snapshots(snapshots: DataFrame) -> DataFrame:
    """Snapshot rows; an unreadable closing stock is NULL, and ids are not repaired."""
    return trimmed(snapshots).select(
        clean_text("product_id", True).alias("product_id"),
        clean_text("period", True).alias("period"),
        read_decimal("closing_stock", 12, 3, True).alias("closing_stock"),
    )


def clean_stock_counts(counts: DataFrame) -> DataFrame:
    """Manual counts; a blank or unreadable count stays NULL rather than 0."""
    return with_day_month_year(trimmed(counts), "counted_on", "_counted_on").select(
        clean_text("product_id", True).alias("product_id"),
        read_decimal("counted_stock", 12, 3, True).alias("counted_stock"),
        F.col("_counted_on").alias("counted_on"),
    )
