"""Pairing of sale headers with their lines, and the credit split.

A sale is paired with every line row carrying its sale id, across both tiers:
an open line of an archived sale still belongs to it.  A sale with no lines
keeps one row whose line columns are NULL; a line whose sale is unknown is not
paired.  Repeated header or line rows multiply pairs, as in the source data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions import label_key
from shopledger.labels import CREDIT_METHOD



def is_credit(method: Column | str = "payment_method", credit: str = CREDIT_METHOD) -> Column:
    """Sold on credit: the payment method, trimmed and lower-cased, equals ``credit``."""
    return label_key(method) == credit


def keyed_sales(sales: DataFrame) -> DataFrame:
    """Sale rows that have a sale id; blank ids would all share one join partition."""
    return sales.where(F.col("sale_id").isNotNull())


def settled_sales(sales: DataFrame, credit: str = CREDIT_METHOD) -> DataFrame:
    """Keyed sales not on credit; an undefined method counts as settled."""
    return keyed_sales(sales).where(~is_credit("payment_method", credit))


def credit_sales(sales: DataFrame, credit: str = CREDIT_METHOD) -> DataFrame:
    """Keyed sales on credit."""
    return keyed_sales(sales).where(is_credit("payment_method", credit))


def pair_lines(sales: DataFrame, lines: DataFrame) -> DataFrame:
    """Left-join keyed sales to line rows on ``sale_id``.

    Line columns come out as ``line_id``, ``product_id``, ``quantity``,
    ``unit_cost``, ``unit_price``, ``line_tier`` and ``has_line`` (NULL for a
    sale without lines).  Those that ``lines`` does not carry are left out.
    """
    names = {"tier": "line_tier"}
    carried = ["sale_id", "line_id", "product_id", "quantity", "unit_cost", "unit_price", "tier"]
    line_cols = lines.select(
        *[F.col(c).alias(names.get(c, c)) for c in carried if c in lines.columns],
        F.lit(True).alias("has_line"),
    )
    return keyed_sales(sales).join(line_cols, "sale_id", "left")


def line_amount() -> Column:
    """quantity x unit_price, exact (decimal(23,5)); NULL for a sale with no lines."""
    return F.col("quantity") * F.col("unit_price")


def line_profit() -> Column:
    """(unit_price - unit_cost) x quantity, exact; NULL for a sale with no lines."""
    return (F.col("unit_price") - F.col("unit_cost")) * F.col("quantity")
