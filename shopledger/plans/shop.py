"""Cleaned views of one shop's raw tables, read once and shared by every plan."""

from __future__ import annotations

import datetime as dt
from copy import copy
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from shopledger import DEFAULT_AS_OF
from shopledger.operators import cleaning
from shopledger.sources import read_raw


class Shop:
    """Lazily cleaned tables of one shop.

    ``tables`` maps raw table names to DataFrames; missing names are read from
    ``root`` on first use.  Nothing is computed until an action runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        as_of: str | dt.datetime = DEFAULT_AS_OF,
        tables: dict[str, DataFrame] | None = None,
    ):
        self.spark = spark
        self.root = root
        self.as_of = as_of
        self._raw: dict[str, DataFrame] = dict(tables or {})

    def replacing(self, **cleaned: DataFrame) -> Shop:
        """The same shop with other cleaned tables, named like its own, in place of some."""
        other = copy(self)
        vars(other).update(cleaned)
        return other

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw:
            if self.root is None:
                raise KeyError(f"table {table!r} was not given and no root is set")
            self._raw[table] = read_raw(self.spark, self.root, table)
        return self._raw[table]

    @cached_property
    def sales(self) -> DataFrame:
        return cleaning.clean_sales(self.raw("open_sales"), self.raw("archived_sales"), self.as_of)

    @cached_property
    def lines(self) -> DataFrame:
        return cleaning.clean_sale_lines(self.raw("open_lines"), self.raw("archived_lines"))

    @cached_property
    def open_lines(self) -> DataFrame:
        return cleaning.clean_open_lines(self.raw("open_lines"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def categories(self) -> DataFrame:
        return cleaning.clean_categories(self.raw("categories"))

    @cached_property
    def expenses(self) -> DataFrame:
        return cleaning.clean_expenses(self.raw("expenses"))

    @cached_property
    def snapshots(self) -> DataFrame:
        return cleaning.clean_stock_snapshots(self.raw("stock_snapshots"))

    @cached_property
    def counts(self) -> DataFrame:
        return cleaning.clean_stock_counts(self.raw("stock_counts"))

    @cached_property
    def repayments(self) -> DataFrame:
        return cleaning.clean_repayments(self.raw("repayments"))

    @cached_property
    def purchases(self) -> DataFrame:
        return cleaning.clean_purchases(self.raw("purchases"))
