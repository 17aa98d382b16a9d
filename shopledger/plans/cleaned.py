"""The cleaned tables themselves, as queries over one export folder."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shopledger import DEFAULT_AS_OF
from shopledger.plans.shop import Shop


def run_clean_sales(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return Shop(spark, root, as_of).sales


def run_clean_sale_lines(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).lines


def run_clean_products(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).products


def run_clean_expenses(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).expenses


def run_clean_stock_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).snapshots


def run_clean_stock_counts(spark: SparkSession, root: str) -> DataFrame:
    return Shop(spark, root).counts
