"""Intermediate tables kept in the folder that all machines of the cluster share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.sinks.tables import stored


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of a data folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


__all__ = ["read_table", "stored"]
