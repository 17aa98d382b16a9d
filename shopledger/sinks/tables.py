"""Plain Parquet table writes and reads used by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopledger.session import new_workspace


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as Parquet at ``path``; the plan must not read ``path`` itself."""
    df.write.mode(mode).parquet(path)


def replace_table(df: DataFrame, path: str) -> None:
    """Replace the contents of the table at ``path``, keeping its location."""
    df.write.mode("overwrite").parquet(path)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stored(spark: SparkSession, frame: DataFrame, purpose: str) -> DataFrame:
    """Write a table once and read it back, so that nothing before it is computed again.

    The files outlive a lost executor.  They stay in the shared folder, which the
    cluster clears as it clears its checkpoints.
    """
    path = f"{new_workspace(spark, purpose)}/table"
    frame.write.parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
