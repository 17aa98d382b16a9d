"""Text export of marts for the dashboard.

Every value becomes text: NULL as empty text, decimals with exactly their
scale (2 for money, 4 for margins), timestamps as ``yyyy-MM-dd HH:mm:ss`` and
dates as ``yyyy-MM-dd``.  Each mart is written as one CSV file set with a
header row; the files are written in parallel, one per partition.  Every export
is a new version, published like the marts: the last complete one stays readable
until the next is complete.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shopledger.sinks.commit_log import new_version
from shopledger.sinks.publish import log_version, published_version


def as_text(c: str, dtype) -> Column:
    col = F.col(c)
    if isinstance(dtype, TimestampNTZType):
        # Formatting would go through the session's time zone and shift times in clock changes.
        text = F.substring(col.cast("string"), 1, 19)
    elif isinstance(dtype, TimestampType):
        text = F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    elif isinstance(dtype, DateType):
        text = F.date_format(col, "yyyy-MM-dd")
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def blank_nulls(df: DataFrame) -> DataFrame:
    """Every column as text, with NULL written as empty text."""
    return df.select(*[as_text(f.name, f.dataType).alias(f.name) for f in df.schema.fields])


def export_csv(df: DataFrame, path: str) -> None:
    """Write the mart as CSV text with a header row; empty text stays unquoted."""
    (
        blank_nulls(df)
        .write.mode("errorifexists")
        .option("header", True)
        .option("emptyValue", "")
        .option("nullValue", "")
        .csv(path)
    )


def export_mart(df: DataFrame, export_root: str, name: str, row_count: int) -> None:
    """Write a new version of mart ``name`` as text and switch readers to it."""
    version = new_version()
    path = f"{export_root.rstrip('/')}/{name}/v={version}"
    export_csv(df, path)
    log_version(df.sparkSession, export_root, name, version, path, row_count)


def read_export(spark: SparkSession, export_root: str, name: str, columns: list[str]) -> DataFrame:
    """The newest complete text export of mart ``name``."""
    current = published_version(spark, export_root, name)
    if current is None:
        raise LookupError(f"mart {name!r} has not been exported under {export_root}")
    return read_csv_text(spark, current["path"], columns)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read an exported file set back as text; empty fields come back as empty text."""
    schema = StructType([StructField(c, StringType(), True) for c in columns])
    raw = spark.read.option("header", True).schema(schema).csv(path)
    return raw.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in columns])
