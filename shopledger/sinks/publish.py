"""Safe publishing of marts under stable names.

Each publication writes the mart to its own version folder
``<marts_root>/<name>/v=<version>`` and only then appends a row to the
``_published`` log.  Readers resolve a name to the newest logged version, so
they see the previous version in full until the new one is complete, a failed
write never becomes visible, and a leftover folder from a failed attempt does
not block the next run.  Old versions stay readable for audit; removing them
is left to the warehouse's retention routine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopledger.sinks.commit_log import append_entry, new_version, read_entries

PUBLISH_LOG = StructType(
    [
        StructField("mart", StringType(), False),
        StructField("version", StringType(), False),
        StructField("path", StringType(), False),
        StructField("row_count", LongType(), False),
    ]
)


def _log_path(marts_root: str) -> str:
    return f"{marts_root.rstrip('/')}/_published"


def log_version(spark: SparkSession, marts_root: str, name: str, version: str, path: str, row_count: int) -> None:
    """Switch readers of ``name`` to a version that has been written in full."""
    entry = {"mart": name, "version": version, "path": path, "row_count": row_count}
    append_entry(spark, _log_path(marts_root), entry, PUBLISH_LOG)


def publish_mart(df: DataFrame, marts_root: str, name: str) -> int:
    """Write ``df`` as a new version of mart ``name`` and switch readers to it; returns its row count."""
    spark = df.sparkSession
    version = new_version()
    path = f"{marts_root.rstrip('/')}/{name}/v={version}"
    df.write.mode("errorifexists").parquet(path)
    row_count = spark.read.parquet(path).count()
    log_version(spark, marts_root, name, version, path, row_count)
    return row_count


def publish_parts(spark: SparkSession, marts_root: str, name: str, paths: list[str], schema: str) -> int:
    """Switch mart ``name`` to a version made of several already written folders."""
    row_count = spark.read.schema(schema).parquet(*paths).count()
    log_version(spark, marts_root, name, new_version(), ",".join(paths), row_count)
    return row_count


def published_version(spark: SparkSession, marts_root: str, name: str):
    """The newest log row for ``name``, or None if it was never published."""
    rows = (
        read_entries(spark, _log_path(marts_root), PUBLISH_LOG)
        .where(F.col("mart") == name)
        .orderBy(F.desc("version"))
        .limit(1)
        .collect()
    )
    return rows[0] if rows else None


def read_published(
    spark: SparkSession, marts_root: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """The current version of mart ``name``; empty with ``schema`` (or an error) if none exists."""
    entry = published_version(spark, marts_root, name)
    if entry is None:
        if schema is None:
            raise LookupError(f"mart {name!r} has not been published under {marts_root}")
        return spark.createDataFrame([], schema)
    return spark.read.parquet(*entry["path"].split(","))
