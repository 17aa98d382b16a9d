"""A small append-only log table that records completed writes.

Data is always written to a fresh, uniquely named folder first; a row in the
log then makes it visible.  Each row is one Spark write of one file into a folder
of its own, so that writers at work at the same time never touch each other's
temporary files.  The file appears whole or not at all, so readers that follow the log never see a
half-written version, and a crash before the append leaves only an ignored
folder.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


def new_version() -> str:
    """Sortable unique version name: UTC time to the microsecond plus a random suffix."""
    now = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{now}-{uuid.uuid4().hex[:8]}"


def append_entry(spark: SparkSession, log_path: str, entry: dict, schema: StructType) -> None:
    spark.createDataFrame([tuple(entry[f.name] for f in schema.fields)], schema).coalesce(1).write.parquet(
        f"{log_path}/{new_version()}"
    )


def read_entries(spark: SparkSession, log_path: str, schema: StructType) -> DataFrame:
    """All log rows, or an empty table when nothing has been committed yet."""
    try:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(log_path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in (err.getCondition() or "") or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise
