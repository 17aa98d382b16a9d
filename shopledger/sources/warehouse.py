"""A folder of raw tables that the month close can move rows through safely.

Plain Parquet files cannot delete rows, and the capture app keeps appending
while a close runs.  The warehouse therefore treats every table folder as
append-only and keeps three small log tables:

* ``_batches`` - for each batch (a close period or an archive run), the open
  files it captured, recorded once at its start;
* ``_closes``  - one row per committed batch, naming the attempt folder that
  holds its archived rows and snapshot rows.  Appending this row is the commit.
* ``_undone``  - one row per batch taken back.  All that was captured and committed under
  its key before then no longer counts, so its open files are open again.

Readers derive the logical tables from the logs: an open table is its files
minus those consumed by committed batches (Spark drops these while it lists the
folder, so they are never opened); an archive or the snapshot history is its
base folder plus the committed attempt folders.  An attempt that stopped before
its commit is simply never read, and a retry writes a fresh attempt folder.

Batches may overlap in time.  Only the first commit of a batch key counts, and an
open file belongs to the first commit that took it: copies of its rows in other
committed batches are left out, so every row is in the archive exactly once.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopledger.sinks.commit_log import append_entry, new_version, read_entries
from shopledger.sources.raw import RAW_COLUMNS, is_missing_path, raw_schema, read_raw

OPEN_TABLES = ["open_sales", "open_lines"]
# Column that archived copies carry: the open file each row was captured from.
SOURCE_FILE = "_source_file"
MOVED_TO = {"open_sales": "archived_sales", "open_lines": "archived_lines"}
HISTORY_TABLES = ["archived_sales", "archived_lines", "stock_snapshots"]

BATCH_LOG = StructType(
    [
        StructField("batch_key", StringType(), False),
        StructField("attempt_id", StringType(), False),
        StructField("table_name", StringType(), False),
        StructField("file_path", StringType(), False),
    ]
)
CLOSE_LOG = StructType(
    [
        StructField("batch_key", StringType(), False),
        StructField("kind", StringType(), False),
        StructField("attempt_path", StringType(), False),
        StructField("capture_id", StringType(), False),
        StructField("committed_at", StringType(), False),
        StructField("snapshot_rows", LongType(), False),
        StructField("sales_rows", LongType(), False),
        StructField("lines_rows", LongType(), False),
    ]
)


UNDO_LOG = StructType([StructField("batch_key", StringType(), False), StructField("undone_at", StringType(), False)])


class Warehouse:
    """Logical raw tables of one warehouse folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ layout
    def folder(self, table: str) -> str:
        return f"{self.root}/{table}"

    @property
    def batch_log(self) -> str:
        return f"{self.root}/_batches"

    @property
    def close_log(self) -> str:
        return f"{self.root}/_closes"

    @property
    def undo_log(self) -> str:
        return f"{self.root}/_undone"

    def attempt_folder(self, batch_key: str, attempt_id: str) -> str:
        return f"{self.root}/_attempts/{batch_key}/{attempt_id}"

    # -------------------------------------------------------------- logs
    def closes(self) -> DataFrame:
        return read_entries(self.spark, self.close_log, CLOSE_LOG)

    def batches(self) -> DataFrame:
        return read_entries(self.spark, self.batch_log, BATCH_LOG)

    def undone(self) -> dict[str, str]:
        """When each batch key was last taken back."""
        undone = read_entries(self.spark, self.undo_log, UNDO_LOG).groupBy("batch_key").agg(F.max("undone_at"))
        return dict(map(tuple, undone.collect()))

    def undo(self, batch_key: str) -> None:
        """Take a batch back: one appended row, so readers see the close either whole or not at all."""
        append_entry(self.spark, self.undo_log, {"batch_key": batch_key, "undone_at": new_version()}, UNDO_LOG)

    def commits(self) -> list[Row]:
        """The first commit of each batch key since it was last undone, oldest first."""
        undone = self.undone()
        first: dict[str, Row] = {}
        for entry in sorted(self.closes().collect(), key=lambda e: e["committed_at"]):
            if entry["committed_at"] > undone.get(entry["batch_key"], ""):
                first.setdefault(entry["batch_key"], entry)
        return list(first.values())

    def is_committed(self, batch_key: str) -> bool:
        return any(c["batch_key"] == batch_key for c in self.commits())

    def is_closed(self, period: str) -> bool:
        """Whether this period or a later one has been closed."""
        return any(c["kind"] == "close" and c["batch_key"] >= period for c in self.commits())

    def taken_files(self, table: str) -> dict[str, list[str]]:
        """Open files of ``table`` in committed batches, each with the attempts that hold it, oldest first.

        Only file names come to the driver, which lists the same folder anyway.
        """
        commits = self.commits()
        if not commits:
            return {}
        captured: dict[tuple[str, str], list[str]] = {}
        for row in self.batches().where(F.col("table_name") == table).collect():
            captured.setdefault((row["batch_key"], row["attempt_id"]), []).append(row["file_path"])
        taken: dict[str, list[str]] = {}
        for commit in commits:
            for file in captured.get((commit["batch_key"], commit["capture_id"]), []):
                taken.setdefault(file, []).append(commit["attempt_path"].rsplit("/", 1)[-1])
        return taken

    # ------------------------------------------------------------ tables
    def _read_folder(self, table: str) -> DataFrame:
        """A table's own folder; only history tables may lack one, which counts as empty."""
        try:
            return self.spark.read.schema(raw_schema(table)).parquet(self.folder(table)).withColumn(
                "_file", F.col("_metadata.file_path")
            )
        except AnalysisException as err:
            if table in HISTORY_TABLES and is_missing_path(err):
                return self.spark.createDataFrame([], raw_schema(table)).withColumn("_file", F.lit(None).cast("string"))
            raise

    def _committed_rows(self, table: str) -> DataFrame | None:
        """Rows that committed batches added to a history table, with the file each came from.

        A committed folder that cannot be found is an error.
        """
        attempts = [c["attempt_path"] for c in self.commits()]
        if not attempts:
            return None
        with_source = StructType(raw_schema(table).fields + [StructField(SOURCE_FILE, StringType())])
        written_to = F.col("_metadata.file_path")
        rows = self.spark.read.schema(with_source).parquet(*[f"{a}/{table}" for a in attempts]).select(
            *RAW_COLUMNS[table],
            F.coalesce(F.col(SOURCE_FILE), written_to).alias("_file"),
            F.substring_index(F.substring_index(written_to, "/", -3), "/", 1).alias("_attempt"),
        )
        for open_table, archive in MOVED_TO.items():
            if archive == table:
                copies = [(f, late) for f, (_, *others) in self.taken_files(open_table).items() for late in others]
                if copies:
                    copied = self.spark.createDataFrame(copies, "_file string, _attempt string")
                    rows = rows.join(copied, ["_file", "_attempt"], "left_anti")
        return rows.select(*RAW_COLUMNS[table], "_file")

    def table_with_files(self, table: str) -> DataFrame:
        """The logical table plus ``_file``: the file a row was first written to.

        A row moved by a close keeps the name of its open file, so a reader that
        remembers processed files sees a move as no new input.
        """
        rows = self._read_folder(table)
        if table in OPEN_TABLES:
            return rows.where(~F.col("_file").isin(list(self.taken_files(table))))
        committed = self._committed_rows(table) if table in HISTORY_TABLES else None
        return rows if committed is None else rows.unionByName(committed)

    def table(self, table: str) -> DataFrame:
        """The logical raw table, with exactly its declared columns."""
        return self.table_with_files(table).select(*RAW_COLUMNS[table])

    def tables(self, names: list[str] | None = None) -> dict[str, DataFrame]:
        return {t: self.table(t) for t in (names or list(RAW_COLUMNS))}

    # ----------------------------------------------------------- writers
    def append_rows(self, table: str, rows: DataFrame) -> None:
        """Append raw rows to a table folder as new files (how the capture app adds rows)."""
        rows.select(*RAW_COLUMNS[table]).write.mode("append").parquet(self.folder(table))


def import_exports(spark: SparkSession, export_root: str, warehouse_root: str) -> Warehouse:
    """Copy the raw export tables into a new warehouse folder, one table folder each."""
    wh = Warehouse(spark, warehouse_root)
    for table in RAW_COLUMNS:
        read_raw(spark, export_root, table).write.mode("errorifexists").parquet(
            wh.folder(table)
        )
    return wh
