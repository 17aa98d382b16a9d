"""Month-end close and archive runs over a :class:`~shopledger.sources.warehouse.Warehouse`.

A close of period ``P`` (the calendar month before ``as_of``):

1. does nothing if ``P`` or a later month is already committed: a later close
   took every open row there was, so nothing is left to close for ``P``;
2. stops, writing nothing, if there is no keyed product (empty inventory);
3. captures the batch - the open files present now - in the ``_batches`` log,
   or reuses the batch an earlier, stopped attempt of ``P`` captured, so rows
   that arrived between attempts stay open, and rows that another batch has
   archived since are not archived again;
4. writes, into a fresh attempt folder, the snapshot rows (inventory computed
   from the committed snapshots and the batch's open lines) and every batch
   row unchanged for both archives - lines are archived even with no sales;
5. re-reads the copies and compares them with the batch as whole-row
   multisets; any difference stops the close uncommitted;
6. appends the commit row to ``_closes``.  From then on readers see the
   archived and snapshot rows and no longer see the batch in the open tables.
   If two attempts at ``P`` overlap, the first commit counts and the other
   attempt reports no rows.

An archive run is the same without the snapshot, under its own batch key.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shopledger import DEFAULT_CLOSE_AS_OF
from shopledger.functions import previous_period
from shopledger.operators import cleaning
from shopledger.operators.quality import multiset_difference
from shopledger.plans.marts import build_snapshot, inventory_status
from shopledger.sinks.commit_log import append_entry, new_version
from shopledger.sources.raw import RAW_COLUMNS
from shopledger.sources.warehouse import (
    BATCH_LOG,
    CLOSE_LOG,
    MOVED_TO,
    OPEN_TABLES,
    SOURCE_FILE,
    Warehouse,
)

CLOSE_TARGETS = ["stock_snapshots", "archived_sales", "archived_lines", "open_sales", "open_lines"]
RESULT_SCHEMA = StructType(
    [
        StructField("target", StringType(), False),
        StructField("rows_added", LongType(), False),
        StructField("rows_removed", LongType(), False),
    ]
)


class CopyMismatchError(RuntimeError):
    """The archived copy differs from the captured batch; nothing was committed."""


@dataclass
class Batch:
    batch_key: str
    attempt_id: str
    sales: DataFrame
    lines: DataFrame


def _result(spark: SparkSession, snapshot_rows: int, sales_rows: int, lines_rows: int) -> DataFrame:
    rows = [
        ("stock_snapshots", snapshot_rows, 0),
        ("archived_sales", sales_rows, 0),
        ("archived_lines", lines_rows, 0),
        ("open_sales", 0, sales_rows),
        ("open_lines", 0, lines_rows),
    ]
    return spark.createDataFrame(rows, RESULT_SCHEMA)


class CloseRun:
    """The steps of one attempt at closing a batch; each can be run and stopped on its own."""

    def __init__(self, warehouse: Warehouse, batch_key: str, kind: str = "close"):
        self.wh = warehouse
        self.spark = warehouse.spark
        self.batch_key = batch_key
        self.kind = kind
        self.attempt_id = new_version()
        self.capture_id = self.attempt_id
        self.folder = warehouse.attempt_folder(batch_key, self.attempt_id)

    # step 3
    def capture(self) -> Batch:
        """Fix the batch: reuse the first recorded file list of this key, or record one now.

        After an undo the month may have been corrected, so older lists no longer count.
        """
        since = self.wh.undone().get(self.batch_key, "")
        recorded = self.wh.batches().where((F.col("batch_key") == self.batch_key) & (F.col("attempt_id") > since))
        first = recorded.agg(F.min("attempt_id").alias("a")).collect()[0]["a"]
        if first is None:
            first = self.attempt_id
            # A marker row records the capture even when both open tables are empty.
            files = self.spark.createDataFrame(
                [(self.batch_key, first, "_capture", "")], BATCH_LOG
            )
            for table in OPEN_TABLES:
                listed = (
                    self.wh.table_with_files(table)
                    .select(
                        F.lit(self.batch_key).alias("batch_key"),
                        F.lit(first).alias("attempt_id"),
                        F.lit(table).alias("table_name"),
                        F.col("_file").alias("file_path"),
                    )
                    .distinct()
                )
                files = files.unionByName(listed)
            files.coalesce(1).write.parquet(f"{self.wh.batch_log}/{first}")
            recorded = self.wh.batches().where(F.col("batch_key") == self.batch_key)
        self.capture_id = first
        chosen = recorded.where(F.col("attempt_id") == first)

        def rows(table: str) -> DataFrame:
            # Each archived row keeps the open file it came from, so readers that track
            # processed input (the incremental refresh) recognise moved rows.
            mine = [r["file_path"] for r in chosen.where(F.col("table_name") == table).collect()]
            return (
                self.wh.table_with_files(table)
                .where(F.col("_file").isin(mine))
                .select(*RAW_COLUMNS[table], F.col("_file").alias(SOURCE_FILE))
            )

        return Batch(self.batch_key, first, rows("open_sales"), rows("open_lines"))

    # step 4a
    def write_snapshot(self, batch: Batch, period: str) -> int:
        products = cleaning.clean_products(self.wh.table("products"))
        snapshots = cleaning.clean_stock_snapshots(self.wh.table("stock_snapshots"))
        inventory = inventory_status(products, snapshots, cleaning.clean_open_lines(batch.lines))
        rows = build_snapshot(inventory, period).select(
            "product_id", "period", F.col("closing_stock").cast("string").alias("closing_stock")
        )
        path = f"{self.folder}/stock_snapshots"
        rows.write.mode("errorifexists").parquet(path)
        return self.spark.read.parquet(path).count()

    def write_empty_snapshot(self) -> int:
        from shopledger.sources.raw import raw_schema

        self.spark.createDataFrame([], raw_schema("stock_snapshots")).write.mode("errorifexists").parquet(
            f"{self.folder}/stock_snapshots"
        )
        return 0

    # step 4b
    def write_archive(self, batch: Batch) -> None:
        for table, rows in (("open_sales", batch.sales), ("open_lines", batch.lines)):
            rows.write.mode("errorifexists").parquet(f"{self.folder}/{MOVED_TO[table]}")

    # step 5
    def verify(self, batch: Batch) -> tuple[int, int]:
        """Compare the written copies with the batch; returns the batch's sales and line counts."""
        counts = []
        for table, rows in (("open_sales", batch.sales), ("open_lines", batch.lines)):
            copy = self.spark.read.parquet(f"{self.folder}/{MOVED_TO[table]}").select(*RAW_COLUMNS[table])
            diff = multiset_difference(rows.select(*RAW_COLUMNS[table]), copy).collect()[0]
            if diff["missing"] or diff["extra"]:
                raise CopyMismatchError(
                    f"{MOVED_TO[table]} copy of batch {self.batch_key}: "
                    f"{diff['missing']} rows missing, {diff['extra']} extra"
                )
            counts.append(copy.count())
        return counts[0], counts[1]

    # step 6
    def commit(self, snapshot_rows: int, sales_rows: int, lines_rows: int) -> bool:
        """Make the batch visible; False if another attempt at the same key committed first."""
        append_entry(
            self.spark,
            self.wh.close_log,
            {
                "batch_key": self.batch_key,
                "kind": self.kind,
                "attempt_path": self.folder,
                "capture_id": self.capture_id,
                "committed_at": new_version(),
                "snapshot_rows": snapshot_rows,
                "sales_rows": sales_rows,
                "lines_rows": lines_rows,
            },
            CLOSE_LOG,
        )
        return any(c["attempt_path"] == self.folder for c in self.wh.commits())


def has_keyed_products(warehouse: Warehouse) -> bool:
    products = cleaning.clean_products(warehouse.table("products"))
    return products.where(F.col("product_id").isNotNull()).limit(1).count() > 0


def month_close(
    spark: SparkSession, warehouse_root: str, as_of: str | dt.datetime = DEFAULT_CLOSE_AS_OF
) -> DataFrame:
    """Close the month before ``as_of``; returns rows added and removed per target table."""
    wh = Warehouse(spark, warehouse_root)
    period = previous_period(as_of)
    if wh.is_closed(period) or not has_keyed_products(wh):
        return _result(spark, 0, 0, 0)
    run = CloseRun(wh, period, "close")
    batch = run.capture()
    snapshot_rows = run.write_snapshot(batch, period)
    run.write_archive(batch)
    sales_rows, lines_rows = run.verify(batch)
    if not run.commit(snapshot_rows, sales_rows, lines_rows):
        return _result(spark, 0, 0, 0)
    return _result(spark, snapshot_rows, sales_rows, lines_rows)


def undo_month_close(spark: SparkSession, warehouse_root: str) -> DataFrame:
    """Take back the latest month close, so that the month can be corrected and closed again.

    The batch returns to the open tables as it was, and its rows leave the archives and the
    snapshot history; rows that arrived since stay open.  The close is taken back by one log
    entry, so a run that stops before it has changed nothing and can be repeated.  Returns
    each table's rows before (``rows_closed``) and after (``rows_reopened``); without a
    committed close both are the same.
    """
    wh = Warehouse(spark, warehouse_root)
    before = {t: wh.table(t).count() for t in CLOSE_TARGETS}
    closes = [c["batch_key"] for c in wh.commits() if c["kind"] == "close"]
    if closes:
        wh.undo(closes[-1])
    after = {t: wh.table(t).count() for t in CLOSE_TARGETS}
    return spark.createDataFrame(
        [(t, before[t], after[t]) for t in CLOSE_TARGETS], "table_name string, rows_closed bigint, rows_reopened bigint"
    )


def archive_batch(spark: SparkSession, warehouse_root: str, batch_key: str | None = None) -> DataFrame:
    """Move every open sale and line to the archives; returns row counts before and after."""
    wh = Warehouse(spark, warehouse_root)
    tables = ["open_sales", "open_lines", "archived_sales", "archived_lines"]
    before = {t: wh.table(t).count() for t in tables}
    key = batch_key or f"archive-{new_version()}"
    if not wh.is_committed(key):
        run = CloseRun(wh, key, "archive")
        batch = run.capture()
        run.write_empty_snapshot()
        run.write_archive(batch)
        sales_rows, lines_rows = run.verify(batch)
        run.commit(0, sales_rows, lines_rows)
    after = {t: Warehouse(spark, warehouse_root).table(t).count() for t in tables}
    schema = "table_name string, rows_before bigint, rows_after bigint"
    return spark.createDataFrame([(t, before[t], after[t]) for t in tables], schema)


def run_month_close(
    spark: SparkSession, export_root: str, as_of: str | dt.datetime = DEFAULT_CLOSE_AS_OF
) -> DataFrame:
    """Import an export folder into a fresh warehouse and close the month before ``as_of``."""
    from shopledger.session import new_workspace
    from shopledger.sources.warehouse import import_exports

    root = f"{new_workspace(spark, 'warehouse')}/shop"
    import_exports(spark, export_root, root)
    return month_close(spark, root, as_of)


def run_archive_batch(spark: SparkSession, export_root: str) -> DataFrame:
    """Import an export folder into a fresh warehouse and archive its whole open tier."""
    from shopledger.session import new_workspace
    from shopledger.sources.warehouse import import_exports

    root = f"{new_workspace(spark, 'warehouse')}/shop"
    import_exports(spark, export_root, root)
    return archive_batch(spark, root)
