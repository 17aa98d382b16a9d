"""Month close and archive runs: late arrivals, failed copies, restarts and empty inputs."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shopledger.jobs.month_close import CloseRun, CopyMismatchError, archive_batch, month_close
from shopledger.sources.raw import RAW_COLUMNS, raw_schema
from shopledger.sources.warehouse import Warehouse, import_exports
from tests.shop_rows import GOLDEN, GOLDEN_AS_OF, write_export

TARGETS = ["stock_snapshots", "archived_sales", "archived_lines", "open_sales", "open_lines"]


def fresh(spark, workdir, tables=GOLDEN):
    export = write_export(spark, f"{workdir}/export", tables)
    return import_exports(spark, export, f"{workdir}/shop")


def sizes(wh):
    return {t: Warehouse(wh.spark, wh.root).table(t).count() for t in TARGETS}


def late_sale(spark):
    # A made-up sale typed while the close runs.
    return spark.createDataFrame([("S50", "31/03/2024 20:00:00", "QR", None)], raw_schema("open_sales"))


def test_rows_arriving_during_a_close_stay_open(spark, workdir):
    wh = fresh(spark, workdir)
    run = CloseRun(wh, "2024-03")
    batch = run.capture()
    wh.append_rows("open_sales", late_sale(spark))
    snap = run.write_snapshot(batch, "2024-03")
    run.write_archive(batch)
    sales_rows, lines_rows = run.verify(batch)
    run.commit(snap, sales_rows, lines_rows)
    open_now = [r["sale_id"] for r in Warehouse(spark, wh.root).table("open_sales").collect()]
    assert open_now == ["S50"] and (sales_rows, lines_rows) == (6, 7)


def test_a_damaged_copy_blocks_the_commit(spark, workdir):
    wh = fresh(spark, workdir)
    before = sizes(wh)
    run = CloseRun(wh, "2024-03")
    batch = run.capture()
    run.write_snapshot(batch, "2024-03")
    batch.sales.limit(5).write.parquet(f"{run.folder}/archived_sales")
    batch.lines.write.parquet(f"{run.folder}/archived_lines")
    with pytest.raises(CopyMismatchError):
        run.verify(batch)
    assert not wh.is_committed("2024-03") and sizes(wh) == before


@pytest.mark.parametrize("stop", ["after_capture", "after_snapshot", "after_archive", "after_verify"])
def test_restart_equals_one_uninterrupted_close(spark, workdir, stop):
    wh = fresh(spark, workdir)
    before = sizes(wh)
    run = CloseRun(wh, "2024-03")
    batch = run.capture()
    if stop != "after_capture":
        run.write_snapshot(batch, "2024-03")
    if stop in ("after_archive", "after_verify"):
        run.write_archive(batch)
    if stop == "after_verify":
        run.verify(batch)
    wh.append_rows("open_sales", late_sale(spark))
    month_close(spark, wh.root, GOLDEN_AS_OF)
    after = sizes(wh)
    net = {t: after[t] - before[t] for t in TARGETS}
    assert net == {"stock_snapshots": 4, "archived_sales": 6, "archived_lines": 7, "open_sales": -5, "open_lines": -7}
    month_close(spark, wh.root, GOLDEN_AS_OF)
    assert sizes(wh) == after


def test_empty_inventory_writes_nothing(spark, workdir):
    tables = dict(GOLDEN, products=[])
    wh = fresh(spark, workdir, tables)
    before = sizes(wh)
    result = month_close(spark, wh.root, GOLDEN_AS_OF).collect()
    assert all(r["rows_added"] == 0 and r["rows_removed"] == 0 for r in result)
    assert sizes(wh) == before


def test_lines_are_archived_even_without_open_sales(spark, workdir):
    wh = fresh(spark, workdir, dict(GOLDEN, open_sales=[]))
    result = {r["target"]: r["rows_added"] for r in month_close(spark, wh.root, GOLDEN_AS_OF).collect()}
    assert result["archived_lines"] == 7 and result["archived_sales"] == 0
    assert Warehouse(spark, wh.root).table("open_lines").count() == 0


def test_two_closes_in_a_row_conserve_rows(spark, workdir):
    wh = fresh(spark, workdir)
    month_close(spark, wh.root, GOLDEN_AS_OF)
    wh.append_rows("open_sales", late_sale(spark))
    second = {r["target"]: (r["rows_added"], r["rows_removed"]) for r in month_close(spark, wh.root, "2024-05-01 08:00:00").collect()}
    assert second["archived_sales"] == (1, 0) and second["open_sales"] == (0, 1)
    assert second["stock_snapshots"][0] == 4
    snaps = Warehouse(spark, wh.root).table("stock_snapshots")
    assert snaps.where(F.col("period") == "2024-04").count() == 4


def test_archive_batch_counts(spark, workdir):
    wh = fresh(spark, workdir)
    rows = {r["table_name"]: (r["rows_before"], r["rows_after"]) for r in archive_batch(spark, wh.root).collect()}
    assert rows == {"open_sales": (6, 0), "open_lines": (7, 0), "archived_sales": (2, 8), "archived_lines": (2, 9)}


def test_archived_cells_are_unchanged(spark, workdir):
    wh = fresh(spark, workdir)
    raw_open = sorted(map(tuple, Warehouse(spark, wh.root).table("open_sales").collect()), key=str)
    month_close(spark, wh.root, GOLDEN_AS_OF)
    archived = Warehouse(spark, wh.root).table("archived_sales").select(*RAW_COLUMNS["open_sales"])
    moved = sorted(map(tuple, archived.collect()), key=str)
    assert all(row in moved for row in raw_open) and (" FIADO " in [r[2] for r in moved])


def contents(wh):
    """All archived and open rows of both tables, in order."""
    now = Warehouse(wh.spark, wh.root)
    return {t: sorted(map(str, now.table(t).collect())) for t in TARGETS[1:]}


def expected_after_close(before):
    return {
        "archived_sales": sorted(before["archived_sales"] + before["open_sales"]),
        "archived_lines": sorted(before["archived_lines"] + before["open_lines"]),
        "open_sales": [],
        "open_lines": [],
    }


def test_a_late_rerun_after_the_next_close_archives_nothing_again(spark, workdir):
    wh = fresh(spark, workdir)
    before = contents(wh)
    CloseRun(wh, "2024-03").capture()
    month_close(spark, wh.root, "2024-05-01 08:00:00")
    stock = sorted(map(str, Warehouse(spark, wh.root).table("stock_snapshots").collect()))
    late = month_close(spark, wh.root, GOLDEN_AS_OF).collect()
    assert all(r["rows_added"] == 0 and r["rows_removed"] == 0 for r in late)
    assert contents(wh) == expected_after_close(before)
    assert sorted(map(str, Warehouse(spark, wh.root).table("stock_snapshots").collect())) == stock


@pytest.mark.parametrize("other", [("2024-03", "close"), ("archive-1", "archive")])
def test_overlapping_batches_archive_each_row_once(spark, workdir, other):
    wh = fresh(spark, workdir)
    before = contents(wh)
    runs = [CloseRun(wh, "2024-03"), CloseRun(wh, *other)]
    batches = [run.capture() for run in runs]
    written = []
    for run, batch in zip(runs, batches):
        snapshot = run.write_snapshot(batch, "2024-03") if run.kind == "close" else run.write_empty_snapshot()
        run.write_archive(batch)
        written.append((snapshot, *run.verify(batch)))
    counted = [run.commit(*rows) for run, rows in zip(runs, written)]
    assert counted == [True, other[1] == "archive"]
    assert contents(wh) == expected_after_close(before)
    assert Warehouse(spark, wh.root).table("stock_snapshots").where("period = '2024-03'").count() == 4


def test_a_missing_committed_folder_is_an_error(spark, workdir):
    wh = fresh(spark, workdir)
    run = CloseRun(wh, "2024-03")
    run.capture()
    run.commit(0, 6, 7)
    with pytest.raises(AnalysisException):
        Warehouse(spark, wh.root).table("archived_sales")
