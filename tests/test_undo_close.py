"""Taking back a month close."""

from shopledger.jobs.month_close import CLOSE_TARGETS, CloseRun, archive_batch, month_close, undo_month_close
from shopledger.sources.raw import raw_schema
from shopledger.sources.warehouse import Warehouse, import_exports
from tests.compare import as_multiset
from tests.shop_rows import GOLDEN, GOLDEN_AS_OF, write_export


def contents(spark, root):
    return {t: as_multiset(Warehouse(spark, root).table(t).collect()) for t in CLOSE_TARGETS}


def fresh(spark, workdir):
    root = f"{workdir}/shop"
    import_exports(spark, write_export(spark, f"{workdir}/export", GOLDEN), root)
    return root


def test_an_undone_close_leaves_every_table_as_it_was(spark, workdir):
    root = fresh(spark, workdir)
    before = contents(spark, root)
    first_result = month_close(spark, root, GOLDEN_AS_OF).collect()
    closed = contents(spark, root)
    assert closed != before
    result = {r.table_name: (r.rows_closed, r.rows_reopened) for r in undo_month_close(spark, root).collect()}
    assert result == {t: (sum(closed[t].values()), sum(before[t].values())) for t in CLOSE_TARGETS}
    assert contents(spark, root) == before
    assert not Warehouse(spark, root).is_closed("2024-03")

    assert month_close(spark, root, GOLDEN_AS_OF).collect() == first_result
    assert contents(spark, root) == closed


def test_without_a_close_nothing_changes(spark, workdir):
    root = fresh(spark, workdir)
    archive_batch(spark, root, "by hand")  # an archive run is no close
    before = contents(spark, root)
    assert all(r.rows_closed == r.rows_reopened for r in undo_month_close(spark, root).collect())
    assert contents(spark, root) == before


def test_a_corrected_month_closes_with_its_new_rows(spark, workdir):
    root = fresh(spark, workdir)
    month_close(spark, root, GOLDEN_AS_OF)
    late = spark.createDataFrame([("S50", "31/03/2024 20:00:00", "QR", None)], raw_schema("open_sales"))
    Warehouse(spark, root).append_rows("open_sales", late)
    undo_month_close(spark, root)
    assert Warehouse(spark, root).table("open_sales").count() == len(GOLDEN["open_sales"]) + 1
    month_close(spark, root, GOLDEN_AS_OF)
    assert Warehouse(spark, root).table("open_sales").count() == 0


def test_a_second_attempt_that_lost_the_first_commit_does_not_come_back(spark, workdir):
    root = fresh(spark, workdir)
    before = contents(spark, root)
    wh = Warehouse(spark, root)
    runs = [CloseRun(wh, "2024-03"), CloseRun(wh, "2024-03")]
    for run in runs:
        batch = run.capture()
        run.write_snapshot(batch, "2024-03")
        run.write_archive(batch)
    assert [run.commit(4, 6, 7) for run in runs] == [True, False]
    undo_month_close(spark, root)
    assert contents(spark, root) == before


def test_only_the_latest_close_is_taken_back(spark, workdir):
    root = fresh(spark, workdir)
    month_close(spark, root, GOLDEN_AS_OF)
    march = contents(spark, root)
    month_close(spark, root, "2024-05-01 08:00:00")
    undo_month_close(spark, root)
    assert contents(spark, root) == march
    undo_month_close(spark, root)
    assert not Warehouse(spark, root).commits()
