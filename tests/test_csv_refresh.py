"""The nightly refresh from CSV sheet exports, made up for the tests."""

import csv
import os

import pytest
from pyspark.errors import AnalysisException

from shopledger.jobs.daily_refresh import MART_TABLES, MARTS, build_marts, refresh_from_csv
from shopledger.plans.shop import Shop
from shopledger.sinks.publish import published_version, read_published
from shopledger.sources.csv_exports import MissingColumnError, read_csv_table
from shopledger.sources.raw import RAW_COLUMNS, raw_schema
from tests.compare import as_multiset
from tests.shop_rows import GOLDEN, GOLDEN_AS_OF


def write_sheet(root, table, rows, columns=None, extra=False, drop=()):
    """A sheet export as a spreadsheet writes it: any column order, blank cells empty."""
    os.makedirs(root, exist_ok=True)
    columns = [c for c in (columns or reversed(RAW_COLUMNS[table])) if c not in drop]
    with open(f"{root}/{table}.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator="\r\n")
        writer.writerow((["notes"] if extra else []) + columns)
        for row in rows:
            cells = dict(zip(RAW_COLUMNS[table], row))
            writer.writerow((["x, y"] if extra else []) + [cells[c] for c in columns])


def write_sheets(root, tables=GOLDEN, skip=()):
    for table in MART_TABLES:
        if table not in skip:
            write_sheet(root, table, tables.get(table, []), extra=table == "products")
    return root


def test_marts_equal_those_of_the_original_tables(spark, workdir):
    refresh_from_csv(spark, write_sheets(f"{workdir}/sheets"), f"{workdir}/marts", GOLDEN_AS_OF)
    tables = {t: spark.createDataFrame(GOLDEN.get(t, []), raw_schema(t)) for t in MART_TABLES}
    expected = build_marts(Shop(spark, as_of=GOLDEN_AS_OF, tables=tables))
    for mart in MARTS:
        found = read_published(spark, f"{workdir}/marts", mart)
        assert found.schema.simpleString() == expected[mart].schema.simpleString()
        assert as_multiset(found.collect()) == as_multiset(expected[mart].collect())


def test_cells_keep_their_text(spark, workdir):
    rows = [
        ("007", "1", 'Pan "grande", dulce', " 1.50 ", "2", None, ""),
        ("7", "1", "línea uno\nlínea dos\n\nfin", "\\", '"', ",", "'"),
        (None,) * 7,
        ("8", "1", "ñandú \\\" x", "1", "2", "3", "4"),
    ]
    write_sheet(workdir, "products", rows)
    found = [tuple(r) for r in read_csv_table(spark, workdir, "products").collect()]
    assert found == [tuple(c or None for c in r) for r in rows]


def test_what_may_be_missing(spark, workdir):
    write_sheets(workdir, skip=("archived_sales", "archived_lines"))
    write_sheet(workdir, "open_sales", GOLDEN["open_sales"], drop=("customer",))
    write_sheet(workdir, "expenses", [])
    assert {r.customer for r in read_csv_table(spark, workdir, "open_sales").collect()} == {None}
    assert read_csv_table(spark, workdir, "archived_lines").columns == RAW_COLUMNS["archived_lines"]
    assert read_csv_table(spark, workdir, "expenses").collect() == []
    refresh_from_csv(spark, workdir, f"{workdir}/marts", GOLDEN_AS_OF)


def test_a_missing_file_or_column_leaves_the_published_marts_alone(spark, workdir):
    marts = f"{workdir}/marts"
    refresh_from_csv(spark, write_sheets(f"{workdir}/good"), marts, GOLDEN_AS_OF)
    before = {m: published_version(spark, marts, m) for m in MARTS}
    with pytest.raises(AnalysisException):
        refresh_from_csv(spark, write_sheets(f"{workdir}/no-file", skip=("stock_snapshots",)), marts)
    write_sheet(write_sheets(f"{workdir}/no-column"), "expenses", GOLDEN["expenses"], drop=("amount",))
    with pytest.raises(MissingColumnError, match="amount"):
        refresh_from_csv(spark, f"{workdir}/no-column", marts)
    assert {m: published_version(spark, marts, m) for m in MARTS} == before


def test_files_of_one_table_must_agree_on_the_column_order(spark, workdir):
    folder = f"{workdir}/stock_snapshots.csv"
    for part, columns in (("a", ["product_id", "period", "closing_stock"]), ("b", ["period", "product_id", "closing_stock"])):
        write_sheet(f"{workdir}/{part}", "stock_snapshots", [("P1", "2024-02", "5")], columns)
        os.makedirs(folder, exist_ok=True)
        os.link(f"{workdir}/{part}/stock_snapshots.csv", f"{folder}/{part}.csv")
    with pytest.raises(Exception, match="(?i)header"):
        read_csv_table(spark, workdir, "stock_snapshots").collect()
