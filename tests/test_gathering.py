"""Rows meet by key before they are grouped or joined, and expensive steps run once."""

from shopledger.jobs.daily_refresh import build_marts, by_sale
from shopledger.jobs.resent_rows import without_copies
from shopledger.operators.pairing import pair_lines
from shopledger.operators.quality import duplicate_keys_of, multiset_difference, repeated_key_rows
from shopledger.plans.basket_reports import products_bought_together
from shopledger.plans.shop import Shop
from shopledger.sources.raw import RAW_COLUMNS, raw_schema

DEALT = "REPARTITION_BY_NUM"


def plan(frame):
    return frame._jdf.queryExecution().executedPlan().toString()


def sales(spark, *rows):
    return spark.createDataFrame([(*r, "QR", None) for r in rows], raw_schema("open_sales"))


def test_only_rows_with_repeated_keys_are_compared_whole(spark):
    rows = sales(spark, ("1", "a"), (" 1", "a"), ("2", "b"), ("2", "b"), ("3", "c"), (None, "d"), (None, "d"))
    found = duplicate_keys_of("open_sales", rows)
    assert {tuple(r)[1:] for r in found.collect()} == {("1", 2, 2), ("2", 2, 1)}
    assert "LeftSemi" in plan(found)


def test_copies_are_dealt_out_before_they_are_counted(spark):
    left, right = sales(spark, ("1", "a"), ("1", "a"), ("2", None)), sales(spark, ("1", "a"), ("2", None), ("3", "c"))
    found = multiset_difference(left, right)
    assert tuple(found.first()) == (1, 1)
    assert -1 < plan(found).rfind("Aggregate") < plan(found).rfind(DEALT)


def test_resent_rows_are_dealt_out_before_they_are_grouped(spark):
    found = without_copies(sales(spark, ("1", "a"), ("2", "b"), ("2", "b")), sales(spark, ("1", "a"), ("3", "c")))
    assert {(r["sale_id"], r["tier"]) for r in found.collect()} == {("1", "archived"), ("2", "open"), ("3", "archived")}
    assert -1 < plan(found).rfind("Aggregate") < plan(found).rfind(DEALT)


def test_keys_are_dealt_out_before_they_are_counted(spark):
    found = repeated_key_rows("open_sales", sales(spark, ("1", "a"), ("1 ", "b"), ("2", "c"), (None, "d")))
    assert found.first()["violations"] == 2
    assert -1 < plan(found).rfind("Aggregate") < plan(found).rfind(DEALT)


def shop(spark):
    line = ("l", "1", "p", "1", None, "1", "2")
    tables = {t: spark.createDataFrame([], raw_schema(t)) for t in RAW_COLUMNS}
    tables["open_sales"] = sales(spark, ("1", "01/06/2024"), (None, "01/06/2024"))
    tables["archived_lines"] = spark.createDataFrame([line, ("m", "1", "q", *line[3:])], raw_schema("archived_lines"))
    return Shop(spark, tables=tables)


def test_sales_and_lines_are_joined_where_they_are(spark):
    kept = [t.persist() for t in by_sale(shop(spark))]
    pairs = pair_lines(*kept)
    assert pairs.count() == 2
    assert "ENSURE_REQUIREMENTS" not in plan(pairs)
    for t in kept:
        t.unpersist()


def test_marts_share_only_the_columns_they_use(spark):
    tables = shop(spark)
    sales, lines = by_sale(tables)
    assert not {"line_id", "tier", "time_imputed"} & {*sales.columns, *lines.columns}
    whole = build_marts(tables)
    for name, mart in build_marts(tables.replacing(sales=sales, lines=lines)).items():
        assert mart.schema == whole[name].schema
        assert sorted(mart.collect(), key=str) == sorted(whole[name].collect(), key=str)


def test_baskets_are_built_once(spark):
    tables = shop(spark)
    found = products_bought_together(tables.sales, tables.lines, min_sales=1)
    assert [tuple(r) for r in found.collect()] == [("p", "q", 1, 1.0)]
    assert "ExistingRDD" not in plan(found)
