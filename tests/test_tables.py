"""Plain table reads and writes."""

import pytest
from pyspark.errors import AnalysisException

from shopledger.sinks.tables import read_table, replace_table, write_table
from shopledger.sources.raw import RAW_COLUMNS, read_raw


def test_a_replaced_table_keeps_nothing_of_the_old_one(spark, workdir):
    path = f"{workdir}/stock"
    write_table(spark.createDataFrame([("A", 1), ("B", 2)], "product_id string, units int"), path)
    replace_table(spark.createDataFrame([("C", "new")], "product_id string, note string"), path)
    replaced = read_table(spark, path)
    assert replaced.columns == ["product_id", "note"] and [tuple(r) for r in replaced.collect()] == [("C", "new")]
    with pytest.raises(AnalysisException):
        write_table(replaced.limit(0), path)
    assert read_table(spark, path).count() == 1


def test_columns_that_an_export_lacks_are_null(spark, workdir):
    spark.createDataFrame([("1", "Ana", "x")], "sale_id string, customer string, extra string").write.parquet(f"{workdir}/open_sales.parquet")
    read = read_raw(spark, workdir, "open_sales")
    assert read.columns == list(RAW_COLUMNS["open_sales"])
    assert read.first().asDict() == {"sale_id": "1", "sold_at": None, "payment_method": None, "customer": "Ana"}
    assert read_raw(spark, workdir, "archived_sales").count() == 0
    with pytest.raises(AnalysisException):
        read_raw(spark, workdir, "products")
