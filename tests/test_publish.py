"""Publishing keeps a whole version readable through failures and retries."""

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from shopledger.jobs.daily_refresh import MARTS, RefreshError, build_marts, daily_refresh
from shopledger.plans.shop import Shop
from shopledger.sinks.export import export_mart, read_csv_text, read_export
from shopledger.sinks.publish import publish_mart, read_published
from shopledger.sources.raw import read_raw
from tests.shop_rows import GOLDEN, GOLDEN_AS_OF, write_export


def test_failed_write_keeps_previous_version(spark, workdir):
    first = spark.range(5).withColumnRenamed("id", "n")
    publish_mart(first, workdir, "numbers")
    failing = spark.range(100).select(F.when(F.col("id") == 42, F.raise_error(F.lit("disk full"))).otherwise(F.col("id")).alias("n"))
    with pytest.raises(Exception):
        publish_mart(failing, workdir, "numbers")
    assert sorted(r["n"] for r in read_published(spark, workdir, "numbers").collect()) == list(range(5))
    publish_mart(spark.range(3).withColumnRenamed("id", "n"), workdir, "numbers")
    assert read_published(spark, workdir, "numbers").count() == 3


def test_nothing_published_reads_as_empty_or_raises(spark, workdir):
    with pytest.raises(LookupError):
        read_published(spark, workdir, "missing")
    assert read_published(spark, workdir, "missing", spark.range(0).schema).count() == 0


def test_publishing_twice_leaves_one_copy(spark, workdir):
    df = spark.range(4)
    publish_mart(df, workdir, "twice")
    publish_mart(df, workdir, "twice")
    assert read_published(spark, workdir, "twice").count() == 4


def test_daily_refresh_publishes_each_mart_and_survives_one_failure(spark, workdir, monkeypatch):
    root = write_export(spark, f"{workdir}/export", GOLDEN)
    marts = f"{workdir}/marts"
    counts = {r["mart"]: r["row_count"] for r in daily_refresh(Shop(spark, root, GOLDEN_AS_OF), marts, f"{workdir}/dash").collect()}
    assert counts == {"sales_facts": 9, "inventory_status": 4, "monthly_pnl": 5, "debtors": 2}
    text = read_csv_text(spark, f"{workdir}/dash/monthly_pnl", read_published(spark, marts, "monthly_pnl").columns)
    rows = {r["month"]: r for r in text.collect()}
    assert rows[""]["expenses"] == "7.00" and rows["2024-03"]["gross_margin"] == "0.3231"

    import shopledger.jobs.daily_refresh as job

    real = job.build_marts

    def broken(shop):
        built = real(shop)
        built["inventory_status"] = built["inventory_status"].withColumn("status", F.raise_error(F.lit("boom")))
        return built

    monkeypatch.setattr(job, "build_marts", broken)
    with pytest.raises(RefreshError):
        daily_refresh(Shop(spark, root, "2024-05-01 08:00:00"), marts)
    assert read_published(spark, marts, "inventory_status").count() == 4
    months = [r["month"] for r in read_published(spark, marts, "monthly_pnl").collect()]
    assert "2024-05" in months and "2024-04" not in months


def test_refresh_is_repeatable(spark, workdir):
    root = write_export(spark, f"{workdir}/export", GOLDEN)
    shop = Shop(spark, root, GOLDEN_AS_OF)
    daily_refresh(shop, f"{workdir}/a")
    daily_refresh(Shop(spark, root, GOLDEN_AS_OF), f"{workdir}/a")
    built = build_marts(Shop(spark, root, GOLDEN_AS_OF))
    for name in MARTS:
        assert sorted(map(str, read_published(spark, f"{workdir}/a", name).collect())) == sorted(
            map(str, built[name].collect())
        )


def test_entries_of_parallel_writers_all_survive(spark, workdir):
    from concurrent.futures import ThreadPoolExecutor

    from pyspark.sql.types import LongType, StructField, StructType

    from shopledger.sinks.commit_log import append_entry, read_entries

    schema = StructType([StructField("number", LongType())])
    log = f"{workdir}/_log"
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda k: append_entry(spark, log, {"number": k}, schema), range(40)))
    assert sorted(r.number for r in read_entries(spark, log, schema).collect()) == list(range(40))


def test_each_night_exports_a_new_version(spark, workdir):
    root = write_export(spark, f"{workdir}/export", GOLDEN)
    marts, dashboard = f"{workdir}/marts", f"{workdir}/dash"
    daily_refresh(Shop(spark, root, GOLDEN_AS_OF), marts, dashboard)
    daily_refresh(Shop(spark, root, "2024-05-01 08:00:00"), marts, dashboard)
    columns = read_published(spark, marts, "monthly_pnl").columns
    months = [r["month"] for r in read_export(spark, dashboard, "monthly_pnl", columns).collect()]
    assert "2024-05" in months and "2024-04" not in months and len(months) == len(set(months))
    failing = spark.range(9).select(F.raise_error(F.lit("disk full")).alias("month"))
    with pytest.raises(Exception):
        export_mart(failing, dashboard, "monthly_pnl", 9)
    assert len(read_export(spark, dashboard, "monthly_pnl", columns).collect()) == len(months)


def test_missing_expenses_are_an_error(spark, workdir):
    with pytest.raises(AnalysisException):
        read_raw(spark, workdir, "expenses")
    assert read_raw(spark, workdir, "archived_sales").count() == 0
