"""Incremental runs across arrivals and a close publish what a full rebuild would."""

from pyspark.sql import functions as F

from shopledger.jobs.daily_refresh import MARTS, build_marts
from shopledger.jobs.incremental import incremental_refresh
from shopledger.jobs.month_close import month_close
from shopledger.plans.shop import Shop
from shopledger.sinks.publish import read_published
from shopledger.sources import read_raw
from shopledger.sources.raw import RAW_COLUMNS
from shopledger.sources.warehouse import Warehouse
from tests.compare import as_multiset


def _equal_to_full(spark, root, marts, as_of):
    full = build_marts(Shop(spark, tables=Warehouse(spark, root).tables(), as_of=as_of))
    for name in MARTS:
        assert as_multiset(read_published(spark, marts, name).collect()) == as_multiset(full[name].collect()), name


def test_runs_match_a_full_rebuild(spark, data_root, workdir):
    source = f"{data_root}/odd"
    root, marts = f"{workdir}/shop", f"{workdir}/marts"
    wh = Warehouse(spark, root)
    held = {}
    for table in RAW_COLUMNS:
        raw = read_raw(spark, source, table, missing_ok=True)
        if table in ("open_sales", "open_lines", "expenses"):
            first, second = raw.randomSplit([0.5, 0.5], seed=5)
            first.write.parquet(wh.folder(table))
            held[table] = second
        else:
            raw.write.parquet(wh.folder(table))
    incremental_refresh(spark, root, marts, "2024-07-01 22:05:00")
    _equal_to_full(spark, root, marts, "2024-07-01 22:05:00")
    for table, rows in held.items():
        wh.append_rows(table, rows)
    month_close(spark, root, "2024-07-01 08:00:00")
    incremental_refresh(spark, root, marts, "2024-07-02 09:00:00")
    _equal_to_full(spark, root, marts, "2024-07-02 09:00:00")
    products = read_raw(spark, source, "products").limit(2).withColumn("product_name", F.lit("Renamed"))
    wh.append_rows("products", products)
    counts = {r["mart"]: r["row_count"] for r in incremental_refresh(spark, root, marts, "2024-07-02 09:00:00").collect()}
    _equal_to_full(spark, root, marts, "2024-07-02 09:00:00")
    assert counts["inventory_status"] == Shop(spark, tables=Warehouse(spark, root).tables()).products.where("product_id is not null").count()
