"""Live streams resume from their checkpoints and end equal to the batch queries."""
from shopledger.plans.shop import Shop
from shopledger.sources import read_raw
from shopledger.streaming import live
from tests.compare import as_multiset
from tests.shop_rows import GOLDEN, write_export


def test_ingest_drops_only_exact_copies(spark, workdir):
    # Made-up headers: an exact re-sent copy and a copy differing only in padding.
    rows = [("1", "01/06/2024 10:00:00", "QR", None), ("1", "01/06/2024 10:00:00", "QR", None), ("1", "01/06/2024 10:00:00", "QR ", None)]
    export = write_export(spark, f"{workdir}/export", dict(GOLDEN, open_sales=rows))
    landing = f"{workdir}/landing"
    read_raw(spark, export, "open_sales").write.parquet(landing)
    read_raw(spark, export, "open_sales").limit(1).write.mode("append").parquet(landing)
    out = live.run_sales_ingest_stream(spark, landing, f"{workdir}/ck", f"{workdir}/out", max_files_per_trigger=1)
    assert out.count() == 2 and {r["payment_method"] for r in out.collect()} == {"QR"}


def test_daily_revenue_stream_survives_a_restart(spark, data_root, workdir):
    from pyspark.sql import functions as F

    from shopledger.functions import money
    from shopledger.operators.pairing import line_amount, settled_sales

    source = f"{data_root}/odd"
    open_sales = read_raw(spark, source, "open_sales")
    first, second = read_raw(spark, source, "open_lines").randomSplit([0.5, 0.5], seed=9)
    landing = f"{workdir}/landing"
    first.repartition(2).write.parquet(landing)
    live.run_daily_revenue_stream(spark, landing, f"{workdir}/ck", f"{workdir}/out", open_sales, max_files_per_trigger=1)
    second.repartition(2).write.mode("append").parquet(landing)
    got = live.run_daily_revenue_stream(spark, landing, f"{workdir}/ck", f"{workdir}/out", open_sales, max_files_per_trigger=1)
    shop = Shop(spark, source)
    settled = settled_sales(shop.sales.where("tier = 'open'"))
    expected = (
        settled.join(shop.open_lines.drop("tier"), "sale_id")
        .groupBy(F.to_date("sold_at").alias("day"))
        .agg(money(F.sum(line_amount())).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    )
    assert as_multiset(got.collect()) == as_multiset(expected.collect())
