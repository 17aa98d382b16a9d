"""Live units sold, stock alerts, sale ingestion and daily revenue.

Aggregating streams run in ``complete`` output mode: the state store holds one
row per product or day, and each micro-batch publishes the full, current
result as a new version (``foreachBatch`` + :func:`publish_mart`), so readers
always see a whole table.  The ingestion stream appends to a Parquet file sink
whose commit log makes each batch appear exactly once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopledger import DEFAULT_AS_OF
from shopledger.functions import money
from shopledger.operators import cleaning
from shopledger.operators.pairing import line_amount, settled_sales
from shopledger.operators.snapshots import latest_snapshot
from shopledger.labels import STATUS_OK
from shopledger.plans.marts import dec, stock_status, zero_if_null
from shopledger.sinks.publish import publish_mart, read_published
from shopledger.sources.raw import RAW_COLUMNS, raw_schema


def read_landing(
    spark: SparkSession, landing_dir: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Raw rows of ``table`` as they land, as Parquet files, in ``landing_dir``."""
    reader = spark.readStream.schema(raw_schema(table))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_dir)


def _publish_each_batch(output_root: str, name: str, finish=None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        publish_mart(finish(batch) if finish else batch, output_root, name)

    return handle


def _run(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def start_units_sold(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_root: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Units sold per product over the open lines that have landed so far."""
    lines = cleaning.clean_open_lines(read_landing(spark, landing_dir, "open_lines", max_files_per_trigger))
    units = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast(dec(18, 3)).alias("units_sold"))
    )
    writer = (
        units.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publish_each_batch(output_root, "units_sold"))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_units_sold_stream(
    spark: SparkSession, landing_dir: str, checkpoint_dir: str, output_root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process everything that has landed, then return the published units table."""
    _run(start_units_sold(spark, landing_dir, checkpoint_dir, output_root, max_files_per_trigger), True)
    return read_published(spark, output_root, "units_sold")


def start_stock_alerts(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_root: str,
    products_raw: DataFrame,
    snapshots_raw: DataFrame,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Low and negative stock alerts, recomputed against the fixed catalogue after each batch.

    The opening stock of every product (latest snapshot, else initial stock)
    is computed once from the fixed tables; each batch joins it with the
    running units sold, so products with no sales yet are alerted too.
    """
    products = cleaning.clean_products(products_raw).where(F.col("product_id").isNotNull())
    base = latest_snapshot(cleaning.clean_stock_snapshots(snapshots_raw)).select("product_id", "closing_stock")
    opening = products.join(base, "product_id", "left").select(
        "product_id",
        "product_name",
        F.coalesce(F.col("closing_stock"), F.col("initial_stock")).cast(dec(12, 3)).alias("opening_stock"),
        "min_stock",
    )
    lines = cleaning.clean_open_lines(read_landing(spark, landing_dir, "open_lines", max_files_per_trigger))
    units = (
        lines.where(F.col("product_id").isNotNull())
        .groupBy("product_id")
        .agg(F.sum("quantity").cast(dec(18, 3)).alias("units_sold"))
    )

    def alerts(batch: DataFrame) -> DataFrame:
        sold = zero_if_null(F.col("units_sold"), 18, 3)
        current = (F.col("opening_stock") - sold).cast(dec(18, 3))
        status = stock_status(current, F.col("min_stock"))
        return (
            opening.join(batch, "product_id", "left")
            .select(
                "product_id",
                "product_name",
                "opening_stock",
                "min_stock",
                sold.alias("units_sold"),
                current.alias("current_stock"),
                status.alias("status"),
            )
            .where(F.col("status") != STATUS_OK)
        )

    writer = (
        units.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publish_each_batch(output_root, "stock_alerts", alerts))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_stock_alerts_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_root: str,
    products_raw: DataFrame,
    snapshots_raw: DataFrame,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    _run(
        start_stock_alerts(
            spark, landing_dir, checkpoint_dir, output_root, products_raw, snapshots_raw, max_files_per_trigger
        ),
        True,
    )
    return read_published(spark, output_root, "stock_alerts")


def start_sales_ingest(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Typed open sale headers, dropping re-sent copies of an identical raw row.

    The de-duplication key is the whole raw row; its state covers the open
    tier, which the month close empties, rather than all history.
    """
    raw = read_landing(spark, landing_dir, "open_sales", max_files_per_trigger)
    unique = raw.dropDuplicates(RAW_COLUMNS["open_sales"])
    typed = cleaning.clean_sale_rows(unique.withColumn("tier", F.lit("open")), as_of)
    writer = (
        typed.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_sales_ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_dir: str,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    _run(start_sales_ingest(spark, landing_dir, checkpoint_dir, output_dir, as_of, max_files_per_trigger), True)
    return spark.read.parquet(output_dir)


def start_daily_revenue(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_root: str,
    open_sales_raw: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Settled revenue and line count per sale day as open lines land.

    The settled open sales are a fixed table joined to each batch of lines
    (a stream-static join), so only the per-day sums are kept as state.
    """
    sales = cleaning.clean_sale_rows(open_sales_raw.withColumn("tier", F.lit("open")), as_of)
    settled = settled_sales(sales).select("sale_id", F.to_date("sold_at").alias("day"))
    lines = cleaning.clean_open_lines(read_landing(spark, landing_dir, "open_lines", max_files_per_trigger))
    per_day = (
        lines.where(F.col("sale_id").isNotNull())
        .join(settled, "sale_id")
        .groupBy("day")
        .agg(F.sum(line_amount()).alias("amount_exact"), F.count(F.lit(1)).alias("lines"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        return batch.select("day", money(F.col("amount_exact")).alias("revenue"), "lines")

    writer = (
        per_day.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publish_each_batch(output_root, "daily_revenue", finish))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def run_daily_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    checkpoint_dir: str,
    output_root: str,
    open_sales_raw: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    _run(
        start_daily_revenue(
            spark, landing_dir, checkpoint_dir, output_root, open_sales_raw, as_of, max_files_per_trigger
        ),
        True,
    )
    return read_published(spark, output_root, "daily_revenue")
