"""Next-month demand per product, for planning purchases against minimum stock.

The month forecast is the next one to start; on the first day of a month, that
month.  The forecast is a moving average: the units each product sold in the last
``history`` complete calendar months, divided by
``history`` (a month without sales counts as zero).  Sales whose time could
not be read are left out, since their month is only the run date.  The
reorder quantity tops stock up to the forecast plus the minimum stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger import DEFAULT_AS_OF
from shopledger.functions import as_timestamp
from shopledger.operators.pairing import pair_lines
from shopledger.plans.marts import dec, inventory_status, zero_if_null
from shopledger.plans.shop import Shop


def forecast_months(as_of: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Start of the month of ``as_of`` and of the month to forecast."""
    ts = as_of if isinstance(as_of, dt.datetime) else dt.datetime.fromisoformat(str(as_of))
    current = dt.datetime(ts.year, ts.month, 1)
    following = dt.datetime(ts.year + ts.month // 12, ts.month % 12 + 1, 1)
    return current, current if ts.day == 1 else following


def demand_forecast(
    sales: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    snapshots: DataFrame,
    open_lines: DataFrame,
    as_of: str | dt.datetime = DEFAULT_AS_OF,
    history: int = 3,
) -> DataFrame:
    """Forecast units for the next month to start from the last ``history`` complete months."""
    current_month, forecast_month = forecast_months(as_of)
    end = as_timestamp(current_month)
    start = F.add_months(end, -history).cast("timestamp_ntz")
    sold = (
        pair_lines(sales.where(~F.col("time_imputed")), lines)
        .where(F.col("product_id").isNotNull() & (F.col("sold_at") >= start) & (F.col("sold_at") < end))
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("units"), F.count_distinct(F.date_format("sold_at", "yyyy-MM")).alias("months_sold"))
    )
    stock = (
        inventory_status(products, snapshots, open_lines)
        .groupBy("product_id")
        .agg(F.min("current_stock").alias("current_stock"), F.max("min_stock").alias("min_stock"))
    )
    units = zero_if_null(F.col("units"), 20, 3)
    forecast = (units / F.lit(history)).cast(dec(20, 3))
    need = forecast + F.col("min_stock") - F.col("current_stock")
    return stock.join(sold, "product_id", "left").select(
        "product_id",
        F.lit(forecast_month.strftime("%Y-%m")).alias("forecast_month"),
        units.alias("units_history"),
        F.coalesce(F.col("months_sold"), F.lit(0)).cast("bigint").alias("months_with_sales"),
        forecast.alias("forecast_units"),
        "current_stock",
        "min_stock",
        F.greatest(need, F.lit(0)).cast(dec(20, 3)).alias("reorder_units"),
    )


def run_demand_forecast(spark: SparkSession, root: str, as_of: str | dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    shop = Shop(spark, root, as_of)
    return demand_forecast(shop.sales, shop.lines, shop.products, shop.snapshots, shop.open_lines, as_of)
