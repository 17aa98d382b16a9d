"""The demand forecast against a brute-force computation over collected rows."""

import datetime as dt
from collections import defaultdict
from decimal import Decimal

from shopledger.plans.forecast import demand_forecast, forecast_months
from shopledger.plans.marts import inventory_status
from shopledger.plans.shop import Shop


def test_forecast_is_the_three_month_average(spark, data_root):
    shop = Shop(spark, f"{data_root}/odd")
    got = {r["product_id"]: r for r in demand_forecast(
        shop.sales, shop.lines, shop.products, shop.snapshots, shop.open_lines, "2024-07-01 22:05:00"
    ).collect()}
    lines_by_sale = defaultdict(list)
    for r in shop.lines.collect():
        if r["sale_id"] is not None:
            lines_by_sale[r["sale_id"]].append(r)
    units = defaultdict(Decimal)
    for s in shop.sales.collect():
        if s["sale_id"] is None or s["time_imputed"]:
            continue
        if not dt.datetime(2024, 4, 1) <= s["sold_at"] < dt.datetime(2024, 7, 1):
            continue
        for line in lines_by_sale[s["sale_id"]]:
            if line["product_id"] is not None:
                units[line["product_id"]] += line["quantity"]
    stock = defaultdict(list)
    for r in inventory_status(shop.products, shop.snapshots, shop.open_lines).collect():
        stock[r["product_id"]].append(r)
    assert set(got) == set(stock)
    for pid, rows in stock.items():
        expected = (units[pid] / 3).quantize(Decimal("0.001"))
        assert got[pid]["forecast_units"] == expected, pid
        need = expected + max(r["min_stock"] for r in rows) - min(r["current_stock"] for r in rows)
        assert got[pid]["reorder_units"] == max(need, Decimal(0))
        assert got[pid]["forecast_month"] == "2024-07"


def test_mid_month_forecasts_the_following_month():
    starts = {"2024-06-15 12:00:00": (6, 2024, 7), "2024-12-31 12:00:00": (12, 2025, 1), "2024-06-01 00:00:00": (6, 2024, 6)}
    for as_of, (current, year, month) in starts.items():
        assert forecast_months(as_of) == (dt.datetime(2024, current, 1), dt.datetime(year, month, 1))
