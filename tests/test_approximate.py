"""Sketch-based measures against exact counts and exact nearest-rank percentiles."""

import math

from pyspark.sql import functions as F

from shopledger.functions import month_key
from shopledger.labels import NO_CUSTOMER
from shopledger.operators.pairing import keyed_sales, pair_lines
from shopledger.plans import sketches
from shopledger.plans.sales_reports import sale_totals
from shopledger.plans.shop import Shop


def _check_counts(approx, exact):
    assert set(approx) == set(exact)
    for month, n in exact.items():
        if n <= 100:
            assert approx[month] == n, month
        else:
            assert abs(approx[month] - n) <= 0.05 * n, month


def test_distinct_products_per_month(spark, data_root):
    shop = Shop(spark, f"{data_root}/sf0.01")
    approx = {r[0]: r[1] for r in sketches.approx_distinct_products_monthly(shop.sales, shop.lines).collect()}
    pairs = pair_lines(shop.sales, shop.lines).where(F.col("product_id").isNotNull() & (F.col("quantity") > 0))
    exact = {r[0]: r[1] for r in pairs.groupBy(month_key("sold_at")).agg(F.count_distinct("product_id")).collect()}
    _check_counts(approx, exact)


def test_distinct_customers_per_month(spark, data_root):
    shop = Shop(spark, f"{data_root}/odd")
    approx = {r[0]: r[1] for r in sketches.approx_customers_monthly(shop.sales).collect()}
    named = keyed_sales(shop.sales).where(F.col("customer") != NO_CUSTOMER)
    exact = {r[0]: r[1] for r in named.groupBy(month_key("sold_at")).agg(F.count_distinct("customer")).collect()}
    _check_counts(approx, exact)


def test_ticket_quantiles_are_within_one_percent_of_rank(spark, data_root):
    shop = Shop(spark, f"{data_root}/sf0.01")
    got = {r["month"]: r for r in sketches.approx_ticket_quantiles(shop.sales, shop.lines).collect()}
    totals = sale_totals(shop.sales, shop.lines).where("line_count > 0").select(month_key("sold_at").alias("m"), "total")
    by_month = {}
    for r in totals.collect():
        by_month.setdefault(r["m"], []).append(r["total"])
    assert set(got) == set(by_month)
    for month, values in by_month.items():
        values.sort()
        n = len(values)
        assert got[month]["sales"] == n
        slack = max(1, math.ceil(0.01 * n))
        for q, col in ((0.5, "p50"), (0.9, "p90")):
            target = max(1, math.ceil(q * n))
            ranks = [i + 1 for i, v in enumerate(values) if v == got[month][col]]
            assert ranks and min(abs(k - target) for k in ranks) <= slack, (month, col)
