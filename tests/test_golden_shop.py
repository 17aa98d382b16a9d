"""The four marts, the simple inventory and a month close on a hand-computed shop."""

from decimal import Decimal as D

import pytest

from shopledger.jobs.month_close import month_close
from shopledger.plans import sales_reports
from shopledger.plans.marts import (
    debtors,
    inventory_simple,
    inventory_status,
    monthly_pnl,
    sales_facts,
)
from shopledger.plans.shop import Shop
from shopledger.sources.warehouse import Warehouse, import_exports
from tests.shop_rows import GOLDEN, GOLDEN_AS_OF, write_export


@pytest.fixture(scope="module")
def golden(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    write_export(spark, root, GOLDEN)
    return root


def test_monthly_pnl(spark, golden):
    shop = Shop(spark, golden, GOLDEN_AS_OF)
    rows = [tuple(r) for r in monthly_pnl(shop.sales, shop.lines, shop.expenses).collect()]
    assert rows == [
        ("2024-04", D("0.00"), D("-4.00"), D("0.00"), D("-4.00"), D("0.0000")),
        ("2024-03", D("16.25"), D("5.25"), D("0.00"), D("5.25"), D("0.3231")),
        ("2024-02", D("50.00"), D("15.00"), D("20.50"), D("-5.50"), D("0.3000")),
        ("2024-01", D("0.00"), D("0.00"), D("30.00"), D("-30.00"), D("0.0000")),
        (None, D("0.00"), D("0.00"), D("7.00"), D("-7.00"), D("0.0000")),
    ]


def test_debtors(spark, golden):
    shop = Shop(spark, golden, GOLDEN_AS_OF)
    rows = {r["customer"]: (r["credit_total"], r["credit_sales"]) for r in debtors(shop.sales, shop.lines).collect()}
    assert rows == {"Ana": (D("27"), 2), "Sin Nombre": (D("3"), 1)}


def test_inventory_status(spark, golden):
    shop = Shop(spark, golden, GOLDEN_AS_OF)
    inv = inventory_status(shop.products, shop.snapshots, shop.open_lines)
    rows = {r["product_id"]: (r["opening_stock"], r["units_sold"], r["current_stock"], r["status"]) for r in inv.collect()}
    assert rows == {
        "P1": (D("50"), D("7"), D("43"), "OK"),
        "P2": (D("8"), D("3"), D("5"), "ALERTA: Stock Bajo"),
        "P3": (D("2"), D("3"), D("-1"), "REVISAR: Stock Negativo"),
        "P4": (D("0"), D("0"), D("0"), "ALERTA: Stock Bajo"),
    }


def test_sales_facts(spark, golden):
    shop = Shop(spark, golden, GOLDEN_AS_OF)
    facts = sales_facts(shop.sales, shop.lines, shop.products)
    got = sorted(
        (r["month"], r["payment_method"], r["product_id"], r["product_name"], r["subtotal"], r["gross_profit"])
        for r in facts.collect()
    )
    n = None
    expected = sorted(
        [
            ("2024-02", "Tarjeta", "P1", "Rice", D("50.00"), D("15.00")),
            ("2024-02", "Fiado", "P2", "Soap", D("6.00"), D("2.00")),
            ("2024-03", "Efectivo", "P1", "Rice", D("11.00"), D("3.00")),
            ("2024-03", "Efectivo", "P2", "Soap", D("5.25"), D("2.25")),
            ("2024-03", "FIADO", "P3", "Milk", D("21.00"), D("3.00")),
            ("2024-03", "FIADO", "P1", "Rice", D("0.00"), D("0.00")),
            ("2024-03", "No Definido", n, n, n, n),
            ("2024-03", "fiado", "P9", n, D("3.00"), D("1.00")),
            ("2024-04", "QR", "P1", "Rice", D("0.00"), D("-4.00")),
        ],
        key=str,
    )
    assert sorted(got, key=str) == expected


def test_facts_reconcile_with_pnl_and_debtors(spark, golden):
    shop = Shop(spark, golden, GOLDEN_AS_OF)
    facts_total = sum(r["subtotal"] or 0 for r in sales_facts(shop.sales, shop.lines, shop.products).collect())
    revenue = sum(r["revenue"] for r in monthly_pnl(shop.sales, shop.lines, shop.expenses).collect())
    credit = sum(r["credit_total"] or 0 for r in debtors(shop.sales, shop.lines).collect())
    assert facts_total == revenue + credit == D("96.25")


def test_inventory_simple(spark, golden):
    shop = Shop(spark, golden, GOLDEN_AS_OF)
    rows = {r["product_id"]: r["current_stock"] for r in inventory_simple(shop.products, shop.open_lines).collect()}
    assert rows == {"P1": D("93"), "P2": D("17"), "P3": D("-1"), "P4": D("0"), None: D("9")}


def test_month_close_moves_the_open_tier_and_snapshots_stock(spark, golden, workdir):
    root = f"{workdir}/shop"
    import_exports(spark, golden, root)
    before = Shop(spark, tables=Warehouse(spark, root).tables(), as_of=GOLDEN_AS_OF)
    pnl_before = monthly_pnl(before.sales, before.lines, before.expenses).collect()
    result = {r["target"]: (r["rows_added"], r["rows_removed"]) for r in month_close(spark, root, GOLDEN_AS_OF).collect()}
    assert result == {
        "stock_snapshots": (4, 0),
        "archived_sales": (6, 0),
        "archived_lines": (7, 0),
        "open_sales": (0, 6),
        "open_lines": (0, 7),
    }
    wh = Warehouse(spark, root)
    assert wh.table("open_sales").count() == 0 and wh.table("archived_sales").count() == 8
    assert wh.table("archived_lines").count() == 9
    after = Shop(spark, tables=wh.tables(), as_of=GOLDEN_AS_OF)
    snaps = {
        (r["product_id"], r["period"]): r["closing_stock"]
        for r in after.snapshots.where("period = '2024-03'").collect()
    }
    assert snaps == {("P1", "2024-03"): D("43"), ("P2", "2024-03"): D("5"), ("P3", "2024-03"): D("-1"), ("P4", "2024-03"): D("0")}
    assert monthly_pnl(after.sales, after.lines, after.expenses).collect() == pnl_before
    current = {r["product_id"]: r["current_stock"] for r in inventory_status(after.products, after.snapshots, after.open_lines).collect()}
    assert current == {"P1": D("43"), "P2": D("5"), "P3": D("-1"), "P4": D("0")}
    every = inventory_status(after.products, after.snapshots, after.open_lines, policy="all")
    assert every.count() == 6
    again = month_close(spark, root, GOLDEN_AS_OF).collect()
    assert all(r["rows_added"] == 0 and r["rows_removed"] == 0 for r in again)


def test_a_sale_missing_from_both_marts_fails_the_reconciliation(spark, golden, monkeypatch):
    shop = Shop(spark, golden, GOLDEN_AS_OF)
    assert sales_reports.checked_revenue_reconciliation(shop.sales, shop.lines).count() > 0
    real = sales_reports.credit_sales
    monkeypatch.setattr(sales_reports, "credit_sales", lambda sales: real(sales).where("sale_id <> 'S4'"))
    with pytest.raises(sales_reports.ReconciliationError):
        sales_reports.checked_revenue_reconciliation(shop.sales, shop.lines)
