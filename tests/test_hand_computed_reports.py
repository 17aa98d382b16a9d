"""Reports whose results were worked out by hand on small shops made up for the tests."""

import datetime as dt
from decimal import Decimal
from shopledger.jobs.resent_rows import remove_resent_rows
from shopledger.plans.basket_reports import products_bought_together
from shopledger.plans.cash_reports import profit_to_cash_monthly, till_balance_daily
from shopledger.plans.finance_reports import fixed_expense_gaps
from shopledger.plans.sales_reports import payment_mix_trend
from shopledger.plans.shop import Shop
from shopledger.sources.raw import raw_schema


def shop(spark, as_of="2024-07-01 22:05:00", **tables):
    names = ["open_sales", "archived_sales", "open_lines", "archived_lines", "products", "expenses", "stock_counts", "repayments", "purchases", "stock_snapshots"]
    frames = {t: spark.createDataFrame(tables.get(t, []), raw_schema(t)) for t in names}
    return Shop(spark, as_of=as_of, tables=frames)


def line(sale, product, quantity="1", price="1"):
    return (f"{sale}{product}", sale, product, quantity, None, "0.50", price)


def rows(frame):
    return [tuple(r) for r in frame.collect()]


def test_months_without_a_fixed_cost_are_shown(spark):
    made = shop(
        spark,
        expenses=[
            ("1", "05/01/2024", "Fijo", "Luz Enero", "10"),
            ("2", "05/03/2024", " FIJO", "luz marzo", "12"),
            ("3", "09/03/2024", "fijo", "LUZ Marzo (resto)", "1.50"),
            ("4", "01/02/2024", "fijo", "Mayordomo", "7"),
            ("5", "01/03/2024", "fijo", "Abril", "2"),
            ("6", "01/06/2024", "Variable", "Bolsas Junio", "3"),
            ("7", "2024-05-01", "fijo", "Luz Mayo", "10"),
            ("8", "01/04/2024", "fijo", None, "10"),
        ],
    )
    found = {(i, m): (float(a), r) for i, m, a, r in rows(fixed_expense_gaps(made.expenses))}
    assert found == {
        ("luz", "2024-01"): (10.0, True),
        ("luz", "2024-02"): (0.0, False),
        ("luz", "2024-03"): (13.5, True),
        ("mayordomo", "2024-02"): (7.0, True),
        ("mayordomo", "2024-03"): (0.0, False),
        ("abril", "2024-03"): (2.0, True),
    }
    assert rows(fixed_expense_gaps(shop(spark).expenses)) == []


def test_pairs_need_enough_common_sales(spark):
    sales = [(str(i), "01/06/2024", "QR", None) for i in range(6)] + [("0", "02/06/2024", "QR", None)]
    lines = [line(str(i), p) for i in range(4) for p in "AB"] + [line("4", "A"), line("5", "C"), line("0", "A", "9"), line("1", "C")]
    lines += [line("2", "C", "0"), line("3", "C", "-1"), line("99", "A"), line("99", "B")]
    made = shop(spark, open_sales=sales, open_lines=lines[::2], archived_lines=lines[1::2])
    assert rows(products_bought_together(made.sales, made.lines, min_sales=2)) == [("A", "B", 4, 4 * 6 / (5 * 4))]


def test_large_baskets_cut_into_parts_give_the_same_pairs(spark):
    lines = [line(str(i), f"P{p:02}") for i in range(3) for p in range(0, 30, i + 1)]
    made = shop(spark, open_sales=[(str(i), "01/06/2024", "QR", None) for i in range(3)], open_lines=lines)
    whole, cut = (
        set(rows(products_bought_together(made.sales, made.lines, min_sales=2, products_at_once=n))) for n in (200, 7)
    )
    assert whole == cut and len(whole) == 15 * 14 // 2 + 10 * 9 // 2 - 5 * 4 // 2


def test_copies_go_once_and_stay_gone(spark, workdir):
    sale, edited = ("1", "01/06/2024", "QR", None), ("1", "01/06/2024", "QR ", None)
    made = shop(
        spark,
        open_sales=[sale, sale, edited, (" ", "", None, None)],
        archived_sales=[sale],
        open_lines=[line("1", "A", price="5")] * 2,
        archived_lines=[("", None, " ", None, None, None, None)],
    )
    result = rows(remove_resent_rows(made, f"{workdir}/once"))
    # Four copies of the header meet two of the line; the edited header is no copy.
    assert result == [("2024-06", Decimal("40.00"), Decimal("10.00"), Decimal("30.00"))]
    once = Shop(spark, f"{workdir}/once", dt.datetime(2024, 7, 1, 22, 5))
    assert rows(once.raw("archived_sales")) == [sale] and rows(once.raw("open_sales")) == [edited]
    assert once.raw("open_lines").count() == 1 and once.raw("archived_lines").count() == 0
    assert rows(remove_resent_rows(once, f"{workdir}/twice")) == [("2024-06", Decimal("10.00"), Decimal("10.00"), Decimal("0.00"))]


def plain(frame):
    """Rows with amounts as floats and dates as text, in a fixed order."""
    shown = lambda v: float(v) if isinstance(v, Decimal) else str(v) if isinstance(v, dt.date) else v
    return sorted((tuple(map(shown, r)) for r in frame.collect()), key=str)


def test_till_and_profit_agree_on_cash(spark):
    made = shop(
        spark,
        open_sales=[("1", "01/06/2024", "Efectivo", None), ("2", "03/06/2024", " efectivo", None), ("3", "01/06/2024", "Fiado", "Ana")],
        open_lines=[line("1", "A", price="10"), line("2", "A", price="20"), line("3", "A", price="40")],
        expenses=[("1", "02/06/2024", "Fijo", "Luz", "15"), ("2", "??", "Fijo", "Luz", "4")],
        repayments=[("Ana", "01/06/2024", "5")],
        purchases=[("A", "02/06/2024", "10", "0.50")],
    )
    assert plain(till_balance_daily(made.sales, made.lines, made.expenses, made.repayments)) == [
        ("2024-06-01", 10.0, 5.0, 0.0, 15.0, 15.0),
        ("2024-06-02", 0.0, 0.0, 15.0, -15.0, 0.0),
        ("2024-06-03", 20.0, 0.0, 0.0, 20.0, 20.0),
        (None, 0.0, 0.0, 4.0, -4.0, None),
    ]
    profit = profit_to_cash_monthly(made.sales, made.lines, made.expenses, made.repayments, made.purchases)
    assert plain(profit) == [("2024-06", 53.5, 35.0, 3.5, 15.0), (None, -4.0, 0.0, 0.0, -4.0)]


def test_payment_shares_change_from_month_to_month(spark):
    days = {"1": "05/01/2024", "2": "06/01/2024", "3": "05/02/2024", "4": "05/04/2024", "5": "05/01/2024"}
    methods = {"1": "QR", "2": "Efectivo", "3": "qr", "4": " QR ", "5": "Fiado"}
    made = shop(
        spark,
        open_sales=[(s, days[s], methods[s], None) for s in days],
        open_lines=[line(s, "A", price=p) for s, p in zip("12345", ("30", "10", "5", "1", "99"))],
    )
    assert plain(payment_mix_trend(made.sales, made.lines)) == [
        ("2024-01", "efectivo", 10.0, 0.25, None),
        ("2024-01", "qr", 30.0, 0.75, None),
        ("2024-02", "qr", 5.0, 1.0, 0.25),
        ("2024-04", "qr", 1.0, 1.0, None),  # nothing was sold in March
    ]
