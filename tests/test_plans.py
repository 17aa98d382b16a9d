"""Physical plan checks: scans are pruned, no Python in the marts, no cartesian products."""

import io
from contextlib import redirect_stdout

import pytest

from shopledger.plans import marts, sales_reports


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


@pytest.mark.parametrize(
    "build",
    [
        marts.run_sales_facts,
        marts.run_monthly_pnl,
        marts.run_inventory_status,
        marts.run_debtors,
        sales_reports.run_top_products_monthly,
    ],
)
def test_marts_stay_in_the_jvm_without_cartesian_products(spark, data_root, build):
    text = plan_text(build(spark, f"{data_root}/sf0.001"))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in text


def test_unused_columns_are_pruned_at_the_scan(spark, data_root):
    text = plan_text(marts.run_monthly_expenses(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<spent_on:string,amount:string>" in text


def test_top_products_limit_runs_before_the_shuffle(spark, data_root):
    text = plan_text(sales_reports.run_top_products_monthly(spark, f"{data_root}/sf0.001"))
    assert "WindowGroupLimit" in text
