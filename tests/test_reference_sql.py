"""Each plan against its DuckDB reference statement, on the odd tables and at sf0.01."""

import pytest
from shopledger.plans import (
    marts,
)
from shopledger.plans.reference_sql import reference_sql
from tests.compare import assert_same_rows
# Statements that describe inputs of the live streams rather than a batch plan.
STREAM_ONLY = {"distinct_open_sales", "daily_settled_open_revenue"}


def test_pnl_is_ordered_newest_first(spark, data_root):
    assert_same_rows(
        marts.run_monthly_pnl(spark, f"{data_root}/odd"), reference_sql("monthly_pnl"), f"{data_root}/odd", ordered=True
    )
