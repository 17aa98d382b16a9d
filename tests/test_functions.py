import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from shopledger.functions import (
    clean_text,
    previous_period,
    read_day_month_year,
    read_decimal,
    read_decimal_or_zero,
    read_sale_time,
)


def one_column(spark, values):
    return spark.createDataFrame([(v,) for v in values], "v string")


def test_trimming_removes_every_kind_of_white_space(spark):
    df = one_column(spark, ["\t a b  ", "\n", None, " x　", "  "])
    assert [r[0] for r in df.select(clean_text("v")).collect()] == ["a b", None, None, "x", None]


def test_number_rule(spark):
    values = ["", "abc", "NaN", "1,5", " 3 ", "1e3", "-1", "+2.5", "2.0005", "-2.0005", "Bs 5", "5.", ".5", None, "1e30"]
    got = [r[0] for r in one_column(spark, values).select(read_decimal_or_zero("v", 12, 3)).collect()]
    expected = ["0", "0", "0", "0", "3", "1000", "-1", "2.5", "2.001", "-2.001", "0", "5", "0.5", "0", "0"]
    assert got == [Decimal(e) for e in expected]


def test_unreadable_numbers_can_stay_null(spark):
    got = [r[0] for r in one_column(spark, ["", "n/a", "7"]).select(read_decimal("v", 12, 3)).collect()]
    assert got == [None, None, Decimal("7")]


def test_sale_times_are_read_day_first(spark):
    values = [
        "5/3/2024 9:07:00",
        "05/03/2024",
        "2024-03-05 09:07:00",
        "5/3/2024 9:07",
        "31/02/2024",
        "03/13/2024",
        "5/3/24",
        "45321.5",
        "24/03/2024 24:00:00",
        "24/03/2024 10:00:60",
        "hoy 10am",
        None,
    ]
    got = [r[0] for r in one_column(spark, values).select(read_sale_time("v")).collect()]
    assert got[:4] == [
        dt.datetime(2024, 3, 5, 9, 7),
        dt.datetime(2024, 3, 5),
        dt.datetime(2024, 3, 5, 9, 7),
        dt.datetime(2024, 3, 5, 9, 7),
    ]
    assert got[4:] == [None] * 8


def test_month_first_text_that_is_a_valid_day_first_date_reads_day_first(spark):
    got = one_column(spark, ["06/12/2024 10:00:00"]).select(read_sale_time("v")).first()[0]
    assert got == dt.datetime(2024, 12, 6, 10, 0)


def test_expense_dates_accept_only_day_month_year(spark):
    values = ["15/01/2024", "1/2/2024", "2024-03-01", "31/02/2024", "pendiente", "2024/03/01", None, " 29/02/2024 "]
    got = [r[0] for r in one_column(spark, values).select(read_day_month_year("v")).collect()]
    assert got == [dt.date(2024, 1, 15), dt.date(2024, 2, 1), None, None, None, None, None, dt.date(2024, 2, 29)]


def test_previous_period():
    assert previous_period("2024-03-31 10:00:00") == "2024-02"
    assert previous_period("2024-01-01 00:00:00") == "2023-12"
    assert previous_period(dt.datetime(2024, 7, 1, 8)) == "2024-06"


def test_keys_stay_text(spark):
    df = one_column(spark, ["007", "7", " 007 "])
    assert sorted(r[0] for r in df.select(clean_text("v")).distinct().collect()) == ["007", "7"]
    assert df.select(F.count_distinct(clean_text("v"))).first()[0] == 2
