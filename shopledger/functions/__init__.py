"""Column expressions shared by every job; all are built-in Spark functions."""

from shopledger.functions.text import (
    WHITESPACE_CLASS,
    clean_text,
    is_blank,
    label_key,
    text_or_default,
    trim_text,
)
from shopledger.functions.numbers import (
    NUMBER_PATTERN,
    money,
    read_decimal,
    read_decimal_or_zero,
    round_to,
)
from shopledger.functions.dates import (
    as_timestamp,
    month_key,
    previous_period,
    read_day_month_year,
    read_sale_time,
    with_day_month_year,
    with_sale_time,
)

__all__ = [
    "WHITESPACE_CLASS",
    "NUMBER_PATTERN",
    "as_timestamp",
    "clean_text",
    "is_blank",
    "label_key",
    "money",
    "month_key",
    "previous_period",
    "read_day_month_year",
    "read_decimal",
    "read_decimal_or_zero",
    "read_sale_time",
    "round_to",
    "text_or_default",
    "trim_text",
    "with_day_month_year",
    "with_sale_time",
]
