"""Day-first time and date reading, and accounting-month keys.

Sale times are read day-first from ``d/M/yyyy H:mm:ss``, ``d/M/yyyy H:mm``,
``d/M/yyyy`` (midnight) or ISO ``yyyy-MM-dd HH:mm:ss``.  Day, month and hour
have one or two digits, the year has four, and the date must exist in the
calendar.  Expense and count dates accept only ``d/M/yyyy``.  Parsing is done
with regular expressions and ``try_make_timestamp_ntz`` so that every row is
tried against every format, with no format guessed from the first value.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.functions.text import _col, trim_text

_DAY_FIRST = (
    r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})"
    r"(?: ([0-9]{1,2}):([0-9]{2})(?::([0-9]{2}))?)?$"
)
_ISO = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
_DATE_ONLY = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"


def _part(parts: Column, idx: int) -> Column:
    return F.try_element_at(parts, F.lit(idx)).try_cast("int")


def _timestamp(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column) -> Column:
    # make_timestamp turns second 60 into the next minute; a clock reading never has it.
    valid_clock = (h <= 23) & (mi <= 59) & (s <= 59)
    return F.when(
        valid_clock, F.try_make_timestamp_ntz(y, mo, d, h, mi, s.cast("decimal(8,6)"))
    )


def read_sale_time(c: Column | str, trimmed: bool = False) -> Column:
    """The cell as ``timestamp_ntz`` by the day-first rules; NULL when unreadable.

    A single expression, convenient for small inputs; over large tables use
    :func:`with_sale_time`, which extracts the digits once per row.
    """
    t = _col(c) if trimmed else trim_text(c)
    parts = F.regexp_extract_all(t, F.lit("[0-9]+"), 0)
    return _sale_time_from_parts(parts, t.rlike(_DAY_FIRST), t.rlike(_ISO))


def _sale_time_from_parts(parts: Column, day_first: Column, iso: Column) -> Column:
    zero = F.lit(0)
    from_day_first = _timestamp(
        _part(parts, 3),
        _part(parts, 2),
        _part(parts, 1),
        F.coalesce(_part(parts, 4), zero),
        F.coalesce(_part(parts, 5), zero),
        F.coalesce(_part(parts, 6), zero),
    )
    from_iso = _timestamp(*[_part(parts, i) for i in range(1, 7)])
    return F.when(day_first, from_day_first).when(iso, from_iso)


def with_sale_time(df: DataFrame, trimmed_col: str, out: str) -> DataFrame:
    """Add ``out``, the sale time read from the already trimmed ``trimmed_col``.

    The shape test and the digit extraction are their own projection, so each
    runs once per row instead of once per date part.
    """
    t = F.col(trimmed_col)
    staged = df.withColumn(
        "_time_shape", F.when(t.rlike(_DAY_FIRST), F.lit(1)).when(t.rlike(_ISO), F.lit(2))
    ).withColumn("_time_parts", F.when(F.col("_time_shape").isNotNull(), F.regexp_extract_all(t, F.lit("[0-9]+"), 0)))
    parsed = _sale_time_from_parts(
        F.col("_time_parts"), F.col("_time_shape") == 1, F.col("_time_shape") == 2
    )
    return staged.withColumn(out, parsed).drop("_time_shape", "_time_parts")


def read_day_month_year(c: Column | str, trimmed: bool = False) -> Column:
    """The cell as ``date`` when it is strictly ``d/M/yyyy`` and a real date; else NULL."""
    t = _col(c) if trimmed else trim_text(c)
    return _date_from_parts(F.regexp_extract_all(t, F.lit("[0-9]+"), 0), t.rlike(_DATE_ONLY))


def _date_from_parts(parts: Column, shaped: Column) -> Column:
    zero = F.lit(0)
    return F.when(
        shaped,
        F.try_make_timestamp_ntz(
            _part(parts, 3), _part(parts, 2), _part(parts, 1), zero, zero, zero.cast("decimal(8,6)")
        ).cast("date"),
    )


def with_day_month_year(df: DataFrame, trimmed_col: str, out: str) -> DataFrame:
    """Add ``out``, the strict day/month/year date read from ``trimmed_col``, in two projections."""
    t = F.col(trimmed_col)
    staged = df.withColumn(
        "_date_parts", F.when(t.rlike(_DATE_ONLY), F.regexp_extract_all(t, F.lit("[0-9]+"), 0))
    )
    parsed = _date_from_parts(F.col("_date_parts"), F.col("_date_parts").isNotNull())
    return staged.withColumn(out, parsed).drop("_date_parts")


def as_timestamp(value: str | dt.datetime | Column) -> Column:
    """A zone-less timestamp literal from ``'yyyy-MM-dd HH:mm:ss'`` text or a datetime."""
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S")
    return F.lit(str(value)).cast("timestamp_ntz")


def month_key(c: Column | str) -> Column:
    """Accounting month ``yyyy-MM`` of a timestamp or date."""
    return F.date_format(_col(c), "yyyy-MM")


def previous_period(as_of: str | dt.datetime) -> str:
    """The ``yyyy-MM`` of the calendar month before ``as_of`` (a run parameter, not data)."""
    if not isinstance(as_of, dt.datetime):
        as_of = dt.datetime.fromisoformat(str(as_of))
    year, month = (as_of.year, as_of.month - 1) if as_of.month > 1 else (as_of.year - 1, 12)
    return f"{year:04d}-{month:02d}"
