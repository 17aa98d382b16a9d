"""Number reading and money rounding.

A cell is read as a number only when, after trimming, it is plain decimal
notation: an optional sign, digits with at most one point (``".5"`` is 0.5 and
``"5."`` is 5) and an optional exponent (``"1e3"`` is 1000).  Anything else (``"1,5"``, ``"NaN"``, ``"Bs 5"``,
blank) is unreadable.  Reading goes straight to a decimal type, so rounding is
half away from zero and a value too large for the type is unreadable too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from shopledger.functions.text import _col, trim_text

NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def read_decimal(c: Column | str, precision: int, scale: int, trimmed: bool = False) -> Column:
    """The cell as ``decimal(precision, scale)``; NULL when blank, malformed or too large."""
    t = _col(c) if trimmed else trim_text(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast(DecimalType(precision, scale)))


def read_decimal_or_zero(c: Column | str, precision: int, scale: int, trimmed: bool = False) -> Column:
    """As :func:`read_decimal`, with every unreadable value replaced by 0."""
    return F.coalesce(read_decimal(c, precision, scale, trimmed), F.lit(0)).cast(
        DecimalType(precision, scale)
    )


def round_to(c: Column | str, scale: int, precision: int = 18) -> Column:
    """Round a decimal half away from zero and fix its type to ``decimal(precision, scale)``."""
    return F.round(_col(c), scale).cast(DecimalType(precision, scale))


def money(c: Column | str, precision: int = 18) -> Column:
    """Round an exact decimal amount to cents."""
    return round_to(c, 2, precision)
