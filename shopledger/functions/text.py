"""Text cleaning expressions.

Sheet cells arrive padded with every kind of white space: spaces, tabs, line
breaks and no-break spaces.  ``trim`` in Spark only removes spaces, so trimming
uses one regular expression over the Unicode white-space set (plus the ASCII
separator controls 0x1C-0x1F that Python's ``str.strip`` also removes).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space code points and the ASCII file/group/record/unit separators.
WHITESPACE_CLASS = (
    r"[\x{9}-\x{d}\x{1c}-\x{20}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)
# The same set as characters, for a cheap test of a cell's first and last character.
WHITESPACE_CHARS = [
    chr(c)
    for c in [*range(0x9, 0xE), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
    + [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]
]
_EDGES = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_text(c: Column | str) -> Column:
    """Strip leading and trailing white space of every kind; NULL stays NULL.

    Most cells have no padding, so the regular expression only runs on cells
    whose first or last character is white space.
    """
    col = _col(c)
    padded = F.substring(col, 1, 1).isin(WHITESPACE_CHARS) | F.substring(col, -1, 1).isin(WHITESPACE_CHARS)
    return F.when(padded, F.regexp_replace(col, _EDGES, "")).otherwise(col)


def clean_text(c: Column | str, trimmed: bool = False) -> Column:
    """Trimmed text, with blank (NULL or empty after trimming) as NULL."""
    t = _col(c) if trimmed else trim_text(c)
    return F.when(t != "", t)


def is_blank(c: Column | str) -> Column:
    """True when the cell is NULL or only white space."""
    return F.coalesce(trim_text(c) == "", F.lit(True))


def text_or_default(c: Column | str, default: str, trimmed: bool = False) -> Column:
    """Trimmed text, or ``default`` when the cell is blank."""
    return F.coalesce(clean_text(c, trimmed), F.lit(default))


def label_key(c: Column | str) -> Column:
    """Trimmed, lower-cased label used to compare enumerations such as payment methods."""
    return F.lower(trim_text(c))
