"""Where a pattern matches in a text, and texts with matches replaced, as Spark expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def match_spans(text: Column, pattern: str, group: int = 0) -> Column:
    """Leftmost matches that do not overlap: ``start``, ``end`` (code points, exclusive) and ``found``, a group's text."""
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    rows = F.arrays_zip(
        F.transform(F.split(text, pattern, -1), F.length).alias("before"),
        F.transform(whole, F.length).alias("size"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("found"),
    )
    none = F.lit(None).cast("array<struct<start: int, end: int, found: string>>")
    start = F.struct(F.lit(0).alias("at"), F.coalesce(none, F.array()).alias("spans"))

    def add(state: Column, row: Column) -> Column:
        first = state["at"] + row["before"]
        span = F.struct(first.alias("start"), (first + row["size"]).alias("end"), row["found"].alias("found"))
        return F.struct((first + row["size"]).alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    spans = F.aggregate(F.filter(rows, lambda r: r["size"].isNotNull()), start, add)["spans"]
    return F.when(text.rlike(pattern), spans)


def with_replacements(
    text: Column, pattern: str, replacements: Column, between: Callable[[Column], Column] = lambda kept: kept
) -> Column:
    """The text with each match replaced by the array's element for it, and ``between`` applied to the rest."""
    pieces = F.zip_with(
        F.split(text, pattern, -1), replacements, lambda kept, new: F.concat(between(kept), F.coalesce(new, F.lit("")))
    )
    return F.array_join(pieces, "")
