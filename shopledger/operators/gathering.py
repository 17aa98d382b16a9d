"""Rows brought together by their key before they are grouped.

Nearly every row of a sheet has a key of its own.  Grouping such rows where they are read
saves nothing and holds all of a file's keys in memory, so they are dealt out by key first, to
as many tasks as their number needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def tasks_for(*tables: DataFrame) -> int:
    """How many tasks these tables need together; cheap for tables read from files."""
    return sum(t.count() for t in tables) // ROWS_PER_TASK + 1


def gathered(rows: DataFrame, tasks: int, *keys: str) -> DataFrame:
    """The same rows, with equal keys in one task; grouping by these keys moves no row again."""
    return rows.repartition(tasks, *keys)
