"""Python workers that do not keep the memory of tasks they have finished.

Spark keeps a worker for later tasks, also those of other jobs.  What a task frees stays with
the process, so a chain of jobs would hold the largest need of each of them at once.
"""

from __future__ import annotations

import ctypes
import functools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa


def return_memory() -> None:
    """Give freed memory back to the system."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux":
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)


def returns_memory(task: Callable[..., Iterator]) -> Callable[..., Iterator]:
    """Make a task's generator give its memory back once it has ended."""

    @functools.wraps(task)
    def run(*args, **kwargs) -> Iterator:
        try:
            yield from task(*args, **kwargs)
        finally:
            return_memory()

    return run
