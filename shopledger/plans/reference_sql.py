"""DuckDB statements that state independently what several plans return.

Each statement reads the raw tables under their own names, cleans them with
the shared prelude in ``sql/cleaned_tables.sql`` and computes one result.
They exist so that tests can check the Spark plans against a second engine.
"""

from __future__ import annotations

from importlib import resources

_PRELUDE = "cleaned_tables.sql"


def _read(name: str) -> str:
    return resources.files("shopledger.plans").joinpath("sql", name).read_text(encoding="utf-8")


def available() -> list[str]:
    files = resources.files("shopledger.plans").joinpath("sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql") and f.name != _PRELUDE)


def reference_sql(name: str) -> str:
    """The complete DuckDB statement for ``name``: the cleaning prelude and its body."""
    return _read(_PRELUDE).rstrip() + "\n" + _read(f"{name}.sql")
