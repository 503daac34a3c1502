"""SQL statements that state what a report returns, kept beside its code.

Each ``<name>.sql`` file in a plans subpackage is DuckDB SQL over views named
after the input tables.  The test suite runs it on small tables and compares
the result with the Spark report of the same name.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def statement_files() -> dict[str, Path]:
    """Report name to its SQL file, across all plans subpackages."""
    return {p.stem: p for p in sorted(_ROOT.glob("*/*.sql"))}


def statement(name: str) -> str:
    """The SQL text stating report ``name``."""
    return statement_files()[name].read_text(encoding="utf-8")
