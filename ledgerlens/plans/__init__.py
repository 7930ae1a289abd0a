"""End-to-end jobs: one function per query, taking a session and the folder of
stored tables and returning a lazy DataFrame.

Where a query's result can be stated in SQL, a ``<query>.sql`` file beside its
job states it independently; the test suite runs it on DuckDB and compares.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def reference_sql(name: str) -> str:
    """The independent SQL statement of query ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
