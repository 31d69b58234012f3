"""Reference SQL (DuckDB dialect) stating what each deterministic query returns.

The silver tables are written once as common table expressions
(``sql/silver_tables.sql``); each query's own file in ``sql/`` is the final
``SELECT`` over them.  The raw tables must be
registered under their names (``raw_orders`` and so on).
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "sql"


@lru_cache(maxsize=None)
def _read(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if p.stem != "silver_tables")


def reference_sql(name: str) -> str:
    """Full DuckDB statement for a query: the silver tables, then its own SELECT."""
    return "WITH " + _read("silver_tables").strip() + "\n" + _read(name)
