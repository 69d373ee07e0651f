"""Reference SQL for the named queries, for checking them against DuckDB.

Each ``sql/<query>.sql`` file states, over the raw tables registered as
views under their own names, what the query of that name returns for the
default ``as_of`` date. Tests run both and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_sql_texts() -> dict[str, str]:
    """Query name → reference SQL text."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
