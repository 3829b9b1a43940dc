"""SQL statements of what the queries return, as DuckDB queries over views named after the tables.

Each ``<query>.sql`` file in this folder states in plain SQL what the query of
the same name returns, by brute force where that is the clearest statement.
The tests run them with DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).resolve().parent


def oracle_queries() -> dict[str, str]:
    """``{query name: SQL text}`` for every query with a SQL statement."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
