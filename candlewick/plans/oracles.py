"""Independent SQL (DuckDB dialect) stating what some evaluation queries
return, over views named after the input tables. Used as an independent
check of the Spark jobs; each statement lives in ``sql/{query}.sql``."""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def oracle_queries() -> dict[str, str]:
    """Query name -> SQL text, for every bundled statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
