"""SQL statements of what some jobs return, for checking them on another engine.

Each ``sql/<job>.sql`` file reads the input tables by their names and
returns the job's rows; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def statements() -> dict[str, str]:
    """Job name to SQL text, for every job that has a statement."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
