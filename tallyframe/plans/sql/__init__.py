"""Independent DuckDB formulations of the jobs, used to test them.

Each ``<job>.sql`` file states what the job of the same name returns, written
over the raw tables registered as views under their table names.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def available() -> list[str]:
    """Names of the jobs that have a SQL formulation."""
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def text(name: str) -> str:
    """The SQL text for job ``name``."""
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")
