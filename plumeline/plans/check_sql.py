"""DuckDB statements that state what some jobs return, kept beside the jobs.

Each ``sql/<name>.sql`` file (beside the batch jobs here, and beside the
streaming jobs in ``plumeline/streaming/sql``) computes the same rows as the
job of that name, over the raw tables registered as views under their own
names (``inms``, ``master_plan``, ``cda``). They serve as independent checks
of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIRS = [
    Path(__file__).with_name("sql"),
    Path(__file__).resolve().parent.parent / "streaming" / "sql",
]


def _paths() -> dict[str, Path]:
    return {p.stem: p for d in SQL_DIRS for p in d.glob("*.sql")}


def names() -> list[str]:
    return sorted(_paths())


def load(name: str) -> str:
    return _paths()[name].read_text()
