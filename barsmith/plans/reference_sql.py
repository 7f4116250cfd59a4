"""Reference SQL for the jobs, one file per job under ``sql/``.

Each file states in plain SQL what its job returns, over views named after
the stored tables. Tests run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()
