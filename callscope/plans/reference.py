"""Reference SQL (DuckDB dialect) stating what a query returns, for cross-checking.

Each ``sql/<query>.sql`` file is the query's result written against the input
tables (registered as views under their table names); ``sql/_models.sql``
holds the shared raw, typed, staged, session and cleaned-call definitions.
"""

from __future__ import annotations

from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


@cache
def _models() -> str:
    return (SQL_DIR / "_models.sql").read_text()


def available() -> list[str]:
    """Query names that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql") if not p.stem.startswith("_"))


def with_models(body: str) -> str:
    """Prefix a SQL body with the shared model definitions (merging a leading WITH)."""
    body = body.strip()
    if body.upper().startswith("WITH "):
        return f"WITH {_models()},\n{body[5:]}"
    return f"WITH {_models()}\n{body}"


def reference_sql(name: str) -> str | None:
    """The complete reference SQL for query ``name``, or None when there is none."""
    path = SQL_DIR / f"{name}.sql"
    if not path.exists():
        return None
    return with_models(path.read_text())
