"""What each exactly defined job returns, as DuckDB SQL over the tables.

``sql/shared/definitions.sql`` names the steps that most jobs start from, from
decoded records to the settled report; every other file is one job's query.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).resolve().parent / "sql"


def statement(query: str) -> str:
    """A query on the shared steps as a complete statement."""
    return f"{(SQL_DIR / 'shared' / 'definitions.sql').read_text()}SELECT * FROM (\n{query})"


def reference_sql() -> dict[str, str]:
    """The statement of each job, under the job's name."""
    return {p.stem: statement(p.read_text()) for p in sorted(SQL_DIR.glob("*.sql"))}
