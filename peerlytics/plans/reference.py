"""Reference SQL for the plans, for checking them with an independent engine.

Each ``sql/<name>.sql`` file states what the query of the same name returns,
in plain SQL over the school tables registered as views under their own
names (the dialect is DuckDB's).  The queries favour clarity over speed:
correlated subqueries, full windows and cross products of small inputs are
fine there.  ``$name`` placeholders take parameters.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path
from string import Template

SQL_DIR = Path(__file__).with_name("sql")


def literal(value) -> str:
    """A SQL literal for a parameter value; a list becomes the rows of a VALUES list."""
    if isinstance(value, bool):
        return "TRUE" if value else "FALSE"
    if isinstance(value, (int, float)):
        return repr(value)
    if isinstance(value, dt.datetime):
        return f"TIMESTAMP '{value.isoformat(sep=' ')}'"
    if isinstance(value, dt.date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, (list, tuple)):
        return ", ".join(f"({literal(v)})" for v in value)
    text = str(value).replace("'", "''")
    return f"'{text}'"


def available() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def reference_sql(name: str, **params) -> str:
    """The reference SQL of query ``name`` with its parameters filled in."""
    template = Template((SQL_DIR / f"{name}.sql").read_text())
    return template.substitute({k: literal(v) for k, v in params.items()})
