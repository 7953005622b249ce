"""Reference SQL (DuckDB dialect) stating what several jobs return.

``current_tables.sql`` defines the cleaned current receipts and opens as
common table expressions over the raw tables ``receipt_events`` and
``open_events``; each ``<job>.sql`` is a query over those expressions.  Tests
run the SQL in DuckDB and compare it with the Spark job on the same tables.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent
_PREFIX = "current_tables.sql"


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.name != _PREFIX)


def reference_sql(name: str) -> str:
    """Full statement for a job: the shared table expressions followed by its query."""
    return (_HERE / _PREFIX).read_text() + (_HERE / f"{name}.sql").read_text()
