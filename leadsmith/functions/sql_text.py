"""SQL text fragments for the reference queries kept beside each job.

The reference queries state a job's result in plain SQL over the stored
tables (views named after the tables); tests run them with DuckDB and
compare. These helpers spell the shared text rules once.
"""

from __future__ import annotations

from .text import MISSING_SENTINELS, PY_WHITESPACE

# Python's whitespace set as a SQL string expression.
WS_SQL = "(" + " || ".join(f"chr({ord(c)})" for c in PY_WHITESPACE) + ")"


def strip_sql(expr: str) -> str:
    """Null to '', then strip Python whitespace."""
    return f"trim(coalesce({expr}, ''), {WS_SQL})"


def norm_sql(expr: str) -> str:
    """Null and whole sentinel values to '', then strip."""
    sentinels = ", ".join(f"'{s}'" for s in MISSING_SENTINELS)
    return f"trim(CASE WHEN coalesce({expr}, '') IN ({sentinels}) THEN '' ELSE coalesce({expr}, '') END, {WS_SQL})"
