"""Reference SQL, one file per query, stating in plain SQL what a query returns.

The files run on DuckDB over the same tables registered as views under their
names; the test suite compares each query's DataFrame with its file.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent

# Helper statements that are not queries of their own.
_HELPERS = {"resolved_user_pages"}


def reference_sql() -> dict[str, str]:
    """Query name to its reference SQL text."""
    return {
        p.stem: p.read_text()
        for p in sorted(_HERE.glob("*.sql"))
        if p.stem not in _HELPERS
    }
