"""Reference SQL: each file states in plain SQL what one query returns.

The files are written for DuckDB over the input tables registered as views
under their own names.  They use joins and correlated subqueries rather
than the library's aggregation plan, so the tests that compare them with
the Spark jobs check the semantics, not a copy of the implementation.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql() -> dict[str, str]:
    """Map query name -> SQL text for every ``.sql`` file in this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
