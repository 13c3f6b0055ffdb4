"""Reference SQL (DuckDB dialect) stating what several reports return.

Each ``<report>.sql`` file beside this module is a single query over the
corpus tables registered as views under their table names.  The test suite
runs them with DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def oracle_queries() -> dict[str, str]:
    """Report name -> SQL text, for every ``.sql`` file of this folder."""
    return {p.stem: p.read_text() for p in sorted(_HERE.glob("*.sql"))}
