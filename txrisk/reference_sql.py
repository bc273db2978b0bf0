"""Reference SQL for DuckDB, one file per query beside the code that computes it.

Each ``<query>.sql`` states what the query returns over the input tables
registered as views under their own names, with each re-delivered movement
counted once. The test suite runs it in DuckDB and compares the Spark result
with it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Map query name to its reference SQL text."""
    out: dict[str, str] = {}
    for path in sorted(_ROOT.glob("*/*.sql")):
        out[path.stem] = path.read_text()
    return out
