"""Reference SQL for DuckDB, one ``<query name>.sql`` file beside each query's module.

Each file states a query's result over the landing-zone tables registered as
views under their own names; the tests compare the Spark plans with it.
"""

from __future__ import annotations

from pathlib import Path

_ROOT = Path(__file__).resolve().parent


def reference_sql() -> dict[str, str]:
    """Query name to DuckDB SQL text, for every ``.sql`` file in the package."""
    return {p.stem: p.read_text(encoding="utf-8") for p in sorted(_ROOT.rglob("*.sql"))}
