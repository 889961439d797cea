"""Reference SQL for the queries, written for DuckDB over the same tables.

`catalogue_chain.sql` defines the cleaning chain as common table expressions;
each query file continues that WITH clause and ends in its final SELECT.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def reference_sql(name: str) -> str:
    """Full reference SQL of query `name`, the catalogue chain included when it needs it."""
    body = (_HERE / f"{name}.sql").read_text()
    if body.lstrip().startswith("-- standalone"):
        return body
    return (_HERE / "catalogue_chain.sql").read_text() + body


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql") if p.stem != "catalogue_chain")
