"""Reference SQL (DuckDB dialect) stating what each query returns.

One file per query, named after it, over the bank tables registered as views
under their own names.  Tests compare each query with its SQL.
"""

from __future__ import annotations

from importlib import resources


def reference_sql() -> dict[str, str]:
    """Query name -> SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in sorted(resources.files(__name__).iterdir(), key=lambda p: p.name):
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = entry.read_text()
    return out
