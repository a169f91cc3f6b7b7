"""Reference SQL for the queries, written for DuckDB.

Each ``<query>.sql`` file beside a query's module (here and in
``reelstats.streaming``) states in plain SQL what the query of that name
returns, over the input tables registered as views under their own names.
The tests run both and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Query name to its reference SQL."""
    found = {}
    for package in ("reelstats.plans", "reelstats.streaming"):
        for entry in resources.files(package).iterdir():
            if entry.name.endswith(".sql"):
                found[entry.name[:-4]] = entry.read_text(encoding="utf-8")
    return found
