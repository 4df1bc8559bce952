"""SQL that states some job results independently, over the raw feeds registered as views.

Each ``<job>.sql`` file beside this module describes the result of the job of that name;
the tests run it with DuckDB next to the Spark job and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Job name to SQL text, for every statement in this package."""
    out = {}
    for entry in resources.files("staffline.plans").iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[:-4]] = entry.read_text()
    return out
