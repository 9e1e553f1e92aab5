"""Structured Streaming jobs: the status feed and incremental loads.

Each streaming job has a DuckDB statement beside its code (``<job>.sql``)
stating its final result over the whole input; the tests compare them.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored beside the streaming jobs as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
