"""Reusable DataFrame operators: relations, ranking, integrity checks, generators.

The integrity checks have DuckDB statements beside their code
(``<check>.sql``); the test suite compares each check with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored beside the operators as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()
