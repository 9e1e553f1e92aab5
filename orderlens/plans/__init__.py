"""Report plans: functions from the shop tables to lazy DataFrames.

Most reports have a DuckDB statement beside their code (``<report>.sql``)
stating the same result in plain SQL over the stored tables; the test suite
compares each report with it.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The SQL text stored beside the plans as ``<name>.sql``."""
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all reports with a stored SQL statement."""
    return sorted(
        p.name[: -len(".sql")] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql")
    )
