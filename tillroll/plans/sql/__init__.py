"""Reference SQL for the reports, one file per report, for cross-checking.

Each ``<report>.sql`` states in plain SQL (DuckDB dialect, over views named
after the delivered tables) what the Spark report of the same name returns.
Tests run both and compare.  Row order is not part of the statement.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The reference SQL of report ``name``."""
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def available() -> list[str]:
    """Names of the reports that have reference SQL."""
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))
