"""Reference SQL for the jobs: plain DuckDB-compatible SELECTs over the source tables.

Each ``<name>.sql`` beside this module states independently what the job of the same
name returns, over views named after the source tables. The test-suite runs both and
compares the results.
"""

from __future__ import annotations

from importlib import resources


def reference_sql(name: str) -> str:
    """The text of ``<name>.sql`` in this package."""
    return resources.files("quayside.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_names() -> list[str]:
    """Names of all reference queries in this package."""
    return sorted(p.name[:-4] for p in resources.files("quayside.plans").iterdir() if p.name.endswith(".sql"))
