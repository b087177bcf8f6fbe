"""Reference SQL (DuckDB dialect) stating what a query returns, for checking the Spark jobs.

Each ``sql/<query>.sql`` file computes the result of the job of the same name
from the stored and landed tables, registered as views under their table
names. The files use plain SQL and share no code with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources


def names() -> list[str]:
    """Names of the queries that have a reference SQL file."""
    files = resources.files("plazalytics.plans.sql").iterdir()
    return sorted(f.name[:-4] for f in files if f.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The reference SQL text for query ``name``."""
    return resources.files("plazalytics.plans.sql").joinpath(f"{name}.sql").read_text()
