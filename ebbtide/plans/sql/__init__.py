"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file is named for the job it describes and reads the tables as views named
after them. The test suite compares the Spark jobs with these statements.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
