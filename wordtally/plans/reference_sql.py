"""Reference SQL, in DuckDB's dialect, for the queries whose result SQL can state.

Each ``sql/<query>.sql`` file computes what the query of the same name in
``wordtally.plans.queries`` returns, over views named after the tables.  The
test-suite runs both and compares the rows.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    folder = resources.files("wordtally.plans").joinpath("sql")
    return sorted(p.name[:-4] for p in folder.iterdir() if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    return resources.files("wordtally.plans").joinpath("sql", f"{name}.sql").read_text()
