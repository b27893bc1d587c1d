"""Reference SQL of the queries whose result SQL can state exactly.

Each ``<query>.sql`` computes the query's result over views named after the
tables (country, series, indicators, ...), written for DuckDB. The tests run
each statement beside the Spark job and compare the rows.
"""

from __future__ import annotations

from importlib import resources


def sql_names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__name__).iterdir()
                  if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()
