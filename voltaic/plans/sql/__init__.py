"""DuckDB SQL that states what each query returns, used to test the Spark jobs.

One ``<query>.sql`` file per query, over views named after the tables.
"""

from __future__ import annotations

from importlib import resources


def load(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def oracle_queries() -> dict[str, str]:
    return {p.name[:-4]: p.read_text() for p in resources.files(__name__).iterdir()
            if p.name.endswith(".sql")}
