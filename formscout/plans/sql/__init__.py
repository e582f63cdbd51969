"""Independent DuckDB statements of what some jobs return, used to test them.

Each ``<name>.sql`` file is a query over the input tables registered as views under
their own names (``unit_state``, ``responses`` ...). It states the result of the job
of the same name in plain SQL, written independently of the Spark code.
"""

from __future__ import annotations

from importlib import resources


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir() if p.name.endswith(".sql"))


def load_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
