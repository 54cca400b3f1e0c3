"""DuckDB SQL stating what each job returns, used to test the Spark plans.

Each ``<job>.sql`` file is a query over views named like the tables; it is
an independent statement of the job's result, not the way the job runs.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text(encoding="utf-8")


def all_sql() -> dict[str, str]:
    return {n: load(n) for n in names()}
