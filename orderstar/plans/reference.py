"""Reference SQL for DuckDB, used to test the Spark jobs.

Each ``<name>.sql`` beside the plans holds the final part of one query and
continues the WITH clause of ``star_chain.sql``, which defines the line layers
and the star over the landed tables ``order_lines`` and ``landings``.
"""

from __future__ import annotations

from importlib import resources

CHAIN = "star_chain"


def _read(name: str) -> str:
    return resources.files("orderstar.plans").joinpath(f"{name}.sql").read_text(encoding="utf-8")


def reference_sql(name: str) -> str:
    """The full DuckDB statement for one query."""
    body = _read(name)
    if body.lstrip().upper().startswith("-- STANDALONE"):
        return body
    return _read(CHAIN) + "\n" + body


def reference_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    names = []
    for entry in resources.files("orderstar.plans").iterdir():
        if entry.name.endswith(".sql") and entry.name != f"{CHAIN}.sql":
            names.append(entry.name[: -len(".sql")])
    return sorted(names)
