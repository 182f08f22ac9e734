"""DuckDB reference SQL for the queries, used to test the Spark jobs.

Each file in ``jobs/sql`` is one SELECT over the raw tables (``bronze_*``)
and over other tables defined by files beside it. ``reference_sql`` turns a
file into a standalone statement by prefixing the files it refers to as
common table expressions, dependencies first.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

SQL_DIR = Path(__file__).parent / "jobs" / "sql"


@cache
def _bodies() -> dict[str, str]:
    return {p.stem: p.read_text().strip().rstrip(";") for p in sorted(SQL_DIR.glob("*.sql"))}


def _refs(body: str, names: set[str]) -> list[str]:
    found = []
    for name in names:
        if re.search(rf"\b{re.escape(name)}\b", body):
            found.append(name)
    return sorted(found)


def statement(name: str) -> str:
    """The standalone SQL computing ``name``."""
    bodies = _bodies()
    order: list[str] = []
    seen: set[str] = set()

    def visit(n: str) -> None:
        if n in seen:
            return
        seen.add(n)
        for dep in _refs(bodies[n], set(bodies) - {n}):
            visit(dep)
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{bodies[n]}\n)" for n in order if n != name]
    if not ctes:
        return bodies[name]
    return "WITH " + ",\n".join(ctes) + "\n" + bodies[name]


# Files that exist only as building blocks of other statements.
_HELPERS = {
    "orders_silver_before_cutoff",
    "orders_arrived_after_target",
    "orders_batch_latest",
    "slice_orders",
    "slice_order_items",
    "slice_customers",
    "slice_products",
    "slice_sellers",
}


def reference_sql() -> dict[str, str]:
    """Query name -> standalone DuckDB SQL, for every query that has reference SQL."""
    return {n: statement(n) for n in _bodies() if n not in _HELPERS and not n.startswith("stg_") or n == "stg_products"}
