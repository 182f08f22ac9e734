"""A full build that checks each table once it is written, and builds nothing on a table that fails."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeloom import schemas
from lakeloom.operators.quality import run_checks
from lakeloom.plans import checks, gold
from lakeloom.plans.build import QualityGateFailed, run_concurrently
from lakeloom.plans.silver import MODELS, lookups_for, silver_quarantine_order_items, stage_all
from lakeloom.sources.store import TableStore

#: Published tables that each table is built from. Silver tables read raw data only.
READS: dict[str, tuple[str, ...]] = {
    **{name: () for name in MODELS},
    "silver_quarantine_order_items": ("silver_order_items",),
    "dim_date": ("silver_orders",),
    "dim_customer": ("silver_customers",),
    "dim_product": ("silver_products",),
    "fct_order_items": ("silver_order_items", "silver_orders", "silver_customers"),
    "fct_daily_sales": ("fct_order_items",),
}
PASSED, FAILED, SKIPPED = "passed", "failed", "skipped"


@dataclass
class GatedBuild:
    """Status and number of failed checks of every table."""

    status: dict[str, str] = field(default_factory=dict)
    failed_checks: dict[str, int] = field(default_factory=dict)

    @property
    def passed(self) -> bool:
        return FAILED not in self.status.values()

    def require_passed(self) -> GatedBuild:
        if not self.passed:
            raise QualityGateFailed(f"failed tables: {', '.join(t for t, s in self.status.items() if s == FAILED)}")
        return self

    def report(self, spark: SparkSession) -> DataFrame:
        rows = [(t, self.status[t], self.failed_checks[t]) for t in schemas.PUBLISHED]
        return spark.createDataFrame(rows, "table_name string, status string, failed_checks bigint")


def _builders(bronze: Mapping[str, DataFrame], calendar: gold.Calendar | None) -> dict[str, Callable[..., DataFrame]]:
    staged = stage_all(bronze)
    silver = {name: lambda m=m: m.build(staged[m.source], **lookups_for(m, staged)) for name, m in MODELS.items()}
    return silver | {
        "silver_quarantine_order_items": silver_quarantine_order_items,
        "dim_date": lambda orders: gold.dim_date(orders, calendar),
        "dim_customer": gold.dim_customer,
        "dim_product": gold.dim_product,
        "fct_order_items": gold.fct_order_items,
        "fct_daily_sales": gold.fct_daily_sales,
    }


def build_gated(
    spark: SparkSession, bronze: Mapping[str, DataFrame], store: TableStore, *, as_of: dt.datetime = checks.DEFAULT_AS_OF,
    calendar: gold.Calendar | None = None, must_pass: bool = True,
) -> GatedBuild:
    """Build all published tables in waves, each made of the tables whose inputs are decided.

    A failed table stays written, for inspection; what reads it, directly or not, is skipped. The outcome is noted in the
    store as ``last_build``. With ``must_pass`` a failure raises ``QualityGateFailed`` after every table is decided.
    """
    result, builders = GatedBuild(), _builders(bronze, calendar)
    parents = {(child, column): parent for child, column, parent, _ in checks.RELATIONSHIPS}
    written: dict[str, DataFrame] = {}

    def write(name: str) -> None:
        written[name] = store.publish(name, builders[name](*(written[r] for r in READS[name])))[0]

    while wave := [t for t in READS if t not in result.status and all(r in result.status for r in READS[t])]:
        ready = [t for t in wave if all(result.status[r] == PASSED for r in READS[t])]
        run_concurrently([lambda t=t: write(t) for t in ready])
        # Checks that compare with a skipped table are left out.
        due = [c for c in checks.suite(as_of) if c.model in ready and parents.get((c.model, c.column_name) if c.test == "relationships" else None, c.model) in written]
        failures = Counter(r["model"] for r in run_checks(spark, written, due).collect() if not r["passed"]) if due else Counter()
        for t in wave:
            result.failed_checks[t] = failures[t]
            result.status[t] = SKIPPED if t not in ready else FAILED if failures[t] else PASSED
    store.note("last_build", {"passed": result.passed, "tables": result.status})
    return result.require_passed() if must_pass else result
