"""Full and incremental builds of the silver and gold tables, gated by the quality suite.

Full refresh: every published table is recomputed from all raw history and
replaces its previous version. Incremental: each silver table reads only the
raw rows that arrived after its own stored greatest ``_ingested_at`` and
merges them by key, the newer version winning; the item fact is maintained
from changes on lines, orders or buyers; the small derived tables are
rebuilt. Both give the same tables, because ranking always sees the stored
row and the new rows of a key together.
"""

from __future__ import annotations

import datetime as dt
import threading
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.operators.dedup import EPOCH_WATERMARK, FEW_KEYS, new_arrivals, split_by_keys
from lakeloom.plans import checks, gold, silver
from lakeloom.plans.staging import stage
from lakeloom.plans.silver import MODELS, lookups_for, silver_quarantine_order_items, stage_all
from lakeloom.sources.runlog import RunLog, utcnow
from lakeloom.sources.store import TableStore

# Independent tables are written by concurrent Spark jobs from this many driver threads.
PARALLEL_WRITES = 6
FACT_INPUTS = ("silver_order_items", "silver_orders", "silver_customers")
#: Up to which arrival instant the stored fact has taken each of its inputs.
FACT_MARKS = "fct_order_items_inputs"


class QualityGateFailed(RuntimeError):
    """Raised by ``BuildResult.require_passed`` when an included check failed."""


@dataclass
class BuildResult:
    tables: dict[str, DataFrame] = field(default_factory=dict)
    rows: dict[str, int] = field(default_factory=dict)
    gate_rows: list = field(default_factory=list)
    log: RunLog | None = None

    @property
    def passed(self) -> bool:
        return all(r["passed"] for r in self.gate_rows)

    def failed_checks(self) -> list:
        return [r for r in self.gate_rows if not r["passed"]]

    def require_passed(self) -> BuildResult:
        if not self.passed:
            names = ", ".join(f"{r['model']}.{r['test']}({r['column_name']})" for r in self.failed_checks())
            raise QualityGateFailed(f"quality gate failed: {names}")
        return self

    def counts(self, spark: SparkSession) -> DataFrame:
        """One row per published table with its row count."""
        return spark.createDataFrame(
            [(name, self.rows[name]) for name in schemas.PUBLISHED if name in self.rows],
            "table_name string, rows bigint",
        )


_RESULT_LOCK = threading.Lock()


def _publish(store: TableStore, result: BuildResult, name: str, df: DataFrame, log: RunLog, layer: str) -> DataFrame:
    started = utcnow()
    written, rows = store.publish(name, df)
    with _RESULT_LOCK:
        log.add(layer, name, name, None, rows, started, utcnow())
        result.tables[name] = written
        if rows is not None:
            result.rows[name] = rows
    return written


_POOL: ThreadPoolExecutor | None = None


def run_concurrently(tasks: list[Callable[[], object]]) -> None:
    """Run independent table writes as concurrent Spark jobs; re-raise the first failure.

    The pool lives as long as the process: each driver thread holds its own
    gateway connection, which is costly to open and close per build.
    """
    global _POOL
    if len(tasks) <= 1:
        for task in tasks:
            task()
        return
    if _POOL is None:
        _POOL = ThreadPoolExecutor(max_workers=PARALLEL_WRITES, thread_name_prefix="lakeloom-write")
    for future in [_POOL.submit(task) for task in tasks]:
        future.result()


def publish_derived(store: TableStore, result: BuildResult, log: RunLog, fact: DataFrame | None = None, calendar: gold.Calendar | None = None) -> None:
    """Quarantine, dimensions and daily sales, rebuilt from the published silver tables and fact."""
    t = dict(result.tables)
    jobs = [
        ("silver_quarantine_order_items", silver_quarantine_order_items(t["silver_order_items"]), "silver"),
        ("dim_date", gold.dim_date(t["silver_orders"], calendar), "gold"),
        ("dim_customer", gold.dim_customer(t["silver_customers"]), "gold"),
        ("dim_product", gold.dim_product(t["silver_products"]), "gold"),
    ]
    tasks = [lambda n=n, df=df, layer=layer: _publish(store, result, n, df, log, layer) for n, df, layer in jobs]
    if fact is not None:
        tasks.append(lambda: _publish(store, result, "fct_order_items", fact, log, "gold"))
    run_concurrently(tasks)
    _publish(store, result, "fct_daily_sales", gold.fct_daily_sales(result.tables["fct_order_items"]), log, "gold")


def _gate(spark, result: BuildResult, gate: bool, exclude_tags, as_of, must_pass: bool) -> None:
    if gate:
        ordered = {n: result.tables[n] for n in schemas.PUBLISHED}
        result.gate_rows = checks.quality_gate(spark, ordered, exclude_tags, as_of).collect()
    if must_pass:
        result.require_passed()


def _mark_fact_inputs(store: TableStore, tables: Mapping[str, DataFrame]) -> None:
    """Record what the fact has taken. Written after the fact: a stop in between makes the next build repeat harmless work."""
    marks = [tables[n].agg(F.lit(n).alias("input"), F.max("_ingested_at").alias("arrived_until")) for n in FACT_INPUTS]
    store.publish(FACT_MARKS, marks[0].unionByName(marks[1]).unionByName(marks[2]))


def build_full_refresh(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    store: TableStore,
    *,
    gate: bool = True,
    exclude_tags: Iterable[str] = (),
    as_of: dt.datetime | None = None,
    run_log_path: str | None = None,
    run_type: str = "full",
    must_pass: bool = True,
    calendar: gold.Calendar | None = None,
) -> BuildResult:
    """Recompute every published table from all raw rows; never alters the raw tables.

    With ``gate``, failed checks raise ``QualityGateFailed`` once the tables are written, unless ``must_pass`` is off.
    """
    log = RunLog(run_type=run_type)
    result = BuildResult(log=log)
    staged = stage_all(bronze)
    run_concurrently(
        [
            lambda name=name, m=m: _publish(
                store, result, name, m.build(staged[m.source], **lookups_for(m, staged)), log, "silver"
            )
            for name, m in MODELS.items()
        ]
    )
    t = result.tables
    fact = gold.fct_order_items(t["silver_order_items"], t["silver_orders"], t["silver_customers"])
    publish_derived(store, result, log, fact, calendar)
    _mark_fact_inputs(store, result.tables)
    if run_log_path:
        log.append_to(spark, run_log_path)
    _gate(spark, result, gate, exclude_tags, as_of or utcnow(), must_pass)
    return result


def arrival_prefilter(raw: DataFrame, watermark: dt.datetime) -> DataFrame:
    """Cheap filter on the raw ISO text that Parquet can push down and use to skip row groups.

    ISO text starts with its local date and offsets stay within a day, so a
    row arriving after ``watermark`` never has a date before the day
    preceding it. The exact instant comparison follows after parsing.
    """
    day_before = (watermark - dt.timedelta(days=1)).strftime("%Y-%m-%d")
    return raw.where(F.col("_ingested_at") >= F.lit(day_before))


def stored_watermark(stored: DataFrame | None) -> dt.datetime | None:
    """Greatest ``_ingested_at`` of a stored table; None when it does not exist yet."""
    if stored is None:
        return None
    value = stored.agg(F.max("_ingested_at").alias("w")).collect()[0]["w"]
    return value if value is not None else dt.datetime.fromisoformat(EPOCH_WATERMARK)


def staged_arrivals(table: str, raw: DataFrame, watermark: dt.datetime | None) -> DataFrame:
    """Typed raw rows of ``table`` that arrived strictly after ``watermark`` (all rows when None)."""
    if watermark is None:
        return stage(table)(raw)
    return new_arrivals(stage(table)(arrival_prefilter(raw, watermark)), watermark.isoformat(sep=" "))


def changed_orders(items_new: DataFrame, orders_new: DataFrame, customers_new: DataFrame, silver_orders: DataFrame, few: bool = False) -> DataFrame:
    """Order ids, some repeated, whose fact rows may change: new lines, new order versions, or a new buyer record.

    ``few`` is about ``customers_new``. Repeats stay, as removing them would deal a few ids over all shuffle partitions.
    """
    via_buyer = split_by_keys(silver_orders.select("order_id", "customer_id"), customers_new, ["customer_id"], few)[0].select("order_id")
    return (
        items_new.select("order_id")
        .unionByName(orders_new.select("order_id"))
        .unionByName(via_buyer)
        .where(F.col("order_id").isNotNull())
    )


def fct_order_items_incremental(
    fact: DataFrame,
    changed: DataFrame,
    silver_items: DataFrame,
    silver_orders: DataFrame,
    silver_customers: DataFrame,
    few: bool = False,
) -> DataFrame:
    """Delete the fact rows of changed orders and insert those orders' rows that are still valid.

    With ``few`` changed orders, as in ``split_by_keys``, only their own rows are shuffled.
    """
    keep = split_by_keys(fact, changed, ["order_id"], few)[1]
    items = split_by_keys(silver_items, changed, ["order_id"], few)[0]
    orders = split_by_keys(silver_orders, changed, ["order_id"], few)[0]
    buyers = split_by_keys(silver_customers, orders, ["customer_id"], few)[0]
    fresh = gold.fct_order_items(items, orders, buyers)
    return keep.unionByName(fresh.select(*fact.columns))


def build_incremental(
    spark: SparkSession,
    bronze: Mapping[str, DataFrame],
    store: TableStore,
    *,
    gate: bool = True,
    exclude_tags: Iterable[str] = (),
    as_of: dt.datetime | None = None,
    run_log_path: str | None = None,
    run_type: str = "incremental",
    must_pass: bool = True,
    calendar: gold.Calendar | None = None,
    watermarks: Mapping[str, dt.datetime | None] | None = None,
    only: set[str] | None = None,
    derived: bool = True,
    arrived: Mapping[str, int] | None = None,
) -> BuildResult:
    """Merge newly arrived raw rows into the stored tables.

    ``watermarks`` may give a silver table's arrival watermark directly (a
    caller replaying runs knows them), or None if all given rows are new;
    otherwise it is read from the stored table. ``only`` limits the merge to the named silver tables, the others
    being known unchanged. With ``derived=False`` only the silver tables and
    the fact are maintained. ``arrived`` may give the number of rows after the
    watermark by raw table, which saves counting them.
    """
    log = RunLog(run_type=run_type)
    result = BuildResult(log=log)
    staged = {"category_translation": stage("category_translation")(bronze["category_translation"])}
    batches: dict[str, DataFrame] = {}
    tasks: list[Callable[[], object]] = []

    def count(source: str, rows: DataFrame) -> int:
        return rows.count() if arrived is None else arrived.get(source, 0)

    for name, m in MODELS.items():
        stored = store.read(name)
        if only is not None and name not in only and stored is not None:
            result.tables[name] = stored
            batches[m.source] = stored.where(F.lit(False))
            continue
        if watermarks is not None and name in watermarks:
            mark = watermarks[name]
        else:
            mark = stored_watermark(stored)
        arrivals = staged_arrivals(m.source, bronze[m.source], mark if stored is not None else None)
        batches[m.source] = arrivals
        lookups = lookups_for(m, staged)
        if stored is None:
            tasks.append(lambda name=name, m=m, a=arrivals, lk=lookups: _publish(store, result, name, m.build(a, **lk), log, "silver"))
            continue

        def merge_one(name=name, m=m, a=arrivals, lk=lookups, stored=stored):
            candidates = m.candidates(a, **lk)
            rows = count(m.source, candidates)
            if rows == 0:
                with _RESULT_LOCK:
                    result.tables[name] = stored
                return
            _publish(store, result, name, m.merge(stored, candidates, rows <= FEW_KEYS), log, "silver")

        tasks.append(merge_one)
    run_concurrently(tasks)

    t = result.tables
    fact = store.read("fct_order_items")
    marks = store.read(FACT_MARKS) if watermarks is None else None
    changed = None
    if only is not None and not set(FACT_INPUTS).intersection(only) and fact is not None:
        new_fact = None
    elif fact is None or (marks is None and watermarks is None):
        new_fact = gold.fct_order_items(t["silver_order_items"], t["silver_orders"], t["silver_customers"])
    else:
        if watermarks is None:
            # The fact's own marks: silver may have taken rows that a stopped run never brought to the fact.
            taken = {r["input"]: r["arrived_until"] for r in marks.collect()}
            batches = {MODELS[n].source: staged_arrivals(MODELS[n].source, bronze[MODELS[n].source], taken[n]) for n in FACT_INPUTS}
        few = (batches["customers"].count() if watermarks is None else count("customers", batches["customers"])) <= FEW_KEYS
        changed = changed_orders(batches["order_items"], batches["orders"], batches["customers"], t["silver_orders"], few).persist()
        orders = changed.count()
        new_fact = None if orders == 0 else fct_order_items_incremental(
            fact, changed, t["silver_order_items"], t["silver_orders"], t["silver_customers"], orders <= FEW_KEYS
        )
    if new_fact is None:
        result.tables["fct_order_items"] = fact
    if derived:
        publish_derived(store, result, log, new_fact, calendar)
    elif new_fact is not None:
        _publish(store, result, "fct_order_items", new_fact, log, "gold")
    if changed is not None:
        changed.unpersist()
    if new_fact is not None and watermarks is None:
        _mark_fact_inputs(store, t)
    if run_log_path:
        log.append_to(spark, run_log_path)
    _gate(spark, result, gate and derived, exclude_tags, as_of or utcnow(), must_pass)
    return result


def read_published(store: TableStore, names: Iterable[str] = schemas.PUBLISHED) -> dict[str, DataFrame | None]:
    """The current version of each published table (None where missing)."""
    return {n: store.read(n) for n in names}


def build_tables(bronze: Mapping[str, DataFrame], calendar: gold.Calendar | None = None) -> dict[str, DataFrame]:
    """All 14 published tables as lazy DataFrames, without writing anything."""
    tables = dict(silver.build_silver(bronze))
    tables["silver_quarantine_order_items"] = silver_quarantine_order_items(tables["silver_order_items"])
    tables.update(gold.build_gold(tables, calendar))
    return {n: tables[n] for n in schemas.PUBLISHED}
