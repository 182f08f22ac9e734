"""Jobs that run builds over the raw tables under ``root`` and report what they published.

Builds write their tables to a fresh folder under the session's checkpoint
folder. Jobs that start from an earlier state take the raw tables as they
stood at an instant (``arrived_by``): raw tables are append-only, so the
rows stamped at or before it are exactly what had arrived.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.functions.columns import utc_instant
from lakeloom.jobs.models import CALENDAR
from lakeloom.operators.dedup import upsert
from lakeloom.operators.compare import diff_by_key
from lakeloom.plans import build, checks, gold, history, reports, silver, staging, upkeep
from lakeloom.plans import gated_build as gated
from lakeloom.plans.silver import MODELS
from lakeloom.session import scratch_dir
from lakeloom.sources.bronze import RUN, bronze_path, open_raw_tables, read_all_bronze, read_arrival_runs, read_bronze, write_by_arrival
from lakeloom.sources.csv import export_csv, seed_path
from lakeloom.sources.dated_store import DATED_TABLES, DatedStore
from lakeloom.sources.runlog import RunLog
from lakeloom.sources.store import TableStore

# The instant the earlier state is taken at by the incremental jobs.
START_CUTOFF = dt.datetime(2018, 8, 1, 0, 0, 0)


def arrived_by(raw: DataFrame, instant: dt.datetime) -> DataFrame:
    """Raw rows stamped at or before ``instant``: the table as it stood then."""
    return raw.where(utc_instant("_ingested_at") <= F.lit(instant).cast("timestamp_ntz"))


def arrived_after(raw: DataFrame, instant: dt.datetime) -> DataFrame:
    return raw.where(utc_instant("_ingested_at") > F.lit(instant).cast("timestamp_ntz"))


def _store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_dir(spark, label))


def build_full_refresh(spark: SparkSession, root: str) -> DataFrame:
    store = _store(spark, "full-refresh")
    result = build.build_full_refresh(
        spark, read_all_bronze(spark, root), store, as_of=checks.DEFAULT_AS_OF, must_pass=False, calendar=CALENDAR, run_log_path=f"{store.root}/run_log"
    )
    return result.counts(spark)


def build_incremental(spark: SparkSession, root: str) -> DataFrame:
    bronze = read_all_bronze(spark, root)
    store = _store(spark, "incremental")
    early = {t: arrived_by(df, START_CUTOFF) for t, df in bronze.items()}
    build.build_full_refresh(spark, early, store, as_of=checks.DEFAULT_AS_OF, must_pass=False, calendar=CALENDAR)
    result = build.build_incremental(spark, bronze, store, as_of=checks.DEFAULT_AS_OF, must_pass=False, calendar=CALENDAR)
    counts = {n: (result.rows.get(n) if n in result.rows else None) for n in schemas.PUBLISHED}
    missing = [n for n, v in counts.items() if v is None]
    for n in missing:
        counts[n] = result.tables[n].count()
    return spark.createDataFrame([(n, counts[n]) for n in schemas.PUBLISHED], "table_name string, rows bigint")


def fct_order_items_incremental(spark: SparkSession, root: str) -> DataFrame:
    bronze = read_all_bronze(spark, root)
    store = _store(spark, "fact-incremental")
    early = {t: arrived_by(df, START_CUTOFF) for t, df in bronze.items()}
    build.build_full_refresh(spark, early, store, gate=False)
    result = build.build_incremental(spark, bronze, store, gate=False, derived=False)
    return result.tables["fct_order_items"]


def _early_silver_orders(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    raw = read_bronze(spark, root, "orders")
    target = silver.silver_orders(arrived_by(raw, START_CUTOFF))
    return raw, target


def new_arrivals(spark: SparkSession, root: str) -> DataFrame:
    raw, target = _early_silver_orders(spark, root)
    mark = build.stored_watermark(target)
    return arrived_after(raw, mark)


def upsert_by_key(spark: SparkSession, root: str) -> DataFrame:
    raw, target = _early_silver_orders(spark, root)
    batch = silver.silver_orders(arrived_after(raw, build.stored_watermark(target)))
    return upsert(target, batch, ["order_id"])


def apply_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    raw, target = _early_silver_orders(spark, root)
    model = MODELS["silver_orders"]
    batch = model.candidates(staging.stg_orders(arrived_after(raw, build.stored_watermark(target))))
    return model.merge(target, batch)


def incremental_partition_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """Which days of each dated table an incremental build rewrote, and how many rows they hold afterwards."""
    bronze = {t: read_bronze(spark, root, t) for t in schemas.DAILY_TABLES}
    store = DatedStore(spark, scratch_dir(spark, "dated"), "day")
    early = {t: arrived_by(df, START_CUTOFF) for t, df in bronze.items()}
    models = [MODELS[n] for n in DATED_TABLES if n in MODELS]
    build.run_concurrently([lambda m=m: store.publish(m.name, m.build(staging.stage(m.source)(early[m.source]))) for m in models])
    store.publish("fct_order_items", gold.fct_order_items(*(store.read(n) for n in build.FACT_INPUTS)))
    upkeep.set_marks(store, upkeep.latest_arrivals(early))
    before = {n: set(store.parts(n)) for n in DATED_TABLES}
    rewritten = upkeep.apply_new_raw_rows(spark, store, bronze, derived=False).parts
    days = [(n, p, p in rewritten.get(n, ())) for n in DATED_TABLES for p in sorted(before[n] | set(store.parts(n)))]
    counts = [store.read(n).groupBy("order_date").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(n).alias("table_name"), store.part().alias("part"), "rows") for n in DATED_TABLES]
    found = spark.createDataFrame(days, "table_name string, part string, rewritten boolean").join(reduce(DataFrame.unionByName, counts), ["table_name", "part"], "left")
    return found.select("table_name", F.try_to_date("part").alias("order_date"), F.coalesce("rows", F.lit(0)).alias("rows"), "rewritten")


def restated_sales_days(spark: SparkSession, root: str) -> DataFrame:
    """Sales days whose figures changed through rows that arrived after the earlier state."""
    bronze = {t: read_bronze(spark, root, t) for t in ("order_items", "orders", "customers")}

    def daily_sales(raw: Mapping[str, DataFrame]) -> DataFrame:
        fact = gold.fct_order_items(silver.silver_order_items(raw["order_items"]), silver.silver_orders(raw["orders"]), silver.silver_customers(raw["customers"]))
        return gold.fct_daily_sales(fact)

    return reports.restated_sales_days(daily_sales({t: arrived_by(df, START_CUTOFF) for t, df in bronze.items()}), daily_sales(bronze))


def gated_build(spark: SparkSession, root: str) -> DataFrame:
    """Status of every table of a build that stops below failing tables."""
    store = _store(spark, "gated")
    return gated.build_gated(spark, read_all_bronze(spark, root), store, calendar=CALENDAR, must_pass=False).report(spark)


def order_status_history(spark: SparkSession, root: str) -> DataFrame:
    """From when to when each order was published with which status."""
    return history.order_status_history(read_bronze(spark, root, "orders"))


def build_from_each_source(spark: SparkSession, root: str) -> DataFrame:
    """Gold totals built from files, catalog tables and seed files that hold the same rows."""
    seeds, prefix, totals = scratch_dir(spark, "all-seeds"), f"raw_{uuid.uuid4().hex}_", []
    names = {t: f"{prefix}{schemas.bronze_name(t)}" for t in schemas.ALL_TABLES}
    for t, df in read_all_bronze(spark, root).items():
        export_csv(df, seed_path(seeds, t))
        spark.catalog.createTable(names[t], path=bronze_path(root, t), source="parquet")
    try:
        for kind, place in (("files", root), ("catalog", prefix), ("seeds", seeds)):
            t = build.build_tables(open_raw_tables(spark, kind, place), CALENDAR)
            totals.append((kind, *reports.gold_totals(t["fct_order_items"], t["dim_customer"], t["fct_daily_sales"]).first()))
    finally:
        for name in names.values():  # entries made above; the files stay
            spark.sql(f"DROP TABLE {name}")
    return spark.createDataFrame(totals, "source_kind string, item_count bigint, customer_count bigint, sales_days bigint, revenue double")


# Columns compared for each published table; the geolocation pick is open, so only its clocks count.
def _compared_columns(name: str, df: DataFrame) -> list[str]:
    key = schemas.PUBLISHED_KEYS[name][0]
    if name == "silver_geolocation":
        return ["updated_at", "_ingested_at"]
    return [c for c in df.columns if c != key]


def replay_increments(spark: SparkSession, bronze: Mapping[str, DataFrame], store: TableStore) -> dict[str, DataFrame]:
    """Apply the incremental build once per distinct arrival instant, oldest first.

    The raw rows are first laid out by load run, so each step opens only the
    rows that arrived in it. The runs and their row counts (their number does
    not grow with the data) are collected to plan the loop; each step merges
    only the tables that received rows.
    """
    place, runs = scratch_dir(spark, "replay-runs"), {}
    build.run_concurrently([lambda t=t, df=df: write_by_arrival(df, f"{place}/{t}") for t, df in bronze.items()])
    for t in bronze:
        runs[t] = read_arrival_runs(spark, f"{place}/{t}", t)
    counts = [df.groupBy(RUN).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(t).alias("table"), RUN, "rows") for t, df in runs.items()]
    arrived: dict[str, dict[str, int]] = {}
    for r in reduce(DataFrame.unionByName, counts).where(F.col(RUN).isNotNull()).collect():
        arrived.setdefault(r[RUN], {})[r["table"]] = r["rows"]
    for run in sorted(arrived):  # names of runs sort like their instants
        marks = {name: None for name, m in MODELS.items() if m.source in arrived[run] or not store.exists(name)}
        new = {MODELS[name].source: runs[MODELS[name].source].where(F.col(RUN) == run).drop(RUN) for name in marks}
        new["category_translation"] = runs["category_translation"].where(F.col(RUN) <= run).drop(RUN)
        build.build_incremental(spark, new, store, gate=False, derived=False, watermarks=marks, only=set(marks), arrived=arrived[run])
    result = build.BuildResult(log=None)
    for name in [*MODELS, "fct_order_items"]:
        result.tables[name] = store.read(name)
    build.publish_derived(store, result, RunLog(run_type="incremental"))
    return build.read_published(store)


def incremental_equals_rebuild(spark: SparkSession, root: str) -> DataFrame:
    bronze = read_all_bronze(spark, root)
    replayed = replay_increments(spark, bronze, _store(spark, "replay"))
    rebuilt = build.build_tables(bronze)
    parts = []
    for name in schemas.PUBLISHED:
        key = schemas.PUBLISHED_KEYS[name][0]
        inc = replayed[name]
        full = rebuilt[name].select(*inc.columns)
        diff = diff_by_key(inc, full, key, _compared_columns(name, inc))
        parts.append(diff.select(F.lit(name).alias("table_name"), "row_key", "side"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
