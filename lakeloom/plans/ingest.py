"""Loading landing folders into the append-only raw tables.

Increments follow arrival, never business time: a run picks the landing
folders after its cursor, stamps every row with the run instant, its source
file and its folder, appends once per table, and only then moves the
cursor. A crash before the cursor moves reloads the folder on the next run;
the duplicate rows carry a later arrival stamp and deduplication by
business key absorbs them.

The batch plan (which folders exist and which a run takes) is a few hundred
folder names at most, one per day, so it is collected to the driver to
steer the run; the rows themselves only ever move between executors.
"""

from __future__ import annotations

import datetime as dt
import logging
import re
import uuid
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.functions.columns import utc_instant
from lakeloom.sources import landing as land
from lakeloom.sources.bronze import bronze_path, load_path
from lakeloom.sources.paths import read_if_exists
from lakeloom.sources.runlog import RunLog, utcnow
from lakeloom.sources.store import TableStore

MODES = ("backfill", "once", "all")


def iso_instant(instant: dt.datetime) -> str:
    """A UTC instant as ISO-8601 text with ``+00:00``, as arrival stamps are stored."""
    return instant.replace(tzinfo=None).isoformat(timespec="microseconds") + "+00:00"


def stamp_lineage(df: DataFrame, ingested_at: str) -> DataFrame:
    """Add ``_ingested_at`` (run instant text) and ``_batch_id`` (from ``batch``); landed rows carry their ``_source_file``."""
    return (
        df.withColumn("_ingested_at", F.lit(ingested_at))
        .withColumn("_batch_id", F.col(land.BATCH_COLUMN))
        .drop(land.BATCH_COLUMN)
    )


def append_bronze(df: DataFrame, bronze_root: str, table: str) -> int:
    """Append rows to a raw table in one write; returns the rows appended. Empty input writes nothing."""
    return append_load(df, bronze_root, table)[0]


def append_load(df: DataFrame, bronze_root: str, table: str) -> tuple[int, str | None]:
    """Like ``append_bronze``, with the folder of the new rows.

    Each load has a folder of its own, so loads and streams into the same table never meet.
    """
    obs = Observation(f"append_{table}_{id(df)}")
    counted = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if df.isEmpty():
        return 0, None
    path = load_path(bronze_root, table, f"batch-{uuid.uuid4().hex}")
    counted.write.parquet(path, compression="zstd")
    return int(obs.get.get("rows", 0)), path


# Batch plan ------------------------------------------------------------------


def batch_ids_from_raw(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Folder names recorded in the raw daily tables (``batch_id``), reference folder excluded."""
    parts = [raw[t].select(F.col("_batch_id").alias("batch_id")) for t in schemas.DAILY_TABLES if t in raw]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("batch_id").isNotNull() & (F.col("batch_id") != land.REFERENCE_BATCH)).distinct()


def batch_manifest(batch_ids: DataFrame, cutoff: dt.date) -> DataFrame:
    """One row per existing daily folder: its date and whether the backfill covers it."""
    day = F.try_to_date(F.col("batch_id"), "yyyy-MM-dd")
    return (
        batch_ids.select(day.alias("batch_date"))
        .where(F.col("batch_date").isNotNull())
        .distinct()
        .select("batch_date", F.when(F.col("batch_date") <= F.lit(cutoff), "backfill").otherwise("queued").alias("phase"))
    )


def pending_batches(
    batches: Sequence[str],
    cursor: str | None,
    reference_loaded: bool,
    mode: str | None,
    cutoff: str | None,
    cutoff_on_record: str | None = None,
) -> list[str]:
    """Folders a run loads, in load order: ``_reference`` first (until loaded), then dates ascending.

    ``backfill`` takes every folder after the cursor up to the cutoff
    (inclusive) and needs a cutoff; ``once`` the first folder after the
    cursor; ``all`` every folder after it. Folders compare by name, so gaps
    in the dates are skipped, never computed. With a cutoff on record the
    mode must be given explicitly.
    """
    if mode is None:
        if cutoff_on_record is not None:
            raise ValueError("a cutoff is on record: choose a mode explicitly")
        mode = "all"
    if mode not in MODES:
        raise ValueError(f"unknown mode {mode!r}")
    if mode == "backfill" and cutoff is None:
        raise ValueError("backfill needs a cutoff")
    days = sorted(b for b in set(batches) if b != land.REFERENCE_BATCH and (cursor is None or b > cursor))
    if mode == "backfill":
        days = [d for d in days if d <= cutoff]
    elif mode == "once":
        days = days[:1]
    return ([land.REFERENCE_BATCH] if not reference_loaded else []) + days


def next_batch_per_table(control: DataFrame, manifest: DataFrame) -> DataFrame:
    """For each active daily source with a cursor, the earliest existing date after it.

    The manifest holds one row per day, so it is broadcast into the
    non-equi join; the aggregation keeps one row per table.
    """
    sources = control.where(
        (F.col("load_type") == "daily") & (F.col("is_active") == 1) & F.col("last_batch_date").isNotNull()
    ).select("table_name", "last_batch_date")
    dates = F.broadcast(manifest.select("batch_date"))
    return (
        sources.join(dates, F.col("batch_date") > F.col("last_batch_date"), "inner")
        .groupBy("table_name")
        .agg(F.min("batch_date").alias("next_batch_date"))
    )


def advance_cursor(control: DataFrame, loaded: DataFrame) -> DataFrame:
    """The control table with each loaded table's cursor moved to the date it loaded."""
    moves = loaded.select("table_name", F.col("next_batch_date").alias("_moved_to"))
    cols = control.columns
    return (
        control.join(moves, "table_name", "left")
        .withColumn("last_batch_date", F.coalesce("_moved_to", "last_batch_date"))
        .select(*cols)
    )


def backfill_plan(control: DataFrame, globs: Sequence[str]) -> DataFrame:
    """Copy jobs of a pattern backfill: each active daily source once per folder pattern, each
    active reference source once. The patterns are configuration (a handful), so they enter the
    plan as a literal array that each source row expands."""
    active = control.where(F.col("is_active") == 1)
    daily = active.where(F.col("load_type") == "daily").select(
        "table_name",
        "load_type",
        F.explode(F.array(*[F.lit(g) for g in globs]) if globs else F.array().cast("array<string>")).alias(
            "folder_glob"
        ),
        "file_name",
        "destination_table",
    )
    reference = active.where(F.col("load_type") == "reference").select(
        "table_name", "load_type", F.col("source_path").alias("folder_glob"), "file_name", "destination_table"
    )
    return daily.unionByName(reference)


def load_stats(raw: Mapping[str, DataFrame]) -> DataFrame:
    """Per raw table: rows, the latest load's greatest change time, and the batches seen (sorted)."""
    parts = []
    for t, df in raw.items():
        latest = F.max(F.struct(utc_instant("_ingested_at").alias("i"), F.col("updated_at").alias("u")))
        parts.append(
            df.agg(
                F.count(F.lit(1)).alias("rows"),
                latest.alias("latest"),
                F.sort_array(F.collect_set("_batch_id")).alias("batches"),
            ).select(
                F.lit(schemas.bronze_name(t)).alias("table_name"),
                "rows",
                F.col("latest.u").cast("timestamp_ntz").alias("last_updated_at"),
                "batches",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# Runs ------------------------------------------------------------------------


@dataclass
class IngestState:
    cursor: str | None = None
    reference_loaded: bool = False
    cutoff: str | None = None
    last_run: dt.datetime | None = None


def read_state(store: TableStore) -> IngestState:
    values = store.noted("ingest_state")
    if values is None:
        return IngestState()
    last_run = values["last_run"]
    return IngestState(**values | {"last_run": None if last_run is None else dt.datetime.fromisoformat(last_run)})


def write_state(spark: SparkSession, store: TableStore, state: IngestState) -> None:
    store.note("ingest_state", vars(state) | {"last_run": None if state.last_run is None else state.last_run.isoformat()})


def appended_rows(spark: SparkSession, bronze_root: str, tables: Sequence[str], ingested_at: str) -> DataFrame:
    """Rows appended by one run, per (table_name, batch_id), read back from the raw tables.

    The filter is an equality on the stored arrival text, which Parquet
    pushes down, so earlier loads are skipped by row-group statistics.
    """
    parts = []
    for t in tables:
        df = read_if_exists(lambda: spark.read.parquet(bronze_path(bronze_root, t)))
        if df is None:
            continue
        parts.append(
            df.where(F.col("_ingested_at") == ingested_at)
            .groupBy(F.col("_batch_id").alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "batch_id", "rows")
        )
    if not parts:
        return spark.createDataFrame([], "table_name string, batch_id string, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def ingest(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    state_store: TableStore,
    mode: str | None,
    run_instant: dt.datetime,
    cutoff: str | None = None,
    run_type: str | None = None,
    run_log_path: str | None = None,
    available: Sequence[str] | None = None,
    folders: Mapping[str, Sequence[str]] | None = None,
) -> DataFrame:
    """One load run; returns rows appended per (table_name, batch_id).

    ``available`` may pass the existing folder names when the caller already
    listed them (the reference folder included when present), and
    ``folders`` each daily table's own folder names.

    Every table is appended once (all its chosen folders in one write),
    then the cursor moves to the last daily folder loaded, then the run is
    logged, also when nothing was loaded.
    """
    started = utcnow()
    state = read_state(state_store)
    if state.last_run is not None and run_instant <= state.last_run:
        raise ValueError("each run's arrival instant must be later than the previous run's")
    if folders is None:
        folders = land.folders_by_table(spark, landing)
    if available is None:
        available = sorted({f for names in folders.values() for f in names})
        if land.has_reference(spark, landing):
            available.append(land.REFERENCE_BATCH)
    available = list(available)
    if not state.reference_loaded and land.REFERENCE_BATCH not in available:
        reference_done = True
    else:
        reference_done = state.reference_loaded
    chosen = pending_batches(available, state.cursor, reference_done, mode, cutoff, state.cutoff)
    chosen = [b for b in chosen if b in available]
    stamp = iso_instant(run_instant)
    appended: dict[str, int] = {}

    def load(table: str) -> None:
        df = land.read_landing(spark, landing, table, chosen, folders.get(table))
        if df is None:
            return
        stamped = stamp_lineage(df, stamp)
        appended[table] = append_bronze(stamped.select(*schemas.columns(schemas.bronze_columns(table))), bronze_root, table)

    # Tables are independent: their appends run as concurrent jobs.
    from lakeloom.plans.build import run_concurrently

    run_concurrently([lambda t=t: load(t) for t in schemas.ALL_TABLES])
    loaded_tables = [t for t in schemas.ALL_TABLES if appended.get(t)]
    rows_total = sum(appended.values())
    days = [b for b in chosen if b != land.REFERENCE_BATCH]
    new_state = IngestState(
        cursor=max(days) if days else state.cursor,
        reference_loaded=state.reference_loaded or land.REFERENCE_BATCH in chosen,
        cutoff=cutoff if mode == "backfill" else state.cutoff,
        last_run=run_instant,
    )
    write_state(spark, state_store, new_state)
    if run_log_path:
        log = RunLog(run_type=run_type or ("full" if mode == "backfill" else "incremental"))
        log.add("bronze", "ingest", None, rows_total, rows_total, started, utcnow())
        log.append_to(spark, run_log_path)
    return appended_rows(spark, bronze_root, loaded_tables, stamp)


def ingest_by_control(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    control_store: TableStore,
    run_instant: dt.datetime,
    run_log_path: str | None = None,
) -> DataFrame:
    """Each active daily source copies its own next folder and advances only its own cursor.

    A source whose copy fails keeps its cursor and is logged without row counts; the cursors of the sources
    that succeeded are moved together in one write of the control table.
    """
    control = control_store.read("ingest_control")
    manifest = batch_manifest(land.list_batches(spark, landing), dt.date.max)
    plan = next_batch_per_table(control, manifest).collect()
    by_name = {r["table_name"]: r for r in control.collect()}
    stamp = iso_instant(run_instant)
    log = RunLog(run_type="incremental")
    done = []
    for r in plan:
        name, day = r["table_name"], r["next_batch_date"]
        ctl = by_name[name]
        table = ctl["destination_table"].removeprefix("bronze_")
        started = utcnow()
        try:
            df = land.read_landing(spark, landing, table, [day.isoformat()])
            n = 0
            if df is not None:
                stamped = stamp_lineage(df, stamp)
                n = append_bronze(stamped.select(*schemas.columns(schemas.bronze_columns(table))), bronze_root, table)
        except Exception:
            logging.getLogger(__name__).exception("%s: folder %s was not loaded", name, day)
            log.add("bronze", "ingest", name, None, None, started, utcnow(), batch_date=day)
            continue
        log.add("bronze", "ingest", name, n, n, started, utcnow(), batch_date=day)
        done.append((name, day, n))
    loaded = spark.createDataFrame(done, "table_name string, next_batch_date date, rows bigint")
    control_store.publish("ingest_control", advance_cursor(control, loaded))
    if run_log_path:
        log.append_to(spark, run_log_path)
    return loaded.select("table_name", F.col("next_batch_date").alias("batch_date"), "rows")


def _matches(pattern: str, path: str) -> bool:
    """Whether a whole path fits a pattern in which ``*`` stands for any characters."""
    return re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), path) is not None


def backfill_by_control(
    spark: SparkSession, landing: str, bronze_root: str, control_store: TableStore, globs: Sequence[str], run_instant: dt.datetime,
    cutoff: dt.date, run_log_path: str | None = None,
) -> DataFrame:
    """Copy the history of every active source, then set all daily cursors to ``cutoff`` in one update.

    Folders are named ``landing/<folder>`` in the control table and its patterns. A folder that two patterns match is copied
    twice; deduplication by key absorbs that. If a copy fails, the error is raised and no cursor moves. Returns per active
    source its distinct ``folders``, the ``rows`` appended, and its cursor.
    """
    control, started = control_store.read("ingest_control"), utcnow()
    copies: dict[str, list[str]] = {}
    for job in backfill_plan(control, globs).collect():
        copies.setdefault(job["table_name"], []).append(job["folder_glob"])
    active = control.where("is_active = 1").collect()
    folders, stamp, done = land.folders_by_table(spark, landing), iso_instant(run_instant), {}

    def copy(source: str, table: str) -> None:
        known = [*folders.get(table, ()), land.REFERENCE_BATCH]
        times = Counter(f for pattern in copies.get(source, ()) for f in known if _matches(pattern, f"landing/{f}"))
        found, rows = set(), 0
        for again in range(max(times.values(), default=0)):
            chosen = [f for f, n in times.items() if n > again]
            df = land.read_landing(spark, landing, table, chosen, folders.get(table))
            if df is not None:
                found |= {f for f in chosen if (f == land.REFERENCE_BATCH) == (table in schemas.REFERENCE_TABLES)}
                rows += append_bronze(stamp_lineage(df, stamp).select(*schemas.columns(schemas.bronze_columns(table))), bronze_root, table)
        done[source] = (len(found), rows)

    from lakeloom.plans.build import run_concurrently

    run_concurrently([lambda r=r: copy(r["table_name"], r["destination_table"].removeprefix("bronze_")) for r in active])
    daily = (F.col("is_active") == 1) & (F.col("load_type") == "daily")
    moved = control.withColumn("last_batch_date", F.when(daily, F.lit(cutoff)).otherwise(F.col("last_batch_date")))
    control_store.publish("ingest_control", moved)
    if run_log_path:
        log = RunLog(run_type="full")
        for source, (_, rows) in done.items():
            log.add("bronze", "ingest", source, rows, rows, started, utcnow())
        log.append_to(spark, run_log_path)
    rows = [(r["table_name"], r["load_type"], *done[r["table_name"]], cutoff if r["load_type"] == "daily" else r["last_batch_date"]) for r in active]
    return spark.createDataFrame(rows, "table_name string, load_type string, folders bigint, rows bigint, last_batch_date date")
