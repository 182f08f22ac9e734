"""Landing folders read as file streams into the raw tables.

Each table is one Structured Streaming query over its landing folder with
an explicit schema. Every micro-batch is stamped with one arrival instant
(later than the previous micro-batch's) and written by ``foreachBatch``
into a folder named after the stream's id, which its checkpoint keeps, and
the micro-batch: one that is run again after a failure replaces its own
folder, and nothing else, instead of adding a second copy. The checkpoint records which
files were taken, so a restart neither repeats nor skips a folder.
"""

from __future__ import annotations

import datetime as dt
import threading
import time
from concurrent.futures import Future

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeloom import schemas
from lakeloom.plans.ingest import iso_instant, stamp_lineage
from lakeloom.sources import landing as land
from lakeloom.sources.bronze import bronze_path, load_path
from lakeloom.sources.paths import read_if_exists
from lakeloom.sources.runlog import utcnow

_clock_lock = threading.Lock()
_last_instant: dict[str, dt.datetime] = {}


def _next_instant(key: str) -> dt.datetime:
    """The current UTC time, forced to move forward for each micro-batch of a stream."""
    with _clock_lock:
        now = utcnow()
        last = _last_instant.get(key)
        if last is not None and now <= last:
            now = last + dt.timedelta(microseconds=1)
        _last_instant[key] = now
        return now


def landing_stream(spark: SparkSession, landing: str, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream of one table's landing folder, with ``batch`` naming each row's folder."""
    reader = spark.readStream.format("parquet").schema(land.landed_schema(table, table in schemas.DAILY_TABLES))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if table in schemas.DAILY_TABLES:
        return land.with_source_file(reader.load(land.daily_path(landing, table)))
    return land.with_source_file(reader.load(land.reference_path(landing, table))).withColumn(land.BATCH_COLUMN, F.lit(land.REFERENCE_BATCH))


def _writer(bronze_root: str, table: str, stream_id: Future[str]):
    columns = schemas.columns(schemas.bronze_columns(table))

    def write(batch: DataFrame, epoch_id: int) -> None:
        stamp = iso_instant(_next_instant(f"{bronze_root}/{table}"))
        target = load_path(bronze_root, table, f"stream-{stream_id.result()}-{epoch_id}")
        stamp_lineage(batch, stamp).select(*columns).write.mode("overwrite").parquet(target, compression="zstd")

    return write


def start_bronze_stream(
    spark: SparkSession,
    landing: str,
    bronze_root: str,
    checkpoint: str,
    table: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    after: str | None = None,
    until: str | None = None,
) -> StreamingQuery:
    """Start the stream of one table into its raw table; the checkpoint lives at ``checkpoint``.

    ``after`` and ``until`` (inclusive) limit it to a range of daily folders, so that it can take over from a batch load or
    from another stream. Files of other folders are not opened.
    """
    stream = landing_stream(spark, landing, table, max_files_per_trigger)
    for limit, rule in ((after, F.col(land.BATCH_COLUMN) > after), (until, F.col(land.BATCH_COLUMN) <= until)):
        stream = stream if limit is None else stream.where(rule)
    stream_id: Future[str] = Future()
    writer = stream.writeStream.foreachBatch(_writer(bronze_root, table, stream_id)).option(
        "checkpointLocation", f"{checkpoint.rstrip('/')}/{table}"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    query = writer.queryName(f"bronze_{table}_{abs(hash(checkpoint)) % 10**8}").start()
    stream_id.set_result(query.id)
    return query


def run_until_done(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise RuntimeError(str(q.exception()))


def stop_after_first_batch(query: StreamingQuery, timeout_s: float = 300.0) -> None:
    """Stop a running stream as soon as it has committed at least one micro-batch."""
    deadline = time.time() + timeout_s
    while time.time() < deadline and query.isActive:
        if any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            break
        time.sleep(0.2)
    query.stop()


def stream_counts(spark: SparkSession, bronze_root: str, tables=schemas.ALL_TABLES) -> DataFrame:
    """Rows in the streamed raw tables per (table_name, batch_id)."""
    parts = []
    for t in tables:
        df = read_if_exists(lambda: spark.read.parquet(bronze_path(bronze_root, t)))
        if df is None:
            continue
        parts.append(
            df.groupBy(F.col("_batch_id").alias("batch_id"))
            .agg(F.count(F.lit(1)).alias("rows"))
            .select(F.lit(t).alias("table_name"), "batch_id", "rows")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
