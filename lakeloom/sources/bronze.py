"""Reading the raw (bronze) tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.functions.columns import utc_instant
from lakeloom.sources.csv import read_seeds

#: Folder of one load run in tables that ``write_by_arrival`` made; its name is the run's arrival instant.
RUN = "arrival_run"
SOURCES = ("files", "catalog", "seeds")


def bronze_path(root: str, table: str) -> str:
    """Location of a raw table under a store root: ``<root>/bronze_<table>.parquet``."""
    return f"{root.rstrip('/')}/{schemas.bronze_name(table)}.parquet"


def load_path(root: str, table: str, load_run: str) -> str:
    """Folder of one load run in a raw table. Every writer uses one: Spark reads either such folders or plain files."""
    return f"{bronze_path(root, table)}/load_run={load_run}"


def read_bronze(spark: SparkSession, root: str, table: str, merge_schema: bool = True) -> DataFrame:
    """All files of one raw table, columns aligned by name across files.

    The read is lazy: later filters and projections reach the Parquet scan.
    """
    return spark.read.option("mergeSchema", str(merge_schema).lower()).parquet(bronze_path(root, table)).drop("load_run")


def read_all_bronze(spark: SparkSession, root: str, tables: Iterable[str] = schemas.ALL_TABLES) -> dict[str, DataFrame]:
    """The raw tables keyed by their short name (``orders``, ``order_items``, ...)."""
    return {t: read_bronze(spark, root, t) for t in tables}


def read_control(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A control table (``ingest_control``, ``backfill_globs``) stored beside the raw tables."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def open_raw_tables(spark: SparkSession, kind: str, place: str) -> dict[str, DataFrame]:
    """The nine raw tables from one kind of source: the only setting that a build needs to change.

    ``files`` reads Parquet below the folder ``place``, ``catalog`` the tables named ``<place>bronze_<table>`` (``place`` may
    name a database, as in ``shop.``), and ``seeds`` header CSV files in the folder ``place``.
    """
    if kind == "files":
        return read_all_bronze(spark, place)
    if kind == "catalog":
        return {t: spark.table(f"{place}{schemas.bronze_name(t)}") for t in schemas.ALL_TABLES}
    if kind == "seeds":
        return read_seeds(spark, place)
    raise ValueError(f"unknown source {kind!r}; choose one of {', '.join(SOURCES)}")


def write_by_arrival(raw: DataFrame, path: str) -> None:
    """Copy a raw table with one folder for each load run, and ``_ingested_at`` as the zoneless UTC instant its text names.

    Rows whose text names no instant are kept, in a folder of their own.
    """
    typed = raw.withColumn("_ingested_at", utc_instant("_ingested_at"))
    typed.withColumn(RUN, F.col("_ingested_at").cast("string")).hint("rebalance", RUN).write.partitionBy(RUN).parquet(path)


def read_arrival_runs(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table that ``write_by_arrival`` wrote, with the run of each row in column ``RUN``. Choosing runs opens only their folders."""
    columns = schemas.bronze_columns(table).replace("_ingested_at string", "_ingested_at timestamp_ntz")
    return spark.read.schema(f"{columns}, {RUN} string").parquet(path)


def read_by_arrival(spark: SparkSession, path: str, table: str, after: dt.datetime | None = None) -> DataFrame:
    """A table that ``write_by_arrival`` wrote, or only its rows that arrived after an instant. Earlier runs are not opened."""
    rows = read_arrival_runs(spark, path, table)
    if after is not None:
        # Names of runs sort like their instants. The cast keeps them in one form.
        rows = rows.where(F.col(RUN) > F.lit(after).cast("timestamp_ntz").cast("string"))
    return rows.drop(RUN)
