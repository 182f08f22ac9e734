"""Jobs on the load plan and the landing snapshot, over the raw tables under ``root``."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.plans import ingest as ing
from lakeloom.plans import prepare, silver, views
from lakeloom.plans.build import run_concurrently
from lakeloom.session import scratch_dir
from lakeloom.sources.bronze import bronze_path, read_all_bronze, read_bronze, read_by_arrival, read_control, write_by_arrival

# The last order date of the backfill; later folders are loaded day by day.
CUTOFF = dt.date(2018, 6, 30)


def _daily_raw(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return read_all_bronze(spark, root, schemas.DAILY_TABLES)


def batch_manifest(spark: SparkSession, root: str) -> DataFrame:
    return ing.batch_manifest(ing.batch_ids_from_raw(_daily_raw(spark, root)), CUTOFF)


def next_batch_per_table(spark: SparkSession, root: str) -> DataFrame:
    return ing.next_batch_per_table(read_control(spark, root, "ingest_control"), batch_manifest(spark, root))


def advance_cursor(spark: SparkSession, root: str) -> DataFrame:
    return ing.advance_cursor(read_control(spark, root, "ingest_control"), next_batch_per_table(spark, root))


def backfill_plan(spark: SparkSession, root: str) -> DataFrame:
    globs = [r["folder_glob"] for r in read_control(spark, root, "backfill_globs").collect()]
    return ing.backfill_plan(read_control(spark, root, "ingest_control"), globs)


def load_stats(spark: SparkSession, root: str) -> DataFrame:
    return ing.load_stats(read_all_bronze(spark, root))


def landing_summary(spark: SparkSession, root: str) -> DataFrame:
    return prepare.landing_summary(read_bronze(spark, root, "orders"), CUTOFF)


def pending_batches(spark: SparkSession, root: str) -> DataFrame:
    """Which folders the backfill, once and all modes take, from the folders recorded in the raw tables."""
    folders = [r["batch_id"] for r in ing.batch_ids_from_raw(_daily_raw(spark, root)).collect()]
    folders.append("_reference")
    cut = CUTOFF.isoformat()
    cases = {
        "backfill_fresh": ing.pending_batches(folders, None, False, "backfill", cut),
        "once_after_backfill": ing.pending_batches(folders, cut, True, "once", None, cut),
        "all_after_backfill": ing.pending_batches(folders, cut, True, "all", None, cut),
    }
    rows = [(case, i + 1, b) for case, chosen in cases.items() for i, b in enumerate(chosen)]
    return spark.createDataFrame(rows, "case_name string, position int, batch_id string")


_ORDER_SOURCE = [
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
]
_ITEM_SOURCE = ["order_id", "order_item_id", "product_id", "seller_id", "shipping_limit_date", "price", "freight_value"]


def derive_change_times(spark: SparkSession, root: str) -> DataFrame:
    source = read_bronze(spark, root, "orders").select(*_ORDER_SOURCE).where(F.col("order_id").isNotNull()).distinct()
    return prepare.prepare_orders(source)


def attach_order_dates(spark: SparkSession, root: str) -> DataFrame:
    lines = read_bronze(spark, root, "order_items").select(*_ITEM_SOURCE).distinct()
    orders = silver.silver_orders(read_bronze(spark, root, "orders"))
    return prepare.attach_order_date(lines, orders, ("shipping_limit_date",))


def raw_by_arrival_run(spark: SparkSession, root: str) -> DataFrame:
    """Rows and folders of each load run in copies of the raw tables that keep runs apart."""
    place = scratch_dir(spark, "raw-by-arrival")

    def copy(table: str) -> None:
        write_by_arrival(read_bronze(spark, root, table), bronze_path(place, table))

    run_concurrently([lambda t=t: copy(t) for t in schemas.ALL_TABLES])
    runs = [read_by_arrival(spark, bronze_path(place, t), t).groupBy("_ingested_at").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_batch_id").alias("batches"))
            .select(F.lit(schemas.bronze_name(t)).alias("table_name"), "_ingested_at", "rows", "batches") for t in schemas.ALL_TABLES]
    return reduce(DataFrame.unionByName, runs)


def staging_views(spark: SparkSession, root: str) -> DataFrame:
    """Publishes the typed staging views and counts the raw values that typing turns into NULL."""
    return views.lost_values(spark, root, views.publish_staging_views(spark, root))
