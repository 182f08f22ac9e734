"""Raw tables by load run, staging views, and the backfill that the control table drives. Rows are made up for the test."""

import datetime as dt

import pytest
from helpers import T1, T2, T3, empty_raw, raw_orders
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.plans.views import lost_values, publish_staging_views
from lakeloom.session import scratch_dir
from lakeloom.sources.bronze import bronze_path, read_by_arrival, write_by_arrival
from lakeloom.sources.store import TableStore


def _order(order_id, arrived):
    return (order_id, "c", "shipped", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", arrived, "2018-01-01")


def test_reading_later_arrivals_opens_only_later_runs(spark):
    path = f"{scratch_dir(spark, 'test-runs')}/orders"
    same = "2018-07-02T08:00:00.000000+02:00"  # the instant of T2
    write_by_arrival(raw_orders(spark, [_order("a", T1), _order("a", T1), _order("b", T2), _order("c", same), _order("d", T3), _order("e", "soon")]), path)
    rows = read_by_arrival(spark, path, "orders")
    assert sorted((r["order_id"], str(r["_ingested_at"])) for r in rows.collect()) == [
        ("a", "2018-07-01 02:00:00"), ("a", "2018-07-01 02:00:00"), ("b", "2018-07-02 06:00:00"), ("c", "2018-07-02 06:00:00"), ("d", "2018-07-03 06:00:00"), ("e", "None")]
    later = read_by_arrival(spark, path, "orders", dt.datetime(2018, 7, 2, 6))
    assert [r["order_id"] for r in later.collect()] == ["d"]
    scan = next(line for line in later._jdf.queryExecution().executedPlan().toString().splitlines() if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(arrival_run" in scan


def test_staging_views_show_rows_appended_later(spark):
    root = scratch_dir(spark, "test-views")
    for t in schemas.ALL_TABLES:
        raw = raw_orders(spark, [_order("a", T1), _order("b", T1)]) if t == "orders" else empty_raw(spark, t)
        if t == "orders":
            raw = raw.withColumn("order_purchase_timestamp", F.when(F.col("order_id") == "a", "2017-02-30 25:61:00").otherwise(F.col("order_purchase_timestamp")))
        raw.write.parquet(bronze_path(root, t))
    names = publish_staging_views(spark, root)
    lost = {(r["view_name"], r["column_name"]): (r["rows"], r["lost_values"]) for r in lost_values(spark, root, names).collect()}
    assert len(lost) == 24 and lost["stg_orders", "order_purchase_timestamp"] == (2, 1) and lost["stg_orders", "_ingested_at"] == (2, 0)
    raw_orders(spark, [_order("c", T2)]).write.mode("append").parquet(bronze_path(root, "orders"))
    assert {r["order_id"] for r in spark.table(names["orders"]).collect()} == {"a", "b", "c"}


def _control(spark, *more):
    rows = [("orders", "daily", "landing", "orders.parquet", "_ingested_at", None, "bronze_orders", 1),
            ("products", "reference", "landing/_reference", "products.parquet", "_ingested_at", None, "bronze_products", 1),
            ("order_returns", "daily", "landing", "order_returns.parquet", "_ingested_at", None, "bronze_order_returns", 0), *more]
    store = TableStore(spark, scratch_dir(spark, "test-control"))
    store.publish("ingest_control", spark.createDataFrame(rows, schemas.struct(schemas.CONTROL["ingest_control"])))
    return store
