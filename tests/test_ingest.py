import datetime as dt

import pytest

from lakeloom import schemas
from lakeloom.plans import ingest as ing


def test_pending_modes():
    folders = ["2018-06-29", "2018-06-30", "2018-07-02", "2018-07-05", "_reference"]
    assert ing.pending_batches(folders, None, False, "backfill", "2018-06-30") == ["_reference", "2018-06-29", "2018-06-30"]
    assert ing.pending_batches(folders, "2018-06-30", True, "once", None, "2018-06-30") == ["2018-07-02"]
    assert ing.pending_batches(folders, "2018-06-30", True, "all", None, "2018-06-30") == ["2018-07-02", "2018-07-05"]
    with pytest.raises(ValueError):
        ing.pending_batches(folders, None, False, "backfill", None)
    with pytest.raises(ValueError):
        ing.pending_batches(folders, "2018-06-30", True, None, None, "2018-06-30")


def test_next_batch_per_table_gaps_inactive_null_cursor(spark):
    control = spark.createDataFrame(
        [
            ("orders", "daily", "landing", "orders.parquet", "_ingested_at", dt.date(2018, 6, 30), "bronze_orders", 1),
            ("order_payments", "daily", "landing", "order_payments.parquet", "_ingested_at", dt.date(2018, 7, 2), "bronze_order_payments", 1),
            ("customers", "daily", "landing", "customers.parquet", "_ingested_at", None, "bronze_customers", 1),
            ("order_returns", "daily", "landing", "order_returns.parquet", "_ingested_at", dt.date(2018, 6, 1), "bronze_order_returns", 0),
            ("products", "reference", "landing/_reference", "products.parquet", "_ingested_at", None, "bronze_products", 1),
        ],
        schemas.struct(schemas.CONTROL["ingest_control"]),
    )
    manifest = spark.createDataFrame([(dt.date(2018, 6, 30),), (dt.date(2018, 7, 2),), (dt.date(2018, 7, 5),)], "batch_date date")
    got = {r["table_name"]: r["next_batch_date"] for r in ing.next_batch_per_table(control, manifest).collect()}
    assert got == {"orders": dt.date(2018, 7, 2), "order_payments": dt.date(2018, 7, 5)}
    moved = {r["table_name"]: r["last_batch_date"] for r in ing.advance_cursor(control, ing.next_batch_per_table(control, manifest)).collect()}
    assert moved["orders"] == dt.date(2018, 7, 2) and moved["customers"] is None and len(moved) == 5
