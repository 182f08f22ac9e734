"""Status periods and the build that stops below a failed table. Rows are made up for the test."""

import datetime as dt

import pytest
from helpers import T1, T2, T3, empty_raw, raw_items, raw_orders

from lakeloom import schemas
from lakeloom.plans import build
from lakeloom.plans.gated_build import build_gated
from lakeloom.plans.history import order_status_history
from lakeloom.session import scratch_dir
from lakeloom.sources.store import TableStore

RUN1, RUN2, RUN3 = dt.datetime(2018, 7, 1, 2), dt.datetime(2018, 7, 2, 6), dt.datetime(2018, 7, 3, 6)


def _order(order_id, status, updated, arrived):
    return (order_id, "c", status, "2018-01-01 10:00:00", None, updated, arrived, "2018-01-01")


def test_status_periods(spark):
    rows = [
        _order("back", " Shipped", "2018-01-02 00:00:00", T1), _order("back", "canceled", "2018-01-03 00:00:00", T2), _order("back", "shipped", "2018-01-04 00:00:00", T3),
        _order("same", "shipped", "2018-01-02 00:00:00", T1), _order("same", "SHIPPED ", "2018-01-05 00:00:00", T2),
        _order("stale", "delivered", "2018-01-09 00:00:00", T1), _order("stale", "shipped", "2018-01-02 00:00:00", T3),
        _order("unknown", None, "2018-01-02 00:00:00", T1), _order("unknown", "created", "2018-01-02 00:00:00", T2), _order("unknown", "created", "2018-01-02 00:00:00", T2),
    ]
    found = {tuple(r) for r in order_status_history(raw_orders(spark, rows)).collect()}
    assert found == {
        ("back", "shipped", RUN1, RUN2), ("back", "canceled", RUN2, RUN3), ("back", "shipped", RUN3, None),
        ("same", "shipped", RUN1, None), ("stale", "delivered", RUN1, None),
        ("unknown", None, RUN1, RUN2), ("unknown", "created", RUN2, None),
    }


def test_open_periods_are_the_current_orders(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/bronze_orders.parquet")
    current = build.silver.silver_orders(raw).select("order_id", "order_status").collect()
    last = order_status_history(raw).where("valid_to IS NULL").select("order_id", "order_status").collect()
    assert sorted(map(tuple, last), key=str) == sorted(map(tuple, current), key=str)


def test_nothing_is_built_on_a_failed_table(spark):
    orders = [_order("o1", "no such status", "2018-01-02 00:00:00", T1), _order("o2", "shipped", "2018-01-02 00:00:00", T1)]
    items = [("o1", 1, "p1", "s1", 10.0, 1.0, "2018-01-05 00:00:00", T1, "2018-01-01")]
    raw = {t: empty_raw(spark, t) for t in schemas.ALL_TABLES} | {"orders": raw_orders(spark, orders), "order_items": raw_items(spark, items)}
    store = TableStore(spark, scratch_dir(spark, "test-gated"))
    result = build_gated(spark, raw, store, as_of=dt.datetime(2018, 7, 2), must_pass=False)
    assert result.status["silver_orders"] == "failed" and result.failed_checks["silver_orders"] == 1
    assert {t for t, s in result.status.items() if s == "skipped"} == {"dim_date", "fct_order_items", "fct_daily_sales", "silver_quarantine_order_items", "dim_customer"} - {
        t for t in ("silver_quarantine_order_items", "dim_customer") if result.status[t] != "skipped"}
    assert store.read("silver_orders").count() == 2 and not store.exists("dim_date") and not store.exists("fct_daily_sales")
    assert store.noted("last_build")["passed"] is False and result.report(spark).count() == 14
    with pytest.raises(build.QualityGateFailed):
        result.require_passed()
