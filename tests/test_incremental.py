import datetime as dt

import pytest
from helpers import T1, T2, T3, empty_raw, raw_customers, raw_items, raw_orders

from lakeloom import schemas
from lakeloom.jobs import builds
from lakeloom.plans import build
from lakeloom.session import scratch_dir
from lakeloom.sources.store import TableStore


def _bronze(spark, orders, items, customers):
    raw = {t: empty_raw(spark, t) for t in schemas.ALL_TABLES}
    raw.update({"orders": orders, "order_items": items, "customers": customers})
    return raw


def _rows(df, key):
    return {r[key]: tuple(r) for r in df.collect()}


def test_incremental_equals_rebuild_with_late_and_stale_rows(spark):
    first = [
        ("o1", "c1", "shipped", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01"),
        ("o2", "c2", "shipped", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01"),
    ]
    later = [
        # Status change arriving alone.
        ("o1", "c1", "canceled", "2018-01-01 10:00:00", None, "2018-01-09 00:00:00", T2, "2018-07-01"),
        # Stale redelivery: older change time, later arrival.
        ("o2", "c2", "processing", "2018-01-01 10:00:00", None, "2018-01-01 12:00:00", T2, "2018-07-01"),
        # Late order whose line arrived first.
        ("o3", "c3", "delivered", "2017-05-01 10:00:00", None, "2017-05-09 00:00:00", T3, "2018-07-02"),
    ]
    items_first = [
        ("o1", 1, "p1", "s1", 10.0, 1.0, "2018-01-05 00:00:00", T1, "2018-01-01"),
        ("o2", 1, "p1", "s1", 20.0, 1.0, "2018-01-05 00:00:00", T1, "2018-01-01"),
        ("o3", 1, "p1", "s1", 30.0, 1.0, "2017-05-05 00:00:00", T1, "2017-05-01"),
    ]
    items_later = [
        # A line corrected to a negative price leaves the fact.
        ("o2", 1, "p1", "s1", -20.0, 1.0, "2018-01-06 00:00:00", T2, "2018-07-01"),
    ]
    cust = [("c1", "u1", "1", "a", "SP", "2018-01-01 00:00:00", T1), ("c3", "u3", "3", "c", "RJ", "2017-05-01 00:00:00", T3)]
    early = _bronze(spark, raw_orders(spark, first), raw_items(spark, items_first), raw_customers(spark, cust[:1]))
    full = _bronze(
        spark,
        raw_orders(spark, first + later),
        raw_items(spark, items_first + items_later),
        raw_customers(spark, cust),
    )
    store = TableStore(spark, scratch_dir(spark, "test-incr"))
    build.build_full_refresh(spark, early, store, gate=False)
    incr = build.build_incremental(spark, full, store, gate=False)
    rebuilt = build.build_tables(full)
    for name in ["silver_orders", "silver_order_items", "fct_order_items", "fct_daily_sales", "dim_customer"]:
        key = schemas.PUBLISHED_KEYS[name][0]
        assert _rows(incr.tables[name].select(*rebuilt[name].columns), key) == _rows(rebuilt[name], key), name
    fact = _rows(incr.tables["fct_order_items"], "order_item_key")
    assert set(fact) == {"o1-1", "o3-1"}
    assert incr.tables["silver_orders"].where("order_id = 'o2'").collect()[0]["order_status"] == "shipped"
    assert incr.tables["fct_order_items"].where("order_id = 'o1'").collect()[0]["order_status"] == "canceled"


def test_reloaded_batch_keeps_gold_totals(spark):
    orders = [("o1", "c1", "delivered", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01")]
    items = [("o1", 1, "p1", "s1", 10.0, 1.0, "2018-01-05 00:00:00", T1, "2018-01-01")]
    again_o = [o[:6] + (T2,) + o[7:] for o in orders]
    again_i = [i[:7] + (T2,) + i[8:] for i in items]
    once = build.build_tables(_bronze(spark, raw_orders(spark, orders), raw_items(spark, items), empty_raw(spark, "customers")))
    twice = build.build_tables(
        _bronze(spark, raw_orders(spark, orders + again_o), raw_items(spark, items + again_i), empty_raw(spark, "customers"))
    )
    for name in ["fct_order_items", "fct_daily_sales"]:
        assert once[name].count() == twice[name].count()
    assert twice["fct_daily_sales"].collect()[0]["revenue"] == 10.0


def test_store_replaces_only_after_write(spark):
    store = TableStore(spark, scratch_dir(spark, "test-store"))
    a = spark.createDataFrame([(1,)], "x int")
    store.publish("t", a)
    store.publish("t", spark.createDataFrame([(2,), (3,)], "x int"))
    fresh = TableStore(spark, store.root)
    assert sorted(r["x"] for r in fresh.read("t").collect()) == [2, 3]
    assert fresh.current("t")[0] == 2
    assert all(f.endswith(".zstd.parquet") for f in fresh.read("t").inputFiles())


def _shipped_then_canceled(spark):
    order = ("o1", "c1", "shipped", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01")
    canceled = ("o1", "c1", "canceled", "2018-01-01 10:00:00", None, "2018-01-09 00:00:00", T2, "2018-07-01")
    items = raw_items(spark, [("o1", 1, "p1", "s1", 10.0, 1.0, "2018-01-05 00:00:00", T1, "2018-01-01")])
    buyers = empty_raw(spark, "customers")
    return _bronze(spark, raw_orders(spark, [order]), items, buyers), _bronze(spark, raw_orders(spark, [order, canceled]), items, buyers)


def test_fact_catches_up_after_a_stop_between_silver_and_fact(spark):
    early, full = _shipped_then_canceled(spark)
    store = TableStore(spark, scratch_dir(spark, "test-stop"))
    build.build_full_refresh(spark, early, store, gate=False)
    store.publish("silver_orders", build.build_tables(full)["silver_orders"])  # all that a stopped run got done
    resumed = build.build_incremental(spark, full, TableStore(spark, store.root), gate=False)
    assert [r["order_status"] for r in resumed.tables["fct_order_items"].collect()] == ["canceled"]
    assert resumed.tables["fct_daily_sales"].collect()[0]["canceled_item_count"] == 1


def test_failed_checks_stop_a_build_after_its_tables_are_written(spark):
    _, full = _shipped_then_canceled(spark)
    store = TableStore(spark, scratch_dir(spark, "test-gate"))
    with pytest.raises(build.QualityGateFailed):
        build.build_full_refresh(spark, full, store, as_of=dt.datetime(2030, 1, 1))  # no recent arrivals
    assert TableStore(spark, store.root).read("fct_daily_sales").count() == 1


def test_replay_reads_each_load_run_once_and_equals_a_rebuild(spark, monkeypatch):
    early, full = _shipped_then_canceled(spark)
    late = ("o2", "c2", "shipped", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T3, "2018-01-01")
    full["orders"] = full["orders"].unionByName(raw_orders(spark, [late]))
    real, given = build.build_incremental, []

    def recorded(session, bronze, store, **options):
        given.append(sorted(r["_ingested_at"].day for r in bronze["orders"].collect()))
        return real(session, bronze, store, **options)

    monkeypatch.setattr(build, "build_incremental", recorded)
    replayed = builds.replay_increments(spark, full, TableStore(spark, scratch_dir(spark, "test-replay")))
    assert given == [[1], [2], [3]]
    for name, df in build.build_tables(full).items():
        assert _rows(replayed[name].select(*df.columns), df.columns[0]) == _rows(df, df.columns[0]), name


def test_ids_of_changed_orders_are_not_dealt_over_all_shuffle_partitions(spark):
    orders = build.build_tables(_shipped_then_canceled(spark)[0])["silver_orders"].localCheckpoint()
    none = spark.createDataFrame([], "order_id string, customer_id string")
    changed = build.changed_orders(orders, none, none, orders, few=True)
    assert "Exchange hashpartitioning" not in changed._jdf.queryExecution().executedPlan().toString()
    assert {r["order_id"] for r in changed.collect()} == {"o1"}
