"""Parsing of arrival instants, declared rules, and inherited dates."""

import datetime as dt

from helpers import T1, raw_orders
from pyspark.sql import functions as F

from lakeloom.functions.columns import utc_instant
from lakeloom.operators.dedup import split_by_keys
from lakeloom.operators.quality import check_expression
from lakeloom.plans import gold
from lakeloom.plans.prepare import attach_customer_dates


def test_arrival_instants_do_not_depend_on_the_session_time_zone(spark):
    texts = ["2018-11-04T05:30:00+00:00", "2018-11-04T06:30:00+00:00", "2018-11-04T08:00:00.5+02:00", "2018-11-04 06:30:00", "2018-11-04", "2018-11-04T06:30:00Z", "soon", None]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        found = [r[0] for r in rows.orderBy("i").select(utc_instant("t")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    day = dt.datetime(2018, 11, 4)
    half = day + dt.timedelta(hours=6, minutes=30)
    assert found == [day + dt.timedelta(hours=5, minutes=30), half, day + dt.timedelta(hours=6, microseconds=500_000), half, day, half, None, None]


def test_rules_hold_for_rows_groups_or_the_whole_table(spark):
    df = spark.createDataFrame([("a", 1), ("a", 5), ("b", None)], "k string, v int")
    assert [r["v"] for r in check_expression(df, F.col("v") > 2).collect()] == [1]
    assert [r["k"] for r in check_expression(df, F.sum("v") > 9, ["k"]).collect()] == ["a"]
    assert check_expression(df, F.sum("v") > 9, []).count() == 1
    assert check_expression(df, F.sum("v") > 5, []).count() == 0


def test_buyers_take_the_dates_of_their_latest_order(spark):
    orders = raw_orders(spark, [
        ("o1", "c1", "x", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01"),
        ("o2", "c1", "x", "2018-01-03 10:00:00", None, "2018-01-04 00:00:00", T1, "2018-01-03"),
    ])
    buyers = spark.createDataFrame([("c1",), (None,)], "customer_id string")
    found = {r["customer_id"]: r["updated_at"] for r in attach_customer_dates(buyers, orders).collect()}
    assert found == {"c1": dt.datetime(2018, 1, 4), None: None}


def test_no_orders_make_no_dates(spark):
    empty = spark.createDataFrame([], "order_date date")
    assert gold.dim_date(empty, (dt.date(2016, 1, 1), dt.date(2019, 1, 1))).count() == 0
    assert gold.dim_date(empty).count() == 0


def test_finding_the_rows_of_few_keys_shuffles_no_table_and_keeps_rows_without_a_key(spark):
    stored = spark.createDataFrame([("a", 1, 1), ("a", 2, 1), ("b", 1, 1), (None, 1, 1)], "k string, n int, v int")
    batch = spark.createDataFrame([("a", 2, 2), ("c", 1, 2), (None, 1, 2)], "k string, n bigint, v int")
    for few in (False, True):
        touched, others = split_by_keys(stored, batch, ["k", "n"], few)
        assert [tuple(r) for r in touched.collect()] == [("a", 2, 1)]
        assert {tuple(r) for r in others.collect()} == {("a", 1, 1), ("b", 1, 1), (None, 1, 1)}
    plan = others._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan
