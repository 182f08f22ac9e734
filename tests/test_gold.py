import datetime as dt

from helpers import T1, raw_customers, raw_items, raw_orders

from lakeloom import schemas
from lakeloom.plans import gold, silver


def test_calendar_attributes(spark):
    orders = silver.silver_orders(
        raw_orders(spark, [("o1", "c1", "delivered", "2017-01-01 10:00:00", None, "2017-01-02 00:00:00", T1, "2017-01-01")])
    )
    row = gold.dim_date(orders).collect()[0]
    assert row["date_key"] == 20170101
    assert row["week_number"] == 52
    assert row["day_name"] == "Sunday" and row["month_name"] == "January"
    assert row["is_weekend"] == 1


def test_dim_date_spans_gaps_within_calendar(spark):
    orders = silver.silver_orders(
        raw_orders(
            spark,
            [
                ("o1", "c1", "delivered", "2015-12-30 10:00:00", None, "2016-01-02 00:00:00", T1, "2015-12-30"),
                ("o2", "c2", "delivered", "2016-01-05 10:00:00", None, "2016-01-06 00:00:00", T1, "2016-01-05"),
            ],
        )
    )
    days = [r["date_actual"] for r in gold.dim_date(orders, (dt.date(2016, 1, 1), dt.date(2019, 1, 1))).orderBy("date_actual").collect()]
    assert days[0] == dt.date(2016, 1, 1) and days[-1] == dt.date(2016, 1, 5) and len(days) == 5


def test_fact_joins_and_daily_sales(spark):
    orders = silver.silver_orders(
        raw_orders(
            spark,
            [
                ("o1", "c1", "canceled", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01"),
                ("o2", "c2", "delivered", "2018-01-01 11:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01"),
            ],
        )
    )
    items = silver.silver_order_items(
        raw_items(
            spark,
            [
                ("o1", 1, "p1", "s1", 10.0, 2.5, "2018-01-05 00:00:00", T1, "2018-01-01"),
                ("o2", 1, "p2", "s1", 20.0, 2.5, "2018-01-05 00:00:00", T1, "2018-01-01"),
                ("o3", 1, "p2", "s1", 30.0, 2.5, "2018-01-05 00:00:00", T1, "2018-01-01"),
            ],
        )
    )
    customers = silver.silver_customers(raw_customers(spark, [("c1", "u1", "1", "x", "SP", "2018-01-01 00:00:00", T1)]))
    fact = gold.fct_order_items(items, orders, customers)
    rows = {r["order_item_key"]: r for r in fact.collect()}
    assert set(rows) == {"o1-1", "o2-1"}  # the line without an order is left out
    assert rows["o1-1"]["customer_sk"] == "u1" and rows["o2-1"]["customer_sk"] is None
    assert rows["o1-1"]["gross_amount"] == 12.5
    joins = [line for line in fact._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join" in line]
    assert "Inner" in joins[0]  # lines come last, so they are shuffled only once
    day = gold.fct_daily_sales(fact).collect()[0]
    assert day["revenue"] == 30.0 and day["canceled_item_count"] == 1 and day["customer_count"] == 1
    assert day["average_order_value"] == 15.0


def test_dim_product_display_category(spark):
    rows = [(pid, name, english, None, None, None, None, None, None, None, None, None, None, None)
            for pid, name, english in [("p1", "a", "A"), ("p2", "b", None), ("p3", None, None)]]
    df = spark.createDataFrame(rows, schemas.struct(schemas.SILVER["silver_products"]))
    got = {r["product_sk"]: r["product_category"] for r in gold.dim_product(df).collect()}
    assert got == {"p1": "A", "p2": "b", "p3": "unknown"}
