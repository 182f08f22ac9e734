from helpers import T1, T2, T3, raw_customers, raw_items, raw_orders

from lakeloom.plans import silver


def test_latest_version_wins_and_null_keys_drop(spark):
    df = raw_orders(
        spark,
        [
            ("o1", "c1", "shipped", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01"),
            ("o1", "c1", " DELIVERED ", "2018-01-01 10:00:00", "2018-01-05 00:00:00", "2018-01-05 00:00:00", T2, "2018-07-01"),
            # A later arrival with an older change time loses.
            ("o1", "c1", "canceled", "2018-01-01 10:00:00", None, "2018-01-03 00:00:00", T3, "2018-07-02"),
            (None, "c9", "shipped", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01"),
        ],
    )
    rows = silver.silver_orders(df).collect()
    assert len(rows) == 1
    assert rows[0]["order_status"] == "delivered"


def test_equal_change_time_later_arrival_wins(spark):
    df = raw_orders(
        spark,
        [
            ("o1", "c1", "shipped", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T1, "2018-01-01"),
            ("o1", "c1", "invoiced", "2018-01-01 10:00:00", None, "2018-01-02 00:00:00", T2, "2018-07-01"),
        ],
    )
    assert silver.silver_orders(df).collect()[0]["order_status"] == "invoiced"


def test_items_flag_and_quarantine(spark):
    df = raw_items(
        spark,
        [
            ("o1", 1, "p1", "s1", -1.0, 5.0, "2018-01-05 00:00:00", T1, "2018-01-01"),
            ("o1", 2, "p1", "s1", None, 5.0, "2018-01-05 00:00:00", T1, "2018-01-01"),
            ("o1", 3, "p1", "s1", 10.0, 5.0, "2018-01-05 00:00:00", T1, "2018-01-01"),
            ("o1", 4, None, "s1", 10.0, 5.0, "2018-01-05 00:00:00", T1, "2018-01-01"),
        ],
    )
    items = silver.silver_order_items(df)
    flags = {r["order_item_key"]: r["is_quarantined"] for r in items.collect()}
    assert flags == {"o1-1": 1, "o1-2": 0, "o1-3": 0}
    held = {r["order_item_key"] for r in silver.silver_quarantine_order_items(items).collect()}
    assert held == {"o1-1", "o1-2"}


def test_customers_clean_city_and_state(spark):
    df = raw_customers(spark, [("c1", "u1", "01037", "  São Paulo ", " sp ", "2018-01-01 00:00:00", T1)])
    row = silver.silver_customers(df).collect()[0]
    assert row["customer_city"] == "são paulo"
    assert row["customer_state"] == "SP"
    assert row["customer_zip_code_prefix"] == "01037"
