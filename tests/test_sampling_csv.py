import datetime as dt
from lakeloom.operators import sampling as smp


def test_hash_sample_is_stable_and_needs_a_buyer(spark):
    orders = spark.createDataFrame([(f"o{i}", f"c{i}") for i in range(10)] + [("ox", None)], "order_id string, customer_id string")
    customers = spark.createDataFrame([(f"c{i}",) for i in range(0, 10, 2)], "customer_id string")
    a = [tuple(r) for r in smp.hash_sample_keys(orders, customers, n=3).orderBy("sample_rank").collect()]
    b = [tuple(r) for r in smp.hash_sample_keys(orders, customers, n=3).orderBy("sample_rank").collect()]
    assert a == b and len(a) == 3 and [r[1] for r in a] == [1, 2, 3]
    assert {r[0] for r in a} <= {f"o{i}" for i in range(0, 10, 2)}


def test_orphans_count_null_children(spark):
    slices = {
        "orders": spark.createDataFrame([("o1", "c1"), ("o2", None)], "order_id string, customer_id string"),
        "customers": spark.createDataFrame([("c1",)], "customer_id string"),
        "order_items": spark.createDataFrame([("o1", "p1", "s1"), ("o9", "p1", "s1")], "order_id string, product_id string, seller_id string"),
        "order_payments": spark.createDataFrame([("o1",)], "order_id string"),
        "order_reviews": spark.createDataFrame([], "order_id string"),
        "products": spark.createDataFrame([("p1",)], "product_id string"),
        "sellers": spark.createDataFrame([("s1",)], "seller_id string"),
    }
    got = {r["edge"]: r["orphans"] for r in smp.orphan_counts(slices).collect()}
    assert got["orders.customer_id"] == 1 and got["order_items.order_id"] == 1 and got["order_items.product_id"] == 0
