"""Small raw rows built by the tests; values are made up for the tests."""

import datetime as dt

from lakeloom import schemas


def ts(s):
    return dt.datetime.fromisoformat(s) if s else None


def raw_orders(spark, rows):
    """rows: (order_id, customer_id, status, purchase, delivered, updated_at, ingested_at, batch)."""
    data = []
    for oid, cid, status, purchase, delivered, updated, ingested, batch in rows:
        data.append(
            (oid, cid, status, purchase, None, None, delivered, None,
             dt.date.fromisoformat(purchase[:10]) if purchase else None, ts(updated), ingested,
             f"landing/{batch}/orders.parquet", batch)
        )
    return spark.createDataFrame(data, schemas.struct(schemas.bronze_columns("orders")))


def raw_items(spark, rows):
    """rows: (order_id, item_id, product_id, seller_id, price, freight, updated_at, ingested_at, batch)."""
    data = []
    for oid, iid, pid, sid, price, freight, updated, ingested, batch in rows:
        data.append(
            (oid, iid, pid, sid, "2018-01-05 00:00:00", price, freight, dt.date(2018, 1, 1), ts(updated),
             ingested, f"landing/{batch}/order_items.parquet", batch)
        )
    return spark.createDataFrame(data, schemas.struct(schemas.bronze_columns("order_items")))


def raw_customers(spark, rows):
    """rows: (customer_id, unique_id, zip, city, state, updated_at, ingested_at)."""
    data = [
        (cid, uid, z, city, state, dt.date(2018, 1, 1), ts(updated), ingested, "landing/2018-01-01/customers.parquet", "2018-01-01")
        for cid, uid, z, city, state, updated, ingested in rows
    ]
    return spark.createDataFrame(data, schemas.struct(schemas.bronze_columns("customers")))


def empty_raw(spark, table):
    return spark.createDataFrame([], schemas.struct(schemas.bronze_columns(table)))


T1 = "2018-07-01T02:00:00.000000+00:00"
T2 = "2018-07-02T06:00:00.000000+00:00"
T3 = "2018-07-03T06:00:00.000000+00:00"
