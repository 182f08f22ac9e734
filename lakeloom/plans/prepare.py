"""Preparing a source snapshot for landing: order dates and change timestamps.

A source row's ``order_date`` is its order's purchase date and its
``updated_at`` the latest of its own lifecycle timestamps; child rows fall
back to their order's change time when they have none of their own.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.functions.columns import lenient_timestamp, row_max_timestamp
from lakeloom.operators.dedup import latest_by_key

ORDER_LIFECYCLE = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def prepare_orders(orders: DataFrame) -> DataFrame:
    """Adds ``order_date`` (purchase date) and ``updated_at`` (latest lifecycle time, else purchase)."""
    parsed = [lenient_timestamp(c) for c in ORDER_LIFECYCLE if c in orders.columns]
    purchase = lenient_timestamp("order_purchase_timestamp")
    return orders.withColumn("order_date", F.to_date(purchase)).withColumn(
        "updated_at", F.coalesce(row_max_timestamp(parsed), purchase)
    )


def attach_order_date(child: DataFrame, orders: DataFrame, timestamp_columns: tuple[str, ...] = ()) -> DataFrame:
    """Left-joins each child row to its order for ``order_date``.

    ``updated_at`` is the child's own greatest timestamp when it has one,
    otherwise the order's: the child's own value wins even when it is older.
    """
    own = row_max_timestamp([lenient_timestamp(c) for c in timestamp_columns]) if timestamp_columns else None
    parent = orders.select(
        "order_id", F.col("order_date").alias("_order_date"), F.col("updated_at").alias("_order_updated_at")
    )
    joined = child.join(parent, "order_id", "left")
    updated = F.coalesce(own, F.col("_order_updated_at")) if own is not None else F.col("_order_updated_at")
    return (
        joined.withColumn("order_date", F.col("_order_date"))
        .withColumn("updated_at", updated)
        .drop("_order_date", "_order_updated_at")
        .select(*child.columns, "order_date", "updated_at")
    )


def attach_customer_dates(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Buyer records inherit ``order_date`` and ``updated_at`` from the order carrying their id, the latest if there are several."""
    latest = latest_by_key(orders, ["customer_id"], order_by=["updated_at"], tie_breakers=["order_id"])
    parent = latest.select("customer_id", F.col("order_date").alias("_d"), F.col("updated_at").alias("_u"))
    return (
        customers.join(parent, "customer_id", "left")
        .withColumnRenamed("_d", "order_date")
        .withColumnRenamed("_u", "updated_at")
        .select(*customers.columns, "order_date", "updated_at")
    )


def landing_summary(orders: DataFrame, cutoff: dt.date) -> DataFrame:
    """Distinct orders, the order-date range, and order days on each side of the inclusive cutoff."""
    rows = orders.where(F.col("order_id").isNotNull())
    return rows.agg(
        F.countDistinct("order_id").alias("orders"),
        F.min("order_date").alias("min_order_date"),
        F.max("order_date").alias("max_order_date"),
        F.countDistinct(F.when(F.col("order_date") <= F.lit(cutoff), F.col("order_date"))).alias("backfill_days"),
        F.countDistinct(F.when(F.col("order_date") > F.lit(cutoff), F.col("order_date"))).alias("replay_days"),
    )
