"""Gold models: the star schema of sales facts and dimensions."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.functions.columns import calendar_columns, date_key, exact_sum
from lakeloom.operators.dedup import latest_by_key

#: First and last day that a date dimension may cover.
Calendar = tuple[dt.date, dt.date]

FACT_COLUMNS = schemas.columns(schemas.GOLD["fct_order_items"])


def date_spine(bounds: DataFrame, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """One row per day from column ``lo`` to column ``hi`` inclusive, as ``date_actual``.

    ``bounds`` is a one-row DataFrame; the days come from ``sequence``, with
    no join. Empty when ``lo`` is after ``hi`` or either is NULL.
    """
    return bounds.where(F.col(lo) <= F.col(hi)).select(
        F.explode(F.sequence(F.col(lo), F.col(hi), F.expr("interval 1 day"))).alias("date_actual")
    )


def dim_date(silver_orders: DataFrame, calendar: Calendar | None = None) -> DataFrame:
    """Every day from the first to the last order date, within ``calendar`` if one is given; empty without orders."""
    first, last = F.min("order_date"), F.max("order_date")
    if calendar:
        # ``greatest`` and ``least`` skip NULLs, which would turn an empty table into the whole calendar.
        first, last = (F.when(first.isNotNull(), c) for c in (F.greatest(first, F.lit(calendar[0])), F.least(last, F.lit(calendar[1]))))
    return date_spine(silver_orders.agg(first.alias("lo"), last.alias("hi"))).select(*calendar_columns("date_actual"))


def dim_customer(silver_customers: DataFrame) -> DataFrame:
    """One row per person, with the address of their most recently changed buyer record."""
    latest = latest_by_key(
        silver_customers,
        ["customer_unique_id"],
        order_by=["updated_at"],
        tie_breakers=["_ingested_at", "customer_id"],
    )
    return latest.select(
        F.col("customer_unique_id").alias("customer_sk"),
        "customer_unique_id",
        "customer_zip_code_prefix",
        "customer_city",
        "customer_state",
        "updated_at",
    )


def dim_product(silver_products: DataFrame) -> DataFrame:
    """Products with a display category: English name, else original name, else 'unknown'."""
    return silver_products.select(
        F.col("product_id").alias("product_sk"),
        "product_id",
        "product_category_name",
        F.coalesce("product_category_name_english", "product_category_name", F.lit("unknown")).alias(
            "product_category"
        ),
        "product_name_length",
        "product_description_length",
        "product_photos_qty",
        "product_weight_g",
        "product_length_cm",
        "product_height_cm",
        "product_width_cm",
        "updated_at",
    )


def valid_lines(silver_items: DataFrame) -> DataFrame:
    """Lines the fact may hold: unflagged, with price and freight present and not negative."""
    return silver_items.where(
        (F.col("is_quarantined") == 0) & (F.col("price") >= 0) & (F.col("freight_value") >= 0)
    )


def fct_order_items(silver_items: DataFrame, silver_orders: DataFrame, silver_customers: DataFrame) -> DataFrame:
    """One row per valid line whose order exists, with its order and buyer attached."""
    lines = valid_lines(silver_items).select(
        "order_item_key",
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        "order_date",
        "price",
        "freight_value",
        "updated_at",
        "_ingested_at",
    )
    orders = silver_orders.select("order_id", "customer_id", "order_status", "order_purchase_timestamp")
    buyers = silver_customers.select("customer_id", "customer_unique_id")
    # Orders meet their buyers first: lines are more and wider, so they are shuffled only once.
    joined = lines.join(orders.join(buyers, "customer_id", "left"), "order_id", "inner")
    return joined.select(
        "order_item_key",
        "order_id",
        "order_item_id",
        "customer_id",
        "customer_unique_id",
        F.col("customer_unique_id").alias("customer_sk"),
        "product_id",
        F.col("product_id").alias("product_sk"),
        "seller_id",
        "order_status",
        "order_date",
        date_key("order_date").alias("date_key"),
        "order_purchase_timestamp",
        "price",
        "freight_value",
        (F.col("price") + F.col("freight_value")).alias("gross_amount"),
        "updated_at",
        "_ingested_at",
    )


def fct_daily_sales(fact: DataFrame) -> DataFrame:
    """Per order date: orders, lines, revenue, freight, gross, average order value, buyers, canceled lines."""
    daily = fact.groupBy("date_key", "order_date").agg(
        F.countDistinct("order_id").alias("order_count"),
        F.count(F.lit(1)).alias("order_item_count"),
        exact_sum("price").alias("revenue"),
        exact_sum("freight_value").alias("freight_amount"),
        exact_sum("gross_amount").alias("gross_amount"),
        F.countDistinct("customer_unique_id").alias("customer_count"),
        F.count_if(F.col("order_status") == "canceled").alias("canceled_item_count"),
    )
    return daily.select(
        "date_key",
        "order_date",
        "order_count",
        "order_item_count",
        "revenue",
        "freight_amount",
        "gross_amount",
        F.when(F.col("order_count") == 0, F.lit(0.0))
        .otherwise(F.col("revenue") / F.col("order_count"))
        .alias("average_order_value"),
        "customer_count",
        F.col("canceled_item_count").cast("bigint").alias("canceled_item_count"),
    )


def build_gold(silver: dict[str, DataFrame], calendar: Calendar | None = None) -> dict[str, DataFrame]:
    """The five gold tables from the silver tables."""
    fact = fct_order_items(silver["silver_order_items"], silver["silver_orders"], silver["silver_customers"])
    return {
        "dim_date": dim_date(silver["silver_orders"], calendar),
        "dim_customer": dim_customer(silver["silver_customers"]),
        "dim_product": dim_product(silver["silver_products"]),
        "fct_order_items": fact,
        "fct_daily_sales": fct_daily_sales(fact),
    }
