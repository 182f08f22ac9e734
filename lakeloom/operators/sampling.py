"""Referentially consistent sampling of the raw tables.

A salted hash picks a stable sample of orders; every raw table is then cut
to the rows those orders reference, keeping every raw version, so that a
build on the slice sees the same shapes as a build on everything. The
sample size ``n`` bounds every key set used here, so the key sets are
broadcast into the semi-joins that cut the large tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import utc_instant
from lakeloom.operators.dedup import latest_by_key

DEFAULT_SALT = "ci-seeds"
DEFAULT_SAMPLE = 2000


def hash_sample_keys(orders: DataFrame, customers: DataFrame, n: int = DEFAULT_SAMPLE, salt: str = DEFAULT_SALT) -> DataFrame:
    """The first ``n`` order ids with a buyer record, ordered by md5(order_id || salt).

    Returns ``order_id`` and its 1-based ``sample_rank``. The top-n is taken
    per partition before one final merge, so nothing but n rows per task
    moves.
    """
    buyers = customers.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    candidates = (
        orders.where(F.col("order_id").isNotNull() & F.col("customer_id").isNotNull())
        .join(buyers, "customer_id", "left_semi")
        .select("order_id")
        .distinct()
        .withColumn("_h", F.md5(F.concat(F.col("order_id"), F.lit(salt))))
    )
    top = candidates.orderBy("_h", "order_id").limit(n)
    ranked = top.withColumn("sample_rank", F.row_number().over(Window.orderBy("_h", "order_id")).cast("int"))
    return ranked.select("order_id", "sample_rank")


def _keys(df: DataFrame, column: str, as_name: str | None = None) -> DataFrame:
    return df.select(F.col(column).alias(as_name or column)).where(F.col(as_name or column).isNotNull()).distinct()


def slice_geolocation(geolocation: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """One raw geolocation row per zip used by the sliced buyers or sellers, newest arrival first."""
    zips = (
        customers.select(F.col("customer_zip_code_prefix").alias("geolocation_zip_code_prefix"))
        .union(sellers.select(F.col("seller_zip_code_prefix").alias("geolocation_zip_code_prefix")))
        .where(F.col("geolocation_zip_code_prefix").isNotNull())
        .distinct()
    )
    rows = geolocation.join(zips, "geolocation_zip_code_prefix", "left_semi").withColumn(
        "_arrival", utc_instant("_ingested_at")
    )
    picked = latest_by_key(
        rows,
        ["geolocation_zip_code_prefix"],
        order_by=["_arrival", "updated_at"],
        tie_breakers=[
            "geolocation_lat",
            "geolocation_lng",
            "geolocation_city",
            "geolocation_state",
            "_ingested_at",
            "_source_file",
            "_batch_id",
        ],
    )
    return picked.select(*geolocation.columns)


def referential_slice(raw: Mapping[str, DataFrame], keys: DataFrame) -> dict[str, DataFrame]:
    """Every raw table cut to the sampled orders and exactly the rows they reference."""
    order_keys = F.broadcast(keys.select("order_id"))
    orders = raw["orders"].join(order_keys, "order_id", "left_semi")
    items = (
        raw["order_items"]
        .where(F.col("product_id").isNotNull() & F.col("seller_id").isNotNull())
        .join(order_keys, "order_id", "left_semi")
    )
    payments = raw["order_payments"].join(order_keys, "order_id", "left_semi")
    reviews = raw["order_reviews"].join(order_keys, "order_id", "left_semi")
    customers = raw["customers"].join(_keys(orders, "customer_id"), "customer_id", "left_semi")
    products = raw["products"].join(_keys(items, "product_id"), "product_id", "left_semi")
    sellers = raw["sellers"].join(_keys(items, "seller_id"), "seller_id", "left_semi")
    translation = raw["category_translation"].join(
        _keys(products, "product_category_name"), "product_category_name", "left_semi"
    )
    slices = {
        "orders": orders,
        "order_items": items,
        "order_payments": payments,
        "order_reviews": reviews,
        "customers": customers,
        "products": products,
        "sellers": sellers,
        "category_translation": translation,
        "geolocation": slice_geolocation(raw["geolocation"], customers, sellers),
    }
    return {t: df.select(*raw[t].columns) for t, df in slices.items()}


def restamp_lineage(df: DataFrame, ingested_at: str, label: str) -> DataFrame:
    """Overwrite the three arrival columns: one instant, and ``label`` as file and batch."""
    return (
        df.withColumn("_ingested_at", F.lit(ingested_at))
        .withColumn("_source_file", F.lit(label))
        .withColumn("_batch_id", F.lit(label))
    )


# (label, child table, child column, parent table, parent column)
ORPHAN_EDGES = (
    ("order_items.order_id", "order_items", "order_id", "orders", "order_id"),
    ("order_payments.order_id", "order_payments", "order_id", "orders", "order_id"),
    ("order_reviews.order_id", "order_reviews", "order_id", "orders", "order_id"),
    ("orders.customer_id", "orders", "customer_id", "customers", "customer_id"),
    ("order_items.product_id", "order_items", "product_id", "products", "product_id"),
    ("order_items.seller_id", "order_items", "seller_id", "sellers", "seller_id"),
)


def orphan_counts(slices: Mapping[str, DataFrame]) -> DataFrame:
    """Child rows, every version, whose value matches no parent value; a NULL child counts."""
    parts = []
    for label, child, ccol, parent, pcol in ORPHAN_EDGES:
        parents = slices[parent].select(F.col(pcol).alias(ccol)).where(F.col(ccol).isNotNull()).distinct()
        orphans = slices[child].join(parents, ccol, "left_anti")
        parts.append(orphans.agg(F.count(F.lit(1)).alias("orphans")).select(F.lit(label).alias("edge"), "orphans"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def slice_profile(slices: Mapping[str, DataFrame], sample: DataFrame) -> DataFrame:
    """One row: sample size, distinct statuses and states, score range and mean, arrival range."""
    parts = [
        sample.agg(F.count(F.lit(1)).alias("orders_sampled")),
        slices["orders"].agg(
            F.countDistinct("order_status").alias("distinct_order_status"),
            F.min("_ingested_at").alias("min_ingested_at"),
            F.max("_ingested_at").alias("max_ingested_at"),
        ),
        slices["order_reviews"].agg(
            F.min("review_score").alias("review_score_min"),
            F.max("review_score").alias("review_score_max"),
            F.round(F.avg(F.col("review_score").cast("double")), 4).alias("review_score_avg"),
        ),
        slices["customers"].agg(F.countDistinct("customer_state").alias("distinct_customer_state")),
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p, allowMissingColumns=True)
    return stacked.agg(
        F.max("orders_sampled").cast("bigint").alias("orders_sampled"),
        F.max("distinct_order_status").cast("bigint").alias("distinct_order_status"),
        F.max("review_score_min").cast("bigint").alias("review_score_min"),
        F.max("review_score_max").cast("bigint").alias("review_score_max"),
        F.max("review_score_avg").cast("double").alias("review_score_avg"),
        F.max("distinct_customer_state").cast("bigint").alias("distinct_customer_state"),
        F.max("min_ingested_at").alias("min_ingested_at"),
        F.max("max_ingested_at").alias("max_ingested_at"),
    )
