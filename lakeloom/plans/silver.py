"""Silver models: one current row per business key, cleaned.

Each model is split in two so the full and incremental builds share it:
``candidates`` turns staged rows into cleaned silver-shaped rows (dropping
rows that miss a required column), and ``rank`` keeps the newest version
per key by ``updated_at`` then ``_ingested_at``, with the remaining columns
as tie-breakers. A full build ranks all candidates; an incremental build
ranks the new candidates together with the stored rows of the same keys.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.functions.columns import clean_lower, clean_upper, composite_key, flag
from lakeloom.operators.dedup import latest_by_key, merge_latest
from lakeloom.plans import staging

ORDER_BY = ("updated_at", "_ingested_at")


@dataclass(frozen=True)
class SilverModel:
    name: str
    source: str  # raw table it reads
    keys: tuple[str, ...]
    required: tuple[str, ...]
    shape: Callable[..., DataFrame]  # staged rows (+ lookups) -> silver-shaped rows

    @property
    def columns(self) -> list[str]:
        return schemas.columns(schemas.SILVER[self.name])

    @property
    def tie_breakers(self) -> list[str]:
        skip = {*self.keys, *ORDER_BY}
        return [c for c in self.columns if c not in skip]

    def candidates(self, staged: DataFrame, **lookups: DataFrame) -> DataFrame:
        cond = None
        for c in self.required:
            cond = F.col(c).isNotNull() if cond is None else cond & F.col(c).isNotNull()
        rows = staged.where(cond) if cond is not None else staged
        return self.shape(rows, **lookups).select(*self.columns)

    def rank(self, candidates: DataFrame) -> DataFrame:
        return latest_by_key(candidates, self.keys, ORDER_BY, tie_breakers=self.tie_breakers)

    def build(self, staged: DataFrame, **lookups: DataFrame) -> DataFrame:
        return self.rank(self.candidates(staged, **lookups))

    def merge(self, stored: DataFrame, new_candidates: DataFrame, few: bool = False) -> DataFrame:
        return merge_latest(stored.select(*self.columns), new_candidates, self.keys, ORDER_BY, self.tie_breakers, few)


def _orders(df: DataFrame) -> DataFrame:
    return df.withColumn("order_status", clean_lower("order_status")).withColumn(
        "order_date", F.coalesce(F.col("order_date"), F.to_date("order_purchase_timestamp"))
    )


def _items(df: DataFrame) -> DataFrame:
    return df.withColumn("order_item_key", composite_key("order_id", "order_item_id")).withColumn(
        "is_quarantined", flag((F.col("price") < 0) | (F.col("freight_value") < 0))
    )


def _payments(df: DataFrame) -> DataFrame:
    return df.withColumn("payment_key", composite_key("order_id", "payment_sequential")).withColumn(
        "payment_type", clean_lower("payment_type")
    )


def _identity(df: DataFrame) -> DataFrame:
    return df


def _place(prefix: str) -> Callable[[DataFrame], DataFrame]:
    def shape(df: DataFrame) -> DataFrame:
        return df.withColumn(f"{prefix}_city", clean_lower(f"{prefix}_city")).withColumn(
            f"{prefix}_state", clean_upper(f"{prefix}_state")
        )

    return shape


def _products(df: DataFrame, translation: DataFrame) -> DataFrame:
    # Every translation row of the same category (exact match) is a candidate;
    # the translation table holds one row per category name and stays small,
    # so the adaptive planner broadcasts it after measuring it.
    names = translation.select("product_category_name", "product_category_name_english")
    return df.join(names, "product_category_name", "left")


MODELS: dict[str, SilverModel] = {
    m.name: m
    for m in [
        SilverModel("silver_orders", "orders", ("order_id",), ("order_id",), _orders),
        SilverModel(
            "silver_order_items",
            "order_items",
            ("order_id", "order_item_id"),
            ("order_id", "order_item_id", "product_id"),
            _items,
        ),
        SilverModel(
            "silver_order_payments",
            "order_payments",
            ("order_id", "payment_sequential"),
            ("order_id", "payment_sequential"),
            _payments,
        ),
        SilverModel("silver_order_reviews", "order_reviews", ("review_id",), ("review_id", "order_id"), _identity),
        SilverModel(
            "silver_customers",
            "customers",
            ("customer_id",),
            ("customer_id", "customer_unique_id"),
            _place("customer"),
        ),
        SilverModel("silver_products", "products", ("product_id",), ("product_id",), _products),
        SilverModel("silver_sellers", "sellers", ("seller_id",), ("seller_id",), _place("seller")),
        SilverModel(
            "silver_geolocation",
            "geolocation",
            ("geolocation_zip_code_prefix",),
            ("geolocation_zip_code_prefix",),
            _place("geolocation"),
        ),
    ]
}


def lookups_for(model: SilverModel, staged: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Side inputs a model's candidates need, from the staged tables."""
    if model.name == "silver_products":
        return {"translation": staged["category_translation"]}
    return {}


def stage_all(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Staged views of every raw table present."""
    return {t: staging.stage(t)(df) for t, df in bronze.items()}


def build_silver(bronze: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """All eight keyed silver tables from the raw tables (a full build)."""
    staged = stage_all(bronze)
    return {
        name: m.build(staged[m.source], **lookups_for(m, staged))
        for name, m in MODELS.items()
    }


def silver_quarantine_order_items(items: DataFrame) -> DataFrame:
    """Silver lines held back from the fact: flagged, or with NULL price or freight."""
    cond = (F.col("is_quarantined") == 1) | F.col("price").isNull() | F.col("freight_value").isNull()
    return items.where(cond)


def silver_orders(bronze_orders: DataFrame) -> DataFrame:
    return MODELS["silver_orders"].build(staging.stg_orders(bronze_orders))


def silver_order_items(bronze_items: DataFrame) -> DataFrame:
    return MODELS["silver_order_items"].build(staging.stg_order_items(bronze_items))


def silver_order_payments(bronze_payments: DataFrame) -> DataFrame:
    return MODELS["silver_order_payments"].build(staging.stg_order_payments(bronze_payments))


def silver_order_reviews(bronze_reviews: DataFrame) -> DataFrame:
    return MODELS["silver_order_reviews"].build(staging.stg_order_reviews(bronze_reviews))


def silver_customers(bronze_customers: DataFrame) -> DataFrame:
    return MODELS["silver_customers"].build(staging.stg_customers(bronze_customers))


def silver_products(bronze_products: DataFrame, bronze_translation: DataFrame) -> DataFrame:
    translation = staging.stg_product_category_translation(bronze_translation)
    return MODELS["silver_products"].build(staging.stg_products(bronze_products), translation=translation)


def silver_sellers(bronze_sellers: DataFrame) -> DataFrame:
    return MODELS["silver_sellers"].build(staging.stg_sellers(bronze_sellers))


def silver_geolocation(bronze_geolocation: DataFrame) -> DataFrame:
    return MODELS["silver_geolocation"].build(staging.stg_geolocation(bronze_geolocation))
