"""Typed staging views of the raw tables.

Each is a projection of its raw table: text is cast to string, everything
else goes through ``try_cast`` so an unparseable value becomes NULL instead
of failing the job, and the two misspelled product columns are renamed.
No row is filtered, so Catalyst folds these projections into the scans.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame

from lakeloom.functions.columns import utc_instant_sql


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


# SQL for each kind, given the quoted source column. Expressions are passed
# to ``selectExpr`` as text, which builds the projection in one call.
_KIND_SQL = {
    "text": "CAST({c} AS STRING)",
    "int": "TRY_CAST({c} AS INT)",
    "bigint": "TRY_CAST({c} AS BIGINT)",
    "double": "TRY_CAST({c} AS DOUBLE)",
    "date": "TRY_CAST({c} AS DATE)",
    "count": "TRY_CAST(ROUND(TRY_CAST({c} AS DOUBLE)) AS INT)",
    "ts": "TRY_CAST(CAST({c} AS STRING) AS TIMESTAMP_NTZ)",
    "ntz": "TRY_CAST({c} AS TIMESTAMP_NTZ)",
    "instant": utc_instant_sql("{c}"),
}
_NULL_TYPE = {"text": "STRING", "count": "DOUBLE", "ts": "STRING", "ntz": "TIMESTAMP_NTZ", "instant": "STRING"}


def conform(df: DataFrame, spec: list[tuple[str, str, str]]) -> DataFrame:
    """Project to ``(source, kind, target)`` triples.

    Kinds: ``text`` (cast), ``int`` / ``bigint`` / ``double`` / ``date``
    (``try_cast``), ``count`` (double rounded to int), ``ts`` (source
    timestamp text), ``ntz`` (an existing timestamp) and ``instant`` (ISO
    text with offset, as the zoneless UTC instant). A source column missing
    from the file set becomes a typed NULL.
    """
    return df.selectExpr(*projection(df.columns, spec))


def projection(columns: Iterable[str], spec: list[tuple[str, str, str]]) -> list[str]:
    """The SQL expressions of ``conform`` for a table with these columns."""
    present = set(columns)
    exprs = []
    for source, kind, target in spec:
        if kind not in _KIND_SQL:
            raise ValueError(f"unknown kind {kind!r}")
        c = _quote(source) if source in present else f"CAST(NULL AS {_NULL_TYPE.get(kind, kind.upper())})"
        exprs.append(f"{_KIND_SQL[kind].format(c=c)} AS {_quote(target)}")
    return exprs


_LINEAGE = [
    ("updated_at", "ntz", "updated_at"),
    ("_ingested_at", "instant", "_ingested_at"),
    ("_source_file", "text", "_source_file"),
    ("_batch_id", "text", "_batch_id"),
]
_DAILY_LINEAGE = [("order_date", "date", "order_date"), *_LINEAGE]


def _same(kind: str, *names: str) -> list[tuple[str, str, str]]:
    return [(n, kind, n) for n in names]


STAGING_SPECS: dict[str, list[tuple[str, str, str]]] = {
    "orders": [
        *_same("text", "order_id", "customer_id", "order_status"),
        *_same(
            "ts",
            "order_purchase_timestamp",
            "order_approved_at",
            "order_delivered_carrier_date",
            "order_delivered_customer_date",
            "order_estimated_delivery_date",
        ),
        *_DAILY_LINEAGE,
    ],
    "order_items": [
        ("order_id", "text", "order_id"),
        ("order_item_id", "int", "order_item_id"),
        *_same("text", "product_id", "seller_id"),
        ("shipping_limit_date", "ts", "shipping_limit_date"),
        *_same("double", "price", "freight_value"),
        *_DAILY_LINEAGE,
    ],
    "order_payments": [
        ("order_id", "text", "order_id"),
        ("payment_sequential", "int", "payment_sequential"),
        ("payment_type", "text", "payment_type"),
        ("payment_installments", "int", "payment_installments"),
        ("payment_value", "double", "payment_value"),
        *_DAILY_LINEAGE,
    ],
    "order_reviews": [
        *_same("text", "review_id", "order_id"),
        ("review_score", "int", "review_score"),
        *_same("text", "review_comment_title", "review_comment_message"),
        *_same("ts", "review_creation_date", "review_answer_timestamp"),
        *_DAILY_LINEAGE,
    ],
    "customers": [
        *_same(
            "text",
            "customer_id",
            "customer_unique_id",
            "customer_zip_code_prefix",
            "customer_city",
            "customer_state",
        ),
        *_DAILY_LINEAGE,
    ],
    "products": [
        *_same("text", "product_id", "product_category_name"),
        ("product_name_lenght", "count", "product_name_length"),
        ("product_description_lenght", "count", "product_description_length"),
        ("product_photos_qty", "count", "product_photos_qty"),
        *_same("double", "product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm"),
        *_LINEAGE,
    ],
    "sellers": [
        *_same("text", "seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
        *_LINEAGE,
    ],
    "geolocation": [
        ("geolocation_zip_code_prefix", "text", "geolocation_zip_code_prefix"),
        *_same("double", "geolocation_lat", "geolocation_lng"),
        *_same("text", "geolocation_city", "geolocation_state"),
        *_LINEAGE,
    ],
    "category_translation": [
        *_same("text", "product_category_name", "product_category_name_english"),
        *_LINEAGE,
    ],
}


def stage(table: str) -> Callable[[DataFrame], DataFrame]:
    spec = STAGING_SPECS[table]
    return lambda df: conform(df, spec)


stg_orders = stage("orders")
stg_order_items = stage("order_items")
stg_order_payments = stage("order_payments")
stg_order_reviews = stage("order_reviews")
stg_customers = stage("customers")
stg_products = stage("products")
stg_sellers = stage("sellers")
stg_geolocation = stage("geolocation")
stg_product_category_translation = stage("category_translation")
