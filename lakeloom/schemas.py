"""Column names and types of every raw, silver, gold and control table.

These are the published contracts: gold schema checks compare written
tables against them, and CSV seed files are read back with them.
"""

from __future__ import annotations

from pyspark.sql import types as T
from pyspark.sql.types import StructType

LINEAGE_RAW = "updated_at timestamp_ntz, _ingested_at string, _source_file string, _batch_id string"
LINEAGE_TYPED = "updated_at timestamp_ntz, _ingested_at timestamp_ntz, _source_file string, _batch_id string"

# Source columns of the nine landed tables, as they arrive (before lineage).
SOURCE_COLUMNS: dict[str, str] = {
    "orders": (
        "order_id string, customer_id string, order_status string, order_purchase_timestamp string, "
        "order_approved_at string, order_delivered_carrier_date string, "
        "order_delivered_customer_date string, order_estimated_delivery_date string"
    ),
    "order_items": (
        "order_id string, order_item_id bigint, product_id string, seller_id string, "
        "shipping_limit_date string, price double, freight_value double"
    ),
    "order_payments": (
        "order_id string, payment_sequential bigint, payment_type string, "
        "payment_installments bigint, payment_value double"
    ),
    "order_reviews": (
        "review_id string, order_id string, review_score bigint, review_comment_title string, "
        "review_comment_message string, review_creation_date string, review_answer_timestamp string"
    ),
    "customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string"
    ),
    "products": (
        "product_id string, product_category_name string, product_name_lenght double, "
        "product_description_lenght double, product_photos_qty double, product_weight_g double, "
        "product_length_cm double, product_height_cm double, product_width_cm double"
    ),
    "sellers": "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string",
    "geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string"
    ),
    "category_translation": "product_category_name string, product_category_name_english string",
}

# Tables landed once per order date, and tables landed once as reference data.
DAILY_TABLES = ("orders", "order_items", "order_payments", "order_reviews", "customers")
REFERENCE_TABLES = ("products", "sellers", "geolocation", "category_translation")
ALL_TABLES = DAILY_TABLES + REFERENCE_TABLES

# File name of each table inside a landing folder.
LANDING_FILE = {
    "orders": "orders.parquet",
    "order_items": "order_items.parquet",
    "order_payments": "order_payments.parquet",
    "order_reviews": "order_reviews.parquet",
    "customers": "customers.parquet",
    "products": "products.parquet",
    "sellers": "sellers.parquet",
    "geolocation": "geolocation.parquet",
    "category_translation": "product_category_translation.parquet",
}


def bronze_name(table: str) -> str:
    return f"bronze_{table}"


def landed_columns(table: str) -> str:
    """Columns of a landing file: the source columns plus the change clocks."""
    daily = ", order_date date" if table in DAILY_TABLES else ""
    return f"{SOURCE_COLUMNS[table]}{daily}, updated_at timestamp_ntz"


def bronze_columns(table: str) -> str:
    """Columns of a raw table: landed columns plus the three arrival stamps."""
    return f"{landed_columns(table)}, _ingested_at string, _source_file string, _batch_id string"


SILVER: dict[str, str] = {
    "silver_orders": (
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz, order_date date, " + LINEAGE_TYPED
    ),
    "silver_order_items": (
        "order_item_key string, order_id string, order_item_id int, product_id string, seller_id string, "
        "shipping_limit_date timestamp_ntz, price double, freight_value double, order_date date, "
        + LINEAGE_TYPED + ", is_quarantined int"
    ),
    "silver_order_payments": (
        "payment_key string, order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double, order_date date, " + LINEAGE_TYPED
    ),
    "silver_order_reviews": (
        "review_id string, order_id string, review_score int, review_comment_title string, "
        "review_comment_message string, review_creation_date timestamp_ntz, "
        "review_answer_timestamp timestamp_ntz, order_date date, " + LINEAGE_TYPED
    ),
    "silver_customers": (
        "customer_id string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, order_date date, " + LINEAGE_TYPED
    ),
    "silver_products": (
        "product_id string, product_category_name string, product_category_name_english string, "
        "product_name_length int, product_description_length int, product_photos_qty int, "
        "product_weight_g double, product_length_cm double, product_height_cm double, "
        "product_width_cm double, " + LINEAGE_TYPED
    ),
    "silver_sellers": (
        "seller_id string, seller_zip_code_prefix string, seller_city string, seller_state string, "
        + LINEAGE_TYPED
    ),
    "silver_geolocation": (
        "geolocation_zip_code_prefix string, geolocation_lat double, geolocation_lng double, "
        "geolocation_city string, geolocation_state string, " + LINEAGE_TYPED
    ),
}
SILVER["silver_quarantine_order_items"] = SILVER["silver_order_items"]

GOLD: dict[str, str] = {
    "dim_customer": (
        "customer_sk string, customer_unique_id string, customer_zip_code_prefix string, "
        "customer_city string, customer_state string, updated_at timestamp_ntz"
    ),
    "dim_date": (
        "date_key int, date_actual date, year_number bigint, quarter_number bigint, month_number bigint, "
        "week_number bigint, day_of_month bigint, day_name string, month_name string, is_weekend int"
    ),
    "dim_product": (
        "product_sk string, product_id string, product_category_name string, product_category string, "
        "product_name_length int, product_description_length int, product_photos_qty int, "
        "product_weight_g double, product_length_cm double, product_height_cm double, "
        "product_width_cm double, updated_at timestamp_ntz"
    ),
    "fct_order_items": (
        "order_item_key string, order_id string, order_item_id int, customer_id string, "
        "customer_unique_id string, customer_sk string, product_id string, product_sk string, "
        "seller_id string, order_status string, order_date date, date_key int, "
        "order_purchase_timestamp timestamp_ntz, price double, freight_value double, gross_amount double, "
        "updated_at timestamp_ntz, _ingested_at timestamp_ntz"
    ),
    "fct_daily_sales": (
        "date_key int, order_date date, order_count bigint, order_item_count bigint, revenue double, "
        "freight_amount double, gross_amount double, average_order_value double, customer_count bigint, "
        "canceled_item_count bigint"
    ),
}

CONTROL: dict[str, str] = {
    "ingest_control": (
        "table_name string, load_type string, source_path string, file_name string, "
        "watermark_column string, last_batch_date date, destination_table string, is_active int"
    ),
    "backfill_globs": "folder_glob string",
    "landing_batches": "batch_date date",
    "run_log": (
        "run_id string, layer string, model string, table_name string, batch_date date, rows_read bigint, "
        "rows_written bigint, duration_seconds double, run_type string, started_at timestamp_ntz, "
        "finished_at timestamp_ntz"
    ),
}

# Published tables in build order, with the key each one is unique on.
PUBLISHED_KEYS: dict[str, tuple[str, ...]] = {
    "silver_orders": ("order_id",),
    "silver_order_items": ("order_item_key",),
    "silver_order_payments": ("payment_key",),
    "silver_order_reviews": ("review_id",),
    "silver_customers": ("customer_id",),
    "silver_products": ("product_id",),
    "silver_sellers": ("seller_id",),
    "silver_geolocation": ("geolocation_zip_code_prefix",),
    "silver_quarantine_order_items": ("order_item_key",),
    "dim_date": ("date_key",),
    "dim_customer": ("customer_sk",),
    "dim_product": ("product_sk",),
    "fct_order_items": ("order_item_key",),
    "fct_daily_sales": ("date_key",),
}
PUBLISHED = tuple(PUBLISHED_KEYS)


_SIMPLE_TYPES = {
    "string": T.StringType(),
    "int": T.IntegerType(),
    "bigint": T.LongType(),
    "double": T.DoubleType(),
    "boolean": T.BooleanType(),
    "date": T.DateType(),
    "timestamp": T.TimestampType(),
    "timestamp_ntz": T.TimestampNTZType(),
    "array<string>": T.ArrayType(T.StringType()),
}


def struct(ddl: str) -> StructType:
    """Parse a column list such as ``"a string, b int"`` into a StructType (no session needed)."""
    fields = []
    for part in ddl.split(","):
        name, dtype = part.strip().split(" ", 1)
        fields.append(T.StructField(name, _SIMPLE_TYPES[dtype.strip()], True))
    return StructType(fields)


def columns(ddl: str) -> list[str]:
    return [f.name for f in struct(ddl).fields]


def published_schema(name: str) -> StructType:
    if name in SILVER:
        return struct(SILVER[name])
    return struct(GOLD[name])
