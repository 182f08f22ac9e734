"""Jobs that compute one published table or report from the raw tables under ``root``.

Each job takes ``(spark, root)``, where ``root`` is the folder holding the
raw ``bronze_<table>.parquet`` tables, and returns a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans import gold, reports, silver, staging
from lakeloom.plans.build import build_tables
from lakeloom.sources.bronze import read_all_bronze, read_bronze

#: The date dimension covers these years at most.
CALENDAR = (dt.date(2016, 1, 1), dt.date(2019, 1, 1))


def stg_products(spark: SparkSession, root: str) -> DataFrame:
    return staging.stg_products(read_bronze(spark, root, "products"))


def silver_orders(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_orders(read_bronze(spark, root, "orders"))


def silver_order_items(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_order_items(read_bronze(spark, root, "order_items"))


def silver_order_payments(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_order_payments(read_bronze(spark, root, "order_payments"))


def silver_order_reviews(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_order_reviews(read_bronze(spark, root, "order_reviews"))


def silver_customers(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_customers(read_bronze(spark, root, "customers"))


def silver_products(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_products(read_bronze(spark, root, "products"), read_bronze(spark, root, "category_translation"))


def silver_sellers(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_sellers(read_bronze(spark, root, "sellers"))


def silver_geolocation(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_geolocation(read_bronze(spark, root, "geolocation"))


def silver_quarantine_order_items(spark: SparkSession, root: str) -> DataFrame:
    return silver.silver_quarantine_order_items(silver_order_items(spark, root))


def dim_date(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_date(silver_orders(spark, root), CALENDAR)


def dim_customer(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_customer(silver_customers(spark, root))


def dim_product(spark: SparkSession, root: str) -> DataFrame:
    return gold.dim_product(silver_products(spark, root))


def fct_order_items(spark: SparkSession, root: str) -> DataFrame:
    return gold.fct_order_items(
        silver_order_items(spark, root), silver_orders(spark, root), silver_customers(spark, root)
    )


def fct_daily_sales(spark: SparkSession, root: str) -> DataFrame:
    return gold.fct_daily_sales(fct_order_items(spark, root))


def revenue_trend_monthly(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_trend_monthly(fct_daily_sales(spark, root))


def top_categories(spark: SparkSession, root: str) -> DataFrame:
    return reports.top_categories(fct_order_items(spark, root), dim_product(spark, root), k=10)


def revenue_by_state(spark: SparkSession, root: str) -> DataFrame:
    return reports.revenue_by_state(fct_order_items(spark, root), dim_customer(spark, root))


def freight_share_by_category(spark: SparkSession, root: str) -> DataFrame:
    return reports.freight_share_by_category(fct_order_items(spark, root), dim_product(spark, root))


def gold_totals(spark: SparkSession, root: str) -> DataFrame:
    t = build_tables(read_all_bronze(spark, root))
    return reports.gold_totals(t["fct_order_items"], t["dim_customer"], t["fct_daily_sales"])


def payment_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return reports.payment_reconciliation(fct_order_items(spark, root), silver_order_payments(spark, root))


def seller_scorecard(spark: SparkSession, root: str) -> DataFrame:
    return reports.seller_scorecard(
        silver_sellers(spark, root), fct_order_items(spark, root), silver_orders(spark, root), silver_order_reviews(spark, root)
    )


def customer_cohorts(spark: SparkSession, root: str) -> DataFrame:
    return reports.customer_cohorts(fct_order_items(spark, root))
