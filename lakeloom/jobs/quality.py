"""Jobs that run the declared checks and contracts on tables built from the raw tables under ``root``.

In-build checks run on the lazily built tables; the contract jobs (row
bands, freshness, schemas, verification) run on tables as published, so
they first build and write them to a fresh folder under the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloom.plans import build, checks
from lakeloom.session import scratch_dir
from lakeloom.sources.bronze import read_all_bronze
from lakeloom.sources.store import TableStore


def _tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return build.build_tables(read_all_bronze(spark, root))


def _published(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    store = TableStore(spark, scratch_dir(spark, "published"))
    result = build.build_full_refresh(spark, read_all_bronze(spark, root), store, gate=False)
    return result.tables


def check_not_null(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_not_null(spark, _tables(spark, root))


def check_unique(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_unique(spark, _tables(spark, root))


def check_relationships(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_relationships(spark, _tables(spark, root))


def check_accepted_values(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_accepted_values(_tables(spark, root))


def check_value_ranges(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_value_ranges(spark, _tables(spark, root))


def check_delivered_after_purchase(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_delivered_after_purchase(_tables(spark, root)["silver_orders"])


def check_expressions(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_expressions(_tables(spark, root))


def check_status_distinct_count(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_status_distinct_count(_tables(spark, root)["silver_orders"])


def check_review_score_mean(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_review_score_mean(_tables(spark, root)["silver_order_reviews"])


def check_recent_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_recent_arrivals(_tables(spark, root)["silver_orders"], checks.DEFAULT_AS_OF)


def check_fact_row_count_equal(spark: SparkSession, root: str) -> DataFrame:
    t = _tables(spark, root)
    return checks.check_fact_row_count_equal(t["fct_order_items"], t["silver_order_items"])


def check_gross_reconciles(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_gross_reconciles(_tables(spark, root)["fct_order_items"])


def check_row_count_bands(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_row_count_bands(spark, _tables(spark, root))


def check_freshness(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_freshness(spark, _tables(spark, root), checks.DEFAULT_AS_OF)


def check_gold_schemas(spark: SparkSession, root: str) -> DataFrame:
    return checks.check_gold_schemas(spark, _published(spark, root))


def quality_gate(spark: SparkSession, root: str) -> DataFrame:
    return checks.quality_gate(spark, _published(spark, root), (), checks.DEFAULT_AS_OF)


def verify_contracts(spark: SparkSession, root: str) -> DataFrame:
    return checks.verify_contracts(spark, _published(spark, root), checks.DEFAULT_AS_OF)
