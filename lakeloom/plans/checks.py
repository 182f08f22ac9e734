"""The declared quality suite of the published tables, and the contract checks.

``SUITE`` lists the 61 in-build checks: 24 not-null, 13 unique, 8
relationships, 3 accepted-value lists, 7 ranges, and one each of column
pair, distinct count, mean, recent data, row-count equality and the gross
invariant. ``quality_gate`` evaluates them after a build; the contract
functions (row bands, freshness, schemas) check published tables outside
the build.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.operators import quality as q
from lakeloom.operators.quality import Check, count_where

# Accepted order statuses, payment types and customer states.
ORDER_STATUSES = ("delivered", "shipped", "canceled", "unavailable", "invoiced", "processing", "created", "approved")
PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card", "not_defined")
STATES = (
    "AC", "AL", "AP", "AM", "BA", "CE", "DF", "ES", "GO", "MA", "MT", "MS", "MG", "PA",
    "PB", "PR", "PE", "PI", "RJ", "RN", "RS", "RO", "RR", "SC", "SP", "SE", "TO",
)

NOT_NULL = {
    "silver_orders": ("order_id", "customer_id", "order_date"),
    "silver_order_items": ("order_item_key", "order_id", "product_id", "seller_id"),
    "silver_order_payments": ("payment_key", "order_id"),
    "silver_order_reviews": ("review_id", "order_id", "review_score"),
    "silver_customers": ("customer_id", "customer_unique_id"),
    "silver_products": ("product_id",),
    "silver_sellers": ("seller_id",),
    "silver_geolocation": ("geolocation_zip_code_prefix",),
    "dim_customer": ("customer_sk",),
    "dim_date": ("date_key",),
    "dim_product": ("product_sk",),
    "fct_order_items": ("order_item_key", "price"),
    "fct_daily_sales": ("date_key", "revenue"),
}

UNIQUE = (
    ("silver_orders", "order_id"),
    ("silver_order_items", "order_item_key"),
    ("silver_order_payments", "payment_key"),
    ("silver_order_reviews", "review_id"),
    ("silver_customers", "customer_id"),
    ("silver_products", "product_id"),
    ("silver_sellers", "seller_id"),
    ("silver_geolocation", "geolocation_zip_code_prefix"),
    ("dim_customer", "customer_sk"),
    ("dim_date", "date_key"),
    ("dim_product", "product_sk"),
    ("fct_order_items", "order_item_key"),
    ("fct_daily_sales", "date_key"),
)

# (child model, child column, parent model, parent column)
RELATIONSHIPS = (
    ("silver_order_items", "order_id", "silver_orders", "order_id"),
    ("silver_order_items", "product_id", "silver_products", "product_id"),
    ("silver_order_items", "seller_id", "silver_sellers", "seller_id"),
    ("silver_order_payments", "order_id", "silver_orders", "order_id"),
    ("silver_order_reviews", "order_id", "silver_orders", "order_id"),
    ("fct_order_items", "customer_sk", "dim_customer", "customer_sk"),
    ("fct_order_items", "product_sk", "dim_product", "product_sk"),
    ("fct_order_items", "date_key", "dim_date", "date_key"),
)

ACCEPTED = (
    ("silver_orders", "order_status", ORDER_STATUSES),
    ("silver_order_payments", "payment_type", PAYMENT_TYPES),
    ("silver_customers", "customer_state", STATES),
)

# (model, column, min, max, row filter as SQL or None)
RANGES = (
    ("silver_order_items", "order_item_id", 1.0, 30.0, None),
    ("silver_order_items", "price", None, 15000.0, "is_quarantined = 0"),
    ("silver_order_items", "freight_value", 0.0, 2000.0, "is_quarantined = 0"),
    ("silver_order_payments", "payment_value", 0.0, 20000.0, None),
    ("silver_order_payments", "payment_installments", 0.0, 24.0, None),
    ("silver_order_reviews", "review_score", 1.0, 5.0, None),
    ("silver_products", "product_weight_g", 0.0, 50000.0, "product_weight_g IS NOT NULL"),
)

REVIEW_MEAN_BOUNDS = (3.5, 4.7)
RECENT_DAYS = 7.0
GROSS_TOLERANCE = 0.0001

# Full-size volume bands (inclusive) and the freshness limit of the contracts.
ROW_BANDS = (
    ("silver_orders", 80000, 120000),
    ("fct_order_items", 90000, 130000),
    ("dim_customer", 70000, 110000),
    ("fct_daily_sales", 400, 800),
)
FRESHNESS = (("silver_orders", "_ingested_at"), ("fct_order_items", "_ingested_at"))
FRESHNESS_MAX_DAYS = 7.0
GOLD_TABLES = ("dim_customer", "dim_date", "dim_product", "fct_order_items", "fct_daily_sales")


def _unique_frame(model: str, column: str):
    def frame(tables: Mapping[str, DataFrame]) -> DataFrame:
        return q.check_unique(tables[model], column).agg(F.count(F.lit(1)).alias("failures"))

    return frame


def _relationship_frame(child: str, column: str, parent: str, field: str):
    def frame(tables: Mapping[str, DataFrame]) -> DataFrame:
        return q.check_relationship(tables[child], column, tables[parent], field).agg(
            F.count(F.lit(1)).alias("failures")
        )

    return frame


def _row_count_equal_frame(tables: Mapping[str, DataFrame]) -> DataFrame:
    res = q.check_row_count_equal(
        tables["fct_order_items"], tables["silver_order_items"], where_b=F.col("is_quarantined") == 0
    )
    return res.select(F.when(F.col("passed"), 0).otherwise(1).alias("failures"))


def suite(as_of: dt.datetime, exclude_tags: Iterable[str] = ()) -> list[Check]:
    """The 61 declared checks, minus those carrying an excluded tag."""
    checks: list[Check] = []
    for model, cols in NOT_NULL.items():
        for c in cols:
            checks.append(Check(model, "not_null", c, measure=lambda c=c: count_where(F.col(c).isNull())))
    for model, c in UNIQUE:
        checks.append(Check(model, "unique", c, frame=_unique_frame(model, c)))
    for child, c, parent, field in RELATIONSHIPS:
        checks.append(
            Check(child, "relationships", c, frame=_relationship_frame(child, c, parent, field), params={"parent": parent})
        )
    for model, c, values in ACCEPTED:
        checks.append(
            Check(
                model,
                "accepted_values",
                c,
                measure=lambda c=c, values=values: count_where(F.col(c).isNotNull() & ~F.col(c).isin(*values)),
            )
        )
    for model, c, lo, hi, where in RANGES:
        checks.append(
            Check(
                model,
                "between",
                c,
                measure=lambda c=c, lo=lo, hi=hi, where=where: count_where(
                    q.between_violation(c, lo, hi, F.expr(where) if where else None)
                ),
                params={"min": lo, "max": hi},
            )
        )
    checks.append(
        Check(
            "silver_orders",
            "column_pair",
            "order_delivered_customer_date",
            measure=lambda: count_where(
                q.column_pair_violation("order_delivered_customer_date", "order_purchase_timestamp", True)
            ),
        )
    )
    checks.append(
        Check(
            "silver_orders",
            "distinct_count",
            "order_status",
            measure=lambda: F.when(F.countDistinct("order_status") > 1, 0).otherwise(1),
        )
    )
    lo, hi = REVIEW_MEAN_BOUNDS
    checks.append(
        Check(
            "silver_order_reviews",
            "mean_between",
            "review_score",
            measure=lambda: F.when(F.coalesce(F.avg("review_score").between(lo, hi), F.lit(True)), 0).otherwise(1),
            tags=("volume",),
        )
    )
    limit = F.lit(as_of).cast("timestamp_ntz") - F.make_dt_interval(secs=F.lit(RECENT_DAYS * 86400.0))
    checks.append(
        Check(
            "silver_orders",
            "recent_data",
            "_ingested_at",
            measure=lambda: F.when(F.coalesce(F.max("_ingested_at") >= limit, F.lit(False)), 0).otherwise(1),
            tags=("freshness",),
        )
    )
    checks.append(Check("fct_order_items", "row_count_equal", None, frame=_row_count_equal_frame, tags=("volume",)))
    checks.append(
        Check(
            "fct_order_items",
            "gross_equals",
            "gross_amount",
            measure=lambda: count_where(
                F.abs(F.col("gross_amount") - (F.col("price") + F.col("freight_value"))) > GROSS_TOLERANCE
            ),
        )
    )
    excluded = set(exclude_tags)
    return [c for c in checks if not excluded.intersection(c.tags)]


DEFAULT_AS_OF = dt.datetime(2018, 10, 20)


def quality_gate(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    exclude_tags: Iterable[str] = (),
    as_of: dt.datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """One row per included check: model, test, column_name, failures, passed."""
    report = q.run_checks(spark, tables, suite(as_of, exclude_tags))
    return report.drop("position")


def _subset(spark, tables, test: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    checks = [c for c in suite(as_of) if c.test == test]
    return q.run_checks(spark, tables, checks)


def check_not_null(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    return _subset(spark, tables, "not_null").select("model", "column_name", "failures", "passed")


def check_unique(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    return _subset(spark, tables, "unique").select("model", "column_name", "failures", "passed")


def check_relationships(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    parents = spark.createDataFrame(
        [(child, c, parent) for child, c, parent, _ in RELATIONSHIPS],
        "model string, column_name string, parent_model string",
    )
    report = _subset(spark, tables, "relationships")
    return report.join(F.broadcast(parents), ["model", "column_name"]).select(
        "model", "column_name", "parent_model", "failures", "passed"
    )


def check_value_ranges(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    bounds = spark.createDataFrame(
        [(m, c, lo, hi) for m, c, lo, hi, _ in RANGES],
        "model string, column_name string, min_value double, max_value double",
    )
    report = _subset(spark, tables, "between")
    return report.join(F.broadcast(bounds), ["model", "column_name"]).select(
        "model", "column_name", "min_value", "max_value", "failures", "passed"
    )


def check_accepted_values(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per distinct failing value: model, column_name, value, rows."""
    parts = [
        q.check_accepted_values(tables[model], c, values).select(
            F.lit(model).alias("model"), F.lit(c).alias("column_name"), "value", F.col("rows").cast("bigint")
        )
        for model, c, values in ACCEPTED
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def check_delivered_after_purchase(silver_orders: DataFrame) -> DataFrame:
    return q.check_column_pair(silver_orders, "order_delivered_customer_date", "order_purchase_timestamp").select(
        "order_id", "order_purchase_timestamp", "order_delivered_customer_date"
    )


def check_status_distinct_count(silver_orders: DataFrame) -> DataFrame:
    return q.check_distinct_count(silver_orders, "order_status", 1).select(
        F.col("distinct_count").cast("bigint"), "passed"
    )


def check_review_score_mean(silver_reviews: DataFrame) -> DataFrame:
    return q.check_mean_between(silver_reviews, "review_score", *REVIEW_MEAN_BOUNDS)


def check_recent_arrivals(silver_orders: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    return q.check_recent_data(silver_orders, "_ingested_at", as_of, RECENT_DAYS)


def check_fact_row_count_equal(fact: DataFrame, silver_items: DataFrame) -> DataFrame:
    return q.check_row_count_equal(fact, silver_items, where_b=F.col("is_quarantined") == 0)


def check_gross_reconciles(fact: DataFrame) -> DataFrame:
    return q.check_reconciles(fact, "gross_amount", F.col("price") + F.col("freight_value"), GROSS_TOLERANCE).select(
        "order_item_key", "price", "freight_value", "gross_amount"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_row_count_bands(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Row counts of four published tables against fixed inclusive bands; a missing table fails."""
    parts = []
    for name, lo, hi in ROW_BANDS:
        df = tables.get(name)
        if df is None:
            one = spark.createDataFrame([(None, False)], "row_count bigint, passed boolean")
        else:
            one = q.check_row_count_between(df, lo, hi)
        parts.append(
            one.select(
                F.lit(name).alias("dataset"),
                F.col("row_count").cast("bigint"),
                F.lit(lo).cast("bigint").alias("lower"),
                F.lit(hi).cast("bigint").alias("upper"),
                "passed",
            )
        )
    return _union(parts)


def check_freshness(
    spark: SparkSession, tables: Mapping[str, DataFrame | None], as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Age of the newest arrival in silver orders and the sales fact, against seven days."""
    parts = []
    for name, c in FRESHNESS:
        df = tables.get(name)
        if df is None:
            one = spark.createDataFrame([(None, None, False)], "max_ingested_at timestamp_ntz, age_days double, passed boolean")
        else:
            one = q.check_freshness(df, c, FRESHNESS_MAX_DAYS, as_of)
        parts.append(one.select(F.lit(name).alias("dataset"), "max_ingested_at", "age_days", "passed"))
    return _union(parts)


def check_gold_schemas(spark: SparkSession, tables: Mapping[str, DataFrame | None]) -> DataFrame:
    """Missing, extra and mistyped columns of the five gold tables; order ignored."""
    parts = [
        q.check_schema(spark, name, tables[name].schema if tables.get(name) is not None else None,
                       schemas.published_schema(name))
        for name in GOLD_TABLES
    ]
    return _union(parts)


def verify_contracts(
    spark: SparkSession, tables: Mapping[str, DataFrame | None], as_of: dt.datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Nine contracts as 11 (dataset, check, passed) rows; every one is evaluated, failures included."""
    bands = check_row_count_bands(spark, tables).select(
        "dataset", F.lit("row_count").alias("check"), "passed"
    )
    fresh = check_freshness(spark, tables, as_of).select("dataset", F.lit("freshness").alias("check"), "passed")
    problems = check_gold_schemas(spark, tables).groupBy("dataset").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(n,) for n in GOLD_TABLES], "dataset string")
    schema_rows = names.join(problems, "dataset", "left").select(
        "dataset", F.lit("schema").alias("check"), F.coalesce(F.col("n") == 0, F.lit(True)).alias("passed")
    )
    return bands.unionByName(fresh).unionByName(schema_rows)


class ContractsFailed(RuntimeError):
    """Raised by ``require_contracts`` when a published table breaks its contract."""


def require_contracts(results: DataFrame) -> None:
    """Raise unless every contract in ``results``, the rows of ``verify_contracts``, holds and there is at least one.

    A missing store fails too: its tables are missing, so their contracts don't hold.
    """
    rows = results.collect()
    failed = sorted(f"{r['dataset']}.{r['check']}" for r in rows if not r["passed"])
    if failed or not rows:
        raise ContractsFailed(f"contracts failed: {', '.join(failed)}" if rows else "no contracts to verify")


@dataclass(frozen=True)
class Rule:
    """An expression that must hold: per row, or, if it aggregates, per group of ``group_by`` (empty: the whole table)."""

    name: str
    model: str
    expression: str
    group_by: tuple[str, ...] | None = None
    where: str | None = None


RULES = (
    Rule("lines_complete", "silver_order_items", "max(order_item_id) = count(*)", ("order_id",)),
    Rule("payments_complete", "silver_order_payments", "max(payment_sequential) = count(*)", ("order_id",)),
    Rule("carrier_before_customer", "silver_orders", "order_delivered_customer_date >= order_delivered_carrier_date", where="order_status = 'delivered'"),
    Rule("not_all_canceled", "fct_daily_sales", "sum(canceled_item_count) < sum(order_item_count)", ()),
)


def check_expressions(tables: Mapping[str, DataFrame], rules: Iterable[Rule] = RULES) -> DataFrame:
    """For each rule the number of rows, groups or tables where it is false; NULL is no failure."""
    def run(rule: Rule) -> DataFrame:
        failing = q.check_expression(tables[rule.model], F.expr(rule.expression), rule.group_by, F.expr(rule.where) if rule.where else None)
        counted = failing.agg(F.count(F.lit(1)).alias("failures"))
        return counted.select(F.lit(rule.name).alias("check_name"), F.lit(rule.model).alias("model"), "failures", (F.col("failures") == 0).alias("passed"))

    return reduce(DataFrame.unionByName, map(run, rules))
