"""Report queries over the star schema.

Fact rows are aggregated to one row per dimension key before they meet the
dimension, so the join sees one row per product or person instead of one
per sales line, and a hot product or buyer is combined map-side.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.functions.columns import EXACT_MONEY, exact_sum


def _exact(c: str):
    return F.sum(F.col(c).cast(EXACT_MONEY))


def revenue_trend_monthly(daily_sales: DataFrame) -> DataFrame:
    """Revenue, orders and lines per calendar month of the order date."""
    return (
        daily_sales.groupBy(
            F.year("order_date").cast("bigint").alias("year_number"),
            F.month("order_date").cast("bigint").alias("month_number"),
        )
        .agg(
            exact_sum("revenue").alias("revenue"),
            F.sum("order_count").cast("bigint").alias("order_count"),
            F.sum("order_item_count").cast("bigint").alias("order_item_count"),
        )
    )


def _category_totals(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Exact revenue, freight and line count per display category of matched products."""
    per_product = fact.groupBy("product_sk").agg(
        _exact("price").alias("revenue_exact"),
        _exact("freight_value").alias("freight_exact"),
        F.count(F.lit(1)).alias("order_item_count"),
    )
    matched = per_product.join(dim_product.select("product_sk", "product_category"), "product_sk", "inner")
    return matched.groupBy("product_category").agg(
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("freight_exact").alias("freight_exact"),
        F.sum("order_item_count").cast("bigint").alias("order_item_count"),
    )


def top_categories(fact: DataFrame, dim_product: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` display categories with the highest revenue; ties by name."""
    totals = _category_totals(fact, dim_product).select(
        "product_category", F.col("revenue_exact").cast("double").alias("revenue"), "order_item_count"
    )
    order = [F.col("revenue").desc(), F.col("product_category").asc()]
    top = totals.orderBy(*order).limit(k)
    ranked = top.withColumn("category_rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("category_rank", "product_category", "revenue", "order_item_count")


def freight_share_by_category(fact: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Freight over revenue per display category; NULL when revenue is 0."""
    totals = _category_totals(fact, dim_product)
    freight = F.col("freight_exact").cast("double")
    revenue = F.col("revenue_exact").cast("double")
    return totals.select(
        "product_category",
        freight.alias("freight_amount"),
        revenue.alias("revenue"),
        F.when(revenue == 0, F.lit(None).cast("double")).otherwise(freight / revenue).alias("freight_share"),
    )


def revenue_by_state(fact: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Revenue, orders and people per state of each person's latest address.

    Every order belongs to one person, so distinct orders per person add up
    to distinct orders per state. Lines without a person skip the join: a
    NULL key would otherwise pile into a single join task.
    """
    known = fact.where(F.col("customer_sk").isNotNull())
    unknown = fact.where(F.col("customer_sk").isNull())
    per_person = known.groupBy("customer_sk").agg(
        _exact("price").alias("revenue_exact"), F.countDistinct("order_id").alias("orders")
    )
    placed = per_person.join(dim_customer.select("customer_sk", "customer_state"), "customer_sk", "left")
    by_state = placed.groupBy("customer_state").agg(
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("orders").alias("orders"),
        F.count("customer_sk").alias("people"),
    )
    nobody = unknown.agg(
        _exact("price").alias("revenue_exact"),
        F.countDistinct("order_id").alias("orders"),
        F.lit(0).cast("bigint").alias("people"),
        F.count(F.lit(1)).alias("lines"),
    ).where(F.col("lines") > 0).select(
        F.lit(None).cast("string").alias("customer_state"), "revenue_exact", "orders", "people"
    )
    merged = by_state.unionByName(nobody).groupBy("customer_state").agg(
        F.sum("revenue_exact").alias("revenue_exact"),
        F.sum("orders").alias("orders"),
        F.sum("people").alias("people"),
    )
    return merged.select(
        "customer_state",
        F.col("revenue_exact").cast("double").alias("revenue"),
        F.col("orders").cast("bigint").alias("order_count"),
        F.col("people").cast("bigint").alias("customer_count"),
    )


def gold_totals(fact: DataFrame, dim_customer: DataFrame, daily_sales: DataFrame) -> DataFrame:
    """One row: fact lines, people, sales days and revenue, for reconciling runs."""
    parts = [
        fact.agg(
            F.count(F.lit(1)).alias("item_count"),
            F.coalesce(exact_sum("price"), F.lit(0.0)).alias("revenue"),
        ),
        dim_customer.agg(F.count(F.lit(1)).alias("customer_count")),
        daily_sales.agg(F.count(F.lit(1)).alias("sales_days")),
    ]
    stacked = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(
        parts[2], allowMissingColumns=True
    )
    return stacked.agg(
        F.max("item_count").cast("bigint").alias("item_count"),
        F.max("customer_count").cast("bigint").alias("customer_count"),
        F.max("sales_days").cast("bigint").alias("sales_days"),
        F.max("revenue").alias("revenue"),
    )


def payment_reconciliation(fact: DataFrame, silver_payments: DataFrame) -> DataFrame:
    """Per order what its fact rows say is owed and what was paid; balanced within half a cent.

    Both sides are summed to one row per order before they meet, so lines and payments never multiply each other.
    """
    owed = fact.groupBy("order_id").agg(exact_sum("gross_amount").alias("owed"))
    paid = silver_payments.groupBy("order_id").agg(exact_sum("payment_value").alias("paid"))
    balanced = F.coalesce(F.abs(F.col("owed") - F.col("paid")) < 0.005, F.lit(False))
    return owed.join(paid, "order_id", "full").select("order_id", "owed", "paid", balanced.alias("balanced"))


def seller_scorecard(sellers: DataFrame, fact: DataFrame, silver_orders: DataFrame, silver_reviews: DataFrame) -> DataFrame:
    """Each seller's orders, revenue, share of late deliveries and mean review score.

    An order and its reviews count once for every seller on it, however many of its lines are theirs.
    """
    per_order = fact.groupBy("seller_id", "order_id").agg(_exact("price").alias("price"))
    arrival, promised = F.to_date("order_delivered_customer_date"), F.to_date("order_estimated_delivery_date")
    late = silver_orders.select("order_id", (arrival > promised).cast("int").alias("late"))
    scores = silver_reviews.groupBy("order_id").agg(F.sum("review_score").alias("score"), F.count("review_score").alias("reviews"))
    per_seller = per_order.join(late, "order_id", "left").join(scores, "order_id", "left").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("price").cast("double").alias("revenue"),
        F.avg("late").alias("late_share"),
        F.try_divide(F.sum("score"), F.sum("reviews")).alias("mean_review_score"),
    )
    return sellers.select("seller_id", "seller_state").join(per_seller, "seller_id", "left").select(
        "seller_id", "seller_state", F.coalesce("order_count", F.lit(0)).cast("bigint").alias("order_count"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"), "late_share", "mean_review_score",
    )


def customer_cohorts(fact: DataFrame) -> DataFrame:
    """How many of the people who first bought in a month came back in each later month, and what they spent.

    Each cohort has a row for every month up to the latest one with sales. Lines without a known person don't count.
    """
    known = fact.where("customer_unique_id IS NOT NULL AND order_date IS NOT NULL")
    spent = known.groupBy("customer_unique_id", F.trunc("order_date", "month").alias("month")).agg(_exact("price").alias("revenue_exact"))
    spent = spent.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_unique_id")))
    active = spent.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("customers"), F.sum("revenue_exact").cast("double").alias("revenue"))
    # From here on there is at most one row for each pair of months.
    latest = active.agg(F.max("month")).scalar()
    cohorts = active.where("month = cohort_month").select("cohort_month", F.col("customers").alias("cohort_size"))
    months = cohorts.withColumn("month", F.explode(F.sequence("cohort_month", latest, F.expr("INTERVAL 1 MONTH"))))
    return months.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month",
        F.months_between("month", "cohort_month").cast("int").alias("months_later"),
        "cohort_size",
        F.coalesce("customers", F.lit(0)).alias("customers"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
    )


#: Figures compared between two builds of the daily sales.
RESTATED = ("order_count", "order_item_count", "canceled_item_count", "revenue")


def restated_sales_days(before: DataFrame, after: DataFrame) -> DataFrame:
    """Days up to the last one of ``before`` whose daily sales differ in ``after``; revenue by half a cent or more.

    A day that only one of them has counts as 0 in the other.
    """
    def figures(sales: DataFrame, side: str) -> DataFrame:
        return sales.select("order_date", *(F.col(c).alias(f"{c}_{side}") for c in RESTATED))

    last = before.agg(F.max("order_date")).scalar()
    both = figures(before, "before").join(figures(after.where(F.col("order_date") <= last), "after"), "order_date", "full").na.fill(0)
    counts = reduce(Column.__or__, (F.col(f"{c}_before") != F.col(f"{c}_after") for c in RESTATED[:-1]))
    # Rounding takes away what doubles add to or lack from a difference of exactly half a cent.
    restated = counts | (F.round(F.abs(F.col("revenue_before") - F.col("revenue_after")), 6) >= 0.005)
    return both.where(F.col("order_date").isNotNull() & restated).select("order_date", *(f"{c}_{side}" for c in RESTATED for side in ("before", "after")))
