"""Which state each order was published with, and when, recovered from the append-only raw rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.plans.silver import MODELS, ORDER_BY
from lakeloom.plans.staging import stg_orders


def order_status_history(bronze_orders: DataFrame) -> DataFrame:
    """Unbroken periods of each order's published status, one row each; the last one is open.

    The version published after a load run is the greatest of all that had arrived, so a running maximum over arrivals
    gives it. Each run's own greatest version is found first: a redelivered batch adds one row for each order at most.
    """
    model = MODELS["silver_orders"]
    versions = model.candidates(stg_orders(bronze_orders)).where("_ingested_at IS NOT NULL")
    ranked = F.struct(*ORDER_BY, *model.tie_breakers)  # NULL is least, as when silver orders are ranked
    runs = versions.groupBy("order_id", "_ingested_at").agg(F.max(ranked).alias("best"))
    by_run = Window.partitionBy("order_id").orderBy("_ingested_at")
    published = runs.select("order_id", "_ingested_at", F.max("best").over(by_run).order_status.alias("order_status"))
    first = F.row_number().over(by_run) == 1
    changed = first | ~F.col("order_status").eqNullSafe(F.lag("order_status").over(by_run))
    periods = published.withColumn("__changed", changed).where("__changed")
    return periods.select("order_id", "order_status", F.col("_ingested_at").alias("valid_from"), F.lead("_ingested_at").over(by_run).alias("valid_to"))
