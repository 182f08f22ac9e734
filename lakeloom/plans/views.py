"""The typed staging tables as catalog views over the raw tables: nothing is stored, and later appends show at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom import schemas
from lakeloom.plans.staging import STAGING_SPECS, projection
from lakeloom.sources.bronze import bronze_path, read_bronze

#: Kinds of columns whose raw text or number may name no value of the new type.
RETYPED = ("ts", "int", "count", "instant")


def view_name(table: str) -> str:
    return f"stg_{'product_category_translation' if table == 'category_translation' else table}"


def publish_staging_views(spark: SparkSession, root: str, database: str = "default") -> dict[str, str]:
    """Create or replace the nine views over the raw tables below ``root``; returns their full names by raw table."""
    names = {}
    for table in schemas.ALL_TABLES:
        names[table] = f"`{database}`.`{view_name(table)}`"
        columns = ", ".join(projection(read_bronze(spark, root, table, merge_schema=False).columns, STAGING_SPECS[table]))
        # The path is resolved anew at each use, so the view has files that came later.
        spark.sql(f"CREATE OR REPLACE VIEW {names[table]} AS SELECT {columns} FROM parquet.`{bronze_path(root, table)}`")
    return names


def lost_values(spark: SparkSession, root: str, names: dict[str, str]) -> DataFrame:
    """Per view and retyped column: the view's rows, and the raw values that became NULL."""
    parts = []
    for table, name in names.items():
        retyped = [(source, target) for source, kind, target in STAGING_SPECS[table] if kind in RETYPED]
        raw = read_bronze(spark, root, table, merge_schema=False).agg(*(F.count(F.col(s)).alias(f"raw_{t}") for s, t in retyped))
        typed = spark.table(name).agg(F.count(F.lit(1)).alias("rows"), *(F.count(F.col(t)).alias(t) for _, t in retyped))
        lost = F.array(*(F.struct(F.lit(t).alias("column_name"), "rows", (F.col(f"raw_{t}") - F.col(t)).alias("lost_values")) for _, t in retyped))
        parts.append(typed.crossJoin(raw).select(F.lit(view_name(table)).alias("view_name"), F.inline(lost)))  # one row each
    return reduce(DataFrame.unionByName, parts)
