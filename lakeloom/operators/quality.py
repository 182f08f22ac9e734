"""Data-quality operators.

A check returns its violations; no rows means it passed. A NULL predicate is
not a violation. Besides the row-returning checks there is a fused runner:
each declared row-level check becomes one aggregate expression, and all
checks on a table are computed in a single pass over it, instead of one
job per check.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Row-returning checks ------------------------------------------------------


def check_not_null(df: DataFrame, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return df.where(F.col(column).isNull())


def check_unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values seen more than once, with how often."""
    return df.where(F.col(column).isNotNull()).groupBy(column).count().where(F.col("count") > 1)


def check_accepted_values(df: DataFrame, column: str, values: Sequence[str]) -> DataFrame:
    """Distinct values outside the accepted list, with their row counts; NULL passes."""
    bad = df.where(F.col(column).isNotNull() & ~F.col(column).isin(*values))
    return bad.groupBy(F.col(column).cast("string").alias("value")).agg(F.count(F.lit(1)).alias("rows"))


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field_name: str) -> DataFrame:
    """Child rows whose non-NULL key has no parent row."""
    parents = parent.select(F.col(field_name).alias(column)).where(F.col(column).isNotNull())
    return child.where(F.col(column).isNotNull()).join(parents, column, "left_anti")


def between_violation(column: str, lo: float | None, hi: float | None, where: Column | None = None) -> Column:
    """Predicate: the row passes the filter and its non-NULL value lies outside [lo, hi]."""
    c = F.col(column)
    outside = F.lit(False)
    if lo is not None:
        outside = outside | (c < F.lit(lo))
    if hi is not None:
        outside = outside | (c > F.lit(hi))
    cond = c.isNotNull() & outside
    if where is not None:
        cond = cond & F.coalesce(where, F.lit(False))
    return cond


def check_between(df: DataFrame, column: str, lo=None, hi=None, where: Column | None = None) -> DataFrame:
    """Rows whose value lies outside inclusive bounds; either bound and the filter are optional."""
    return df.where(between_violation(column, lo, hi, where))


def column_pair_violation(a: str, b: str, or_equal: bool = True) -> Column:
    """Predicate: ``a`` is not greater than (or equal to) ``b``; NULL on either side passes."""
    ok = F.col(a) >= F.col(b) if or_equal else F.col(a) > F.col(b)
    return F.coalesce(~ok, F.lit(False))


def check_column_pair(df: DataFrame, a: str, b: str, or_equal: bool = True, where: Column | None = None) -> DataFrame:
    """Rows where ``a`` fails to exceed (or equal) ``b``."""
    rows = df.where(where) if where is not None else df
    return rows.where(column_pair_violation(a, b, or_equal))


def check_expression(
    df: DataFrame, expression: Column, group_by: Sequence[str] | None = None, where: Column | None = None
) -> DataFrame:
    """Rows where ``expression`` is false; NULL is no failure.

    With ``group_by`` the expression aggregates, and the groups where it is false are returned; an empty list makes the whole table one group.
    """
    rows = df.where(where) if where is not None else df
    if group_by is None:
        return rows.where(~expression)
    return rows.groupBy(*group_by).agg(expression.alias("result")).where(~F.col("result"))


def check_reconciles(df: DataFrame, actual: str, expected: Column, tolerance: float = 0.0001) -> DataFrame:
    """Rows where ``actual`` differs from ``expected`` by more than the tolerance."""
    return df.where(F.abs(F.col(actual) - expected) > F.lit(tolerance))


def check_distinct_count(df: DataFrame, column: str, more_than: int = 1) -> DataFrame:
    """One row: distinct non-NULL values and whether there are more than ``more_than``."""
    return df.agg(F.countDistinct(column).alias("distinct_count")).withColumn(
        "passed", F.col("distinct_count") > F.lit(more_than)
    )


def check_mean_between(df: DataFrame, column: str, lo: float, hi: float) -> DataFrame:
    """One row: the mean of non-NULL values and whether it lies in [lo, hi]; NULL mean passes."""
    return df.agg(F.avg(F.col(column).cast("double")).alias("mean_score")).withColumn(
        "passed", F.coalesce(F.col("mean_score").between(lo, hi), F.lit(True))
    )


def check_recent_data(df: DataFrame, column: str, as_of: dt.datetime, days: float) -> DataFrame:
    """One row: the newest instant and whether it is no older than ``days`` before ``as_of``."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    limit = as_of_col - F.make_dt_interval(secs=F.lit(days * 86400.0))
    return df.agg(F.max(column).alias("max_ingested_at")).select(
        "max_ingested_at",
        as_of_col.alias("as_of"),
        F.coalesce(F.col("max_ingested_at") >= limit, F.lit(False)).alias("passed"),
    )


def age_days(newest: Column, as_of: Column) -> Column:
    """Fractional days from ``newest`` to ``as_of``, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", newest, as_of).cast("double") / F.lit(86_400_000_000.0)


def check_freshness(df: DataFrame, column: str, max_age_days: float, as_of: dt.datetime) -> DataFrame:
    """One row: newest arrival, its age in days, and whether the age is strictly below the limit."""
    as_of_col = F.lit(as_of).cast("timestamp_ntz")
    return df.agg(F.max(column).alias("max_ingested_at")).select(
        "max_ingested_at",
        age_days(F.col("max_ingested_at"), as_of_col).alias("age_days"),
        F.coalesce(age_days(F.col("max_ingested_at"), as_of_col) < F.lit(max_age_days), F.lit(False)).alias(
            "passed"
        ),
    )


def check_row_count_between(df: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
    """One row: the row count and whether it lies within the inclusive band."""
    n = F.count(F.lit(1))
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (n >= lo)
    if hi is not None:
        ok = ok & (n <= hi)
    return df.agg(n.alias("row_count"), ok.alias("passed"))


def check_row_count_equal(a: DataFrame, b: DataFrame, where_a: Column | None = None, where_b: Column | None = None) -> DataFrame:
    """One row: the two filtered row counts and whether they are equal."""
    left = (a.where(where_a) if where_a is not None else a).agg(F.count(F.lit(1)).alias("fact_rows"))
    right = (b.where(where_b) if where_b is not None else b).agg(F.count(F.lit(1)).alias("expected_rows"))
    stacked = left.unionByName(right, allowMissingColumns=True).agg(
        F.max("fact_rows").alias("fact_rows"), F.max("expected_rows").alias("expected_rows")
    )
    return stacked.withColumn("passed", F.col("fact_rows") == F.col("expected_rows"))


def schema_problems(actual: StructType | None, expected: StructType) -> list[tuple[str, str, str | None, str | None]]:
    """Missing, extra and mistyped columns; column order is ignored, names compare exactly."""
    if actual is None:
        return [(f.name, "missing", f.dataType.simpleString(), None) for f in expected.fields]
    have = {f.name: f.dataType.simpleString() for f in actual.fields}
    want = {f.name: f.dataType.simpleString() for f in expected.fields}
    problems: list[tuple[str, str, str | None, str | None]] = []
    for name, t in want.items():
        if name not in have:
            problems.append((name, "missing", t, None))
        elif have[name] != t:
            problems.append((name, "type", t, have[name]))
    for name, t in have.items():
        if name not in want:
            problems.append((name, "extra", None, t))
    return problems


def check_schema(spark: SparkSession, dataset: str, actual: StructType | None, expected: StructType) -> DataFrame:
    """Schema differences as rows (dataset, column_name, problem, expected_type, actual_type)."""
    rows = [(dataset, *p) for p in schema_problems(actual, expected)]
    return spark.createDataFrame(
        rows, "dataset string, column_name string, problem string, expected_type string, actual_type string"
    )


# Fused runner ---------------------------------------------------------------

REPORT_SCHEMA = "model string, test string, column_name string, failures bigint, passed boolean"


@dataclass(frozen=True)
class Check:
    """A declared check on one table.

    ``measure`` builds an aggregate column giving the number of failures
    (row checks) or 1/0 (one-row checks); ``frame`` instead builds a
    one-row DataFrame with ``failures`` from all tables, for checks that
    need their own shuffle or join (uniqueness, relationships).
    """

    model: str
    test: str
    column_name: str | None
    measure: Callable[[], Column] | None = None
    frame: Callable[[Mapping[str, DataFrame]], DataFrame] | None = None
    tags: tuple[str, ...] = ()
    params: dict = field(default_factory=dict, hash=False, compare=False)


def count_where(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False))).cast("bigint")


def run_checks(spark: SparkSession, tables: Mapping[str, DataFrame], checks: Iterable[Check]) -> DataFrame:
    """Evaluate checks; one report row per check, in declaration order.

    Row-level checks on the same table share one aggregation pass. A check
    on a table that is absent reports one failure.
    """
    checks = list(checks)
    parts: list[DataFrame] = []
    by_model: dict[str, list[tuple[int, Check]]] = {}
    for i, c in enumerate(checks):
        if c.measure is not None:
            by_model.setdefault(c.model, []).append((i, c))
    for model, items in by_model.items():
        if model not in tables:
            rows = [(i, c.model, c.test, c.column_name, 1) for i, c in items]
            parts.append(spark.createDataFrame(rows, "position int, model string, test string, column_name string, failures bigint"))
            continue
        agg = tables[model].agg(*[c.measure().alias(f"m{i}") for i, c in items])
        entries = [
            F.struct(
                F.lit(i).alias("position"),
                F.lit(c.model).alias("model"),
                F.lit(c.test).alias("test"),
                F.lit(c.column_name).cast("string").alias("column_name"),
                F.col(f"m{i}").cast("bigint").alias("failures"),
            )
            for i, c in items
        ]
        parts.append(agg.select(F.inline(F.array(*entries))))
    for i, c in enumerate(checks):
        if c.frame is None:
            continue
        try:
            one = c.frame(tables).select(F.col("failures").cast("bigint"))
        except KeyError:
            one = spark.createDataFrame([(1,)], "failures bigint")
        parts.append(
            one.select(
                F.lit(i).alias("position"),
                F.lit(c.model).alias("model"),
                F.lit(c.test).alias("test"),
                F.lit(c.column_name).cast("string").alias("column_name"),
                "failures",
            )
        )
    if not parts:
        return spark.createDataFrame([], REPORT_SCHEMA)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report.select(
        "position", "model", "test", "column_name", "failures", (F.col("failures") == 0).alias("passed")
    )
