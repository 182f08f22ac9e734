"""Column expressions shared by the models: parsing, cleaning, keys, flags, calendar.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal type used to add money exactly; the result is cast back to double.
EXACT_MONEY = "decimal(38,10)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_timestamp(c: str | Column) -> Column:
    """Source timestamp text ``YYYY-MM-DD HH:MM:SS`` as a zoneless timestamp; bad text is NULL."""
    return col(c).cast("string").try_cast("timestamp_ntz")


def utc_instant_sql(expression: str) -> str:
    """SQL for ISO-8601 text as the zoneless UTC instant it names; unparseable text is NULL.

    The offset is applied (``...T08:00:00+02:00`` becomes ``06:00:00``), text without one is read as UTC. The session
    time zone plays no part, so an hour that a local clock shows twice keeps its two instants.
    """
    text = f"CAST({expression} AS STRING)"
    instant = f"TIMESTAMPADD(MICROSECOND, UNIX_MICROS(TRY_CAST({text} AS TIMESTAMP)), TIMESTAMP_NTZ'1970-01-01 00:00:00')"
    return f"CASE WHEN {text} RLIKE ':[0-9.]+ *([A-Za-z]|[+-][0-9])' THEN {instant} ELSE TRY_CAST({text} AS TIMESTAMP_NTZ) END"


def utc_instant(column: str) -> Column:
    """A column of ISO-8601 text as zoneless UTC instants."""
    return F.expr(utc_instant_sql(f"`{column}`"))


def clean_lower(c: str | Column) -> Column:
    """Leading and trailing spaces removed, lower-cased; other characters kept."""
    return F.lower(F.trim(col(c)))


def clean_upper(c: str | Column) -> Column:
    """Leading and trailing spaces removed, upper-cased; other characters kept."""
    return F.upper(F.trim(col(c)))


def composite_key(*parts: str | Column) -> Column:
    """``<part1>-<part2>...``, numbers in decimal; the parts must be non-NULL."""
    return F.concat_ws("-", *[col(p).cast("string") for p in parts])


def flag(rule: Column) -> Column:
    """1 when the rule holds; 0 when it is false or NULL."""
    return F.when(rule, F.lit(1)).otherwise(F.lit(0)).cast("int")


def row_max_timestamp(cols: Iterable[str | Column]) -> Column:
    """Row-wise greatest of several timestamps, skipping NULLs; NULL when all are NULL."""
    cs = [col(c) for c in cols]
    if not cs:
        return F.lit(None).cast("timestamp_ntz")
    if len(cs) == 1:
        return cs[0]
    return F.greatest(*cs)


def exact_sum(c: str | Column) -> Column:
    """Sum of a double column added exactly as decimals, returned as a double.

    Plain double sums depend on the order rows meet in, so they differ
    between partitionings and between an incremental run and a rebuild. A value
    that is no number, or has over 28 digits before the point, raises an error.
    """
    return F.sum(col(c).cast(EXACT_MONEY)).cast("double")


def date_key(c: str | Column) -> Column:
    """``yyyymmdd`` as an integer."""
    d = col(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(c: str | Column) -> list[Column]:
    """Calendar attributes of a date: key, parts, ISO week, English names, weekend flag."""
    d = col(c)
    return [
        date_key(d).alias("date_key"),
        d.alias("date_actual"),
        F.year(d).cast("bigint").alias("year_number"),
        F.quarter(d).cast("bigint").alias("quarter_number"),
        F.month(d).cast("bigint").alias("month_number"),
        F.weekofyear(d).cast("bigint").alias("week_number"),
        F.dayofmonth(d).cast("bigint").alias("day_of_month"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.date_format(d, "MMMM").alias("month_name"),
        flag(F.dayofweek(d).isin(1, 7)).alias("is_weekend"),
    ]
