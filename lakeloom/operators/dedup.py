"""Keyed state operators: latest version per key, arrival filter, upserts.

``latest_by_key`` ranks with ``row_number`` and keeps rank 1. Spark turns
that filter into a partial ``WindowGroupLimit`` before the shuffle, so each
map task ships at most one row per key: a key holding a third of all rows
costs one row per input partition, not a third of the table in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


EPOCH_WATERMARK = "1900-01-01 00:00:00"
#: Up to so many keys are sent to every task, as 64-bit hashes, to find their rows without a shuffle of the table.
FEW_KEYS = 10_000_000


def _sql_name(c: str) -> str:
    return "`" + c.replace("`", "``") + "`"


def latest_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("updated_at", "_ingested_at"),
    required: Sequence[str] = (),
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (descending, NULLs last).

    Rows with a NULL key or NULL required column are dropped first.
    ``tie_breakers`` (also descending, NULLs last) make the order total, so
    the same input always gives the same winner, however it is split.
    """
    needed = list(dict.fromkeys([*keys, *required]))
    if needed:
        df = df.where(" AND ".join(f"{_sql_name(c)} IS NOT NULL" for c in needed))
    order = ", ".join(f"{_sql_name(c)} DESC NULLS LAST" for c in [*order_by, *tie_breakers])
    part = ", ".join(_sql_name(k) for k in keys)
    rank = F.expr(f"row_number() OVER (PARTITION BY {part} ORDER BY {order})")
    return df.withColumn("_rank", rank).where("_rank = 1").drop("_rank")


def new_arrivals(source: DataFrame, watermark: Column | str | None, arrival: Column | None = None) -> DataFrame:
    """Rows of ``source`` whose arrival instant is strictly after ``watermark``.

    ``watermark`` is a literal instant, a one-value column expression, or
    None for a first build (no filter). ``arrival`` is the instant to
    compare; by default the typed ``_ingested_at`` column.
    """
    if watermark is None:
        return source
    mark = F.lit(watermark).cast("timestamp_ntz") if isinstance(watermark, str) else watermark
    arr = F.col("_ingested_at") if arrival is None else arrival
    return source.where(arr > mark)


def split_by_keys(rows: DataFrame, batch: DataFrame, keys: Sequence[str], few: bool = False) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two: those whose key occurs in ``batch``, and all others, among them every row with a NULL in its key.

    With ``few`` (``batch`` has at most ``FEW_KEYS`` rows) keys are compared by a hash that goes to every task, so ``rows`` is
    not shuffled. The first part may then hold a row of another key with the same hash; the second never misses one.
    """
    if not few:
        found = batch.select(*keys).distinct()
        return tuple(rows.join(found, list(keys), how).select(*rows.columns) for how in ("left_semi", "left_anti"))
    present = " AND ".join(f"{_sql_name(k)} IS NOT NULL" for k in keys)
    key = F.when(F.expr(present), F.xxhash64(*[F.col(_sql_name(k)).cast(rows.schema[k].dataType) for k in keys]))
    found = F.broadcast(batch.where(present).select(key.alias("_key")))
    return tuple(rows.withColumn("_key", key).join(found, "_key", how).select(*rows.columns) for how in ("left_semi", "left_anti"))


def upsert(target: DataFrame, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Delete-and-insert: target rows whose key is in the batch are replaced by the batch rows.

    The batch wins even when its version is older; use ``merge_latest`` to
    let the newer version survive.
    """
    keep = target.join(batch.select(*keys).distinct(), list(keys), "left_anti").select(*target.columns)
    return keep.unionByName(batch.select(*target.columns))


def merge_latest(
    target: DataFrame,
    batch: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str] = ("updated_at", "_ingested_at"),
    tie_breakers: Sequence[str] = (),
    few: bool = False,
) -> DataFrame:
    """Upsert that keeps, per key, the newest of the stored row and the batch rows.

    Only stored rows whose key occurs in the batch are re-ranked; the rest
    pass through untouched, so the re-ranking shuffle is the size of the
    batch, not of the table. The result equals ranking everything at once.
    With ``few``, as in ``split_by_keys``, finding them takes no shuffle either.
    """
    cols = target.columns
    batch = batch.select(*cols)
    touched, untouched = split_by_keys(target, batch, keys, few)
    ranked = latest_by_key(touched.unionByName(batch), keys, order_by, tie_breakers=tie_breakers)
    return untouched.unionByName(ranked.select(*cols))
