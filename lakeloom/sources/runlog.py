"""The append-only run log: one row per table written by a load or build run."""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from lakeloom import schemas

RUN_LOG_SCHEMA = schemas.CONTROL["run_log"]


def new_run_id() -> str:
    return uuid.uuid4().hex


@dataclass
class RunLog:
    """Collects log rows during a run and appends them in one write at the end."""

    run_id: str = field(default_factory=new_run_id)
    run_type: str = "incremental"
    rows: list[tuple] = field(default_factory=list)

    def add(
        self,
        layer: str,
        model: str,
        table_name: str | None,
        rows_read: int | None,
        rows_written: int | None,
        started_at: dt.datetime,
        finished_at: dt.datetime,
        batch_date: dt.date | None = None,
    ) -> None:
        seconds = max(0.0, (finished_at - started_at).total_seconds())
        self.rows.append(
            (
                self.run_id,
                layer,
                model,
                table_name,
                batch_date,
                rows_read,
                rows_written,
                seconds,
                self.run_type,
                started_at,
                finished_at,
            )
        )

    def frame(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(self.rows, RUN_LOG_SCHEMA)

    def append_to(self, spark: SparkSession, path: str) -> None:
        """Append this run's rows to the log at ``path``; never rewrites earlier rows."""
        self.frame(spark).coalesce(1).write.mode("append").parquet(path)


def read_run_log(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(path)


def utcnow() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
