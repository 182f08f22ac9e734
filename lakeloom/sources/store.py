"""A folder of published Parquet tables, each replaced only after its new version is written.

Parquet tables accept neither MERGE nor DELETE, and Spark cannot overwrite
a path it is reading. So every publish writes a complete new version to its
own folder, and only then adds one small record (sequence, version) to the
table's pointer folder. Readers take the version with the highest
sequence. A record appears whole or not at all, so a crash leaves
either the old or the new version current, never a half-written one.
Assumes one writer per table.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lakeloom.sources.paths import read_records, write_record


class TableStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        # Current (sequence, version) per table, as this writer last saw it.
        self._current: dict[str, tuple[int, str]] = {}
        self._frames: dict[str, tuple[tuple[int, str], DataFrame]] = {}
        self._noted: dict[str, tuple[int, dict | None]] = {}

    def _pointer(self, name: str) -> str:
        return f"{self.root}/{name}/pointer"

    def _version_path(self, name: str, version: str) -> str:
        return f"{self.root}/{name}/versions/{version}"

    def current(self, name: str) -> tuple[int, str] | None:
        """(sequence, version) of the current version, or None when never published."""
        if name in self._current:
            return self._current[name]
        records = read_records(self.spark, self._pointer(name))
        if not records:
            return None
        self._current[name] = (records[-1]["seq"], records[-1]["version"])
        return self._current[name]

    def exists(self, name: str) -> bool:
        return self.current(name) is not None

    def read(self, name: str) -> DataFrame | None:
        cur = self.current(name)
        if cur is None:
            return None
        if name in self._frames and self._frames[name][0] == cur:
            return self._frames[name][1]
        df = self.spark.read.parquet(self._version_path(name, cur[1]))
        self._frames[name] = (cur, df)
        return df

    def publish(self, name: str, df: DataFrame, partition_by: Iterable[str] = ()) -> tuple[DataFrame, int]:
        """Write ``df`` as the next version of ``name``; returns (read-back frame, rows written)."""
        cur = self.current(name)
        seq = 1 if cur is None else cur[0] + 1
        version = f"v{seq:08d}-{uuid.uuid4().hex[:8]}"
        obs = Observation(f"publish_{name}_{version}".replace("-", "_"))
        writer = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
        parts = list(partition_by)
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self._version_path(name, version), compression="zstd")
        rows = int(obs.get.get("rows", 0))
        write_record(self.spark, self._pointer(name), seq, {"seq": seq, "version": version})
        self._current[name] = (seq, version)
        written = self.spark.read.schema(df.schema).parquet(self._version_path(name, version))
        self._frames[name] = ((seq, version), written)
        return written, rows

    def note(self, name: str, values: dict) -> None:
        """Replace a small set of values kept beside the tables, such as cursors."""
        seq = self._notes(name)[0] + 1
        write_record(self.spark, f"{self.root}/{name}/notes", seq, values)
        self._noted[name] = (seq, values)

    def noted(self, name: str) -> dict | None:
        """The values last given to ``note``; None when there are none."""
        return self._notes(name)[1]

    def _notes(self, name: str) -> tuple[int, dict | None]:
        if name not in self._noted:
            records = read_records(self.spark, f"{self.root}/{name}/notes")
            self._noted[name] = (len(records), records[-1] if records else None)
        return self._noted[name]
