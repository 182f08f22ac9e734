"""Reading folders that may not exist yet."""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_if_exists(read: Callable[[], DataFrame]) -> DataFrame | None:
    """The result of ``read``, or None if its folder doesn't exist. Any other error is raised."""
    try:
        return read()
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly below ``path``; none if it doesn't exist. Takes one listing and reads no data."""
    hadoop, place = spark._jvm.org.apache.hadoop.fs, spark._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    if not files.exists(place):
        return []
    return [p.getName() for p in hadoop.FileUtil.stat2Paths(files.listStatus(place))]


def write_record(spark: SparkSession, folder: str, number: int, record: dict) -> None:
    """Write a small record as one file below ``folder``. It appears whole or not at all."""
    path = spark._jvm.org.apache.hadoop.fs.Path
    files = path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    draft, final = path(f"{folder}/_{number:012d}"), path(f"{folder}/{number:012d}.json")
    out = files.create(draft, True)
    out.write(bytearray(json.dumps(record).encode()))
    out.close()
    if not files.rename(draft, final):
        raise FileExistsError(f"{final} exists: two writers at once")


def read_records(spark: SparkSession, folder: str) -> list[dict]:
    """The records below ``folder``, oldest first; none if it doesn't exist."""
    rows = read_if_exists(lambda: spark.read.text(folder, wholetext=True))
    found = [] if rows is None else rows.select(F.col("_metadata.file_name").alias("name"), "value").collect()
    return [json.loads(r["value"]) for r in sorted(found, key=lambda r: r["name"])]
