"""Helpers shared by the text operators: materialised steps, word patterns and Arrow slices."""

from __future__ import annotations

import shutil
import tempfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lakeloom.session import scratch_dir

#: Blanks that separate words: space and the ASCII controls from tab to carriage return.
BLANKS = "[\\x20\\x09-\\x0D]+"
#: Bytes of text that one step of a Python task works on; a longer document is a step of its own.
SLICE_BYTES = 2 << 20
#: Sessions whose workers have this package.
_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Let the Python workers of the session import this package, wherever the session was started."""
    context, package = spark.sparkContext, Path(__file__).resolve().parents[1]
    if context.applicationId in _SHIPPED or not package.is_dir():  # a package in an archive came with --py-files
        return
    # The driver serves the archive from this folder as long as the session lives.
    archive = Path(tempfile.mkdtemp(prefix="package-")) / package.name
    context.addPyFile(shutil.make_archive(str(archive), "zip", package.parent, package.name))
    _SHIPPED.add(context.applicationId)


def map_batches(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """``df.mapInArrow`` with this package on the workers."""
    ship_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the shared scratch folder and read it back.

    This cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def n_words(text: Column) -> Column:
    """Number of words between blanks; 0 for NULL."""
    parts = F.split(text, BLANKS)
    # The pattern takes whole runs of blanks, so only the first and the last part can be empty.
    edges = (F.element_at(parts, 1) == "").cast("long") + ((F.size(parts) > 1) & (F.element_at(parts, -1) == "")).cast("long")
    return F.coalesce(F.size(parts).cast("long") - edges, F.lit(0).cast("long"))


def binary_text(text: str = "text") -> Column:
    """The text as UTF-8 bytes, so that Python tasks split words at ASCII blanks only."""
    return F.col(text).cast("binary")


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that the texts of each piece hold about ``limit`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = np.diff(offsets(batch.column(column)))
        part = (np.cumsum(sizes) - sizes) // limit
        starts = np.flatnonzero(np.diff(part, prepend=-1))
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def offsets(texts: pa.Array) -> np.ndarray:
    """Byte offsets of the values of a string or binary array, one more than it has values."""
    wide = pa.types.is_large_binary(texts.type) or pa.types.is_large_string(texts.type)
    ends = np.frombuffer(texts.buffers()[1], np.int64 if wide else np.int32)
    return ends[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
