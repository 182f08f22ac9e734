"""Token ids in ORC files: documents in id order, with row indexes and Bloom filters on the document id.

ORC stores the ids with integer run-length encoding, in stripes that tasks can read in parallel. Minimum and maximum
ids of stripes and row groups, and the Bloom filters, let a reader skip what it doesn't look for.

Each file is one range of document ids, written by one task. A row holds the number of its file and the ids before it in
that file, so the position of a document in the whole stream needs only one total per file.

Defined results: a NULL text is encoded like an empty one, to the end id alone. Repeated document ids keep
all their rows, in text order. Documents with a NULL id come first. An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import map_batches, offsets, slices
from lakeloom.llm.token_encoding import encoder

STRIPE_BYTES = 16 << 20


def _schema(docs: DataFrame) -> str:
    return f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, part int, start long, ids array<int>"


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 0) -> None:
    """Encode every text of ``docs`` and write the ids to ORC files under the new folder ``path``."""
    definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, start, tokenizer = TaskContext.get().partitionId(), 0, encoder(definition)
        for batch in slices(batches, "text"):
            texts = (t or "" for t in batch.column("text").to_pylist())
            end = np.array([end_id], "<u4").tobytes()
            coded = [ids + end for ids in tokenizer.encode(texts)]
            ends = np.concatenate(([0], np.cumsum([len(x) // 4 for x in coded], dtype=np.int64)))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(coded), "<i4")))
            columns = [batch.column("doc_id"), pa.array(np.full(len(coded), part, np.int32)), pa.array(start + ends[:-1]), ids]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start", "ids"])
            start += int(ends[-1])

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    writer = map_batches(ordered, encode, _schema(docs)).write.option("orc.stripe.size", STRIPE_BYTES)
    writer.option("orc.create.index", "true").option("orc.bloom.filter.columns", "doc_id").option("compression", "zstd").orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of such a folder: ``doc_id``, ``part``, ``start`` within the part, and ``ids``."""
    return spark.read.orc(path)


def token_report(spark: SparkSession, path: str) -> DataFrame:
    """Per document of the files: ids before it, its number of ids, and the CRC-32 of their bytes."""
    stored = read_token_files(spark, path)

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("ids")
            ends = offsets(lists)
            ids = np.asarray(lists.values).astype("<u4", copy=False)
            crc = [zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])]
            columns = [batch.column("doc_id"), batch.column("part"), batch.column("start"), pa.array(np.diff(ends)), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "part", "start", "n_tokens", "ids_crc32"])

    schema = _schema(stored).replace("ids array<int>", "n_tokens long, ids_crc32 long")
    rows = map_batches(stored, check, schema)
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    sizes = stored.groupBy("part").agg(F.sum(F.size("ids").cast("long")).alias("held"))
    before = sizes.select("part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    return rows.join(before, "part").select("doc_id", (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32")
