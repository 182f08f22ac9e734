"""Allow and block rules for URLs, looked up in a sorted array of digests.

A rule names a host and the beginning of a path. Its 64-bit digest lies in a sorted array, which the workers of a machine
map into memory from one shared file. The keys that could fit a URL are its host and parent domains, each with the
beginnings of its path that have the length of some rule's path. They are found by binary search,
a whole batch at a time, and confirmed against the stored text of the rule, so that colliding digests do no harm.

Defined results: a NULL URL, or one without ``://``, has an empty host and path. No rule fits it, so it gets the
default verdict. Repeated rows get equal results.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from lakeloom.llm.common import map_batches

_LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


@dataclass(frozen=True)
class UrlRule:
    """``place`` is a host and the beginning of a path, like ``example.com/en/``."""

    verdict: str
    place: str


def split_url(url: str | None) -> tuple[str, str]:
    """Host and path of a URL."""
    _, mark, rest = (url or "").partition("://")
    rest = rest.partition("#")[0].partition("?")[0] if mark else ""
    host, slash, path = rest.partition("/")
    return host.translate(_LOWER), slash + path


class DigestArray:
    """A set of texts as three mapped arrays: sorted digests, the places of the texts, and the texts."""

    PARTS = ("digests", "ends", "texts")

    def __init__(self, digests: np.ndarray, ends: np.ndarray, texts: np.ndarray, digest=xxhash.xxh64_intdigest):
        self.digests, self.ends, self.texts, self.digest = digests, ends, texts, digest

    @classmethod
    def of(cls, keys: Sequence[str], digest=xxhash.xxh64_intdigest) -> DigestArray:
        coded = sorted({k.encode() for k in keys}, key=lambda k: (digest(k), k))
        digests = np.array([digest(k) for k in coded], np.uint64)
        ends = np.cumsum([0, *map(len, coded)], dtype=np.int64)
        return cls(digests, ends, np.frombuffer(b"".join(coded), np.uint8), digest)

    def share(self, spark: SparkSession) -> str:
        """Hand the arrays to every machine of the cluster; returns the name to open them by."""
        name, folder = f"urls-{uuid.uuid4().hex}", tempfile.mkdtemp(prefix="urls-")
        for part in self.PARTS:  # the session serves the files from this folder of the driver as long as it lives
            np.save(file := f"{folder}/{name}-{part}.npy", getattr(self, part))
            spark.sparkContext.addFile(file)
        return name

    @classmethod
    def open(cls, name: str) -> DigestArray:
        return cls(*(np.load(SparkFiles.get(f"{name}-{part}.npy"), mmap_mode="r") for part in cls.PARTS))

    def holds(self, keys: Sequence[str]) -> np.ndarray:
        """Which of ``keys`` are in the set."""
        coded = [k.encode() for k in keys]
        digests = np.fromiter(map(self.digest, coded), np.uint64, len(coded))
        place = np.searchsorted(self.digests, digests)
        found = np.zeros(len(keys), bool)
        open_ = np.arange(len(keys))
        while len(open_ := open_[(place[open_] < len(self.digests))]):
            open_ = open_[self.digests[place[open_]] == digests[open_]]
            same = np.array([self.texts[self.ends[p] : self.ends[p + 1]].tobytes() == coded[i] for i, p in zip(open_, place[open_])], bool)
            found[open_[same]] = True
            open_ = open_[~same]
            place[open_] += 1  # another text with the same digest
        return found


def judge_urls(pages: DataFrame, rules: Sequence[UrlRule], default: str = "allow") -> DataFrame:
    """Per page its ``host``, ``path``, the longest ``rule`` that fits, and the ``verdict``."""
    verdicts = {r.place: r.verdict for r in rules}
    lengths = sorted({len(p) - p.index("/") for p in verdicts})
    most = max((p.partition("/")[0].count(".") + 1 for p in verdicts), default=1)
    name = DigestArray.of(list(verdicts)).share(pages.sparkSession)

    def candidates(host: str, path: str) -> list[str]:
        # A rule's host has at most ``most`` labels, so longer parent domains can't fit.
        labels = host.rsplit(".", most)[-most:] if host.count(".") >= most else host.split(".")
        domains = [".".join(labels[i:]) for i in range(len(labels))]
        return [d + path[:n] for d in domains for n in lengths if len(path) >= n]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = DigestArray.open(name)
        for batch in batches:
            urls = [split_url(u) for u in batch.column("url").to_pylist()]
            keys = [candidates(*u) for u in urls]
            held = iter(known.holds([k for own in keys for k in own]))
            fits = [max((k for k in own if next(held)), key=len, default=None) for own in keys]
            given = [verdicts.get(f, default) for f in fits]
            texts = (pa.array(x, pa.string()) for x in ([u[0] for u in urls], [u[1] for u in urls], fits, given))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), *texts], ["page_id", "host", "path", "rule", "verdict"])

    schema = f"page_id {pages.schema['page_id'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return map_batches(pages.select("page_id", "url"), judge, schema)
