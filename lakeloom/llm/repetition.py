"""Quality rules on repetition: suffix arrays find the passages that a document repeats.

The suffixes of a document that begin with a repeated word triple are sorted by prefix doubling. The longest common
prefix of neighbours in that order is the longest passage at each position that occurs elsewhere in the
document. The union of these passages gives the covered fraction, the longest of them the longest repeat.

Defined results: a NULL text has no words and fails the base rules, as does an empty one. Texts of any length
are read whole. Repeated rows are judged alike, each by itself, and an empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import binary_text, map_batches, offsets, slices

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = b"#*$%&|<>"
BLANK_BYTES = b" \t\n\v\f\r"
WINDOW = 3


@dataclass(frozen=True)
class RepetitionLimits:
    """When a document is rejected: too short, too repetitive in triples, or in longer passages."""

    min_words: int = 50
    max_repeat_percent: int = 50
    #: Shortest repeated passage that counts, in words.
    min_passage: int = 8
    max_covered: float = 0.3
    max_longest: int = 200


def _table(members: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(members)).astype(np.uint8)


#: 1 for each byte that begins a code point which is not a blank.
_WORD_CHAR = ((np.arange(256) & 0xC0) != 0x80).astype(np.uint8) & (1 - _table(BLANK_BYTES))
_SYMBOL = _table(SYMBOLS)


def _totals(values: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``values`` between consecutive ``ends``."""
    return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[ends])


def _begin(*columns: np.ndarray) -> np.ndarray:
    """For each row of the sorted ``columns``, the place of the first row that equals it."""
    change = np.append(True, np.logical_or.reduce([np.diff(c) != 0 for c in columns]))
    return np.maximum.accumulate(np.where(change, np.arange(len(change)), 0))


def repeated_lengths(words: np.ndarray, repeated: np.ndarray) -> np.ndarray:
    """For each position, the words of the longest passage from there that its document holds elsewhere too.

    ``words`` has a number for each word of each document, equal only within a document. ``repeated`` has the positions whose
    next three words occur again. Passages of under three words count as 0.
    """
    n = len(words)
    longest = np.zeros(n, np.int64)
    if not len(repeated):
        return longest
    padded = np.append(words, -np.arange(1, 2 * WINDOW))  # past the end, nothing is equal
    # A rank is the place at which the suffixes that are still equal begin in the suffix array.
    places = np.union1d(repeated, repeated + WINDOW)
    heads = [padded[places + i] for i in range(WINDOW)]
    order = np.lexsort(heads[::-1])
    rank = np.zeros(n + WINDOW, np.int64)
    rank[places[order]] = _begin(*(h[order] for h in heads))
    tied, levels, step = repeated, [], WINDOW
    while len(tied):
        levels.append((step, rank.copy()))
        key = rank[tied] * (len(places) + 1) + rank[tied + step]
        order = np.argsort(key)
        tied, first = tied[order], _begin(key[order])
        rank[tied] += first - _begin(rank[tied])
        tied = tied[np.bincount(first)[first] > 1]
        step *= 2
    suffixes = repeated[np.argsort(rank[repeated])]
    left, right = suffixes[:-1].copy(), suffixes[1:].copy()
    common = np.zeros(len(left), np.int64)
    for step, ranks in reversed(levels):
        same = ranks[left] == ranks[right]
        for end in (common, left, right):
            end[same] += step
    for _ in range(WINDOW - 1):
        same = (padded[left] == padded[right]) & (common > 0)
        for end in (common, left, right):
            end[same] += 1
    longest[suffixes[:-1]] = common
    np.maximum.at(longest, suffixes[1:], common)
    return longest


def measure(texts: pa.Array, min_passage: int) -> dict[str, np.ndarray]:
    """The counts of the base rules, the fraction of words in repeated passages and the longest repeat."""
    docs = [t or b"" for t in texts.to_pylist()]
    split = [t.split() for t in docs]
    lengths = np.fromiter(map(len, split), np.int64, len(docs))
    ends = np.concatenate(([0], np.cumsum(lengths)))
    numbers = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64, ends[-1])
    n, vocabulary = len(words), max(len(numbers), 1)
    doc = np.repeat(np.arange(len(docs)), lengths)

    pairs, _ = pd.factorize(words[:-1] * vocabulary + words[1:])
    whole = np.flatnonzero(doc[:-2] == doc[2:])
    keys = (doc[whole] * (n + 1) + pairs[whole]) * vocabulary + words[whole + 2]
    codes, _ = pd.factorize(keys)
    again = np.zeros(n + 2, bool)
    twice = whole[np.bincount(codes, minlength=1)[codes] > 1]
    for shift in range(WINDOW):
        again[twice + shift] = True

    repeat = repeated_lengths(doc * vocabulary + words, twice)
    longest = np.zeros(len(docs), np.int64)
    filled = np.flatnonzero(lengths)
    if len(filled):
        longest[filled] = np.maximum.reduceat(repeat, ends[filled])
    passages = np.flatnonzero(repeat >= min_passage)
    edges = np.bincount(passages, minlength=n + 1) - np.bincount(passages + repeat[passages], minlength=n + 1)
    covered = _totals(np.cumsum(edges)[:n] > 0, ends)

    data = np.frombuffer(b"".join(docs), np.uint8)
    places = np.concatenate(([0], np.cumsum(np.fromiter(map(len, docs), np.int64, len(docs)))))
    lines = [[x for x in t.split(b"\n") if x.strip()] if b"\n" in t else () for t in docs]
    return {
        "n_words": lengths,
        "word_chars": _totals(_WORD_CHAR[data], places),
        "n_symbols": _totals(_SYMBOL[data], places),
        "n_dup_lines": np.fromiter((len(x) - len(set(x)) for x in lines), np.int64, len(docs)),
        "n_repeat_words": _totals(again[:n], ends),
        "covered_fraction": covered / np.maximum(lengths, 1),
        "longest_repeat": longest,
    }


def verdicts(found: dict[str, np.ndarray], limits: RepetitionLimits) -> tuple[np.ndarray, np.ndarray]:
    """Which documents fail the base rules, and which are kept."""
    n = found["n_words"]
    failed = (n < limits.min_words) | (100 * found["n_repeat_words"] > limits.max_repeat_percent * n)
    fine = (found["covered_fraction"] <= limits.max_covered) & (found["longest_repeat"] <= limits.max_longest)
    return failed, ~failed & fine


def repetition_report(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """One row per document with its counts, ``base_failed`` and ``kept``."""
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {', '.join(f'{c} long' for c in COUNTS)}, "
        "base_failed boolean, kept boolean, covered_fraction double, longest_repeat long"
    )

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = measure(batch.column("text"), limits.min_passage)
            failed, kept = verdicts(found, limits)
            columns = {c: found[c] for c in COUNTS} | {"base_failed": failed, "kept": kept}
            columns |= {c: found[c] for c in ("covered_fraction", "longest_repeat")}
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id")} | {k: pa.array(v) for k, v in columns.items()})

    return map_batches(docs.select("doc_id", binary_text().alias("text")), judge, schema)


def drop_repetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits()) -> DataFrame:
    """The documents that pass, with all their columns."""

    def passing(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            text = batch.column("text")
            found = measure(text.cast(pa.large_binary() if pa.types.is_large_string(text.type) else pa.binary()), limits.min_passage)
            yield batch.filter(pa.array(verdicts(found, limits)[1]))

    return map_batches(docs, passing, docs.schema)
