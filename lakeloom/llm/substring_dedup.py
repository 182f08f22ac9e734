"""Passages that occur more than once in a corpus, by relative Lempel-Ziv parsing.

Each document is parsed into factors: stretches that also stand at an earlier place of the corpus. What to compare with
comes from an index of reference blocks. A block is a short run of words, an anchor, with its surroundings up to the next
anchors on both sides. Every window of ``window`` words holds an anchor, and equal windows hold equal ones, wherever they
stand. The index names the first place of each anchor that occurs repeatedly, over all documents.

Parsing a document goes from anchor to anchor: as long as the surroundings agree and the places in the reference follow
each other, the factor grows. A factor of at least a window is a repeated passage, here and in the reference. A factor
ends where the reference goes on differently, but other documents may go on alike. So the windows across the ends
of factors, and those of first places, are compared exactly, by a 128-bit hash of their words.

No document is compared with another one: what moves between machines is a few numbers for each anchor and each open
window, and the texts themselves twice, by their key. Anchors that a large part of the corpus shares
are counted before they move.

Defined results: NULL and blank texts have no words; texts shorter than a window keep all words. Rows that repeat id and text
repeat each other's windows, so all words that windows cover go. NULL ids are ids like any other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import binary_text, map_batches, slices, stored
from lakeloom.llm.word_hashes import RUNS, RUNS_AGAIN, RunHashes, Words, sliding

WINDOW = 35
#: Words of an anchor.
ANCHOR = 10
#: Bytes of text whose words are hashed together.
SLICE = 1 << 19
#: Words whose removal one number tells.
MASK = 64

LETTERS = np.ones(256, bool)
LETTERS[[0x20, *range(0x09, 0x0E)]] = False


def _key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def _key_type(docs: DataFrame) -> str:
    return f"struct<doc_id: {docs.schema['doc_id'].dataType.simpleString()}, text_hash: bigint>"


class ParsedText:
    """The words of a column of texts with the anchors among them. Places count from the first text's first word."""

    def __init__(self, texts: pa.Array, window: int):
        self.words, self.window = Words(texts, LETTERS), window
        n = len(self.words.hashes)
        self.text_of, self.runs = self.words.text_of(), RunHashes(self.words.hashes, RUNS)
        if n < window:
            self.anchors = self.whole = self.starts = np.empty(0, np.int64)
            return
        first = np.arange(n - ANCHOR + 1)
        self.grams = self.runs.of(first, first + ANCHOR)
        #: Least anchor hash of each window that lies in one text.
        self.least = sliding(np.minimum, self.grams, window - ANCHOR + 1)
        self.whole = self.text_of[: n - window + 1] == self.text_of[window - 1 :]
        edge = np.zeros(window - ANCHOR, np.uint64)
        highest = sliding(np.maximum, np.concatenate((edge, np.where(self.whole, self.least, 0), edge)), window - ANCHOR + 1)
        self.anchors = np.flatnonzero((highest == self.grams) & (self.grams > 0))

    def surroundings(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each anchor the words before it and after its start that belong to its block, and the block's hash."""
        at, text, firsts = self.anchors, self.text_of[self.anchors], self.words.firsts
        joined = text[1:] == text[:-1]
        begin, end = firsts[text], firsts[text + 1]
        begin[1:] = np.where(joined, at[:-1], begin[1:])
        end[:-1] = np.where(joined, at[1:] + ANCHOR, end[:-1])
        inner = np.append(False, joined).astype(np.uint64) + np.uint64(2) * np.append(joined, False).astype(np.uint64)
        before = at - begin
        block = self.runs.of(begin, end) ^ (inner + np.uint64(4) * before.astype(np.uint64)) * np.uint64(RUNS)
        return before, end - at, block


def index_anchors(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Every anchor of ``docs``: its hash, its ``place`` in ``doc``, and the extent and hash of its block."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            parsed = ParsedText(batch.column("text"), window)
            if not len(parsed.anchors):
                continue
            before, after, block = parsed.surroundings()
            text = parsed.text_of[parsed.anchors]
            numbers = (parsed.anchors - parsed.words.firsts[text], before, after)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(text)), pa.array(parsed.grams[parsed.anchors].view(np.int64)),
                 *(pa.array(x.astype(np.int32)) for x in numbers), pa.array(block.view(np.int64))],
                ["doc", "anchor", "place", "before", "after", "block"])

    texts = docs.select(_key(), F.coalesce(binary_text(), F.lit(b"")).alias("text"))
    return map_batches(texts, find, f"doc {_key_type(docs)}, anchor long, place int, before int, after int, block long")


def reference_places(anchors: DataFrame) -> DataFrame:
    """Per document its repeated anchors, each with the first place of that anchor in the corpus.

    ``same`` says that the blocks agree at both places, ``alike`` that they agree at all places of the anchor.
    """
    first = F.min(F.struct("doc", "place", "block"))
    index = anchors.groupBy("anchor").agg(first.alias("first"), (F.min("block") == F.max("block")).alias("alike"), F.count(F.lit(1)).alias("n"))
    found = anchors.join(stored(index.where("n > 1").drop("n"), "reference-blocks"), "anchor")
    own = F.col("first.doc") == F.col("doc")
    reference = F.when(~(own & (F.col("first.place") == F.col("place"))), F.col("first.doc"))
    place = F.struct("place", "before", "after", "alike", (F.col("first.block") == F.col("block")).alias("same"),
                     reference.alias("reference"), F.col("first.place").alias("reference_place"))
    # A document that is there repeatedly names each of its anchors repeatedly; one is enough.
    return found.groupBy("doc").agg(F.collect_set(place).alias("places"))


def _runs(follows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last members of runs; ``follows`` says which members go on with the run of the one before."""
    starts = np.flatnonzero(~follows)
    return starts, np.append(starts[1:], len(follows)) - 1


def _claims(batch: pa.RecordBatch, window: int) -> pa.Table:
    """Repeated passages of a batch of documents, and the windows that are still open."""
    parsed = ParsedText(batch.column("text"), window)
    lists = batch.column("places")
    found, text = lists.flatten(), np.repeat(np.arange(len(batch)), np.diff(lists.offsets.to_numpy()))
    column = {name: found.field(i) for i, name in enumerate(f.name for f in found.type)}
    at = column["place"].to_numpy() + parsed.words.firsts[text]
    order = np.argsort(at)
    at, text, references = at[order], text[order], column["reference"].take(pa.array(order))
    before, after, alike, same, source = (column[c].to_numpy(zero_copy_only=False)[order] for c in ("before", "after", "alike", "same", "reference_place"))
    place = at - parsed.words.firsts[text]
    begin, end = at - before, at + after

    # Blocks that agree wherever their anchor stands: no reference is needed.
    next_anchor = np.append(False, end[:-1] - ANCHOR == at[1:]) & np.append(False, text[1:] == text[:-1])
    known = np.flatnonzero(alike)
    first, last = _runs((next_anchor & alike & np.append(False, alike[:-1]))[known]) if len(known) else (known, known)
    spans = [(begin[known[first]], end[known[last]], np.full(len(first), -1))]

    # Factors: the reference goes on like the document.
    hashes = np.asarray(references.field("text_hash").fill_null(0))
    member = np.flatnonzero(same & np.asarray(references.is_valid()))
    if len(member):
        shift = (source - place)[member]
        grows = np.append(False, (np.diff(member) == 1) & (np.diff(shift) == 0) & (np.diff(hashes[member]) == 0)) & next_anchor[member]
        first, last = _runs(grows)
        spans.append((begin[member[first]], end[member[last]], member[first]))
    start, stop, by = (np.concatenate(x) for x in zip(*spans))
    long = stop - start >= window
    start, stop, by = start[long], stop[long], by[long]

    # Windows that begin in [start, stop - window] are settled; others with a repeated anchor are open.
    n = len(parsed.words.hashes)
    settled = np.zeros(n + 1, np.int32)
    np.add.at(settled, start, 1)
    np.add.at(settled, stop - window + 1, -1)
    repeated = np.full(max(n - ANCHOR + 1, 0), ~np.uint64(0))
    repeated[at] = parsed.grams[at]
    least = sliding(np.minimum, repeated, window - ANCHOR + 1)
    open_ = np.flatnonzero((least == parsed.least) & parsed.whole & (np.cumsum(settled)[: len(least)] == 0))

    keys, firsts = batch.column("doc"), parsed.words.firsts
    own = parsed.text_of[np.concatenate((start, open_))]
    begins = np.concatenate((start, open_)) - firsts[own]
    lengths = np.concatenate((stop - start, np.full(len(open_), window)))
    missing = np.arange(len(own)) < len(start)
    windows = [np.concatenate((np.zeros(len(start), np.uint64), r.of(open_, open_ + window)))
               for r in (parsed.runs, RunHashes(parsed.words.hashes, RUNS_AGAIN))]
    here = pa.table([keys.take(pa.array(own)), pa.array(begins.astype(np.int32)), pa.array((begins + lengths).astype(np.int32)),
                     *(pa.array(w.view(np.int64), mask=missing) for w in windows)], ["doc", "start", "stop", "window", "window_again"])

    factor = by >= 0
    by, length = by[factor], (stop - start)[factor]
    there = source[by] - before[by]
    empty = pa.nulls(len(by), pa.int64())
    back = pa.table([references.take(pa.array(by)), pa.array(there.astype(np.int32)), pa.array((there + length).astype(np.int32)), empty, empty],
                    ["doc", "start", "stop", "window", "window_again"])
    return pa.concat_tables([here, back.cast(here.schema)])


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Stretches of words, from ``start`` up to ``stop`` in ``doc``, that windows found elsewhere cover. They may overlap."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text", SLICE):
            yield from _claims(batch, window).to_batches()

    places = reference_places(index_anchors(docs, window))
    texts = docs.select(_key(), binary_text().alias("text")).join(places, "doc")
    schema = f"doc {_key_type(docs)}, start int, stop int, window long, window_again long"
    claims = stored(map_batches(texts, parse, schema), "repeated-passages")
    open_ = claims.where("window is not null")
    repeated = open_.groupBy("window", "window_again").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    repeated = stored(repeated, "repeated-windows")
    settled = claims.where("window is null")
    return settled.select("doc", "start", "stop").unionByName(open_.join(repeated, ["window", "window_again"]).select("doc", "start", "stop"))


def _masks(spans: DataFrame) -> DataFrame:
    """Per document the ``parts`` of its text with repeated words, and for each part a bit for every such word."""
    part = F.explode(F.sequence(F.expr(f"start div {MASK}"), F.expr(f"(stop - 1) div {MASK}")))
    bits = spans.select("doc", "start", "stop", part.alias("part"))
    low, high = F.expr(f"greatest(start - part * {MASK}, 0)"), F.expr(f"least(stop - part * {MASK}, {MASK})")
    bits = bits.select("doc", "part", low.cast("int").alias("low"), (high - low).cast("int").alias("n"))
    mask = F.bit_or(F.expr(f"shiftleft(shiftrightunsigned(-1L, {MASK} - n), low)"))
    masks = bits.groupBy("doc", "part").agg(mask.alias("mask"))
    return masks.groupBy("doc").agg(F.collect_list(F.struct("part", "mask")).alias("parts"))


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per row ``doc_id``, ``n_words``, ``n_removed``, and as ``text`` the words that no repeated window covers, joined by blanks."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            counts, removed, kept = [], [], []
            for text, parts in zip(batch.column("text"), batch.column("parts")):
                words = (text.as_py() or b"").split()  # at ASCII blanks only
                counts.append(len(words))
                if parts.is_valid:
                    place, mask = (parts.values.field(i).to_numpy() for i in (0, 1))
                    flags = np.zeros((max(place.max() + 1, -(-len(words) // MASK)), MASK), bool)
                    flags[place] = np.unpackbits(mask.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                    words = [words[i] for i in np.flatnonzero(~flags.ravel()[: len(words)])]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words))
            numbers = (pa.array(x, pa.int64()) for x in (counts, removed))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *numbers, pa.array(kept, pa.binary())], ["doc_id", "n_words", "n_removed", "text"])

    masks = stored(_masks(repeated_spans(docs, window)), "repeated-words")
    texts = docs.select(_key(), binary_text().alias("text")).join(masks, "doc", "left").select("doc.doc_id", "text", "parts")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, text binary"
    return map_batches(texts, cut, schema).withColumn("text", F.col("text").cast("string"))
