"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits; each is the majority vote of the hashes of a text's word shingles. Documents whose
fingerprints differ in at most ``max_bits`` bits are linked, and linked documents form groups.

Equal fingerprints are merged first. To find the others, the 64 bits are cut into ``max_bits + BLOCKS_KEPT``
blocks: fingerprints within the radius agree on at least ``BLOCKS_KEPT`` whole blocks, so candidates
share one of these keys. Candidates are compared bit-sliced: bit planes lie side by side, 64
fingerprints to a machine word; carry-save counters add up the differing planes, and a comparison ends once
all its lanes exceed the radius. Large candidate groups are compared in tiles, each a task's small share, and give
only the edges of a spanning forest, never all pairs.

Defined results: a text without words, or NULL, has fingerprint 0 and is linked like any other. Repeated rows fall into one
group. Documents with a NULL id are linked, but never name a group unless it has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import binary_text, map_batches, ship_package, slices, stored
from lakeloom.llm.components import connected_components

HASH_SEED = 42
BLOCKS_KEPT = 3
#: Fingerprints of one side of a tile; groups up to SMALL are compared many at a time.
TILE = 1024
SMALL = 8


def fingerprints_of(texts: list[bytes | None], shingle_words: int) -> np.ndarray:
    """SimHash fingerprints of the texts."""
    shingles = []
    for text in texts:
        words = (text or b"").lower().split()  # lowers A-Z and splits at ASCII blanks only
        runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words] if words else []
        shingles.append(list(map(b" ".join, runs)))
    sizes = np.fromiter(map(len, shingles), np.int64, len(shingles))
    hashes = map(xxhash.xxh64_intdigest, chain.from_iterable(shingles), repeat(HASH_SEED))
    bits = np.unpackbits(np.fromiter(hashes, "<u8", sizes.sum()).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    out, end = np.zeros(len(texts), np.uint64), 0
    for i in np.flatnonzero(sizes):
        votes = bits[end : end + sizes[i]].sum(axis=0, dtype=np.int32)
        out[i] = np.packbits(2 * votes > sizes[i], bitorder="little").view("<u8")[0]
        end += sizes[i]
    return out


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed long with the fingerprint's 64 bits, of every document."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            prints = fingerprints_of(batch.column("text").to_pylist(), shingle_words)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long"
    return map_batches(docs.select("doc_id", binary_text().alias("text")), compute, schema)


def bit_planes(prints: np.ndarray) -> np.ndarray:
    """Plane ``i`` has bit ``i`` of every fingerprint, packed into 64-bit words."""
    bits = np.unpackbits(prints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    packed = np.packbits(bits.T, axis=1, bitorder="little")
    return np.ascontiguousarray(np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))).view(np.uint64)


def within(left: np.ndarray, right: np.ndarray, max_bits: int) -> np.ndarray:
    """Lanes in which ``left`` and ``right``, planes of any shapes that broadcast, differ in at most ``max_bits`` bits."""
    width = max(max_bits.bit_length(), 1)
    shape = np.broadcast_shapes(left.shape[1:], right.shape[1:])
    counts, beyond = [np.zeros(shape, np.uint64) for _ in range(width)], np.zeros(shape, np.uint64)
    for i in range(0, len(left), 2):
        a, b = left[i] ^ right[i], left[i + 1] ^ right[i + 1]
        either = a ^ b
        carry = (a & b) | (counts[0] & either)
        counts[0] = counts[0] ^ either
        for j in range(1, width):
            counts[j], carry = counts[j] ^ carry, counts[j] & carry
        beyond |= carry
        if i % 8 == 6 and (beyond == ~np.uint64(0)).all():
            break
    for over in range(max_bits + 1, 1 << width):
        beyond |= np.bitwise_and.reduce([c if over >> j & 1 else ~c for j, c in enumerate(counts)])
    return ~beyond


def _lanes(words: np.ndarray, n: int) -> np.ndarray:
    return np.unpackbits(words.view(np.uint8), axis=-1, bitorder="little")[..., :n].astype(bool)


def small_links(groups: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Linked pairs within runs of equal ``groups`` that have at most SMALL members."""
    pairs = [(np.empty(0, np.int64), np.empty(0, np.int64))]
    for shift in range(1, SMALL):
        left = np.flatnonzero(groups[:-shift] == groups[shift:])
        if not len(left):
            break
        near = _lanes(within(bit_planes(prints[left]), bit_planes(prints[left + shift]), max_bits), len(left))
        pairs.append((left[near], left[near] + shift))
    return np.concatenate([p[0] for p in pairs]), np.concatenate([p[1] for p in pairs])


def tile_links(left: np.ndarray, right: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Edges of a spanning forest of the links between two sets of fingerprints."""
    planes = bit_planes(right)
    spread = np.where(np.unpackbits(left.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").T, ~np.uint64(0), np.uint64(0))
    near = _lanes(within(spread[:, :, None], planes[:, None, :], max_bits), len(right))
    edges, sides = [], (np.ones(len(left), bool), np.ones(len(right), bool))
    for root in np.flatnonzero(near.any(axis=1)):
        todo = [(0, root)] if sides[0][root] else []
        sides[0][root] = False
        while todo:
            side, i = todo.pop()
            found = np.flatnonzero((near[:, i] if side else near[i]) & sides[1 - side])
            sides[1 - side][found] = False
            edges += [(j, i) if side else (i, j) for j in found]
            todo += [(1 - side, j) for j in found]
    return edges


def _links_in(table: pa.Table, max_bits: int) -> pa.Table:
    """Links of one task's share: many small candidate groups, or tiles of large ones."""
    order = np.lexsort([table[c].to_numpy() for c in ("fingerprint", "side", "second", "first", "key", "band")])
    band, key, first, second, side, prints = (table[c].to_numpy()[order] for c in ("band", "key", "first", "second", "side", "fingerprint"))
    prints = prints.view(np.uint64)
    change = (np.diff(band) != 0) | (np.diff(key) != 0) | (np.diff(first) != 0) | (np.diff(second) != 0)
    starts = np.concatenate(([0], np.flatnonzero(change) + 1))
    sizes = np.diff(np.append(starts, len(prints)))
    groups = np.repeat(np.arange(len(starts)), sizes)
    few = np.flatnonzero(sizes[groups] <= SMALL)
    a, b = small_links(groups[few], prints[few], max_bits) if len(few) else (few, few)
    out = [np.stack([prints[few][a], prints[few][b]], axis=1)]
    for group in np.flatnonzero(sizes > SMALL):
        own = slice(starts[group], starts[group] + sizes[group])
        members, sides = prints[own], side[own]
        left, right = (members, members) if first[own.start] == second[own.start] else (members[sides == 0], members[sides == 1])
        if len(left) and len(right):
            edges = np.array(tile_links(left, right, max_bits), np.int64).reshape(-1, 2)
            out.append(np.stack([left[edges[:, 0]], right[edges[:, 1]]], axis=1))
    links = np.concatenate(out).view(np.int64)
    return pa.table({"a": links[:, 0], "b": links[:, 1]})


def fingerprint_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Edges (``a``, ``b``) that connect the distinct ``fingerprint`` values within ``max_bits`` bits of each other."""
    blocks = max_bits + BLOCKS_KEPT
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [sum((1 << edges[b + 1]) - (1 << edges[b]) for b in kept) for kept in combinations(range(blocks), BLOCKS_KEPT)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.array(*(F.struct(F.lit(i).alias("band"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("key")) for i, m in enumerate(signed)))
    keyed = prints.select("fingerprint", F.inline(keys))
    sizes = keyed.groupBy("band", "key").agg(F.count(F.lit(1)).alias("members")).where("members > 1")
    members = keyed.join(sizes, ["band", "key"])

    tiles = F.ceil(F.col("members") / TILE).cast("int")
    own = F.pmod(F.xxhash64("fingerprint"), tiles).cast("int")
    # Tile (i, j) compares part i with part j; members of part i lie on side 0, those of part j on side 1.
    tile = F.transform(F.sequence(F.lit(0), tiles - 1), lambda other: F.struct(
        F.least(own, other).alias("first"), F.greatest(own, other).alias("second"), (own > other).cast("int").alias("side")))
    tiled = members.select("band", "key", "fingerprint", F.inline(tile))
    share = F.pmod(F.xxhash64("band", "key", "first", "second"), F.lit(_shares(prints)))
    ship_package(prints.sparkSession)
    shares = tiled.withColumn("share", share).groupBy("share")
    return shares.applyInArrow(lambda table: _links_in(table, max_bits), "a long, b long").where("a != b").distinct()


def _shares(prints: DataFrame) -> int:
    """Enough shares that each holds some ten thousand candidates."""
    return max(1, prints.count() // 4000)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document ``doc_id``, ``fingerprint`` (long) and ``component_id``, the smallest id that links lead to."""
    marked = stored(fingerprints(docs, shingle_words), "simhash")
    prints = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "simhash-distinct")
    groups = connected_components(fingerprint_links(prints.select("fingerprint"), max_bits)).withColumnRenamed("node", "fingerprint")
    linked = prints.join(groups, "fingerprint")
    names = linked.groupBy("component").agg(F.min("first_id").alias("group_id"))
    named = prints.join(linked.join(names, "component").select("fingerprint", "group_id"), "fingerprint", "left")
    components = named.select("fingerprint", F.coalesce("group_id", "first_id").alias("component_id"))
    return marked.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near-duplicates, the one with the smallest id, with all its columns.

    Rows are told apart by id and text, so different texts under one id, or without an id, are documents of their own.
    Ids come before NULL.
    """
    own = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    found = near_duplicates(docs.select(own.alias("doc_id"), "text"), shingle_words, max_bits)
    first = stored(found.where("doc_id = component_id").select(F.col("doc_id").alias("__first")).distinct(), "simhash-kept")
    kept = docs.withColumn("__own", own).join(first, F.col("__own") == F.col("__first"), "left_semi")
    copy = F.row_number().over(Window.partitionBy("__own").orderBy("__own"))
    return kept.withColumn("__copy", copy).where("__copy = 1").select(*(docs[c] for c in docs.columns))
