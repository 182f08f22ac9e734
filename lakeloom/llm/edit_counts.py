"""Token counts that follow edits without encoding a document anew.

A document is cut into leaves of some hundred characters, where no token crosses. A segment tree over the leaves
holds the characters and tokens below each node. An edit re-encodes the leaves that it touches, with the characters
beside it that decide where tokens may end, and updates the sums above them.

Defined results: a NULL text counts as empty and has no tokens. Rows that repeat an id and its text get equal
counts. An empty table gives an empty result.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import map_batches, slices, stored
from lakeloom.llm.token_encoding import PieceEncoder, encoder, pieces

LEAF_CHARS = 512


@dataclass(frozen=True)
class Edit:
    """Puts ``text`` in place of the characters from ``start`` to before ``end``."""

    start: int
    end: int
    text: str


class TokenTree:
    """Sums of characters (row 0) and tokens (row 1) over the leaves of a document; node ``i`` has children ``2i`` and ``2i+1``."""

    def __init__(self, sums: np.ndarray):
        self.sums = sums

    @classmethod
    def of(cls, split: list[str], tokenizer: PieceEncoder) -> TokenTree:
        """The tree of a text that is cut into ``pieces``."""
        chars = np.fromiter(map(len, split), np.int64, len(split))
        tokens = np.fromiter(map(len, tokenizer.encode_pieces(split)), np.int64, len(split)) // 4
        leaf = (np.cumsum(chars) - chars) // LEAF_CHARS
        first = np.flatnonzero(np.diff(leaf, prepend=-1))
        leaves = np.stack([np.add.reduceat(chars, first), np.add.reduceat(tokens, first)])
        size = 1 << (leaves.shape[1] - 1).bit_length()
        sums = np.zeros((2, 2 * size), np.int64)
        sums[:, size : size + leaves.shape[1]] = leaves
        while size > 1:
            sums[:, size // 2 : size] = sums[:, size : 2 * size : 2] + sums[:, size + 1 : 2 * size : 2]
            size //= 2
        return cls(sums)

    @property
    def tokens(self) -> int:
        return int(self.sums[1, 1])

    def leaf(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where it starts."""
        node, start, size = 1, 0, self.sums.shape[1] // 2
        while node < size:
            node *= 2
            if place - start >= self.sums[0, node]:
                start += int(self.sums[0, node])
                node += 1
        return node, start

    def _set(self, node: int, chars: int, tokens: int) -> None:
        change = np.array([chars, tokens]) - self.sums[:, node]
        while node:
            self.sums[:, node] += change
            node //= 2

    def apply(self, text: str, edits: Iterable[Edit], tokenizer: PieceEncoder) -> tuple[str, int]:
        """Apply edits of ``text`` that don't overlap; returns the new text and how many characters were encoded."""
        regions: list[list] = []
        for edit in sorted(edits, key=lambda e: (e.start, e.end)):
            # A leaf border stays one only if the two characters on either side of it stay.
            first, start = self.leaf(max(edit.start - 2, 0))
            last, last_start = self.leaf(min(edit.end + 2, max(len(text) - 1, 0)))
            end = last_start + int(self.sums[0, last])
            if regions and first <= regions[-1][1]:
                regions[-1][1], regions[-1][3] = max(last, regions[-1][1]), max(end, regions[-1][3])
                regions[-1][4].append(edit)
            else:
                regions.append([first, last, start, end, [edit]])
        out, done, encoded = [], 0, 0
        for first, last, start, end, own in regions:
            changed, at = [], start
            for edit in own:
                changed += [text[at : edit.start], edit.text]
                at = edit.end
            region = "".join([*changed, text[at:end]])
            out += [text[done:start], region]
            done, encoded = end, encoded + len(region)
            for node in range(first, last + 1):
                if node == first:
                    self._set(node, len(region), sum(len(x) // 4 for x in tokenizer.encode_pieces(pieces(region))))
                else:
                    self._set(node, 0, 0)
        return "".join([*out, text[done:]]), encoded


def _definition(tokenizer_file: str) -> str:
    return Path(tokenizer_file).read_text(encoding="utf-8")


def token_trees(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """``doc_id``, ``text_hash`` and the tree of every document as the arrays ``chars`` and ``tokens``."""
    definition = _definition(tokenizer_file)

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(definition)
        for batch in slices(batches, "text"):
            split = [pieces(t or "") for t in batch.column("text").to_pylist()]
            sums = [TokenTree.of(own, tokenizer).sums for own in split]
            trees = (pa.array([s[i] for s in sums], pa.list_(pa.int64())) for i in (0, 1))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *trees], ["doc_id", "text_hash", "chars", "tokens"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, chars array<long>, tokens array<long>"
    return map_batches(docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")), build, schema)


def recount_masked(docs: DataFrame, trees: DataFrame, tokenizer_file: str, pattern: str, mask: str) -> DataFrame:
    """New trees, ``n_edits`` and ``encoded_chars`` of the documents in which ``mask`` replaces matches of ``pattern``."""
    definition, found = _definition(tokenizer_file), re.compile(pattern)

    def recount(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = encoder(definition)
        for batch in slices(batches, "text"):
            rows = []
            for text, chars, tokens in zip(*(batch.column(c).to_pylist() for c in ("text", "chars", "tokens"))):
                tree = TokenTree(np.array([chars, tokens]))
                edits = [Edit(*m.span(), mask) for m in found.finditer(text)]
                _, encoded = tree.apply(text, edits, tokenizer)
                rows.append((tree.sums[0], tree.sums[1], len(edits), encoded))
            kinds = (pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64(), pa.int64())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_hash"), *columns], ["doc_id", "text_hash", "chars", "tokens", "n_edits", "encoded_chars"])

    touched = docs.select("doc_id", "text").where(F.col("text").rlike(pattern)).withColumn("text_hash", F.xxhash64("text"))
    joined = touched.alias("d").join(trees.alias("t"), F.expr("d.doc_id <=> t.doc_id and d.text_hash = t.text_hash"))
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, text_hash long, chars array<long>, tokens array<long>, n_edits long, encoded_chars long"
    return map_batches(joined.select("d.doc_id", "d.text", "d.text_hash", "t.chars", "t.tokens"), recount, schema)


def masked_token_counts(docs: DataFrame, tokenizer_file: str, pattern: str, mask: str) -> DataFrame:
    """Per document its tokens before and after masking, its edits, and the characters encoded for them."""
    trees = stored(token_trees(docs, tokenizer_file), "token-trees")
    once = trees.dropDuplicates(["doc_id", "text_hash"])
    changed = recount_masked(docs, once, tokenizer_file, pattern, mask).dropDuplicates(["doc_id", "text_hash"])
    changed = changed.select("doc_id", "text_hash", F.col("tokens")[1].alias("after"), "n_edits", "encoded_chars")
    both = trees.alias("t").join(changed.alias("c"), F.expr("t.doc_id <=> c.doc_id and t.text_hash = c.text_hash"), "left")
    before = F.col("t.tokens")[1]
    return both.select(
        "t.doc_id", before.alias("n_tokens"), F.coalesce("c.after", before).alias("n_tokens_masked"),
        *(F.coalesce(f"c.{c}", F.lit(0)).alias(c) for c in ("n_edits", "encoded_chars")),
    )
