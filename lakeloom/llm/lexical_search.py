"""The best documents of a corpus for each of many queries, ranked by the words they share: block-max MaxScore.

The corpus is indexed in segments of some thousand documents. A segment lists for each query term the documents that hold
it. Lists are compressed in blocks, each with the largest term frequency and the shortest text in it. From these follows a
bound on what a block, and so the whole list, can add to a score.

A query takes its lists by falling bound. Once the lists left can't lift a new document among the best, they are no longer
essential: only documents already found go on. Before a block of such a list is unpacked, its bound rejects the documents that
can't reach the best even with it. Each task keeps the best documents of its segments; these are merged for each query.

Scores are whole numbers: a term weighs 1000 times the logarithm of its rarity, and repeating it pays less each
time, the sooner the shorter the text.

Defined results: NULL texts and texts without a term match nothing; queries without a term get no rows. Equal scores go
by ascending id, NULL last. Rows of ``items`` that repeat id and text count once. Repeated documents are ranked like others.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import binary_text, map_batches, slices, stored
from lakeloom.llm.word_hashes import Words

#: ASCII letters and digits, and everything beyond ASCII, make up terms.
LETTERS = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)])
#: Documents of a block, and of a segment at most; a segment also ends at so many entries in its lists.
BLOCK, SEGMENT, ENTRIES = 128, 1 << 14, 1 << 22
#: Bytes of text whose words are hashed together.
SLICE = 1 << 19
#: Bytes of query texts that are searched for at once; the driver holds them and every task gets them.
QUERY_BYTES = 8 << 20


def _index_schema(id_type: str) -> str:
    return (f"ids array<{id_type}>, lengths array<bigint>, terms array<bigint>, sizes array<bigint>, "
            "lasts array<bigint>, repeats array<bigint>, shortest array<bigint>, entries array<binary>")


def _segment(ids: list[pa.Array], lengths: np.ndarray, found: np.ndarray, counts: np.ndarray, vocabulary: np.ndarray) -> pa.RecordBatch:
    """One row with the lists of a segment. ``found`` has each entry's term, shifted by 32 bits, and document."""
    order = np.argsort(found)
    found, counts = found[order], counts[order]
    term, doc = found >> 32, found & 0xFFFFFFFF
    heads = np.flatnonzero(np.diff(term, prepend=-1))
    sizes = np.diff(np.append(heads, len(term)))
    starts = np.flatnonzero((np.arange(len(term)) - np.repeat(heads, sizes)) % BLOCK == 0)
    stops = np.append(starts[1:], len(term))[: len(starts)]
    entries = [zlib.compress(np.stack((doc[a:b], counts[a:b])).astype("<u4").tobytes(), 1) for a, b in zip(starts, stops)]
    some = len(term) > 0
    parts = [lengths, vocabulary[term[heads]].view(np.int64), sizes, doc[stops - 1],
             np.maximum.reduceat(counts, starts) if some else counts, np.minimum.reduceat(lengths[doc], starts) if some else counts]
    columns = [pa.concat_arrays(ids), *(pa.array(p, pa.int64()) for p in parts), pa.array(entries, pa.binary())]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns]
    return pa.RecordBatch.from_arrays(lists, ["ids", "lengths", "terms", "sizes", "lasts", "repeats", "shortest", "entries"])


def index_documents(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Segments of an inverted index over the terms whose sorted hashes ``vocabulary`` holds, on shared storage."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, found, counts, n = [], [], [], [], 0
        for batch in slices(batches, "text", SLICE):
            words = Words(batch.column("text"), LETTERS, LOWER)
            place = np.minimum(np.searchsorted(vocabulary, words.hashes), len(vocabulary) - 1)
            known = vocabulary[place] == words.hashes
            pairs, times = np.unique((place[known] << 32) + words.text_of()[known] + n, return_counts=True)
            ids.append(batch.column("doc_id"))
            lengths.append(np.diff(words.firsts))
            found.append(pairs)
            counts.append(times)
            n += len(batch)
            if n >= SEGMENT or sum(map(len, found)) >= ENTRIES:
                yield _segment(ids, *map(np.concatenate, (lengths, found, counts)), vocabulary)
                ids, lengths, found, counts, n = [], [], [], [], 0
        if n:
            yield _segment(ids, *map(np.concatenate, (lengths, found, counts)), vocabulary)

    texts = docs.select("doc_id", F.coalesce(binary_text(), F.lit(b"")).alias("text"))
    return stored(map_batches(texts, build, _index_schema(docs.schema["doc_id"].dataType.simpleString())), "lexical-index")


@dataclass(frozen=True)
class Corpus:
    """Documents with at least one term, and all their terms with repeats."""

    documents: int
    terms: int

    def weight(self, holders: int) -> int:
        """Weight of a term that ``holders`` documents have."""
        return math.floor(1000 * math.log((2 * self.documents + 2) / (2 * holders + 1)))

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """How much texts of these lengths slow down the gain from repeats: 100 at the mean length."""
        return np.array([10 + 90 * n * self.documents // self.terms for n in lengths.tolist()], np.int64)


def _gain(times: np.ndarray, damping: np.ndarray) -> np.ndarray:
    return 1_000_000_000 * times // (1000 * times + 8 * damping)


class Segment:
    """The lists of one segment, unpacked block by block as queries need them."""

    def __init__(self, row: dict[str, pa.Array], corpus: Corpus):
        self.ids, self.entries = row["ids"], row["entries"]
        numbers = {k: v.to_numpy() for k, v in row.items() if k not in ("ids", "entries")}
        self.damping, self.lasts = corpus.damping(numbers["lengths"]), numbers["lasts"]
        self.bounds = _gain(numbers["repeats"], corpus.damping(numbers["shortest"]))
        ends = np.cumsum(-(-numbers["sizes"] // BLOCK))
        self.lists = dict(zip(numbers["terms"].tolist(), zip([0, *ends[:-1].tolist()], ends.tolist())))
        self.unpacked: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def gains(self, blocks: Sequence[int]) -> tuple[np.ndarray, np.ndarray]:
        """Documents in these blocks, and what the term gives each before it is weighed."""
        for b in blocks:
            if b not in self.unpacked:
                doc, times = np.frombuffer(zlib.decompress(self.entries[b].as_py()), "<u4").reshape(2, -1).astype(np.int64)
                self.unpacked[b] = doc, _gain(times, self.damping[doc])
        parts = [self.unpacked[b] for b in blocks]
        return np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts])

    def best(self, query: dict[int, int], k: int, least: int) -> list[tuple[int, object]]:
        """Scores and ids of the ``k`` best documents that score at least ``least``, for the weights of a query's terms."""
        lists = [(w * int(self.bounds[a:b].max()), w, a, b) for t, w in query.items() if w and t in self.lists for a, b in [self.lists[t]]]
        lists.sort(reverse=True)
        left = np.cumsum([0, *(x[0] for x in reversed(lists))])[::-1].tolist()  # what lists i and later can add
        scores, i = np.zeros(len(self.damping), np.int64), 0

        def raised(docs: np.ndarray) -> int:
            return max(least, int(np.partition(scores[docs], -k)[-k])) if len(docs) >= k else least

        while i < len(lists) and left[i] >= least:  # essential: a document in none of the lists before could still win
            _, weight, a, b = lists[i]
            docs, gain = self.gains(range(a, b))
            scores[docs] += weight * gain
            least, i = raised(docs), i + 1
        alive = np.flatnonzero((scores > 0) & (scores + left[i] >= least))
        for i in range(i, len(lists)):
            _, weight, a, b = lists[i]
            block = a + np.searchsorted(self.lasts[a:b], alive)
            bound = np.where(block < b, weight * self.bounds[np.minimum(block, b - 1)], 0)
            near = scores[alive] + bound + left[i + 1] >= least
            alive, block = alive[near], block[near]
            if len(blocks := np.unique(block[block < b])):
                docs, gain = self.gains(blocks.tolist())
                scores[docs] += weight * gain
                least = raised(alive)
        alive = alive[scores[alive] >= least]
        ids = self.ids.take(pa.array(alive)).to_pylist()
        return best_first(list(zip(scores[alive].tolist(), ids)), k)


def best_first(found: list[tuple[int, object]], k: int) -> list[tuple[int, object]]:
    return sorted(found, key=lambda x: (-x[0], x[1] is None, x[1]))[:k]


def _ranked(docs: DataFrame, queries: list[tuple[object, np.ndarray]], k: int, item_type: str) -> DataFrame:
    """The best documents for queries that fit into the driver, given as ids and hashes of their terms."""
    vocabulary = np.unique(np.concatenate([terms for _, terms in queries]))
    index = index_documents(docs, vocabulary)
    totals = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    corpus = Corpus(totals[0], totals[1] or 0)
    holders = index.select(F.inline(F.arrays_zip("terms", "sizes"))).groupBy("terms").agg(F.sum("sizes")).collect()
    weights = {term: corpus.weight(n) for term, n in holders}
    weighed = [{t: weights[t] for t in terms.view(np.int64).tolist() if t in weights} for _, terms in queries]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: list[list] = [[] for _ in queries]
        for batch in batches:
            for row in range(len(batch)):
                segment = Segment({name: batch.column(name)[row].values for name in batch.schema.names}, corpus)
                for own, query in zip(best, weighed):
                    own[:] = best_first(own + segment.best(query, k, own[-1][0] if len(own) == k else 1), k)
        rows = [(i, doc_id, score) for i, own in enumerate(best) for score, doc_id in own]
        columns = list(zip(*rows)) or [(), (), ()]
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int32()), pa.array(columns[1], id_type), pa.array(columns[2], pa.int64())], ["query", "doc_id", "score"])

    from pyspark.sql.pandas.types import to_arrow_type

    id_type = to_arrow_type(docs.schema["doc_id"].dataType)
    found = map_batches(index, search, f"query int, doc_id {docs.schema['doc_id'].dataType.simpleString()}, score long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    names = docs.sparkSession.createDataFrame([(i, item) for i, (item, _) in enumerate(queries)], f"query int, item_id {item_type}")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return top.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")


def search_corpus(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """Per row of ``items`` its ``k`` best documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Queries are searched for in groups of about ``QUERY_BYTES``, with one pass over the documents for each group.
    """
    texts = items.select("item_id", binary_text().alias("text")).where("text is not null").distinct()
    groups = max(1, -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES))
    item_type, out = items.schema["item_id"].dataType.simpleString(), None
    for group in range(groups):
        rows = texts.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        queries = [(r["item_id"], np.unique(Words(pa.array([bytes(r["text"])]), LETTERS, LOWER).hashes)) for r in rows]
        queries = [q for q in queries if len(q[1])]
        if queries:
            found = _ranked(docs, queries, k, item_type)
            out = found if out is None else out.unionByName(found)
    if out is None:
        id_type = docs.schema["doc_id"].dataType.simpleString()
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id {id_type}, score long")
    return out
