import math
import random
import re
from collections import Counter

import pytest

from lakeloom.llm import lexical_search
from lakeloom.llm.lexical_search import search_corpus

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_version(rows, items, k=10):
    """Scores every document for every item."""
    bags = [(i, Counter(terms(t))) for i, t in rows]
    n_docs = sum(1 for _, b in bags if b)
    n_terms = sum(sum(b.values()) for _, b in bags)
    holders = Counter(t for _, b in bags for t in b)
    out = []
    for item_id, text in set(items):
        found = []
        for doc_id, bag in bags:
            m = 10 + (90 * sum(bag.values()) * n_docs) // n_terms if n_terms else 0
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                        for t in set(terms(text)) if t in bag)
            if score > 0:
                found.append((-score, doc_id is None, doc_id))
        out += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(found)[:k], 1)]
    return sorted(out, key=str)


def check(spark, make_docs, rows, items):
    table = spark.createDataFrame(items, "item_id long, text string")
    found = search_corpus(make_docs([(*r, "web") for r in rows]).repartition(3), table)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_version(rows, items)


@pytest.mark.parametrize("segment", [7, 1 << 14])
def test_equals_scoring_every_document(spark, make_docs, monkeypatch, segment):
    monkeypatch.setattr(lexical_search, "SEGMENT", segment)
    monkeypatch.setattr(lexical_search, "BLOCK", 4)
    rng = random.Random(segment)
    vocabulary = [f"Wort{i}" if i % 3 else f"é{i}" for i in range(80)]
    odds = [1 / (i + 1) for i in range(80)]
    rows = [(i, ", ".join(rng.choices(vocabulary, odds, k=rng.randrange(1, 60)))) for i in range(400)]
    rows += [(1000 + i, rows[i % 5][1]) for i in range(60)]  # ties among many copies
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randrange(1, 30)))) for i in range(20)]
    check(spark, make_docs, rows, items)


def test_odd_rows(spark, make_docs):
    rows = [(1, None), (2, ""), (3, "--- !!"), (4, "Alpha alpha ALPHA"), (None, "alpha"), (5, "alpha"), (5, "alpha"), (6, "ÀB àb"), (7, "x " * 50_000 + "rare"), (8, "a\x00b_c")]
    items = [(1, "alpha"), (1, "alpha"), (2, None), (3, "?"), (4, "rare ÀB"), (5, "nowhere"), (None, "b c"), (6, "alpha x")]
    check(spark, make_docs, rows, items)


def test_queries_in_several_groups(spark, make_docs, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 20)
    check(spark, make_docs, [(i, f"one two{i % 3} three{i}") for i in range(20)], [(i, f"one two{i % 3} three{i}") for i in range(6)])


def test_empty_tables(spark, make_docs):
    docs, items = make_docs(["some text"]), spark.createDataFrame([(1, "some text")], "item_id long, text string")
    assert search_corpus(docs.where("false"), items).count() == 0
    assert search_corpus(docs, items.where("false")).count() == 0
