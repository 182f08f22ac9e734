import random
import re

import numpy as np
import xxhash

from lakeloom.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(ids, prints, max_bits):
    """Smallest id reachable over links, by comparing all pairs."""
    least = list(ids)
    near = [[j for j in range(len(ids)) if (prints[i] ^ prints[j]).bit_count() <= max_bits] for i in range(len(ids))]
    changed = True
    while changed:
        changed = False
        for i, own in enumerate(near):
            low = min(least[j] for j in own)
            changed |= low < least[i]
            least[i] = low
    return dict(zip(ids, least))


def test_documents_match_all_pairs(documents, make_docs):
    rows = [(r["doc_id"], r["text"], "web") for r in documents.collect()]
    rows += [(1000 + i, t, "web") for i, t in enumerate([None, "", " \n", "one", "One", "one two", "one two three", "É é", "\x1ca b", " "])]
    found = simhash.near_duplicates(make_docs(rows)).collect()
    prints = {i: fingerprint(t) for i, t, _ in rows}
    assert {r["doc_id"]: r["fingerprint"] % (1 << 64) for r in found} == prints
    assert {r["doc_id"]: r["component_id"] for r in found} == groups(list(prints), list(prints.values()), 2)


def test_chains_and_large_groups_of_near_fingerprints(spark):
    rng = random.Random(3)
    prints = set()
    for _ in range(6):
        value = rng.getrandbits(64)
        for _ in range(250):
            value ^= (1 << rng.randrange(20)) | (1 << rng.randrange(20))
            prints.add(value)
    prints = sorted(prints | {rng.getrandbits(64) for _ in range(300)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    links = simhash.fingerprint_links(spark.createDataFrame([(p,) for p in signed], "fingerprint long"), 2).collect()
    assert all(((r["a"] ^ r["b"]) % (1 << 64)).bit_count() <= 2 for r in links)
    parent = {p: p for p in signed}

    def root(p):
        while parent[p] != p:
            p = parent[p]
        return p

    for r in links:
        parent[root(r["a"])] = root(r["b"])
    least = groups(list(range(len(prints))), prints, 2)
    assert len({(root(p), least[i]) for i, p in enumerate(signed)}) == len({root(p) for p in signed}) == len(set(least.values()))


def test_bit_sliced_distances():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 1 << 63, 300, dtype=np.uint64)
    flips = [sum(1 << int(b) for b in rng.choice(64, k, replace=False)) for k in rng.integers(0, 7, 300)]
    right = left ^ np.array(flips, np.uint64)
    for most in range(6):
        near = simhash.within(simhash.bit_planes(left), simhash.bit_planes(right), most)
        lanes = np.unpackbits(near.view(np.uint8), bitorder="little")[:300].astype(bool)
        assert lanes.tolist() == [f.bit_count() <= most for f in flips]


def test_one_document_of_each_group_stays(make_docs):
    text = " ".join(f"word{i}" for i in range(200))
    docs = make_docs([(5, text, "a"), (3, text, "b"), (3, text, "b"), (9, "something else entirely here", "a"), (None, text, "c"), (None, None, "c")])
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 3, 9]  # the one without an id has no text
    assert simhash.drop_near_duplicates(make_docs([])).count() == 0


def test_dropping_keeps_different_texts_that_share_an_id(make_docs):
    a, b, c = "one two three four five six", "seven eight nine ten eleven twelve", "red green blue black white grey"
    rows = [(3, a, "web"), (5, a, "web"), (5, b, "web"), (7, c, "web"), (1, c, "web"), (1, a, "web"), (None, b, "web"), (None, "alone in the world of words", "web"), (9, None, "web"), (9, None, "web")]
    kept = sorted(((r["doc_id"], r["text"]) for r in simhash.drop_near_duplicates(make_docs(rows)).collect()), key=str)
    assert kept == sorted([(1, a), (5, b), (1, c), (None, "alone in the world of words"), (9, None)], key=str)
