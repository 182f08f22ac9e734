import re

from lakeloom.llm import phrase_index

ITEM = "The quick brown fox jumps over the lazy dog near the old river bank today"
ITEMS = [("i1", ITEM), ("i2", "short item, three"), ("i3", None), ("i4", " ?! "), ("i10", ITEM), ("i5", "so so so so so so so so so so so so")]
TEXTS = [
    None, "", "...", "nothing here", f"Before: {ITEM.upper()}! after", "the quick brown fox jumps over the lazy DOG, near", "quick brown fox jumps over the lazy dog",
    "a short-item; three times short item three", "so " * 25, ITEM + ITEM, "Über " + ITEM + " é", ITEM, ITEM, "K so " + "so " * 9, "three item short",
]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, items, size=10):
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(len(own) - size, 0) + 1 if own else 0):
            windows.setdefault(tuple(own[i : i + size]), set()).add(item)
    lengths = {len(w) for w in windows}
    for text in texts:
        own, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if held := windows.get(tuple(own[i : i + n])):
                    hit |= set(range(i, i + n))
                    found |= held
        yield len(own), len(hit), sorted(found)


def report(docs, items):
    return {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in phrase_index.contamination_report(docs, items).collect()}


def test_odd_texts(spark, make_docs):
    items = spark.createDataFrame(ITEMS, "item_id string, text string")
    assert report(make_docs(TEXTS), items) == dict(enumerate(expected(TEXTS, ITEMS)))
    clean = phrase_index.drop_contaminated(make_docs(TEXTS), items)
    assert sorted(r["doc_id"] for r in clean.collect()) == [0, 1, 2, 3, 6, 14]
    assert clean.columns == make_docs([]).columns
    assert phrase_index.drop_contaminated(make_docs(TEXTS), items.limit(0)).count() == len(TEXTS)
    assert report(make_docs([]), items) == {}


def test_whole_corpus(documents, benchmark):
    docs, items = documents.orderBy("doc_id").collect(), [(str(r["item_id"]), r["text"]) for r in benchmark.collect()]
    assert report(documents, benchmark) == {d["doc_id"]: e for d, e in zip(docs, expected([d["text"] for d in docs], items))}


def test_proximity_matches_may_change_the_order(spark, make_docs):
    items = spark.createDataFrame([("i", "alpha beta gamma delta")], "item_id string, text string")
    texts = ["alpha beta delta gamma", "alpha beta gamma delta", "alpha beta gamma", "x " * 18 + "delta gamma or beta, alpha", "alpha beta gamma" + " x" * 12 + " delta"]
    _, matches = phrase_index.find_phrases(make_docs(texts), items)
    found = {(r["doc"]["doc_id"], r["start"], r["length"], r["exact"]) for r in matches.collect()}
    assert found == {(0, 0, 4, False), (1, 0, 4, True), (3, 18, 5, False)}
