import random
from collections import Counter

import pytest

from lakeloom.llm.substring_dedup import WINDOW, without_repeats


def plain_version(rows, window=WINDOW):
    """Per row its words and those kept, by looking every window up among all others."""
    texts = [(t or "").encode().split() for _, t, *_ in rows]
    windows = [[tuple(w[i : i + window]) for i in range(len(w) - window + 1)] for w in texts]
    seen = Counter(x for own in windows for x in own)
    out = []
    for (doc_id, *_), words, own in zip(rows, texts, windows):
        gone = {j for i, x in enumerate(own) if seen[x] > 1 for j in range(i, i + window)}
        out.append((doc_id, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()))
    return sorted(out, key=str)


def check(make_docs, rows):
    found = without_repeats(make_docs([(*r, "web") for r in rows]).repartition(5))
    assert found.columns == ["doc_id", "n_words", "n_removed", "text"]
    assert sorted(map(tuple, found.collect()), key=str) == plain_version(rows)


def edited(rng, words, vocabulary):
    words = list(words)
    for _ in range(rng.randrange(4)):
        i = rng.randrange(len(words))
        words[i : i + rng.randrange(3)] = rng.choices(vocabulary, k=rng.randrange(3))
    return words


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_equals_the_plain_version_on_copies_edits_and_shared_passages(make_docs, seed):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(3 if seed == 3 else 200)]
    passages = [rng.choices(vocabulary, k=n) for n in (34, 35, 36, 50, 70, 300, 600)]
    rows = []
    for i in range(150):
        parts = [edited(rng, rng.choice(passages), vocabulary) if rng.random() < 0.6 else rng.choices(vocabulary, k=rng.randrange(1, 80))
                 for _ in range(rng.randrange(1, 6))]
        words = [w for p in parts for w in p]
        rows.append((i, "".join(w + rng.choice([" ", "\n", " \t "]) for w in words)))
    rows += [(1000 + i, rows[i][1]) for i in range(0, 60, 3)]
    check(make_docs, rows)


def test_texts_that_repeat_themselves_and_odd_rows(make_docs):
    count = [f"n{i}" for i in range(60)]
    rows = [
        (1, "la " * 500), (2, None), (3, ""), (4, " \n\t "), (5, "short text"),
        (6, " ".join(count[:35])), (7, " ".join(count[:34])), (8, " ".join(["x", *count, "y"])),
        (9, " ".join(count) + " " + "  ".join(count)), (None, " ".join(count[10:50])), (None, "é " * 40),
        (10, " ".join(f"u{i}" for i in range(100))), (11, " ".join(f"v{i}" for i in range(100))), (11, " ".join(f"v{i}" for i in range(100))),
        (11, " ".join(f"t{i}" for i in range(100))), (12, " ".join(f"z{i % 41}" for i in range(200))),
    ]
    check(make_docs, rows)


def test_a_very_long_text(make_docs):
    words = [f"w{i}" for i in range(300_000)]
    check(make_docs, [(1, " ".join(words + words[1000:1040])), (2, " ".join(words[200_000:200_100]))])


def test_empty_table(make_docs):
    assert without_repeats(make_docs([("x")]).where("false")).count() == 0
