import random
import re
from collections import Counter

from lakeloom.llm import repetition


def plain_measure(text, min_passage=8):
    """The same figures from their definitions, in quadratic time."""
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    n = len(words)
    triples = Counter(zip(words, words[1:], words[2:]))
    again = {i + k for i in range(n - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
    seen, dup_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup_lines += line in seen
            seen.add(line)
    longest = [0] * n
    for i in range(n):
        for j in range(i + 1, n):
            k = 0
            while j + k < n and words[i + k] == words[j + k]:
                k += 1
            if k >= 3:
                longest[i], longest[j] = max(longest[i], k), max(longest[j], k)
    covered = {i + k for i in range(n) if longest[i] >= min_passage for k in range(longest[i])}
    return (n, sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), dup_lines, len(again), len(covered) / max(n, 1), max(longest, default=0))


def texts():
    rng = random.Random(5)
    odd = [None, "", " \n\t ", "a", "a b", "a b c", "a a a a a a", "é 😀 x # <b>\n\n \nx\nx\n x", "x y z " * 30, "a b c d e f g h i j\n" * 3, "\x1cword\x1c two"]
    return odd + odd[-3:] + [" ".join(rng.choice("abcdefgh"[: rng.randint(1, 8)]) for _ in range(rng.randint(1, 150))) for _ in range(60)]


def test_figures_follow_their_definitions(make_docs):
    columns = [*repetition.COUNTS, "covered_fraction", "longest_repeat"]
    found = {r["doc_id"]: tuple(r[c] for c in columns) for r in repetition.repetition_report(make_docs(texts())).collect()}
    assert found == {i: plain_measure(t) for i, t in enumerate(texts())}


def test_only_varied_documents_are_kept(make_docs):
    varied = " ".join(f"word{i * i % 997}x{i}" for i in range(300))
    passage = " ".join(f"again{i}" for i in range(100))
    docs = make_docs([varied, f"{passage} {varied[:200]} {passage}", "too short", None, varied + " end"])
    assert sorted(r["doc_id"] for r in repetition.drop_repetitive(docs).collect()) == [0, 4]
    assert repetition.drop_repetitive(docs).columns == docs.columns
    assert repetition.drop_repetitive(make_docs([])).count() == 0


def test_a_very_long_document_is_read_whole(make_docs):
    words = " ".join(f"w{i}" for i in range(400_000))
    row = repetition.repetition_report(make_docs([words + " " + words[:3000]])).first()
    assert row["n_words"] > 400_000
    assert row["longest_repeat"] > 400
