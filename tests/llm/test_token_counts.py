import random
import re

import pytest
from tokenizers import Tokenizer

from lakeloom.llm import edit_counts, token_encoding, token_files
from lakeloom.llm.jobs import CONTACTS
from lakeloom.session import scratch_dir

ODD = [None, "", " ", "a  b   c \n d", "tail ", " it's 12345 é😀 <|endoftext|> x", "mail a@b.org " * 300, "same", "same", "w x   y", "long word " + "x" * 5000 + " " * 300 + "end"]


@pytest.fixture(scope="module")
def plain(tokenizer_file):
    tokenizer = Tokenizer.from_file(tokenizer_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def test_files_hold_every_id_in_order(spark, make_docs, documents, tokenizer_file, plain):
    rows = [(i, t, "web") for i, t in enumerate(ODD)] + [(r["doc_id"] + 100, r["text"], "web") for r in documents.collect()]
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(make_docs(rows).repartition(5), path, tokenizer_file)
    held = token_files.read_token_files(spark, path).orderBy("part", "start").collect()
    assert [(r["doc_id"], r["ids"]) for r in held] == [(i, [*plain(t), 0]) for i, t, _ in sorted(rows, key=lambda r: r[0])]
    start = 0
    for r in token_files.token_report(spark, path).orderBy("doc_id").collect():
        assert r["start"] == start
        start += r["n_tokens"]
    found = token_files.read_token_files(spark, path).where("doc_id = 105")
    assert found.count() == 1


def test_no_documents(spark, make_docs, tokenizer_file):
    path = scratch_dir(spark, "tokens")
    token_files.write_token_files(make_docs([]), path, tokenizer_file)
    assert token_files.token_report(spark, path).count() == 0


def test_masked_counts_match_whole_encodings(make_docs, documents, tokenizer_file, plain):
    texts = ODD + [r["text"] for r in documents.collect()]
    found = {r["doc_id"]: r for r in edit_counts.masked_token_counts(make_docs(texts), tokenizer_file, CONTACTS, "[masked]").collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        masked, n = re.subn(CONTACTS, "[masked]", text or "")
        assert (found[i]["n_tokens"], found[i]["n_tokens_masked"], found[i]["n_edits"]) == (len(plain(text)), len(plain(masked)), n)


def test_random_edits_reencode_little(tokenizer_file, plain):
    rng, tokenizer = random.Random(2), token_encoding.encoder(open(tokenizer_file, encoding="utf-8").read())
    text = " ".join(rng.choice(["house", "it's", "a\n", " ", "12", "é", "tree."]) for _ in range(20_000))
    tree = edit_counts.TokenTree.of(token_encoding.pieces(text), tokenizer)
    assert tree.tokens == len(plain(text))
    for _ in range(40):
        start = rng.randrange(len(text))
        edits = [edit_counts.Edit(start, min(start + rng.randrange(2000), len(text)), rng.choice(["", " ", "new", " new words ", "\n"]))]
        text, encoded = tree.apply(text, edits, tokenizer)
        assert tree.tokens == len(plain(text))
        assert encoded < 8000


def test_words_with_marks_are_encoded_once(tokenizer_file, plain):
    tokenizer = token_encoding.PieceEncoder(open(tokenizer_file, encoding="utf-8").read())
    texts = [f"a house{mark} on a house" for mark in ("%%%", " &", "#", ")", "=", "/\n", "'s", "<|endoftext|>", "[1]")]
    for text, code in zip(texts, tokenizer.encode(texts), strict=True):
        assert memoryview(code).cast("I").tolist() == plain(text)
    assert {p for p in tokenizer if "house" in p} == {" house", " house's", " house<|endoftext|>", " house[1]"}
