"""Made-up texts that patterns tend to choke on."""

import pytest

from lakeloom.llm import jobs
from lakeloom.llm.edit_counts import masked_token_counts
from lakeloom.llm.surrogates import replace_personal_data

TEXTS = ["x@" + "a." * 100_000, "x@" + "ab." * 100_000 + "com", "z" * 1_000_000, "x@" * 100_000, "1 " * 100_000, "(" * 100_000]


@pytest.fixture(scope="module")
def docs(make_docs):
    return make_docs([*TEXTS, "Write to ann.lee@mail.example.com."])


def test_masked_token_counts(docs, tokenizer_file):
    found = masked_token_counts(docs, tokenizer_file, jobs.CONTACTS, "[masked]")
    assert found.count() == len(TEXTS) + 1


def test_surrogates(docs):
    found = {r["doc_id"]: r["text"] for r in replace_personal_data(docs.select("doc_id", "text"), "k").collect()}
    assert found[2] == TEXTS[2] and found[5] == TEXTS[5]
    assert "ann.lee" not in found[len(TEXTS)] and found[len(TEXTS)].startswith("Write to ")
