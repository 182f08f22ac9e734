import numpy as np
import pytest

from lakeloom.llm import language
from lakeloom.llm.jobs import document_languages


@pytest.fixture(scope="module")
def model(documents):
    return language.learn_languages(documents)


def test_held_out_documents_are_recognised(spark, data_dir):
    known = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, f"{data_dir}/sf0.01").where("held_out and lang_pred != 'und'").join(known.dropna(), "doc_id").toPandas()
    assert len(found) > 150
    assert (found["lang"] == found["lang_pred"]).mean() > 0.95
    assert found["score"].between(0, 1).all()


def test_texts_without_letters_are_unknown(make_docs, model):
    found = language.identify_languages(make_docs([None, "", "12 + 3!", "x", "É", "the house of the", "the house of the"]), model)
    rows = {r["doc_id"]: r for r in found.collect()}
    assert [rows[i]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert all(rows[i]["lang_pred"] in model.languages for i in range(3, 7))
    assert rows[5]["lang_pred"] == rows[6]["lang_pred"]


def test_a_document_in_two_languages_gets_the_share_of_the_longer_part(documents, model):
    texts = {lang: next(r["text"] for r in documents.where(f"lang = '{lang}'").where("length(text) > 4000").limit(1).collect()) for lang in ("en", "de")}
    main, share = model.mixture((texts["en"][:3000] + "\n" + texts["de"][:1000]).encode())
    assert main == "en"
    assert 0.6 < share < 0.9
    assert model.mixture(texts["en"].encode())[1] > 0.95


def test_a_relative_of_the_main_language_does_not_hide_a_third():
    main, third = b"the quick brown fox jumps over the lazy dog ", b"zwei kleine igel gehen heute baden "
    samples = [main * 20, main * 20 + b"some other words ", third * 20]
    counts = np.stack([np.bincount(language.ngram_buckets(t), minlength=language.BUCKETS) + 0.5 for t in samples], axis=1)
    found, share = language.LanguageModel(("main", "relative", "third"), counts / counts.sum(axis=0)).mixture(main * 30 + third * 10)
    assert found == "main" and 0.6 < share < 0.9


def test_nothing_to_learn_from(make_docs):
    empty = make_docs([]).select("text", "lang")
    found = language.identify_languages(make_docs(["some words"]), language.learn_languages(empty)).first()
    assert (found["lang_pred"], found["score"]) == ("und", 0.0)
