import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, target string, fingerprint string, kept string, items string"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Builds a table of documents from texts, or from (doc_id, text, source) rows, with extra columns that results also use."""

    def make(rows):
        rows = [r if isinstance(r, tuple) else (i, r, "web") for i, r in enumerate(rows)]
        return spark.createDataFrame([(i, t, None, s, None, "a", "b", None, "d", "e") for i, t, s in rows], SCHEMA)

    return make


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def benchmark(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/benchmark.parquet")


@pytest.fixture(scope="session")
def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
