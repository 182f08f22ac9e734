"""Corpus jobs: each reads its tables below a root folder and returns one result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm import edit_counts, language, lexical_search, mixing, phrase_index, repetition, secret_ledger, simhash, substring_dedup, surrogates, token_files, url_rules
from lakeloom.session import scratch_dir

URL_RULES = (
    url_rules.UrlRule("allow", "com/"),
    url_rules.UrlRule("block", "example.com/en/"),
    url_rules.UrlRule("allow", "www.example.com/en/"),
    url_rules.UrlRule("block", "net/es/"),
    url_rules.UrlRule("block", "net/fr/"),
)
#: Mail addresses, network addresses and long numbers, written alike in Java's and Python's patterns. A domain has at most 127
#: labels; without a bound Java recurses on each.
CONTACTS = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+){1,126}|[0-9]{1,3}(?:\.[0-9]{1,3}){3}|\+?[0-9][0-9() -]{7,}[0-9]"


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE definition in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The main language of each document. A quarter of the documents is held out from learning, to measure accuracy."""
    docs = _table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.learn_languages(docs.where(~held_out).select("text", "lang"))
    found = language.identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in each document: how many of each base kind, and where."""
    docs = _table(spark, root, "documents").select("doc_id", "text")
    ledger = scratch_dir(spark, "secret-ledger")
    secret_ledger.create_ledger(spark, ledger)
    secret_ledger.scan_new_blobs(docs, ledger)
    found = secret_ledger.findings_by_path(docs, ledger)
    base = F.filter("spans", lambda s: s["rank"] <= len(secret_ledger.BASE_RULES))

    def written(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["stop"].cast("string"))), ",")

    def number(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = (number(r.kind) for r in secret_ledger.BASE_RULES)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_repetition(spark: SparkSession, root: str) -> DataFrame:
    """Repetition counts of each document, and whether it is kept."""
    return repetition.repetition_report(_table(spark, root, "documents"))


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Each document's text with surrogates for its personal data.

    The key comes from SURROGATE_KEY. Without it a key made for the run keeps stand-ins consistent within the result alone.
    """
    key = os.environ.get("SURROGATE_KEY") or os.urandom(16).hex()
    return surrogates.replace_personal_data(_table(spark, root, "documents").select("doc_id", "text"), key)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL is allowed or blocked, and by which rule."""
    return url_rules.judge_urls(_table(spark, root, "pages"), URL_RULES)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Which benchmark items each document holds passages of, and how many of its words they cover."""
    found = phrase_index.contamination_report(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
    digest = F.sha2(F.array_join("items", ","), 256).alias("items_sha256")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest, (F.col("n_hit") > 0).alias("contaminated"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and group of near-duplicates of each document."""
    found = simhash.near_duplicates(_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mixing.mix_report(_table(spark, root, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def masked_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of each document before and after its contact data are masked."""
    return edit_counts.masked_token_counts(_table(spark, root, "documents"), tokenizer_file(), CONTACTS, "[masked]")


def token_stream(spark: SparkSession, root: str) -> DataFrame:
    """Place, length and checksum of each document in the corpus's token files."""
    path = scratch_dir(spark, "token-files")
    token_files.write_token_files(_table(spark, root, "documents"), path, tokenizer_file())
    return token_files.token_report(spark, path)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document stand in passages that the corpus holds more than once, and a checksum of the others."""
    kept = substring_dedup.without_repeats(_table(spark, root, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, by rare words."""
    return lexical_search.search_corpus(_table(spark, root, "documents"), _table(spark, root, "benchmark"))
