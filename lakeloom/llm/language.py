"""Language identification that allows for documents in several languages.

A document is a mixture: each of its character n-grams comes from one of its languages. Expectation-maximisation
finds the proportions that make the n-grams most likely. Languages join the mixture one by one, as long as the
likelihood rises by more than a penalty for each added proportion. The language with the largest share
is the prediction, and its share the score.

Defined results: NULL texts and texts without a letter are ``und`` with score 0, as is everything if there was
nothing to learn from. Texts are read whole. Repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.common import binary_text, map_batches, slices

UNKNOWN = "und"
ORDER = 4
BUCKETS = 1 << 15
#: Odd factors that spread the bytes of an n-gram over the buckets.
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)
#: Lower-case letters and the bytes of other alphabets; every other byte is a blank.
_PLAIN = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)], np.uint8)


def ngram_buckets(text: bytes) -> np.ndarray:
    """Buckets of the n-grams of ``text`` between blanks; a text with a letter has at least one."""
    plain = _PLAIN[np.frombuffer(b" " + text + b" ", np.uint8)]
    plain = plain[np.append(True, (plain[1:] != 32) | (plain[:-1] != 32))]
    plain = np.append(plain, 32).astype(np.uint32) if len(plain) > 1 else plain[:0].astype(np.uint32)
    n = max(len(plain) - ORDER + 1, 0)
    mixed = sum((plain[i : i + n] * f for i, f in enumerate(_FACTORS)), np.zeros(n, np.uint32))
    return mixed >> np.uint32(32 - BUCKETS.bit_length() + 1)


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of the n-gram buckets (rows) in each language (columns)."""

    languages: tuple[str, ...]
    chances: np.ndarray

    def mixture(self, text: bytes) -> tuple[str, float]:
        """The main language of ``text`` and its share."""
        counts = np.bincount(ngram_buckets(text), minlength=1)
        found = np.flatnonzero(counts)
        if not len(found) or not self.languages:
            return UNKNOWN, 0.0
        counts, chances = counts[found].astype(np.float64), self.chances[found]
        shares = _proportions(counts, chances)[0]
        order = np.argsort(-shares, kind="stable")
        alone = counts @ np.log(chances)
        chosen, best, share = [int(np.argmax(alone))], alone.max(), np.ones(1)
        penalty = ORDER * np.log(counts.sum() + 1)  # neighbouring n-grams share all but one letter
        for language in order:
            if language in chosen or shares[language] < 1e-3:
                continue
            tried = [*chosen, int(language)]
            mixed, likely = _proportions(counts, chances[:, tried])
            if likely - best <= penalty:
                continue  # a relative of the main language adds little, but the next one may
            chosen, best, share = tried, likely, mixed
        main = int(np.argmax(share))
        return self.languages[chosen[main]], float(share[main])


def _proportions(counts: np.ndarray, chances: np.ndarray, rounds: int = 12) -> tuple[np.ndarray, float]:
    """Proportions of the languages and the logarithm of their likelihood, by expectation-maximisation."""
    shares = np.full(chances.shape[1], 1 / chances.shape[1])
    for _ in range(rounds):
        shares = shares * ((counts / (chances @ shares)) @ chances) / counts.sum()
    return shares, float(counts @ np.log(chances @ shares))


def learn_languages(labelled: DataFrame, max_documents: int = 3000) -> LanguageModel:
    """A model from ``text`` and ``lang``; rows with a NULL are left out.

    Learns from about ``max_documents`` rows of each language, chosen by a hash of the text, and from all rows of smaller ones.
    """
    labelled = labelled.select("lang", binary_text().alias("text")).dropna()
    sizes = {r["lang"]: r["n"] for r in labelled.groupBy("lang").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not sizes:
        return LanguageModel((), np.ones((BUCKETS, 0)))
    languages = tuple(sorted(sizes))
    scale = 1_000_000
    limits = F.create_map(*(F.lit(x) for s in languages for x in (s, min(scale, scale * max_documents // sizes[s] + 1))))
    sample = labelled.where(F.pmod(F.xxhash64("text"), F.lit(scale)) < limits[F.col("lang")])

    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), BUCKETS), np.int64)
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").to_pylist()):
                counts[languages.index(lang)] += np.bincount(ngram_buckets(text), minlength=BUCKETS)
        lang, bucket = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(lang), pa.array(bucket), pa.array(counts[lang, bucket])], ["lang", "bucket", "n"])

    totals = map_batches(sample, tally, "lang long, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full((BUCKETS, len(languages)), 0.5)
    counts[totals["bucket"], totals["lang"]] += totals["n"]
    return LanguageModel(languages, counts / counts.sum(axis=0))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` rows as ``doc_id``, ``lang_pred`` and ``score``."""

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            found = [model.mixture(t) if t else (UNKNOWN, 0.0) for t in batch.column("text").to_pylist()]
            columns = [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    lettered = F.when(F.col("text").rlike("\\p{L}"), binary_text())
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double"
    return map_batches(docs.select("doc_id", lettered.alias("text")), predict, schema)
