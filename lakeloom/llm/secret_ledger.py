"""Secret scans that look at each text once, however many versions and paths hold it.

Every version of every document is addressed by the SHA-256 of its content, its blob. A ledger on shared storage records which
blob was scanned with which version of which rule, and what was found. A scan takes only the pairs that the ledger lacks,
then joins the findings back to all paths. Raising a rule's version scans all blobs again, with that rule alone.

Findings are written before the record of the scan. A run that stops between the two scans those
blobs again; repeated findings count once.

Defined results: a NULL text is an empty blob. Repeated rows and NULL ids keep their own rows in the result.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SCANNED = "blob binary, rules array<string>"
FINDINGS = "blob binary, kind string, version int, start long, stop long"


@dataclass(frozen=True)
class SecretRule:
    """A pattern whose ``group`` must have ``min_length`` characters. Matches that fail this still use up their text."""

    kind: str
    version: int
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    SecretRule("assign", 1, "(?i)(password|passwd|secret|token|api_?key)[\"']?\\x20*[:=]\\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 12),
    SecretRule("access", 1, "AKIA[A-Z0-9]+", 0, 18),
    SecretRule("hex", 1, "[0-9a-f]{16,}", 0, 16),
)
RULES = (
    *BASE_RULES,
    SecretRule("private_key", 1, "-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("web_token", 1, "eyJ[A-Za-z0-9_-]{8,}\\.eyJ[A-Za-z0-9_-]{8,}\\.[A-Za-z0-9_-]{8,}"),
)


def create_ledger(spark: SparkSession, path: str) -> None:
    """Start an empty ledger in the new folder ``path``."""
    spark.createDataFrame([], SCANNED).write.parquet(f"{path}/scanned")
    spark.createDataFrame([], FINDINGS).write.parquet(f"{path}/findings")


def _matches(rule: SecretRule, text: Column) -> Column:
    """Per match, in order: characters since the last match, of the match, and of the group that is tested."""
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    found, tested = (F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(g)), F.char_length) for g in (0, rule.group))
    return F.slice(F.arrays_zip(gaps.alias("gap"), found.alias("found"), tested.alias("tested")), 1, F.size(found))


def _scan(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Findings in ``texts``, which have ``blob``, ``text`` and ``missing``, the keys of the rules to scan with."""
    def of(rule: SecretRule) -> Column:
        due = F.array_contains("missing", rule.key) & F.col("text").rlike(rule.pattern)
        return F.struct(F.lit(rule.kind).alias("kind"), F.lit(rule.version).alias("version"), F.lit(rule.min_length).alias("min_length"),
                        F.when(due, _matches(rule, F.col("text"))).alias("matches"))

    scans = texts.select("blob", F.inline(F.array(*map(of, rules)))).where(F.col("matches").isNotNull())
    matches = scans.select("blob", "kind", "version", "min_length", F.posexplode("matches").alias("turn", "match"))
    matches = matches.select("blob", "kind", "version", "min_length", "turn", "match.*").distinct()
    before = Window.partitionBy("blob", "kind", "version").orderBy("turn").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    stop = F.sum(F.col("gap") + F.col("found")).over(before)
    placed = matches.withColumn("stop", stop).where("tested >= min_length")
    return placed.select("blob", "kind", "version", (F.col("stop") - F.col("found")).alias("start"), "stop")


def scan_new_blobs(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> None:
    """Scan what the ledger lacks of ``versions``, which have a ``doc_id`` and a ``text``, and record it."""
    spark = versions.sparkSession
    path = F.struct("doc_id")
    blobs = versions.select(path.alias("path"), F.coalesce("text", F.lit("")).alias("text"))
    blobs = blobs.withColumn("blob", F.unhex(F.sha2("text", 256)))
    seen = spark.read.schema(SCANNED).parquet(f"{ledger}/scanned")
    seen = seen.groupBy("blob").agg(F.flatten(F.collect_set("rules")).alias("done"))
    wanted = F.array(*(F.lit(r.key) for r in rules))
    missing = F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>")))
    due = blobs.groupBy("blob").agg(F.min("path").alias("path")).join(seen, "blob", "left")
    due = due.select("blob", "path", missing.alias("missing")).where(F.size("missing") > 0)
    # One path stands for each blob. Paths are many and small, texts large: the hash table is built of the paths.
    texts = blobs.join(due.hint("shuffle_hash"), ["blob", "path"])
    _scan(texts, rules).write.mode("append").parquet(f"{ledger}/findings")
    due.select("blob", F.col("missing").alias("rules")).write.mode("append").parquet(f"{ledger}/scanned")


def findings_by_path(versions: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """``doc_id`` and ``spans`` of every version: its findings with ``start``, ``rank`` of the rule, ``kind`` and ``stop``, in text order."""
    current = F.array(*(F.lit(r.key) for r in rules))
    rank = F.array_position(F.array(*(F.lit(r.kind) for r in rules)), F.col("kind"))
    found = versions.sparkSession.read.schema(FINDINGS).parquet(f"{ledger}/findings")
    found = found.where(F.array_contains(current, F.concat_ws("@", "kind", "version")))
    spans = found.groupBy("blob").agg(F.sort_array(F.collect_set(F.struct("start", rank.alias("rank"), "kind", "stop"))).alias("spans"))
    blobs = versions.select("doc_id", F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("blob"))
    none = F.array().cast(spans.schema["spans"].dataType)
    return blobs.join(spans, "blob", "left").select("doc_id", F.coalesce("spans", none).alias("spans"))
