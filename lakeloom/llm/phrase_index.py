"""Benchmark passages in a training corpus, by a distributed positional inverted index.

The index stores a posting (term, document, position) for each training word that also occurs in a benchmark item. A search for
a window of consecutive benchmark words starts from its rarest terms: their postings, each moved back by the term's place
in the benchmark text, must meet at one start. Overlapping windows mostly share these terms, so a posting is looked up once
for each place in a benchmark text, not for each window. Only documents where they meet are read again, to confirm the other
words. Confirmed in order, the window is an exact match.

A proximity match has all words of a window in any order, with a few others between them. For these, the rarest terms need
only meet in a stretch of text.

Defined results: NULL and empty texts have no words and no matches, nor do items without words. An item shorter than a
window is one window. Rows that repeat an id and its text get equal results. NULL ids are ids like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import stored

#: Everything in ASCII but digits and lower-case letters separates words.
SEPARATORS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
WINDOW = 10
#: Rarest terms whose postings are intersected before the documents are read.
RAREST = 3
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Stands after the last word of each document; no word holds a blank.
END = " "


def terms(text: Column) -> Column:
    """Words in order, with A-Z in lower case. The first and last may be empty."""
    plain = F.octet_length(text) == F.char_length(text)
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))
    return F.split(F.coalesce(lowered, F.lit("")), SEPARATORS)


def _key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("doc")


def windows_of(items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every distinct run of ``size`` words, or of all words of a shorter item.

    Has ``words``, the ``items`` that hold them, and where one of these has them: ``passage``, a number for its text, and ``at``.
    """
    words = items.select("item_id", F.filter(terms(F.col("text")), lambda w: w != "").alias("all")).where(F.size("all") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("all") - size, F.lit(0)))
    runs = words.select("item_id", "all", F.xxhash64("all").alias("passage"), F.explode(starts).alias("at"))
    runs = runs.withColumn("words", F.slice("all", F.col("at") + 1, size)).groupBy("words")
    return runs.agg(F.collect_set("item_id").alias("items"), F.min(F.struct("passage", "at")).alias("place")).select("words", "items", "place.*")


def index_terms(docs: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings ``doc``, ``term`` and ``position`` of the words in ``vocabulary``, stored on shared storage.

    Each document also has a posting of END, and one of the empty word for each edge where the text begins or ends with separators.
    """
    words = docs.select(_key(), F.array_append(terms(F.col("text")), END).alias("words"))
    postings = words.select("doc", F.posexplode("words").alias("position", "word")).join(vocabulary, "word")
    return stored(postings.select("doc", "term", "position"), "postings")


def find_phrases(docs: DataFrame, items: DataFrame, size: int = WINDOW, slack: int | None = 5) -> tuple[DataFrame, DataFrame]:
    """Word counts (``doc``, ``n_words``) and matches of the windows of ``items`` in ``docs``.

    A match has ``doc``, ``items``, ``start`` and ``length`` in words, and ``exact``. Proximity matches may be up to ``2 * slack`` words longer
    than their window; from each stretch of text the shortest is taken. Without ``slack`` only exact matches are sought.
    """
    windows = stored(windows_of(items, size), "windows")
    marks = docs.sparkSession.createDataFrame([(END, -1), ("", -2)], "word string, term long")
    words = windows.select(F.explode("words").alias("word")).distinct()
    vocabulary = stored(words.withColumn("term", F.shiftrightunsigned(F.xxhash64("word"), 1)).unionByName(marks), "vocabulary")
    postings = index_terms(docs, vocabulary)

    ends = postings.where("term < 0").groupBy("doc")
    # Repeated rows post their ends repeatedly, so the edges are counted by place.
    counts = ends.agg((F.max("position") - F.count_distinct(F.when(F.col("term") == -2, F.col("position")))).cast("long").alias("n_words"),
                      F.count_if(F.col("term") == -1).alias("rows"))

    frequency = postings.where("term >= 0").groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    placed = windows.select("passage", "at", F.posexplode("words").alias("offset", "word")).join(vocabulary, "word").join(frequency, "term")
    by_rarity = Window.partitionBy("passage", "at").orderBy("n", "offset")
    rarest = placed.withColumn("rank", F.row_number().over(by_rarity)).where(F.col("rank") <= RAREST)
    rarest = stored(rarest.select("passage", "at", "term", (F.col("at") + F.col("offset")).alias("place")), "rarest-terms")

    # A bit stands for a place in the benchmark text, modulo the bits of a long. The text confirms what they suggest.
    bits = F.bit_or(F.expr("shiftleft(1L, place % 64)"))
    needs = rarest.groupBy("passage", "at").agg(bits.alias("needed"), F.count(F.lit(1)).alias("known"))
    needs = windows.join(needs, ["passage", "at"]).where(F.col("known") == F.least(F.size("words"), F.lit(RAREST)))
    fewest = needs.groupBy("passage").agg(F.min(F.bit_count("needed")).alias("fewest"))
    anchors = rarest.select("passage", "term", "place").distinct().join(fewest, "passage")
    meetings = postings.join(anchors, "term").groupBy("doc", "passage", "fewest", (F.col("position") - F.col("place")).alias("begin"))
    meetings = meetings.agg(bits.alias("met")).where(F.bit_count("met") >= F.col("fewest"))
    starts = meetings.join(needs, "passage").where(F.col("met").bitwiseAND(F.col("needed")) == F.col("needed"))
    starts = starts.withColumn("start", F.col("begin") + F.col("at")).where("start >= 0")
    candidates = stored(starts.groupBy("doc").agg(F.collect_list(F.struct("start", "words", "items")).alias("found")), "phrase-candidates")

    texts = docs.select(_key(), "text").join(candidates, "doc").select("doc", "found", terms(F.col("text")).alias("all"))
    length = F.size("match.words")
    here = F.slice("all", F.col("match.start") + 1, length)
    matches = texts.select("doc", "all", F.explode("found").alias("match")).where(here == F.col("match.words"))
    matches = matches.select("doc", "match.items", "match.start", length.alias("length"), F.lit(True).alias("exact"))
    if slack is not None:
        matches = matches.unionByName(_close_matches(docs, windows, postings, rarest, size + 2 * slack, slack))
    return counts, matches.distinct()


def _close_matches(docs: DataFrame, windows: DataFrame, postings: DataFrame, rarest: DataFrame, reach: int, slack: int) -> DataFrame:
    """The shortest run of at most ``reach`` words that holds a window's words, for each stretch of text where its ``rarest`` terms meet."""
    anchors = rarest.select("passage", "at", "term").distinct()
    needs = anchors.groupBy("passage", "at").agg(F.count(F.lit(1)).alias("needed"))
    # Stretches are twice as long as a match and overlap by half, so each match lies in one of them.
    part = F.floor(F.col("position") / reach)
    met = postings.join(anchors, "term").select("doc", "passage", "at", "term", F.explode(F.array(part - 1, part)).alias("stretch"))
    met = met.groupBy("doc", "passage", "at", "stretch").agg(F.count_distinct("term").alias("met"))
    met = met.join(needs, ["passage", "at"]).where("met = needed").join(windows, ["passage", "at"])
    found = stored(met.groupBy("doc").agg(F.collect_list(F.struct("stretch", "words", "items")).alias("found")), "close-candidates")

    texts = docs.select(_key(), "text").join(found, "doc").select("doc", terms(F.col("text")).alias("all"), F.explode("found").alias("match"))
    texts = texts.select("doc", "all", "match.*", F.greatest(F.col("stretch") * reach, F.lit(0)).cast("int").alias("first"))
    length = F.size("words")

    def holds(start: Column, n: Column) -> Column:
        run = F.slice("all", start + 1, n)
        return F.forall("words", lambda w: F.size(F.filter(run, lambda x: x == w)) >= F.size(F.filter("words", lambda x: x == w)))

    last = F.least((F.col("stretch") + 2) * reach, F.size("all")).cast("int") - 1
    starts = F.filter(F.sequence("first", F.greatest(last, F.col("first"))), lambda s: F.array_contains("words", F.get("all", s)) & holds(s, length + 2 * slack))
    runs = F.transform(starts, lambda s: F.struct(
        F.array_min(F.filter(F.sequence(length, length + 2 * slack), lambda n: holds(s, n))).alias("length"), s.alias("start")))
    texts = texts.withColumn("run", F.array_min(runs)).where("run is not null")
    return texts.select("doc", "items", F.col("run.start").cast("long").alias("start"), "run.length",
                        (F.slice("all", F.col("run.start") + 1, F.col("run.length")) == F.col("words")).alias("exact"))


def contamination_report(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """Per document ``n_words``, ``n_hit`` words inside exact matches, and the sorted ``items`` that match."""
    counts, matches = find_phrases(docs, items, size, slack=None)
    exact = stored(matches.where("exact"), "phrase-matches")
    inside = F.explode(F.sequence("start", F.col("start") + F.col("length") - 1))
    hits = exact.select("doc", inside.alias("position")).distinct().groupBy("doc").agg(F.count(F.lit(1)).alias("n_hit"))
    named = exact.select("doc", F.explode("items").alias("item")).distinct().groupBy("doc")
    named = named.agg(F.sort_array(F.collect_list(F.col("item").cast("string"))).alias("items"))
    report = counts.join(hits.join(named, "doc"), "doc", "left").withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows").cast("int"))))
    return report.select("doc.doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("items", F.array().cast("array<string>")).alias("items"))


def drop_contaminated(docs: DataFrame, items: DataFrame, size: int = WINDOW) -> DataFrame:
    """The documents without an exact match, with all their columns."""
    _, matches = find_phrases(docs, items, size, slack=None)
    hit = stored(matches.where("exact").select(F.col("doc").alias("__doc")).distinct(), "contaminated")
    return docs.withColumn("__own", _key()).join(hit, F.col("__own") == F.col("__doc"), "left_anti").drop("__own")
