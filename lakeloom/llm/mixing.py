"""Mixing sources to target weights by weighted fair queueing.

Documents of a source queue in a shuffled order. A document's virtual finish time is the running total of its
source's words up to and with it, divided by the source's target. Sorted by finish time over all
sources and cut at the total budget, the queue holds each source at its target share. A source may be read up to
``max_passes`` times; later passes queue behind the first.

Running totals are taken in slots of the sort key, so a source that holds most rows is spread over many tasks.
Within a source, finish times follow the shuffle key. The cut is therefore one key per source and pass, and
documents are chosen where they lie, without moving their text.

Defined results: a NULL text has size 0; NULL is a source like any other and sorts last; repeated rows share a
finish time and are taken together; an empty table, or one without words, takes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.common import n_words, stored

#: Slots of the running totals; each is one window group, so none holds more than a small part of the rows.
SLOTS = 4096


def targets(sizes: dict[str | None, int], weights: Sequence[float], budget: float, max_passes: int) -> dict[str | None, float]:
    """Words that each source should give.

    Sources in code point order, NULL last, take ``weights`` in turn. What a source can't give, because it would have to be
    read over ``max_passes`` times, goes to the others by weight.
    """
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    out: dict[str | None, float] = {}
    while open_ := [s for s in order if s not in out]:
        left, total = budget - sum(out.values()), sum(weight[s] for s in open_)
        share = {s: left * weight[s] / total for s in open_}
        full = {s: float(max_passes * sizes[s]) for s in open_ if share[s] > max_passes * sizes[s]}
        out |= full or share
    return out


def running_total(df: DataFrame, by: list[str], slot: str, order: str, value: str) -> DataFrame:
    """``df`` with ``total``, the sum of ``value`` up to and with each row's ``order``, within ``by``.

    ``slot`` must rise with ``order``. The totals of earlier slots come from one small row per slot.
    """
    sums = df.groupBy(*by, slot).agg(F.sum(value).alias("_part"))
    earlier = Window.partitionBy(*by).orderBy(slot).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.withColumn("_before", F.coalesce(F.sum("_part").over(earlier), F.lit(0))).drop("_part")
    inside = Window.partitionBy(*by, slot).orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn("total", F.sum(value).over(inside)).join(before, [*by, slot]).withColumn("total", F.col("total") + F.col("_before")).drop("_before")


def _place(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col("doc_id"), F.col("text"))


def _chosen(docs: DataFrame, weights: Sequence[float], budget_share: float, max_passes: int, seed: int) -> DataFrame:
    """``docs`` with a struct ``__mix`` of size, source_size, target and copies."""
    spark = docs.sparkSession
    queue = stored(docs.select(F.struct("source").alias("feed"), n_words(F.col("text")).alias("size"), _place(seed).alias("place")), "mix-sizes")
    sizes = {r["feed"]["source"]: r["total"] for r in queue.groupBy("feed").agg(F.sum("size").alias("total")).collect()}
    budget = budget_share * sum(sizes.values())
    goal = targets(sizes, weights, budget, max_passes)
    feeds = spark.createDataFrame([((s,), sizes[s], goal[s]) for s in sizes], "feed struct<source string>, source_size long, target double")

    rows = queue.where("size > 0").withColumn("slot", F.shiftright("place", 64 - (SLOTS.bit_length() - 1)))
    rows = running_total(rows, ["feed"], "slot", "place", "size").join(feeds, "feed")
    rows = rows.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(max_passes - 1))))
    finish = (F.col("total") + F.col("turn") * F.col("source_size")) / F.col("target")
    arrivals = rows.select("feed", "turn", "place", "size", finish.alias("finish"), F.lit(0).alias("queue"))
    # Slots widen from finish time 2 on, which a source with a small target passes by far: none gets more than a small share.
    late = SLOTS + F.floor(F.log(F.greatest("finish", F.lit(2.0)) / 2) * (SLOTS // 2))
    arrivals = arrivals.withColumn("slot", F.when(F.col("finish") < 2, F.floor(F.col("finish") * (SLOTS // 2))).otherwise(late))
    taken = running_total(arrivals, ["queue"], "slot", "finish", "size").where(F.col("total") <= budget + 0.5)
    cuts = taken.groupBy("feed", "turn").agg(F.max("place").alias("place"))
    cuts = cuts.groupBy("feed").agg(F.collect_list("place").alias("cuts"))
    goals = stored(feeds.join(cuts, "feed", "left"), "mix-cuts")
    goals = goals.select(F.col("feed").alias("__feed"), F.struct("source_size", "target", "cuts").alias("__goal"))

    placed = docs.withColumns({"__feed": F.struct("source"), "__place": _place(seed)}).join(goals, "__feed")
    copies = F.coalesce(F.size(F.filter("__goal.cuts", lambda cut: cut >= F.col("__place"))), F.lit(0))
    mixed = F.struct(n_words(F.col("text")).alias("size"), "__goal.source_size", "__goal.target", F.greatest(copies, F.lit(0)).alias("copies"))
    return placed.select(*(docs[c] for c in docs.columns), mixed.alias("__mix"))


def mix_report(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5, max_passes: int = 2, seed: int = 7
) -> DataFrame:
    """One row per document: its size, its source's size and target, and the words that the mix takes of it.

    The driver holds one row per source: sources are the configured feeds of a mixture, not something that
    grows with the documents.
    """
    chosen = _chosen(docs.select("doc_id", "source", "text"), weights, budget_share, max_passes, seed)
    return chosen.select("doc_id", "__mix.*").withColumn("taken", F.col("size") * F.col("copies"))


def mixed_documents(
    docs: DataFrame, weights: Sequence[float] = (3, 1, 2), budget_share: float = 1.5, max_passes: int = 2, seed: int = 7
) -> DataFrame:
    """The documents of the mix with their own columns, one row for each time that the mix takes them."""
    chosen = _chosen(docs, weights, budget_share, max_passes, seed).where("__mix.copies > 0")
    return chosen.withColumn("__turn", F.explode(F.sequence(F.lit(1), F.col("__mix.copies")))).drop("__turn", "__mix")
