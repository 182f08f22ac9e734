import re

import pytest
from pyspark.sql import functions as F

from lakeloom.llm import mixing


def test_targets_stop_at_the_most_that_a_source_can_give():
    assert mixing.targets({"a": 100, "b": 100, None: 100}, (3, 1, 2), 450, 2) == {"a": 200.0, "b": pytest.approx(250 / 3), None: pytest.approx(500 / 3)}
    assert mixing.targets({}, (3, 1, 2), 0, 2) == {}


def test_sources_come_near_their_targets(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    found = mixing.mix_report(docs).join(docs.select("doc_id", "source", "text"), "doc_id").toPandas()
    assert found["size"].tolist() == [len(re.findall(r"[^\x20\x09-\x0D]+", t or "")) for t in found["text"]]
    assert (found["taken"] <= 2 * found["size"]).all()
    for _, own in found.groupby("source", dropna=False):
        assert own["source_size"].eq(own["size"].sum()).all()
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 2 * own["size"].max()
    assert found.groupby("source", dropna=False)["target"].first().sum() == pytest.approx(1.5 * found["size"].sum())


def test_odd_rows_and_repeated_runs(make_docs):
    rows = [(1, None, None), (2, "", "a"), (3, "x y z", "a"), (3, "x y z", "a"), (4, "one two", None), (5, "w " * 50_000, "b"), (6, "a b c d", "é")]
    first, again = (sorted(map(tuple, mixing.mix_report(make_docs(rows)).collect())) for _ in range(2))
    assert first == again and len(first) == len(rows)
    mixed = mixing.mixed_documents(make_docs(rows))
    assert mixed.columns == make_docs([]).columns
    taken = {i: n for i, _, _, _, _, n in first} if len(first[0]) == 6 else {r[0]: r[-1] for r in first}
    assert sum(len((r["text"] or "").split()) for r in mixed.collect()) == sum(r[-1] for r in first)
    assert taken[1] == taken[2] == 0


def test_nothing_to_mix(make_docs):
    assert mixing.mix_report(make_docs([])).count() == 0
    assert mixing.mixed_documents(make_docs([None, " "])).count() == 0


def test_a_source_mixed_down_to_a_tenth_is_spread_over_slots(make_docs, monkeypatch):
    seen = []

    def spied(df, by, slot, order, value, inner=mixing.running_total):
        seen.append(df.groupBy(*by, slot).count().agg(F.max("count")).first()[0])
        return inner(df, by, slot, order, value)

    monkeypatch.setattr(mixing, "running_total", spied)
    docs = make_docs([(i, "some words here", "big" if i % 20 else "small") for i in range(20_000)])
    taken = mixing.mix_report(docs, weights=(1, 10), budget_share=0.1).groupBy("source_size").agg(F.sum("taken")).count()
    assert taken == 2 and max(seen) < 400
