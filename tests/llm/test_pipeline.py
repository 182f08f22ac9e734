import corpus_pipeline
from lakeloom.session import scratch_dir

PASSAGE = "what is the name of the river that flows through the old town"


def text(seed):
    return " ".join(f"w{(i * 7919 + seed * 104729) % 100003}" for i in range(200))


def test_every_stage_takes_effect(spark, make_docs):
    folder = scratch_dir(spark, "corpus")
    rows = [(i, text(i), "web") for i in range(20)] + [(50, text(3), "web"), (51, "short", "web"), (52, f"{text(52)} {PASSAGE} {text(53)}", "web"), (54, None, None)]
    make_docs(rows).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("i", PASSAGE)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(path := scratch_dir(spark, "stage"))
        docs = spark.read.parquet(path)
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
        assert docs.columns == columns or name == corpus_pipeline.STAGES[-1][0]
    clean = set(range(20))
    assert list(kept.values()) == [clean | {50, 52}, clean | {52}, clean, clean, clean]
    assert corpus_pipeline.run(spark, folder).count() == 30
