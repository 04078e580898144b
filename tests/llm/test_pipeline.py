"""The stages in order, on generated documents with known faults."""

import os

import corpus_pipeline


def test_stages(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    labels = {r.doc_id: r.quality for r in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    columns, before = docs.columns, {r.doc_id: r.text for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, folder), "test")
        after = {r.doc_id: r.text for r in docs.collect()}
        assert docs.columns == columns and after and set(after) <= set(before)
        if name == "quality classifier":
            assert sum(labels.get(d) == 0 for d in after) <= 4
        if name.startswith("quality"):
            good = [d for d in before if labels.get(d) == 1]
            assert sum(d in after for d in good) >= 0.97 * len(good)
        if name == "near-copy removal":
            assert len(set(after.values())) == len(after)
        before = after
    packed = corpus_pipeline.pack(spark, docs, folder).collect()
    assert {r.doc_id for r in packed} == set(before)


def test_empty_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_documents_without_id_stay(spark):
    text = " ".join(f"word{k}" for k in range(60))  # made up
    docs = spark.createDataFrame([(None, text), (None, "short"), (1, text), (2, text)], "doc_id long, text string")
    for stage in (corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test")
        assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == [(0, "short"), (0, text), (1, text)]
    assert sorted(r.doc_id or 0 for r in corpus_pipeline.pack(spark, docs, "").collect()) == [0, 0, 1]


def test_columns_of_any_name(spark):
    text = " ".join(f"word{k}" for k in range(60))  # made up
    names = ["_text", "_words", "_once", "doc", "_file", "_row", "_digest", "score", "file", "row", "_later"]
    docs = spark.createDataFrame([(1, text, *names), (2, f"{text} more", *names)], ["doc_id", "text", *names])
    for stage in (corpus_pipeline.accept_by_rules, corpus_pipeline.keep_one_of_near_copies, corpus_pipeline.cut_repeated_passages):
        docs = corpus_pipeline.stored(stage(spark, docs, ""), "test")
        assert docs.columns == ["doc_id", "text", *names]
        assert docs.count() and {tuple(r)[2:] for r in docs.collect()} == {tuple(names)}
