"""Rules against plain Python; the classifier against held-out labels."""

import os
import random
import re

import pytest

from tillstar.llm import classifier, quality_rules


def counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    inside = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(8)}
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside),
    )


def test_rules(spark):
    rng = random.Random(9)
    words = ["alpha", "beta", "gämma", "d", "e\x1cf", "#"]
    passage = " ".join(rng.choices(words, k=12))
    texts = [None, "", "\n\n", " one\ttwo\r\nthree \x0b", "a " * 40, passage, f"{passage} x {passage}", "l\nl\nl \n　\n　"]
    texts += [" ".join(rng.choices(words[: 2 + i % 5], k=rng.randint(5, 120))) for i in range(40)]
    clean = " ".join(f"word{i}" for i in range(100))
    texts += [clean, clean + " ###" * 30, "\n".join([clean] + ["same line"] * 9)]  # all made up for this test
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_words int")
    rows = {r.doc_id: r for r in quality_rules.judge(docs).collect()}
    for i, text in enumerate(texts):
        row = rows[i]
        assert tuple(row)[1:6] == counts(text), text
        assert row.base_failed == (row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words)
        assert not (row.kept and row.base_failed)
    assert [rows[len(texts) - k].kept for k in (3, 2, 1)] == [True, False, False]
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {i for i, r in rows.items() if r.kept}
    assert quality_rules.judge(docs.limit(0)).collect() == []


def test_plan_has_no_python(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    plan = quality_rules.judge(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


def test_rules_that_reject_cheaply_come_first(spark):
    docs = spark.createDataFrame([(i, "word " * 300) for i in range(200)], "doc_id long, text string")
    never, always = (quality_rules.Rule(n, lambda s, f=f: (s["n_words"] < 0) == f) for n, f in (("never", True), ("always", False)))
    assert [r.name for r in quality_rules.by_rejection_per_cost(docs, [never, always])] == ["always", "never"]


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_held_out_accuracy(spark, table):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], table)
    scored = classifier.run_quality_scores(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scored.join(labels, "doc_id").where("held_out AND quality IS NOT NULL").collect()
    assert sum(r.predicted == r.quality for r in rows) >= 0.95 * len(rows)
    assert scored.count() == spark.read.parquet(f"{folder}/documents.parquet").count()


def test_scores_of_odd_rows(spark):
    good, bad = "plain words of a text " * 5, "st## ut## ter## " * 5  # made up for this test
    rows = [(i, good if i % 2 else bad, i % 2) for i in range(40)]
    weights = classifier.fit(spark.createDataFrame(rows, "doc_id long, text string, label int"))
    docs = spark.createDataFrame([(1, good, "x"), (2, bad, "x"), (3, None, "x"), (4, "", "x"), (4, "", "x")], "doc_id long, text string, score string")
    scores = [r.score for r in classifier.score(docs, weights).orderBy("doc_id").collect()]
    assert scores[0] > 0.7 > scores[1] and scores[2] == scores[3] == scores[4]
    none = classifier.fit(docs.select("text", classifier.F.lit(1).alias("label")).limit(0))
    assert not none.any()
