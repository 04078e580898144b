"""From raw documents to packed training sequences, in five stages.

Every stage takes all documents that the one before it kept.  Documents without a
``doc_id`` come neither before nor after others, so the stages that remove copies leave them
as they are.  Between stages the documents
are written as Parquet to the shared checkpoint folder and read again, so a lost executor
never costs more than the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm import classifier, packing, quality_rules, repeats, simhash
from tillstar.llm.tables import free_name, read, stored, tokenizer_file


def accept_by_score(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    weights = classifier.fit_quality(docs, read(spark, folder, "labels"))
    score = free_name(docs, "score")
    scored = classifier.score(docs, weights, score)
    return scored.where(F.col(score) >= classifier.ACCEPTED).select(docs.columns)


def accept_by_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that a quality rule rejects."""
    return quality_rules.keep_good(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies."""
    known = docs.where("doc_id IS NOT NULL")
    first = simhash.near_copies(known).where("doc_id = component_id").select("doc_id").distinct()
    kept = known.join(first, "doc_id", "left_semi").select(docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages that an earlier document has; documents with nothing else left go."""
    known = docs.where("doc_id IS NOT NULL")
    cut = repeats.remove_repeats(known)
    left = cut.where((F.col("n_bytes") == 0) | (F.col("kept_text") != ""))
    new = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    kept = left.withColumns({name: value for name, value in new.items() if name in docs.columns}).select(docs.columns)
    return kept.unionByName(docs.where("doc_id IS NULL"))


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place what is left in training sequences."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality classifier", accept_by_score),
    ("quality rules", accept_by_rules),
    ("near-copy removal", keep_one_of_near_copies),
    ("repeated-passage removal", cut_repeated_passages),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents`` of ``folder``; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, folder), "stage")
    return docs
