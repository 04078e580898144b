"""Rules that reject poor texts, checked cheapest-first.

Each rule is a condition on text statistics.  On a sample of the documents, every rule's
cost and the share of texts it rejects are measured; rules that reject most per second come
first.  A document that a rule rejects is not checked further, and statistics that only
later rules need are not computed for it.  The order decides the cost, never the verdict.

Everything is built from Spark's own functions.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import WHITE_SPACE, read, stored, text_or_empty

SYMBOLS = r"[#*$%&|<>]"
REPEAT_WINDOW = 8
SAMPLE_ROWS = 1_000
TIMINGS = 2


@dataclass(frozen=True)
class Rule:
    """A named condition under which a text is rejected, given its statistics by name."""

    name: str
    rejects: Callable[[Mapping[str, Column]], Column]


BASE_RULES = [
    Rule("too short", lambda s: s["n_words"] < 20),
    Rule("repeated passages", lambda s: 100 * s["n_repeat_words"] > 30 * s["n_words"]),
]
FURTHER_RULES = [
    Rule("symbols", lambda s: 10 * s["n_symbols"] > s["n_words"]),
    Rule("repeated lines", lambda s: 10 * s["n_dup_lines"] > 3 * s["n_lines"]),
    Rule("word length", lambda s: ~s["word_chars"].between(2 * s["n_words"], 12 * s["n_words"])),
    Rule("words without letters", lambda s: 10 * s["n_letter_words"] < 7 * s["n_words"]),
]


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, window: int = REPEAT_WINDOW) -> Column:
    """How many words lie in a run of ``window`` words that occurs twice or more."""

    def covered(starts: Column) -> Column:
        # a run covers the words up to its end or to the next repeated run
        gaps = F.transform(
            starts, lambda at, i: F.least(F.lit(window), F.coalesce(F.get(starts, i + 1) - at, F.lit(window)))
        )
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    def from_sorted(runs: Column) -> Column:
        twice = F.filter(
            runs,
            lambda run, i: F.coalesce(run.hash == F.get(runs, i - 1).hash, F.lit(False))
            | F.coalesce(run.hash == F.get(runs, i + 1).hash, F.lit(False)),
        )
        return bound(F.sort_array(F.transform(twice, lambda run: run.at)), covered)

    def from_hashes(hashes: Column) -> Column:
        runs = F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at")))
        repeats = F.size(F.array_distinct(hashes)) < F.size(hashes)
        return F.when(repeats, bound(F.sort_array(runs), from_sorted)).otherwise(0)

    starts = F.sequence(F.lit(1), F.size(words) - window + 1)
    hashes = F.transform(starts, lambda at: F.xxhash64(F.slice(words, at, F.lit(window))))
    return F.when(F.size(words) > window, bound(hashes, from_hashes)).otherwise(0)


def statistics(text: Column, words: Column) -> dict[str, Column]:
    """What rules can ask about a text; ``words`` are its words."""
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WHITE_SPACE.replace("[", "[^")))
    counts = {
        "n_words": F.size(words),
        "word_chars": F.char_length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "n_lines": F.size(lines),
        "n_dup_lines": bound(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))),
        "n_repeat_words": repeated_words(words),
        "n_letter_words": F.size(F.filter(words, lambda word: word.rlike(r"\p{L}"))),
    }
    return {name: count.cast("long") for name, count in counts.items()}


def split_words(text: Column) -> Column:
    """The words of a text, which ASCII white space separates."""
    return F.array_remove(F.split(text, WHITE_SPACE + "+"), "")


def with_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_text`` (null as empty) and ``_words``, computed once for all that follows.

    A generated column is a border that the optimiser moves no condition across; otherwise
    it would split the text anew for every condition.
    """
    value = text_or_empty(text)
    once = F.explode(F.array(F.struct(value.alias("text"), split_words(value).alias("words"))))
    return docs.select("*", once.alias("_once")).select(
        *docs.columns, F.col("_once.text").alias("_text"), F.col("_once.words").alias("_words")
    )


def by_rejection_per_cost(docs: DataFrame, rules: list[Rule], rows: int = SAMPLE_ROWS) -> list[Rule]:
    """Order rules by the share of texts they reject per second, measured on about ``rows`` texts."""
    if len(rules) < 2:
        return rules
    fraction = min(1.0, rows / max(1, docs.count()))
    sample = with_words(stored(docs.select("text").sample(fraction, seed=1), "rule-sample"))
    stats = statistics(F.col("_text"), F.col("_words"))

    def measured(condition: Column) -> tuple[float, float]:
        rejected, seconds = 0.0, []
        for _ in range(TIMINGS):  # the first run also compiles the plan
            began = time.perf_counter()
            rejected = sample.agg(F.avg(condition.cast("int"))).first()[0] or 0.0
            seconds.append(time.perf_counter() - began)
        return rejected, min(seconds)

    _, overhead = measured(F.size("_words") < 0)
    gain = {}
    for rule in rules:
        rejected, seconds = measured(rule.rejects(stats))
        gain[rule.name] = rejected / max(seconds - overhead, 1e-3)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def passes(rules: list[Rule], stats: Mapping[str, Column]) -> Column:
    """True if no rule rejects; rules after the first that does are not evaluated."""
    verdict = F.lit(True)
    for rule in reversed(rules):
        verdict = F.when(rule.rejects(stats), F.lit(False)).otherwise(verdict)
    return verdict


def keep_good(docs: DataFrame, rules: list[Rule] = BASE_RULES + FURTHER_RULES) -> DataFrame:
    """The documents that pass all rules.  Null and empty texts are too short to pass."""
    ordered = by_rejection_per_cost(docs, rules)
    # the whole row stays apart, so its columns may have any name
    prepared = with_words(docs.select(F.struct("*").alias("doc"), "text"))
    return prepared.where(passes(ordered, statistics(F.col("_text"), F.col("_words")))).select("doc.*")


def judge(docs: DataFrame) -> DataFrame:
    """Statistics and verdict of every document.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
    base_failed, kept``.  Documents that fail the base rules are not checked further.
    """
    base = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    ordered = by_rejection_per_cost(docs, FURTHER_RULES)
    prepared = with_words(docs.select("doc_id", "text"))
    stats = statistics(F.col("_text"), F.col("_words"))
    counted = F.explode(F.array(F.struct(*[stats[name].alias(name) for name in base]))).alias("_base")
    known = {name: F.col(f"_base.{name}") for name in base}
    base_failed = ~passes(BASE_RULES, known)
    return prepared.select("doc_id", "_text", "_words", counted).select(
        "doc_id",
        *[column.alias(name) for name, column in known.items()],
        base_failed.alias("base_failed"),
        F.when(base_failed, False).otherwise(passes(ordered, {**stats, **known})).alias("kept"),
    )


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict of every document."""
    return judge(read(spark, folder, "documents"))
