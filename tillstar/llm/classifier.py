"""Quality scores for texts: logistic regression over hashed word n-grams.

Texts are cut into words and runs of other signs.  Single tokens and pairs of neighbours are
hashed to a fixed number of weights, so the model's size never depends on the corpus.  A
word that repeats the one before it counts as the token ``=``, so that stutter is seen
whatever word it repeats.

Weights are learned with follow-the-regularised-leader updates, which leave weights at zero
that evidence does not support.  Parts of the training rows are learned side by side and
averaged.  A score is a sparse dot product of weights and n-gram shares.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.llm.tables import read, texts_of

TOKEN = re.compile(r"[^\W_]+|[^\w\s]+|_+")
WEIGHTS = 1 << 18
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)
KEPT_WORDS = 1 << 18
TRAINING_ROWS = 20_000  # bound on the labelled rows that a model learns from
ROWS_PER_PART = 2_500
PASSES = 4
ACCEPTED = 0.7


class HashedNgrams(dict):
    """Texts as positions in the weights, one per token and per pair of neighbours.

    The dictionary keeps the hashes of words it has seen.
    """

    def __missing__(self, token: str) -> int:
        if len(self) >= KEPT_WORDS:
            self.clear()
        self[token] = value = xxhash.xxh64_intdigest(token)
        return value

    def positions(self, text: str | None) -> np.ndarray:
        tokens = TOKEN.findall((text or "").lower())
        hashes = np.fromiter(map(self.__getitem__, tokens), np.uint64, len(tokens))
        hashes[1:][hashes[1:] == hashes[:-1]] = self["="]
        pairs = hashes[:-1] * PAIR_FACTOR + hashes[1:]
        shift = np.uint64(64 - WEIGHTS.bit_length() + 1)
        return (np.concatenate([hashes, pairs]) * PAIR_FACTOR >> shift).astype(np.int64)


class FollowTheLeader:
    """Logistic regression by per-coordinate follow-the-regularised-leader updates.

    Position 0 is the intercept's, which every text has.
    """

    def __init__(self, rate: float = 3.0, damping: float = 1.0, l1: float = 0.01, l2: float = 0.01):
        self.rate, self.damping, self.l1, self.l2 = rate, damping, l1, l2
        self.gradients, self.squares = np.zeros(WEIGHTS), np.zeros(WEIGHTS)

    def weights(self, at=slice(None)) -> np.ndarray:
        z, n = self.gradients[at], self.squares[at]
        strength = (self.damping + np.sqrt(n)) / self.rate + self.l2
        return np.where(np.abs(z) <= self.l1, 0.0, (np.sign(z) * self.l1 - z) / strength)

    def learn(self, at: np.ndarray, values: np.ndarray, label: int) -> None:
        weights, n = self.weights(at), self.squares[at]
        gradient = (probability(weights @ values) - label) * values
        step = (np.sqrt(n + gradient**2) - np.sqrt(n)) / self.rate
        self.gradients[at] += gradient - step * weights
        self.squares[at] = n + gradient**2


def probability(score: float) -> float:
    return float(1 / (1 + np.exp(-np.clip(score, -30, 30))))


def shares(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different positions and the root of their share of all n-grams, with the intercept."""
    at, counts = np.unique(positions, return_counts=True)
    return np.append(at, 0), np.append(np.sqrt(counts / max(1, len(positions))), 1.0)


def fit(examples: DataFrame, parts: int = 1, passes: int = PASSES) -> np.ndarray:
    """Weights learned from ``text, label`` rows; all zero if there are none.

    The rows should be a bounded sample: each part's n-grams are held in memory.
    """

    def learn(batches: Iterable[pa.RecordBatch]):
        hashed = HashedNgrams()
        rows = [(shares(hashed.positions(t)), y) for b in batches for t, y in zip(texts_of(b), b.column("label").to_pylist())]
        if not rows:
            return
        leader, order = FollowTheLeader(), np.random.default_rng(len(rows))
        for _ in range(passes):
            for i in order.permutation(len(rows)):
                (at, values), label = rows[i]
                leader.learn(at, values, label)
        weights = leader.weights().astype(np.float32).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([weights]), pa.array([len(rows)])], ["weights", "n"])

    learned = examples.select("text", "label").repartition(parts, F.xxhash64("text")).mapInArrow(learn, "weights binary, n long")
    total, count = np.zeros(WEIGHTS), 0
    for row in learned.toLocalIterator():  # one row of fixed size per part
        total += row.n * np.frombuffer(row.weights, np.float32)
        count += row.n
    return (total / max(1, count)).astype(np.float32)


def score(docs: DataFrame, weights: np.ndarray, name: str = "score") -> DataFrame:
    """Add a score from 0 to 1 to every row of ``docs``; higher means label 1 is likelier.

    Null and empty texts get the score of the intercept alone.  A column of that name is
    replaced.
    """
    kept = [c for c in docs.columns if c != name]
    model = docs.sparkSession.sparkContext.broadcast(weights)

    def dot(batches):
        hashed = HashedNgrams()
        for batch in batches:
            scores = []
            for text in texts_of(batch):
                at, values = shares(hashed.positions(text))
                scores.append(probability(model.value[at] @ values))
            columns = [batch.column(c) for c in kept]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores, pa.float64())], [*kept, name])

    return docs.select(kept).mapInArrow(dot, docs.select(kept).schema.add(name, "double"))


def held_out(doc_id: str = "doc_id") -> F.Column:
    """A quarter of all documents, chosen by the CRC-32 of the id, never to learn from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def fit_quality(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> np.ndarray:
    """Learn ``labels.quality`` from about ``rows`` labelled documents that are not held out.

    Rows without an id, a text or a label are not learned from.
    """
    usable = labels.select("doc_id", F.col("quality").alias("label")).dropna().where(~held_out())
    count = usable.count()
    part = rows / max(rows, count)
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < int(part * (1 << 20)))
    # a sample of bounded size, whatever the corpus holds
    examples = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").where("text IS NOT NULL")
    return fit(examples, parts=-(-min(count, rows) // ROWS_PER_PART) or 1)


def run_quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labelled ones."""
    docs = read(spark, folder, "documents")
    scored = score(docs.select("doc_id", "text"), fit_quality(docs, read(spark, folder, "labels")))
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= ACCEPTED).cast("int").alias("predicted")
    )
