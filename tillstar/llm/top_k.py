"""Exact search for the vectors with the highest inner products.

No-random-access aggregation: every dimension has a list of the candidates sorted by value.
A query reads all lists from the end that suits it, a stretch at a time.  What it has read
bounds every candidate's score from below and above: an unread entry lies between the list's
far end and the last entry read.  Candidates whose upper bound is below the k-th best lower
bound cannot qualify; once few are left, or all is read, their scores are resolved.

Candidates and queries are dealt into blocks of bounded size by a hash of their ids.  Every
pair of blocks is searched by one task, which returns at most k rows per query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.tables import read

CANDIDATES_PER_BLOCK = 8192
QUERIES_PER_BLOCK = 2048
QUERIES_AT_ONCE = 256
FIRST_STRETCH = 0.25  # of each list; doubled with every further stretch
FEW_LEFT = 0.02  # of the candidates, from where resolving is cheaper than reading on
PAIRS_AT_ONCE = 1 << 16
EXACT_FLOAT = 1 << 24


class SortedLists:
    """The candidates' values, sorted in each dimension, and what has been read of them."""

    def __init__(self, vectors: np.ndarray, kind: type):
        self.size = len(vectors)
        self.order = np.argsort(vectors, axis=0, kind="stable")
        self.values = np.take_along_axis(vectors, self.order, axis=0).astype(kind)
        self.columns = np.arange(vectors.shape[1])

    def bounds(self, depth: int, best_first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Each candidate's entries after reading ``depth`` from one end: nearest and farthest.

        ``best_first`` reads from the highest values, otherwise from the lowest.  Entries that
        were read are equal in both.
        """
        stretch = slice(self.size - depth, self.size) if best_first else slice(0, depth)
        last, end = (self.size - depth, 0) if best_first else (depth - 1, self.size - 1)
        nearest, farthest = np.empty_like(self.values), np.empty_like(self.values)
        nearest[:], farthest[:] = self.values[last], self.values[end]
        rows = self.order[stretch]
        nearest[rows, self.columns] = farthest[rows, self.columns] = self.values[stretch]
        return nearest, farthest


def search(queries, query_ids, vectors, vector_ids, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best candidates of each query within one block, without itself.

    Takes integer arrays; returns ``query_id, vec_id, score`` arrays.  Ties go to the smaller
    vec_id.
    """
    largest = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(1, queries.shape[1])
    kind = np.float32 if largest < EXACT_FLOAT else np.float64
    lists, found = SortedLists(vectors, kind), []
    open_queries, depth = np.arange(len(queries)), max(1, int(len(vectors) * FIRST_STRETCH))
    while len(open_queries):
        high, low = lists.bounds(depth, True), lists.bounds(depth, False)
        unread, still_open = depth < len(vectors), []
        for at in range(0, len(open_queries), QUERIES_AT_ONCE):
            rows = open_queries[at : at + QUERIES_AT_ONCE]
            up, down = np.maximum(queries[rows], 0).astype(kind), np.minimum(queries[rows], 0).astype(kind)
            upper = up @ high[0].T + down @ low[0].T
            lower = up @ high[1].T + down @ low[1].T if unread else upper.copy()
            itself = query_ids[rows, None] == vector_ids[None, :]
            upper[itself] = lower[itself] = -np.inf
            place = max(0, len(vectors) - k)
            least = np.partition(lower, place, axis=1)[:, place]
            able = (upper >= least[:, None]) & ~itself
            done = able.sum(axis=1) <= max(k, FEW_LEFT * len(vectors)) if unread else np.ones(len(rows), bool)
            still_open.append(rows[~done])
            q, c = np.nonzero(able & done[:, None])
            found.append(_resolve(queries, vectors, query_ids, vector_ids, rows[q], c, k))
        open_queries = np.concatenate(still_open)
        depth = min(len(vectors), depth * 2)
    return tuple(np.concatenate(column) for column in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def _resolve(queries, vectors, query_ids, vector_ids, q, c, k):
    """Final scores of candidates that may qualify; the ``k`` best of each query."""
    scores = [np.empty(0, np.int64)]
    for at in range(0, len(q), PAIRS_AT_ONCE):
        part = slice(at, at + PAIRS_AT_ONCE)
        scores.append(np.einsum("ij,ij->i", queries[q[part]], vectors[c[part]]))
    score = np.concatenate(scores)
    order = np.lexsort((vector_ids[c], -score, q))
    q, c, score = q[order], c[order], score[order]
    best = np.arange(len(q)) - np.searchsorted(q, q) < k
    return query_ids[q[best]], vector_ids[c[best]], score[best]


def scaled(vectors: DataFrame, column: str, factor: float) -> DataFrame:
    """``vec_id, vector``: components times ``factor``, rounded down to integers.

    Null vectors and vectors with null, infinite or not-a-number components are left out.
    """
    whole = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    floor = F.transform(column, lambda x: F.floor(x.cast("double") * factor).cast("long"))
    return vectors.where(F.col(column).isNotNull() & whole).select("vec_id", floor.alias("vector"))


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    candidates_per_block: int = CANDIDATES_PER_BLOCK,
    queries_per_block: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """The ``k`` vectors with the highest inner product for each query.

    Both tables hold ``vec_id, vector`` (array of long).  Returns ``query_id, rank, vec_id,
    score``.  A query does not find its own id; ties go to the smaller vec_id; only vectors
    of the query's length count.  Repeated candidates are found as often as they occur,
    repeated queries are answered once.
    """
    queries = queries.select(F.col("vec_id").alias("query_id"), "vector").distinct()
    blocks = max(1, -(-vectors.count() // candidates_per_block))
    query_blocks = max(1, -(-queries.count() // queries_per_block))

    def dealt(rows: DataFrame, name: str, own: int, others: int, own_key: str, other_key: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0), F.lit(others - 1)))
        return rows.select(
            name, "vector", F.size("vector").alias("length"), F.pmod(F.xxhash64(name), F.lit(own)).cast("int").alias(own_key), every.alias(other_key)
        )

    keys = ["length", "block", "query_block"]
    left = dealt(queries, "query_id", query_blocks, blocks, "query_block", "block").groupBy(*keys)
    right = dealt(vectors, "vec_id", blocks, query_blocks, "block", "query_block").groupBy(*keys)

    def block_search(asked: pa.Table, given: pa.Table) -> pa.Table:
        def matrix(table: pa.Table) -> np.ndarray:
            flat = table.column("vector").combine_chunks().flatten().to_numpy()
            return flat.reshape(table.num_rows, -1) if len(flat) else np.zeros((table.num_rows, 1), np.int64)

        columns = (np.empty(0, np.int64),) * 3
        if asked.num_rows and given.num_rows:
            query_ids, vector_ids = asked.column("query_id").to_numpy(), given.column("vec_id").to_numpy()
            columns = search(matrix(asked), query_ids, matrix(given), vector_ids, k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns)))

    found = left.cogroup(right).applyInArrow(block_search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")  # at most k rows per block
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors of every fiftieth one, by integer inner product."""
    vectors = scaled(read(spark, folder, "embeddings"), "embedding", 256)
    return top_k(vectors.where("vec_id % 50 = 0"), vectors, 5)
