"""Groups of near copies among embeddings of one label.

1. Equal vectors become one, with the number of its copies.
2. Vectors are dealt into blocks of about ``BLOCK_ROWS``.  Those near the same centre, out of
   a few taken from the data, stand together, so many pairs of blocks are too far apart.
3. Balls around blocks, and around runs of blocks, leave out such pairs.
4. Each other pair of blocks is searched by one task with two cover trees.  It returns a count
   of links for each vector and one link to its group, not pairs.
5. Connected components over these links give the groups.

However many vectors share a label, no task holds more than two blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstar.llm.cover_tree import cover_tree, near_groups
from tillstar.llm.gray_index import Groups
from tillstar.llm.tables import read, stored
from tillstar.operators.graph import connected_components

COSINE = 0.93
BLOCK_ROWS = 2_048
CENTRES = 256  # vectors that are looked at to arrange the others
BLOCKS_PER_RUN = 32
OF = ["label", "size"]


def unit_vectors(values: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, in double precision."""
    rows = values.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def usable(vector: str = "embedding", label: str = "label") -> Column:
    """Whether a row can have links: a label and a finite vector other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(F.col(label).isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def _with_cells(groups: DataFrame) -> DataFrame:
    """Add ``cell``: the nearest of at most ``CENTRES`` vectors.  It only arranges rows."""
    few = groups.orderBy(F.xxhash64("node")).limit(CENTRES).select("size", "embedding").collect()
    centres = {}
    for size in {row["size"] for row in few}:
        chosen = unit_vectors(np.array([row.embedding for row in few if row["size"] == size]))
        leaves, waiting = [], [cover_tree(chosen)]
        while waiting:  # in the order of a tree, so that neighbours are near
            node = waiting.pop()
            waiting += node.children
            leaves += [] if node.children else node.members.tolist()
        centres[size] = chosen[leaves]

    def nearest(batches):
        for batch in batches:
            sizes = batch.column("size").to_numpy()
            cells = np.zeros(len(sizes), np.int32)
            for size in np.unique(sizes).tolist():
                at = np.flatnonzero(sizes == size)
                if size in centres:
                    vectors = unit_vectors(_matrix(batch.column("embedding").take(pa.array(at)), size))
                    cells[at] = np.argmax(vectors @ centres[size].T, axis=1)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells)], [*batch.schema.names, "cell"])

    return groups.mapInArrow(nearest, groups.select("*", F.lit(0).alias("cell")).schema)


def _blocks(groups: DataFrame, block_rows: int) -> DataFrame:
    """Blocks of vectors as packed arrays, each with a ball (``centre, radius``) around them."""
    rows = stored(_with_cells(groups), "vector-cells")
    earlier = Window.partitionBy(*OF).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy(*OF, "cell").agg(F.count("*").alias("n"))
    cells = cells.withColumn("before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    place = F.col("before") + F.pmod(F.xxhash64("node"), F.col("n"))
    dealt = rows.join(cells, [*OF, "cell"]).withColumn("block", F.floor(place / block_rows))

    def pack(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        vectors = unit_vectors(_matrix(table.column("embedding"), key[1].as_py()))
        centre = vectors.mean(axis=0)
        row = {
            "label": key[0],
            "size": key[1],
            "block": key[2],
            "centre": centre.tolist(),
            "radius": float(np.sqrt(((vectors - centre) ** 2).sum(axis=1)).max()),
            "vectors": vectors.tobytes(),
            "nodes": table.column("node").to_numpy().tobytes(),
            "copies": table.column("copies").to_numpy().tobytes(),
        }
        return pa.table({name: pa.array([value], pa.list_(pa.float64()) if name == "centre" else None) for name, value in row.items()})

    label = groups.schema["label"].dataType.simpleString()
    schema = f"label {label}, size int, block long, centre array<double>, radius double, vectors binary, nodes binary, copies binary"
    return dealt.select(*OF, "block", "node", "copies", "embedding").groupBy(*OF, "block").applyInArrow(pack, schema)


def _apart(a: str, b: str) -> Column:
    squares = F.zip_with(a, b, lambda x, y: (x - y) * (x - y))
    return F.sqrt(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def _near_blocks(balls: DataFrame, reach: float) -> DataFrame:
    """Pairs ``block <= other`` of balls that may hold vectors within ``reach`` of each other.

    Many blocks are first joined to runs, and only blocks in near runs are compared.
    """
    there = balls.select(*OF, *[F.col(c).alias(f"other_{c}") for c in ("block", "centre", "radius")])
    close = _apart("centre", "other_centre") <= F.col("radius") + F.col("other_radius") + reach + 1e-6
    if (balls.agg(F.max("block")).first()[0] or 0) < BLOCKS_PER_RUN:
        pairs = balls.join(there, OF)
    else:
        run = F.floor(F.col("block") / BLOCKS_PER_RUN)
        inner = balls.withColumn("run", run)
        middle = inner.groupBy(*OF, "run").agg(F.min_by("centre", "block").alias("middle"))
        radius = F.max(_apart("centre", "middle") + F.col("radius")).alias("radius")
        runs = inner.join(middle, [*OF, "run"]).groupBy(*OF, F.col("run").alias("block"), F.col("middle").alias("centre")).agg(radius)
        near = _near_blocks(stored(runs, "block-runs"), reach)
        near = near.select(*OF, F.col("block").alias("run"), F.col("other_block").alias("other_run"))
        other_run = F.floor(F.col("other_block") / BLOCKS_PER_RUN)
        pairs = near.join(inner, [*OF, "run"]).join(there.withColumn("other_run", other_run), [*OF, "other_run"])
    return pairs.where("block <= other_block").where(close).select(*OF, "block", "other_block")


def _search(cosine: float):
    def search(table: pa.Table) -> pa.Table:
        """Links of each vector in one or two blocks, and the first vector of its group."""
        nodes, copies = ([np.frombuffer(x, np.int64) for x in table.column(c).to_pylist()] for c in ("nodes", "copies"))
        sides = [np.frombuffer(x).reshape(len(n), -1) for x, n in zip(table.column("vectors").to_pylist(), nodes)]
        trees = [(side, cover_tree(side)) for side in sides]
        both, weight = np.concatenate(nodes), np.concatenate(copies)
        links, found, shift = np.zeros(len(both), np.int64), Groups(len(both)), len(nodes[0]) if len(nodes) > 1 else 0
        for a, b, near in near_groups(trees[0], trees[-1], cosine):
            b = b + shift
            itself = a[0] == b[0] and len(a) == len(b)
            if near is None:
                links[a] += weight[b].sum() - (weight[a] if itself else 0)
                found.join(a, np.full(len(a), b[0]))
                if not itself:
                    links[b] += weight[a].sum()
                    found.join(b, np.full(len(b), a[0]))
                continue
            if itself:
                np.fill_diagonal(near, False)
            links[a] += near @ weight[b]
            if not itself:
                links[b] += weight[a] @ near
            i, j = np.nonzero(near)
            found.join(a[i], b[j])
        linked = np.flatnonzero(links)
        return pa.table({"node": both[linked], "n_links": links[linked], "first": both[found.first[linked]]})

    return search


def near_vectors(vectors: DataFrame, cosine: float = COSINE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Links and groups of every row of ``vectors`` (``vec_id, embedding, label``).

    Rows are linked if they have the same label and number of components and their cosine is
    at least ``cosine``, which must be above zero.  Rows without a ``vec_id`` or label, and
    vectors that are null, empty, zero or hold a null or a value that is not finite, have no
    links.  Repeated rows count as vectors of their own.

    Returns ``vec_id, n_links, component_id`` (smallest id that links reach) and ``kept``,
    true for the row that stands for its group.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    can_link = usable() & F.col("vec_id").isNotNull()
    linkable, alone = rows.where(can_link), rows.where(~can_link)
    groups = linkable.groupBy("label", "embedding").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    groups = stored(groups.withColumn("size", F.size("embedding")), "different-vectors")
    blocks = stored(_blocks(groups, block_rows), "vector-blocks")
    pairs = _near_blocks(blocks.select(*OF, "block", "centre", "radius"), float(np.sqrt(2 - 2 * cosine)))
    sides = F.explode(F.array_distinct(F.array("block", "other_block"))).alias("block")
    cells = pairs.select(*OF, F.struct(*OF, "block", "other_block").alias("pair"), sides)
    searched = cells.join(blocks, [*OF, "block"]).select("pair", "vectors", "nodes", "copies").groupBy("pair")
    links = stored(searched.applyInArrow(_search(cosine), "node long, n_links long, first long"), "vector-links")
    components = connected_components(links.where("node != first").select(F.col("node").alias("src"), F.col("first").alias("dst")))
    counts = links.groupBy("node").agg(F.sum("n_links").alias("others"))
    known = groups.join(counts, "node", "left").join(components, "node", "left").select(
        "label",
        "embedding",
        (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id"),
    )
    found = linkable.join(known, ["label", "embedding"]).select("vec_id", "n_links", "component_id")
    found = found.unionByName(alone.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id")))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def run_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near copies among all embeddings."""
    return near_vectors(read(spark, folder, "embeddings"))
