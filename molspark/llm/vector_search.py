"""Nearest neighbours by inner product, with a tree of k-means clusters.

The tree is fitted on a sample of at most `sample` vectors; then every vector descends to its leaf. A query visits leaves
best-bin-first: a priority queue holds the tree's open branches, by the largest inner product that their vectors may be
expected to reach. How many leaves to visit is calibrated: the exact neighbours of some queries are found among all vectors,
and visits widen until those leaves hold the share `recall` of them.

Vectors and the queries that visit a leaf meet in blocks of at most BLOCK of either, so a leaf of any size is spread over
tasks and no group grows with the table. Scores are exact inner products in double precision.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from molspark.functions.store import stored

BRANCHES = 16
BLOCK = 2048
#: Rows of queries and leaves that are held at once.
VISITS = 8192
#: Vectors of the table that a leaf should hold, while the sample is large enough to tell such leaves apart.
LEAF = 256


@dataclass
class Node:
    centre: np.ndarray
    spread: float
    leaf: int = -1
    children: list[Node] = field(default_factory=list)


class ClusterTree:
    """Hierarchical k-means over sample vectors."""

    def __init__(self, vectors: np.ndarray, leaf_size: int):
        self.leaves = 0
        self.random = np.random.default_rng(11)
        self.root = self._grow(vectors, max(leaf_size, 2))

    def _grow(self, vectors: np.ndarray, leaf_size: int) -> Node:
        centre = vectors.mean(0)
        # The spread along one direction, two standard deviations of it.
        node = Node(centre, 2 * float(np.sqrt(((vectors - centre) ** 2).mean())))
        parts = []
        if len(vectors) > leaf_size:
            own = self._clusters(vectors, min(BRANCHES, -(-len(vectors) // leaf_size)))
            parts = [vectors[own == c] for c in np.unique(own)]
        if len(parts) > 1:
            node.children = [self._grow(part, leaf_size) for part in parts]
        else:
            node.leaf = self.leaves
            self.leaves += 1
        return node

    def _clusters(self, vectors: np.ndarray, k: int) -> np.ndarray:
        centres = vectors[self.random.choice(len(vectors), k, replace=False)]
        for _ in range(8):
            own = nearest(vectors, centres)
            centres = np.stack([vectors[own == c].mean(0) if (own == c).any() else centres[c] for c in range(len(centres))])
        return nearest(vectors, centres)

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector, down the nearest centres."""
        found = np.zeros(len(vectors), np.int64)
        waiting = [(self.root, np.arange(len(vectors)))]
        while waiting:
            node, rows = waiting.pop()
            if not node.children:
                found[rows] = node.leaf
                continue
            own = nearest(vectors[rows], np.stack([child.centre for child in node.children]))
            waiting += [(child, rows[own == c]) for c, child in enumerate(node.children) if (own == c).any()]
        return found

    def visits(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, best bin first."""
        length = float(np.linalg.norm(query))
        order = 0
        queue = [(0.0, order, self.root)]
        while queue:
            _, _, node = heapq.heappop(queue)
            if not node.children:
                yield node.leaf
            for child in node.children:
                order += 1
                heapq.heappush(queue, (-float(query @ child.centre) - length * child.spread, order, child))


def nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres**2).sum(1) - 2 * vectors @ centres.T).argmin(1)


def matrix(batch: pa.RecordBatch | pa.Table, column: str = "vector") -> np.ndarray:
    """An array column as the rows of a matrix."""
    if not batch.num_rows:
        return np.empty((0, 0))
    values = batch.column(column)
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    return values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k largest scores, ties to smaller ids; what is minus infinity is left out."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        some = np.flatnonzero(scores >= least)
    else:
        some = np.arange(len(scores))
    some = some[scores[some] > -np.inf]
    return some[np.lexsort((ids[some], -scores[some]))][:k]


def leaves_to_visit(batches: Iterator[pa.RecordBatch], tree: ClusterTree, sizes: dict[int, int], widest: int, k: int) -> Iterator[pa.RecordBatch]:
    """Each query once for every block of vectors that it is compared with.

    A query visits `widest` leaves, and more until they hold over `k` vectors. Rows go out as soon as there are VISITS of them,
    since all visits of a batch may be many thousand times its size.
    """

    def moved(batch: pa.RecordBatch, found: list[tuple[int, int, int]]) -> pa.RecordBatch:
        at, leaves, blocks = np.array(found, np.int64).reshape(-1, 3).T
        return batch.select(["id", "vector"]).take(pa.array(at)).append_column("leaf", pa.array(leaves)).append_column("block", pa.array(blocks))

    for batch in batches:
        found = []
        for row, query in enumerate(matrix(batch)):
            held = visited = 0
            for leaf in tree.visits(query):
                if visited >= widest and held > k:
                    break
                visited += 1
                held += sizes.get(leaf, 0)
                found += [(row, leaf, block) for block in range(-(-sizes.get(leaf, 0) // BLOCK))]
                if len(found) >= VISITS:
                    yield moved(batch, found)
                    found = []
        yield moved(batch, found)


def usable(df: DataFrame, id: str, vector: str) -> DataFrame:
    """(id, vector) of the vectors that can take part, once each: finite, not zero, and with an id."""
    rows = df.select(F.col(id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & finite & F.exists("vector", lambda x: x != 0)).dropDuplicates(["id", "vector"])


def calibrated(rows: DataFrame, tree, queries: list, k: int, recall: float) -> int:
    """Leaves to visit so that they hold the share `recall` of the queries' exact neighbours among all rows."""
    ids = np.array([query.id for query in queries])
    points = np.array([query.vector for query in queries])

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = [(np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64))] * len(ids)
        for batch in batches:
            if not batch.num_rows:
                continue
            own, leaves = batch.column("id").to_numpy(), batch.column("leaf").to_numpy()
            scores = points @ matrix(batch).T
            scores[ids[:, None] == own] = -np.inf
            for q, new in enumerate(scores):
                merged = tuple(map(np.concatenate, zip(top[q], (new, own, leaves), strict=True)))
                at = best(merged[0], merged[1], k)
                top[q] = tuple(column[at] for column in merged)
        query = np.repeat(np.arange(len(ids)), [len(x[0]) for x in top])
        score, own, leaves = map(np.concatenate, zip(*top, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(score), pa.array(own), pa.array(leaves)], ["query", "score", "id", "leaf"])

    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    true = rows.mapInArrow(exact, "query long, score double, id long, leaf long").withColumn("place", place).where(F.col("place") <= k).collect()
    if not true:
        return tree.leaves
    ranks = [{leaf: i for i, leaf in enumerate(tree.visits(point))} for point in points]
    needed = sorted(ranks[row.query][row.leaf] + 1 for row in true)
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))]


def nearest_vectors(
    df: DataFrame, is_query: str, id: str = "vec_id", vector: str = "embedding", k: int = 20, recall: float = 0.95, sample: int = 20_000, trials: int = 200
) -> DataFrame:
    """(query_id, rank, id, score): the k nearest rows found for each row that the SQL condition `is_query` picks.

    Nearest first, ties to the smaller id; a row is no neighbour of its own id. All rows come if there are at most k. Vectors
    that are null or zero, or that hold null or infinite components or none, take no part, nor do rows without an id. All
    vectors have the same length.
    """
    shared = df.sparkSession.sparkContext.broadcast
    rows = usable(df, id, vector)
    total = rows.count()
    picked = rows.orderBy(F.xxhash64("id"), "id").limit(sample).collect()
    tree = ClusterTree(np.array([row.vector for row in picked]), LEAF * len(picked) // max(total, 1)) if picked else None
    if tree is None:
        return df.sparkSession.createDataFrame([], f"query_id long, rank int, `{id}` long, score double")
    grown = shared(tree)

    def descend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = grown.value.leaf_of(matrix(batch)) if batch.num_rows else np.empty(0, np.int64)
            yield batch.append_column("leaf", pa.array(leaves))

    indexed = stored(rows.mapInArrow(descend, "id long, vector array<double>, leaf long"))
    sizes = {row.leaf: row["count"] for row in indexed.groupBy("leaf").count().collect()}  # a row for each leaf of the tree
    asked = indexed.withColumnRenamed("id", id).where(is_query).withColumnRenamed(id, "id")
    tried = asked.select("id", "vector").orderBy(F.xxhash64("id", F.lit(1)), "id").limit(trials).collect()
    widest = calibrated(indexed, tree, tried, k, recall) if tried else 1

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return leaves_to_visit(batches, grown.value, sizes, widest, k)

    visits = stored(asked.mapInArrow(visit, "id long, vector array<double>, leaf long, block long"))
    crowds = {row.leaf: -(-row.queries // BLOCK) for row in visits.where("block = 0").groupBy("leaf").agg(F.count("*").alias("queries")).collect()}
    parts = lambda counts: F.coalesce(F.element_at(F.create_map(*[F.lit(x) for pair in counts.items() for x in pair]), F.col("leaf")), F.lit(1)) if counts else F.lit(1)
    groups = parts({leaf: n for leaf, n in crowds.items() if n > 1})
    blocks = parts({leaf: -(-n // BLOCK) for leaf, n in sizes.items() if n > BLOCK})
    left = visits.withColumn("crowd", F.pmod(F.xxhash64("id"), groups))
    right = indexed.withColumn("block", F.pmod(F.xxhash64("id"), blocks).cast("long")).withColumn("crowd", F.explode(F.sequence(F.lit(0).cast("long"), (groups - 1).cast("long"))))

    def meet(queries: pa.Table, vectors: pa.Table) -> pa.Table:
        own, ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
        found = []
        if len(own) and len(ids):
            scores = matrix(queries) @ matrix(vectors).T
            scores[own[:, None] == ids] = -np.inf
            found = [(q, row[at], ids[at]) for q, row in zip(own, scores, strict=True) if len(at := best(row, ids, k))]
        return pa.table({
            "query_id": pa.array([q for q, _, _ in found], pa.int64()),
            "scores": pa.array([x for _, x, _ in found], pa.list_(pa.float64())),
            "ids": pa.array([x for _, _, x in found], pa.list_(pa.int64())),
        })

    keys = ["leaf", "block", "crowd"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(meet, "query_id long, scores array<double>, ids array<long>")
    # One row for each query and leaf, of k neighbours at most; a query visits no more than the calibrated leaves.
    merged = near.groupBy("query_id").agg(F.flatten(F.collect_list(F.arrays_zip((F.transform("scores", lambda x: -x)).alias("away"), F.col("ids").alias("id")))).alias("found"))
    ranked = merged.select("query_id", F.posexplode(F.slice(F.array_sort("found"), 1, k)).alias("rank", "near"))
    return ranked.select("query_id", (F.col("rank") + 1).cast("int").alias("rank"), F.col("near.id").alias(id), (-F.col("near.away")).alias("score"))
