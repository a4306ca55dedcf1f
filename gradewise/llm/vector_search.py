"""Nearest vectors by inner product: a hierarchical k-means tree searched best bin first.

Largest inner product becomes smallest distance when every vector gets one more component that
lifts it to the longest vector's norm, and queries get a zero there. A tree of k-means clusters is
fitted on a bounded sample. A query opens its nodes nearest first from a priority queue; how many leaves it visits is widened
on the sample until its recall there is RECALL. All vectors are in the leaves, and leaves with many vectors are
split over several blocks, each searched by its own task.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gradewise.llm.vectors import common_shape, matrix, one_per_id, usable

NEIGHBOURS = 20
QUERY_EVERY = 20

# Vectors that the tree is fitted on, chosen by a hash of their ids.
SAMPLE_ROWS = 20_000
BRANCHES = 8
# Sampled vectors in a leaf at most.
LEAF_ROWS = 64
# Recall that the number of leaf visits is calibrated to, and sampled queries to measure it with.
RECALL = 0.97
CALIBRATION_QUERIES = 200
# Vectors that one task searches.
BLOCK_ROWS = 8192


class Tree:
    """K-means clusters of clusters; ``children`` of a node are node numbers, a leaf has none."""

    def __init__(self, points: np.ndarray, seed: int = 1):
        self.centres, self.children, self.leaf = [points.mean(axis=0)], [[]], [-1]
        random, self.leaves, open_nodes = np.random.default_rng(seed), 0, [(0, points)]
        while open_nodes:
            node, inside = open_nodes.pop()
            groups = self._split(inside, random) if len(inside) > LEAF_ROWS else []
            if len(groups) < 2:
                self.leaf[node] = self.leaves
                self.leaves += 1
                continue
            for group in groups:
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), group))
                self.centres.append(group.mean(axis=0))
                self.children.append([])
                self.leaf.append(-1)
        self.centres = np.array(self.centres)

    @staticmethod
    def _split(points: np.ndarray, random: np.random.Generator) -> list[np.ndarray]:
        """K-means with a few rounds; clusters that stay empty are left out, so equal points give one group."""
        centres = points[random.choice(len(points), BRANCHES, replace=False)]
        for _ in range(8):
            nearest = _distances(points, centres).argmin(axis=1)
            centres = np.array([points[nearest == i].mean(axis=0) for i in np.unique(nearest)])
        nearest = _distances(points, centres).argmin(axis=1)
        return [points[nearest == i] for i in np.unique(nearest)]

    def place(self, points: np.ndarray) -> np.ndarray:
        """The leaf that each point falls into."""
        out, open_nodes = np.zeros(len(points), np.int64), [(0, np.arange(len(points)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not self.children[node]:
                out[rows] = self.leaf[node]
            elif len(rows):
                nearest = _distances(points[rows], self.centres[self.children[node]]).argmin(axis=1)
                open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node])]
        return out

    def visits(self, query: np.ndarray, leaves: int) -> list[int]:
        """The first leaves that a best-bin-first search of the tree opens."""
        queue, found = [(0.0, 0)], []
        while queue and len(found) < leaves:
            _, node = heapq.heappop(queue)
            if children := self.children[node]:
                for distance, child in zip(_distances(query[None], self.centres[children])[0].tolist(), children):
                    heapq.heappush(queue, (distance, child))
            else:
                found.append(self.leaf[node])
        return found


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1)[None] - 2 * a @ b.T


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    return np.c_[vectors, np.sqrt(np.maximum(longest**2 - (vectors**2).sum(axis=1), 0))]


def calibrate(tree: Tree, sample: np.ndarray, longest: float) -> int:
    """Leaves to visit so that sampled queries find RECALL of their nearest sampled vectors; doubled until enough."""
    queries, leaves, home = sample[:CALIBRATION_QUERIES], 4, tree.place(_lifted(sample, longest))
    scores = queries @ sample.T
    scores[np.arange(len(queries)), np.arange(len(queries))] = -np.inf
    k = min(NEIGHBOURS, len(sample) - 1)
    near = home[np.argsort(-scores, axis=1)[:, :k]]
    while leaves < tree.leaves:
        opened = [tree.visits(np.r_[q, 0], leaves) for q in queries]
        if k == 0 or np.mean([np.isin(n, o).mean() for n, o in zip(near, opened)]) >= RECALL:
            break
        leaves = leaves * 5 // 4 + 1
    return min(leaves, tree.leaves)


def _exact(query: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products summed in one fixed order, so that equal vectors get equal scores."""
    return (query * vectors).sum(axis=1)


def _search(_: tuple, queries: pa.Table, vectors: pa.Table) -> pa.Table:
    """The nearest vectors of one block for each of its queries, looking only into the leaves a query visits."""
    found: list[tuple[int, np.ndarray, np.ndarray]] = []
    if len(queries) and len(vectors):
        leaf, ids, rows = vectors.column("leaf").to_numpy(), vectors.column("vec_id").to_numpy(), matrix(vectors.column("embedding"))
        asked, points = queries.column("query_id").to_numpy(), matrix(queries.column("embedding"))
        opened = queries.column("leaves").to_pylist()
        for at in range(0, len(asked), 512):
            scores = points[at : at + 512] @ rows.T
            for i, row in enumerate(scores, at):
                fit = np.flatnonzero(np.isin(leaf, opened[i]) & (ids != asked[i]))
                if len(fit) > NEIGHBOURS:
                    least = np.partition(row[fit], -NEIGHBOURS)[-NEIGHBOURS]
                    fit = fit[row[fit] >= least - 1e-9 * (1 + abs(least))]
                exact = _exact(points[i], rows[fit])
                best = np.lexsort((ids[fit], -exact))[:NEIGHBOURS]
                found.append((asked[i], ids[fit][best], exact[best]))
    return pa.table({
        "query_id": pa.array(np.repeat([f[0] for f in found], [len(f[1]) for f in found]).astype(np.int64) if found else [], pa.int64()),
        "vec_id": pa.array(np.concatenate([f[1] for f in found]) if found else [], pa.int64()),
        "score": pa.array(np.concatenate([f[2] for f in found]) if found else [], pa.float64()),
    })


def _placing(tree: Tree, longest: float) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = matrix(batch.column("embedding"))
            leaf = tree.place(_lifted(rows, longest)) if len(rows) else np.zeros(0, np.int64)
            yield batch.append_column("leaf", pa.array(leaf, pa.int64()))

    return run


def _asking(tree: Tree, leaves: int, first: np.ndarray, parts: np.ndarray) -> Callable:
    """Send a query to each block that holds a part of a leaf it visits."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for query_id, vector in zip(frame["vec_id"], frame["embedding"]):
                blocks: dict[int, list[int]] = {}
                for leaf in tree.visits(np.r_[vector, 0], leaves):
                    for block in range(first[leaf], first[leaf] + parts[leaf]):
                        blocks.setdefault(block, []).append(leaf)
                rows += [(query_id, vector, block, opened) for block, opened in blocks.items()]
            yield pd.DataFrame(rows, columns=["query_id", "embedding", "block", "leaves"])

    return run


def nearest_vectors(spark: SparkSession, table: DataFrame, queries: DataFrame) -> DataFrame:
    """The NEIGHBOURS nearest rows of ``table`` found for each row of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``vec_id`` and ``embedding``; a vector is no neighbour of its own vec_id. Ties go to the smaller vec_id. Vectors
    that are null, zero, not finite or have another number of components than most of ``table`` take no part; other columns are ignored. The driver holds SAMPLE_ROWS vectors and
    the counts of the tree's leaves. The result is empty when either side is.
    """
    vectors, queries = usable(one_per_id(table)), usable(one_per_id(queries))
    shape = common_shape(vectors)
    schema = "query_id long, vec_id long, score double"
    if shape is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, longest = shape
    vectors, queries = vectors.where(F.size("embedding") == size), queries.where(F.size("embedding") == size)
    chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS)
    sample = np.array([r[0] for r in chosen.select("embedding").collect()])
    tree = Tree(_lifted(sample, longest))
    leaves = calibrate(tree, sample, longest)

    placed = vectors.mapInArrow(_placing(tree, longest), "vec_id long, embedding array<double>, leaf long")
    sizes = np.zeros(tree.leaves, np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        sizes[leaf] = n
    # Whole leaves share a block up to BLOCK_ROWS; a larger leaf has blocks of its own.
    parts, first, block, room = np.maximum(-(-sizes // BLOCK_ROWS), 1), np.zeros(tree.leaves, np.int64), 0, BLOCK_ROWS
    for leaf, size in enumerate(sizes):
        if size > room:
            block, room = block + 1, BLOCK_ROWS
        first[leaf] = block
        block, room = (block + parts[leaf], BLOCK_ROWS) if parts[leaf] > 1 else (block, room - size)

    at = (F.col("leaf") + 1).cast("int")
    block_of = F.element_at(F.lit(first.tolist()), at) + F.pmod(F.xxhash64("vec_id"), F.element_at(F.lit(parts.tolist()), at))
    asked = queries.mapInPandas(_asking(tree, leaves, first, parts), "query_id long, embedding array<double>, block long, leaves array<long>")
    found = asked.groupBy("block").cogroup(placed.withColumn("block", block_of).groupBy("block")).applyInArrow(_search, schema)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= NEIGHBOURS).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Neighbours of every row of ``embeddings`` whose vec_id is divisible by QUERY_EVERY, among all rows."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    return nearest_vectors(spark, table, table.where(F.col("vec_id") % QUERY_EVERY == 0))
