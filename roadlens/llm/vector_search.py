"""Exact nearest vectors by inner product, with KD-trees over shards.

Each task builds trees over its share of the vectors.  A tree halves its
vectors at the median of the widest dimension and keeps the tight box around
each half.  A query visits the boxes in the order of the best score that they
can hold, and leaves a tree as soon as no box can beat its k-th best so far.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadlens.llm.rows import sample_rows
from roadlens.plans.common import materialize

#: Vectors of one tree, and of one leaf; queries that are sent to the tasks at a time.
TREE, LEAF, QUERIES = 16_384, 512, 4096
#: Vectors, chosen by hash, whose scores give each query its first bound.
SEEDS = 2048


def fixed_point(vector: Column | str, scale: int = 1024) -> Column:
    """``floor(scale * x)`` of each component as long; null for a vector that
    is null or holds null or non-finite components."""
    v = F.col(vector) if isinstance(vector, str) else vector
    bad = F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(v.isNotNull() & ~bad, F.transform(v, lambda x: F.floor(x.cast("double") * scale)))


class Tree:
    """A KD-tree over integer vectors held as float64, where sums stay exact."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.leaves: list[tuple[np.ndarray, np.ndarray]] = []
        low, high = [], []
        stack = [np.arange(len(ids))]
        while stack:
            rows = stack.pop()
            own = vectors[rows]
            least, most = own.min(0), own.max(0)
            if len(rows) <= LEAF:
                self.leaves.append((ids[rows], own))
                low.append(least)
                high.append(most)
            else:
                order = np.argpartition(own[:, np.argmax(most - least)], len(rows) // 2)
                stack += [rows[order[: len(rows) // 2]], rows[order[len(rows) // 2 :]]]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The most that a vector in each leaf's box can score, by query."""
        up, down = np.maximum(queries, 0), np.minimum(queries, 0)
        return up @ self.high.T + down @ self.low.T


class Best:
    """The k best ``(score, -id)`` of each query; the worst of them is its bound."""

    def __init__(self, k: int, floor: np.ndarray):
        self.k, self.floor = k, floor
        self.heaps: list[list[tuple[float, int]]] = [[] for _ in floor]

    def add(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        heap = self.heaps[query]
        for i in np.flatnonzero(scores >= self.floor[query]).tolist():
            item = (float(scores[i]), -int(ids[i]))
            if len(heap) < self.k:
                heapq.heappush(heap, item)
            elif item > heap[0]:
                heapq.heapreplace(heap, item)
        if len(heap) == self.k:
            self.floor[query] = max(self.floor[query], heap[0][0])


def _search(tree: Tree, ids: np.ndarray, queries: np.ndarray, best: Best) -> None:
    """Visit the leaves best first, each with all queries that still need it."""
    bounds = tree.bounds(queries)
    order = np.argsort(-bounds, axis=1)
    for turn in range(order.shape[1]):
        leaf = order[:, turn]
        open_ = np.flatnonzero(bounds[np.arange(len(queries)), leaf] >= best.floor)
        if not len(open_):
            return
        for number in np.unique(leaf[open_]).tolist():
            own = open_[leaf[open_] == number]
            keys, vectors = tree.leaves[number]
            scores = queries[own] @ vectors.T
            scores[ids[own][:, None] == keys[None, :]] = -np.inf
            for q, s in zip(own.tolist(), scores):
                best.add(q, s, keys)


def _blocks(queries: DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    ids, vectors = [], []
    for row in queries.toLocalIterator():
        ids.append(row[0])
        vectors.append(row[1])
        if len(ids) == QUERIES:
            yield np.array(ids, np.int64), np.array(vectors, np.float64)
            ids, vectors = [], []
    if ids:
        yield np.array(ids, np.int64), np.array(vectors, np.float64)


def top_matches(vectors: DataFrame, is_query: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding", scale: int = 1024) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` best-scored rows for each
    query, exactly; ties go to the smaller id.

    Scores are inner products of the vectors in fixed point.  Rows without an
    id, and vectors that are null or hold null or non-finite components, take
    no part; nor do vectors shorter or longer than most.  A query does not
    match rows of its own id.  Of rows that repeat an id as a query one counts;
    as candidates all do.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(key).cast("long").alias("id"), fixed_point(vector, scale).alias("v"), is_query.alias("asks")).where("id is not null and v is not null")
    width = usable.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if width is None or not width["n"]:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    usable = materialize(usable.where(F.size("v") == width["n"]), "fixed_point_vectors")
    seeds = sample_rows(usable.select("id", "v"), SEEDS).toPandas()
    seed_ids, seed_vectors = seeds["id"].to_numpy(np.int64), np.array(seeds["v"].tolist(), np.float64).reshape(len(seeds), -1)
    queries = usable.where("asks").groupBy("id").agg(F.min("v").alias("v"))
    found = None
    for ids, asked in _blocks(queries):
        sent = spark.sparkContext.broadcast((ids, asked, _first_bounds(ids, asked, seed_ids, seed_vectors, k)))

        def search(frames: Iterable[pd.DataFrame], sent=sent) -> Iterator[pd.DataFrame]:
            ids, asked, floor = sent.value
            best = Best(k, floor.copy())
            for frame in _trees(frames):
                _search(Tree(frame["id"].to_numpy(np.int64), np.array(frame["v"].tolist(), np.float64)), ids, asked, best)
            rows = [(int(ids[q]), -i, int(s)) for q, heap in enumerate(best.heaps) for s, i in heap]
            yield pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

        part = usable.select("id", "v").mapInPandas(search, "query_id long, vec_id long, score long")
        # Each pass over the vectors ends before the next block of queries is sent.
        part = materialize(part, "block_matches")
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _trees(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Batches joined up to the size of a tree."""
    held, n = [], 0
    for frame in frames:
        if len(frame):
            held.append(frame)
            n += len(frame)
        if n >= TREE:
            yield pd.concat(held)
            held, n = [], 0
    if held:
        yield pd.concat(held)


def _first_bounds(ids: np.ndarray, queries: np.ndarray, seed_ids: np.ndarray, seeds: np.ndarray, k: int) -> np.ndarray:
    """The k-th best score of each query among the seeds, which its k-th best
    among all rows cannot be below."""
    floor = np.full(len(ids), -np.inf)
    if len(seeds) > k:
        scores = queries @ seeds.T
        scores[ids[:, None] == seed_ids[None, :]] = -np.inf
        floor = np.partition(scores, -k, axis=1)[:, -k]
    return floor
