"""Approximate nearest neighbours: one small-world graph per shard, results merged.

Vectors are dealt to shards of bounded size.  Each shard is indexed as a
hierarchical navigable small-world graph whose layers are flat neighbour arrays;
every query descends each shard's graph, and the shards' nearest hits are merged
into the query's final ranking.  Distances are Euclidean, in double precision.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from threadsift.llm.common import stored
from threadsift.workspace import ship_code

SHARD_ROWS = 4096


class SmallWorldGraph:
    """A navigable graph over the distinct vectors of one shard.

    Equal vectors share a node, so a vector that occurs very often neither
    crowds out its neighbours nor slows a search.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, links: int = 16, seed: int = 7):
        order = np.argsort(ids, kind="stable")
        distinct, node = np.unique(vectors[order], axis=0, return_inverse=True)
        self.vectors = np.ascontiguousarray(distinct)
        members = np.argsort(node.ravel(), kind="stable")  # by node, then by id
        self.ids = ids[order][members]
        self.first = np.searchsorted(node.ravel()[members], np.arange(len(distinct) + 1))
        self.norms = (self.vectors**2).sum(axis=1)
        n = len(distinct)
        draws = np.random.default_rng(seed).random(n)
        level = np.floor(-np.log(1 - draws) / math.log(links)).astype(int)
        top = int(level.max()) if n else 0
        #: Per layer: the neighbours of node i are flat[start[i]:start[i + 1]].
        self.layers = [self._layer(np.flatnonzero(level >= at), links if at else 2 * links) for at in range(top + 1)]
        self.entry = int(np.argmax(level)) if n else -1

    def _distances(self, rows: np.ndarray, to: np.ndarray) -> np.ndarray:
        squares = self.norms[rows][:, None] + self.norms[to] - 2 * self.vectors[rows] @ self.vectors[to].T
        return np.maximum(squares, 0)

    def _layer(self, nodes: np.ndarray, links: int) -> tuple[np.ndarray, np.ndarray]:
        """Link each node to near ones that lie in different directions, both ways."""
        edges: set[tuple[int, int]] = set()
        near = min(len(nodes) - 1, 2 * links)
        for begin in range(0, len(nodes), 512):
            rows = nodes[begin : begin + 512]
            distance = self._distances(rows, nodes)
            distance[np.arange(len(rows)), np.arange(begin, begin + len(rows))] = np.inf
            if near <= 0:
                continue
            picked = np.argpartition(distance, near - 1, axis=1)[:, :near]
            for row, candidates, away in zip(rows, picked, np.take_along_axis(distance, picked, axis=1)):
                sort = np.argsort(away, kind="stable")
                candidates, away = nodes[candidates[sort]], away[sort]
                between = self._distances(candidates, candidates)
                kept: list[int] = []
                closest = np.full(len(candidates), np.inf)  # distance of each candidate to those kept
                for i in range(len(candidates)):
                    if away[i] < closest[i]:
                        kept.append(i)
                        closest = np.minimum(closest, between[i])
                        if len(kept) == links:
                            break
                edges.update((int(row), int(c)) for c in candidates[kept])
        edges |= {(b, a) for a, b in edges}
        self._connect(nodes, edges)
        flat = np.array(sorted(edges), dtype=np.int64).reshape(-1, 2)
        return np.searchsorted(flat[:, 0], np.arange(len(self.vectors) + 1)), flat[:, 1].copy()

    def _connect(self, nodes: np.ndarray, edges: set[tuple[int, int]]) -> None:
        """Join parts that no link reaches to their nearest reached node."""
        beside: dict[int, list[int]] = {int(n): [] for n in nodes}
        for a, b in edges:
            beside[a].append(b)
        reached: set[int] = set()
        for start in beside:
            if start in reached:
                continue
            if reached:
                known = np.fromiter(reached, dtype=np.int64)
                nearest = int(known[np.argmin(self._distances(np.array([start]), known))])
                edges |= {(start, nearest), (nearest, start)}
            queue = [start]
            reached.add(start)
            while queue:
                fresh = [b for b in beside[queue.pop()] if b not in reached]
                reached.update(fresh)
                queue.extend(fresh)

    def search(self, query: np.ndarray, k: int, breadth: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and exact distances of up to ``k`` near rows, nearest first, ties by id."""
        if self.entry < 0:
            return np.empty(0, dtype=np.int64), np.empty(0)
        offset = float(query @ query)

        def squares(nodes: np.ndarray) -> np.ndarray:
            return self.norms[nodes] - 2 * (self.vectors[nodes] @ query) + offset

        at = self.entry
        best = float(squares(np.array([at]))[0])
        for start, flat in self.layers[:0:-1]:
            while True:
                around = flat[start[at] : start[at + 1]]
                if not len(around):
                    break
                away = squares(around)
                i = int(np.argmin(away))
                if away[i] >= best:
                    break
                at, best = int(around[i]), float(away[i])
        start, flat = self.layers[0]
        seen = np.zeros(len(self.vectors), dtype=bool)
        seen[at] = True
        queue, found = [(best, at)], [(-best, at)]
        while queue:
            away, at = heapq.heappop(queue)
            if len(found) == breadth and away > -found[0][0]:
                break
            around = flat[start[at] : start[at + 1]]
            around = around[~seen[around]]
            seen[around] = True
            for d, node in zip(squares(around).tolist(), around.tolist()):
                if len(found) < breadth or d < -found[0][0]:
                    heapq.heappush(queue, (d, node))
                    heapq.heappush(found, (-d, node))
                    if len(found) > breadth:
                        heapq.heappop(found)
        nodes = np.array([node for _, node in found])
        exact = np.sqrt(((self.vectors[nodes] - query) ** 2).sum(axis=1))
        rows = [self.ids[self.first[n] : min(self.first[n + 1], self.first[n] + k)] for n in nodes]
        ids, distance = np.concatenate(rows), np.repeat(exact, [len(r) for r in rows])
        order = np.lexsort((ids, distance))[:k]
        return ids[order], distance[order]


def usable(vector: Column) -> Column:
    """True for vectors with finite components that are not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _search_shards(batches: Iterator[pa.RecordBatch], k: int, breadth: int) -> Iterator[pa.RecordBatch]:
    """Rows arrive by shard, its vectors before the queries; only one shard is held at a time."""
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])
    current, graph, held = None, None, Counter()
    ids: list[np.ndarray] = []
    vectors: list[np.ndarray] = []
    for batch in batches:
        key = np.column_stack([batch.column(i).to_numpy() for i in range(3)])  # shard, dims, is_query
        names = batch.column(3).to_numpy()
        cuts = np.flatnonzero((key[1:] != key[:-1]).any(axis=1)) + 1
        for begin, end in zip([0, *cuts], [*cuts, len(key)]):
            if begin == end:
                continue
            part, is_query = tuple(key[begin, :2]), key[begin, 2]
            if part != current:
                current, graph, ids, vectors = part, None, [], []
            values = batch.column(4).slice(begin, end - begin).flatten().to_numpy().reshape(end - begin, -1)
            if not is_query:
                ids.append(names[begin:end])
                vectors.append(values)
                continue
            if not ids:
                continue
            if graph is None:
                graph = SmallWorldGraph(np.concatenate(ids), np.concatenate(vectors))
                held = Counter(np.concatenate(ids).tolist())
            hits = []
            for query_id, query in zip(names[begin:end], values):
                own_rows = held[int(query_id)]
                near, distance = graph.search(query, k + own_rows, max(breadth, k + own_rows))
                own = near == query_id
                near, distance = near[~own][:k], distance[~own][:k]
                hits.append((np.full(len(near), query_id), near, distance))
            yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*hits)], schema=schema)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    shard_rows: int = SHARD_ROWS,
    breadth: int = 96,
) -> DataFrame:
    """The ``k`` nearest rows found for every row that ``is_query`` selects, itself excluded.

    Returns query_id, rank (from 1), vec_id and score (the distance), ties to the
    smaller id.  Vectors that are null, zero or hold null or non-finite
    components take no part, nor do rows without an id; vectors are compared
    with those of their own length.  Of rows that repeat a query's id, one is
    searched for, and none is a candidate.
    """
    ship_code(vectors.sparkSession)
    rows = stored(
        vectors.where(usable(F.col(vector_col)) & F.col(id_col).isNotNull()).select(
            F.col(id_col).cast("long").alias("id"),
            F.col(vector_col).cast("array<double>").alias("vector"),
            F.size(vector_col).alias("dims"),
            F.coalesce(is_query, F.lit(False)).alias("asks"),
            # Rows are dealt by position, so that repeated ids and vectors are spread as well.
            F.xxhash64(F.monotonically_increasing_id()).alias("place"),
        ),
        "vectors",
    )
    shards = max(1, math.ceil(rows.count() / shard_rows))
    held = rows.select(F.pmod("place", F.lit(shards)).cast("int").alias("shard"), "dims", F.lit(0).alias("asks"), "id", "vector")
    asked = rows.where("asks").groupBy("id").agg(F.min("vector").alias("vector"))
    spread = asked.select(
        F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard"), F.size("vector").alias("dims"), F.lit(1).alias("asks"), "id", "vector"
    )
    together = held.union(spread).repartition(shards, "shard").sortWithinPartitions("shard", "dims", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search_shards(batches, k, breadth)

    hits = together.mapInArrow(run, "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return hits.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
