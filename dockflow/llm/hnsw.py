"""Approximate nearest neighbours with one navigable small-world graph per shard.

Each shard's graph has layers that thin out by a fixed factor. Neighbours are flat
integer arrays, so a whole block of queries walks a graph at once. The shards' results
are merged by exact inner products.
"""

from __future__ import annotations

import math
import pickle
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockflow.session import checkpoint_root
from dockflow.sources.tables import read_table

LINKS = 16
BREADTH = 64
FIRST_BLOCK = 512
BLOCK = 256
ROWS_PER_SHARD = 50_000
LEAST_SHARDS = 12
#: Each block of queries gets a copy of every graph, so blocks are as large as shards.
QUERIES_PER_BLOCK = ROWS_PER_SHARD


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    return np.take_along_axis(ids, order, 1), np.take_along_axis(scores, order, 1)


def _walk(vectors: np.ndarray, links: np.ndarray, queries: np.ndarray, start: np.ndarray, breadth: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``breadth`` best nodes each query reaches, best first; -1 where there are fewer."""
    rows = np.arange(len(queries))
    seen = np.zeros((len(queries), len(vectors) + 1), bool)
    seen[:, -1] = True
    seen[rows[:, None], start] = True
    scores = np.where(start >= 0, np.einsum("qd,qsd->qs", queries, vectors[start]), -np.inf)
    ids, scores = _top(start, scores, breadth)
    open_ = ids >= 0
    while (active := np.flatnonzero(open_.any(axis=1))).size:
        best = open_[active].argmax(axis=1)
        open_[active, best] = False
        near = links[ids[active, best]]
        near[seen[active[:, None], near]] = -1
        seen[active[:, None], near] = True
        found = np.einsum("qd,qsd->qs", queries[active], vectors[near])
        found[near < 0] = -np.inf
        if scores.shape[1] == breadth:
            worth = (found > scores[active, -1:]).any(axis=1)
            active, near, found = active[worth], near[worth], found[worth]
        if not active.size:
            continue
        merged_ids = np.concatenate([ids[active], near], axis=1)
        merged = np.concatenate([scores[active], found], axis=1)
        merged_open = np.concatenate([open_[active], found > -np.inf], axis=1)
        order = np.argsort(-merged, axis=1, kind="stable")[:, :breadth]
        if order.shape[1] > ids.shape[1]:
            wider = ((0, 0), (0, order.shape[1] - ids.shape[1]))
            ids = np.pad(ids, wider, constant_values=-1)
            scores = np.pad(scores, wider, constant_values=-np.inf)
            open_ = np.pad(open_, wider)
        ids[active] = np.take_along_axis(merged_ids, order, 1)
        scores[active] = np.take_along_axis(merged, order, 1)
        open_[active] = np.take_along_axis(merged_open, order, 1)
    ids[scores == -np.inf] = -1
    return ids, scores


def _choose(vectors: np.ndarray, ids: np.ndarray, scores: np.ndarray, most: int) -> np.ndarray:
    """Neighbours in different directions: one is left out if it is closer to a chosen one.

    ``ids`` come best first; places left over go to the best of the others.
    """
    near = vectors[ids]
    between = np.einsum("bid,bjd->bij", near, near)
    chosen = np.zeros(ids.shape, bool)
    for i in range(ids.shape[1]):
        apart = (~chosen | (between[:, i] < scores[:, i : i + 1])).all(axis=1)
        chosen[:, i] = apart & (ids[:, i] >= 0) & (chosen.sum(axis=1) < most)
    order = np.argsort(np.where(chosen, 0, 1), axis=1, kind="stable")[:, :most]
    kept = np.take_along_axis(ids, order, 1)
    return np.pad(kept, ((0, 0), (0, most - kept.shape[1])), constant_values=-1)


def _link_back(vectors: np.ndarray, links: np.ndarray, nodes: np.ndarray) -> None:
    """Let the neighbours of new nodes know them, keeping each list within its length."""
    targets = links[nodes]
    source, target = np.repeat(nodes, links.shape[1]), targets.ravel()
    source, target = source[target >= 0], target[target >= 0]
    closeness = np.einsum("ed,ed->e", vectors[source], vectors[target])
    order = np.lexsort((-closeness, target))
    source, target = source[order], target[order]
    unique, first, counts = np.unique(target, return_index=True, return_counts=True)
    for start in range(0, len(unique), 1024):
        part = slice(start, start + 1024)
        width = min(int(counts[part].max()), links.shape[1])
        place = first[part, None] + np.arange(width)
        new = np.where(np.arange(width) < counts[part, None], source[np.minimum(place, len(source) - 1)], -1)
        old = links[unique[part]]
        new[(new[:, :, None] == old[:, None, :]).any(axis=2)] = -1
        both = np.concatenate([old, new], axis=1)
        scores = np.einsum("bd,bcd->bc", vectors[unique[part]], vectors[both])
        scores[both < 0] = -np.inf
        both, scores = _top(both, scores, both.shape[1])
        links[unique[part]] = _choose(vectors, both, scores, links.shape[1])


@dataclass
class ShardGraph:
    """Distinct vectors of one shard, the rows that have each of them, and the layers' links."""

    vectors: np.ndarray
    rows: np.ndarray
    row_starts: np.ndarray
    graph_vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int

    @classmethod
    def build(cls, ids: np.ndarray, vectors: np.ndarray, seed: int = 0) -> ShardGraph:
        order = np.lexsort((ids, *vectors.T[::-1]))
        ids, vectors = ids[order], vectors[order]
        first = np.flatnonzero(np.concatenate([[True], (vectors[1:] != vectors[:-1]).any(axis=1)]))
        row_starts, vectors = np.append(first, len(ids)), vectors[first]
        squares = (vectors**2).sum(axis=1)
        # One more component gives all vectors the same length, so that the nearest has the largest inner product.
        lift = np.sqrt(np.maximum(squares.max() - squares, 0))
        graph_vectors = np.column_stack([vectors, lift]).astype(np.float32) / np.float32(math.sqrt(squares.max()))
        draws = np.random.default_rng(seed).random(len(vectors))
        levels = np.floor(-np.log(1 - draws) / math.log(LINKS)).astype(int)
        by_level = np.argsort(-levels, kind="stable")
        graph = cls(vectors, ids, row_starts, graph_vectors, [], int(by_level[0]))
        for level in range(levels.max(), -1, -1):
            graph._add_layer(by_level[: int((levels >= level).sum())], 2 * LINKS if level == 0 else LINKS)
        return graph

    def _add_layer(self, nodes: np.ndarray, width: int) -> None:
        """Link ``nodes`` in a new lowest layer, a block at a time."""
        vectors, links = self.graph_vectors, np.full((len(self.graph_vectors), width), -1, np.int64)
        for start in range(0, len(nodes), BLOCK):
            if 0 < start < FIRST_BLOCK:
                continue
            block = nodes[start : start + (FIRST_BLOCK if start == 0 else BLOCK)]
            own = vectors[block] @ vectors[block].T
            np.fill_diagonal(own, -np.inf)
            ids, scores = _top(np.broadcast_to(block, own.shape), own, BREADTH)
            if start:
                below = _walk(vectors, links, vectors[block], self._descend(vectors[block]), BREADTH)
                ids, scores = _top(np.concatenate([ids, below[0]], 1), np.concatenate([scores, below[1]], 1), BREADTH)
            ids = np.where(scores == -np.inf, -1, ids)
            links[block] = _choose(vectors, ids, scores, width)
            _link_back(vectors, links, block)
        self.layers.append(links)

    def _descend(self, queries: np.ndarray) -> np.ndarray:
        """A start for the lowest layer in work, found through the layers above it."""
        at = np.full((len(queries), 1), self.entry)
        for links in self.layers:
            at = _walk(self.graph_vectors, links, queries, at, 4)[0]
        return at

    def search(self, queries: np.ndarray, query_ids: np.ndarray, k: int, breadth: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Query ids, row ids and inner products of the ``k`` best rows found for each query."""
        found = []
        for start in range(0, len(queries), BLOCK):
            part = queries[start : start + BLOCK]
            flat = np.column_stack([part, np.zeros(len(part))]).astype(np.float32)
            at = np.full((len(part), 1), self.entry)
            for links in self.layers[:-1]:
                at = _walk(self.graph_vectors, links, flat, at, 4)[0]
            nodes, _ = _walk(self.graph_vectors, self.layers[-1], flat, at, breadth)
            query, place = np.nonzero(nodes >= 0)
            node = nodes[query, place]
            score = np.einsum("ed,ed->e", part[query], self.vectors[node])
            # Of rows with equal vectors, the first k and the query's own row are enough.
            counts = np.minimum(np.diff(self.row_starts)[node], k + 1)
            row = np.repeat(self.row_starts[node] - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
            query, score, row = np.repeat(query, counts), np.repeat(score, counts), self.rows[row]
            other = row != query_ids[start + query]
            query, score, row = query[other], score[other], row[other]
            order = np.lexsort((row, -score, query))
            query, score, row = query[order], score[order], row[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            found.append((query_ids[start + query[rank < k]], row[rank < k], score[rank < k]))
        return tuple(np.concatenate(c) for c in zip(*found))


def usable_vectors(table: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """Rows with an id and a finite vector other than zero, of the table's most frequent length."""
    vector = F.col(vector_col).cast("array<double>")
    fine = table.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).where(
        F.col("id").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(math.inf)))
        & F.exists("vector", lambda x: x != 0)
    )
    sizes = fine.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return fine.where(F.size("vector") == (sizes["size"] if sizes else 0))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy()
    return flat.reshape(len(column), -1)


def nearest_neighbours(
    table: DataFrame, is_query: str, k: int, id_col: str = "vec_id", vector_col: str = "embedding", breadth: int = 2 * BREADTH
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each row where ``is_query`` holds.

    ``is_query`` is an SQL condition on ``id``. Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score``; equal scores go by id, and a query is not its own neighbour.
    Rows without an id, and vectors that are null, zero, not finite or of another length
    than most, take no part. A repeated id with another vector is a row of its own. An
    empty table gives an empty result.

    A shard has about ``ROWS_PER_SHARD`` rows, all of them indexed. Queries meet each
    shard in blocks, so a task holds one graph and one block.
    """
    checkpoint_root(table.sparkSession)
    rows = usable_vectors(table, id_col, vector_col)
    queries = rows.where(is_query)
    shards = max(LEAST_SHARDS, math.ceil(rows.count() / ROWS_PER_SHARD))
    blocks = max(1, math.ceil(queries.count() / QUERIES_PER_BLOCK))

    def build(part: pa.Table) -> pa.Table:
        graph = ShardGraph.build(part.column("id").to_numpy(), _matrix(part.column("vector")))
        return pa.table({"shard": part.column("shard")[:1], "graph": pa.array([pickle.dumps(graph)], pa.binary())})

    def search(graphs: pa.Table, asked: pa.Table) -> pa.Table:
        names = ["query_id", "vec_id", "score"]
        if not len(graphs) or not len(asked):
            return pa.table([pa.array([], t) for t in (pa.int64(), pa.int64(), pa.float64())], names)
        graph = pickle.loads(graphs.column("graph")[0].as_py())
        found = graph.search(_matrix(asked.column("vector")), asked.column("id").to_numpy(), k, breadth)
        return pa.table([pa.array(c) for c in found], names)

    shard = F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int")
    graphs = rows.withColumn("shard", shard).groupBy("shard").applyInArrow(build, "shard int, graph binary").checkpoint()
    every_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    every_shard = F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))
    asked = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    found = (
        graphs.select("shard", "graph", every_block.alias("block"))
        .groupBy("shard", "block")
        .cogroup(asked.select("id", "vector", "block", every_shard.alias("shard")).groupBy("shard", "block"))
        .applyInArrow(search, "query_id long, vec_id long, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest rows of every twentieth embedding, searched among all others."""
    return nearest_neighbours(read_table(spark, tables_dir, "embeddings"), "id % 20 = 0", k=20)
