"""Approximate nearest neighbours by a robust-pruned directed graph.

Distinct vectors are dealt into shards of bounded size.  In each shard a graph
is built by inserting vectors in batches: a greedy search from the shard's
centre proposes neighbours, and pruning keeps the near ones that no kept
neighbour is much closer to, so edges stay few but point in all directions.
The index is a table (one row per distinct vector, with its edges), so it can
be written once and searched often.

A search sends each query to every shard, where a beam search follows the
edges; what it finds is scored exactly (cosine in double precision on the
original vectors) and the shards' best are merged.  Queries come in blocks of
bounded size, so no task holds all queries or all vectors.

Defined results: vectors that are NULL, all zero, or hold a NULL or non-finite
component take no part; equal vectors share one place in the graph, and the
smallest ids among them are returned; vectors only meet others of the same
length.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 8192
QUERY_BLOCK = 20_000
DEGREE = 32
BEAM = 64
ALPHA = 1.2
EXPAND = 4
BATCH = 1024


class Graph:
    """Unit vectors and up to ``DEGREE`` out-edges each (-1: none)."""

    def __init__(self, vectors: np.ndarray, edges: np.ndarray | None = None):
        self.vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
        self.start = int((self.vectors @ self.vectors.mean(axis=0)).argmax())
        self.edges = edges if edges is not None else np.full((len(vectors), DEGREE), -1, np.int32)

    def search(self, queries: np.ndarray, beam: int = BEAM) -> np.ndarray:
        """Ids of the best ``beam`` vectors met on the way to each (unit)
        query, nearest first; -1 fills up."""
        rows = np.arange(len(queries))
        ids = np.full((len(queries), beam), -1, np.int32)
        near = np.full((len(queries), beam), -np.inf, np.float32)
        ids[:, 0], near[:, 0] = self.start, queries @ self.vectors[self.start]
        seen = ids < 0
        while len(rows):
            pick = np.argsort(seen[rows], axis=1, kind="stable")[:, :EXPAND]
            fresh = ~np.take_along_axis(seen[rows], pick, 1)
            nodes = np.where(fresh, np.take_along_axis(ids[rows], pick, 1), -1)
            seen[rows[:, None], pick] = True
            found = np.where(nodes[:, :, None] >= 0, self.edges[nodes], -1).reshape(len(rows), -1)
            found = np.sort(found, axis=1)
            new = (found >= 0) & np.c_[np.ones(len(rows), bool), found[:, 1:] != found[:, :-1]]
            new &= ~(found[:, :, None] == ids[rows][:, None, :]).any(axis=2)
            cosine = np.einsum("bcd,bd->bc", self.vectors[found], queries[rows])
            all_ids = np.c_[ids[rows], np.where(new, found, -1)]
            all_near = np.c_[near[rows], np.where(new, cosine, -np.inf)]
            best = np.argsort(-all_near, axis=1, kind="stable")[:, :beam]
            ids[rows] = np.take_along_axis(all_ids, best, 1)
            near[rows] = np.take_along_axis(all_near, best, 1)
            seen[rows] = np.take_along_axis(np.c_[seen[rows], ~new], best, 1)
            rows = rows[~seen[rows].all(axis=1)]
        return ids

    def prune(self, nodes: np.ndarray, found: np.ndarray) -> np.ndarray:
        """Of the candidates of each node, keep the nearest, drop those that
        are ``ALPHA`` times nearer to it than to the node, and go on."""
        found = np.sort(np.where(found == nodes[:, None], -1, found), axis=1)
        valid = (found >= 0) & np.c_[np.ones(len(found), bool), found[:, 1:] != found[:, :-1]]
        vectors = self.vectors[found]
        away = np.where(valid, 1 - np.einsum("bcd,bd->bc", vectors, self.vectors[nodes]), np.inf)
        order = np.argsort(away, axis=1)
        found, away = np.take_along_axis(found, order, 1), np.take_along_axis(away, order, 1)
        vectors = np.take_along_axis(vectors, order[:, :, None], 1)
        between = 1 - vectors @ vectors.transpose(0, 2, 1)
        alive, rows = np.isfinite(away), np.arange(len(nodes))
        kept = np.full((len(nodes), DEGREE), -1, np.int32)
        for k in range(DEGREE):
            nearest = alive.argmax(axis=1)
            some = alive[rows, nearest]
            if not some.any():
                break
            kept[some, k] = found[rows, nearest][some]
            # 1 - cosine is half the squared distance, hence the square.
            alive &= ALPHA**2 * between[rows, nearest] > away
            alive[rows, nearest] = False
        return kept

    def insert(self, nodes: np.ndarray) -> None:
        """Give a batch of nodes its edges, and edges back to it."""
        self.edges[nodes] = self.prune(nodes, np.c_[self.search(self.vectors[nodes]), self.edges[nodes]])
        source = np.repeat(nodes, DEGREE)
        target = self.edges[nodes].ravel()
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        ends, first = np.unique(target, return_index=True)
        place = np.arange(len(target)) - np.repeat(first, np.diff(np.r_[first, len(target)]))
        while len(target):  # a node that many chose takes them in DEGREE at a time
            now = place < DEGREE
            back = np.full((len(ends), DEGREE), -1, np.int32)
            back[np.searchsorted(ends, target[now]), place[now]] = source[now]
            for at in range(0, len(ends), BATCH):
                part = ends[at:at + BATCH]
                self.edges[part] = self.prune(part, np.c_[self.edges[part], back[at:at + BATCH]])
            source, target, place = source[~now], target[~now], place[~now] - DEGREE
            ends = np.unique(target)


def build_graph(vectors: np.ndarray, seed: int = 1) -> Graph:
    graph = Graph(vectors)
    order = np.random.default_rng(seed).permutation(len(vectors)).astype(np.int32)
    size, at = 1, 0
    while at < len(order):  # the graph at most doubles in one batch
        graph.insert(order[at:at + size])
        at, size = at + size, min(BATCH, max(1, at + size))
    for at in range(0, len(order), BATCH):  # again, now that there is a graph to search
        graph.insert(order[at:at + BATCH])
    return graph


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``id``, ``vector`` (doubles) and ``size`` of the rows that take part."""
    vector = F.col(vector_col).cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return (rows.filter(F.col(id_col).isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .select(F.col(id_col).alias("id"), vector.alias("vector"), F.size(vector).alias("size")))


def build_index(rows: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
                shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Index for searches of up to ``k`` neighbours: one row per distinct
    vector with its ``shard``, ``node``, ``edges`` and the least ``ids``."""
    vectors = usable_vectors(rows, id_col, vector_col)
    copies = Window.partitionBy("vector").orderBy("id")
    distinct = (vectors.withColumn("_copy", F.row_number().over(copies)).filter(F.col("_copy") <= k + 1)
                .groupBy("vector", "size").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    shards = max(1, -(-vectors.count() // shard_rows))

    def link(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values("ids", key=lambda ids: ids.str[0], ignore_index=True)
        graph = build_graph(np.stack(shard["vector"].to_numpy()))
        return shard.assign(node=np.arange(len(shard), dtype=np.int32), edges=list(graph.edges))

    return (distinct.withColumn("shard", F.pmod(F.xxhash64("vector"), F.lit(shards)).cast("int"))
            .groupBy("size", "shard").applyInPandas(
                link, "vector array<double>, size int, ids array<bigint>, shard int, node int, edges array<int>"))


def search_index(index: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                 k: int = 5, block: int = QUERY_BLOCK) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k``
    nearest found for each query, itself left out; ties to the smaller id."""
    queries = usable_vectors(queries, id_col, vector_col)
    blocks = max(1, -(-queries.count() // block))
    queries = queries.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    shards = index.select(*[F.col(c).alias(c) for c in ("size", "shard")]).distinct()
    asked = queries.join(shards, "size")  # each query goes to each shard
    offered = index.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def nearest(shard: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = {"query_id": [], "vec_id": [], "score": []}
        if len(shard) and len(asked):
            shard = shard.sort_values("node", ignore_index=True)
            vectors = np.stack(shard["vector"].to_numpy())
            graph = Graph(vectors, np.stack(shard["edges"].to_numpy()))
            lengths = np.sqrt((vectors * vectors).sum(axis=1))
            ids = shard["ids"].to_numpy()
            for at in range(0, len(asked), BATCH):
                part = asked.iloc[at:at + BATCH]
                wanted = np.stack(part["vector"].to_numpy())
                size = np.sqrt((wanted * wanted).sum(axis=1))
                found = graph.search((wanted / size[:, None]).astype(np.float32), max(BEAM, 2 * k))
                for query, vector, length, nodes in zip(part["id"], wanted, size, found):
                    nodes = nodes[nodes >= 0]
                    scores = (vectors[nodes] * vector).sum(axis=1) / (lengths[nodes] * length)
                    hits = sorted((-s, i) for s, n in zip(scores.tolist(), nodes) for i in ids[n] if i != query)[:k]
                    out["query_id"] += [query] * len(hits)
                    out["vec_id"] += [i for _, i in hits]
                    out["score"] += [-s for s, _ in hits]
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    key = ["size", "shard", "block"]
    found = offered.groupBy(key).cogroup(asked.groupBy(key)).applyInPandas(
        nearest, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
