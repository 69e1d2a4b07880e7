"""Approximate nearest neighbours by inner product, through a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then filed under one of its leaves. A
query walks the tree with a priority queue, always opening the node whose centre promises most,
and so puts the leaves in the order in which it would visit them. How many leaves to visit is
measured, not guessed: sample queries are answered exactly against all vectors, and visits are
widened until these answers are found as often as asked.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.vector_codes import usable
from tessera.session import new_work_folder

BRANCHES = 8
#: Sampled vectors in a leaf, at most.
LEAF_SAMPLE = 100
#: Vectors, and queries, that are compared in one step, about.
REGION = 65_536


@dataclass(frozen=True)
class VectorTree:
    """``centres`` of all nodes, the root first; ``children`` of each; ``leaf``: leaf number or -1."""

    centres: np.ndarray
    children: list[list[int]]
    leaf: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, seed: int = 0) -> VectorTree:
        rng = np.random.default_rng(seed)
        centres, children, members = [sample.mean(axis=0)], [[]], [np.arange(len(sample))]
        node = 0
        while node < len(centres):
            own = members[node]
            if len(own) > LEAF_SAMPLE:
                x = sample[own]
                middle = x[rng.choice(len(own), BRANCHES, replace=False)]
                for _ in range(10):
                    nearest = _nearest(x, middle)
                    middle = np.stack([x[nearest == i].mean(axis=0) if (nearest == i).any() else middle[i]
                                       for i in range(BRANCHES)])
                nearest = _nearest(x, middle)
                groups = [i for i in range(BRANCHES) if (nearest == i).any()]
                if len(groups) > 1:  # equal vectors cannot be parted and stay in one leaf
                    for i in groups:
                        children[node].append(len(centres))
                        centres.append(middle[i])
                        children.append([])
                        members.append(own[nearest == i])
            members[node] = own[:0]
            node += 1
        ends = np.array([not c for c in children])
        return cls(np.stack(centres).astype(np.float32), children, np.where(ends, np.cumsum(ends) - 1, -1))

    def file(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector: down the tree to the nearest centre."""
        leaf = np.zeros(len(vectors), np.int64)
        waiting = [(0, np.arange(len(vectors)))]
        while waiting:
            node, own = waiting.pop()
            below = self.children[node]
            if not below:
                leaf[own] = self.leaf[node]
                continue
            nearest = _nearest(vectors[own], self.centres[below])
            waiting += [(child, own[nearest == i]) for i, child in enumerate(below) if (nearest == i).any()]
        return leaf

    def visits(self, promise: np.ndarray, least: int, held: np.ndarray, rows: int) -> list[int]:
        """The first ``least`` leaves for a query, given its inner products with all centres, and
        more until they hold ``rows`` vectors; ``held`` has the number in each leaf."""
        queue, found = [(-promise[0], 0)], []
        while queue and (len(found) < least or rows > 0):
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                found.append(int(self.leaf[node]))
                rows -= held[found[-1]]
            for child in self.children[node]:
                heapq.heappush(queue, (-promise[child], child))
        return found


def leaf_regions(held: np.ndarray, size: int) -> np.ndarray:
    """The region of each leaf. Regions are runs of neighbouring leaves with about ``size`` vectors, so
    a query is sent to a region once and not to each of its leaves."""
    return (np.cumsum(held) - held) // size


def _nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(axis=1) - 2 * x @ centres.T).argmin(axis=1)


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(-1, size)


def _best(queries: np.ndarray, query_ids: np.ndarray, floors: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
          k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each query's ``k`` best rows with a score of at least its floor: query places, row places,
    scores. Single precision only shortlists; scores are sums in double precision."""
    rough = queries.astype(np.float32, copy=False) @ vectors.astype(np.float32, copy=False).T
    rough[query_ids[:, None] == ids[None, :]] = -np.inf
    longest = np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=np.float64).max(initial=0))
    slack = 1e-5 * np.sqrt(np.einsum("ij,ij->i", queries, queries, dtype=np.float64)) * longest + 1e-30
    if len(ids) > k:
        floors = np.maximum(floors, np.partition(rough, -k, axis=1)[:, -k])
    q, v = np.nonzero((rough >= (floors - slack)[:, None]) & np.isfinite(rough))
    score = np.concatenate([np.einsum("ij,ij->i", queries[q[i:i + 100_000]].astype(np.float64), vectors[v[i:i + 100_000]].astype(np.float64))
                            for i in range(0, len(q), 100_000)] or [np.zeros(0)])
    return _first(q, v, score, ids[v], k)


def _first(q: np.ndarray, v: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best of each ``q``; equal scores go by smaller id."""
    order = np.lexsort((ids, -score, q))
    q, v, score = q[order], v[order], score[order]
    rank = np.arange(len(q)) - np.searchsorted(q, q)
    return q[rank < k], v[rank < k], score[rank < k]


def nearest_vectors(vectors: DataFrame, is_query: str, k: int = 20, recall: float = 0.96, sample: int = 20_000,
                    trials: int = 200, seed: int = 0) -> DataFrame:
    """The ``k`` nearest found for each row of ``vectors`` that meets the SQL condition
    ``is_query``, among all other rows: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the
    inner product in double precision. Equal scores go by smaller ``vec_id``.

    ``vectors`` has a unique ``vec_id`` and ``embedding``. The tree is fitted on ``sample`` vectors
    and the number of visits on ``trials`` queries, both drawn by a seeded hash; all vectors are
    indexed and searched. Vectors that are null, empty, zero or hold null or non-finite
    components take no part, nor do those whose length is not the most frequent one in the sample.
    With fewer than ``k`` candidates a query gets all of them. Other columns are ignored; an empty
    table gives an empty result.
    """
    spark = vectors.sparkSession
    folder = new_work_folder(spark, "vector-tree")
    # Single precision stays as it is, at half the size; scores are worked out in double precision.
    kind = "array<float>" if vectors.schema["embedding"].dataType.simpleString() == "array<float>" else "array<double>"
    sound = vectors.where(usable("embedding")).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast(kind).alias("embedding"),
        F.expr(is_query).alias("asked"))
    drawn = sound.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(sample).toArrow()
    lengths = drawn.column("embedding").combine_chunks().value_lengths().to_numpy() if len(drawn) else np.zeros(0, int)
    size = int(np.bincount(lengths).argmax()) if len(lengths) else 0
    drawn = drawn.filter(pa.array(lengths == size)) if len(drawn) else drawn
    sound = sound.where(F.size("embedding") == size)
    result = "query_id long, rank int, vec_id long, score double"
    if not len(drawn):
        return spark.createDataFrame([], result)
    known_ids = drawn.column("vec_id").to_numpy()
    known = _matrix(drawn.column("embedding").combine_chunks(), size).astype(np.float64)
    tree = VectorTree.fit(known, seed)
    filing = spark.sparkContext.broadcast(tree)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = filing.value.file(_matrix(batch.column("embedding"), size).astype(np.float64))
            yield batch.append_column("leaf", pa.array(leaf))

    sound.mapInArrow(file, f"vec_id long, embedding {kind}, asked boolean, leaf long").write.parquet(f"{folder}/filed")
    filed = spark.read.parquet(f"{folder}/filed")

    visits = _calibrate(filed, tree, size, k, recall, trials, seed)
    counts = filed.groupBy("leaf").agg(F.count("*").alias("n")).toArrow()
    held = np.zeros(int(tree.leaf.max()) + 1, np.int64)
    held[counts.column("leaf").to_numpy()] = counts.column("n").to_numpy()
    places = filed.orderBy(F.xxhash64(F.lit(seed), "vec_id")).limit(sample).select("vec_id", "leaf").toArrow().sort_by("vec_id")
    known_leaves = places.column("leaf").to_numpy()[np.searchsorted(places.column("vec_id").to_numpy(), known_ids)]
    region = leaf_regions(held, int(np.clip(held.sum() // (2 * spark.sparkContext.defaultParallelism), 4096, REGION)))
    shared = spark.sparkContext.broadcast((tree, held, region, known_ids, known, known_leaves))  # bounded by ``sample``

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree, held, region, sample_ids, sample_vectors, sample_leaves = shared.value
        for whole in batches:
            for batch in (whole.slice(i, 256) for i in range(0, len(whole), 256)):
                queries, ids = _matrix(batch.column("embedding"), size), batch.column("vec_id").to_numpy()
                leaves = [np.sort(tree.visits(promise, visits, held, k + 1))  # one may be the query itself
                          for promise in queries.astype(np.float32) @ tree.centres.T]
                # These leaves hold k vectors as good as the best k of their sample; a worse score cannot matter.
                visited = np.zeros((len(ids), len(held)), bool)
                for i, own in enumerate(leaves):
                    visited[i, own] = True
                score = queries.astype(np.float64) @ sample_vectors.T
                score[~visited[:, sample_leaves] | (ids[:, None] == sample_ids[None, :])] = -np.inf
                floors = np.partition(score, -k, axis=1)[:, -k] if len(sample_ids) >= k else np.full(len(ids), -np.inf)
                runs = [np.split(own, np.flatnonzero(np.diff(region[own])) + 1) for own in leaves]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), batch.column("embedding"), pa.array(floors, pa.float64()),
                     pa.array([[run.tolist() for run in r] for r in runs], pa.list_(pa.list_(pa.int32())))],
                    names=["vec_id", "embedding", "floor", "runs"])

    (filed.where("asked").select("vec_id", "embedding")
     .mapInArrow(route, f"vec_id long, embedding {kind}, floor double, runs array<array<int>>").write.parquet(f"{folder}/asked"))
    regions = spark.createDataFrame([(leaf, int(r)) for leaf, r in enumerate(region)], "leaf long, region long")
    placed = filed.join(F.broadcast(regions), "leaf")
    asked = (spark.read.parquet(f"{folder}/asked").select("vec_id", "embedding", "floor", F.explode("runs").alias("leaves"))
             .join(F.broadcast(regions), F.get("leaves", F.lit(0)) == F.col("leaf")))
    # A region with a crowded leaf is dealt into blocks, and so are the queries that visit it.
    blocks = F.broadcast(placed.groupBy("region").agg(F.ceil(F.count("*") / (2 * REGION)).alias("blocks"))
                         .join(asked.groupBy("region").agg(F.ceil(F.count("*") / REGION).alias("parts")), "region"))
    rows = (placed.join(blocks, "region")
            .select("region", F.pmod(F.xxhash64("vec_id"), "blocks").alias("block"), F.explode(F.expr("sequence(0, parts - 1)")).alias("part"),
                    "vec_id", "embedding", F.lit(None).cast("double").alias("floor"), F.array(F.col("leaf").cast("int")).alias("leaves")))
    questions = (asked.join(blocks, "region")
                 .select("region", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), F.pmod(F.xxhash64("vec_id"), "parts").alias("part"),
                         "vec_id", "embedding", "floor", "leaves"))

    def search(rows: pd.DataFrame) -> pd.DataFrame:
        query = rows["floor"].notna().to_numpy()
        matrix, ids, floors, leaves = np.stack(rows["embedding"].to_list()), rows["vec_id"].to_numpy(), rows["floor"].to_numpy(), rows["leaves"]
        leaf = np.concatenate([np.zeros(0, np.int32), *leaves[~query]])
        order = np.argsort(leaf, kind="stable")
        own, vectors, places = ids[~query][order], matrix[~query][order], np.flatnonzero(query)
        filled, starts = np.unique(leaf[order], return_index=True)
        ends = [*starts[1:], len(own)]
        parts = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        for at in (places[i:i + 512] for i in range(0, len(places), 512)):
            visited = np.zeros((len(at), len(filled)), bool)
            for i, run in enumerate(leaves.iloc[at]):
                visited[i] = np.isin(filled, run)
            found = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
            for i, (start, end) in enumerate(zip(starts, ends, strict=True)):
                here = np.flatnonzero(visited[:, i])
                q, v, score = _best(matrix[at[here]], ids[at[here]], floors[at[here]], vectors[start:end], own[start:end], k)
                found.append((here[q], v + start, score))
            q, v, score = (np.concatenate(column) for column in zip(*found, strict=True))
            q, v, score = _first(q, v, score, own[v], k)
            parts.append((ids[at][q], own[v], score))
        return pd.DataFrame({name: np.concatenate(column) for name, column in
                             zip(("query_id", "vec_id", "score"), zip(*parts, strict=True), strict=True)})

    # Steps are few and long, so each gets a task of its own where hashing allows.
    found = (rows.unionByName(questions)
             .repartition(8 * (int(region[-1]) + 1 + spark.sparkContext.defaultParallelism), "region", "block", "part")
             .groupBy("region", "block", "part")
             .applyInPandas(search, "query_id long, vec_id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def _calibrate(filed: DataFrame, tree: VectorTree, size: int, k: int, recall: float, trials: int, seed: int) -> int:
    """Leaves to visit so that sample queries find ``recall`` of their exact nearest vectors."""
    drawn = filed.where("asked").orderBy(F.xxhash64(F.lit(seed + 1), "vec_id")).limit(trials).select("vec_id", "embedding").toArrow()
    if not len(drawn):
        return 1
    ids, queries = drawn.column("vec_id").to_numpy(), _matrix(drawn.column("embedding").combine_chunks(), size)

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column("vec_id").to_numpy()
            q, v, score = _best(queries, ids, np.full(len(ids), -np.inf), _matrix(batch.column("embedding"), size), own, k)
            leaf = batch.column("leaf").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (q, leaf[v], score, own[v])],
                                             names=["query", "leaf", "score", "vec_id"])

    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    truth = (filed.select("vec_id", "embedding", "leaf").mapInArrow(exact, "query long, leaf long, score double, vec_id long")
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "leaf").toPandas())
    leaves = int(tree.leaf.max()) + 1
    promise = queries.astype(np.float32) @ tree.centres.T
    turn = np.zeros((len(ids), leaves), np.int64)
    for i, p in enumerate(promise):
        turn[i, tree.visits(p, leaves, np.zeros(leaves, np.int64), 0)] = np.arange(leaves)
    needed = np.sort(turn[truth["query"], truth["leaf"]])
    return int(needed[max(math.ceil(recall * len(needed)) - 1, 0)]) + 1 if len(needed) else 1
