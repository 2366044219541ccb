"""Approximate nearest neighbours through learned partitions.

A neighbour graph over a bounded sample is cut into balanced parts with few
edges between them, and a small classifier learns to tell the part of a vector.
Every vector is filed under its most probable part; a query visits the parts
that the classifier finds most probable for it and ranks their vectors exactly.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.session import cut_lineage

#: Vectors that the partitions are learned from at most.
SAMPLE_ROWS = 5_000
GRAPH_NEIGHBOURS = 10
#: Parts at every table size, so that a query sends on equally many candidates; a power of 2.
PARTS = 32
#: Share of a query's neighbours that the visited parts should hold.
TARGET_RECALL = 0.94
#: Bytes of vectors, and queries, of a part that meet in one task; larger parts are split into a grid.
BLOCK_BYTES, BLOCK_QUERIES = 64 << 20, 5_000


def _graph(vectors: np.ndarray, near: int, count: int) -> np.ndarray:
    """For each of the first ``count`` vectors the numbers of those with the largest inner products."""
    near = min(near, len(vectors) - 1)
    found = []
    for start in range(0, count, 500):
        scores = vectors[start:min(start + 500, count)] @ vectors.T
        scores[np.arange(len(scores)), start + np.arange(len(scores))] = -np.inf
        found.append(np.argpartition(-scores, near - 1, axis=1)[:, :near] if near else np.zeros((len(scores), 0), int))
    return np.concatenate(found)


def balanced_parts(vectors: np.ndarray, parts: int, rounds: int = 15) -> np.ndarray:
    """Part of each vector: few graph edges between parts, none over 5% above its share.

    Starts from equal halves along the widest direction, then lets vectors
    move to where most of their neighbours are while there is room.
    """
    labels = np.zeros(len(vectors), int)
    for level in range(round(math.log2(parts))):
        for part in range(1 << level):
            members = np.flatnonzero(labels == part)
            if len(members) > 1:
                centred = vectors[members] - vectors[members].mean(0)
                along = centred @ np.linalg.eigh(centred.T @ centred)[1][:, -1]
                labels[members[np.argsort(along, kind="stable")[len(members) // 2:]]] += 1 << level
    graph = _graph(vectors, GRAPH_NEIGHBOURS, len(vectors))
    ends = np.repeat(np.arange(len(vectors)), graph.shape[1]), graph.ravel()
    room = math.ceil(1.05 * len(vectors) / parts)
    for _ in range(rounds):
        votes = np.zeros((len(vectors), parts))
        np.add.at(votes, (ends[0], labels[ends[1]]), 1)
        np.add.at(votes, (ends[1], labels[ends[0]]), 1)
        gains, sizes = votes.max(1) - votes[np.arange(len(labels)), labels], np.bincount(labels, minlength=parts)
        for mover in np.argsort(-gains, kind="stable")[:np.count_nonzero(gains > 0)]:
            target = int(votes[mover].argmax())
            if sizes[target] < room:
                sizes[labels[mover]] -= 1
                sizes[target] += 1
                labels[mover] = target
    return labels


@dataclass(frozen=True)
class Router:
    """A softmax classifier from a vector to its part, and how many parts a query visits."""

    weights: np.ndarray
    visited: int

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Parts of each vector, most probable first."""
        return np.argsort(-(_with_one(vectors) @ self.weights), axis=1, kind="stable").astype("int32")

    def visits(self, vectors: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """Parts that each vector visits: the usual number, or more until they hold ``least`` rows."""
        order = self.order(vectors)
        enough = (sizes[order].cumsum(1) < min(least, sizes.sum())).sum(1) + 1
        return [parts[:count] for parts, count in zip(order, np.maximum(enough, self.visited))]


def _with_one(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.ones((len(vectors), 1))])


def fit_router(sample: np.ndarray, parts: int, k: int, steps: int = 300) -> Router:
    """Cut the sample into ``parts``, learn to tell them, and choose how many to visit.

    A query visits as many parts as it takes to hold ``TARGET_RECALL`` of the
    ``k`` nearest neighbours within the sample.
    """
    labels, rows = balanced_parts(sample, parts), _with_one(sample)
    weights = ahead = np.zeros((rows.shape[1], parts))
    pace = 2 / (rows ** 2).sum(1).max()
    for step in range(steps):  # accelerated gradient steps on the logistic loss
        scores = rows @ ahead
        chances = np.exp(scores - scores.max(1, keepdims=True))
        chances /= chances.sum(1, keepdims=True)
        chances[np.arange(len(rows)), labels] -= 1
        last, weights = weights, ahead - pace * (rows.T @ chances / len(rows))
        ahead = weights + step / (step + 3) * (weights - last)
    asked = sample[:1000]
    order = Router(weights, parts).order(sample)
    places = np.argsort(order[:len(asked)], axis=1)  # place of each part in a query's order
    reached = np.take_along_axis(places, order[:, 0][_graph(sample, k, len(asked))], axis=1)
    share = np.bincount(reached.ravel(), minlength=parts).cumsum() / max(1, reached.size)
    return Router(weights, min(parts, int(np.searchsorted(share, TARGET_RECALL)) + 1))


def _best(queries: pa.Table, rows: pa.Table, k: int) -> pa.Table:
    """The k best rows of a block for each query, by exact inner products."""
    ids, query_ids = rows.column("id").to_numpy(), queries.column("id").to_numpy()
    matrix, wanted = (np.array(t.column("vector").combine_chunks().flatten(), "float64").reshape(len(t), -1)
                      for t in (rows, queries))
    out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for query_id, scores in ((q, s) for start in range(0, len(wanted), 256) if len(ids)
                             for q, s in zip(query_ids[start:start + 256], wanted[start:start + 256] @ matrix.T)):
        least = np.partition(scores, -k - 1)[-k - 1] if len(scores) > k + 1 else -np.inf  # one may be the query
        near = np.flatnonzero((scores >= least - 1e-9 * max(1.0, abs(least))) & (ids != query_id)) \
            if np.isfinite(least) else np.flatnonzero(ids != query_id)
        # Summed alike for every row, so that equal vectors have equal scores.
        exact = (matrix[near] * wanted[np.searchsorted(query_ids, query_id)]).sum(1) if len(near) else np.zeros(0)
        order = np.lexsort((ids[near], -exact))[:k]
        out.append((np.full(len(order), query_id), ids[near][order], exact[order]))
    columns = [np.concatenate(c) for c in zip(*out)] if out else [np.zeros(0, int), np.zeros(0, int), np.zeros(0)]
    return pa.table(dict(zip(("query_id", "id", "score"), columns)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id",
            vector_col: str = "embedding") -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query.

    Both tables have ``id_col``, a whole number, and ``vector_col``; each vector
    but that with the query's id is a candidate.  Null ids and vectors that are null, empty,
    zero, of an unusual length, or hold a null or non-finite number take no
    part.  An id counts once, with its smallest vector if it has several.  Returns query_id, rank (from 1), id and
    score; ties go to the smaller id.
    """
    spark = vectors.sparkSession
    vector = F.col(vector_col).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)

    def usable(table: DataFrame) -> DataFrame:
        return table.where(F.col(id_col).isNotNull() & sound).select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"))

    width = usable(vectors).groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if width is None:
        return spark.createDataFrame([], f"query_id long, rank int, {id_col} long, score double")
    rows, queries = (usable(t).where(F.size("vector") == width["width"]).groupBy("id").agg(F.min("vector").alias("vector"))
                     for t in (vectors, queries))
    # Of equal vectors only those with the k + 1 smallest ids can be found.
    copies = Window.partitionBy("vector").orderBy("id")
    rows = rows.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")

    sample = np.array([r["vector"] for r in rows.orderBy(F.xxhash64("id")).limit(SAMPLE_ROWS).select("vector").collect()])
    router = fit_router(sample, PARTS, k)

    def routed(route):
        return F.pandas_udf(lambda vectors: pd.Series(route(np.stack(vectors.to_list())) if len(vectors) else [], dtype="object"), "array<int>")

    own = routed(lambda vectors: list(router.order(vectors)[:, :1]))
    filed = cut_lineage(rows.withColumn("part", F.element_at(own("vector"), 1)))
    sizes = np.zeros(PARTS, int)
    for r in filed.groupBy("part").count().collect():
        sizes[r["part"]] = r["count"]
    visited = routed(lambda vectors: router.visits(vectors, sizes, k + 1))  # one row may be the query itself
    asked = cut_lineage(queries.select("id", "vector", F.explode(visited("vector")).alias("part")))

    def blocks(table: DataFrame, size: int, name: str) -> DataFrame:
        return table.groupBy("part").agg(F.ceil(F.count("*") / size).alias(name))

    block_rows = max(1, BLOCK_BYTES // (8 * sample.shape[1]))
    grid = F.broadcast(blocks(filed, block_rows, "row_blocks").join(blocks(asked, BLOCK_QUERIES, "query_blocks"), "part"))  # one row per part

    def dealt(table: DataFrame, own: str, other: str) -> DataFrame:
        """Each row once for every block of the other side; its own block is drawn by id."""
        return table.join(grid, "part").select("id", "vector", "part", F.pmod(F.xxhash64("id"), F.col(own)).alias(own),
                                               F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)).alias(other))

    keys = ["part", "row_blocks", "query_blocks"]
    found = dealt(asked, "query_blocks", "row_blocks").groupBy(keys).cogroup(
        dealt(filed, "row_blocks", "query_blocks").groupBy(keys)).applyInArrow(
        lambda q, r: _best(q.sort_by("id"), r, k), "query_id long, id long, score double")
    ranking = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(ranking)).where(F.col("rank") <= k) \
        .select("query_id", "rank", F.col("id").alias(id_col), "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
