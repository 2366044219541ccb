"""Clustering of embeddings around integer centroids, in SQL functions only.

Vectors become whole numbers, so that sums and distances are exact and the
result depends neither on partitions nor on the order of rows.  The centroids,
a few short arrays, are literals of the plan: each row finds its nearest one by
itself, and one aggregation of column sums moves all centroids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskscope.llm.storage import written

CENTROIDS, ROUNDS, WIDTH = 40, 5, 64
#: Vectors are multiplied by this before they are rounded down.
SCALE = 256
#: Larger whole numbers could make a squared distance too large for a long.
LARGEST = 2**27


def whole_vectors(vectors: DataFrame, width: int = WIDTH, scale: int = SCALE, id_col: str = "vec_id",
                  vector_col: str = "embedding") -> DataFrame:
    """``id_col`` and ``vector``, the components times ``scale`` rounded down.

    Rows whose vector is null, has another length than ``width``, or holds a
    null, non-finite or overlarge component are left out.
    """
    x = F.col(vector_col).cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v * scale) < LARGEST))
    return vectors.where((F.size(x) == width) & sound).select(id_col, F.transform(x, lambda v: F.floor(v * scale)).alias("vector"))


def _nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """Squared distance and number of the nearest centroid; ties go to the smaller number."""

    def distance(centroid: Column) -> Column:
        squares = F.zip_with(vector, centroid, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    literals = [F.expr(f"array({', '.join(f'{c}L' for c in centroid)})") for centroid in centroids]
    return F.array_min(F.array(*[F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(literals)]))


def fit_centroids(whole: DataFrame, count: int = CENTROIDS, rounds: int = ROUNDS, seed: int = 2,
                  id_col: str = "vec_id") -> list[list[int]]:
    """Centroids of the table that ``whole_vectors`` returns.

    They start at the ``count`` vectors with the smallest SHA-256 of ``seed``
    and id (all, if there are fewer; rows without an id come last).  Each round
    moves every centroid to the mean of its vectors, rounded down; one without
    vectors stays.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(id_col).cast("string")), 256)
    centroids = [list(r["vector"]) for r in whole.orderBy(drawn.asc_nulls_last(), "vector").limit(count).select("vector").collect()]
    for _ in range(rounds if centroids else 0):
        assigned = whole.select("vector", _nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
        sums = assigned.groupBy("cluster").agg(
            F.count("*").alias("rows"), *[F.sum(F.col("vector")[i]).alias(f"sum{i}") for i in range(len(centroids[0]))])
        for r in sums.collect():  # one row for each centroid
            centroids[r["cluster"]] = [total // r["rows"] for total in r[2:]]
    return centroids


def assign(whole: DataFrame, centroids: list[list[int]], id_col: str = "vec_id") -> DataFrame:
    """``id_col``, cluster (the number of the nearest centroid) and distance (squared) of every vector."""
    if not centroids:
        return whole.select(id_col, F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).where("false")
    return whole.select(id_col, _nearest(F.col("vector"), centroids).alias("near")).select(id_col, "near.cluster", "near.distance")


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster of every embedding, its squared distance, and the inertia of its cluster and of all."""
    whole = whole_vectors(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
    centroids = fit_centroids(whole)
    assigned = written(assign(whole, centroids), "clusters")
    # One row for each centroid, so these joins stay small at any size.
    digests = spark.createDataFrame([(i, ",".join(map(str, c))) for i, c in enumerate(centroids)], "cluster int, components string")
    inertia = assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    clusters = inertia.join(F.broadcast(digests), "cluster").select(
        "cluster", "cluster_inertia", F.sum("cluster_inertia").over(Window.partitionBy()).alias("inertia"),
        F.sha2("components", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
