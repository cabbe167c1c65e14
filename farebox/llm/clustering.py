"""k-means in whole numbers, with Spark's own functions only.

Components are scaled to integers, so distances and means are exact and every run gives the same clusters, however the
rows are spread over machines. The centroids are literals in the query; each round is one pass that sums the columns of
each cluster, and only these sums reach Spark's driver.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.shared import stored


def integer_vectors(rows: DataFrame, size: int, scale: int = 1024, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector``: floor(``scale`` * x) of each component x of the vectors that have ``size`` finite ones.

    Null vectors, and those with a null or non-finite component or another length, are left out. Repeated rows and null ids stay.
    """
    x = F.col(vector_col).cast("array<double>")
    finite = F.forall(x, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return (rows.where((F.size(vector_col) == size) & finite)
            .select(F.col(id_col).alias("vec_id"), F.transform(x, lambda c: F.floor(c * scale)).alias("vector")))


def first_centroids(vectors: DataFrame, k: int, seed: int) -> list[list[int]]:
    """The vectors with the ``k`` smallest digests of ``seed:vec_id``; of equal digests the smallest vector comes first."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    return [r["vector"] for r in vectors.select("vector", digest.alias("digest")).orderBy("digest", "vector").limit(k).collect()]


def nearest(vector: Column, centroids: list[list[int]]) -> Column:
    """``distance, cluster`` of the nearest centroid, by squared Euclidean distance; ties go to the smaller number."""
    def distance(centroid: list[int]) -> Column:
        literal = F.expr(f"array({', '.join(f'{x}L' for x in centroid)})")
        squares = F.zip_with(vector, literal, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squares, F.lit(0).cast("long"), lambda total, square: total + square)

    return F.array_min(F.array(*(F.struct(distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in enumerate(centroids))))


def moved_centroids(vectors: DataFrame, centroids: list[list[int]]) -> list[list[int]]:
    """Each centroid replaced by the floor of its vectors' mean, component by component; one without vectors stays."""
    assigned = vectors.select("vector", nearest(F.col("vector"), centroids)["cluster"].alias("cluster"))
    sums = [F.sum(F.get("vector", F.lit(i))).alias(f"sum_{i}") for i in range(len(centroids[0]))]
    moved = list(centroids)
    for row in assigned.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        moved[row["cluster"]] = [row[f"sum_{i}"] // row["n"] for i in range(len(centroids[0]))]
    return moved


def clusters(vectors: DataFrame, k: int = 8, rounds: int = 10, seed: int = 3) -> DataFrame:
    """``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256`` of every row of ``vectors``.

    ``vectors`` has ``vec_id`` and ``vector`` of whole numbers, all of one length. ``distance`` is the squared distance to the centroid; the
    inertias are its sums over the cluster and over all. The digest is that of the centroid's components, joined by commas. With fewer than ``k`` vectors each begins as a
    centroid; without any the result is empty. A sum that doesn't fit 64 bits fails the job rather than giving a wrong cluster.
    """
    vectors = stored(vectors.select("vec_id", "vector"), "integer-vectors")
    centroids = first_centroids(vectors, k, seed)
    if not centroids:
        return vectors.select("vec_id", *(F.lit(None).cast(t).alias(c) for c, t in (
            ("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))))
    for _ in range(rounds):
        centroids = moved_centroids(vectors, centroids)
    assigned = stored(vectors.select("vec_id", nearest(F.col("vector"), centroids).alias("near")).select("vec_id", "near.*"), "clusters")
    sums = {r["cluster"]: r["total"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    own = lambda values: F.get(F.array(*map(F.lit, values)), F.col("cluster"))
    return assigned.select("vec_id", "cluster", "distance", own([sums.get(i, 0) for i in range(len(centroids))]).cast("long").alias("cluster_inertia"),
                           F.lit(sum(sums.values())).cast("long").alias("inertia"), own(digests).alias("centroid_sha256"))
