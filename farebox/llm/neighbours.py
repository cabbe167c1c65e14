"""Approximate nearest neighbours with an inverted multi-index.

The two halves of every vector are quantised on their own, so two small codebooks span a fine grid of cells. A query
walks the cells in ascending order of its summed distance to their two centroids, until they hold the wanted share of
all vectors, and the vectors in those cells are ranked by their true distance.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.shared import stored

TRAINING_ROWS = 20_000
SHELF_ROWS = 4096


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id, vector`` of the rows that take part: not null, not all zero, with finite components only.

    Rows of another length than the most frequent one stay out, as do null ids. Of rows that share an id, the one with the smallest vector counts.
    """
    rows = vectors.select(F.col(id_col).alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = rows.where("vec_id is not null").where(F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    size = rows.agg(F.mode(F.size("vector"))).first()[0]
    return rows.where(F.size("vector") == F.lit(size)).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmin((centroids**2).sum(1) - 2 * points @ centroids.T, axis=1)


def train_codebook(points: np.ndarray, size: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Centroids of ``points`` by Lloyd's iteration."""
    start = np.random.default_rng(seed).permutation(len(points))[:size]
    centroids = points[start].copy()
    for _ in range(rounds):
        own = nearest_centroid(points, centroids)
        count = np.bincount(own, minlength=len(centroids))
        total = np.zeros_like(centroids)
        np.add.at(total, own, points)
        centroids[count > 0] = total[count > 0] / count[count > 0, None]
    return centroids


def visited_cells(left: np.ndarray, right: np.ndarray, counts: np.ndarray, wanted: float) -> list[int]:
    """Cells by ascending ``left[i] + right[j]`` until they hold ``wanted`` vectors; ``counts[i, j]`` is their size."""
    rows, columns = np.argsort(left), np.argsort(right)
    left, right, counts = left[rows], right[columns], counts[np.ix_(rows, columns)]
    heap, seen, found = [(left[0] + right[0], 0, 0)], 0, []
    while heap and seen < wanted:
        _, i, j = heapq.heappop(heap)
        if counts[i, j]:
            seen += counts[i, j]
            found.append(int(rows[i]) * len(right) + int(columns[j]))
        # Every cell is pushed once: by its left neighbour, or in the first column by the one above.
        if j + 1 < len(right):
            heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(left):
            heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))
    return found


def _matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, codebook: int = 32, share: float = 0.8) -> DataFrame:
    """``query_id, rank, vec_id, score`` of the ``k`` vectors found nearest to each query, itself left out.

    Both inputs have ``vec_id`` and ``vector`` (see ``usable_vectors``). ``score`` is the Euclidean distance; ties go to the smaller
    ``vec_id``. Codebooks are fitted to at most ``TRAINING_ROWS`` vectors and every vector is indexed. ``share`` trades work for recall: vectors
    without any structure, the hardest case, need 0.8 for a recall well above 0.9, clustered ones a few hundredths. An empty index finds nothing.
    """
    # Of equal vectors only the k + 1 smallest ids can be among any query's k nearest.
    copies = Window.partitionBy("vector").orderBy("vec_id")
    distinct = vectors.withColumn("_copy", F.row_number().over(copies)).where(F.col("_copy") <= k + 1).drop("_copy")
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(TRAINING_ROWS).toArrow()
    result = "query_id long, rank int, vec_id long, score double"
    if not len(sample):
        return vectors.sparkSession.createDataFrame([], result)
    points = _matrix(sample.column("vector").combine_chunks())
    middle = points.shape[1] // 2
    halves = (slice(0, middle), slice(middle, None))
    books = [train_codebook(points[:, h], codebook) for h in halves]
    width = len(books[1])

    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if len(b):
                x = _matrix(b.column("vector"))
                left, right = (nearest_centroid(x[:, h], c) for h, c in zip(halves, books, strict=True))
                yield pa.RecordBatch.from_arrays([*b.columns, pa.array(left * width + right, pa.int32())], ["vec_id", "vector", "cell"])

    indexed = stored(distinct.select("vec_id", "vector").mapInArrow(cells, "vec_id long, vector array<double>, cell int"), "vector-cells")
    counts = np.zeros(len(books[0]) * width, np.int64)
    for row in indexed.groupBy("cell").count().collect():
        counts[row["cell"]] = row["count"]

    # Small cells share a shelf and large ones fill several, so that tasks get about equally many vectors.
    shelf = np.cumsum(counts) // SHELF_ROWS
    first = np.r_[0, shelf[:-1]]
    spans = F.array(*(F.array(F.lit(int(a)), F.lit(int(b - a + 1))) for a, b in zip(first, shelf, strict=True)))
    span = F.get(spans, F.col("cell"))
    entries = indexed.withColumn("shelf", (F.get(span, F.lit(0)) + F.pmod(F.xxhash64("vec_id"), F.get(span, F.lit(1)))).cast("int"))

    def visits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for query, x in zip(b.column("vec_id").to_pylist(), _matrix(b.column("vector")) if len(b) else (), strict=True):
                near = [((c - x[h])**2).sum(1) for h, c in zip(halves, books, strict=True)]
                found: dict[int, list[int]] = {}
                for cell in visited_cells(*near, counts.reshape(-1, width), share * counts.sum()):
                    for s in range(first[cell], shelf[cell] + 1):
                        found.setdefault(s, []).append(cell)
                yield pa.RecordBatch.from_pylist([{"query_id": query, "query": x, "shelf": s, "cells": c} for s, c in found.items()], visit_schema)

    visit_schema = pa.schema([("query_id", pa.int64()), ("query", pa.list_(pa.float64())), ("shelf", pa.int32()), ("cells", pa.list_(pa.int32()))])
    asked = queries.select("vec_id", "vector").mapInArrow(visits, "query_id long, query array<double>, shelf int, cells array<int>")
    # Queries come to a shelf in groups of bounded size, each with its own copy of the shelf.
    groups = -(-queries.count() // SHELF_ROWS)
    asked = asked.withColumn("part", F.pmod(F.xxhash64("query_id"), F.lit(max(1, groups))).cast("int"))
    entries = entries.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(max(1, groups) - 1))))

    def rank(entries: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(entries) and len(asked):
            x, ids, own = np.stack(entries["vector"]), entries["vec_id"].to_numpy(), entries["cell"].to_numpy()
            for query, vector, cells in zip(asked["query_id"], asked["query"], asked["cells"], strict=True):
                at = np.flatnonzero(np.isin(own, cells) & (ids != query))
                distance = np.sqrt(((x[at] - vector)**2).sum(1))
                if len(at) > k:
                    close = distance <= np.partition(distance, k - 1)[k - 1]
                    at, distance = at[close], distance[close]
                best = np.lexsort((ids[at], distance))[:k]
                out.append(pd.DataFrame({"query_id": query, "vec_id": ids[at[best]], "score": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = (entries.groupBy("shelf", "part").cogroup(asked.groupBy("shelf", "part"))
             .applyInPandas(rank, "query_id long, vec_id long, score double"))
    order = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", order).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
