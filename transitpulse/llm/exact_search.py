"""Exact nearest vectors by largest inner product, over a pivot-distance index.

Every vector is keyed by its nearest pivot and its distance to it, which cuts
the space into rings around pivots. The triangle inequality tells how near a
ring can come to a query. A query first reads the rings that may hold its
nearest rows, and then only those that its results so far don't rule out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices
from transitpulse.llm.blocks import (HELD_QUERIES, best_lists, block_count, compare_blocks, exact_products, merged,
                                     whole_matrix, whole_vectors)
from transitpulse.llm.storage import stored
from transitpulse.llm.vectors import centroids, sample_matrix, squared_distances

#: Rings around each pivot, and rows for each ring, from which the number of pivots follows.
RINGS, RING_ROWS = 8, 2048
#: Bound of what every task holds: distances to 2,048 pivots and 16,384 rings.
MOST_PIVOTS = 2048
#: Rows that a query looks at before its results bound the rest of the search.
FIRST_ROWS = 4096
#: Distances come from rounded squares; rings that miss the bound by less, as a share of the longest vector, are read.
SLACK = 1e-6


@dataclass(frozen=True)
class PivotIndex:
    """Pivots, and the distances at which the rings around each begin.

    Vectors get one more number that brings them all to length ``radius``;
    queries get a zero there. Then the nearest vector is the one with the
    largest inner product, and distances obey the triangle inequality.
    """

    pivots: np.ndarray
    edges: np.ndarray
    radius: float

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.radius ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]])

    def keys(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ring of each vector, numbered over all pivots, and its distance to the ring's pivot."""
        distance = np.sqrt(squared_distances(self.lifted(vectors), self.pivots))
        pivot = distance.argmin(axis=1)
        own = distance[np.arange(len(vectors)), pivot]
        return pivot * RINGS + (own[:, None] >= self.edges[pivot]).sum(axis=1), own


def fit_pivots(sample: np.ndarray, rows: int, radius: float) -> PivotIndex:
    """Pivots by k-means on a sample; rings hold equal shares of a pivot's sampled vectors."""
    count = int(np.clip(rows // (RINGS * RING_ROWS), 1, min(MOST_PIVOTS, len(sample))))
    index = PivotIndex(np.zeros((0, 0)), np.zeros((0, 0)), radius)
    points = index.lifted(sample)
    pivots = centroids(points, count)
    distance = np.sqrt(squared_distances(points, pivots))
    pivot, own = distance.argmin(axis=1), distance.min(axis=1)
    shares = np.arange(1, RINGS) / RINGS
    edges = [np.quantile(own[pivot == p] if (pivot == p).any() else own, shares) for p in range(len(pivots))]
    return PivotIndex(pivots, np.array(edges), radius)


@dataclass(frozen=True)
class Rings:
    """What the index holds: number, rows and distance range of every ring with rows."""

    index: PivotIndex
    ring: np.ndarray
    rows: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def order(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all rings from the nearest possible on, for each query, and how near each can come."""
        flat = np.hstack([queries, np.zeros((len(queries), 1))])
        away = np.sqrt(squared_distances(flat, self.index.pivots))[:, self.ring // RINGS]
        gap = np.maximum(np.maximum(away - self.high, self.low - away), 0)
        order = np.lexsort((away, gap), axis=-1)
        return order, np.take_along_axis(gap, order, 1)

    def first(self, queries: np.ndarray, k: int) -> list[np.ndarray]:
        """The nearest rings of each query that together hold enough rows for a good bound."""
        order, _ = self.order(queries)
        return [row[:n] for row, n in zip(order, self._first_count(order, k))]

    def _first_count(self, order: np.ndarray, k: int) -> np.ndarray:
        before = np.cumsum(self.rows[order], axis=1) - self.rows[order]
        return (before < max(FIRST_ROWS, k + 1)).sum(axis=1)

    def open(self, queries: np.ndarray, lowest: np.ndarray, k: int) -> list[np.ndarray]:
        """Further rings of each query that may hold a row scoring at least ``lowest``."""
        order, gap = self.order(queries)
        square = (queries ** 2).sum(axis=1) + self.index.radius ** 2 - 2 * lowest
        reach = np.sqrt(np.maximum(square, 0)) + SLACK * (self.index.radius + np.sqrt((queries ** 2).sum(axis=1)))
        return [row[n:][near[n:] <= limit] for row, near, n, limit in zip(order, gap, self._first_count(order, k), reach)]


def _nearest(rows: pa.Table, asked: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of one block for each query."""
    rows = rows.sort_by("vec_id")
    ids, numbers, queries = rows["vec_id"].to_numpy(), whole_matrix(rows["numbers"]), whole_matrix(asked["numbers"])
    for start in range(0, len(queries) if len(ids) else 0, HELD_QUERIES):
        own = asked["query_id"].slice(start, HELD_QUERIES)
        scores = exact_products(queries[start:start + HELD_QUERIES], numbers)
        yield pa.RecordBatch.from_arrays([own.combine_chunks(), best_lists(scores, ids != own.to_numpy()[:, None], ids, k)],
                                         ["query_id", "best"])


def _search(rows: DataFrame, asked: DataFrame, count: int, radius: float, k: int) -> DataFrame:
    """``query_id`` and its short list, over vectors of one length."""
    spark = rows.sparkSession
    index = fit_pivots(sample_matrix(rows.select("vec_id", F.col("numbers").alias("embedding")), count), count, radius)

    def key(batch: pa.RecordBatch) -> pa.RecordBatch:
        ring, distance = index.keys(whole_matrix(batch.column(1)).astype(float)) if batch.num_rows else ([], [])
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(ring, pa.int32()), pa.array(distance, pa.float64())],
                                          ["vec_id", "numbers", "ring", "distance"])

    keyed = stored(map_slices(rows.select("vec_id", "numbers"), "vec_id long, numbers array<long>, ring int, distance double",
                              key, 4096), "pivot-index")
    held = sorted(map(tuple, keyed.groupBy("ring").agg(F.count(F.lit(1)), F.min("distance"), F.max("distance")).collect()))
    rings = Rings(index, *map(np.array, zip(*held)))
    block_rows = count / block_count(count, int(spark.conf.get("spark.sql.shuffle.partitions")))
    parts = spark.createDataFrame([(ring, math.ceil(n / block_rows)) for ring, n, *_ in held], "ring int, parts long")
    blocks = keyed.join(parts, "ring").select("vec_id", "numbers", "ring", F.pmod(F.xxhash64("vec_id"), "parts").alias("part"))

    def visit(questions: DataFrame, choose) -> DataFrame:
        """The blocks' best rows for each query; ``choose`` names the rings that it reads."""
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            places = choose(whole_matrix(batch.column(1)).astype(float), batch.column(2)) if batch.num_rows else []
            return pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([rings.ring[p] for p in places],
                                                                                          pa.list_(pa.int32()))],
                                              ["query_id", "numbers", "rings"])
        visits = (map_slices(questions, "query_id long, numbers array<long>, rings array<int>", run)
                  .select("query_id", "numbers", F.explode("rings").alias("ring")).join(parts, "ring")
                  .select("query_id", "numbers", "ring", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
        return compare_blocks(blocks, visits, ["ring", "part"], lambda left, right: _nearest(left, right, k), ["query_id"])

    questions = asked.select(F.col("vec_id").alias("query_id"), "numbers")
    first = visit(questions.withColumn("lowest", F.lit(None).cast("double")), lambda queries, _: rings.first(queries, k))
    first = stored(first.groupBy("query_id").agg(merged("best", k).alias("best")), "first-results")
    lowest = F.when(F.size("best") == k, -F.element_at("best", -1)["away"]).otherwise(F.lit(float("-inf"))).cast("double")
    rest = visit(questions.join(first.select("query_id", lowest.alias("lowest")), "query_id"),
                 lambda queries, low: rings.open(queries, low.to_numpy(zero_copy_only=False), k))
    return first.unionByName(rest).groupBy("query_id").agg(merged("best", k).alias("best"))


def exact_top_k(embeddings: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the largest inner product with each of ``queries``, none missed.

    Both have ``vec_id`` and ``embedding``; components count as whole numbers
    (``floor(scale * x)``). Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``, ties to the smaller id. A query never finds its own id, and
    gets all other rows if they are fewer than ``k``.

    Rows without an id and vectors that are null or hold null or non-finite
    components take no part, on either side. Vectors of different lengths are
    never compared; each length has an index of its own. Of rows that share an
    id, the one with the greatest components counts. Empty tables give no
    rows. A score beyond 64 bits ends the job with an error.

    The pivots are fitted on a sample of at most 20,000 vectors, which affects
    speed only. Where vectors have no clusters, few rings can be ruled out and
    all queries are compared with nearly all rows, in blocks.
    """
    rows = stored(whole_vectors(embeddings, scale).withColumn("size", F.size("numbers")), "whole-vectors")
    asked = stored(whole_vectors(queries, scale).withColumn("size", F.size("numbers")), "whole-queries")
    length = F.sqrt(F.aggregate("numbers", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    sizes = rows.groupBy("size").agg(F.count(F.lit(1)).alias("rows"), F.max(length).alias("radius")).orderBy("size").collect()
    found = [_search(rows.filter(F.col("size") == own["size"]), asked.filter(F.col("size") == own["size"]), own["rows"],
                     own["radius"], k) for own in sizes if own["size"]]
    if not found:
        return embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    return (reduce(DataFrame.unionByName, found).select("query_id", F.posexplode("best").alias("place", "b"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.away")).alias("score")))
