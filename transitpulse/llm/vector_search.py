"""Nearest neighbours by largest inner product, over balanced posting lists.

The centroids of all lists and a graph between them fit in memory and are sent
to every task; the vectors lie in the lists, spread over the cluster. Vectors
near a border are in several lists, so a query needs to read few of them.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices, matrix
from transitpulse.llm.vectors import centroids, is_usable, sample_matrix, squared_distances
from transitpulse.session import ensure_checkpoint_dir

#: Vectors for each posting list, from which the number of lists follows.
LIST_ROWS = 500
#: Bound of the graph that every task holds: 4,096 centroids of 1,000 numbers are 33 MB.
MOST_LISTS = 4096
#: A vector joins other lists whose centroid is at most this many times as far as the nearest one.
BORDER_RATIO, MOST_COPIES = 1.05, 4
NEIGHBOURS = 16
#: Rows of a list that one task compares with a batch of queries, on average.
BLOCK_ROWS = 4096
BALANCE = 0.5


@dataclass(frozen=True)
class ListIndex:
    """Centroids, their neighbours in the graph, and how far a query looks.

    Vectors get one more number that brings them all to length ``radius``;
    queries get a zero there. Then the nearest vector is the one with the
    largest inner product, whatever the lengths.
    """

    centres: np.ndarray
    graph: np.ndarray
    radius: float
    ratio: float = 1.0

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.radius ** 2 - (vectors ** 2).sum(axis=1), 0))
        return np.hstack([vectors, rest[:, None]]) / self.radius

    def flat(self, queries: np.ndarray) -> np.ndarray:
        """Queries at the length of the lifted vectors; their length doesn't change the order of results."""
        return np.hstack([queries / np.linalg.norm(queries, axis=1, keepdims=True), np.zeros((len(queries), 1))])

    def nearest(self, points: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """About the ``width`` nearest centroids of each point by best-first search in the graph, and distances.

        Every point keeps its best candidates; in each step it looks at the
        neighbours of the nearest one not yet expanded, until none is left.
        """
        width = min(width, len(self.centres))
        rows = np.arange(len(points))
        starts = np.linspace(0, len(self.centres) - 1, min(width, len(self.centres))).astype(int)
        ids = np.tile(starts, (len(points), 1))
        distance = squared_distances(points, self.centres[starts])
        done = np.zeros(ids.shape, bool)
        while not done.all():
            pick = np.where(done, np.inf, distance).argmin(axis=1)
            open_ = ~done[rows, pick]
            done[rows, pick] = True
            new = self.graph[ids[rows, pick]]
            away = ((points[:, None] - self.centres[new]) ** 2).sum(axis=2)
            seen = (new[:, :, None] == ids[:, None]).any(axis=2) | ~open_[:, None]
            all_ids, all_away = np.hstack([ids, new]), np.hstack([distance, np.where(seen, np.inf, away)])
            best = np.argsort(all_away, axis=1, kind="stable")[:, :width]
            ids, distance = np.take_along_axis(all_ids, best, 1), np.take_along_axis(all_away, best, 1)
            done = np.take_along_axis(np.hstack([done, np.zeros(new.shape, bool)]), best, 1)
        return ids, np.sqrt(distance)

    def homes(self, vectors: np.ndarray) -> list[np.ndarray]:
        """Lists that hold each vector: the nearest, and others about as near."""
        ids, away = self.nearest(self.lifted(vectors), 2 * MOST_COPIES)
        near = away[:, :MOST_COPIES] <= BORDER_RATIO * away[:, :1]
        return [row[ok] for row, ok in zip(ids[:, :MOST_COPIES], near)]

    def visits(self, queries: np.ndarray, sizes: np.ndarray, least: int) -> list[np.ndarray]:
        """Lists that each query reads: those within ``ratio`` times the distance of the nearest.

        Where these hold fewer than ``least`` vectors by ``sizes``, it reads on.
        """
        width = 32
        while True:
            ids, away = self.nearest(self.flat(queries), width)
            near = (away <= self.ratio * away[:, :1]) | (np.cumsum(sizes[ids], axis=1) - sizes[ids] < least)
            if width >= len(self.centres) or not near[:, -1].any():
                return [row[ok] for row, ok in zip(ids, near)]
            width *= 2


def fit_lists(sample: np.ndarray, rows: int, radius: float, k: int, target_recall: float) -> ListIndex:
    """Fit centroids on a sample and learn how far queries must look.

    The share of a query's ``k`` nearest rows that the sample holds are its
    nearest sample rows. The ratio is the smallest at which the lists within
    it hold the share ``target_recall`` of those, over sampled queries.
    """
    k = max(1, round(k * len(sample) / max(1, rows)))
    count = int(np.clip(rows // LIST_ROWS, 1, min(MOST_LISTS, len(sample))))
    index = ListIndex(np.zeros((0, 0)), np.zeros((0, 0), int), radius)
    points = index.lifted(sample)
    centres = centroids(points, count, BALANCE)
    graph = np.argsort(squared_distances(centres, centres), axis=1, kind="stable")[:, 1:NEIGHBOURS + 1]
    # A ring through all centroids keeps the graph connected; no centroid is listed twice, only itself may be.
    own = np.arange(len(centres))
    ring = np.roll(own, -1)
    ring = np.where((graph == ring[:, None]).any(axis=1), own, ring)
    index = ListIndex(centres, np.hstack([graph, ring[:, None]]), radius)
    queries = sample[:: max(1, len(sample) // 500)]
    flat = index.flat(queries)
    near = np.argsort(-queries @ sample.T, axis=1, kind="stable")[:, 1:k + 1]
    distance = np.sqrt(squared_distances(flat, centres))
    homes = index.homes(sample)
    needed = [min(distance[q, homes[v]]) / distance[q].min() for q, row in enumerate(near) for v in row]
    ratio = np.quantile(needed, target_recall) if needed else 1.0
    return ListIndex(centres, index.graph, radius, float(max(1.0, ratio)) + 1e-9)


def _best(rows: pa.Table, queries: pa.Table, k: int) -> pa.Table:
    """One row for each query with its ``k`` nearest ``rows`` in one block of one list."""
    query_ids, best = [], []
    if rows.num_rows and queries.num_rows:
        rows = rows.sort_by("vec_id")
        vectors, ids = matrix(rows["embedding"]), rows["vec_id"].to_numpy()
        for part in range(0, queries.num_rows, 256):
            asked = queries.slice(part, 256)
            points = matrix(asked["embedding"])
            rough = points @ vectors.T
            for q, query_id in enumerate(asked["vec_id"].to_pylist()):
                line = np.where(ids == query_id, -np.inf, rough[q])
                least = np.partition(line, -k)[-k] if len(line) > k else line.min()
                # A matrix product may differ in the last bits between equal vectors; those near the cut are summed anew.
                near = np.flatnonzero((line >= least - 1e-9 * (1 + abs(least) if np.isfinite(least) else 1)) & (ids != query_id))
                exact = (vectors[near] * points[q]).sum(axis=1)
                first = np.argsort(-exact, kind="stable")[:k]
                query_ids.append(query_id)
                best.append([{"away": -s, "vec_id": i} for s, i in zip(exact[first].tolist(), ids[near[first]].tolist())])
    kind = pa.list_(pa.struct([("away", pa.float64()), ("vec_id", pa.int64())]))
    return pa.table({"query_id": pa.array(query_ids, pa.int64()), "best": pa.array(best, kind)})


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20, target_recall: float = 0.97) -> DataFrame:
    """The ``k`` rows of ``embeddings`` with the largest inner product with each of ``queries``.

    Both have ``vec_id`` (unique) and ``embedding``. Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score`` (inner product in double
    precision), ties to the smaller id; a query never finds its own id. Null,
    zero and non-finite vectors take no part. Vectors of different lengths are
    never compared; each length has an index of its own. Every query gets
    ``k`` rows, or all others if there are fewer.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    plain = lambda df: df.filter(is_usable() & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"))
    usable, asked = plain(embeddings), plain(queries)
    length = F.sqrt(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x))
    sizes = (usable.groupBy(F.size("embedding").alias("size"))
             .agg(F.count(F.lit(1)).alias("rows"), F.max(length).alias("radius")).orderBy("size").collect())
    of_size = lambda df, own: df.filter(F.size("embedding") == own["size"])
    nothing = embeddings.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    return reduce(DataFrame.unionByName, [_nearest_of_one_length(of_size(usable, own), of_size(asked, own), own["rows"], own["radius"],
                                                                 k, target_recall) for own in sizes] or [nothing])


def _nearest_of_one_length(usable: DataFrame, asked: DataFrame, rows: int, radius: float, k: int, target_recall: float) -> DataFrame:
    """:func:`nearest_neighbours` over ``rows`` usable vectors of one length, the longest of norm ``radius``."""
    result = "query_id long, best array<struct<away:double,vec_id:long>>"
    index = fit_lists(sample_matrix(usable, rows), rows, radius, k, target_recall)

    def listed(df: DataFrame, choose) -> DataFrame:
        def run(batch: pa.RecordBatch) -> pa.RecordBatch:
            lists = choose(matrix(batch.column(1))) if batch.num_rows else []
            return pa.RecordBatch.from_arrays([*batch.columns, pa.array(lists, pa.list_(pa.int32()))],
                                              ["vec_id", "embedding", "lists"])
        return map_slices(df, "vec_id long, embedding array<double>, lists array<int>", run).select(
            "vec_id", "embedding", F.posexplode("lists").alias("place", "list"))

    members = listed(usable, index.homes).checkpoint()
    sizes = np.zeros(len(index.centres), np.int64)  # each vector counted in its nearest list only
    for row in members.filter("place = 0").groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]
    visits = listed(asked, lambda queries: index.visits(queries, sizes, k + 1)).checkpoint()
    blocks = members.groupBy("list").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("long").alias("blocks"))
    members = members.join(blocks, "list").select("vec_id", "embedding", "list",
                                                  F.pmod(F.xxhash64("vec_id"), F.col("blocks")).alias("block"))
    visits = visits.join(blocks, "list").select("vec_id", "embedding", "list",
                                                F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"))
    visits = visits.toDF(*visits.columns)
    found = (members.groupBy("list", "block").cogroup(visits.groupBy("list", "block"))
             .applyInArrow(lambda left, right: _best(left, right, k), result))
    # A query has one short list for each block that it reads. A vector is in a few lists at most, so after
    # sorting by distance, then id, that many times k entries hold the first k vectors.
    nearest = F.slice(F.array_sort(F.flatten(F.collect_list("best"))), 1, k * MOST_COPIES)
    merged = found.groupBy("query_id").agg(F.slice(F.array_distinct(nearest), 1, k).alias("best"))
    return (merged.select("query_id", F.posexplode("best").alias("place", "b"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "b.vec_id", (-F.col("b.away")).alias("score")))
