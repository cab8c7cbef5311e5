"""Near-duplicate embeddings by an inverted multi-index.

Unit vectors are cut in two halves, each with a codebook of its own; a pair of
codewords is a cell of the product grid. A vector lies in the cell of its
nearest codewords and looks for partners in the cells around it, nearest first.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices, matrix
from transitpulse.llm.components import connected_components
from transitpulse.llm.storage import stored
from transitpulse.llm.vectors import centroids, is_usable, sample_matrix, squared_distances
from transitpulse.session import ensure_checkpoint_dir

#: Rows that one comparison of two blocks takes from either side at most, on average.
BLOCK_ROWS = 1024
#: Vectors for each cell of the grid, from which the size of the codebooks follows.
ROWS_PER_CELL = 2048
MOST_CODEWORDS = 1024


@dataclass(frozen=True)
class MultiIndex:
    """Codebooks of the two halves and how much farther than the nearest cell a search goes."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def cells(self, vector: np.ndarray) -> list[int]:
        """Cells by growing distance from ``vector`` until the reach is passed; the first is its own.

        Multi-sequence traversal: both halves' codewords are sorted by
        distance, and a heap holds the next untried pairs.
        """
        half = self.first.shape[1]
        one = ((self.first - vector[:half]) ** 2).sum(axis=1)
        two = ((self.second - vector[half:]) ** 2).sum(axis=1)
        by_one, by_two = np.argsort(one, kind="stable"), np.argsort(two, kind="stable")
        one, two = one[by_one], two[by_two]
        limit, heap, found = one[0] + two[0] + self.reach, [(one[0] + two[0], 0, 0)], []
        while heap and heap[0][0] <= limit:
            _, i, j = heapq.heappop(heap)
            found.append(int(by_one[i]) * len(two) + int(by_two[j]))
            if j + 1 < len(two):
                heapq.heappush(heap, (one[i] + two[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(one):
                heapq.heappush(heap, (one[i + 1] + two[0], i + 1, 0))
        return found


def unit(vectors: np.ndarray) -> np.ndarray:
    """The vectors at length one; scaled first, so that very large or small numbers don't overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_index(sample: np.ndarray, rows: int, threshold: float, target_recall: float, seed: int = 0) -> MultiIndex:
    """Fit the codebooks and the reach.

    The reach is learnt from the hardest links: sampled vectors turned in a
    random direction until their cosine is just ``threshold``. The share
    ``target_recall`` of them must lie in a visited cell; closer partners are
    found more often.
    """
    codewords = min(MOST_CODEWORDS, max(2, math.ceil(math.sqrt(rows / ROWS_PER_CELL))))
    half = max(1, sample.shape[1] // 2)
    first, second = centroids(sample[:, :half], codewords), centroids(sample[:, half:], codewords)
    rng = np.random.default_rng(seed)
    base = sample[rng.integers(len(sample), size=4000)]
    aside = rng.normal(size=base.shape)
    aside -= (aside * base).sum(axis=1, keepdims=True) * base
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    partner = threshold * base + math.sqrt(1 - threshold ** 2) * aside
    excess = np.zeros(len(base))
    for book, part in ((first, slice(0, half)), (second, slice(half, None))):
        distance = squared_distances(base[:, part], book)
        own = squared_distances(partner[:, part], book).argmin(axis=1)
        excess += distance[np.arange(len(base)), own] - distance.min(axis=1)
    return MultiIndex(first, second, float(np.quantile(excess, target_recall)) + 1e-9)


def _compare(homes: pa.Table, seekers: pa.Table, threshold: float) -> pa.Table:
    """Links of one block of searching vectors with one block of a cell.

    Returns the number of partners found here, copies counted, for both ends
    of a link; the vector of the cell has none for partners that it visits
    itself, as it meets those there. For every linked vector comes an edge to
    the smallest one that it reaches inside the two blocks; these edges
    connect what all pairs would.
    """
    names = ["vec_id", "links", "a", "b"]
    nothing = pa.table({n: pa.array([], pa.int64()) for n in names})
    if not homes.num_rows or not seekers.num_rows:
        return nothing
    home_ids, ids = homes["vec_id"].to_numpy(), seekers["vec_id"].to_numpy()
    close = unit(matrix(seekers["embedding"])) @ unit(matrix(homes["embedding"])).T >= threshold
    close &= ids[:, None] != home_ids
    row, column = np.nonzero(close)
    if not len(row):
        return nothing
    nodes, place = np.unique(np.concatenate([ids[row], home_ids[column]]), return_inverse=True)
    a, b = place[:len(row)], place[len(row):]
    label = np.arange(len(nodes))
    while True:  # hang each node below the smallest label next to it until nothing moves
        low = np.minimum(label[a], label[b])
        moved = label.copy()
        np.minimum.at(moved, a, low)
        np.minimum.at(moved, b, low)
        moved = moved[moved]
        if (moved == label).all():
            break
        label = moved
    cells = homes["cells"].combine_chunks()
    visited = pc.list_parent_indices(cells).to_numpy() << 32 | cells.flatten().to_numpy()
    one_way = ~np.isin(column << 32 | seekers["home"].to_numpy()[row], visited)
    counts = (np.bincount(a, homes["copies"].to_numpy()[column], len(nodes))
              + np.bincount(b[one_way], seekers["copies"].to_numpy()[row[one_way]], len(nodes))).astype(np.int64)
    return pa.table([nodes, counts, nodes, nodes[label]], names)


def _links(vectors: DataFrame, rows: int, threshold: float, target_recall: float) -> DataFrame:
    """What :func:`_compare` finds for all ``rows`` vectors, which are distinct within a label and have one length."""
    index = fit_index(unit(sample_matrix(vectors, rows)), rows, threshold, target_recall)

    def visit(batch: pa.RecordBatch) -> pa.RecordBatch:
        cells = [index.cells(v) for v in unit(matrix(batch.column(1)))] if batch.num_rows else []
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(cells, pa.list_(pa.int32()))],
                                          ["vec_id", "embedding", "label", "copies", "cells"])

    visits = map_slices(vectors.select("vec_id", F.col("embedding").cast("array<double>").alias("embedding"), "label", "copies"),
                        "vec_id long, embedding array<double>, label string, copies long, cells array<int>", visit).checkpoint()
    homes = visits.withColumn("cell", F.get("cells", F.lit(0)))
    blocks = homes.groupBy("label", "cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    own_block = F.pmod(F.xxhash64("vec_id"), F.col("blocks"))
    every_block = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1))
    keys = ["label", "cell", "home_block", "seek_block"]
    homes = (homes.join(blocks, ["label", "cell"])
             .select("vec_id", "embedding", "copies", "cells", "label", "cell", own_block.alias("home_block"),
                     every_block.alias("seek_block")))
    seekers = (visits.select("vec_id", "embedding", "copies", "label", F.get("cells", F.lit(0)).alias("home"),
                             F.explode("cells").alias("cell")).join(blocks, ["label", "cell"])
               .select("vec_id", "embedding", "copies", "home", "label", "cell", every_block.alias("home_block"),
                       own_block.alias("seek_block")))
    seekers = seekers.toDF(*seekers.columns)  # columns of its own, as both sides come from one table
    return (homes.groupBy(*keys).cogroup(seekers.groupBy(*keys))
            .applyInArrow(lambda left, right: _compare(left, right, threshold), "vec_id long, links long, a long, b long"))


def near_duplicates(embeddings: DataFrame, threshold: float = 0.93, target_recall: float = 0.99) -> DataFrame:
    """Link vectors of one label at cosine ``threshold`` or more and group what is linked.

    Reads ``vec_id`` (unique), ``embedding`` and ``label``. Returns ``vec_id``,
    ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable, itself included) and ``kept`` (it names its group),
    one row per input row. Vectors with a null label, and vectors that are
    null, zero or not finite, link with nothing. Vectors of different lengths
    never link; each length has an index of its own. Links are verified in
    double precision, so none is wrong; at least the share ``target_recall``
    of them is expected to be found, each for both of its ends.

    Equal vectors of a label are compared as one and counted as many. Cells
    with many vectors are cut into blocks, and blocks are compared two by two;
    each comparison returns one count and one edge per vector, never the
    pairs.
    """
    ensure_checkpoint_dir(embeddings.sparkSession)
    usable = is_usable() & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    # Two 64-bit hashes stand for a vector, so that copies are matched without sending vectors again.
    hashes = {f"hash_{seed}": F.when(usable, F.xxhash64(F.lit(seed), "embedding")) for seed in (1, 2)}
    keys = ["label", *hashes]
    rows = embeddings.select("vec_id", "embedding", F.col("label").cast("string").alias("label")).withColumns(hashes)
    distinct = stored(rows.filter("hash_1 is not null").groupBy(*keys).agg(
        F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("embedding")),
        "distinct-vectors")
    sizes = distinct.groupBy(F.size("embedding").alias("size")).count().orderBy("size").collect()
    parts = [_links(distinct.filter(F.size("embedding") == own["size"]), own["count"], threshold, target_recall) for own in sizes]
    nothing = embeddings.sparkSession.createDataFrame([], "vec_id long, links long, a long, b long")
    found = reduce(DataFrame.unionByName, parts, nothing).checkpoint()
    links = found.groupBy("vec_id").agg(F.sum("links").alias("found_links"))
    groups = connected_components(found.select("a", "b")).withColumnRenamed("node", "vec_id")
    known = (distinct.join(links, "vec_id", "left").join(groups, "vec_id", "left")
             .select(*keys, (F.coalesce("found_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "vec_id").alias("component_id")))
    return (rows.select("vec_id", *keys).join(known, keys, "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))
