"""Hard negatives for contrastive training: similar vectors of another label, within a band below each positive.

Scores are exact whole numbers. Components of several rows are raised to zero
or above and stand side by side as fields of one wide whole number; a single
product with an anchor's component then multiplies all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.blocks import (EXACT_BITS, HELD_QUERIES, best_lists, block_count, compare_blocks, merged,
                                     whole_matrix, whole_vectors)
from transitpulse.llm.storage import stored

#: Bits of one wide number: what a double holds exactly, so that the products run as a matrix product.
WIDE_BITS = EXACT_BITS


class PackedRows:
    """Rows as wide whole numbers, ready for products with anchors whose components lie from ``low`` to ``high``.

    Both sides are raised by their smallest component, as a negative field
    would borrow from the next. A field has the bits of the largest possible
    sum, so sums never meet. What raising added is taken off in the end. A
    single field that needs more than :data:`WIDE_BITS` bits uses integers of
    any size.
    """

    def __init__(self, rows: np.ndarray, low: int, high: int):
        self.count, self.size = rows.shape
        self.low, self.low_row = low, int(rows.min(initial=0))
        largest = self.size * (high - low) * (int(rows.max(initial=0)) - self.low_row)
        self.bits = max(1, largest.bit_length())
        self.fields = max(1, WIDE_BITS // self.bits)
        self.kind, self.whole = (np.float64, np.int64) if self.bits <= WIDE_BITS else (object, object)
        rows = rows.astype(self.whole)
        groups = -(-self.count // self.fields)
        self.wide = np.zeros((groups, self.size), self.kind)
        for field in range(self.fields):  # the rows of one field are neighbours
            part = rows[field * groups:(field + 1) * groups] - self.low_row
            self.wide[:len(part)] += part.astype(self.kind) * (1 << self.bits * field)
        self.added = low * rows.sum(axis=1) - self.size * low * self.low_row

    def products(self, anchors: np.ndarray) -> np.ndarray:
        """Exact inner product of every anchor with every row."""
        anchors = anchors.astype(self.whole)
        sums = ((anchors - self.low).astype(self.kind) @ self.wide.T).astype(self.whole)
        fields = [(sums >> self.bits * field) & ((1 << self.bits) - 1) for field in range(self.fields)]
        scores = np.hstack(fields)[:, :self.count]
        scores += self.low_row * anchors.sum(axis=1)[:, None] + self.added
        return scores.astype(np.int64, copy=False)


def _scored(rows: pa.Table, asked: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray, pa.Table, np.ndarray]]:
    """Ids and labels of the rows by id, then anchors and their scores, some at a time."""
    if not rows.num_rows:
        return
    rows = rows.sort_by("vec_id")
    ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
    anchors = whole_matrix(asked["numbers"])
    packed = PackedRows(whole_matrix(rows["numbers"]), int(anchors.min(initial=0)), int(anchors.max(initial=0)))
    for start in range(0, len(anchors), HELD_QUERIES):
        part = asked.slice(start, HELD_QUERIES)
        yield ids, labels == part["anchor_label"].to_numpy()[:, None], part, packed.products(anchors[start:start + HELD_QUERIES])


def _positives(rows: pa.Table, asked: pa.Table, k: int) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows with an anchor's own label in one block."""
    for ids, alike, anchors, scores in _scored(rows, asked):
        others = ids != anchors["query_id"].to_numpy()[:, None]
        yield pa.RecordBatch.from_arrays([anchors["query_id"].combine_chunks(), best_lists(scores, alike & others, ids, k)],
                                         ["query_id", "best"])


def _negatives(rows: pa.Table, asked: pa.Table, k: int, band: tuple[int, int]) -> Iterator[pa.RecordBatch]:
    """The ``k`` best rows of other labels in one block within the band below each positive."""
    for ids, alike, anchors, scores in _scored(rows, asked):
        held = anchors["positives"].combine_chunks()
        owner, pairs = pc.list_parent_indices(held).to_numpy(), held.flatten()
        goal = -pairs.field("away").to_numpy()
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        for nth in range(place.max(initial=-1) + 1):  # the first positive of all anchors, then the second, ...
            own, positive = owner[place == nth], goal[place == nth][:, None]
            score = scores[own]
            near = ~alike[own] & (band[0] * positive <= 100 * score) & (100 * score <= band[1] * positive)
            yield pa.RecordBatch.from_arrays(
                [anchors["query_id"].combine_chunks().take(own), pairs.field("vec_id").filter(place == nth),
                 pa.array(positive.ravel()), best_lists(score, near, ids, k)], ["query_id", "positive_id", "positive_score", "best"])


def mine_hard_negatives(embeddings: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        band: tuple[int, int] = (30, 90), scale: int = 256) -> DataFrame:
    """Rows of another label that score within ``band`` percent of each of an anchor's positives.

    ``embeddings`` has ``vec_id``, ``embedding`` and an integer ``label``;
    ``anchors`` names some of its rows by ``vec_id``. A score is the inner
    product of the components as whole numbers (``floor(scale * x)``). An
    anchor's positives are its ``positives`` highest-scoring other rows of the
    same label. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``: for each
    positive the ``negatives`` highest rows in the band, all if there are
    fewer, ties to the smaller id.

    Rows without an id or label and vectors that are null or hold null or
    non-finite components take no part. Vectors of different lengths are never
    compared. Of rows that share an id, the one with the greatest label, then
    components counts. Empty tables give no rows. A score beyond 64 bits ends
    the job with an error.

    All anchors are compared with all rows, twice: for the positives, then for
    the negatives below them. Rows are dealt into blocks by id, so neither a
    frequent label nor copies of one vector crowd a task.
    """
    spark = embeddings.sparkSession
    rows = stored(whole_vectors(embeddings.filter("label is not null"), scale, "label")
                  .withColumn("label", F.col("label").cast("long")).withColumn("size", F.size("numbers")), "whole-vectors")
    blocks = block_count(rows.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    chosen = (rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
              .select(F.col("vec_id").alias("query_id"), F.col("label").alias("anchor_label"), "numbers", "size"))
    everywhere = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks).cast("long") - 1)).alias("block")
    near = compare_blocks(dealt, chosen.select("*", everywhere), ["size", "block"],
                          lambda left, right: _positives(left, right, positives), ["query_id"])
    near = near.groupBy("query_id").agg(merged("best", positives).alias("positives"))
    asked = stored(chosen.join(near, "query_id"), "anchors").select("*", everywhere)
    found = compare_blocks(dealt, asked, ["size", "block"], lambda left, right: _negatives(left, right, negatives, band),
                           ["query_id", "positive_id", "positive_score"])
    return (found.groupBy("query_id", "positive_id", "positive_score").agg(merged("best", negatives).alias("best"))
            .select("query_id", "positive_id", "positive_score", F.posexplode("best").alias("place", "b"))
            .select(F.col("query_id").alias("anchor_id"), "positive_id", (F.col("place") + 1).alias("rank"),
                    F.col("b.vec_id").alias("negative_id"), "positive_score", (-F.col("b.away")).alias("negative_score")))
