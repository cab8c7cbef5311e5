"""Exact comparison of a set of query vectors with all vectors of a table, block by block.

Vectors are whole numbers here, so that scores are exact and ties are real.
Every task compares one block of rows with a bounded share of the queries that
ask for it, and returns a short list for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.vectors import is_finite

#: Rows of a block at most, on average, and the fewest that are worth a block of their own.
BLOCK_ROWS, LEAST_ROWS = 65_536, 2048
#: Queries that one task compares with a block at most, on average.
ASKED_ROWS = 65_536
#: Queries whose scores are held in memory at once.
HELD_QUERIES = 64
#: Whole numbers of so many bits fit into a double.
EXACT_BITS = 53
#: A query's best rows: lowest ``away`` (the negative score) first, then smallest id.
BEST = "array<struct<away:long,vec_id:long>>"
BEST_LIST = pa.list_(pa.struct([("away", pa.int64()), ("vec_id", pa.int64())]))


def whole_vectors(embeddings: DataFrame, scale: int, *keep: str) -> DataFrame:
    """``vec_id``, ``keep`` and ``numbers``: the components as ``floor(scale * x)``, x in double precision.

    Vectors that are null or hold null or non-finite components are left out,
    as are rows without an id. Of rows that share an id, the one with the
    greatest ``keep`` and then ``numbers`` stays; it is found by an aggregation
    that combines before the shuffle.
    """
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("numbers")
    rows = embeddings.filter(is_finite() & F.col("vec_id").isNotNull()).select("vec_id", *keep, numbers)
    best = F.max(F.struct(*keep, "numbers")).alias("best")
    return rows.groupBy("vec_id").agg(best).select("vec_id", "best.*")


def whole_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists of whole numbers as a matrix, one row each."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def block_count(rows: int, partitions: int) -> int:
    """Blocks for ``rows`` rows: one a partition, but none too large for a task or not worth one."""
    return int(np.clip(partitions, -(-rows // BLOCK_ROWS), max(1, rows // LEAST_ROWS)))


def exact_products(queries: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner product of every query with every row.

    Goes through doubles where no sum can leave their exact range, and through
    integers of any size elsewhere.
    """
    most = int(np.abs(queries).max(initial=0)) * int(np.abs(rows).max(initial=0)) * queries.shape[1]
    kind = np.float64 if most < 1 << EXACT_BITS else object
    return (queries.astype(kind) @ rows.astype(kind).T).astype(np.int64)


def best_lists(scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray, k: int) -> pa.ListArray:
    """A short list in the form of :data:`BEST` for each row of ``scores``: its ``k`` greatest allowed ones.

    Columns are rows of the table in the order of their ``ids``, which decides ties.
    """
    if len(ids) > k:
        held = np.where(allowed, scores, np.iinfo(np.int64).min)
        allowed = allowed & (held >= np.partition(held, -k, axis=1)[:, [-k]])
    query, place = np.nonzero(allowed)
    away = -scores[query, place]
    order = np.lexsort((place, away, query))
    counts = np.bincount(query, minlength=len(scores))
    kept = order[np.arange(len(query)) - np.repeat(np.cumsum(counts) - counts, counts) < k]
    ends = np.cumsum(np.minimum(counts, k))
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.StructArray.from_arrays(
        [pa.array(away[kept]), pa.array(ids[place[kept]])], ["away", "vec_id"]))


def compare_blocks(rows: DataFrame, asked: DataFrame, keys: Sequence[str],
                   compare: Callable[[pa.Table, pa.Table], Iterator[pa.RecordBatch]], names: Sequence[str]) -> DataFrame:
    """What ``compare(rows, queries)`` yields for all rows and queries with equal ``keys``: ids or scores ``names``, then ``best``.

    ``asked`` has one row for each query and block that it asks for, with the
    query's id in ``query_id``. A block that very many queries ask for is sent
    to several tasks, each with a share of the queries.
    """
    keys = list(keys)
    shares = asked.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / ASKED_ROWS).cast("long").alias("shares"))
    rows = (rows.join(shares, keys).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.col("shares") - 1)))
            .drop("shares"))
    asked = asked.join(shares, keys).withColumn("share", F.pmod(F.xxhash64("query_id"), "shares")).drop("shares")
    asked = asked.toDF(*asked.columns)  # columns of its own, as both sides may come from one table
    kind = pa.schema([*[(name, pa.int64()) for name in names], ("best", BEST_LIST)])
    return (rows.groupBy(*keys, "share").cogroup(asked.groupBy(*keys, "share"))
            .applyInArrow(lambda left, right: pa.Table.from_batches(compare(left, right), kind),
                          ", ".join([*[f"{name} long" for name in names], f"best {BEST}"])))


def merged(best: Column | str, k: int) -> Column:
    """Aggregate: the first ``k`` entries over all short lists of a query."""
    return F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list(best)))), 1, k)
