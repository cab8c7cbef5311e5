"""The stop network as observed in the trip feed, and iterative graph jobs over it.

Edges come from consecutive stops of one trip in one snapshot. The graph
jobs iterate joins and aggregations until nothing changes; every iteration's
state is checkpointed to the shared checkpoint folder, so lineage stays short
and a lost executor recomputes one step, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitpulse.functions.timeparts import exact_seconds_between
from transitpulse.session import ensure_checkpoint_dir


def stop_adjacency(dedup: DataFrame) -> DataFrame:
    """Observed (from stop, to stop) pairs: count and mean running time in seconds.

    A pair is two rows of the same trip and header time whose stop sequence
    differs by one; every such pair counts, so two rows at one position pair
    with each row at the next. The rows are shuffled once by (trip, header
    time), or not at all if they were deduplicated in that partitioning. Within it, rows are gathered per position (a handful at most), each
    position meets the next with ``lead``, and the two small row lists are
    crossed. This is the self-join's result with one shuffle instead of two,
    and every group is one trip in one snapshot, whatever the data size.
    """
    rows = (dedup.filter(F.col("trip_id").isNotNull() & F.col("stop_id").isNotNull()
                         & (F.col("stop_sequence") > 0))
            .select("trip_id", "ingestion_ts", "stop_sequence",
                    F.struct("stop_id", "arrival_time", "departure_time").alias("r"))
            .repartition("trip_id", "ingestion_ts"))
    at_position = rows.groupBy("trip_id", "ingestion_ts", "stop_sequence").agg(F.collect_list("r").alias("rs"))
    w = Window.partitionBy("trip_id", "ingestion_ts").orderBy("stop_sequence")
    steps = (at_position.select("stop_sequence", "rs",
                                F.lead("stop_sequence").over(w).alias("next_sequence"),
                                F.lead("rs").over(w).alias("next_rs"))
             .filter(F.col("next_sequence") == F.col("stop_sequence") + 1))
    pairs = (steps.select(F.explode("rs").alias("a"), "next_rs")
             .select("a", F.explode("next_rs").alias("b")))
    dep, arr = F.col("a.departure_time"), F.col("b.arrival_time")
    travel = F.when(dep.isNotNull() & arr.isNotNull(), exact_seconds_between(arr, dep))
    return (pairs.groupBy(F.col("a.stop_id").alias("from_stop_id"), F.col("b.stop_id").alias("to_stop_id"))
            .agg(F.count(F.lit(1)).alias("observations"), F.avg(travel).alias("mean_travel_s"))
            .orderBy("from_stop_id", "to_stop_id"))


def _materialise(df: DataFrame) -> DataFrame:
    return df.checkpoint(eager=True)


def stop_network_components(spark: SparkSession, adjacency: DataFrame) -> DataFrame:
    """Connected components of the undirected stop graph, labelled by their smallest stop id.

    Min-label propagation with pointer jumping: each round a vertex takes the
    smallest label among itself and its neighbours, then the label of its
    label. The number of rounds grows with the logarithm of the diameter in
    practice, and each round is two joins and one aggregate.
    """
    ensure_checkpoint_dir(spark)
    # The network is small next to the trip rows that it comes from, so these are read for it once.
    pairs = _materialise(adjacency.select(F.col("from_stop_id").alias("u"), F.col("to_stop_id").alias("v")))
    edges = _materialise(pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
                         .filter(F.col("u") != F.col("v")).distinct())
    labels = _materialise(pairs.select(F.col("u").alias("v")).union(pairs.select("v")).distinct()
                          .withColumn("label", F.col("v")))
    while True:
        offered = edges.join(labels.withColumnRenamed("v", "u"), "u").select("v", "label")
        lowest = labels.unionByName(offered).groupBy("v").agg(F.min("label").alias("label"))
        parent = lowest.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        jumped = (lowest.join(parent, "label", "left")
                  .select("v", F.least("label", F.coalesce("grand", "label")).alias("label")))
        jumped = _materialise(jumped)
        changed = (jumped.join(labels.withColumnRenamed("label", "old"), "v")
                   .filter(F.col("label") != F.col("old")).limit(1).count())
        labels = jumped
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("v").alias("stop_id"), F.col("label").alias("component"), "component_size")
            .orderBy("stop_id"))


def busiest_stop(t: DataFrame) -> DataFrame:
    """One row: the non-NULL stop with the most trip rows, ties to the smallest id."""
    return (t.filter(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(F.count(F.lit(1)).alias("n"))
            .orderBy(F.desc("n"), F.asc("stop_id")).limit(1).select("stop_id"))


def fastest_travel_times(spark: SparkSession, adjacency: DataFrame, source: DataFrame) -> DataFrame:
    """Least total running time and fewest hops among least-time paths from ``source``.

    Frontier-based Bellman-Ford: each round relaxes only the edges leaving
    stops whose distance improved in the previous round, and keeps per stop
    the lexicographic minimum of (travel seconds, hops). ``source`` is a
    one-row DataFrame with ``stop_id``; it is always in the result.
    """
    ensure_checkpoint_dir(spark)
    edges = _materialise(adjacency.filter(F.col("mean_travel_s").isNotNull() & (F.col("mean_travel_s") > 0))
                         .select(F.col("from_stop_id").alias("stop_id"), F.col("to_stop_id").alias("to"),
                                 F.col("mean_travel_s").alias("w")))
    best = _materialise(source.select("stop_id", F.lit(0.0).alias("travel_s"), F.lit(0).alias("hops")))
    frontier = best
    while True:
        offered = (frontier.join(edges, "stop_id")
                   .select(F.col("to").alias("stop_id"), (F.col("travel_s") + F.col("w")).alias("travel_s"),
                           (F.col("hops") + 1).alias("hops"))
                   .groupBy("stop_id").agg(F.min(F.struct("travel_s", "hops")).alias("o")))
        old = best.select("stop_id", F.struct("travel_s", "hops").alias("b"))
        improved = _materialise(
            offered.join(old, "stop_id", "left")
            .filter(F.col("b").isNull() | (F.col("o") < F.col("b")))
            .select("stop_id", F.col("o.travel_s").alias("travel_s"), F.col("o.hops").alias("hops")))
        if improved.limit(1).count() == 0:
            break
        best = _materialise(best.join(improved.select("stop_id"), "stop_id", "left_anti")
                            .unionByName(improved))
        frontier = improved
    return best.select("stop_id", "travel_s", F.col("hops").cast("int").alias("hops")).orderBy("stop_id")
