"""Arrival-delay prediction from route, stop, position and time of day.

Delays are strongly right-skewed (a median near one minute, a long tail and
rare day-long outliers), and the error measure is the mean absolute error,
which the conditional median minimises. The Spark ML pipeline therefore
fits a random forest to the signed logarithm of the delay,
``sign(d) * log(1 + |d|)``, and maps predictions back with the inverse in
a final ``SQLTransformer`` stage: averaging in log space lands near the
median instead of being pulled by the tail. The fitted pipeline is saved
and scored on the test period. It is compared with a per-route baseline: the
mean training delay of the row's route (the NULL route being its own group,
an unseen route falling back to the overall training mean).
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import SQLTransformer, StringIndexer, TargetEncoder, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.functions.measures import DELAY
from transitpulse.functions.timeparts import hour_of, instant, iso_weekday_of
from transitpulse.session import ensure_checkpoint_dir

CATEGORICAL = ("route_id", "stop_id")
NUMERIC = ("stop_sequence", "hour", "weekday")
LABEL = "label"
TARGET = "signed_log_delay"
#: Rows of a combination of features.
WEIGHT = "n_rows"
#: Rows of the overall mean that a route's or stop's own mean is mixed with.
SMOOTHING = 20.0


def feature_rows(t: DataFrame, tz: str = "UTC") -> DataFrame:
    """Rows with a delay and an arrival time, with the permitted features and the label."""
    return (t.filter(F.col(DELAY).isNotNull() & F.col("arrival_time").isNotNull())
            .select("ingestion_ts",
                    F.coalesce(F.col("route_id"), F.lit("<none>")).alias("route_key"),
                    "route_id",
                    F.coalesce(F.col("stop_id"), F.lit("<none>")).alias("stop_key"),
                    F.coalesce(F.col("stop_sequence"), F.lit(0)).cast("double").alias("stop_sequence"),
                    hour_of("arrival_time", tz).cast("double").alias("hour"),
                    iso_weekday_of("arrival_time", tz).cast("double").alias("weekday"),
                    F.col(DELAY).cast("double").alias(LABEL),
                    (F.signum(DELAY) * F.log1p(F.abs(DELAY))).alias(TARGET)))


def build_pipeline(num_trees: int = 30, max_depth: int = 10, seed: int = 42) -> Pipeline:
    """Route and stop as mean targets, an assembler, a forest on the signed log, and the inverse map.

    A route or stop is a number learnt from its training rows, so any number
    of them fits; those with few rows lean towards the overall mean.
    """
    indexers = [StringIndexer(inputCol=f"{c}_key", outputCol=f"{c}_idx", handleInvalid="keep")
                for c in ("route", "stop")]
    means = TargetEncoder(inputCols=["route_idx", "stop_idx"], outputCols=["route_mean_target", "stop_mean_target"],
                          labelCol=TARGET, targetType="continuous", handleInvalid="keep", smoothing=SMOOTHING)
    # The encoder's outputs are still marked as categories; sums are plain numbers.
    levels = SQLTransformer(statement="SELECT *, route_mean_target + 0D AS route_level, stop_mean_target + 0D AS stop_level "
                                      "FROM __THIS__")
    assembler = VectorAssembler(inputCols=["route_level", "stop_level", *NUMERIC], outputCol="features")
    forest = RandomForestRegressor(featuresCol="features", labelCol=TARGET, predictionCol="log_prediction",
                                   numTrees=num_trees, maxDepth=max_depth, maxBins=128, seed=seed)
    back = SQLTransformer(statement="SELECT *, signum(log_prediction) * expm1(abs(log_prediction)) "
                                    "AS prediction FROM __THIS__")
    return Pipeline(stages=[*indexers, means, levels, assembler, forest, back])


def feature_combinations(rows: DataFrame) -> DataFrame:
    """Every combination of features in ``rows`` once: number of rows, mean target and sum of delays.

    They are stored in one part for each core, as every part of a forest's input sends counts for all its nodes.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    return (rows.groupBy("route_id", "route_key", "stop_key", *NUMERIC)
            .agg(F.count(F.lit(1)).cast("double").alias(WEIGHT), F.avg(TARGET).alias(TARGET), F.sum(LABEL).alias("delay_sum"))
            .repartition(spark.sparkContext.defaultParallelism).checkpoint())


def fit_combinations(combinations: DataFrame, pipeline: Pipeline) -> PipelineModel:
    """Fit the ``pipeline`` of :func:`build_pipeline` to weighted combinations of features.

    The encoder takes no weights. It is therefore given the finished mean of
    each route and stop, and the overall mean for those not seen in training.
    """
    *indexers, means, levels, assembler, forest, back = pipeline.getStages()
    weighted = F.sum(F.col(TARGET) * F.col(WEIGHT))
    overall = combinations.agg(weighted / F.sum(WEIGHT)).first()[0]
    fitted = []
    for indexer in indexers:
        key, index = indexer.getInputCol(), indexer.getOutputCol()
        known = combinations.groupBy(key).agg(
            ((weighted + SMOOTHING * overall) / (F.sum(WEIGHT) + SMOOTHING)).alias(TARGET)).checkpoint()
        indexed = indexer.fit(known)
        unseen = known.sparkSession.range(1).select(F.lit(float(len(indexed.labels))).alias(index), F.lit(overall).alias(TARGET))
        encoder = means.copy({means.inputCols: [index], means.outputCols: [index.replace("_idx", "_mean_target")],
                              means.smoothing: 0.0})
        fitted += [indexed, encoder.fit(indexed.transform(known).select(index, TARGET).unionByName(unseen))]
    prepared = PipelineModel([*fitted, levels, assembler])
    return PipelineModel([*prepared.stages, forest.copy({forest.weightCol: WEIGHT}).fit(prepared.transform(combinations)), back])


def route_baseline(combinations: DataFrame, test: DataFrame, overall: float | None) -> DataFrame:
    """Test rows with ``baseline``: the route's mean delay in the training ``combinations``, else the ``overall`` one."""
    means = combinations.groupBy("route_id").agg((F.sum("delay_sum") / F.sum(WEIGHT)).alias("route_mean"))
    joined = test.join(means, test.route_id.eqNullSafe(means.route_id), "left").drop(means.route_id)
    return joined.withColumn("baseline", F.coalesce(F.col("route_mean"), F.lit(overall).cast("double")))


def evaluate_delay_model(t: DataFrame, split_at: dt.datetime | str, model_path: str,
                         pipeline: Pipeline | None = None) -> DataFrame:
    """Fit on rows ingested before ``split_at``, save the model, score the rest; one summary row.

    A ``pipeline`` of your own is fitted to the single rows.
    """
    rows = feature_rows(t)
    cut = instant(split_at)
    train = rows.filter(F.col("ingestion_ts") < cut)
    test = rows.filter(F.col("ingestion_ts") >= cut)
    combinations = feature_combinations(train)
    model = pipeline.fit(train) if pipeline else fit_combinations(combinations, build_pipeline())
    model.save(model_path)
    size = combinations.agg(F.coalesce(F.sum(WEIGHT), F.lit(0)).cast("long").alias("rows"),
                            (F.sum("delay_sum") / F.sum(WEIGHT)).alias("mean_delay")).first()
    return (PipelineModel.load(model_path).transform(route_baseline(combinations, test, size["mean_delay"]))
            .agg(F.lit(size["rows"]).cast("long").alias("train_rows"),
                 F.count(F.lit(1)).alias("test_rows"),
                 F.avg(F.abs(F.col(LABEL) - F.col("baseline"))).alias("mae_baseline"),
                 F.avg(F.abs(F.col(LABEL) - F.col("prediction"))).alias("mae_model")))
