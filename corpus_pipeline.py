"""Documents to training sequences: drop poor texts and near copies, remove secrets, pack what is left."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm import packing, quality_ranking, secret_scan, simhash_dedup
from transitpulse.llm.queries import table, tokenizer_file
from transitpulse.llm.storage import stored


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, trained on the table ``labels``, rejects.

    Null and empty texts are scored like any other; columns stay as they are.
    """
    model = quality_ranking.fit_quality(docs, table(spark, base_dir, "labels"))
    return docs.filter(quality_ranking.quality_score(F.col("text"), model) >= quality_ranking.THRESHOLD)


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: the one with the smallest id, of repeated ids any one.

    Rows are told apart by a number of their own, not by their id, so repeated
    rows are copies like any other. Rows without an id come last.
    """
    number = "row_number__"
    rows = stored(docs.withColumn(number, F.monotonically_increasing_id()), "numbered-documents")
    groups = simhash_dedup.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), shingle_words=3, max_bits=2)
    copies = groups.filter("doc_id != component_id").select("component_id", F.col("doc_id").alias(number))
    # The smallest number of a group names it and isn't among its copies yet.
    members = stored(copies.unionByName(copies.select("component_id", F.col("component_id").alias(number)).distinct())
                     .join(rows.select(number, "doc_id").hint("merge"), number), "copies")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", number))[number]
    kept = members.groupBy("component_id").agg(first.alias(number))
    dropped = members.join(kept.hint("merge"), number, "left_anti")
    return rows.join(dropped.hint("merge"), number, "left_anti").select(*docs.columns)


def remove_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace secrets in the texts; all documents stay, and ``n_chars`` follows the new text."""
    clean = secret_scan.redact_secrets(docs)
    changed = F.col("text").contains(secret_scan.REDACTED)
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars")))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4,096 tokens."""
    return packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), tokens=False)


STAGES = [("quality", keep_good), ("near copies", keep_one_copy), ("secrets", remove_secrets), ("packing", pack)]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, base_dir)
