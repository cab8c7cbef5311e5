"""Each operator over its whole table, with results as counts and digests that are easy to compare."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from transitpulse.llm import (byte_bpe, class_ngram, exact_search, license_scan, packing, quality_ranking, secret_scan,
                              simhash_dedup, vector_dedup, vector_search)


def table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A file of the tokenizer folder, which TOKENIZER_DIR names on every machine."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _fold(parts: int = 5) -> Column:
    """Number of the part that a document belongs to when documents are held out by id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def embedding_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of embeddings with one label and a cosine of 0.93 or more."""
    return vector_dedup.near_duplicates(table(spark, base_dir, "embeddings"), threshold=0.93)


def license_notices(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence phrases and labels of every document; ``score`` is the weight of the surest notice."""
    found = license_scan.scan_licenses(table(spark, base_dir, "documents"))
    starts = F.transform("phrases", lambda p: p["start"])
    base = F.array_sort(F.array_distinct(F.transform("phrases", lambda p: p["label"])))
    more = F.transform("detections", lambda d: d["label"])
    weights = F.concat(F.transform("detections", lambda d: d["weight"]), F.transform("phrases", lambda _: F.lit(0.6)))
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), F.array_join(base, ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, more)), ",").alias("labels"),
        F.coalesce(F.array_max(weights), F.lit(0.0)).alias("score"))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts by kind and all places as ``kind:start:end``."""
    found = secret_scan.secret_spans(table(spark, base_dir, "documents").select("doc_id", "text"))
    kinds = F.array(*map(F.lit, secret_scan.KINDS))
    known = F.filter("secrets", lambda s: s["rank"] < 3)
    listed = lambda spans: F.array_join(F.transform(
        spans, lambda s: F.concat_ws(":", F.get(kinds, s["rank"]), s["start"], s["end"])), ",")
    count = lambda rank: F.size(F.filter("secrets", lambda s: s["rank"] == rank)).cast("long")
    return found.select("doc_id", count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
                        F.sha2(listed(known), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))


def text_likelihood(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probability of every document under a class model trained on four fifths of them."""
    docs = table(spark, base_dir, "documents")
    held_out = _fold() == 1
    model = class_ngram.train(docs.filter(~held_out))
    return class_ngram.score(docs, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score", "score")


def byte_bpe_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token ids of every document and what they decode to, as digests."""
    ranks = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    decoded = byte_bpe.decode(byte_bpe.encode(table(spark, base_dir, "documents"), ranks), ranks)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document, learnt from the labels of four fifths of them."""
    docs, held_out = table(spark, base_dir, "documents"), _fold() == 0
    model = quality_ranking.fit_quality(docs, table(spark, base_dir, "labels").filter(~held_out))
    return (docs.select("doc_id", held_out.alias("held_out"), quality_ranking.quality_score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= quality_ranking.THRESHOLD).cast("int")))


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose fingerprints over three-word shingles differ in two bits or fewer."""
    found = simhash_dedup.near_duplicates(table(spark, base_dir, "documents"), shingle_words=3, max_bits=2)
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 4,096 tokens."""
    return packing.pack_documents(table(spark, base_dir, "documents"), tokenizer_file("word_bpe_49k.json"),
                                  capacity=4096, end_id=2, tokens=False)


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every one whose id is divisible by 20."""
    embeddings = table(spark, base_dir, "embeddings")
    return vector_search.nearest_neighbours(embeddings, embeddings.filter("vec_id % 20 = 0"), k=20)


def highest_scoring_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 5 highest-scoring embeddings of every one whose id is divisible by 50, none missed."""
    embeddings = table(spark, base_dir, "embeddings")
    return exact_search.exact_top_k(embeddings, embeddings.filter("vec_id % 50 = 0"), k=5)
