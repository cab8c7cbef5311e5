"""Near-duplicate documents by SimHash fingerprints, found with multi-index hashing.

A fingerprint has 64 bits and is cut into two segments. Two fingerprints that
differ in at most two bits differ in at most one bit of one of the segments, so
looking up the Hamming ball of radius one around a segment in the table of that
segment meets every partner; the whole distance is then verified.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitpulse.llm.batches import map_slices
from transitpulse.llm.components import connected_components
from transitpulse.session import ensure_checkpoint_dir

HASH_SEED = 42
SEGMENT_BITS = 32
HASHES_AT_ONCE = 1 << 16
#: Table buckets with more fingerprints than this are linked by shared neighbours instead of pair by pair.
CROWDED_BUCKET = 256

_hash = partial(xxhash.xxh64_intdigest, seed=HASH_SEED)


def simhash(text: bytes, shingle_words: int = 3) -> int:
    """Signed 64-bit fingerprint of a UTF-8 text: a bit is set if it is set in over half the shingle hashes.

    A-Z are lower-cased and words end at ASCII white space. A shorter text is
    one shingle; a text without words has fingerprint 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    shingles = zip(*(words[k:] for k in range(shingle_words))) if n > 1 else [words[:shingle_words]]
    hashes = np.fromiter(map(_hash, map(b" ".join, shingles)), np.dtype("<u8"), n)
    octets = hashes.view(np.uint8).reshape(n, 8)
    set_in = sum(np.unpackbits(octets[k:k + HASHES_AT_ONCE], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
                 for k in range(0, n, HASHES_AT_ONCE))
    return int(np.packbits(set_in * 2 > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (long) of every row; a null text counts as empty."""
    def run(batch: pa.RecordBatch) -> pa.RecordBatch:
        prints = [simhash(t or b"", shingle_words) for t in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints, pa.int64())], ["doc_id", "fingerprint"])

    return map_slices(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")),
                      "doc_id long, fingerprint long", run)



def _bucket_links(prints: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of distinct fingerprints at two bits or fewer, by lookups in the segment tables."""
    table = prints.select("fp", F.posexplode(F.array(F.expr(f"shiftrightunsigned(fp, {SEGMENT_BITS})"),
                                                     F.expr(f"fp & {(1 << SEGMENT_BITS) - 1}L")))
                          .alias("segment", "value"))
    # Of two segments that differ in one bit, the one without the bit looks up the one with it.
    lookups = (table.select("fp", "segment", "value", F.explode(F.sequence(F.lit(-1), F.lit(SEGMENT_BITS - 1))).alias("bit"))
               .filter("bit < 0 or value & shiftleft(1L, bit) = 0")
               .select(F.col("fp").alias("a"), "segment",
                       F.expr("if(bit < 0, value, value | shiftleft(1L, bit))").alias("value"),
                       (F.col("bit") < 0).alias("same")))
    crowded = (table.groupBy("segment", "value").count().filter(F.col("count") > CROWDED_BUCKET)
               .select("segment", "value").checkpoint())
    if crowded.isEmpty():
        return _verified(lookups, table)
    near_crowd = lookups.join(crowded.hint("merge"), ["segment", "value"], "left_semi").select(F.col("a").alias("fp")).distinct()
    return (_verified(lookups, table.join(crowded.hint("merge"), ["segment", "value"], "left_anti"))
            .unionByName(_shared_neighbour_links(near_crowd)))


def _verified(lookups: DataFrame, table: DataFrame) -> DataFrame:
    # Spark takes the lookups, dozens for each fingerprint, for as small as the fingerprints and might broadcast them.
    return (lookups.join(table.withColumnRenamed("fp", "b").hint("merge"), ["segment", "value"])
            .filter("(not same or a < b) and bit_count(a ^ b) <= 2").select("a", "b"))


def _shared_neighbour_links(prints: DataFrame) -> DataFrame:
    """Links that join the same fingerprints as all pairs at two bits or fewer would, without making the pairs.

    Two fingerprints are that close exactly if some 64-bit value lies within
    one bit of both, and at most 65 fingerprints lie around one value. Each is
    linked to the smallest one around the value.
    """
    around = prints.select("fp", F.explode(F.sequence(F.lit(-1), F.lit(63))).alias("bit")).select(
        "fp", F.expr("if(bit < 0, fp, fp ^ shiftleft(1L, bit))").alias("centre"))
    return (around.groupBy("centre").agg(F.collect_list("fp").alias("fps")).filter(F.size("fps") > 1)
            .select(F.explode("fps").alias("a"), F.array_min("fps").alias("b")).filter("a != b").distinct())


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose fingerprints are linked at ``max_bits`` or fewer differing bits.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` reachable over links, for every input row. Only
    ``doc_id`` and ``text`` are read. Texts without words share fingerprint 0
    and so one group. Rows without a ``doc_id`` join groups but never name one,
    unless the group has no other rows (then its id is null). ``max_bits`` is 0
    (equal fingerprints only) or 2. Equal fingerprints are grouped first, so
    thousands of copies count as one. No table passes through the driver: all
    joins shuffle.
    """
    if max_bits not in (0, 2):
        raise ValueError("max_bits must be 0 or 2")
    ensure_checkpoint_dir(docs.sparkSession)
    prints = fingerprints(docs, shingle_words).checkpoint()
    groups = prints.groupBy(F.col("fingerprint").alias("fp")).agg(F.min("doc_id").alias("first_id"))
    if max_bits == 0:
        return prints.join(groups.withColumnRenamed("fp", "fingerprint").hint("merge"), "fingerprint").select(
            "doc_id", "fingerprint", F.col("first_id").alias("component_id"))
    linked = connected_components(_bucket_links(groups.select("fp")))
    groups = groups.join(linked.withColumnRenamed("node", "fp").hint("merge"), "fp", "left").withColumn(
        "component", F.coalesce("component", "fp"))
    names = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = groups.join(names.hint("merge"), "component").select(F.col("fp").alias("fingerprint"), "component_id")
    return prints.join(named.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
