"""Near-duplicate documents by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word
shingles.  Documents whose fingerprints differ in few bits are linked.  To find
all such pairs, fingerprints are bucketed under a family of bit masks built so
that any set of ``radius`` positions is left out by at least one mask: every pair
within the radius then shares a bucket, with certainty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm.rows import free_name, row_key
from marketlens.operators.graph import component_labels, stored
from marketlens.sources.tables import read_table

BITS, SEED, SHINGLE, RADIUS = 64, 42, 3, 2
#: Buckets with more fingerprints than this are compared by common neighbours instead of in pairs.
PAIRED = 64


def fingerprint(text: str | None, shingle: int = SHINGLE) -> int:
    """SimHash of a text's word shingles, repeats included; 0 if it has no words.

    Words are runs without ASCII white space, A-Z in lower case.  A text with fewer
    words than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle + 1)
    starts = np.concatenate([[0], ends[:n - 1] + 1]).tolist()
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[-n:].tolist())]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, 1 << 16):  # a long text's bits are counted in parts
        part = np.array(hashes[at:at + (1 << 16)], "<u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, ``row_key`` and ``fingerprint`` (a signed long of the same bits) of every row."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t.as_py(), shingle) for t in batch.column("text")], np.uint64)
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "row_key": batch.column("row_key"),
                                   "fingerprint": pa.array(bits.view(np.int64))})

    return docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text").mapInArrow(
        score, "doc_id long, row_key long, fingerprint long")


def covering_masks(radius: int = RADIUS, bits: int = BITS) -> list[int]:
    """2^(radius+1) - 1 masks of which at least one is zero on any ``radius`` positions.

    Position i gets a nonzero vector m(i) of radius+1 bits; mask v keeps the
    positions where the inner product of v and m(i) is odd.  Any ``radius`` vectors
    leave some v orthogonal to all of them, and that mask drops their positions.
    """
    n = (1 << (radius + 1)) - 1
    return [sum(1 << i for i in range(bits) if bin(v & (1 + i % n)).count("1") % 2) for v in range(1, n + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >= 1 << 63 else x


def links(found: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``(src, dst)`` that connect all distinct fingerprints within ``radius`` bits.

    Buckets of usual size are compared in pairs.  In a large one, each fingerprint
    is filed under every value within ``radius / 2`` bits of it on the positions
    that the mask drops; whatever shares such a value is within the radius, so a
    link to the smallest of them is enough and no pairs are listed.  For an odd
    radius or one above 2, all buckets are compared in pairs.
    """
    masks = covering_masks(radius)
    filed = stored(found.select("fingerprint").distinct().select(
        "fingerprint", F.inline(F.array(*[F.struct(
            F.lit(i).alias("mask"), F.col("fingerprint").bitwiseAND(F.lit(_signed(m))).alias("kept")) for i, m in enumerate(masks)]))),
        "simhash-buckets")
    sizes = filed.groupBy("mask", "kept").agg(F.count("*").alias("n")).where("n > 1")
    large = (F.col("n") > PAIRED) & F.lit(radius == 2)
    a = filed.join(sizes.where(~large), ["mask", "kept"]).select("mask", "kept", F.col("fingerprint").alias("src"))
    pairs = (a.join(filed.withColumnRenamed("fingerprint", "dst"), ["mask", "kept"])
             .where((F.col("src") < F.col("dst")) & (F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius))
             .select("src", "dst"))
    if radius != 2:
        return pairs.distinct()
    flips = F.array(F.lit(0).cast("long"), *[F.lit(_signed(1 << i)) for i in range(BITS)])
    dropped = F.element_at(F.array(*[F.lit(_signed(~m & ((1 << 64) - 1))) for m in masks]), F.col("mask") + 1)
    near = (filed.join(sizes.where(large), ["mask", "kept"]).select("fingerprint", F.explode(flips).alias("flip"), dropped.alias("dropped"))
            .where(F.col("flip").bitwiseAND(F.col("dropped")) == F.col("flip"))
            .select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("near")).distinct())
    least = near.groupBy("near").agg(F.min("fingerprint").alias("dst"), F.count("*").alias("n")).where("n > 1").drop("n")
    stars = near.join(least, "near").where("fingerprint <> dst").select(F.col("fingerprint").alias("src"), "dst")
    return pairs.unionByName(stars).distinct()


def grouped(docs: DataFrame, shingle: int = SHINGLE, radius: int = RADIUS) -> DataFrame:
    """``doc_id``, ``row_key``, ``fingerprint`` and ``first`` of every row, where ``first`` holds
    the smallest ``doc_id`` (nulls last) and its ``row_key`` among all documents reachable by links.

    Texts without words share fingerprint 0 and link like any other.
    """
    found = stored(fingerprints(docs, shingle), "fingerprints")
    labels = component_labels(links(found, radius))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    # per fingerprint first, so that a large group of copies is one row before it meets the others
    least = (found.groupBy("fingerprint").agg(F.min(order).alias("first"))
             .join(labels.withColumnRenamed("id", "fingerprint"), "fingerprint", "left")
             .withColumn("component", F.coalesce("component", "fingerprint")))
    first = least.groupBy("component").agg(F.min("first").alias("first"))
    return stored(found.join(least.select("fingerprint", "component").join(first, "component"), "fingerprint")
                  .select("doc_id", "row_key", "fingerprint", "first"), "simhash-groups")


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near duplicates: the one with the smallest ``doc_id``.

    Rows repeating that document (same id and text) go as well.
    """
    key = free_name(docs, "kept_key")
    first = grouped(docs).select(F.col("first")["row_key"].alias(key)).distinct()
    return docs.withColumn(key, row_key()).join(first, key, "left_semi").dropDuplicates([key]).select(docs.columns)


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of every document; ``component_id`` is the group's smallest ``doc_id``."""
    return grouped(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("first")["doc_id"].alias("component_id"))
