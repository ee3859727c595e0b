"""From raw documents to packed training sequences.

Bad texts go, one document of each group of near duplicates stays, secrets are
masked, sources are mixed to their target weights, and what is left is packed
into sequences.  Each stage takes ``(spark, docs, folder)``, where ``folder`` holds
the input tables, and works on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import mixing, packing, quality, secrets, simhash
from marketlens.llm.tokens import vocabulary
from marketlens.operators.graph import stored
from marketlens.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier, trained on the labelled ones, accepts."""
    return quality.good_documents(docs, read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return simhash.without_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secrets.masked(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens as pieces with their places in training sequences."""
    return packing.pack(docs, vocabulary("word_bpe_49k.json"),
                        outputs={"ids_crc32": F.crc32("ids")})


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_distinct),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents under ``folder``, each result written and read again."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"corpus-{name}")
    return docs
