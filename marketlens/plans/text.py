"""Word statistics, keyword extraction, pattern counting and an inverted index.

Tokenizing is a JVM expression (``regexp_extract_all`` / ``split``) followed
by ``explode``; counting is an ordinary aggregation with map-side partial
counts, so a very common word is reduced in every task before the shuffle.
Whole document texts are processed, never prefixes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import java_string_hash, utf16_length, words
from marketlens.operators.relational import spread_for_cpu, top_k
from marketlens.session import scratch_path
from marketlens.sources.tables import read_table

# stop words removed before keyword ranking
STOP_WORDS = (
    "the", "a", "an", "and", "or", "of", "to", "in", "on", "is", "it", "that",
    "for", "with", "as", "was", "be", "by", "at",
)

# characters deleted before keyword splitting
KEYWORD_PUNCTUATION = "'.,:?!-"

# address-like pattern counted by the grep report
ADDRESS_PATTERN = r"[a-z0-9._]+@[a-z0-9.]+"


def word_count(docs: DataFrame, text: str = "text") -> DataFrame:
    """Occurrences of every lower-cased word over all documents."""
    return (docs.select(F.explode(words(F.col(text))).alias("word"))
            .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))


def top_words(docs: DataFrame, k: int = 20) -> DataFrame:
    return top_k(word_count(docs), [F.col("occurrences").desc(), "word"], k)


def keywords(docs: DataFrame, k: int = 100, stop_words=STOP_WORDS) -> DataFrame:
    """The k most frequent words after deleting punctuation and stop words.

    The stop list is a short literal list, applied as an ``isin`` filter
    rather than a join.
    """
    cleaned = F.lower(F.translate(F.col("text"), KEYWORD_PUNCTUATION, ""))
    tokens = docs.select(F.explode(F.split(cleaned, r"\s+")).alias("word"))
    counted = (tokens.where((F.col("word") != "") & ~F.col("word").isin(*stop_words))
               .groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")))
    return top_k(counted, [F.col("occurrences").desc(), "word"], k)


def grep_counts(docs: DataFrame, pattern: str = ADDRESS_PATTERN) -> DataFrame:
    """Each distinct match of ``pattern`` with its number of matches.

    Matches cannot span a line break for patterns without line-break
    characters, so each text is scanned whole.
    """
    found = docs.select(F.explode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("match"))
    return (found.groupBy("match").agg(F.count(F.lit(1)).alias("matches"))
            .orderBy(F.col("matches").desc(), "match"))


def word_postings(docs: DataFrame) -> DataFrame:
    """Long-form postings: one row per (word, document) with its occurrences."""
    return (docs.select("doc_id", F.explode(words(F.col("text"))).alias("word"))
            .groupBy("word", "doc_id").agg(F.count(F.lit(1)).alias("occurrences")))


def store_postings(docs: DataFrame, path: str) -> DataFrame:
    """Write the long-form postings sorted by word and read them back.

    Files and their row groups then cover narrow ranges of words, so a filter on one
    word reads only its own part; a very common word spreads over several files.
    """
    (word_postings(docs).repartitionByRange("word", "doc_id").sortWithinPartitions("word", "doc_id")
     .write.mode("errorifexists").parquet(path))
    return docs.sparkSession.read.parquet(path)


def inverted_index(docs: DataFrame) -> DataFrame:
    """For each word, its document count and postings sorted by document id."""
    return (
        word_postings(docs).groupBy("word").agg(
            F.count(F.lit(1)).alias("doc_count"),
            F.sort_array(F.collect_list(F.struct("doc_id", "occurrences"))).alias("postings"))
    )


def split_lateral(turns: DataFrame, sep: str = " ") -> DataFrame:
    """Each turn's pieces between single separators, with length and Java hash.

    Trailing empty pieces are dropped, inner ones are kept.
    """
    stripped = F.regexp_replace(F.col("text"), f"(?:{sep})+\\z", "")
    exploded = (turns.withColumn("__s", stripped)
                .where(F.col("__s").isNotNull() & (F.col("__s") != ""))
                .select("conv_id", "turn", F.explode(F.split("__s", sep, -1)).alias("piece")))
    return exploded.select("conv_id", "turn", "piece", utf16_length(F.col("piece")).alias("length"),
                           java_string_hash(F.col("piece")).alias("hash"))


def split_left(docs: DataFrame, sep: str = ",") -> DataFrame:
    """Each document's pieces between single separators, with length and Java hash.

    Trailing empty pieces are dropped, others are kept; text without a separator is one
    piece, even when empty.  A document with null text or without pieces keeps one row of nulls.
    """
    stripped = F.regexp_replace("text", f"(?:{sep})+\\z", "")
    only_separators = F.contains(F.col("text"), F.lit(sep)) & (stripped == "")
    pieces = F.when(only_separators, F.array().cast("array<string>")).otherwise(F.split(stripped, sep, -1))
    rows = docs.select("doc_id", F.explode_outer(pieces).alias("piece"))
    return rows.select("doc_id", "piece", utf16_length(F.col("piece")).alias("length"),
                       java_string_hash(F.col("piece")).alias("hash"))


def run_split_left(spark: SparkSession, base: str) -> DataFrame:
    return split_left(spread_for_cpu(read_table(spark, base, "documents")))


def run_postings(spark: SparkSession, base: str) -> DataFrame:
    """Inverted index in long form: how often each word occurs in each document."""
    return store_postings(spread_for_cpu(read_table(spark, base, "documents")), scratch_path(spark, "postings"))


def run_word_count(spark: SparkSession, base: str) -> DataFrame:
    return word_count(spread_for_cpu(read_table(spark, base, "documents")))


def run_top_words(spark: SparkSession, base: str) -> DataFrame:
    return top_words(spread_for_cpu(read_table(spark, base, "documents")))


def run_keywords(spark: SparkSession, base: str) -> DataFrame:
    return keywords(spread_for_cpu(read_table(spark, base, "documents")))


def run_grep(spark: SparkSession, base: str) -> DataFrame:
    return grep_counts(spread_for_cpu(read_table(spark, base, "documents")))


def run_inverted_index(spark: SparkSession, base: str) -> DataFrame:
    return inverted_index(spread_for_cpu(read_table(spark, base, "documents")))


def run_split_lateral(spark: SparkSession, base: str) -> DataFrame:
    return split_lateral(spread_for_cpu(read_table(spark, base, "conversations")))


WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences
FROM (SELECT unnest(regexp_extract_all(lower(text), '[\pL\p{Nd}_]+')) AS word FROM documents)
GROUP BY word
"""

TOP_WORDS_SQL = WORD_COUNT_SQL + "ORDER BY occurrences DESC, word LIMIT 20\n"

KEYWORDS_SQL = r"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(regexp_split_to_array(lower(translate(text, '''.,:?!-', '')), '[ \t\n\x0B\f\r]+')) AS word
  FROM documents)
WHERE word <> '' AND word NOT IN ('the', 'a', 'an', 'and', 'or', 'of', 'to', 'in', 'on', 'is',
                                  'it', 'that', 'for', 'with', 'as', 'was', 'be', 'by', 'at')
GROUP BY word ORDER BY occurrences DESC, word LIMIT 100
"""

GREP_SQL = r"""
SELECT "match", count(*) AS matches
FROM (SELECT unnest(regexp_extract_all(text, '[a-z0-9._]+@[a-z0-9.]+')) AS "match" FROM documents)
GROUP BY "match" ORDER BY matches DESC, "match"
"""

INVERTED_INDEX_SQL = r"""
WITH p AS (
  SELECT word, doc_id, count(*) AS occurrences FROM (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\p{Nd}_]+')) AS word FROM documents)
  GROUP BY word, doc_id)
SELECT word, count(*) AS doc_count,
       list({'doc_id': doc_id, 'occurrences': occurrences} ORDER BY doc_id) AS postings
FROM p GROUP BY word
"""


POSTINGS_SQL = r"""
SELECT word, doc_id, count(*) AS occurrences
FROM (SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]+')) AS word FROM documents)
GROUP BY ALL
"""
