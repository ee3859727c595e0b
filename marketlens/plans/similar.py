"""Films that the same users rate alike.

How often two films were rated together, and how alike, are entries of a product of the
rating matrix with itself.  Users and films are dealt into blocks and tasks multiply blocks, so the
pairs of films that one user rated are never listed; only sums per pair of films leave a task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.graph import stored
from marketlens.operators.relational import rank_within
from marketlens.sources.tables import read_table

#: About how many users and how many films of either side meet in one product.
USERS, FILMS = 4096, 1024


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """Each user's latest rating of a film; the higher one of several at the same time."""
    return ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("ts", "rating"))["rating"].cast("double").alias("rating"))


def _summed_products(rows: pd.DataFrame) -> pd.DataFrame:
    """``product`` of ratings and number of ``common`` raters for each pair of films of a block with
    films of another, or of the same."""
    users, user = np.unique(rows["user_id"], return_inverse=True)
    sides = []
    for block in (rows["low"].iloc[0], rows["high"].iloc[0]):
        here = (rows["films"] == block).to_numpy()
        films, film = np.unique(rows["movie_id"][here], return_inverse=True)
        rated, rating = np.zeros((2, len(users), len(films)))
        rated[user[here], film], rating[user[here], film] = 1, rows["rating"][here]
        sides.append((films, rated, rating))
    (films, rated, rating), (others, also_rated, other_rating) = sides
    common, product = rated.T @ also_rated, rating.T @ other_rating
    if rows["low"].iloc[0] == rows["high"].iloc[0]:
        common = np.triu(common, 1)
    i, j = np.nonzero(common)
    return pd.DataFrame({"movie_id": films[i], "similar_id": others[j], "product": product[i, j], "common_raters": common[i, j].astype(np.int64)})


def similar_films(ratings: DataFrame, k: int = 10, least_common: int = 5) -> DataFrame:
    """For every film the ``k`` films with the highest cosine similarity of their ratings, among
    those with at least ``least_common`` users in common; equal ones by smaller id."""
    latest = stored(latest_ratings(ratings.dropna(subset=["user_id", "movie_id", "rating"])), "latest-ratings")
    films = latest.groupBy("movie_id").agg(F.sum(F.col("rating") ** 2).alias("square"))
    n_users, n_films = latest.select(F.count_distinct("user_id"), F.count_distinct("movie_id")).first()
    parts, blocks = -(-n_users // USERS) or 1, -(-n_films // FILMS) or 1
    meetings = (latest.withColumn("films", F.pmod(F.xxhash64("movie_id"), F.lit(blocks)))
                .withColumn("users", F.pmod(F.xxhash64("user_id"), F.lit(parts)))
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
                .withColumn("low", F.least("films", "other")).withColumn("high", F.greatest("films", "other")))
    pairs = (meetings.groupBy("low", "high", "users")
             .applyInPandas(_summed_products, "movie_id long, similar_id long, product double, common_raters long")
             .groupBy("movie_id", "similar_id").agg(F.sum("product").alias("product"), F.sum("common_raters").alias("common_raters"))
             .where(F.col("common_raters") >= least_common))
    root = F.sqrt(F.col("square") * F.col("other_square"))
    alike = (pairs.join(films, "movie_id").join(films.toDF("similar_id", "other_square"), "similar_id")
             .withColumn("similarity", F.when(root > 0, F.round(F.col("product") / root, 6)).otherwise(0.0)))
    rest = ("similarity", "common_raters")
    both = alike.select(F.inline(F.array(F.struct("movie_id", "similar_id", *rest), F.struct(
        F.col("similar_id").alias("movie_id"), F.col("movie_id").alias("similar_id"), *rest))))
    return rank_within(both, ["movie_id"], [F.col("similarity").desc(), "similar_id"], k).select("movie_id", "rank", "similar_id", *rest)


def run_similar_films(spark: SparkSession, base: str) -> DataFrame:
    return similar_films(read_table(spark, base, "ratings"))


SIMILAR_FILMS_SQL = """
WITH r AS (
  SELECT user_id, movie_id, CAST(rating AS DOUBLE) AS rating FROM ratings
  QUALIFY row_number() OVER (PARTITION BY user_id, movie_id ORDER BY ts DESC, rating DESC) = 1),
f AS (SELECT movie_id, sum(rating * rating) AS square FROM r GROUP BY movie_id),
p AS (
  SELECT a.movie_id, b.movie_id AS similar_id, sum(a.rating * b.rating) AS product, count(*) AS common_raters
  FROM r a JOIN r b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL HAVING count(*) >= 5),
s AS (
  SELECT p.movie_id, similar_id, coalesce(round(product / nullif(sqrt(f.square * g.square), 0), 6), 0) AS similarity, common_raters
  FROM p JOIN f ON f.movie_id = p.movie_id JOIN f g ON g.movie_id = similar_id)
SELECT movie_id, CAST(row_number() OVER (PARTITION BY movie_id ORDER BY similarity DESC, similar_id) AS INTEGER) AS rank,
       similar_id, similarity, common_raters
FROM s QUALIFY rank <= 10
"""
