"""Films that users have not rated yet and are expected to like.

A factor model is fitted to all ratings.  Users and films are then dealt into blocks, and
every block of users is multiplied with every block of films at once; only each user's
best films of a block leave the task, so the table of all users and films never exists.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import rank_within
from marketlens.session import checkpoint_root
from marketlens.sources.tables import read_table

#: About how many users and how many films meet in one product.
USERS, FILMS = 512, 4096


def _in_blocks(factors: DataFrame, size: int, *columns: str) -> tuple[DataFrame, int]:
    """Rows gathered into ``members`` of about ``size`` rows, numbered by ``block``, and the number of blocks."""
    n = -(-factors.count() // size) or 1
    block = F.pmod(F.xxhash64("id"), F.lit(n))
    return factors.groupBy(block.alias("block")).agg(F.collect_list(F.struct("id", "features", *columns)).alias("members")), n


def _best_unrated(k: int):
    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for users, films in zip(batch["users"], batch["films"]):
                films = sorted(films, key=lambda f: f["id"])  # equal predictions then come by film
                ids = np.array([f["id"] for f in films])
                scores = np.array([list(u["features"]) for u in users]) @ np.array([list(f["features"]) for f in films]).T
                for user, row in zip(users, scores):
                    row[np.isin(ids, user["rated"])] = -np.inf
                    first = np.argsort(-row, kind="stable")[:k]
                    first = first[np.isfinite(row[first])]
                    yield pd.DataFrame({"user_id": user["id"], "movie_id": ids[first], "prediction": row[first]})
    return best


def recommendations(ratings: DataFrame, movies: DataFrame, k: int = 10, rank: int = 10, rounds: int = 10,
                    reg: float = 0.01, seed: int = 7) -> DataFrame:
    """For every user in ``ratings`` the ``k`` films with the highest predicted rating among those
    that others rated and this user did not; equal predictions by smaller film id."""
    checkpoint_root(ratings.sparkSession)
    model = ALS(rank=rank, maxIter=rounds, regParam=reg, userCol="user_id", itemCol="movie_id", ratingCol="rating", seed=seed).fit(ratings)
    rated = ratings.groupBy(F.col("user_id").alias("id")).agg(F.collect_set("movie_id").alias("rated"))
    users, _ = _in_blocks(model.userFactors.join(rated, "id"), USERS, "rated")
    films, n = _in_blocks(model.itemFactors, FILMS)
    every = users.select(F.col("members").alias("users"), F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias("block"))
    found = every.join(films.withColumnRenamed("members", "films"), "block").select("users", "films").mapInPandas(
        _best_unrated(k), "user_id long, movie_id long, prediction double")
    top = rank_within(found, ["user_id"], [F.col("prediction").desc(), "movie_id"], k)
    return top.join(movies.select("movie_id", "title"), "movie_id", "left").select("user_id", "rank", "movie_id", "title", "prediction")


def run_recommendations(spark: SparkSession, base: str) -> DataFrame:
    return recommendations(read_table(spark, base, "ratings"), read_table(spark, base, "movies"))
