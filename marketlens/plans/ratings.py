"""Film rating reports.

Ratings are a large fact table; raters and films are dimensions.  Counts are
taken per user or per film before any lookup, so joins see aggregated rows.
The film table has a fixed size (a few thousand films) and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import dense_index, rank_within, top_k
from marketlens.sources.tables import read_table


def audience(ratings: DataFrame, raters: DataFrame, movie_id: int = 260) -> DataFrame:
    """One film's ratings counted by the rater's gender and age band."""
    per_user = (ratings.where(F.col("movie_id") == movie_id)
                .groupBy("user_id").agg(F.count(F.lit(1)).alias("n")))
    return (
        per_user.join(raters.select("user_id", "gender", "age"), "user_id")
        .groupBy("gender", "age").agg(F.sum("n").cast("long").alias("ratings"))
    )


def segment_top(ratings: DataFrame, raters: DataFrame, movies: DataFrame,
                gender: str = "M", age: int = 18, k: int = 10) -> DataFrame:
    """The k films most rated inside one rater segment, with titles."""
    segment = raters.where((F.col("gender") == gender) & (F.col("age") == age)).select("user_id")
    counts = (ratings.join(segment, "user_id", "left_semi")
              .groupBy("movie_id").agg(F.count(F.lit(1)).alias("ratings")))
    leaders = top_k(counts, [F.col("ratings").desc(), "movie_id"], k)
    return (leaders.join(F.broadcast(movies.select("movie_id", "title")), "movie_id", "left")
            .select("movie_id", "title", "ratings"))


def top_items(ratings: DataFrame, k: int = 10) -> DataFrame:
    """Films with the highest mean rating, with no minimum count."""
    per_film = ratings.groupBy("movie_id").agg(
        F.avg(F.col("rating").cast("double")).alias("mean_rating"),
        F.count(F.lit(1)).alias("ratings"))
    return top_k(per_film, [F.col("mean_rating").desc(), F.col("ratings").desc(), "movie_id"], k)


def top_users(ratings: DataFrame, k: int = 10) -> DataFrame:
    counts = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("ratings"))
    return top_k(counts, [F.col("ratings").desc(), "user_id"], k)


def top_by_gender(ratings: DataFrame, raters: DataFrame, k: int = 10) -> DataFrame:
    """For each gender, the k most rated films.

    Ratings are counted per (user, film) pair first, which collapses re-ratings
    before the rater lookup; the per-gender ranking trims each partition to k
    before its shuffle.
    """
    counts = (
        ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("n"))
        .join(raters.select("user_id", "gender"), "user_id")
        .groupBy("gender", "movie_id").agg(F.sum("n").cast("long").alias("ratings"))
    )
    ranked = rank_within(counts, ["gender"], [F.col("ratings").desc(), "movie_id"], k)
    return ranked.select("gender", F.col("rank").cast("int").alias("rank"), "movie_id", "ratings")


AGE_BANDS = (
    # age band code -> band label
    (1, "<=20"), (18, "<=20"), (25, "21-50"), (35, "21-50"), (45, "21-50"),
    (50, ">50"), (56, ">50"),
)


def age_band(col: str = "age") -> F.Column:
    expr = None
    for code, label in AGE_BANDS:
        expr = (F.when(F.col(col) == code, label) if expr is None
                else expr.when(F.col(col) == code, label))
    return expr


def band_best(ratings: DataFrame, raters: DataFrame) -> DataFrame:
    """The most active rater of each gender and age band; ties by smaller id."""
    scores = ratings.groupBy("user_id").agg(F.count(F.lit(1)).alias("score"))
    rated = (
        raters.select("user_id", "gender", age_band().alias("band"))
        .join(scores, "user_id", "left")
        .withColumn("score", F.coalesce("score", F.lit(0)).cast("long"))
    )
    best = rated.groupBy("gender", "band").agg(
        F.max(F.struct(F.col("score"), (-F.col("user_id")).alias("neg_id"))).alias("b"))
    return best.select("gender", "band", (-F.col("b.neg_id")).alias("user_id"),
                       F.col("b.score").alias("score"))


def row_index(ratings: DataFrame) -> DataFrame:
    """Every rating with a dense 0-based index in (ts, user, film, rating) order."""
    indexed = dense_index(ratings, ["ts", "user_id", "movie_id", "rating"])
    return indexed.select("idx", "user_id", "movie_id", "rating", "ts")


def run_audience(spark: SparkSession, base: str) -> DataFrame:
    return audience(read_table(spark, base, "ratings"), read_table(spark, base, "raters"))


def run_segment_top(spark: SparkSession, base: str) -> DataFrame:
    return segment_top(read_table(spark, base, "ratings"), read_table(spark, base, "raters"),
                       read_table(spark, base, "movies"))


def run_top_items(spark: SparkSession, base: str) -> DataFrame:
    return top_items(read_table(spark, base, "ratings"))


def run_top_users(spark: SparkSession, base: str) -> DataFrame:
    return top_users(read_table(spark, base, "ratings"))


def run_top_by_gender(spark: SparkSession, base: str) -> DataFrame:
    return top_by_gender(read_table(spark, base, "ratings"), read_table(spark, base, "raters"))


def run_band_best(spark: SparkSession, base: str) -> DataFrame:
    return band_best(read_table(spark, base, "ratings"), read_table(spark, base, "raters"))


def run_row_index(spark: SparkSession, base: str) -> DataFrame:
    return row_index(read_table(spark, base, "ratings"))


AUDIENCE_SQL = """
SELECT u.gender, u.age, count(*) AS ratings
FROM ratings r JOIN raters u ON u.user_id = r.user_id
WHERE r.movie_id = 260 GROUP BY u.gender, u.age
"""

SEGMENT_TOP_SQL = """
WITH c AS (
  SELECT r.movie_id, count(*) AS ratings FROM ratings r
  WHERE r.user_id IN (SELECT user_id FROM raters WHERE gender = 'M' AND age = 18)
  GROUP BY r.movie_id ORDER BY ratings DESC, movie_id LIMIT 10)
SELECT c.movie_id, m.title, c.ratings FROM c LEFT JOIN movies m ON m.movie_id = c.movie_id
"""

TOP_ITEMS_SQL = """
SELECT movie_id, avg(rating::DOUBLE) AS mean_rating, count(*) AS ratings
FROM ratings GROUP BY movie_id ORDER BY mean_rating DESC, ratings DESC, movie_id LIMIT 10
"""

TOP_USERS_SQL = """
SELECT user_id, count(*) AS ratings FROM ratings GROUP BY user_id
ORDER BY ratings DESC, user_id LIMIT 10
"""

TOP_BY_GENDER_SQL = """
SELECT gender, CAST(rk AS INTEGER) AS rank, movie_id, ratings FROM (
  SELECT u.gender, r.movie_id, count(*) AS ratings,
         row_number() OVER (PARTITION BY u.gender ORDER BY count(*) DESC, r.movie_id) AS rk
  FROM ratings r JOIN raters u ON u.user_id = r.user_id
  GROUP BY u.gender, r.movie_id)
WHERE rk <= 10
"""

BAND_BEST_SQL = """
WITH s AS (SELECT user_id, count(*) AS score FROM ratings GROUP BY user_id),
b AS (
  SELECT u.user_id, u.gender,
         CASE WHEN u.age IN (1, 18) THEN '<=20' WHEN u.age IN (25, 35, 45) THEN '21-50'
              WHEN u.age IN (50, 56) THEN '>50' END AS band,
         coalesce(s.score, 0) AS score
  FROM raters u LEFT JOIN s ON s.user_id = u.user_id)
SELECT gender, band, user_id, score FROM (
  SELECT *, row_number() OVER (PARTITION BY gender, band ORDER BY score DESC, user_id) AS rk FROM b)
WHERE rk = 1
"""

ROW_INDEX_SQL = """
SELECT row_number() OVER (ORDER BY ts, user_id, movie_id, rating) - 1 AS idx,
       user_id, movie_id, rating, ts
FROM ratings
"""


def clean_titles(movies: DataFrame, width: int = 20) -> DataFrame:
    """Display titles: cut trailing parts after dashes or underscores, shorten, capitalise."""
    from marketlens.functions.text import clean_title
    return movies.select("movie_id", clean_title(F.col("title"), width).alias("clean_title"))


def run_clean_titles(spark: SparkSession, base: str) -> DataFrame:
    return clean_titles(read_table(spark, base, "movies"))


CLEAN_TITLES_SQL = """
WITH t0 AS (SELECT movie_id, coalesce(title, '') AS t FROM movies),
t1 AS (SELECT movie_id, CASE WHEN strpos(substr(t, 6), '-') > 0
                             THEN substr(t, 1, 4 + strpos(substr(t, 6), '-')) ELSE t END AS t FROM t0),
t2 AS (SELECT movie_id, CASE WHEN strpos(substr(t, 6), '_') > 0
                             THEN substr(t, 1, 4 + strpos(substr(t, 6), '_')) ELSE t END AS t FROM t1),
t3 AS (SELECT movie_id, CASE WHEN length(t) > 20 THEN substr(t, 1, 20) || '...' ELSE t END AS t FROM t2)
SELECT movie_id, upper(substr(t, 1, 1)) || substr(t, 2) AS clean_title FROM t3
"""


def genre_means(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Mean rating and number of ratings per genre; a rating counts once for each genre of its film.

    Ratings are summed per film first, so the genre lists meet one row per film.
    """
    names = F.array_distinct(F.transform(F.split("genres", r"\|"), lambda g: F.btrim(g)))
    per_film = ratings.groupBy("movie_id").agg(F.sum(F.col("rating").cast("double")).alias("total"), F.count("rating").alias("rated"),
                                               F.count("*").alias("ratings"))
    return (per_film.join(movies.select("movie_id", F.explode(names).alias("genre")), "movie_id").where("genre <> ''")
            .groupBy("genre").agg(F.sum("ratings").alias("ratings"), (F.sum("total") / F.sum("rated")).alias("mean_rating")))


def run_genre_means(spark: SparkSession, base: str) -> DataFrame:
    return genre_means(read_table(spark, base, "ratings"), read_table(spark, base, "movies"))


GENRE_MEANS_SQL = """
WITH g AS (SELECT DISTINCT movie_id, trim(unnest(string_split(genres, '|'))) AS genre FROM movies)
SELECT genre, count(*) AS ratings, avg(CAST(rating AS DOUBLE)) AS mean_rating
FROM ratings JOIN g USING (movie_id) WHERE genre <> '' GROUP BY genre
"""
