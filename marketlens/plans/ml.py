"""Feature engineering and models with Spark ML.

Feature transformers (tokenizer, n-grams, hashing, IDF, indexing, one-hot,
polynomial expansion) and estimators (linear and logistic regression,
k-means, ALS) are Spark ML stages, so fitting is distributed.  Exact
statistics that SQL can state (TF-IDF by word, residual metrics) are written
as relational jobs.  Train/test splits hash the row instead of sampling
partitions, so the same seed gives the same split on any cluster layout.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (IDF, HashingTF, NGram, OneHotEncoder, PolynomialExpansion,
                                StringIndexer, Tokenizer, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import LinearRegression
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.text import words
from marketlens.operators.relational import spread_for_cpu
from marketlens.session import checkpoint_root
from marketlens.sources.tables import read_table


# ---------------------------------------------------------------- splitting

def hash_split(df: DataFrame, cols: list[str], test_share: float = 0.2, seed: int = 42) -> DataFrame:
    """Tag each row 'train' or 'test' from a seeded hash of ``cols``."""
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in cols]), F.lit(1_000_000))
    return df.withColumn("split", F.when(bucket < int(test_share * 1_000_000), "test").otherwise("train"))


def run_split(spark: SparkSession, base: str) -> DataFrame:
    return hash_split(read_table(spark, base, "ratings"), ["user_id", "movie_id", "rating", "ts"])


# ---------------------------------------------------------------- text features

def bigrams(docs: DataFrame) -> DataFrame:
    """Consecutive lower-cased token pairs of each document (Spark's Tokenizer)."""
    prepared = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokens = Tokenizer(inputCol="text", outputCol="tokens").transform(prepared)
    return NGram(n=2, inputCol="tokens", outputCol="bigrams").transform(tokens).select("doc_id", "bigrams")


def run_ngrams(spark: SparkSession, base: str) -> DataFrame:
    return bigrams(spread_for_cpu(read_table(spark, base, "documents")))


NGRAMS_SQL = r"""
WITH t AS (
  SELECT doc_id,
         string_split_regex(regexp_replace(lower(coalesce(text, '')), '[ \t\n\x0B\f\r]+$', ''),
                            '[ \t\n\x0B\f\r]') AS tok
  FROM documents)
SELECT doc_id,
       CASE WHEN len(tok) < 2 THEN []::VARCHAR[]
            ELSE list_transform(range(1, len(tok)), lambda i: tok[i] || ' ' || tok[i + 1]) END AS bigrams
FROM t
"""


def tfidf(docs: DataFrame) -> DataFrame:
    """tf × ln((N + 1) / (df + 1)) for every word of every document.

    N is a scalar subquery; document frequencies are one aggregation over the
    (document, word) counts, joined back by word (AQE splits a skewed word).
    """
    n_docs = docs.agg(F.count(F.lit(1))).scalar()
    checkpoint_root(docs.sparkSession)
    # term counts feed both the document frequencies and the result: written
    # once to the checkpoint folder so the texts are tokenized only once
    tf = (docs.select("doc_id", F.explode(words(F.col("text"))).alias("word"))
          .groupBy("doc_id", "word").agg(F.count(F.lit(1)).alias("tf"))).checkpoint()
    df_ = tf.groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    return (tf.join(df_, "word")
            .withColumn("idf", F.log((n_docs + 1) / (F.col("df") + 1)))
            .select("doc_id", "word", "tf", "idf", (F.col("tf") * F.col("idf")).alias("tfidf")))


def run_tfidf(spark: SparkSession, base: str) -> DataFrame:
    return tfidf(spread_for_cpu(read_table(spark, base, "documents")))


TFIDF_SQL = r"""
WITH tf AS (
  SELECT doc_id, word, count(*) AS tf FROM (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\pL\p{Nd}_]+')) AS word FROM documents)
  GROUP BY ALL),
d AS (SELECT word, count(*) AS df FROM tf GROUP BY word),
n AS (SELECT count(*) AS n FROM documents)
SELECT tf.doc_id, tf.word, tf.tf, ln((n.n + 1)::DOUBLE / (d.df + 1)) AS idf,
       tf.tf * ln((n.n + 1)::DOUBLE / (d.df + 1)) AS tfidf
FROM tf JOIN d ON d.word = tf.word, n
"""


def hashed_tfidf(docs: DataFrame, features: int = 20) -> DataFrame:
    """Hashed term counts over ``features`` buckets times IDF, per document."""
    prepared = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    model = Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=features),
        IDF(inputCol="tf", outputCol="tfidf"),
    ]).fit(prepared)
    return model.transform(prepared).select("doc_id", vector_to_array("tfidf").alias("tfidf"))


def run_tfidf_hashed(spark: SparkSession, base: str) -> DataFrame:
    return hashed_tfidf(spread_for_cpu(read_table(spark, base, "documents")))


# ---------------------------------------------------------------- categorical and polynomial features

def one_hot(shops: DataFrame, col: str = "cate_1_name") -> DataFrame:
    """Index categories by frequency (ties alphabetical), one-hot with the last dropped."""
    indexer = StringIndexer(inputCol=col, outputCol="idx", stringOrderType="frequencyDesc")
    indexed = indexer.fit(shops).transform(shops)
    encoded = OneHotEncoder(inputCols=["idx"], outputCols=["vec"], dropLast=True).fit(indexed).transform(indexed)
    return encoded.select("shop_id", F.col("idx").cast("int").alias("cate_index"),
                          vector_to_array("vec").alias("one_hot"))


def run_one_hot(spark: SparkSession, base: str) -> DataFrame:
    return one_hot(read_table(spark, base, "shop_info"))


ONE_HOT_SQL = """
WITH c AS (SELECT cate_1_name, count(*) AS n FROM shop_info GROUP BY 1),
r AS (SELECT cate_1_name, CAST(row_number() OVER (ORDER BY n DESC, cate_1_name) - 1 AS INTEGER) AS idx,
             count(*) OVER () AS k FROM c)
SELECT s.shop_id, r.idx AS cate_index,
       list_transform(range(0, r.k - 1), lambda i: CASE WHEN i = r.idx THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS one_hot
FROM shop_info s JOIN r ON r.cate_1_name = s.cate_1_name
"""


def polynomial_terms(shops: DataFrame, degree: int = 3) -> DataFrame:
    """All monomials of (per_pay, comment_cnt) up to ``degree``, in Spark's term order."""
    assembled = VectorAssembler(inputCols=["x", "y"], outputCol="xy").transform(
        shops.select("shop_id", F.col("per_pay").cast("double").alias("x"),
                     F.coalesce("comment_cnt", F.lit(0)).cast("double").alias("y")))
    expanded = PolynomialExpansion(degree=degree, inputCol="xy", outputCol="terms").transform(assembled)
    return expanded.select("shop_id", vector_to_array("terms").alias("terms"))


def run_polynomial(spark: SparkSession, base: str) -> DataFrame:
    return polynomial_terms(read_table(spark, base, "shop_info"))


POLYNOMIAL_SQL = """
WITH v AS (SELECT shop_id, per_pay::DOUBLE AS x, coalesce(comment_cnt, 0)::DOUBLE AS y FROM shop_info)
SELECT shop_id, [x, x * x, x * x * x, y, x * y, x * x * y, y * y, x * y * y, y * y * y] AS terms FROM v
"""


# ---------------------------------------------------------------- regression

def regression_metrics(ratings: DataFrame) -> DataFrame:
    """Error of predicting each rating by its film's mean: RMSE, MAE and R²."""
    means = ratings.groupBy("movie_id").agg(F.avg("rating").alias("prediction"))
    overall = ratings.agg(F.avg("rating")).scalar()
    scored = ratings.join(means, "movie_id").withColumn("residual", F.col("rating") - F.col("prediction"))
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sqrt(F.avg(F.col("residual") ** 2)).alias("rmse"),
        F.avg(F.abs("residual")).alias("mae"),
        F.sum(F.col("residual") ** 2).alias("sse"),
        F.sum((F.col("rating") - overall) ** 2).alias("sst"))
    return agg.select("rows", "rmse", "mae",
                      F.when(F.col("sst") != 0, 1 - F.col("sse") / F.col("sst")).alias("r2"))


def run_regression_metrics(spark: SparkSession, base: str) -> DataFrame:
    return regression_metrics(read_table(spark, base, "ratings"))


REGRESSION_METRICS_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS p FROM ratings GROUP BY movie_id),
o AS (SELECT avg(rating) AS mu FROM ratings),
s AS (SELECT r.rating - m.p AS e, r.rating AS y FROM ratings r JOIN m USING (movie_id))
SELECT count(*) AS rows, sqrt(avg(e * e)) AS rmse, avg(abs(e)) AS mae,
       CASE WHEN sum((y - o.mu) * (y - o.mu)) <> 0
            THEN 1 - sum(e * e) / sum((y - o.mu) * (y - o.mu)) END AS r2
FROM s, o GROUP BY o.mu
"""


def fit_least_squares(df: DataFrame, label: str, features: list[str]) -> tuple:
    """Ordinary least squares with an intercept (no penalty); returns (model, summary)."""
    data = VectorAssembler(inputCols=features, outputCol="features", handleInvalid="skip").transform(
        df.where(F.col(label).isNotNull()).select(F.col(label).cast("double").alias("label"), *features))
    model = LinearRegression(maxIter=100, tol=1e-6, regParam=0.0, elasticNetParam=0.0,
                             fitIntercept=True).fit(data)
    return model, model.summary


def linear_fit(lines: DataFrame) -> DataFrame:
    model, summary = fit_least_squares(lines, "l_extendedprice", ["l_quantity", "l_discount", "l_tax"])
    c = [float(x) for x in model.coefficients]
    return lines.sparkSession.createDataFrame(
        [(float(model.intercept), c[0], c[1], c[2], float(summary.rootMeanSquaredError), float(summary.r2))],
        "intercept double, coef_quantity double, coef_discount double, coef_tax double, rmse double, r2 double")


def run_linear_regression(spark: SparkSession, base: str) -> DataFrame:
    return linear_fit(read_table(spark, base, "lineitem"))


def cubic_fit(lines: DataFrame) -> DataFrame:
    q = F.col("l_quantity")
    data = lines.select("l_extendedprice", q.alias("q1"), (q * q).alias("q2"), (q * q * q).alias("q3"))
    model, summary = fit_least_squares(data, "l_extendedprice", ["q1", "q2", "q3"])
    c = [float(x) for x in model.coefficients]
    return lines.sparkSession.createDataFrame(
        [(float(model.intercept), c[0], c[1], c[2], float(summary.r2))],
        "intercept double, c1 double, c2 double, c3 double, r2 double")


def run_polynomial_regression(spark: SparkSession, base: str) -> DataFrame:
    return cubic_fit(read_table(spark, base, "lineitem"))


# ---------------------------------------------------------------- classification

def _embedding_points(emb: DataFrame) -> DataFrame:
    # Spark may build the vector before it drops the row, so there has to be an array
    values = F.coalesce(F.col("embedding").cast("array<double>"), F.array().cast("array<double>"))
    return emb.where(F.col("embedding").isNotNull()).select("vec_id", "label", array_to_vector(values).alias("features"))


def label_zero_classifier(emb: DataFrame) -> DataFrame:
    """Logistic regression without intercept: label 0 against the rest.

    Fitted to the rows with a label and a vector; rows without a label are scored too,
    rows without a vector have a null probability and prediction.
    """
    points = _embedding_points(emb)
    fitted = points.where(F.col("label").isNotNull()).withColumn("target", (F.col("label") == 0).cast("double"))
    model = LogisticRegression(featuresCol="features", labelCol="target", fitIntercept=False,
                               maxIter=100).fit(fitted)
    p1 = vector_to_array("probability")[1]
    scored = model.transform(points).select("vec_id", p1.alias("probability"))
    without = emb.where(F.col("embedding").isNull()).select("vec_id", F.lit(None).cast("double").alias("probability"))
    return scored.unionByName(without).withColumn("prediction", (F.col("probability") > 0.5).cast("int"))


def run_logistic_regression(spark: SparkSession, base: str) -> DataFrame:
    return label_zero_classifier(read_table(spark, base, "embeddings"))


def quality_classifier(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Bag of words in 1,000 hashed buckets and logistic regression (10 rounds,
    penalty 0.001), trained on labelled documents, scoring every document."""
    prepared = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    train = prepared.join(labels.where(F.col("quality").isNotNull())
                          .select("doc_id", F.col("quality").cast("double").alias("label")), "doc_id")
    pipeline = Pipeline(stages=[
        Tokenizer(inputCol="text", outputCol="tokens"),
        HashingTF(inputCol="tokens", outputCol="features", numFeatures=1000),
        LogisticRegression(maxIter=10, regParam=0.001),
    ])
    scored = pipeline.fit(train).transform(prepared)
    p1 = vector_to_array("probability")[1]
    return scored.select("doc_id", p1.alias("probability"), (p1 > 0.5).cast("int").alias("prediction"))


def run_text_classifier(spark: SparkSession, base: str) -> DataFrame:
    return quality_classifier(spread_for_cpu(read_table(spark, base, "documents")), read_table(spark, base, "labels"))


# ---------------------------------------------------------------- clustering

def kmeans_summary(emb: DataFrame, k: int = 2, seed: int = 1) -> DataFrame:
    """k-means centres, sizes and total squared error.

    Every row with a vector is a point, repeats included.  Centres are the means
    of the points assigned to them by the final model;
    the cost is recomputed against those centres (k rows, broadcast).
    """
    points = _embedding_points(emb)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=0.0).fit(points)
    assigned = model.transform(points).select(vector_to_array("features").alias("x"),
                                              F.col("prediction").alias("cluster"))
    dims = len(model.clusterCenters()[0])
    centres = assigned.groupBy("cluster").agg(
        F.array(*[F.avg(F.col("x")[i]) for i in range(dims)]).alias("centre"),
        F.count(F.lit(1)).alias("size"))
    # k centres of known dimension: a bounded list, compared in one expression per point
    fixed = [list(r.centre) for r in centres.orderBy("cluster").collect()]
    sq = [sum(((F.col("x")[i] - F.lit(c[i])) ** 2 for i in range(dims)), F.lit(0.0)) for c in fixed]
    cost = assigned.agg(F.sum(F.least(*sq) if len(sq) > 1 else sq[0])).scalar()
    return centres.select(F.col("cluster").cast("int").alias("cluster"), "centre", "size",
                          cost.alias("cost"))


def run_kmeans(spark: SparkSession, base: str) -> DataFrame:
    return kmeans_summary(read_table(spark, base, "embeddings"))


# ---------------------------------------------------------------- factorisation

def als_holdout(ratings: DataFrame, rank: int = 1, rounds: int = 10, reg: float = 0.01,
                seed: int = 7) -> DataFrame:
    """Fit ALS on a hashed 80% of ratings and report RMSE on the other 20%.

    Holdout rows of users or films unseen in training are skipped; the
    baseline predicts the training mean for the same rows.  With so small a penalty
    only a model of few, non-negative factors predicts new ratings better than the mean.
    """
    checkpoint_root(ratings.sparkSession)
    tagged = hash_split(ratings, ["user_id", "movie_id", "ts"], 0.2, seed)
    train = tagged.where(F.col("split") == "train")
    test = tagged.where(F.col("split") == "test")
    als = ALS(rank=rank, maxIter=rounds, regParam=reg, userCol="user_id", itemCol="movie_id",
              ratingCol="rating", coldStartStrategy="drop", nonnegative=True, seed=seed)
    model = als.fit(train)
    mean = train.agg(F.avg("rating")).scalar()
    scored = model.transform(test)
    return scored.agg(
        F.sqrt(F.avg((F.col("rating") - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("rating") - mean) ** 2)).alias("baseline_rmse"),
        F.count(F.lit(1)).alias("holdout_rows"))


def run_als(spark: SparkSession, base: str) -> DataFrame:
    return als_holdout(read_table(spark, base, "ratings"))

