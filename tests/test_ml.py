import numpy as np
import pytest

from marketlens.plans import ml
from tests.compare import assert_matches_sql

CASES = [
    (ml.run_ngrams, ml.NGRAMS_SQL),
    (ml.run_tfidf, ml.TFIDF_SQL),
    (ml.run_one_hot, ml.ONE_HOT_SQL),
    (ml.run_polynomial, ml.POLYNOMIAL_SQL),
    (ml.run_regression_metrics, ml.REGRESSION_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_ml_match_sql(spark, base, duck, job, sql):
    assert_matches_sql(job(spark, base), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_ml_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_split_is_seeded_and_near_one_fifth(spark, base):
    a = ml.run_split(spark, base)
    b = ml.run_split(spark, base)
    assert a.exceptAll(b).count() == 0
    rows = a.count()
    share = a.where("split = 'test'").count() / rows
    assert rows >= 10_000 and abs(share - 0.2) <= 0.01


def test_linear_regression_matches_numpy(spark, base, duck):
    got = ml.run_linear_regression(spark, base).collect()[0]
    data = np.array(duck.sql("SELECT l_quantity, l_discount, l_tax, l_extendedprice FROM lineitem").fetchall(),
                    dtype=float)
    x = np.column_stack([np.ones(len(data)), data[:, :3]])
    beta, *_ = np.linalg.lstsq(x, data[:, 3], rcond=None)
    for g, w in zip([got.intercept, got.coef_quantity, got.coef_discount, got.coef_tax], beta):
        assert abs(g - w) <= 1e-3 * max(1.0, abs(w))
    resid = data[:, 3] - x @ beta
    r2 = 1 - (resid ** 2).sum() / ((data[:, 3] - data[:, 3].mean()) ** 2).sum()
    assert abs(got.r2 - r2) < 1e-6


def test_cubic_regression_matches_numpy(spark, base, duck):
    got = ml.run_polynomial_regression(spark, base).collect()[0]
    data = np.array(duck.sql("SELECT l_quantity, l_extendedprice FROM lineitem").fetchall(), dtype=float)
    q = data[:, 0]
    x = np.column_stack([np.ones(len(q)), q, q ** 2, q ** 3])
    beta, *_ = np.linalg.lstsq(x, data[:, 1], rcond=None)
    for g, w in zip([got.intercept, got.c1, got.c2, got.c3], beta):
        assert abs(g - w) <= 1e-3 * max(1.0, abs(w))


def test_logistic_regression_reaches_the_likelihood_optimum(spark, base):
    pdf = ml.run_logistic_regression(spark, base).toPandas().sort_values("vec_id")
    emb = spark.read.parquet(f"{base}/embeddings.parquet").toPandas().sort_values("vec_id")
    x = np.array(emb["embedding"].tolist(), dtype=float)
    y = (emb["label"].values == 0).astype(float)
    w = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-9 * np.eye(len(w)), x.T @ (p - y))

    def loss(p):
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    got = pdf["probability"].values
    assert ((got >= 0) & (got <= 1)).all()
    assert loss(got) <= loss(1 / (1 + np.exp(-x @ w))) + 1e-4
    assert (pdf["prediction"].values == (got > 0.5)).all()


def test_logistic_regression_keeps_rows_without_label_or_vector(spark, odd):
    got = ml.run_logistic_regression(spark, odd)
    rows = spark.read.parquet(f"{odd}/embeddings.parquet")
    assert got.count() == rows.count()
    assert got.where("probability IS NULL AND prediction IS NULL").count() == rows.where("embedding IS NULL").count()


def test_text_classifier_laws(spark, base):
    pdf = ml.run_text_classifier(spark, base).toPandas()
    labels = spark.read.parquet(f"{base}/labels.parquet").toPandas()
    merged = pdf.merge(labels, on="doc_id")
    assert pdf["probability"].between(0, 1).all()
    assert len(pdf) == spark.read.parquet(f"{base}/documents.parquet").count()
    majority = max(merged["quality"].mean(), 1 - merged["quality"].mean())
    assert (merged["prediction"] == merged["quality"]).mean() >= majority - 0.02


def test_kmeans_laws(spark, base):
    rows = ml.run_kmeans(spark, base).collect()
    pts = np.array([r.embedding for r in spark.read.parquet(f"{base}/embeddings.parquet").collect()], dtype=float)
    centres = np.array([r.centre for r in sorted(rows, key=lambda r: r.cluster)])
    d = ((pts[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    assign = d.argmin(axis=1)
    assert sorted(np.bincount(assign, minlength=2).tolist()) == sorted(r.size for r in rows)
    assert abs(rows[0].cost - d.min(axis=1).sum()) < 1e-6 * max(1, rows[0].cost)
    assert rows[0].cost <= ((pts - pts.mean(axis=0)) ** 2).sum() + 1e-9


def test_als_holdout_laws(spark, base):
    r = ml.run_als(spark, base).collect()[0]
    total = spark.read.parquet(f"{base}/ratings.parquet").count()
    assert r.rmse < r.baseline_rmse and np.isfinite(r.baseline_rmse)
    assert 0.15 * total <= r.holdout_rows <= 0.25 * total


def test_hashed_tfidf_shape(spark, small):
    out = ml.run_tfidf_hashed(spark, small).collect()
    assert all(len(r.tfidf) == 20 for r in out)
