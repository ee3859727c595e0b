"""Laws of results whose exact values are open: recommendations and forecasts."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from marketlens.plans import forecast, recommend
from marketlens.sources.tables import read_table


@pytest.mark.parametrize("films", [7, 4096])
def test_recommendations_leave_out_rated_films(spark, small, monkeypatch, films):
    monkeypatch.setattr(recommend, "FILMS", films)
    rows = recommend.run_recommendations(spark, small).collect()
    rated, titles = {}, {r.movie_id: r.title for r in read_table(spark, small, "movies").collect()}
    for r in read_table(spark, small, "ratings").collect():
        rated.setdefault(r.user_id, set()).add(r.movie_id)
    films, found = set().union(*rated.values()), {}
    for r in sorted(rows, key=lambda r: (r.user_id, r["rank"])):
        found.setdefault(r.user_id, []).append(r)
        assert r.movie_id in films - rated[r.user_id] and r.title == titles.get(r.movie_id)
    for user, seen in rated.items():
        best = found.get(user, [])
        assert [r["rank"] for r in best] == list(range(1, min(10, len(films - seen)) + 1))
        assert [(-r.prediction, r.movie_id) for r in best] == sorted((-r.prediction, r.movie_id) for r in best)


def test_recommendations_are_the_model_s_best(spark):
    # ratings made up for the test: two tastes, and one user of each who has not seen one film
    likes = [(u, m, 5.0 if u % 2 == m % 2 else 1.0, 0) for u in range(20) for m in range(8) if (u, m) not in {(0, 2), (0, 3), (1, 2), (1, 3)}]
    ratings = spark.createDataFrame(likes, "user_id long, movie_id long, rating float, ts long")
    movies = spark.createDataFrame([(2, "Two")], "movie_id long, title string")
    got = {(r.user_id, r["rank"]): (r.movie_id, r.title) for r in recommend.recommendations(ratings, movies, rank=2).collect()}
    assert got == {(0, 1): (2, "Two"), (0, 2): (3, None), (1, 1): (3, None), (1, 2): (2, "Two")}


def test_forecast_beats_repeating_and_knows_nothing_later(spark, base):
    pay, shops, cut = read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"), dt.date(2016, 6, 16)
    rows = forecast.run_payment_forecast(spark, base).collect()
    counts = {(r.shop_id, r.day): r.payments for r in forecast.daily_payments(pay).collect()}
    assert len(rows) == 14 * shops.count() and all(r.actual == counts.get((r.shop_id, r.day), 0) and r.forecast >= 0 for r in rows)
    error = sum((r.forecast - r.actual) ** 2 for r in rows)
    repeated = sum((counts.get((r.shop_id, r.day - dt.timedelta(14)), 0) - r.actual) ** 2 for r in rows)
    assert error < 0.8 * repeated
    before = forecast.forecast_payments(pay.where(F.to_date("pay_time") <= F.lit(cut)), shops, cut).collect()
    assert {(r.shop_id, r.day): round(r.forecast, 9) for r in before} == {(r.shop_id, r.day): round(r.forecast, 9) for r in rows}
    assert {r.forecast for r in forecast.forecast_payments(pay.limit(0), shops, cut).collect()} == {0.0}
