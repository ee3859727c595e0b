"""Customer value, chances of another payment, rolling visitors, similar films and the random walk over shops."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.operators import graph as g
from marketlens.plans import customers, graph, similar
from marketlens.sources.tables import read_table
from tests.compare import assert_matches_sql

CASES = [
    (customers.run_customer_value, customers.CUSTOMER_VALUE_SQL),
    (customers.run_rolling_visitors, customers.ROLLING_VISITORS_SQL),
    (similar.run_similar_films, similar.SIMILAR_FILMS_SQL),
]
CUT = dt.datetime(2016, 6, 24, tzinfo=dt.timezone.utc)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_match_sql(spark, base, duck, job, sql):
    assert_matches_sql(job(spark, base), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_match_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_equal_values_score_the_same(spark):
    shops = spark.createDataFrame([(1, 10)], "shop_id long, per_pay int")
    paid = [(1, 1), (2, 1), (3, 2), (4, 3), (None, 9)]
    pay = spark.createDataFrame([(u, 1, CUT) for u, n in paid for _ in range(n)], "user_id long, shop_id long, pay_time timestamp")
    rows = customers.customer_value(pay, shops).orderBy("user_id").collect()
    assert [(r.spend, r.spend_score, r.recency_score) for r in rows] == [(10, 1, 1), (10, 1, 1), (20, 3, 1), (30, 4, 1)]
    assert customers.customer_value(pay.limit(0), shops).collect() == []


def test_a_visitor_counts_until_the_span_has_passed(spark):
    shops = spark.createDataFrame([(1,), (2,)], "shop_id long")
    views = spark.createDataFrame([(7, 1, dt.datetime(2016, 3, d, 12, tzinfo=dt.timezone.utc)) for d in (1, 3, 3)],
                                  "user_id long, shop_id long, view_time timestamp")
    rows = customers.rolling_visitors(views, shops, dt.date(2016, 3, 2), dt.date(2016, 4, 2)).collect()
    got = {(r.shop_id, r.day): tuple(r)[2:] for r in rows}
    assert len(got) == len(rows) == 2 * 32 and {v for (s, _), v in got.items() if s == 2} == {(0, 0, 0)}
    expected = {(3, 2): (0, 1, 1), (3, 3): (1, 1, 1), (3, 8): (0, 1, 1), (3, 9): (0, 1, 1), (3, 10): (0, 0, 1), (4, 1): (0, 0, 1), (4, 2): (0, 0, 0)}
    assert {d: got[1, dt.date(2016, *d)] for d in expected} == expected


def test_repeat_chances_beat_the_share_and_know_nothing_later(spark, base):
    pay = read_table(spark, base, "user_pay")
    rows = customers.run_repeat_buyers(spark, base).collect()
    before, after = pay.where(F.col("pay_time") < F.lit(CUT)), pay.where(F.col("pay_time") >= F.lit(CUT))
    again = {r.user_id for r in after.where(F.col("pay_time") < F.lit(CUT + dt.timedelta(7))).select("user_id").distinct().collect()}
    assert {r.user_id for r in rows} == {r.user_id for r in before.select("user_id").distinct().collect()}
    assert all(0 < r.chance < 1 and r.paid_again == (r.user_id in again) for r in rows)

    def loss(pairs):
        return -sum(math.log(p if paid else 1 - p) for p, paid in pairs) / len(rows)
    share = sum(r.paid_again for r in rows) / len(rows)
    assert loss([(r.chance, r.paid_again) for r in rows]) <= 0.95 * loss([(share, r.paid_again) for r in rows])
    alone = {r.user_id: r.chance for r in customers.repeat_chances(before, CUT).collect()}
    assert alone == pytest.approx({r.user_id: r.chance for r in rows}, abs=1e-6)


@pytest.mark.parametrize("days_before,chance", [((1,), 0.5), ((20,), 0.25), ((20, 3), 0.75)])
def test_repeat_chances_of_a_single_customer(spark, days_before, chance):
    pay = spark.createDataFrame([(1, CUT - dt.timedelta(d)) for d in days_before], "user_id long, pay_time timestamp")
    assert [tuple(r) for r in customers.repeat_chances(pay, CUT).collect()] == [(1, pytest.approx(chance), False)]
    assert customers.repeat_chances(pay.limit(0), CUT).collect() == []


def test_similar_films_do_not_depend_on_the_blocks(spark, small, monkeypatch):
    ratings = read_table(spark, small, "ratings")
    whole = {tuple(r) for r in similar.similar_films(ratings, least_common=2).collect()}
    monkeypatch.setattr(similar, "FILMS", 200)
    monkeypatch.setattr(similar, "USERS", 3)
    assert whole and whole == {tuple(r) for r in similar.similar_films(ratings, least_common=2).collect()}
    assert similar.similar_films(ratings.limit(0)).collect() == []


def _walk(ids: list[int], edges: list[tuple[int, int, int]]) -> dict[int, float]:
    """Scores of the walk from its linear equations."""
    n, at = len(ids), {v: i for i, v in enumerate(ids)}
    moves = np.zeros((n, n))
    for src, dst, weight in edges:
        moves[at[dst], at[src]] += weight
    leaving = moves.sum(axis=0)
    moves = np.where(leaving > 0, 0.85 * moves / np.maximum(leaving, 1) + 0.15 / n, 1 / n)
    equations = np.vstack([moves - np.eye(n), np.ones(n)])
    return dict(zip(ids, np.linalg.lstsq(equations, np.append(np.zeros(n), 1.0), rcond=None)[0]))


def test_walk_solves_its_equations(spark):
    edges = [(1, 2, 3), (1, 3, 1), (2, 3, 5), (3, 1, 1), (3, 4, 1)]  # 4 leads nowhere, 5 is alone
    v = spark.createDataFrame([(i,) for i in range(1, 6)], "id long")
    e = spark.createDataFrame(edges, "src long, dst long, weight long")
    got = {r.id: r.score for r in g.visit_shares(v, e, "weight").collect()}
    assert got == pytest.approx(_walk([1, 2, 3, 4, 5], edges), abs=1e-10)
    assert {r.score for r in g.visit_shares(v, e.limit(0), "weight").collect()} == {0.2}
    assert g.visit_shares(v.limit(0), e.limit(0), "weight").collect() == []


def test_shop_rank_solves_its_equations(spark, odd):
    vertices, edges = graph._load(spark, odd)
    want = _walk([r.id for r in vertices.collect()], [tuple(r) for r in edges.collect()])
    assert {r.shop_id: r.score for r in graph.run_shop_rank(spark, odd).collect()} == pytest.approx(want, abs=1e-10)
