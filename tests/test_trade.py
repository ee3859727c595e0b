import pytest

from marketlens.plans import trade
from marketlens.sources.tables import read_table
from tests.compare import assert_matches_sql

CASES = [
    (trade.run_top_daily_revenue, trade.TOP_DAILY_REVENUE_SQL, False),
    (trade.run_shop_revenue, trade.SHOP_REVENUE_SQL, True),
    (trade.run_popular_shops, trade.POPULAR_SHOPS_SQL, False),
    (trade.run_cohort_retention, trade.COHORT_RETENTION_SQL, False),
    (trade.run_daily_top_shops, trade.DAILY_TOP_SHOPS_SQL, False),
    (trade.run_streak_retention, trade.STREAK_RETENTION_SQL, False),
    (trade.run_most_viewed, trade.MOST_VIEWED_SQL, True),
    (trade.run_shop_views, trade.SHOP_VIEWS_SQL, False),
    (trade.run_city_spend, trade.CITY_SPEND_SQL, False),
    (trade.run_category_spend, trade.CATEGORY_SPEND_SQL, False),
    (trade.run_daily_pay_view, trade.DAILY_PAY_VIEW_SQL, True),
    (trade.run_daily_calendar, trade.DAILY_CALENDAR_SQL, False),
    (trade.run_shop_city_province, trade.SHOP_CITY_PROVINCE_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_trade_reports_match_sql(spark, base, duck, job, sql, ordered):
    assert_matches_sql(job(spark, base), duck, sql, ordered=ordered)


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
def test_trade_reports_on_odd_rows(spark, odd, duck_odd, job, sql, ordered):
    assert_matches_sql(job(spark, odd), duck_odd, sql, ordered=ordered)


def test_daily_revenue_example(spark):
    pay = spark.createDataFrame(
        [(1, 5, "2016-01-01 10:00:00"), (2, 5, "2016-01-01 11:00:00"), (1, 5, "2016-01-05 09:00:00")],
        "user_id long, shop_id long, pay_time string",
    ).selectExpr("user_id", "shop_id", "cast(pay_time as timestamp) as pay_time")
    shops = spark.createDataFrame([(5, "c", 10)], "shop_id long, city_name string, per_pay int")
    row = trade.top_daily_revenue(pay, shops).collect()[0]
    assert str(row.daily_revenue) == "15.00" and row.active_days == 2


def test_cohort_and_streak_examples(spark):
    import datetime as dt
    day0 = dt.datetime(2016, 6, 1, 12)
    rows = [("A", 0), ("A", 0), ("A", 1), ("A", 2), ("B", 0), ("B", 2), ("C", 0)]
    views = spark.createDataFrame(
        [(ord(u), 9, day0 + dt.timedelta(days=d)) for u, d in rows],
        "user_id long, shop_id long, view_time timestamp")
    out = {(r.cohort_day.day, r.offset): r.rate for r in
           trade.cohort_retention(views, [9], dt.date(2016, 6, 1), dt.date(2016, 6, 30)).collect()}
    assert out[(1, 1)] == pytest.approx(1 / 3) and out[(1, 2)] == pytest.approx(2 / 3)
    pay = spark.createDataFrame([(1, 9, day0)], "user_id long, shop_id long, pay_time timestamp")
    info = spark.createDataFrame([(9, 1)], "shop_id long, per_pay int")
    streak = {r.streak_days: r.rate for r in trade.streak_retention(
        views, pay, info, dt.date(2016, 6, 1), dt.date(2016, 6, 1), 2).collect()}
    assert streak[0] == 1.0 and streak[1] == pytest.approx(1 / 3) and streak[2] == pytest.approx(1 / 3)


def test_scan_prunes_columns_and_pushes_filters(spark, base):
    import datetime as dt
    df = trade.shop_views(read_table(spark, base, "user_view"), 17,
                          dt.date(2016, 1, 1), dt.date(2016, 6, 30))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(shop_id,17)" in plan
    assert "ReadSchema: struct<shop_id:bigint,view_time:timestamp>" in plan
