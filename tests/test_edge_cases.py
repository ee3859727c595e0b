import datetime as dt

from marketlens.operators import cells
from marketlens.plans import logs, ratings, text, trade, traffic
from marketlens.sources.tables import schema_of


def empty(spark, name):
    return spark.createDataFrame([], schema_of(name))


def test_reports_on_empty_tables(spark):
    pay, shops, views = empty(spark, "user_pay"), empty(spark, "shop_info"), empty(spark, "user_view")
    assert trade.top_daily_revenue(pay, shops).count() == 0
    assert trade.shop_revenue(pay, shops).count() == 0
    assert trade.daily_top_shops(pay, shops).count() == 0
    assert trade.most_viewed(views, shops).count() == 0
    streak = trade.streak_retention(views, pay, shops, dt.date(2016, 6, 1), dt.date(2016, 6, 3), 2).collect()
    assert len(streak) == 9
    assert {(r.streak_days, r.rate) for r in streak} == {(0, 1.0), (1, 0.0), (2, 0.0)}
    cohort = trade.cohort_retention(views, [1], dt.date(2016, 6, 1), dt.date(2016, 6, 3)).collect()
    assert len(cohort) == 3 and all(r.rate == 0.0 and r.cohort_size == 0 for r in cohort)
    assert traffic.daily(empty(spark, "site_traffic")).count() == 0
    by_region = traffic.by_region(empty(spark, "site_traffic"), empty(spark, "traffic_dims"), 0, 10)
    assert by_region.count() == 0
    status = logs.status_counts(empty(spark, "request_log")).collect()[0]
    assert (status.successes, status.failures, status.bad) == (0, 0, 0)
    hist = logs.latency_histogram(empty(spark, "request_log")).collect()
    assert sorted(r.requests for r in hist) == [0] * 5
    assert text.word_count(empty(spark, "documents")).count() == 0
    assert ratings.top_users(empty(spark, "ratings")).count() == 0


def test_ties_break_by_smaller_key(spark):
    pay = spark.createDataFrame(
        [(1, s, dt.datetime(2016, 1, 1, 9)) for s in (5, 3, 4)], "user_id long, shop_id long, pay_time timestamp")
    shops = spark.createDataFrame([(s, "c", 10) for s in (3, 4, 5)], "shop_id long, city_name string, per_pay int")
    assert [r.shop_id for r in trade.top_daily_revenue(pay, shops, 2).collect()] == [3, 4]
    assert [(r.rank, r.shop_id) for r in trade.daily_top_shops(pay, shops, 2).orderBy("rank").collect()] == [
        (1, 3), (2, 4)]


def test_null_keys_group_together(spark):
    writes = spark.createDataFrame(
        [(None, "act", "click", 1, "1.0", None), (None, "act", "click", 2, "2.0", None),
         ("7", "act", "click", 1, "5.0", None)],
        "row_key string, family string, qualifier string, version long, value string, ts timestamp")
    got = sorted((r.row_key or "", r.version, r.value) for r in cells.put(writes).collect())
    assert got == [("", 2, "2.0"), ("7", 1, "5.0")]


def test_request_lines_with_blanks_are_bad(spark):
    # made-up log lines for the test
    lines = spark.createDataFrame([("200,5,/a",), ("200, 5,/a",), (" 200,5,/a",), ("500,77,/b c",), ("",)],
                                  "line string")
    row = logs.status_counts(lines).collect()[0]
    assert (row.successes, row.failures, row.bad) == (1, 1, 3)


def test_shop_views_weekly_grain_starts_on_monday(spark):
    # 2016-01-03 is a Sunday, 2016-01-04 a Monday
    views = spark.createDataFrame(
        [(1, 17, dt.datetime(2016, 1, 3, 12)), (2, 17, dt.datetime(2016, 1, 4, 9)), (3, 17, dt.datetime(2016, 1, 10, 9))],
        "user_id long, shop_id long, view_time timestamp")
    got = sorted((r.period_start, r.views) for r in trade.shop_views(
        views, 17, dt.date(2016, 1, 1), dt.date(2016, 1, 31), grains=("week",)).collect())
    assert got == [(dt.date(2015, 12, 28), 1), (dt.date(2016, 1, 4), 2)]
