"""Rules that the ordinary tables do not exercise: late files, overlong numbers, failed reads, long windows."""

import datetime as dt

import pytest

from marketlens.plans import activity, logs, ratings, text, trade
from marketlens.sources.tables import read_table
from tests.compare import assert_matches_sql

CASES = [(text.run_postings, text.POSTINGS_SQL), (ratings.run_genre_means, ratings.GENRE_MEANS_SQL), (trade.run_weekly_views, trade.WEEKLY_VIEWS_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_reports_match_sql(spark, base, duck, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, base), duck, sql)
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_overlong_numbers_in_request_lines(spark):
    lines = spark.createDataFrame([("99999999999,5,/a",), ("200,99999999999999999999,/a",), ("bad",)], "line string")
    counts = logs.status_counts(lines).first()
    assert (counts.successes, counts.failures, counts.bad) == (1, 1, 1)
    assert {r.bucket: r.requests for r in logs.latency_histogram(lines).collect()}["50+"] == 1


def test_split_keeps_a_final_line_break(spark):
    turns = spark.createDataFrame([(1, 1, "a b \n"), (2, 1, "a b  ")], "conv_id long, turn long, text string")
    got = [(r.conv_id, r.piece) for r in text.split_lateral(turns).collect()]
    assert sorted(got) == [(1, "\n"), (1, "a"), (1, "b"), (2, "a"), (2, "b")]


def test_counter_store_does_not_take_a_failed_read_for_a_new_store(spark, tmp_path):
    (tmp_path / "applied").mkdir()
    (tmp_path / "applied" / "part-0.parquet").write_text("damaged on purpose for this test")
    store = activity.CounterStore(spark, str(tmp_path))
    with pytest.raises(Exception, match="footer"):
        store.latest_version()


def test_windows_beyond_the_day_mask_are_refused(spark, base):
    with pytest.raises(ValueError):
        trade.cohort_retention(read_table(spark, base, "user_view"), [17], dt.date(2016, 1, 1), dt.date(2016, 4, 1))
