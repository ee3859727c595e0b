import pytest

from marketlens.session import scratch_path
from marketlens.sources.tables import read_table, stream_table
from marketlens.streaming import live
from tests.compare import assert_matches_sql
from tests.streams import stage

CASES = [
    (live.run_live_shop_counts, live.LIVE_SHOP_COUNTS_SQL),
    (live.run_live_city_counts, live.LIVE_CITY_COUNTS_SQL),
    (live.run_leaderboard, live.LEADERBOARD_SQL),
    (live.run_province_counts, live.PROVINCE_COUNTS_SQL),
    (live.run_lookup, live.LOOKUP_SQL),
    (live.run_route_by_parity, live.ROUTE_BY_PARITY_SQL),
    (live.run_fanout, live.FANOUT_SQL),
    (live.run_live_history, live.LIVE_HISTORY_SQL),
    (live.run_live_totals, live.LIVE_TOTALS_SQL),
    (live.run_ingest_resume, live.INGEST_RESUME_SQL),
    (live.run_late_event_audit, live.LATE_EVENT_AUDIT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_live_match_sql(spark, base, duck, job, sql):
    assert_matches_sql(job(spark, base), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_live_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_live_counts_survive_restart_over_many_batches(spark, base, duck):
    import os
    import shutil
    full = stage(spark, base, "pay_topic", 6)  # in no order: most records are late
    landing = scratch_path(spark, "landing")
    os.makedirs(f"{landing}/pay_topic.parquet")
    files = sorted(f for f in os.listdir(f"{full}/pay_topic.parquet") if f.endswith(".parquet"))
    folder = scratch_path(spark, "counts")
    for i, chunk in enumerate((files[:3], files[3:])):
        for j, f in enumerate(chunk):
            target = f"{landing}/pay_topic.parquet/{f}"
            shutil.copy(f"{full}/pay_topic.parquet/{f}", target)
            # files arrive one after another: the stream takes them in modification order
            stamp = 1_700_000_000 + 10 * (3 * i + j)
            os.utime(target, (stamp, stamp))
        got = live.distinct_pair_counts(live.decoded(stream_table(spark, landing, "pay_topic", 1)), "shop_id", folder)
    want = live.TOPIC_DECODE + "SELECT shop_id, count(DISTINCT pay_time) AS trade_count FROM v GROUP BY shop_id"
    assert_matches_sql(got, duck, want)


def test_quarantine_keeps_every_malformed_record(spark, base, duck):
    out = scratch_path(spark, "q")
    got = live.quarantine(spark, stream_table(spark, base, "pay_topic"), out)
    valid = live.run_lookup(spark, base).count()
    assert got.count() + valid == read_table(spark, base, "pay_topic").count()


def test_retried_fanout_delivers_once_to_each_sink(spark):
    import datetime as dt

    from marketlens.streaming import runner
    root = scratch_path(spark, "fanout-retry")
    deliver = live.fanout_writer(f"{root}/log", f"{root}/topic", f"{root}/history")
    # payments made up for the test: two of one user and hour, and one without a user
    early, late = dt.datetime(2016, 3, 1, 10, 5), dt.datetime(2016, 3, 1, 10, 50)
    rows = [(0, 1, 7, 3, late), (0, 2, 7, 4, early), (0, 3, None, 5, early)]
    batch = spark.createDataFrame(rows, live.LOGGED)
    deliver(batch, 0)
    deliver(batch, 0)
    assert sorted(map(tuple, live.read_log(spark, f"{root}/log").collect()), key=lambda r: r[1]) == rows
    topic = runner.read_batches(spark, f"{root}/topic").select("key", "value").collect()
    assert sorted(map(tuple, topic), key=lambda r: r[1]) == [
        ("7", "3,2016-03-01 10:50:00"), ("7", "4,2016-03-01 10:05:00"), (None, "5,2016-03-01 10:05:00")]
    assert [tuple(r) for r in live.read_bills(spark, f"{root}/history").collect()] == [("000000072016030110", 7, 3, late)]


def test_merged_history_keeps_every_bill_and_few_folders(spark, base, duck, monkeypatch):
    import os

    from marketlens.plans.activity import build_history
    from marketlens.session import local_path
    from marketlens.streaming import runner
    monkeypatch.setattr(runner, "MERGE_EVERY", 2)
    root = scratch_path(spark, "history-merge")
    runner.write_initial(build_history(read_table(spark, base, "user_pay")), f"{root}/history")
    staged = stage(spark, base, "pay_topic", 9)
    got = live.live_history(stream_table(spark, staged, "pay_topic", 1), f"{root}/history", f"{root}/aside", f"{root}/checkpoint")
    assert_matches_sql(got, duck, live.LIVE_HISTORY_SQL)
    batches = [d for d in os.listdir(local_path(f"{root}/history")) if d.startswith("batch_id=")]
    kept = [d for d in batches if os.listdir(local_path(f"{root}/history/{d}"))]
    assert len(kept) <= 6
    aside = runner.read_batches(spark, f"{root}/aside").count()
    usable = live.decoded(read_table(spark, base, "pay_topic")).where("user_id is not null").count()
    assert aside + usable == read_table(spark, base, "pay_topic").count()


def test_broken_merge_is_passed_over():
    from marketlens.streaming.runner import current_attempts
    plain = [(0, "1-a"), (1, "2-a"), (1, "3-b")]
    assert current_attempts(plain) == {0: "1-a", 1: "3-b"}
    assert current_attempts([*plain, (1, "merged-4")]) == {0: "1-a", 1: "3-b"}
    assert current_attempts([*plain, (1, "merged-4"), (2, "5-a")]) == {1: "merged-4", 2: "5-a"}
