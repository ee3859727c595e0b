import os

import pytest

from marketlens.plans import activity, storage
from marketlens.session import local_path
from tests.compare import assert_matches_sql

CASES = [
    (storage.run_format_roundtrip, storage.FORMAT_ROUNDTRIP_SQL),
    (storage.run_columnar_load, storage.COLUMNAR_LOAD_SQL),
    (storage.run_external_partitions, storage.EXTERNAL_PARTITIONS_SQL),
    (storage.run_partition_replace, storage.PARTITION_REPLACE_SQL),
    (storage.run_nested_profile, storage.NESTED_PROFILE_SQL),
    (storage.run_libsvm_roundtrip, storage.LIBSVM_ROUNDTRIP_SQL),
    (activity.run_last_view, activity.LAST_VIEW_SQL),
    (activity.run_cogroup, activity.COGROUP_SQL),
    (activity.run_hour_map, activity.HOUR_MAP_SQL),
    (activity.run_history_build, activity.HISTORY_BUILD_SQL),
    (activity.run_history_lookup, activity.HISTORY_LOOKUP_SQL),
    (activity.run_counter_merge, activity.COUNTER_MERGE_SQL),
    (activity.run_observed_metrics, activity.OBSERVED_METRICS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_storage_match_sql(spark, base, duck, job, sql):
    assert_matches_sql(job(spark, base), duck, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_storage_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_matches_sql(job(spark, odd), duck_odd, sql)


def test_dropping_external_table_keeps_files(spark, small):
    from marketlens.session import scratch_path
    from marketlens.sources.tables import read_table
    root = scratch_path(spark, "ext-test")
    storage.external_monthly_table(read_table(spark, small, "user_pay"), root, "ext_keep_files")
    assert not spark.catalog.tableExists("ext_keep_files")
    folders = [d for d in os.listdir(local_path(root)) if d.startswith("month=")]
    assert len(folders) == 6


def test_history_example(spark):
    import datetime as dt
    pay = spark.createDataFrame(
        [(7, 1, dt.datetime(2024, 1, 1, 10, 5)), (7, 2, dt.datetime(2024, 1, 1, 10, 40)),
         (7, 3, dt.datetime(2024, 1, 2, 9, 0))], "user_id long, shop_id long, pay_time timestamp")
    shops = spark.createDataFrame([(2, "c", 5, "x")], "shop_id long, city_name string, per_pay int, cate_2_name string")
    rows = activity.lookup_history(activity.build_history(pay), shops, 7,
                                   dt.date(2024, 1, 1), dt.date(2024, 1, 2)).collect()
    assert [(r.row_key, r.shop_id) for r in rows] == [("000000072024010110", 2)]


def test_counter_merge_is_idempotent(spark):
    import datetime as dt
    from marketlens.session import scratch_path
    t = dt.datetime(2016, 6, 2)
    store = activity.CounterStore(spark, scratch_path(spark, "counter-test"))
    store.apply("a", spark.createDataFrame([(1, 5, t)], "shop_id long, trade_count long, update_time timestamp"))
    d = spark.createDataFrame([(1, 2, t), (2, 1, t)], "shop_id long, trade_count long, update_time timestamp")
    first = sorted(store.apply("b", d).collect())
    again = sorted(store.apply("b", d).collect())
    assert first == again and [r.trade_count for r in first] == [7, 1]
