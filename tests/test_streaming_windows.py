import pytest

from marketlens.streaming import state
from tests.compare import assert_matches_sql, duck_connection


@pytest.fixture(scope="module")
def duck_small(small):
    return duck_connection(small)


def test_batch_word_counts_add_up_to_the_total(spark, small, duck):
    from tests.compare import duck_connection
    per_batch = state.run_batch_word_count(spark, small)
    totals = per_batch.groupBy("word").sum("occurrences").withColumnRenamed("sum(occurrences)", "occurrences")
    assert_matches_sql(totals.selectExpr("word", "cast(occurrences as long) as occurrences"),
                       duck_connection(small), state.STREAM_WORD_COUNT_SQL)


def _landing_run(spark, base, name, build, keys, duck, sql, order):
    """Feed a table to a stream in two arrivals; the second run restarts from the checkpoint."""
    import os
    import shutil

    from marketlens.session import scratch_path
    from marketlens.sources.tables import stream_table
    from marketlens.streaming import runner
    from tests.streams import stage
    full = stage(spark, base, name, 4, order)
    landing = scratch_path(spark, "landing")
    os.makedirs(f"{landing}/{name}.parquet")
    files = sorted(f for f in os.listdir(f"{full}/{name}.parquet") if f.endswith(".parquet"))
    out, ck = scratch_path(spark, "out"), scratch_path(spark, "ck")
    for i, chunk in enumerate((files[:2], files[2:])):
        for j, f in enumerate(chunk):
            target = f"{landing}/{name}.parquet/{f}"
            shutil.copy(f"{full}/{name}.parquet/{f}", target)
            stamp = 1_700_000_000 + 10 * (2 * i + j)
            os.utime(target, (stamp, stamp))
        result = runner.upsert_run(build(stream_table(spark, landing, name, 1)), keys, name,
                                   checkpoint=ck, out=out)
    return result


def test_running_count_resumes_after_a_stop(spark, base, duck):
    from pyspark.sql import functions as F
    result = _landing_run(spark, base, "user_pay",
                          lambda s: s.groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows")),
                          ["shop_id"], duck, None, "pay_time")
    assert_matches_sql(state.with_total(result), duck, state.RUNNING_COUNT_SQL)


def test_word_count_resumes_after_a_stop(spark, small, duck):
    from pyspark.sql import functions as F
    from tests.compare import duck_connection
    result = _landing_run(spark, small, "documents",
                          lambda s: state.stream_words(s).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")),
                          ["word"], duck, None, "doc_id")
    assert_matches_sql(result, duck_connection(small), state.STREAM_WORD_COUNT_SQL)


def _with_late_slice(spark, base, name, time, hours):
    """A stream of a table, file by file, in which a slice from its middle arrives last."""
    import os

    from pyspark.sql import functions as F

    from marketlens.session import scratch_path
    raw = spark.read.parquet(f"{base}/{name}.parquet")
    middle = raw.agg(F.percentile_approx(F.unix_seconds(F.col(time).cast("timestamp")), 0.5)).first()[0]
    late = F.coalesce(F.unix_seconds(F.col(time).cast("timestamp")).between(middle, middle + hours * 3600), F.lit(False))
    landing = scratch_path(spark, f"late-{name}")
    for i, part in enumerate([raw.where(~late), raw.where(late)]):
        assert part.count()
        part.coalesce(1).write.parquet(f"{landing}/p{i}")
        for f in os.listdir(f"{landing}/p{i}"):
            os.utime(f"{landing}/p{i}/{f}", (1_700_000_000 + 10 * i,) * 2)
    return (spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")
            .withColumn(time, F.col(time).cast("timestamp")))


def test_rolling_aggregates_follow_event_time_however_late_rows_arrive(spark, small, duck_small):
    from marketlens.session import scratch_path
    stream, folder = _with_late_slice(spark, small, "events", "ts", 6), scratch_path(spark, "late-rolling")
    assert_matches_sql(state.rolling_aggregates(stream, folder), duck_small, state.ROLLING_AGG_SQL)
    # a second run goes on from the first one's checkpoints and adds nothing
    assert_matches_sql(state.rolling_aggregates(stream, folder), duck_small, state.ROLLING_AGG_SQL)


def _payments_in_two_files(spark, first, second):
    """A stream of made-up payments that arrive in two batches."""
    import os

    from marketlens.session import scratch_path
    landing, schema = scratch_path(spark, "made-up"), "user_id long, shop_id long, pay_time timestamp"
    for i, rows in enumerate([first, second]):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{landing}/p{i}")
        for f in os.listdir(f"{landing}/p{i}"):
            os.utime(f"{landing}/p{i}/{f}", (1_700_000_000 + 10 * i,) * 2)
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{landing}/*")


def test_a_change_retracts_the_old_count(spark):
    from marketlens.session import scratch_path
    stream = _payments_in_two_files(spark, [(1, 5, None), (1, 5, None), (None, 5, None)], [(1, 5, None), (2, 5, None), (None, 5, None)])
    changes = state.payment_changelog(stream, scratch_path(spark, "changes"))
    assert {tuple(r) for r in changes.collect()} == {
        (1, 2, True, 1), (None, 1, True, 1), (1, 2, False, 2), (1, 3, True, 2), (2, 1, True, 1), (None, 1, False, 2), (None, 2, True, 2)}
    assert {tuple(r) for r in state.net_of_changes(changes).collect()} == {(1, 3), (2, 1), (None, 2)}
