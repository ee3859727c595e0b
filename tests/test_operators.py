import datetime as dt
import math
import os
import tempfile

from marketlens.functions.money import percent_text, ratio_half_up
from marketlens.functions.sql import register_add
from marketlens.functions.zodiac import parse_birth_text, sign_of_date
from marketlens.operators import graph, relational
from marketlens.plans import activity, sales, traffic
from marketlens.sources import files
from pyspark.sql import functions as F


def test_profile_counts_missing_and_nan(spark):
    df = spark.createDataFrame([("a", 1.0), ("a", 3.0), ("a", float("nan")), ("a", None), ("b", 2.0)],
                               "g string, x double")
    got = {r.g: r for r in relational.profile(df, ["g"], ["x"]).collect()}
    assert got["a"]["count"] == 2 and got["a"].missing == 2 and got["a"].mean == 2.0
    assert math.isclose(got["a"].deviation, 1.0) and got["b"]["max"] == 2.0


def test_partition_summary_sums_each_partition(spark):
    df = spark.range(0, 100, numPartitions=4)
    rows = relational.partition_summary(df, "id").collect()
    assert sum(r.total for r in rows) == sum(range(100)) and len(rows) == 4


def test_zip_by_position_pairs_rows_in_order(spark):
    left = spark.createDataFrame([(i, f"l{i}") for i in (3, 1, 2)], "k int, v string")
    right = spark.createDataFrame([(i, f"r{i}") for i in (30, 10, 20)], "k int, v string")
    got = sorted((r.v, r.right_v) for r in relational.zip_by_position(left, right, ["k"], ["k"]).collect())
    assert got == [("l1", "r10"), ("l2", "r20"), ("l3", "r30")]


def test_dense_index_is_dense_with_repeats(spark):
    df = spark.createDataFrame([(i % 7,) for i in range(500)], "x int")
    got = relational.dense_index(df, ["x"], partitions=5).collect()
    assert sorted(r.idx for r in got) == list(range(500))
    ordered = sorted(got, key=lambda r: r.idx)
    assert [r.x for r in ordered] == sorted(r.x for r in got)


def test_previous_in_order_carries_across_buckets(spark):
    # one hot key spread over several days, with a null key row
    rows = [(1, dt.datetime(2016, 1, d, h), d * 10 + h) for d in (1, 2, 4) for h in (1, 5)] + [
        (None, dt.datetime(2016, 1, 1, 1), 7), (None, dt.datetime(2016, 1, 3, 1), 8)]
    df = spark.createDataFrame(rows, "k long, t timestamp, v long")
    out = relational.previous_in_order(df, ["k"], ["t"], F.to_date("t"), ["v"]).collect()
    got = {(r.k, r.v): r.prev_v for r in out}
    assert got[(1, 11)] is None and got[(1, 15)] == 11 and got[(1, 21)] == 15 and got[(1, 41)] == 25
    assert got[(None, 7)] is None and got[(None, 8)] == 7


def test_as_of_join_brute_force(spark):
    import random
    rnd = random.Random(3)
    base = dt.datetime(2016, 1, 1)
    facts = [(rnd.randint(1, 3), base + dt.timedelta(hours=rnd.randint(0, 200))) for _ in range(60)]
    versions = [(rnd.randint(1, 3), base + dt.timedelta(hours=rnd.randint(0, 200)), rnd.randint(1, 9))
                for _ in range(60)]
    f = spark.createDataFrame(facts, "k long, t timestamp")
    v = spark.createDataFrame(versions, "k long, vt timestamp, s long")
    got = sorted(relational.latest_at_or_before(f, v, "k", "t", "vt", ["s"], tie_break=-F.col("s"))
                 .select("k", "t", "asof_s", "asof_vt").collect())
    want = []
    for k, t in facts:
        cands = [(vt, -s, s) for kk, vt, s in versions if kk == k and vt <= t]
        best = max(cands) if cands else None
        want.append((k, t, best[2] if best else None, best[0] if best else None))
    assert [tuple(r) for r in got] == sorted(want, key=lambda x: (x[0], x[1], x[2] or 0, x[3] or base))


def test_ratio_and_percent_text(spark):
    df = spark.createDataFrame([(3, 40), (1, 8), (1, 3), (2, 100), (0, 0)], "a long, b long")
    got = df.select(ratio_half_up("a", "b").cast("string").alias("r"), percent_text("a", "b").alias("p")).collect()
    assert [r.r for r in got] == ["0.08", "0.13", "0.33", "0.02", None]
    assert [r.p for r in got] == ["7.5%", "12.5%", "33.33%", "2%", None]


def test_sql_add_function(spark):
    register_add(spark)
    row = spark.sql("SELECT add(1, 2) AS a, add(1.5, NULL) AS b").collect()[0]
    assert row.a == 3.0 and row.b is None


def test_zodiac_examples(spark):
    df = spark.createDataFrame([("01-10-2004",), ("02-10-2004",), ("junk",)], "t string")
    got = [r.s for r in df.select(sign_of_date(parse_birth_text(F.col("t"))).alias("s")).collect()]
    assert got == ["Capricorn", "Aquarius", None]


def test_age_rules_example(spark):
    df = spark.createDataFrame([(dt.date(2000, 12, 31),)], "b date")
    row = df.select(sales.age_on(F.col("b"), dt.date(2024, 1, 1), "days").alias("d"),
                    sales.age_on(F.col("b"), dt.date(2024, 1, 1), "years").alias("y")).collect()[0]
    assert (row.d, row.y) == (23, 24)


def test_weighted_mean_example(spark):
    df = spark.createDataFrame([(1, 10, 1), (1, 5, 2), (2, 3, 0)], "dim_id long, uv long, pv long")
    got = {r.dim_id: r.weighted_uv for r in traffic.weighted_mean(df).collect()}
    assert got == {1: 6, 2: None}


def test_update_edges_and_graph_set_operations(spark):
    edges = spark.createDataFrame([(1, 2, 10), (1, 3, 20), (2, 3, 30)], "src long, dst long, w long")
    vals = spark.createDataFrame([(1, 5)], "src long, delta long")
    got = sorted(tuple(r) for r in graph.update_edges(edges, vals, ["src"], "w").collect())
    assert got == [(1, 2, 15), (1, 3, 25), (2, 3, 30)]
    vertices = graph.build(edges)
    v, e = graph.difference(vertices, edges, spark.createDataFrame([(3,)], "id long"))
    assert sorted(r.id for r in v.collect()) == [1, 2] and [tuple(r) for r in e.collect()] == [(1, 2, 10)]
    assert sorted(tuple(r)[:2] for r in graph.reverse(edges).collect()) == [(2, 1), (3, 1), (3, 2)]


def test_counter_store_replace_mode(spark):
    from marketlens.session import scratch_path
    t = dt.datetime(2016, 6, 2)
    store = activity.CounterStore(spark, scratch_path(spark, "upsert-test"), replace=True)
    schema = "shop_id long, trade_count long, update_time timestamp"
    store.apply("a", spark.createDataFrame([(1, 5, t), (2, 1, t)], schema))
    out = sorted(tuple(r)[:2] for r in store.apply("b", spark.createDataFrame([(1, 2, t), (3, 4, t)], schema)).collect())
    assert out == [(1, 2), (2, 1), (3, 4)]


def test_read_delimited_and_season_files(spark):
    root = tempfile.mkdtemp()
    # made-up rating lines for the test, with a blank score field
    with open(os.path.join(root, "users.dat"), "w") as f:
        f.write("1::M::25\n2::F::\n")
    df = files.read_delimited(spark, os.path.join(root, "users.dat"), "id int, g string, age int",
                              zero_defaults=["age"])
    assert sorted(tuple(r) for r in df.collect()) == [(1, "M", 25), (2, "F", 0)]
    seasons = os.path.join(root, "seasons")
    os.makedirs(seasons)
    with open(os.path.join(seasons, "league_1970_per_game.csv"), "w") as f:
        f.write("Player,PTS\nAl Smith*,10.5\nBo Lee,\n\n")
    got = sorted(tuple(r) for r in files.read_season_files(spark, seasons, "Player string, PTS double").collect())
    assert got == [("Al Smith", 10.5, 1970), ("Bo Lee", 0.0, 1970)]


def test_retried_batch_supersedes_its_earlier_attempt(spark):
    from marketlens.session import scratch_path
    from marketlens.streaming import runner
    out = scratch_path(spark, "retry-test")
    first = spark.createDataFrame([(1, 10), (2, 20)], "k long, v long")
    runner.write_batch(first, out, 0)
    runner.write_batch(first.where("k = 1"), out, 1)
    runner.write_batch(spark.createDataFrame([(1, 11)], "k long, v long"), out, 1)  # the retry
    rows = sorted(tuple(r) for r in runner.read_batches(spark, out).select("k", "v", "batch_id").collect())
    assert rows == [(1, 10, 0), (1, 11, 1), (2, 20, 0)]
    latest = sorted(tuple(r) for r in runner.latest_rows(runner.read_batches(spark, out), ["k"]).collect())
    assert latest == [(1, 11), (2, 20)]


def test_report_runs_add_versions_without_deleting(spark, small):
    import os
    from marketlens.plans import trade
    from marketlens.session import local_path, scratch_path
    out = scratch_path(spark, "report-test")
    first = trade.daily_revenue_report(spark, small, out).collect()
    second = trade.daily_revenue_report(spark, small, out).collect()
    assert sorted(first) == sorted(second)
    assert len([d for d in os.listdir(local_path(out)) if d.startswith("version=")]) == 2
    assert sorted(trade.latest_report(spark, out).collect()) == sorted(second)
