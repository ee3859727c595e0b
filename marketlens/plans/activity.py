"""Per-user and per-shop activity jobs over payments and views.

* ``last_view_before_payment`` — an as-of join done by interleaving payments
  and views per (user, day), never by pairing every payment with every view;
* ``paid_and_viewed`` — a cogroup of two facts by user;
* ``hour_map`` — per shop, a bounded map of hour → payments;
* the bill-history table keyed by user and hour, and its range lookup;
* a per-shop counter table merged from monthly deltas, exactly once per batch.
"""

from __future__ import annotations

import datetime as dt
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import latest_at_or_before
from marketlens.session import scratch_path, use_utc
from marketlens.sources.tables import read_table


# ---------------------------------------------------------------- as-of join

def last_view_before_payment(pay: DataFrame, views: DataFrame) -> DataFrame:
    """Each payment with the same user's latest view at or before it.

    Views sharing that time resolve to the smallest shop id.
    """
    joined = latest_at_or_before(
        pay.select("user_id", "shop_id", "pay_time"),
        views.select("user_id", F.col("shop_id").alias("view_shop"), "view_time"),
        key="user_id", fact_time="pay_time", version_time="view_time",
        payload=["view_shop"], tie_break=-F.col("view_shop"))
    return joined.select("user_id", "shop_id", "pay_time",
                         F.col("asof_view_shop").alias("last_view_shop"),
                         F.col("asof_view_time").alias("last_view_time"))


def run_last_view(spark: SparkSession, base: str) -> DataFrame:
    return last_view_before_payment(read_table(spark, base, "user_pay"),
                                    read_table(spark, base, "user_view"))


LAST_VIEW_SQL = """
SELECT p.user_id, p.shop_id, p.pay_time,
       (SELECT v.shop_id FROM user_view v WHERE v.user_id = p.user_id AND v.view_time <= p.pay_time
        ORDER BY v.view_time DESC, v.shop_id ASC LIMIT 1) AS last_view_shop,
       (SELECT max(v.view_time) FROM user_view v
        WHERE v.user_id = p.user_id AND v.view_time <= p.pay_time) AS last_view_time
FROM user_pay p
"""


# ---------------------------------------------------------------- cogroup

def paid_and_viewed(pay: DataFrame, views: DataFrame) -> DataFrame:
    """Per user, sorted distinct shops paid and viewed; empty lists where none.

    Each side is reduced to distinct (user, shop) pairs before grouping, so a
    list is bounded by the number of shops.
    """
    def shops_of(df: DataFrame, name: str) -> DataFrame:
        return (df.select("user_id", "shop_id").distinct()
                .groupBy("user_id").agg(F.sort_array(F.collect_list("shop_id")).alias(name)))

    empty = F.array().cast("array<bigint>")
    p, v = shops_of(pay, "paid"), shops_of(views, "viewed")
    joined = p.join(v, p["user_id"].eqNullSafe(v["user_id"]), "full")
    return joined.select(F.coalesce(p["user_id"], v["user_id"]).alias("user_id"),
                         F.coalesce("paid", empty).alias("paid"),
                         F.coalesce("viewed", empty).alias("viewed"))


def run_cogroup(spark: SparkSession, base: str) -> DataFrame:
    return paid_and_viewed(read_table(spark, base, "user_pay"), read_table(spark, base, "user_view"))


COGROUP_SQL = """
WITH p AS (SELECT user_id, list(DISTINCT shop_id ORDER BY shop_id) AS paid FROM user_pay GROUP BY 1),
v AS (SELECT user_id, list(DISTINCT shop_id ORDER BY shop_id) AS viewed FROM user_view GROUP BY 1)
SELECT coalesce(p.user_id, v.user_id) AS user_id,
       coalesce(p.paid, []::BIGINT[]) AS paid, coalesce(v.viewed, []::BIGINT[]) AS viewed
FROM p FULL JOIN v ON p.user_id IS NOT DISTINCT FROM v.user_id
"""


# ---------------------------------------------------------------- hour map

def hour_map(pay: DataFrame) -> DataFrame:
    """Per shop, a map from UTC hour of day to payments in that hour."""
    per_hour = pay.groupBy("shop_id", F.hour("pay_time").alias("h")).agg(F.count(F.lit(1)).alias("n"))
    return per_hour.groupBy("shop_id").agg(
        F.map_from_entries(F.collect_list(F.struct("h", "n"))).alias("hours"))


def run_hour_map(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return hour_map(read_table(spark, base, "user_pay"))


HOUR_MAP_SQL = """
WITH h AS (SELECT shop_id, CAST(hour(timezone('UTC', pay_time)) AS INTEGER) AS h, count(*) AS n
           FROM user_pay GROUP BY 1, 2)
SELECT shop_id, map_from_entries(list((h, n))) AS hours FROM h GROUP BY shop_id
"""


# ---------------------------------------------------------------- bill history

def history_key(user: str = "user_id", time: str = "pay_time") -> F.Column:
    """8-digit zero-padded user id (longer ids kept whole) followed by yyyyMMddHH; null without a user or time."""
    padded = F.when(F.col(user).isNotNull(), F.format_string("%08d", F.col(user)))
    return F.concat(padded, F.date_format(time, "yyyyMMddHH"))


def build_history(pay: DataFrame) -> DataFrame:
    """One row per user and hour; the latest payment of the hour wins (then larger shop)."""
    return latest_bills(pay.select(history_key().alias("row_key"), "user_id", "shop_id", "pay_time"))


def latest_bills(bills: DataFrame) -> DataFrame:
    """Of bills with the same ``row_key``, the latest (then that of the larger shop)."""
    newest = bills.groupBy("row_key").agg(
        F.max(F.struct("pay_time", "shop_id", "user_id")).alias("b"))
    return newest.select("row_key", F.col("b.user_id").alias("user_id"),
                         F.col("b.shop_id").alias("shop_id"), F.col("b.pay_time").alias("pay_time"))


def write_history(history: DataFrame, path: str, partitions: int | None = None) -> None:
    """Store the history sorted by row key so key ranges read only a few row groups."""
    spark = history.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    (history.repartitionByRange(n, "row_key").sortWithinPartitions("row_key")
     .write.mode("errorifexists").parquet(path))


def lookup_history(history: DataFrame, shops: DataFrame, user_id: int,
                   start: dt.date, end: dt.date) -> DataFrame:
    """A user's bills in [start, end) with shop details, ordered by row key."""
    prefix = f"{user_id:08d}"
    lo, hi = prefix + start.strftime("%Y%m%d"), prefix + end.strftime("%Y%m%d")
    bills = history.where((F.col("row_key") >= lo) & (F.col("row_key") < hi))
    return (bills.join(shops.select("shop_id", "city_name", "per_pay", "cate_2_name"), "shop_id", "left")
            .select("row_key", F.date_trunc("hour", "pay_time").alias("pay_hour"), "shop_id",
                    "city_name", "per_pay", "cate_2_name")
            .orderBy("row_key"))


def run_history_build(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    path = scratch_path(spark, "bill-history")
    write_history(build_history(read_table(spark, base, "user_pay")), path)
    return spark.read.parquet(path)


def run_history_lookup(spark: SparkSession, base: str) -> DataFrame:
    """Bills of user 1 in March.  Row keys begin with the user, so only that user's payments are read."""
    use_utc(spark)
    history = build_history(read_table(spark, base, "user_pay").where(F.col("user_id") == 1))
    return lookup_history(history, read_table(spark, base, "shop_info"), 1,
                          dt.date(2016, 3, 1), dt.date(2016, 3, 31))


HISTORY_BUILD_SQL = """
SELECT row_key, arg_max(user_id, (pay_time, shop_id)) AS user_id,
       arg_max(shop_id, (pay_time, shop_id)) AS shop_id, max(pay_time) AS pay_time
FROM (SELECT CASE WHEN user_id >= 0 THEN lpad(CAST(user_id AS VARCHAR), 8, '0')
                  ELSE '-' || lpad(CAST(-user_id AS VARCHAR), 7, '0') END
             || strftime(timezone('UTC', pay_time), '%Y%m%d%H') AS row_key, *
      FROM user_pay)
GROUP BY row_key
"""

HISTORY_LOOKUP_SQL = """
WITH h AS (""" + HISTORY_BUILD_SQL + """)
SELECT h.row_key, date_trunc('hour', h.pay_time) AS pay_hour, h.shop_id, s.city_name, s.per_pay,
       s.cate_2_name
FROM h LEFT JOIN shop_info s ON s.shop_id = h.shop_id
WHERE h.row_key >= '0000000120160301' AND h.row_key < '0000000120160331'
ORDER BY h.row_key
"""


# ---------------------------------------------------------------- counter merge

def counts_with_latest(pay: DataFrame) -> DataFrame:
    return pay.groupBy("shop_id").agg(F.count(F.lit(1)).alias("trade_count"),
                                      F.max("pay_time").alias("update_time"))


def merge_counts(stored: DataFrame, deltas: DataFrame) -> DataFrame:
    """Add deltas to known shops and insert new ones; keep the later update time."""
    s, d = stored.alias("s"), deltas.alias("d")
    joined = s.join(d, s["shop_id"].eqNullSafe(d["shop_id"]), "full")
    return joined.select(
        F.coalesce(F.col("s.shop_id"), F.col("d.shop_id")).alias("shop_id"),
        (F.coalesce(F.col("s.trade_count"), F.lit(0)) + F.coalesce(F.col("d.trade_count"), F.lit(0)))
        .cast("long").alias("trade_count"),
        F.greatest(F.col("s.update_time"), F.col("d.update_time")).alias("update_time"))


def replace_counts(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert: insert new shops and replace the stored count of known ones."""
    kept = stored.join(updates.select("shop_id"), "shop_id", "left_anti")
    return kept.unionByName(updates.select("shop_id", "trade_count", "update_time"))


class CounterStore:
    """A counter table kept as numbered snapshots, with a log of applied batches.

    By default a batch adds its deltas; with ``replace=True`` it replaces the
    counts of the shops it names (an upsert).

    ``apply(batch_id, deltas)`` writes snapshot n+1 = snapshot n + deltas and
    records the batch id with it; a batch id already recorded is skipped, so a
    retried batch is applied exactly once.  Snapshots are never rewritten in
    place and nothing is deleted: a reader of snapshot n is never disturbed.
    """

    def __init__(self, spark: SparkSession, path: str, replace: bool = False):
        self.spark = spark
        self.path = path.rstrip("/")
        self.replace = replace

    def _versions(self) -> DataFrame | None:
        """The log of applied batches; none if the store is new.  Any other failure is an error."""
        try:
            return self.spark.read.parquet(f"{self.path}/applied")
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest_version(self) -> int | None:
        applied = self._versions()
        if applied is None:
            return None
        return applied.agg(F.max("version")).collect()[0][0]

    def snapshot(self, version: int | None = None) -> DataFrame:
        v = self.latest_version() if version is None else version
        rows = self.spark.read.parquet(f"{self.path}/counters/version={v}")
        # a version written twice (an apply retried after a crash) keeps its newest attempt
        newest = rows.agg(F.max("attempt")).scalar()
        return rows.where(F.col("attempt") == newest).drop("attempt")

    def was_applied(self, batch_id: str) -> bool:
        applied = self._versions()
        return applied is not None and not applied.where(F.col("batch_id") == batch_id).isEmpty()

    def _merge(self, stored: DataFrame, batch: DataFrame) -> DataFrame:
        return replace_counts(stored, batch) if self.replace else merge_counts(stored, batch)

    def apply(self, batch_id: str, deltas: DataFrame) -> DataFrame:
        latest = self.latest_version()
        if latest is not None and self.was_applied(batch_id):
            return self.snapshot(latest)
        if latest is None:
            merged, version = deltas, 0
        else:
            merged, version = self._merge(self.snapshot(latest), deltas), latest + 1
        merged.select("shop_id", "trade_count", "update_time").write.mode("errorifexists").parquet(
            f"{self.path}/counters/version={version}/attempt={time.time_ns():020d}-{uuid.uuid4().hex[:8]}")
        self.spark.createDataFrame([(batch_id, version)], "batch_id string, version int").write.mode(
            "append").parquet(f"{self.path}/applied")
        return self.snapshot(version)


def run_counter_merge(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    pay = read_table(spark, base, "user_pay")
    cut = F.lit(dt.datetime(2016, 6, 1)).cast("timestamp")
    store = CounterStore(spark, scratch_path(spark, "shop-counters"))
    store.apply("before-2016-06", counts_with_latest(pay.where(F.col("pay_time") < cut)))
    deltas = counts_with_latest(pay.where(F.col("pay_time") >= cut))
    store.apply("2016-06", deltas)
    return store.apply("2016-06", deltas)


COUNTER_MERGE_SQL = """
SELECT shop_id, count(*) AS trade_count, max(pay_time) AS update_time FROM user_pay GROUP BY shop_id
"""


# ---------------------------------------------------------------- observed load

def load_with_metrics(pay: DataFrame, shops: DataFrame, path: str) -> dict:
    """Write payments joined to their shops and return metrics gathered by that same write."""
    obs = Observation("payment_load")
    known = shops.select("shop_id", "per_pay", "city_name", F.lit(True).alias("__known"))
    joined = pay.join(known, "shop_id", "left")
    observed = joined.observe(
        obs, F.count(F.lit(1)).alias("rows"), F.count_if(F.col("__known")).alias("known"),
        F.min("pay_time").alias("first_pay"), F.max("pay_time").alias("last_pay"))
    observed.drop("__known").write.mode("errorifexists").parquet(path)
    return obs.get


def run_observed_metrics(spark: SparkSession, base: str) -> DataFrame:
    metrics = load_with_metrics(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"),
                                scratch_path(spark, "payments-with-shops"))
    return spark.createDataFrame(
        [(metrics["rows"], metrics["known"], metrics["first_pay"], metrics["last_pay"])],
        "rows long, known long, first_pay timestamp, last_pay timestamp")


OBSERVED_METRICS_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE p.shop_id IN (SELECT shop_id FROM shop_info)) AS known,
       min(pay_time) AS first_pay, max(pay_time) AS last_pay
FROM user_pay p
"""
