"""Live payment-topic jobs: counters, enrichment, routing, fan-out and ingest.

The topic is read as a stream of records with Kafka's columns (key, value,
topic, partition, offset, timestamp).  Here the source is a file stream; with
a broker it is ``spark.readStream.format("kafka")`` and the rest is unchanged.

Each (shop, event time) is counted once, however late or often its records arrive: the
pairs seen are stored by day, and a micro-batch looks for its own among those of the
same days.  So nothing is kept in memory between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.activity import build_history, latest_bills
from marketlens.session import scratch_path, use_utc
from marketlens.sources.tables import read_table, stream_table
from marketlens.sources.topic import encode_payment, malformed_records, with_decoded_payment
from marketlens.streaming import runner


def decoded(records: DataFrame) -> DataFrame:
    """Valid payments with their topic coordinates and arrival time."""
    return (with_decoded_payment(records).where("is_valid")
            .select("partition", "offset", "user_id", "shop_id", "pay_time", "timestamp"))


def quarantine(spark: SparkSession, records: DataFrame, out: str) -> DataFrame:
    """Append malformed records, whole and with partition and offset, to ``out``."""
    return runner.append_run(malformed_records(records), "topic-quarantine",
                             out=out, checkpoint=scratch_path(spark, "topic-quarantine-checkpoint"))


def distinct_pair_counts(payments: DataFrame, key: str, folder: str) -> DataFrame:
    """Distinct (shop, event time) per ``key``, kept up to date by a stream.

    ``folder`` holds the pairs, the counts and the checkpoint; a later call with it goes on
    where the last one stopped.
    """
    pairs = payments.select(*dict.fromkeys([key, "shop_id", "pay_time"]), F.to_date("pay_time").alias("day"))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pairs.schema)

    def total(counts: DataFrame) -> DataFrame:
        return counts.groupBy(key).agg(F.sum("trade_count").alias("trade_count"))
    keep = runner.batch_writer(f"{folder}/pairs", merge=lambda rows: rows.drop("batch_id").distinct(), partition_by=["day"])
    add = runner.batch_writer(f"{folder}/counts", merge=total)

    def count(batch: DataFrame, batch_id: int) -> None:
        keep(batch.distinct(), batch_id)
        new, earlier = runner.new_and_earlier(batch.sparkSession, f"{folder}/pairs", batch_id, schema)
        unseen = new.join(earlier.select("shop_id", "pay_time"), ["shop_id", "pay_time"], "left_anti")
        add(unseen.groupBy(key).agg(F.count("*").alias("trade_count")), batch_id)

    runner.start(pairs, f"{folder}/checkpoint", foreach_batch=count, stateful=False)
    kind = pairs.schema[key].dataType.simpleString()
    return total(runner.read_batches(payments.sparkSession, f"{folder}/counts", f"{key} {kind}, trade_count long"))


def latest_arrivals(arrivals: DataFrame) -> DataFrame:
    return arrivals.groupBy("shop_id").agg(F.max("last_arrival").alias("last_arrival"))


def side_outputs_writer(quarantine_path: str, arrivals_path: str):
    """``foreachBatch`` that quarantines malformed records and records, per shop,
    the latest arrival of the batch's valid records (replays included).

    Both need no state across batches: arrivals combine by ``max``, when read and
    when old batches are merged.  Each delivery is a new attempt folder of its
    batch; readers take the newest.
    """
    write_arrivals = runner.batch_writer(arrivals_path, merge=latest_arrivals)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            runner.write_batch(malformed_records(batch), quarantine_path, batch_id)
            write_arrivals(latest_arrivals(decoded(batch).withColumnRenamed("timestamp", "last_arrival")), batch_id)
        finally:
            batch.unpersist()
    return handle


def live_shop_counts(spark: SparkSession, records: DataFrame, name: str = "live-shop") -> DataFrame:
    """Per shop: distinct event times (replays count once) and the latest arrival.

    One query keeps the counts, another writes the quarantine and per-batch latest arrivals.
    """
    counts = distinct_pair_counts(decoded(records), "shop_id", scratch_path(spark, f"{name}-counts"))
    quarantine_path = scratch_path(spark, f"{name}-quarantine")
    arrivals_path = scratch_path(spark, f"{name}-arrivals")
    runner.start(records, scratch_path(spark, f"{name}-side-checkpoint"),
                 foreach_batch=side_outputs_writer(quarantine_path, arrivals_path))
    arrivals = latest_arrivals(runner.read_batches(spark, arrivals_path, "shop_id long, last_arrival timestamp"))
    joined = counts.join(arrivals, counts["shop_id"].eqNullSafe(arrivals["shop_id"]), "full")
    return joined.select(F.coalesce(counts["shop_id"], arrivals["shop_id"]).alias("shop_id"),
                         F.coalesce("trade_count", F.lit(0)).cast("long").alias("trade_count"),
                         "last_arrival")


def live_city_counts(spark: SparkSession, records: DataFrame, shops: DataFrame,
                     name: str = "live-city") -> DataFrame:
    """Distinct (shop, event time) per city; unknown shops count under a null city."""
    cities = shops.select("shop_id", "city_name")
    payments = decoded(records).join(cities, "shop_id", "left")
    return distinct_pair_counts(payments, "city_name", scratch_path(spark, f"{name}-counts"))


def run_live_shop_counts(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return live_shop_counts(spark, stream_table(spark, base, "pay_topic"))


def run_live_city_counts(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return live_city_counts(spark, stream_table(spark, base, "pay_topic"), read_table(spark, base, "shop_info"))


TOPIC_DECODE = r"""
WITH d AS (
  SELECT *, trim(CASE WHEN strpos(value, ',') > 0 THEN substr(value, 1, strpos(value, ',') - 1) END) AS s,
         trim(CASE WHEN strpos(value, ',') > 0 THEN substr(value, strpos(value, ',') + 1) END) AS t
  FROM pay_topic),
v AS (
  SELECT partition, "offset", TRY_CAST(trim(key) AS BIGINT) AS user_id, TRY_CAST(s AS BIGINT) AS shop_id,
         timezone('UTC', CAST(try_strptime(t, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP)) AS pay_time, "timestamp"
  FROM d
  WHERE regexp_full_match(s, '-?[0-9]+') AND TRY_CAST(s AS BIGINT) IS NOT NULL
    AND regexp_full_match(t, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    AND try_strptime(t, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
"""

LIVE_SHOP_COUNTS_SQL = TOPIC_DECODE + """
SELECT shop_id, count(DISTINCT pay_time) AS trade_count, max("timestamp") AS last_arrival
FROM v GROUP BY shop_id
"""

LIVE_CITY_COUNTS_SQL = TOPIC_DECODE + """
SELECT s.city_name, count(*) AS trade_count
FROM (SELECT DISTINCT shop_id, pay_time FROM v) p LEFT JOIN shop_info s ON s.shop_id = p.shop_id
GROUP BY s.city_name
"""


# ---------------------------------------------------------------- stored plus live

def stored_counts(pay: DataFrame, cutoff) -> DataFrame:
    return (pay.where(F.col("pay_time") < F.lit(cutoff).cast("timestamp"))
            .groupBy("shop_id").agg(F.count(F.lit(1)).alias("trade_count"),
                                    F.max("pay_time").alias("update_time")))


def leaderboard(stored: DataFrame, live: DataFrame, k: int = 10) -> DataFrame:
    """Stored plus live counts per shop; the k largest, shown newest update first."""
    both = stored.select("shop_id", "trade_count", "update_time").unionByName(
        live.select("shop_id", "trade_count", F.col("last_arrival").alias("update_time")))
    totals = both.groupBy("shop_id").agg(F.sum("trade_count").cast("long").alias("trade_count"),
                                         F.max("update_time").alias("update_time"))
    top = totals.orderBy(F.col("trade_count").desc(), F.col("shop_id").asc_nulls_last()).limit(k)
    return top.orderBy(F.col("update_time").desc(), "shop_id")


def province_counts(stored_city: DataFrame, live_city: DataFrame, cities: DataFrame) -> DataFrame:
    """City counts (stored plus live) rolled up to provinces; unmatched cities drop."""
    from marketlens.plans.trade import city_key, city_province_lookup
    both = stored_city.unionByName(live_city)
    per_key = both.groupBy(city_key("city_name").alias("city_key")).agg(F.sum("trade_count").alias("n"))
    lookup = city_province_lookup(cities).withColumnRenamed("city_name", "city_key")
    return (per_key.join(F.broadcast(lookup), "city_key")
            .groupBy("province_name").agg(F.sum("n").cast("long").alias("trade_count")))


def run_leaderboard(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    import datetime as dt
    stored = stored_counts(read_table(spark, base, "user_pay"), dt.datetime(2016, 6, 24))
    live = live_shop_counts(spark, stream_table(spark, base, "pay_topic"), "leaderboard-live")
    return leaderboard(stored, live)


def run_province_counts(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    import datetime as dt
    shops = read_table(spark, base, "shop_info")
    pay = read_table(spark, base, "user_pay").where(
        F.col("pay_time") < F.lit(dt.datetime(2016, 6, 24)).cast("timestamp"))
    stored_city = (pay.groupBy("shop_id").agg(F.count(F.lit(1)).alias("n"))
                   .join(shops.select("shop_id", "city_name"), "shop_id")
                   .groupBy("city_name").agg(F.sum("n").cast("long").alias("trade_count")))
    live_city = live_city_counts(spark, stream_table(spark, base, "pay_topic"), shops, "province-live")
    return province_counts(stored_city, live_city, read_table(spark, base, "geo_city"))


LEADERBOARD_SQL = TOPIC_DECODE + """
, live AS (SELECT shop_id, count(DISTINCT pay_time) AS n, max("timestamp") AS t FROM v GROUP BY shop_id),
stored AS (SELECT shop_id, count(*) AS n, max(pay_time) AS t FROM user_pay
           WHERE pay_time < TIMESTAMPTZ '2016-06-24 00:00:00+00' GROUP BY shop_id),
tot AS (SELECT shop_id, CAST(sum(n) AS BIGINT) AS trade_count, max(t) AS update_time
        FROM (SELECT shop_id, n, t FROM live UNION ALL SELECT shop_id, n, t FROM stored)
        GROUP BY shop_id ORDER BY trade_count DESC, shop_id NULLS LAST LIMIT 10)
SELECT shop_id, trade_count, update_time FROM tot ORDER BY update_time DESC, shop_id
"""

PROVINCE_COUNTS_SQL = TOPIC_DECODE + """
, live AS (SELECT s.city_name, count(*) AS n
           FROM (SELECT DISTINCT shop_id, pay_time FROM v) p LEFT JOIN shop_info s ON s.shop_id = p.shop_id
           GROUP BY s.city_name),
stored AS (SELECT s.city_name, count(*) AS n FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id
           WHERE p.pay_time < TIMESTAMPTZ '2016-06-24 00:00:00+00' GROUP BY s.city_name),
c AS (SELECT CASE WHEN strpos(city_name, '市') > 0 THEN substr(city_name, 1, strpos(city_name, '市') - 1)
                  ELSE city_name END AS k, n
      FROM (SELECT * FROM live UNION ALL SELECT * FROM stored)),
g AS (SELECT city_name, arg_min(province_name, province_id) AS province_name FROM geo_city GROUP BY 1)
SELECT g.province_name, CAST(sum(c.n) AS BIGINT) AS trade_count FROM c JOIN g ON g.city_name = c.k
GROUP BY g.province_name
"""


# ---------------------------------------------------------------- enrichment and routing

def enriched(records: DataFrame, shops: DataFrame) -> DataFrame:
    """Valid records with the shop's city and price level (stream-static left join)."""
    return (decoded(records).join(shops.select("shop_id", "city_name", "per_pay"), "shop_id", "left")
            .select("partition", "offset", "shop_id", "pay_time", "city_name", "per_pay"))


def run_lookup(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return runner.append_run(enriched(stream_table(spark, base, "pay_topic"), read_table(spark, base, "shop_info")),
                             "topic-lookup")


LOOKUP_SQL = TOPIC_DECODE + """
SELECT v.partition, v."offset", v.shop_id, v.pay_time, s.city_name, s.per_pay
FROM v LEFT JOIN shop_info s ON s.shop_id = v.shop_id
"""


def routed(records: DataFrame) -> DataFrame:
    """Valid records tagged 'even' or 'odd' by shop id."""
    return decoded(records).select(
        "partition", "offset", "shop_id",
        F.when(F.col("shop_id") % 2 == 0, "even").otherwise("odd").alias("route"))


def run_route_by_parity(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return runner.append_run(routed(stream_table(spark, base, "pay_topic")).where(F.col("route") == "even"),
                             "topic-even-route")


ROUTE_BY_PARITY_SQL = TOPIC_DECODE + """
SELECT partition, "offset", shop_id, 'even' AS route FROM v WHERE shop_id % 2 = 0
"""


# ---------------------------------------------------------------- bill history kept by the topic

BILLS = "row_key string, user_id long, shop_id long, pay_time timestamp"


def bill_upserts(payments: DataFrame) -> DataFrame:
    """The bills that payments add to the history or replace there; one without a user has no key and no bill."""
    return build_history(payments.where("user_id is not null"))


def bill_writer(history_path: str):
    """``foreachBatch`` that upserts payments into a bill history by its key.

    A batch holds its latest bill per key; the same choice is made between batches
    when the history is read or merged, so order and replays do not matter.
    """
    write = runner.batch_writer(history_path, merge=latest_bills)
    return lambda batch, batch_id: write(bill_upserts(batch), batch_id)


def read_bills(spark: SparkSession, history_path: str) -> DataFrame:
    """The bill history as it stands: one row per user and hour."""
    return latest_bills(runner.read_batches(spark, history_path, BILLS))


def live_history(records: DataFrame, history_path: str, aside_path: str, checkpoint: str) -> DataFrame:
    """Keep the bill history under ``history_path`` current from topic records, and return it.

    Records that are no payment of a known user are set aside, whole, with their
    partition and offset.  A run with the same paths continues where the last one stopped.
    """
    upsert = bill_writer(history_path)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            upsert(decoded(batch), batch_id)
            unusable = with_decoded_payment(batch).where("not is_valid or user_id is null")
            runner.write_batch(unusable.select(batch.columns), aside_path, batch_id)
        finally:
            batch.unpersist()

    runner.start(records, checkpoint, foreach_batch=handle)
    return read_bills(records.sparkSession, history_path)


def run_live_history(spark: SparkSession, base: str) -> DataFrame:
    """The stored bill history, updated by the whole payment topic."""
    use_utc(spark)
    root = scratch_path(spark, "live-history")
    runner.write_initial(build_history(read_table(spark, base, "user_pay")), f"{root}/history")
    return live_history(stream_table(spark, base, "pay_topic"), f"{root}/history", f"{root}/aside", f"{root}/checkpoint")


LIVE_HISTORY_SQL = TOPIC_DECODE + """
, bills AS (SELECT user_id, shop_id, pay_time FROM user_pay
            UNION ALL SELECT user_id, shop_id, pay_time FROM v WHERE user_id IS NOT NULL)
SELECT row_key, arg_max(user_id, (pay_time, shop_id)) AS user_id,
       arg_max(shop_id, (pay_time, shop_id)) AS shop_id, max(pay_time) AS pay_time
FROM (SELECT CASE WHEN user_id >= 0 THEN repeat('0', greatest(0, 8 - length(CAST(user_id AS VARCHAR)))) || CAST(user_id AS VARCHAR)
                  ELSE '-' || lpad(CAST(-user_id AS VARCHAR), 7, '0') END
             || strftime(timezone('UTC', pay_time), '%Y%m%d%H') AS row_key, *
      FROM bills)
GROUP BY row_key
"""


# ---------------------------------------------------------------- totals of shops and cities

def totals(counts: DataFrame, shops: DataFrame) -> DataFrame:
    """Trade counts per shop and per city in one table; shops without a known city share a null one."""
    shop = counts.select(F.lit("shop").alias("level"), "shop_id", F.lit(None).cast("string").alias("city_name"), "trade_count")
    city = (counts.join(shops.select("shop_id", "city_name"), "shop_id", "left")
            .groupBy("city_name").agg(F.sum("trade_count").alias("trade_count"))
            .select(F.lit("city").alias("level"), F.lit(None).cast("long").alias("shop_id"), "city_name", "trade_count"))
    return shop.unionByName(city)


def live_totals(records: DataFrame, shops: DataFrame, counts_path: str, checkpoint: str) -> DataFrame:
    """Count each distinct (shop, event time) of the topic once, however late it arrives, and sum
    the counters by shop and city.  A run with the same paths continues where the last one stopped."""
    pairs = decoded(records).dropDuplicates(["shop_id", "pay_time"])
    counts = pairs.groupBy("shop_id").agg(F.count(F.lit(1)).alias("trade_count"))
    return totals(runner.upsert_run(counts, ["shop_id"], "live-totals", checkpoint, counts_path), shops)


def run_live_totals(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    root = scratch_path(spark, "live-totals")
    return live_totals(stream_table(spark, base, "pay_topic"), read_table(spark, base, "shop_info"),
                       f"{root}/counts", f"{root}/checkpoint")


LIVE_TOTALS_SQL = TOPIC_DECODE + """
, shop AS (SELECT shop_id, count(DISTINCT pay_time) AS n FROM v GROUP BY shop_id)
SELECT 'shop' AS level, shop_id, CAST(NULL AS VARCHAR) AS city_name, n AS trade_count FROM shop
UNION ALL
SELECT 'city', NULL, i.city_name, CAST(sum(n) AS BIGINT) FROM shop LEFT JOIN shop_info i ON i.shop_id = shop.shop_id
GROUP BY i.city_name
"""


# ---------------------------------------------------------------- fan-out

LOGGED = "partition int, offset long, user_id long, shop_id long, pay_time timestamp"


def fanout_writer(log_path: str, topic_path: str, history_path: str):
    """``foreachBatch`` delivering each trade to a text log, a topic and the bill history.

    Log and topic get a new attempt folder per delivery, of which readers
    (``runner.read_batches``) take the newest, and the history is an upsert, so a
    retried batch is never delivered twice.
    """
    upsert = bill_writer(history_path)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fields = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in
                      ("partition", "offset", "user_id", "shop_id", "pay_time")]
            runner.write_batch(batch.select(F.concat_ws(",", *fields).alias("value")), log_path, batch_id, "text")
            runner.write_batch(encode_payment(batch), topic_path, batch_id)
            upsert(batch, batch_id)
        finally:
            batch.unpersist()
    return deliver


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The trades in a fan-out's text log, each once."""
    lines = runner.read_batches(spark, log_path, "value string", "text")
    return lines.select(F.from_csv("value", LOGGED).alias("trade")).select("trade.*")


def run_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Deliver the whole topic to the three sinks and return the trades as the log has them."""
    use_utc(spark)
    root = scratch_path(spark, "trade-fanout")
    records = decoded(stream_table(spark, base, "pay_topic")).drop("timestamp")
    runner.start(records, f"{root}/checkpoint",
                 foreach_batch=fanout_writer(f"{root}/log", f"{root}/topic", f"{root}/history"))
    return read_log(spark, f"{root}/log")


FANOUT_SQL = TOPIC_DECODE + """
SELECT partition, "offset", user_id, shop_id, pay_time FROM v
"""


# ---------------------------------------------------------------- resumable ingest

def ingest(records: DataFrame, out: str, checkpoint: str) -> None:
    """Copy topic records into a file table; the checkpoint holds committed offsets."""
    runner.start(records, checkpoint, path=out, mode="append")


def run_ingest_resume(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "topic-copy")
    checkpoint = scratch_path(spark, "topic-copy-checkpoint")
    ingest(stream_table(spark, base, "pay_topic"), out, checkpoint)
    # a second run resumes from the committed offsets and adds nothing
    ingest(stream_table(spark, base, "pay_topic"), out, checkpoint)
    return spark.read.parquet(out)


INGEST_RESUME_SQL = "SELECT * FROM pay_topic"


# ---------------------------------------------------------------- late event audit

def late_event_audit(records: DataFrame, max_delay_seconds: int = 60, clock_lag_seconds: int = 5,
                     bucket_size: int = 100_000) -> DataFrame:
    """Flag records behind the watermark under two policies.

    ``late_max``: event time earlier than the largest event time among earlier
    valid records of the same partition minus ``max_delay_seconds``.
    ``late_clock``: event time earlier than arrival minus ``clock_lag_seconds``.
    The running maximum is computed per (partition, offset bucket) and carried
    across buckets from one summary row per bucket, so a partition is not one
    task.
    """
    from pyspark.sql import Window
    v = decoded(records).withColumn("__b", F.floor(F.col("offset") / bucket_size))
    w_in = (Window.partitionBy("partition", "__b").orderBy("offset")
            .rowsBetween(Window.unboundedPreceding, -1))
    v = v.withColumn("__local", F.max("pay_time").over(w_in))
    per_bucket = v.groupBy("partition", "__b").agg(F.max("pay_time").alias("__bmax"))
    w_b = Window.partitionBy("partition").orderBy("__b").rangeBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("partition", "__b", F.max("__bmax").over(w_b).alias("__earlier"))
    seen = v.join(carry, ["partition", "__b"], "left").withColumn(
        "__max", F.greatest("__local", "__earlier"))
    return seen.select(
        "partition", "offset", F.col("pay_time").alias("event_time"),
        F.coalesce(F.col("pay_time") < F.col("__max") - F.expr(f"INTERVAL {max_delay_seconds} SECONDS"),
                   F.lit(False)).alias("late_max"),
        (F.col("pay_time") < F.col("timestamp") - F.expr(f"INTERVAL {clock_lag_seconds} SECONDS"))
        .alias("late_clock"))


def run_late_event_audit(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return late_event_audit(read_table(spark, base, "pay_topic"))


LATE_EVENT_AUDIT_SQL = TOPIC_DECODE + """
SELECT partition, "offset", pay_time AS event_time,
       coalesce(pay_time < max(pay_time) OVER (PARTITION BY partition ORDER BY "offset"
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 1 MINUTE, false) AS late_max,
       pay_time < "timestamp" - INTERVAL 5 SECOND AS late_clock
FROM v
"""
