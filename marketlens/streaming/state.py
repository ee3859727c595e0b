"""Keyed state across micro-batches and restarts.

Built-in stateful operators (streaming ``groupBy`` aggregates) are used where
they express the result.  Where output needs the state before a batch as well, as in a
retract/insert change stream, the state is a table that each batch adds to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.text import whitespace_tokens
from marketlens.operators.relational import latest_at_or_before
from marketlens.session import scratch_path, use_utc
from marketlens.sources.tables import stream_table
from marketlens.streaming import runner

# ---------------------------------------------------------------- running aggregates in event order

def _in_event_order(events: DataFrame) -> DataFrame:
    """Events with a value, their UTC day, and ``high``: a struct that is smallest for
    the largest value and, among equal values, for the earliest event."""
    high = F.struct((-F.col("value")).alias("negated"), F.col("ts").isNull().alias("no_ts"), "ts",
                    F.col("event_id").isNull().alias("no_id"), "event_id")
    return (events.where(F.col("value").isNotNull())
            .select("event_id", "user_id", "ts", "value", F.to_date("ts").alias("day"), high.alias("high")))


def rolling_aggregates(events: DataFrame, folder: str) -> DataFrame:
    """Per user, after each event in (ts, event_id, value) order: running sum, min, max,
    the sum of earlier events and the event holding the maximum so far.

    An event counts however late it arrives; events without a time come last, rows without
    a value are skipped and a null user is one user.  One stream appends the events to a
    table, a second keeps a summary per user and day as state.  Running values are taken
    within a day and start from the summaries of earlier days, so a late event changes one
    summary and a user with very many events is spread over days.  ``folder`` holds the
    tables and checkpoints; a later call with it goes on where the last one stopped.
    """
    rows = runner.append_run(_in_event_order(events), "events", f"{folder}/events-checkpoint", f"{folder}/events")
    arrived = events.sparkSession.readStream.schema(rows.schema).parquet(f"{folder}/events")
    days = runner.upsert_run(
        arrived.groupBy("user_id", "day").agg(F.sum("value").alias("total"), F.min("value").alias("low"),
                                              F.min("high").alias("high")),
        ["user_id", "day"], "days", f"{folder}/days-checkpoint", f"{folder}/days")
    earlier_days = (Window.partitionBy("user_id").orderBy(F.col("day").asc_nulls_last())
                    .rowsBetween(Window.unboundedPreceding, -1))
    before = days.select(F.col("user_id").alias("same_user"), F.col("day").alias("same_day"),
                         F.coalesce(F.sum("total").over(earlier_days), F.lit(0.0)).alias("total_before"),
                         F.min("low").over(earlier_days).alias("low_before"),
                         F.min("high").over(earlier_days).alias("high_before"))
    in_day = Window.partitionBy("user_id", "day").orderBy(
        F.col("ts").asc_nulls_last(), F.col("event_id").asc_nulls_last(), "value")
    so_far = in_day.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    earlier = in_day.rowsBetween(Window.unboundedPreceding, -1)
    seen = rows.select("event_id", "user_id", "ts", "day", F.sum("value").over(so_far).alias("total"),
                       F.coalesce(F.sum("value").over(earlier), F.lit(0.0)).alias("prior"),
                       F.min("value").over(so_far).alias("low"), F.min("high").over(so_far).alias("high"))
    joined = seen.join(before, F.col("user_id").eqNullSafe(F.col("same_user"))
                       & F.col("day").eqNullSafe(F.col("same_day")))
    return joined.withColumn("high", F.least("high_before", "high")).select(
        "event_id", "user_id", "ts", (F.col("total_before") + F.col("total")).alias("running_sum"),
        F.least("low_before", "low").alias("running_min"), (-F.col("high.negated")).alias("running_max"),
        (F.col("total_before") + F.col("prior")).alias("prior_sum"), F.col("high.event_id").alias("max_event_id"))


def run_rolling_agg(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return rolling_aggregates(stream_table(spark, base, "events"), scratch_path(spark, "rolling-aggregates"))


ROLLING_AGG_SQL = """
WITH e AS (SELECT *, row_number() OVER (ORDER BY ts NULLS LAST, event_id NULLS LAST, value) AS n
           FROM events WHERE value IS NOT NULL)
SELECT event_id, user_id, timezone('UTC', ts) AS ts,
       sum(value) OVER w AS running_sum, min(value) OVER w AS running_min, max(value) OVER w AS running_max,
       coalesce(sum(value) OVER (PARTITION BY user_id ORDER BY n
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS prior_sum,
       (max({'value': value, 'earliest': -n, 'event_id': event_id}) OVER w).event_id AS max_event_id
FROM e WINDOW w AS (PARTITION BY user_id ORDER BY n ROWS UNBOUNDED PRECEDING)
"""


# ---------------------------------------------------------------- change stream

CHANGES = "user_id long, payments long, is_insert boolean, version long"


def payment_changelog(pay: DataFrame, folder: str) -> DataFrame:
    """Per user, each change as a retraction of the old count then the new count; ``version`` numbers a user's changes.

    A micro-batch is first counted by user and then compared with the counts before it, which a
    table keeps.  ``folder`` holds that, the changes and the checkpoint; a later call with it
    goes on where the last one stopped.
    """
    spark, counts, changes = pay.sparkSession, f"{folder}/counts", f"{folder}/changes"
    keep = runner.batch_writer(counts, merge=lambda parts: parts.groupBy("user_id").agg(
        F.sum("payments").alias("payments"), F.sum("version").alias("version")))

    def write(batch: DataFrame, batch_id: int) -> None:
        keep(batch.groupBy("user_id").agg(F.count("*").alias("payments"), F.lit(1).cast("long").alias("version")), batch_id)
        added = F.col("batch_id") == batch_id
        users = runner.read_batches(spark, counts, "user_id long, payments long, version long").groupBy("user_id").agg(
            F.sum(F.when(added, 0).otherwise(F.col("payments"))).alias("old"), F.sum("payments").alias("new"),
            F.sum("version").alias("version"), F.max(added).alias("changed")).where("changed")
        change = F.explode(F.array(F.struct(F.col("old").alias("payments"), F.lit(False).alias("is_insert")),
                                   F.struct(F.col("new").alias("payments"), F.lit(True).alias("is_insert"))))
        runner.write_batch(users.select("user_id", change.alias("c"), "version").select("user_id", "c.*", "version")
                           .where("payments > 0"), changes, batch_id)

    runner.start(pay.select("user_id"), f"{folder}/checkpoint", foreach_batch=write, stateful=False)
    return runner.read_batches(spark, changes, CHANGES).drop("batch_id")


def net_of_changes(changes: DataFrame) -> DataFrame:
    """Apply retractions and insertions: rows with a positive net multiplicity."""
    signed = F.when(F.col("is_insert"), 1).otherwise(-1)
    return (changes.groupBy("user_id", "payments").agg(F.sum(signed).alias("m"))
            .where(F.col("m") > 0).select("user_id", "payments"))


def run_changelog(spark: SparkSession, base: str) -> DataFrame:
    return net_of_changes(payment_changelog(stream_table(spark, base, "user_pay"), scratch_path(spark, "payment-changes")))


CHANGELOG_SQL = "SELECT user_id, count(*) AS payments FROM user_pay GROUP BY user_id"


# ---------------------------------------------------------------- running counts

def run_running_count(spark: SparkSession, base: str) -> DataFrame:
    counts = runner.upsert_run(
        stream_table(spark, base, "user_pay").groupBy("shop_id").agg(F.count(F.lit(1)).alias("rows")),
        ["shop_id"], "shop-row-counts")
    return with_total(counts)


def with_total(counts: DataFrame) -> DataFrame:
    """Attach the total over all keys, computed once as a scalar subquery."""
    total = counts.agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long")).scalar()
    return counts.select("shop_id", F.col("rows").cast("long").alias("rows"), total.alias("total"))


RUNNING_COUNT_SQL = """
SELECT shop_id, count(*) AS rows, (SELECT count(*) FROM user_pay) AS total FROM user_pay GROUP BY shop_id
"""


# ---------------------------------------------------------------- state as a table

def min_value_state(spark: SparkSession, events: DataFrame, checkpoint: str) -> DataFrame:
    """Keep each user's minimum value in a checkpointed stream, then read that state."""
    query = (events.where(F.col("value").isNotNull()).groupBy("user_id")
             .agg(F.min("value").alias("min_value")))
    runner.start(query, checkpoint, mode="update", fmt="noop")
    state = spark.read.format("statestore").load(checkpoint)
    value_field = state.schema["value"].dataType.fields[0].name
    return state.select(F.col("key.user_id").alias("user_id"),
                        F.col("value").getField(value_field).alias("min_value"))


def run_state_snapshot(spark: SparkSession, base: str) -> DataFrame:
    return min_value_state(spark, stream_table(spark, base, "events"),
                           scratch_path(spark, "min-value-checkpoint"))


STATE_SNAPSHOT_SQL = "SELECT user_id, min(value) AS min_value FROM events WHERE value IS NOT NULL GROUP BY user_id"


# ---------------------------------------------------------------- word counts

def stream_words(docs: DataFrame) -> DataFrame:
    """Lower-cased words of every line of every document."""
    lines = docs.select(F.explode(F.split(F.coalesce("text", F.lit("")), "\n")).alias("line"))
    return lines.select(F.explode(whitespace_tokens(F.lower("line"))).alias("word"))


def run_word_count(spark: SparkSession, base: str) -> DataFrame:
    counts = stream_words(stream_table(spark, base, "documents")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"))
    return runner.upsert_run(counts, ["word"], "stream-word-counts")


STREAM_WORD_COUNT_SQL = r"""
SELECT word, count(*) AS occurrences FROM (
  SELECT unnest(regexp_split_to_array(lower(text), '[ \t\n\x0B\f\r]+')) AS word FROM documents)
WHERE word <> '' GROUP BY word
"""


def batch_word_counter(out: str):
    """``foreachBatch`` counting the words of each micro-batch on its own."""
    def count(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(stream_words(batch).groupBy("word").agg(F.count(F.lit(1)).alias("occurrences")),
                           out, batch_id)
    return count


def run_batch_word_count(spark: SparkSession, base: str) -> DataFrame:
    out = scratch_path(spark, "batch-word-counts")
    runner.start(stream_table(spark, base, "documents", max_files_per_trigger=1),
                 scratch_path(spark, "batch-word-counts-checkpoint"), foreach_batch=batch_word_counter(out))
    return runner.read_batches(spark, out, "word string, occurrences long").select(
        "batch_id", "word", "occurrences")


# ---------------------------------------------------------------- click totals

CLICK_SCHEMA = "uid string, event_time long, os_type string, click_count double"


def click_deltas(records: DataFrame) -> DataFrame:
    """Parse JSON click records with a fixed schema."""
    parsed = records.select(F.from_json("value", CLICK_SCHEMA).alias("r")).select("r.*")
    return parsed.select("uid", "click_count")


def click_totals(records: DataFrame, name: str = "click-totals") -> DataFrame:
    """Per-user click counters kept by adding each micro-batch's deltas.

    Each batch's per-user sums are written as a new attempt of its batch id (a
    retried batch supersedes its earlier deltas); the counter is the sum over the
    batches, and old ones are summed into one table from time to time.
    """
    spark = records.sparkSession
    out = scratch_path(spark, f"{name}-deltas")

    def total(deltas: DataFrame) -> DataFrame:
        return deltas.groupBy("uid").agg(F.sum("clicks").alias("clicks"))

    write = runner.batch_writer(out, merge=total)

    def add(batch: DataFrame, batch_id: int) -> None:
        write(batch.groupBy("uid").agg(F.coalesce(F.sum("click_count"), F.lit(0.0)).alias("clicks")), batch_id)

    runner.start(click_deltas(records), scratch_path(spark, f"{name}-checkpoint"), foreach_batch=add)
    return total(runner.read_batches(spark, out, "uid string, clicks double"))


# ---------------------------------------------------------------- latest control value

def control_values(data: DataFrame, controls: DataFrame, folder: str) -> DataFrame:
    """Run both streams to their end: each data record with the latest control value sent before it to its shop.

    ``data`` has (partition, offset, shop_id, timestamp); ``controls`` has (shop_id, timestamp, control).
    A micro-batch is an as-of join of its own rows, which spreads a busy shop over time; a record that comes
    before all controls of its batch gets the shop's last value of earlier batches, from a table
    with a row per shop, or 0.  A record without a shop gets 0, and a control without a shop or value sets nothing.
    Of controls sent to a shop at the same time the highest counts.  ``folder`` holds the tables and the
    checkpoint; a later call with it goes on where the last one stopped.
    """
    spark = data.sparkSession
    values, last = f"{folder}/values", f"{folder}/last-controls"
    last_schema = "shop_id long, control long"
    write_values = runner.batch_writer(values)
    write_last = runner.batch_writer(last, merge=lambda rows: runner.latest_rows(rows, ["shop_id"]))
    tagged = data.select("partition", "offset", "shop_id", "timestamp", F.lit(None).cast("long").alias("control"), F.lit(True).alias("is_data")).unionByName(
        controls.dropna(subset=["shop_id", "timestamp", "control"]).select(
            "shop_id", "timestamp", F.col("control").cast("long"), F.lit(False).alias("is_data")), allowMissingColumns=True)

    def attach(batch: DataFrame, batch_id: int) -> None:
        # a control holds from just after it was sent, so a record of the same moment does not see it
        sent = batch.where("not is_data").select("shop_id", "control", F.timestamp_add("MICROSECOND", F.lit(1), "timestamp").alias("since"))
        found = latest_at_or_before(batch.where("is_data").select("partition", "offset", "shop_id", "timestamp"),
                                    sent, "shop_id", "timestamp", "since", ["control"], tie_break="control")
        earlier = runner.latest_rows(runner.read_batches(spark, last, last_schema, before=batch_id), ["shop_id"])
        write_values(found.join(earlier, "shop_id", "left").select(
            "partition", "offset", "shop_id", F.coalesce("asof_control", "control", F.lit(0)).alias("control")), batch_id)
        write_last(sent.groupBy("shop_id").agg(F.max(F.struct("since", "control"))["control"].alias("control")), batch_id)

    runner.start(tagged, f"{folder}/checkpoint", foreach_batch=attach)
    return runner.read_batches(spark, values, "partition int, offset long, shop_id long, control long").drop("batch_id")
