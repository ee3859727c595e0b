"""Web-server traffic from log files, counted as the files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.logs import ACCESS_LINE
from marketlens.session import use_utc
from marketlens.streaming import runner

COUNTS = "hour timestamp, status int, requests long, bytes long"


def parsed_lines(lines: DataFrame) -> DataFrame:
    """``line`` with its time, status and bytes; all three are null where the line does not parse or its time is impossible."""
    time = F.try_to_timestamp(F.regexp_extract("line", ACCESS_LINE, 4), F.lit("dd/MMM/yyyy:HH:mm:ss Z"))
    lines = lines.select("line", F.when(F.col("line").rlike(ACCESS_LINE), time).alias("time"))
    good = F.col("time").isNotNull()
    return lines.select("line", "time", F.when(good, F.regexp_extract("line", ACCESS_LINE, 6).cast("int")).alias("status"),
                        F.when(good, F.coalesce(F.regexp_extract("line", ACCESS_LINE, 7).try_cast("long"), F.lit(0))).alias("bytes"))


def summed(counts: DataFrame) -> DataFrame:
    return counts.groupBy("hour", "status").agg(F.sum("requests").alias("requests"), F.sum("bytes").alias("bytes"))


def live_traffic(spark: SparkSession, logs: str, folder: str, files_at_once: int | None = None) -> DataFrame:
    """Requests and bytes per UTC hour and status over all log files that have arrived in ``logs``.

    Each batch of files updates the counts under ``folder``; lines that do not parse are kept
    there as they are (``set_aside``).  A later call goes on with the files that came since.
    """
    use_utc(spark)
    reader = spark.readStream.option("lineSep", "\n")
    if files_at_once:
        reader = reader.option("maxFilesPerTrigger", files_at_once)
    update = runner.batch_writer(f"{folder}/counts", merge=summed)

    def count(batch: DataFrame, batch_id: int) -> None:
        lines = parsed_lines(batch)
        runner.write_batch(lines.where("time is null").select("line"), f"{folder}/aside", batch_id)
        update(summed(lines.where("time is not null").select(
            F.date_trunc("hour", "time").alias("hour"), "status", F.lit(1).cast("long").alias("requests"), "bytes")), batch_id)

    runner.start(reader.text(logs).withColumnRenamed("value", "line"), f"{folder}/checkpoint", foreach_batch=count)
    return summed(runner.read_batches(spark, f"{folder}/counts", COUNTS))


def set_aside(spark: SparkSession, folder: str) -> DataFrame:
    """The lines that ``live_traffic`` could not parse."""
    return runner.read_batches(spark, f"{folder}/aside", "line string").select("line")


LIVE_TRAFFIC_SQL = r"""
WITH p AS (
  SELECT try_strptime(regexp_extract(line, '\[([^\]]*)\]', 1), '%d/%b/%Y:%H:%M:%S %z') AS t,
         regexp_extract(line, '^[0-9.]+ \S+ \S+ \[[^\]]*\] "[^"]*" ([0-9]{3}) ([0-9]+|-) ', ['status', 'bytes']) AS f
  FROM access_log
  WHERE regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}(?::[0-9]{2}){3} [+-][0-9]{4})\] "([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"'))
SELECT date_trunc('hour', t) AS hour, CAST(f.status AS INTEGER) AS status, count(*) AS requests,
       CAST(sum(coalesce(TRY_CAST(f.bytes AS BIGINT), 0)) AS BIGINT) AS bytes
FROM p WHERE t IS NOT NULL GROUP BY 1, 2
"""
