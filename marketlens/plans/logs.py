"""Request-log and web-server-log reports.

Lines are parsed with anchored regular expressions inside the JVM
(``regexp_extract``, ``rlike``); bad lines are counted, never dropped silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

# status,ms,url — digits, a comma, digits, a comma and at least one more character
REQUEST_LINE = r"(?s)^([0-9]+),([0-9]+),(.+)$"

# combined web-server format, matched from the start of the line
ACCESS_LINE = (
    r'^([0-9.]+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}(?::[0-9]{2}){3} [+-][0-9]{4})\] "([^"]*)" ([0-9]{3}) ([0-9]+|-) '
    r'"([^"]*)" "([^"]*)"'
)

LATENCY_BUCKETS = (
    # label, lower bound in ms (inclusive); each bucket ends where the next begins
    ("0-4", 0), ("5-9", 5), ("10-19", 10), ("20-49", 20), ("50+", 50),
)


def parse_requests(lines: DataFrame, col: str = "line") -> DataFrame:
    """``good``, ``status`` and ``ms`` for each request-log line.

    A status too long for a number is null, a time too long for one the largest number.
    """
    good = F.col(col).rlike(REQUEST_LINE)
    return lines.select(
        good.alias("good"),
        F.when(good, F.regexp_extract(col, REQUEST_LINE, 1).try_cast("int")).alias("status"),
        F.when(good, F.coalesce(F.regexp_extract(col, REQUEST_LINE, 2).try_cast("long"), F.lit(2**63 - 1))).alias("ms"),
        F.when(good, F.regexp_extract(col, REQUEST_LINE, 3)).alias("url"),
    )


def status_counts(lines: DataFrame) -> DataFrame:
    """Successes (status 200), failures (other statuses) and bad lines."""
    p = parse_requests(lines)
    return p.agg(
        F.count_if(F.col("good") & (F.col("status") == 200)).alias("successes"),
        F.count_if(F.col("good") & ~F.col("status").eqNullSafe(200)).alias("failures"),
        F.count_if(~F.col("good")).alias("bad"),
    )


def latency_histogram(lines: DataFrame, buckets=LATENCY_BUCKETS) -> DataFrame:
    """Good requests per latency bucket; every bucket appears, 0 when empty."""
    p = parse_requests(lines).where("good")
    label = None
    for name, lower in reversed(buckets):
        label = (F.when(F.col("ms") >= lower, name) if label is None
                 else label.when(F.col("ms") >= lower, name))
    counts = p.groupBy(label.alias("bucket")).agg(F.count(F.lit(1)).alias("requests"))
    spark = lines.sparkSession
    all_buckets = spark.createDataFrame(list(buckets), "bucket string, lower_ms int")
    return (all_buckets.join(counts, "bucket", "left")
            .select("bucket", "lower_ms", F.coalesce("requests", F.lit(0)).cast("long").alias("requests")))


def access_rollup(lines: DataFrame, col: str = "line") -> DataFrame:
    """Requests and bytes per (address, user, request line).

    Unparsed lines share one all-null key and add 0 bytes; a ``-`` byte count
    is 0 bytes.
    """
    ok = F.col(col).rlike(ACCESS_LINE)

    def part(i):
        return F.when(ok, F.regexp_extract(col, ACCESS_LINE, i))

    size = part(7)
    parsed = lines.select(
        part(1).alias("ip"), part(3).alias("user"), part(5).alias("request"),
        F.when(ok & (size != "-"), size.try_cast("long")).otherwise(F.lit(0)).alias("bytes"),
    )
    return parsed.groupBy("ip", "user", "request").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("bytes").cast("long").alias("bytes"))


def run_status_counts(spark: SparkSession, base: str) -> DataFrame:
    return status_counts(read_table(spark, base, "request_log"))


def run_latency_histogram(spark: SparkSession, base: str) -> DataFrame:
    return latency_histogram(read_table(spark, base, "request_log"))


def run_access_rollup(spark: SparkSession, base: str) -> DataFrame:
    return access_rollup(read_table(spark, base, "access_log"))


STATUS_COUNTS_SQL = r"""
WITH p AS (
  SELECT regexp_full_match(line, '([0-9]+),([0-9]+),(.+)', 's') AS good,
         TRY_CAST(regexp_extract(line, '^([0-9]+),', 1) AS INTEGER) AS status
  FROM request_log)
SELECT count(*) FILTER (WHERE good AND status = 200) AS successes,
       count(*) FILTER (WHERE good AND status <> 200) AS failures,
       count(*) FILTER (WHERE NOT good) AS bad
FROM p
"""

LATENCY_HISTOGRAM_SQL = r"""
WITH p AS (
  SELECT TRY_CAST(regexp_extract(line, '^[0-9]+,([0-9]+),', 1) AS BIGINT) AS ms
  FROM request_log WHERE regexp_full_match(line, '([0-9]+),([0-9]+),(.+)', 's')),
b AS (SELECT * FROM (VALUES ('0-4', 0, 5), ('5-9', 5, 10), ('10-19', 10, 20),
                            ('20-49', 20, 50), ('50+', 50, 9223372036854775807)) t(bucket, lo, hi))
SELECT b.bucket, CAST(b.lo AS INTEGER) AS lower_ms, count(p.ms) AS requests
FROM b LEFT JOIN p ON p.ms >= b.lo AND p.ms < b.hi
GROUP BY b.bucket, b.lo
"""

ACCESS_ROLLUP_SQL = r"""
WITH p AS (
  SELECT regexp_matches(line, '^([0-9.]+) (\S+) (\S+) \[([0-9]{2}/[A-Za-z]{3}/[0-9]{4}(?::[0-9]{2}){3} [+-][0-9]{4})\] "([^"]*)" ([0-9]{3}) ([0-9]+|-) "([^"]*)" "([^"]*)"') AS ok,
         line FROM access_log),
q AS (
  SELECT CASE WHEN ok THEN regexp_extract(line, '^([0-9.]+) ', 1) END AS ip,
         CASE WHEN ok THEN regexp_extract(line, '^[0-9.]+ \S+ (\S+) ', 1) END AS "user",
         CASE WHEN ok THEN regexp_extract(line, '^[0-9.]+ \S+ \S+ \[[^\]]*\] "([^"]*)"', 1) END AS request,
         CASE WHEN ok THEN coalesce(TRY_CAST(regexp_extract(line,
              '^[0-9.]+ \S+ \S+ \[[^\]]*\] "[^"]*" [0-9]{3} ([0-9]+|-) ', 1) AS BIGINT), 0)
              ELSE 0 END AS bytes
  FROM p)
SELECT ip, "user", request, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS bytes
FROM q GROUP BY ip, "user", request
"""
