"""Site traffic reports over pre-aggregated counters.

Counter rows hold page views, unique visitors and unique addresses of one
dimension member in one 10-second batch.  They are summed as given.  The
member table has a fixed, small size (a few dozen members), so it is
broadcast; the counters are aggregated per member before the lookup.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.operators.relational import profile, top_k
from marketlens.sources.tables import read_table

COUNTERS = ("pv", "uv", "ip")


def _sums(cols=COUNTERS):
    return [F.sum(c).alias(c) for c in cols]


def daily(metrics: DataFrame, site_dim: int = 0) -> DataFrame:
    """Site-wide counters per day: the rows of the whole-site member."""
    return (metrics.where(F.col("dim_id") == site_dim)
            .groupBy("day").agg(*_sums()).orderBy("day"))


def by_dimension(metrics: DataFrame, dims: DataFrame, dim_type: str = "browser") -> DataFrame:
    """Counters per member of one dimension type, most unique visitors first."""
    members = dims.where(F.col("type") == dim_type).select("dim_id", "value")
    return (
        metrics.groupBy("dim_id").agg(*_sums())
        .join(F.broadcast(members), "dim_id")
        .select("dim_id", "value", *COUNTERS)
        .orderBy(F.col("uv").desc(), "dim_id")
    )


def by_region(metrics: DataFrame, dims: DataFrame, first: int, last: int) -> DataFrame:
    """Unique visitors per region in an inclusive range of seconds.

    ``first_second`` is the earliest second on record (0 for no rows), computed
    once as a scalar subquery.
    """
    first_second = metrics.agg(F.coalesce(F.min("second"), F.lit(0)).cast("long")).scalar()
    regions = dims.where(F.col("type") == "region").select("dim_id", "value")
    return (
        metrics.where(F.col("second").between(first, last))
        .groupBy("dim_id").agg(F.sum("uv").alias("uv"))
        .join(F.broadcast(regions), "dim_id")
        .select("dim_id", "value", "uv", first_second.alias("first_second"))
    )


def by_label(metrics: DataFrame, dims: DataFrame,
             types: tuple[str, ...] = ("gender", "channel")) -> DataFrame:
    """Counters per member of the label dimensions (gender, channel)."""
    members = dims.where(F.col("type").isin(*types)).select("dim_id", "type", "value")
    return (
        metrics.groupBy("dim_id").agg(*_sums())
        .join(F.broadcast(members), "dim_id")
        .select("type", "dim_id", "value", *COUNTERS)
    )


def weighted_mean(metrics: DataFrame, key: str = "dim_id", value: str = "uv",
                  weight: str = "pv", out: str = "weighted_uv") -> DataFrame:
    """``Σ(value·weight) div Σweight`` per key, truncated; null at zero weight.

    A retraction is a row with negative weight, so the same aggregate serves a
    changing input.
    """
    agg = metrics.groupBy(key).agg(
        F.sum(F.col(value) * F.col(weight)).alias("__num"), F.sum(weight).alias("__den"))
    return agg.select(key, F.expr("CASE WHEN __den <> 0 THEN __num div __den END").alias(out))


def counter_profile(metrics: DataFrame, dims: DataFrame) -> DataFrame:
    """Per member and counter: rows with and without a value, mean, population deviation and extremes."""
    members = F.broadcast(dims.select("dim_id", "type", "value"))
    return profile(metrics, ["dim_id"], COUNTERS).join(members, "dim_id", "left").select(
        "dim_id", "type", "value", F.col("column").alias("counter"), F.col("count").alias("counted"), "missing",
        "mean", "deviation", F.col("max").cast("long").alias("maximum"), F.col("min").cast("long").alias("minimum"))


def run_counter_profile(spark: SparkSession, base: str) -> DataFrame:
    return counter_profile(read_table(spark, base, "site_traffic"), read_table(spark, base, "traffic_dims"))


COUNTER_PROFILE_SQL = """
WITH c AS (SELECT dim_id, 'pv' AS counter, pv AS n FROM site_traffic
           UNION ALL SELECT dim_id, 'uv', uv FROM site_traffic
           UNION ALL SELECT dim_id, 'ip', ip FROM site_traffic),
p AS (SELECT dim_id, counter, count(n) AS counted, count(*) - count(n) AS missing, avg(n) AS mean,
             stddev_pop(n) AS deviation, max(n) AS maximum, min(n) AS minimum FROM c GROUP BY dim_id, counter)
SELECT p.dim_id, d.type, d.value, p.counter, p.counted, p.missing, p.mean, p.deviation, p.maximum, p.minimum
FROM p LEFT JOIN traffic_dims d ON d.dim_id = p.dim_id
"""


def top_content(metrics: DataFrame, details: DataFrame, k: int = 10) -> DataFrame:
    """Articles with the most unique visitors overall; join, then limit."""
    sums = metrics.groupBy("content_id").agg(F.sum("pv").alias("pv"), F.sum("uv").alias("uv"))
    joined = sums.join(details, "content_id").select("content_id", "pv", "uv", "url", "title")
    return top_k(joined, [F.col("uv").desc(), F.col("content_id").asc_nulls_last()], k)


def trending_content(metrics: DataFrame, details: DataFrame, first: int, last: int,
                     k: int = 15) -> DataFrame:
    """Articles by unique visitors within a time range; limit, then join."""
    sums = (metrics.where(F.col("second").between(first, last))
            .groupBy("content_id").agg(F.sum("uv").alias("uv")))
    leaders = top_k(sums, [F.col("uv").desc(), F.col("content_id").asc_nulls_last()], k)
    return leaders.join(details, "content_id").select("content_id", "uv", "url", "title")


def run_daily(spark: SparkSession, base: str) -> DataFrame:
    return daily(read_table(spark, base, "site_traffic"))


def run_by_dimension(spark: SparkSession, base: str) -> DataFrame:
    return by_dimension(read_table(spark, base, "site_traffic"), read_table(spark, base, "traffic_dims"))


def run_by_region(spark: SparkSession, base: str) -> DataFrame:
    return by_region(read_table(spark, base, "site_traffic"), read_table(spark, base, "traffic_dims"),
                     1464739200, 1465343999)


def run_by_label(spark: SparkSession, base: str) -> DataFrame:
    return by_label(read_table(spark, base, "site_traffic"), read_table(spark, base, "traffic_dims"))


def run_weighted_mean(spark: SparkSession, base: str) -> DataFrame:
    return weighted_mean(read_table(spark, base, "site_traffic"))


DAILY_SQL = """
SELECT day, CAST(sum(pv) AS BIGINT) AS pv, CAST(sum(uv) AS BIGINT) AS uv, CAST(sum(ip) AS BIGINT) AS ip
FROM site_traffic WHERE dim_id = 0 GROUP BY day ORDER BY day
"""

BY_DIMENSION_SQL = """
SELECT d.dim_id, d.value, CAST(sum(t.pv) AS BIGINT) AS pv, CAST(sum(t.uv) AS BIGINT) AS uv,
       CAST(sum(t.ip) AS BIGINT) AS ip
FROM site_traffic t JOIN traffic_dims d ON d.dim_id = t.dim_id
WHERE d.type = 'browser'
GROUP BY d.dim_id, d.value ORDER BY uv DESC, d.dim_id
"""

BY_REGION_SQL = """
SELECT d.dim_id, d.value, CAST(sum(t.uv) AS BIGINT) AS uv,
       (SELECT coalesce(min(second), 0) FROM site_traffic) AS first_second
FROM site_traffic t JOIN traffic_dims d ON d.dim_id = t.dim_id
WHERE d.type = 'region' AND t.second BETWEEN 1464739200 AND 1465343999
GROUP BY d.dim_id, d.value
"""

BY_LABEL_SQL = """
SELECT d.type, d.dim_id, d.value, CAST(sum(t.pv) AS BIGINT) AS pv, CAST(sum(t.uv) AS BIGINT) AS uv,
       CAST(sum(t.ip) AS BIGINT) AS ip
FROM site_traffic t JOIN traffic_dims d ON d.dim_id = t.dim_id
WHERE d.type IN ('gender', 'channel')
GROUP BY d.type, d.dim_id, d.value
"""

WEIGHTED_MEAN_SQL = """
SELECT dim_id,
       CASE WHEN sum(pv) <> 0
            THEN CAST(sum(uv * pv) // sum(pv) AS BIGINT) END AS weighted_uv
FROM site_traffic GROUP BY dim_id
"""
