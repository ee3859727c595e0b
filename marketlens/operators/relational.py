"""Relational building blocks shared by the reports.

All of them are compositions of built-in operators so they stay inside
whole-stage codegen.  Two concerns recur:

* ranking inside groups uses ``row_number`` with a ``<= k`` filter, which Spark
  turns into a window group limit that trims each partition before the shuffle;
* anything ordered per key (previous row, latest earlier row) is computed per
  (key, time bucket) first and only the small per-bucket summaries are carried
  across buckets, so one very hot key is spread over many tasks instead of one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ColumnLike = str | Column


def _cols(items: Sequence[ColumnLike]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in items]


def top_k(df: DataFrame, order: Sequence[ColumnLike], k: int) -> DataFrame:
    """The first k rows in ``order``; a top-k sort, not a full sort."""
    return df.orderBy(*_cols(order)).limit(k)


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence[ColumnLike],
                k: int, rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k inside each group (ties broken by ``order``)."""
    w = Window.partitionBy(*group).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def previous_in_order(df: DataFrame, key: Sequence[str], order: Sequence[str],
                      bucket: ColumnLike, carry: Sequence[str],
                      prefix: str = "prev_") -> DataFrame:
    """Attach the values of the previous row of the same key in ``order``.

    ``bucket`` must be non-decreasing along ``order`` (for instance the day of
    a time column).  Each (key, bucket) is ordered on its own; the first row of
    a bucket takes the last row of the nearest earlier non-empty bucket, found
    from one summary row per (key, bucket).
    """
    key = list(key)
    tmp_bucket = "__bucket"
    data = df.withColumn(tmp_bucket, F.col(bucket) if isinstance(bucket, str) else bucket)
    w_in = Window.partitionBy(*key, tmp_bucket).orderBy(*order)
    data = data.withColumn("__pos", F.row_number().over(w_in))
    for c in carry:
        data = data.withColumn(prefix + c, F.lag(c).over(w_in))
    ordered = F.struct(*[F.col(c) for c in order])
    summary = (
        data.groupBy(*key, tmp_bucket)
        .agg(F.max_by(F.struct(*[F.col(c) for c in carry]), ordered).alias("__last"))
    )
    w_b = Window.partitionBy(*key).orderBy(tmp_bucket)
    summary = summary.select(*key, tmp_bucket, F.lag("__last").over(w_b).alias("__carry"))
    summary = summary.select(*[F.col(k).alias(f"__s_{k}") for k in key],
                             F.col(tmp_bucket).alias("__s_b"), "__carry")
    # only the first row of each (key, bucket) needs the carried value: join
    # those (one per bucket) and leave every other row where it is
    firsts = data.where(F.col("__pos") == 1)
    cond = firsts[tmp_bucket] == summary["__s_b"]
    for k in key:
        cond = cond & firsts[k].eqNullSafe(summary[f"__s_{k}"])
    carried = firsts.join(summary, cond, how="left").drop(*[f"__s_{k}" for k in key], "__s_b")
    for c in carry:
        carried = carried.withColumn(prefix + c, F.col(f"__carry.{c}"))
    joined = data.where(F.col("__pos") > 1).withColumn("__carry", F.lit(None).cast(
        carried.schema["__carry"].dataType)).unionByName(carried)
    return joined.drop(tmp_bucket, "__pos", "__carry")


def latest_at_or_before(facts: DataFrame, versions: DataFrame, key: str, fact_time: str,
                        version_time: str, payload: Sequence[str],
                        tie_break: ColumnLike | None = None,
                        bucket_seconds: int = 86400, prefix: str = "asof_") -> DataFrame:
    """As-of join: each fact row gets the newest version row with time <= its time.

    Among versions sharing a time, the largest ``tie_break`` wins.  Facts and
    versions are interleaved per key instead of joined pairwise, so no
    (fact, version) pairs are materialised.  Work is split by (key, time
    bucket); the newest version of all earlier buckets comes from one summary
    row per (key, bucket), so a hot key is spread over many tasks.  Version
    payload columns are returned as ``prefix + name``; facts without an earlier
    version get nulls.
    """
    tie = tie_break if tie_break is not None else F.lit(0)
    if isinstance(tie, str):
        tie = F.col(tie)
    bucket = F.floor(F.unix_micros(F.col("__t")) / (bucket_seconds * 1_000_000))
    vstruct = F.struct(F.col(version_time).alias("t"), tie.alias("tie"),
                       *[F.col(c).alias(c) for c in payload])
    vrows = versions.select(F.col(key), F.col(version_time).alias("__t"), vstruct.alias("__v"))
    vtype = vrows.schema["__v"].dataType
    frows = facts.select(F.col(key).alias("__k"), F.col(fact_time).alias("__t"),
                         F.struct(*[F.col(c) for c in facts.columns]).alias("__f"))
    ftype = frows.schema["__f"].dataType
    rows = (
        vrows.select(F.col(key).alias("__k"), "__t", F.lit(0).alias("__is_fact"), "__v",
                     F.lit(None).cast(ftype).alias("__f"))
        .unionByName(frows.select("__k", "__t", F.lit(1).alias("__is_fact"),
                                  F.lit(None).cast(vtype).alias("__v"), "__f"))
        .withColumn("__b", bucket)
    )
    # newest version so far inside the bucket; versions sort before facts at equal times
    w_in = (Window.partitionBy("__k", "__b").orderBy("__t", "__is_fact")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    rows = rows.withColumn("__local", F.max("__v").over(w_in))
    # newest version of all strictly earlier buckets
    summary = rows.groupBy("__k", "__b").agg(F.max("__v").alias("__bmax"))
    w_b = Window.partitionBy("__k").orderBy("__b").rangeBetween(Window.unboundedPreceding, -1)
    summary = summary.select("__k", "__b", F.max("__bmax").over(w_b).alias("__earlier"))
    out = (
        rows.where(F.col("__is_fact") == 1)
        .join(summary, on=["__k", "__b"], how="left")
        .withColumn("__best", F.greatest("__local", "__earlier"))
    )
    return out.select(
        *[F.col(f"__f.{c}").alias(c) for c in facts.columns],
        *[F.col(f"__best.{c}").alias(prefix + c) for c in payload],
        F.col("__best.t").alias(prefix + version_time),
    )


def dense_index(df: DataFrame, order: Sequence[str], index_col: str = "idx",
                partitions: int | None = None) -> DataFrame:
    """Number the rows 0, 1, 2, … in ``order`` without a single-task sort.

    Rows are range-partitioned on ``order`` and sorted inside each partition;
    each row's position inside its partition comes from
    ``monotonically_increasing_id`` and each partition's starting offset from a
    running total over per-partition counts (one small row per partition).  The
    ordered data is checkpointed so both passes see the same partitions.
    """
    spark = df.sparkSession
    # as many ranges as the input has splits (or the shuffle setting), so each
    # range stays near the size of one input split
    n = partitions or max(df.rdd.getNumPartitions(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    ranged = (
        df.repartitionByRange(n, *order).sortWithinPartitions(*order)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id())
    ).checkpoint()
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first"))
    w = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    # one row per partition: an unpartitioned window here is over n rows only
    offsets = counts.select("__pid", "__first",
                            F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__offset"))
    return (
        ranged.join(F.broadcast(offsets), "__pid")
        .withColumn(index_col, F.col("__offset") + F.col("__mid") - F.col("__first"))
        .drop("__pid", "__mid", "__first", "__offset")
    )


def spread_for_cpu(df: DataFrame, per_core: int = 2) -> DataFrame:
    """Round-robin rows over ``per_core`` × cores partitions when the scan gives fewer.

    For CPU-heavy per-row work (tokenizing long texts) a small file read as a
    handful of splits leaves cores idle; a large input already has more
    splits than cores and is returned unchanged, so no shuffle is added there.
    """
    target = df.sparkSession.sparkContext.defaultParallelism * per_core
    if df.rdd.getNumPartitions() >= target:
        return df
    return df.repartition(target)


def profile(df: DataFrame, keys: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """Per group and column: count, mean, population deviation, max, min and missing count.

    Columns are unpivoted into (column, value) rows so one aggregation covers
    them all; NaN counts as missing.
    """
    long = df.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"),
                 F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")).alias("value"))
        for c in cols])).alias("kv")).select(*keys, "kv.column", "kv.value")
    return long.groupBy(*keys, "column").agg(
        F.count("value").alias("count"), F.avg("value").alias("mean"),
        F.stddev_pop("value").alias("deviation"), F.max("value").alias("max"),
        F.min("value").alias("min"), F.count_if(F.col("value").isNull()).alias("missing"))


def partition_summary(df: DataFrame, col: str) -> DataFrame:
    """Rows, sum and sorted contents of ``col`` in each partition, with its index."""
    return (df.groupBy(F.spark_partition_id().alias("partition"))
            .agg(F.count(F.lit(1)).alias("rows"), F.sum(col).alias("total"),
                 F.sort_array(F.collect_list(col)).alias("items")))


def zip_by_position(left: DataFrame, right: DataFrame, left_order: Sequence[str],
                    right_order: Sequence[str]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right`` (equal lengths)."""
    l_idx = dense_index(left, left_order, "__i")
    r_idx = dense_index(right, right_order, "__i")
    r_cols = [F.col(c).alias(f"right_{c}") for c in right.columns]
    return l_idx.join(r_idx.select("__i", *r_cols), "__i").drop("__i")
