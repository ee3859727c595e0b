"""Player-season scoring: z-scores per year, normalised scores and career curves.

Per-year statistics come from ``groupBy(year)`` — one row per year — and are
broadcast back to the player rows, so no window holds a whole year's players
in one task.  Population means and deviations are used; a zero deviation
gives a null score, which adds 0 to totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _attach(data: DataFrame, per_group: DataFrame, group: str) -> DataFrame:
    """Join one-row-per-group statistics back; a null group matches a null group."""
    stats = per_group.withColumnRenamed(group, "__g")
    return (data.join(F.broadcast(stats), data[group].eqNullSafe(stats["__g"]))
            .drop("__g"))


def _z(col: str, mean: str, std: str) -> F.Column:
    return F.when(F.col(std) != 0, (F.col(col) - F.col(mean)) / F.col(std))


def zscores(seasons: DataFrame, stats: Sequence[str], negated: Sequence[str] = (),
            rate_weights: dict[str, str] | None = None, group: str = "year",
            key: str = "player", prefix: str = "z_") -> DataFrame:
    """z-score of every stat within its group, and their sum as ``total``.

    ``negated`` stats count against the player (z is negated).  A rate stat in
    ``rate_weights`` is first turned into ``(rate − group mean rate) × weight``.
    """
    rate_weights = rate_weights or {}
    data = seasons
    if rate_weights:
        means = data.groupBy(group).agg(*[F.avg(r).alias(f"__m_{r}") for r in rate_weights])
        data = _attach(data, means, group)
        for rate, weight in rate_weights.items():
            data = data.withColumn(rate, (F.col(rate) - F.col(f"__m_{rate}")) * F.col(weight))
        data = data.drop(*[f"__m_{r}" for r in rate_weights])
    moments = data.groupBy(group).agg(
        *[F.avg(s).alias(f"__mean_{s}") for s in stats],
        *[F.stddev_pop(s).alias(f"__std_{s}") for s in stats])
    scored = _attach(data, moments, group)
    zcols = []
    for s in stats:
        z = _z(s, f"__mean_{s}", f"__std_{s}")
        if s in negated:
            z = -z
        zcols.append(z.alias(prefix + s))
    out = scored.select(key, group, *zcols)
    total = sum((F.coalesce(F.col(prefix + s), F.lit(0.0)) for s in stats), F.lit(0.0))
    return out.withColumn("total", total)


def normalized(scores: DataFrame, stats: Sequence[str], group: str = "year",
               key: str = "player", zprefix: str = "z_", prefix: str = "n_") -> DataFrame:
    """Each z-score over the group's largest absolute z of that stat, and their sum."""
    peaks = scores.groupBy(group).agg(*[F.max(F.abs(zprefix + s)).alias(f"__peak_{s}") for s in stats])
    joined = _attach(scores, peaks, group)
    ncols = [F.when(F.col(f"__peak_{s}") != 0, F.col(zprefix + s) / F.col(f"__peak_{s}"))
             .alias(prefix + s) for s in stats]
    out = joined.select(key, group, *ncols)
    total = sum((F.coalesce(F.col(prefix + s), F.lit(0.0)) for s in stats), F.lit(0.0))
    return out.withColumn("total", total)


def with_experience(scores: DataFrame, key: str = "player", group: str = "year") -> DataFrame:
    """Years since the player's first season (value minus the player's minimum)."""
    first = scores.groupBy(key).agg(F.min(group).alias("__first"))
    return scores.join(first, key).withColumn("experience", F.col(group) - F.col("__first")).drop("__first")


def with_change(scores: DataFrame, value: str = "total", key: str = "player",
                order: str = "year") -> DataFrame:
    """Change of ``value`` from the player's previous season; null on the first."""
    w = Window.partitionBy(key).orderBy(order)
    return scores.withColumn("change", F.col(value) - F.lag(value).over(w))


def curves(scores: DataFrame, by: str = "experience", key: str = "player",
           order: str = "year") -> DataFrame:
    """Count, mean, deviation, max and min of totals and of their changes per ``by`` value.

    First seasons have no change and are left out of the change curve.
    """
    data = with_change(with_experience(scores, key, order), "total", key, order)
    measures = data.select(
        F.col(by).alias("bucket"),
        F.explode(F.array(F.struct(F.lit("total").alias("measure"), F.col("total").alias("v")),
                          F.struct(F.lit("change").alias("measure"), F.col("change").alias("v"))))
        .alias("m"))
    return (
        measures.where(F.col("m.v").isNotNull())
        .groupBy(F.lit(by).alias("by"), F.col("bucket").cast("int").alias("bucket"),
                 F.col("m.measure").alias("measure"))
        .agg(F.count(F.lit(1)).alias("count"), F.avg("m.v").alias("mean"),
             F.stddev_pop("m.v").alias("deviation"), F.max("m.v").alias("max"),
             F.min("m.v").alias("min"))
    )
