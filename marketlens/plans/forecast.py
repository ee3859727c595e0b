"""Daily payments of every shop, forecast from their own past.

A shop's level is its exponentially weighted mean of daily payments.  How fast the past is
forgotten is fitted per shop: of several half-lives the one that would have forecast
the last days known best.  All shops share one weekly pattern.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.sources.tables import read_table

#: Days after which a payment counts half.
HALF_LIVES = (3, 7, 14, 30, 90)


def daily_payments(pay: DataFrame) -> DataFrame:
    return pay.groupBy("shop_id", F.to_date("pay_time").alias("day")).agg(F.count("*").alias("payments"))


def _level(half_life: int, first: dt.date, until: dt.date) -> Column:
    """Weighted mean of daily payments from ``first`` to ``until``; days without payments count as 0."""
    days = (until - first).days + 1
    age = F.datediff(F.lit(until), "day")
    weight = F.pow(F.lit(0.5), age / F.lit(half_life))
    return F.coalesce(F.sum(F.when(age >= 0, weight * F.col("payments"))), F.lit(0.0)) / sum(0.5 ** (k / half_life) for k in range(days))


def forecast_payments(pay: DataFrame, shops: DataFrame, known_until: dt.date, days: int = 14) -> DataFrame:
    """``forecast`` and ``actual`` payments of every shop for the ``days`` after ``known_until``.

    Nothing later than ``known_until`` enters a forecast.  A shop without payments is forecast none.
    """
    counts = daily_payments(pay)
    past = counts.where(F.col("day") <= F.lit(known_until))
    first = past.agg(F.min("day")).first()[0] or known_until
    tried_until = max(first, known_until - dt.timedelta(days))
    trial = F.when(F.col("day") > F.lit(tried_until), F.col("payments"))
    levels = past.groupBy("shop_id").agg(
        F.coalesce(F.sum(trial), F.lit(0)).alias("in_trial"),
        *[_level(h, first, tried_until).alias(f"trial_{h}") for h in HALF_LIVES],
        *[_level(h, first, known_until).alias(f"level_{h}") for h in HALF_LIVES])
    # squared error over the trial days, without the part that is the same for all half-lives
    errors = [F.struct((days * F.col(f"trial_{h}") ** 2 - 2 * F.col(f"trial_{h}") * F.col("in_trial")).alias("error"),
                       F.lit(-h).alias("longest"), F.col(f"level_{h}").alias("level")) for h in HALF_LIVES]
    level = levels.select("shop_id", F.least(*errors)["level"].alias("level"))
    weeks = past.where(F.col("day") > F.lit(known_until - dt.timedelta(56))).groupBy(F.weekday("day").alias("weekday")).agg(
        F.sum("payments").alias("n"))
    pattern = weeks.select("weekday", (7 * F.col("n") / weeks.agg(F.sum("n")).scalar()).alias("share"))
    ahead = shops.select("shop_id", F.explode(F.sequence(F.lit(known_until + dt.timedelta(1)), F.lit(known_until + dt.timedelta(days)))).alias("day"))
    return (ahead.join(level, "shop_id", "left").withColumn("weekday", F.weekday("day")).join(pattern, "weekday", "left")
            .join(counts.where(F.col("day") > F.lit(known_until)), ["shop_id", "day"], "left")
            .select("shop_id", "day", (F.coalesce("level", F.lit(0.0)) * F.coalesce("share", F.lit(0.0))).alias("forecast"),
                    F.coalesce("payments", F.lit(0)).alias("actual")))


def run_payment_forecast(spark: SparkSession, base: str) -> DataFrame:
    return forecast_payments(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"), dt.date(2016, 6, 16))
