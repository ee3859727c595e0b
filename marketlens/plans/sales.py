"""Retail star-schema reports: spend by buyer age, brand, province and category.

Inputs are a sales fact ``(uid, bid, price, trade_date)``, buyers
``(uid, gender, birth, province)`` and brands ``(bid, brand, category)``.
Spend is summed per buyer or per brand first, so the dimension joins see
aggregated rows; prices are integer cents, so sums are exact.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.zodiac import sign_of_date


def age_on(birth: Column, as_of: dt.date, rule: str) -> Column:
    """Age at ``as_of``: ``days`` = whole days ÷ 365 rounded down; ``years`` = year difference."""
    if rule == "days":
        return F.floor(F.datediff(F.lit(as_of), birth) / 365).cast("int")
    if rule == "years":
        return (F.lit(as_of.year) - F.year(birth)).cast("int")
    raise ValueError(f"unknown age rule {rule!r}")


def count_on(sales: DataFrame, day: dt.date) -> DataFrame:
    """Transactions on one date (0 when none)."""
    return sales.where(F.col("trade_date") == F.lit(day)).agg(
        F.lit(day).alias("trade_date"), F.count(F.lit(1)).alias("transactions"))


def by_age(sales: DataFrame, users: DataFrame, as_of: dt.date,
           rules: tuple[str, ...] = ("days", "years")) -> DataFrame:
    """Spend per age under each age rule."""
    per_user = sales.groupBy("uid").agg(F.sum("price").alias("spend"))
    aged = per_user.join(users.select("uid", "birth"), "uid").select(
        "spend", F.explode(F.array(*[F.struct(F.lit(r).alias("rule"),
                                              age_on(F.col("birth"), as_of, r).alias("age"))
                                     for r in rules])).alias("a"))
    return (aged.groupBy(F.col("a.rule").alias("rule"), F.col("a.age").alias("age"))
            .agg(F.sum("spend").cast("long").alias("spend")))


def by_brand(sales: DataFrame, brands: DataFrame) -> DataFrame:
    per_bid = sales.groupBy("bid").agg(F.sum("price").alias("spend"))
    return (per_bid.join(brands.select("bid", "brand"), "bid")
            .groupBy("brand").agg(F.sum("spend").cast("long").alias("spend"))
            .orderBy(F.col("spend").desc(), F.col("brand").asc_nulls_last()))


def by_province(sales: DataFrame, users: DataFrame) -> DataFrame:
    per_user = sales.groupBy("uid").agg(F.sum("price").alias("spend"))
    return (per_user.join(users.select("uid", "province"), "uid")
            .groupBy("province").agg(F.sum("spend").cast("long").alias("spend")))


def by_age_category(sales: DataFrame, users: DataFrame, brands: DataFrame,
                    as_of: dt.date, rule: str = "days") -> DataFrame:
    per_pair = sales.groupBy("uid", "bid").agg(F.sum("price").alias("spend"))
    return (
        per_pair.join(users.select("uid", age_on(F.col("birth"), as_of, rule).alias("age")), "uid")
        .join(brands.select("bid", "category"), "bid")
        .groupBy("age", "category").agg(F.sum("spend").cast("long").alias("spend"))
    )


def brand_counts_on(sales: DataFrame, brands: DataFrame, day: dt.date) -> DataFrame:
    per_bid = (sales.where(F.col("trade_date") == F.lit(day))
               .groupBy("bid").agg(F.count(F.lit(1)).alias("n")))
    return (per_bid.join(brands.select("bid", "brand"), "bid")
            .groupBy("brand").agg(F.sum("n").cast("long").alias("transactions"))
            .orderBy(F.col("transactions").desc(), F.col("brand").asc_nulls_last()))


def by_gender_category(sales: DataFrame, users: DataFrame, brands: DataFrame) -> DataFrame:
    per_pair = sales.groupBy("uid", "bid").agg(F.sum("price").alias("spend"))
    return (
        per_pair.join(users.select("uid", "gender"), "uid")
        .join(brands.select("bid", "category"), "bid")
        .groupBy("gender", "category").agg(F.sum("spend").cast("long").alias("spend"))
    )


def users_by_sign(users: DataFrame, birth: str = "birth") -> DataFrame:
    """Number of users per star sign of their birth date."""
    return (users.select(sign_of_date(F.col(birth)).alias("sign")).where(F.col("sign").isNotNull())
            .groupBy("sign").agg(F.count(F.lit(1)).alias("customers")))
