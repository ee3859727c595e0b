"""Customers and visitors: what customers are worth, who will pay again, how many come.

Payments are summed up per customer before anything else, so a customer or shop with a large
part of all rows shrinks where the rows are read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.operators.graph import stored
from marketlens.session import use_utc
from marketlens.sources.tables import read_table

# ---------------------------------------------------------------- customer value

#: Score columns and the measures that they compare.
SCORES = {"recency_score": "last_day", "frequency_score": "payments", "spend_score": "spend"}


def _score_marks(customers: DataFrame, measures: list[str], scores: int) -> dict[str, list]:
    """For each measure the lowest values that earn the scores 2, 3, …; null where no value does.

    Values are ranked with their counts, not the customers themselves.  Whole numbers that sum to T take
    fewer than sqrt(2T) + 1 different values, so even the one for spend is a short list.
    """
    n = customers.count()
    marks = {}
    for measure in measures:
        below = F.sum("n").over(Window.orderBy(measure).rowsBetween(Window.unboundedPreceding, -1))
        values = customers.groupBy(measure).agg(F.count("*").alias("n")).select(measure, F.coalesce(below, F.lit(0)).alias("below"))
        marks[measure] = list(values.agg(*[F.min(F.when(scores * F.col("below") >= k * n, F.col(measure))) for k in range(1, scores)]).first())
    return marks


def customer_value(pay: DataFrame, shops: DataFrame, scores: int = 5) -> DataFrame:
    """Latest payment day, payments and spend of every customer of the known ``shops``, each scored.

    A score is 1 plus ``scores`` times the share of customers with a strictly lower value, rounded down:
    equal values score the same.
    """
    worth = shops.select("shop_id", F.col("per_pay").cast("long").alias("per_pay"))
    customers = stored(pay.where(F.col("user_id").isNotNull()).join(worth, "shop_id").groupBy("user_id").agg(
        F.to_date(F.max("pay_time")).alias("last_day"), F.count("*").alias("payments"), F.sum("per_pay").alias("spend")), "customers")
    marks = _score_marks(customers, list(SCORES.values()), scores)

    def score(measure: str) -> Column:
        return sum((F.when(F.col(measure) >= F.lit(m), 1).otherwise(0) for m in marks[measure] if m is not None), F.lit(1))

    return customers.select("*", *[score(measure).alias(name) for name, measure in SCORES.items()])


def run_customer_value(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return customer_value(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"))


CUSTOMER_VALUE_SQL = """
WITH c AS (
  SELECT user_id, CAST(max(pay_time) AS DATE) AS last_day, count(*) AS payments, CAST(sum(per_pay) AS BIGINT) AS spend
  FROM user_pay JOIN shop_info USING (shop_id) WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *,
  CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY payments) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
  CAST(1 + 5 * (rank() OVER (ORDER BY spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM c
"""


# ---------------------------------------------------------------- customers who pay again

#: Days after which a past payment counts half, from short to long habits.
HABITS = (3, 14, 60)


def _habits(pay: DataFrame, until: dt.datetime, days: int) -> DataFrame:
    """Per customer with a payment before ``until``: features of those payments, and whether
    another comes within ``days`` from then on."""
    start, end = F.lit(until).cast("timestamp"), F.lit(until + dt.timedelta(days)).cast("timestamp")
    before = F.col("pay_time") < start
    age = F.when(before, (F.unix_timestamp(start) - F.unix_timestamp("pay_time")) / 86400.0)
    return (pay.where(F.col("user_id").isNotNull() & (F.col("pay_time") < end)).groupBy("user_id").agg(
                *[F.log1p(F.sum(F.pow(F.lit(0.5), age / h))).alias(f"habit_{h}") for h in HABITS],
                F.log1p(F.min(age)).alias("since_last"), F.log1p(F.max(age)).alias("since_first"),
                F.log1p(F.count(age)).alias("payments"), F.bool_or(~before).alias("paid_again"))
            .where(F.col("since_last").isNotNull()))


def repeat_chances(pay: DataFrame, until: dt.datetime, days: int = 7) -> DataFrame:
    """``chance`` of every customer so far to pay within ``days`` from ``until``, and whether they did.

    A logistic regression learns from the last ``days`` before ``until`` who of the customers known by
    then paid again.  Nothing from ``until`` on enters a chance.  Chances stay off 0 and 1 by half a customer;
    if nobody was known early enough to learn from, all are one half.
    """
    past = pay.where(F.col("pay_time") < F.lit(until).cast("timestamp"))
    known = stored(_habits(past, until - dt.timedelta(days), days).withColumn("label", F.col("paid_again").cast("double")), "known-customers")
    now, n = _habits(pay, until, days), known.count()
    if not n:
        return now.select("user_id", F.lit(0.5).alias("chance"), "paid_again")
    features = VectorAssembler(inputCols=[c for c in now.columns if c not in ("user_id", "paid_again")], outputCol="features")
    model = LogisticRegression(regParam=1e-3, maxIter=50).fit(features.transform(known))
    chance = (vector_to_array("probability")[1] * n + 0.5) / (n + 1)
    return model.transform(features.transform(now)).select("user_id", chance.alias("chance"), "paid_again")


def run_repeat_buyers(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return repeat_chances(read_table(spark, base, "user_pay"), dt.datetime(2016, 6, 24, tzinfo=dt.timezone.utc))


# ---------------------------------------------------------------- visitors of the last days

#: Columns and the number of days that they look back on.
SPANS = {"day_visitors": 1, "week_visitors": 7, "month_visitors": 30}


def rolling_visitors(views: DataFrame, shops: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Different visitors of every shop in the 1, 7 and 30 days up to each day from ``first`` to ``last``.

    A visit makes its user count from its day until the span has passed or the user's next visit takes over.
    So each visit adds one where it starts and takes one away where it ends, and a running
    total per shop gives the visitors of a day; no visit is copied to the days that it counts for.
    """
    known = shops.select("shop_id").where(F.col("shop_id").isNotNull()).distinct()
    visits = (views.where(F.col("user_id").isNotNull()).select("shop_id", "user_id", F.to_date("view_time").alias("day"))
              .where(F.col("day") <= F.lit(last)).distinct().join(known, "shop_id", "left_semi"))
    following = F.lead("day").over(Window.partitionBy("shop_id", "user_id").orderBy("day"))
    zero = F.lit(0)
    starts = F.struct("day", *[F.lit(1).alias(c) for c in SPANS])
    ends = [F.struct(F.least(F.date_add("day", n), "following").alias("day"), *[F.lit(-1 if c == name else 0).alias(c) for c in SPANS])
            for name, n in SPANS.items()]
    changes = (visits.withColumn("following", following).select("shop_id", F.inline(F.array(starts, *ends)))
               .groupBy("shop_id", "day").agg(*[F.sum(c).alias(c) for c in SPANS]))
    calendar = known.select("shop_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("day"))
    so_far = Window.partitionBy("shop_id").orderBy("day")
    return (calendar.join(changes, ["shop_id", "day"], "full")
            .select("shop_id", "day", *[F.sum(F.coalesce(c, zero)).over(so_far).alias(c) for c in SPANS])
            .where(F.col("day").between(F.lit(first), F.lit(last))))


def run_rolling_visitors(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return rolling_visitors(read_table(spark, base, "user_view"), read_table(spark, base, "shop_info"),
                            dt.date(2016, 1, 1), dt.date(2016, 6, 30))


ROLLING_VISITORS_SQL = """
WITH v AS (SELECT DISTINCT shop_id, user_id, CAST(view_time AS DATE) AS seen FROM user_view),
days AS (
  SELECT DISTINCT shop_id, CAST(d AS DATE) AS day
  FROM shop_info, generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2016-06-30', INTERVAL 1 DAY) t(d))
SELECT shop_id, day,
       count(DISTINCT user_id) FILTER (seen = day) AS day_visitors,
       count(DISTINCT user_id) FILTER (seen > day - 7) AS week_visitors,
       count(DISTINCT user_id) AS month_visitors
FROM days LEFT JOIN v USING (shop_id)
WHERE seen BETWEEN day - 29 AND day GROUP BY shop_id, day
UNION ALL
SELECT shop_id, day, 0, 0, 0 FROM days
WHERE NOT EXISTS (FROM v WHERE v.shop_id = days.shop_id AND seen BETWEEN day - 29 AND day)
"""
