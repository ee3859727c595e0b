"""Merchant trade reports over shop payments and page views.

A payment carries no amount: it is worth its shop's ``per_pay``.  Every report
aggregates the fact tables per shop (or per shop and day) *before* joining the
shop dimension, so the join sees one row per shop instead of one per payment,
and the hot shop is reduced by map-side partial aggregation before any shuffle.

Each report has a DataFrame function (inputs in, result out) and a ``run_*``
job that reads the tables under a folder.  ``*_SQL`` constants state the same
results in plain SQL over tables of the same names; the tests compare both.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.money import ratio_half_up
from marketlens.operators.relational import rank_within, top_k
from marketlens.session import checkpoint_root, scratch_path, use_utc
from marketlens.sources.tables import read_table, shops_with_defaults


def pay_day(col: str = "pay_time") -> F.Column:
    return F.to_date(F.col(col))


def payments_per_shop(pay: DataFrame) -> DataFrame:
    """Payment count per shop (partial aggregation happens before the shuffle)."""
    return pay.groupBy("shop_id").agg(F.count(F.lit(1)).alias("payments"))


def payments_per_shop_day(pay: DataFrame) -> DataFrame:
    return pay.groupBy("shop_id", pay_day().alias("pay_date")).agg(
        F.count(F.lit(1)).alias("payments"))


# ---------------------------------------------------------------- daily revenue

def top_daily_revenue(pay: DataFrame, shops: DataFrame, k: int = 10) -> DataFrame:
    """Top k shops by ``per_pay × payments ÷ days with a payment``.

    Payments are first counted per (shop, day) — a tiny result after partial
    aggregation — then per shop, so the distinct-day count needs no Expand.
    """
    per_day = payments_per_shop_day(pay)
    per_shop = per_day.groupBy("shop_id").agg(
        F.sum("payments").alias("payments"), F.count(F.lit(1)).alias("active_days"))
    joined = per_shop.join(shops.select("shop_id", "city_name", "per_pay"), "shop_id")
    report = joined.withColumn(
        "revenue", F.col("per_pay").cast("long") * F.col("payments")
    ).select(
        "shop_id", "city_name", "per_pay", "payments", "active_days",
        ratio_half_up("revenue", "active_days").alias("daily_revenue"),
    )
    return top_k(report, [F.col("daily_revenue").desc(), "shop_id"], k)


def daily_revenue_report(spark: SparkSession, input_dir: str, output_dir: str,
                         k: int = 10) -> DataFrame:
    """Batch entry point: read payments and shops, write the report, return it.

    Shops are read with their fixed schema and blank score, comment count and
    level default to 0.  Each run writes a new ``version=<clock>`` folder under
    ``output_dir`` that supersedes the earlier ones (see ``latest_report``);
    earlier reports are left in place.
    """
    use_utc(spark)
    pay = read_table(spark, input_dir, "user_pay")
    shops = shops_with_defaults(read_table(spark, input_dir, "shop_info"))
    target = f"{output_dir.rstrip('/')}/version={time.time_ns():020d}"
    top_daily_revenue(pay, shops, k).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def latest_report(spark: SparkSession, output_dir: str) -> DataFrame:
    """The newest report written by ``daily_revenue_report`` under ``output_dir``."""
    reports = spark.read.parquet(output_dir)
    newest = reports.agg(F.max("version")).scalar()
    return reports.where(F.col("version") == newest).drop("version")


def run_top_daily_revenue(spark: SparkSession, base: str) -> DataFrame:
    return daily_revenue_report(spark, base, scratch_path(spark, "daily-revenue-report"))


TOP_DAILY_REVENUE_SQL = """
WITH per_day AS (
  SELECT shop_id, CAST(timezone('UTC', pay_time) AS DATE) AS d, count(*) AS n
  FROM user_pay GROUP BY ALL),
per_shop AS (
  SELECT shop_id, sum(n) AS payments, count(*) AS active_days FROM per_day GROUP BY shop_id)
SELECT s.shop_id, s.city_name, s.per_pay, CAST(p.payments AS BIGINT) AS payments,
       CAST(p.active_days AS BIGINT) AS active_days,
       CAST(CAST((200 * s.per_pay * p.payments + p.active_days) // (2 * p.active_days)
                 AS DECIMAL(18,0)) * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS daily_revenue
FROM per_shop p JOIN shop_info s ON s.shop_id = p.shop_id
ORDER BY daily_revenue DESC, shop_id LIMIT 10
"""


# ---------------------------------------------------------------- shop revenue

def shop_revenue(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Payments and revenue per known shop, highest revenue first."""
    return (
        payments_per_shop(pay)
        .join(shops.select("shop_id", "per_pay"), "shop_id")
        .withColumn("revenue", F.col("per_pay").cast("long") * F.col("payments"))
        .select("shop_id", "per_pay", "payments", "revenue")
        .orderBy(F.col("revenue").desc(), "shop_id")
    )


def run_shop_revenue(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return shop_revenue(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"))


SHOP_REVENUE_SQL = """
SELECT s.shop_id, s.per_pay, count(*) AS payments, s.per_pay * count(*) AS revenue
FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id
GROUP BY s.shop_id, s.per_pay
ORDER BY revenue DESC, shop_id
"""


# ---------------------------------------------------------------- popular shops

def municipalities(cities: DataFrame) -> DataFrame:
    """City names that are their own province (the municipalities)."""
    return (cities.where(F.col("city_name") == F.col("province_name"))
            .select("city_name").distinct())


def popular_shops(pay: DataFrame, shops: DataFrame, cities: DataFrame,
                  category: str = "Takeaway", k: int = 5) -> DataFrame:
    """Shops of one category in the municipalities, ranked by a popularity score.

    ``score = 0.7·per_pay/5 + 0.3·revenue/max_revenue`` where the maximum is
    over all shops with payments, taken before the category and city filter.
    The maximum is a scalar subquery over the per-shop table, not a join.
    """
    checkpoint_root(pay.sparkSession)
    # one row per shop, used twice (the maximum and the ranking): written once so
    # the payments are scanned and aggregated a single time
    revenue = (
        payments_per_shop(pay)
        .join(shops.select("shop_id", "city_name", "per_pay", "cate_3_name"), "shop_id")
        .withColumn("revenue", F.col("per_pay").cast("long") * F.col("payments"))
    ).checkpoint()
    max_revenue = revenue.agg(F.max("revenue")).scalar()
    # geo_city has a fixed, small size (a few hundred cities): broadcast is safe
    chosen = (
        revenue.where(F.col("cate_3_name") == F.lit(category))
        .join(F.broadcast(municipalities(cities)), "city_name", "left_semi")
        .withColumn("score", F.lit(0.7) * F.col("per_pay") / F.lit(5.0)
                    + F.lit(0.3) * F.col("revenue") / max_revenue)
        .select("shop_id", "city_name", "per_pay", "revenue", "score")
    )
    return top_k(chosen, [F.col("score").desc(), "shop_id"], k)


def run_popular_shops(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return popular_shops(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"),
                         read_table(spark, base, "geo_city"))


POPULAR_SHOPS_SQL = """
WITH r AS (
  SELECT s.shop_id, s.city_name, s.per_pay, s.cate_3_name, s.per_pay * count(*) AS revenue
  FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id
  GROUP BY s.shop_id, s.city_name, s.per_pay, s.cate_3_name),
m AS (SELECT max(revenue) AS mx FROM r)
SELECT shop_id, city_name, per_pay, revenue,
       0.7::DOUBLE * per_pay / 5.0 + 0.3::DOUBLE * revenue / mx AS score
FROM r, m
WHERE cate_3_name = 'Takeaway'
  AND city_name IN (SELECT city_name FROM geo_city WHERE city_name = province_name)
ORDER BY score DESC, shop_id LIMIT 5
"""


# ---------------------------------------------------------------- cohort retention

def cohort_retention(views: DataFrame, shop_ids: list[int], start: dt.date,
                     end: dt.date) -> DataFrame:
    """Per shop, cohort day d and offset o: share of d's viewers seen again at d+o.

    ``shop_ids`` is a short list (the few shops being studied), so the shop and
    date filters are literals that reach the Parquet scan.  Each (shop, user)
    is reduced to a bit mask of the window days it viewed (one aggregation),
    users with equal masks are merged, and the (day, offset) pairs are
    expanded from the distinct masks only.  No self-join of views.
    """
    spark = views.sparkSession
    span = (end - start).days + 1
    if span > 64:
        raise ValueError(f"a cohort window has at most 64 days, not {span}")
    start_lit = F.lit(start).cast("date")
    first_ts = F.lit(dt.datetime.combine(start, dt.time())).cast("timestamp")
    after_ts = F.lit(dt.datetime.combine(end + dt.timedelta(days=1), dt.time())).cast("timestamp")
    v = (
        views.where(F.col("shop_id").isin(*shop_ids)
                    & (F.col("view_time") >= first_ts) & (F.col("view_time") < after_ts))
        .withColumn("d", F.datediff(F.to_date("view_time"), start_lit))
    )
    masks = (
        v.groupBy("shop_id", "user_id")
        .agg(F.bit_or(F.expr("shiftleft(1L, d)")).alias("mask"))
        .groupBy("shop_id", "mask").agg(F.count(F.lit(1)).alias("users"))
    )
    cohort = (
        masks.select("shop_id", "mask", "users",
                     F.explode(F.sequence(F.lit(0), F.lit(span - 1))).alias("d"))
        .where(F.expr("shiftright(mask, d) & 1 = 1"))
    )
    sizes = cohort.groupBy("shop_id", "d").agg(F.sum("users").alias("cohort_size"))
    retained = (
        cohort.select("shop_id", "mask", "users", "d",
                      F.explode(F.sequence(F.lit(1), F.lit(span - 1) - F.col("d")))
                      .alias("offset"))
        .where((F.col("d") + F.col("offset") < span)
               & F.expr("shiftright(mask, d + offset) & 1 = 1"))
        .groupBy("shop_id", "d", "offset").agg(F.sum("users").alias("retained"))
    )
    grid = (
        spark.createDataFrame([(int(i),) for i in shop_ids], "shop_id long")
        .select("shop_id", F.explode(F.sequence(F.lit(0), F.lit(span - 2))).alias("d"))
        .select("shop_id", "d", F.explode(F.sequence(F.lit(1), F.lit(span - 1) - F.col("d")))
                .alias("offset"))
    )
    out = (
        grid.join(sizes, ["shop_id", "d"], "left")
        .join(retained, ["shop_id", "d", "offset"], "left")
        .fillna(0, subset=["cohort_size", "retained"])
    )
    return out.select(
        "shop_id",
        F.date_add(start_lit, F.col("d")).alias("cohort_day"),
        F.col("offset").cast("int").alias("offset"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("retained").cast("long").alias("retained"),
        F.when(F.col("cohort_size") > 0, F.col("retained") / F.col("cohort_size"))
        .otherwise(F.lit(0.0)).alias("rate"),
    )


def run_cohort_retention(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    pay = read_table(spark, base, "user_pay")
    shops = read_table(spark, base, "shop_info")
    # the three leading shops: a bounded, three-row result
    chosen = [r.shop_id for r in top_daily_revenue(pay, shops, 3).select("shop_id").collect()]
    return cohort_retention(read_table(spark, base, "user_view"), chosen,
                            dt.date(2016, 6, 1), dt.date(2016, 6, 30))


COHORT_RETENTION_SQL = """
WITH per_day AS (
  SELECT shop_id, CAST(timezone('UTC', pay_time) AS DATE) AS d, count(*) AS n
  FROM user_pay GROUP BY ALL),
per_shop AS (SELECT shop_id, sum(n) AS payments, count(*) AS active_days FROM per_day GROUP BY ALL),
top AS (
  SELECT s.shop_id FROM per_shop p JOIN shop_info s ON s.shop_id = p.shop_id
  ORDER BY (200 * s.per_pay * p.payments + p.active_days) // (2 * p.active_days) DESC, s.shop_id
  LIMIT 3),
v AS (
  SELECT DISTINCT shop_id, user_id, CAST(timezone('UTC', view_time) AS DATE) AS d
  FROM user_view
  WHERE shop_id IN (SELECT shop_id FROM top)
    AND CAST(timezone('UTC', view_time) AS DATE) BETWEEN DATE '2016-06-01' AND DATE '2016-06-30'),
grid AS (
  SELECT t.shop_id, CAST(g.d AS DATE) AS cohort_day, CAST(o.o AS INTEGER) AS "offset"
  FROM top t,
       range(TIMESTAMP '2016-06-01', TIMESTAMP '2016-07-01', INTERVAL 1 DAY) g(d),
       range(1, 30) o(o)
  WHERE CAST(g.d AS DATE) + CAST(o.o AS INTEGER) <= DATE '2016-06-30'),
coh AS (SELECT shop_id, d, count(*) AS n FROM v GROUP BY ALL),
ret AS (
  SELECT a.shop_id, a.d, CAST(b.d - a.d AS INTEGER) AS o, count(*) AS n
  FROM v a JOIN v b ON a.shop_id = b.shop_id AND a.user_id = b.user_id AND b.d > a.d
  GROUP BY ALL)
SELECT g.shop_id, g.cohort_day, g."offset",
       CAST(coalesce(coh.n, 0) AS BIGINT) AS cohort_size,
       CAST(coalesce(ret.n, 0) AS BIGINT) AS retained,
       CASE WHEN coalesce(coh.n, 0) = 0 THEN 0.0
            ELSE coalesce(ret.n, 0)::DOUBLE / coh.n END AS rate
FROM grid g
LEFT JOIN coh ON coh.shop_id = g.shop_id AND coh.d = g.cohort_day
LEFT JOIN ret ON ret.shop_id = g.shop_id AND ret.d = g.cohort_day AND ret.o = g."offset"
"""


# ---------------------------------------------------------------- daily top shops

def daily_shop_revenue(pay: DataFrame, shops: DataFrame) -> DataFrame:
    return (
        payments_per_shop_day(pay)
        .join(shops.select("shop_id", "per_pay"), "shop_id")
        .select("pay_date", "shop_id",
                (F.col("per_pay").cast("long") * F.col("payments")).alias("revenue"))
    )


def daily_top_shops(pay: DataFrame, shops: DataFrame, k: int = 3) -> DataFrame:
    """Each day's k shops with the most revenue, all days in one plan."""
    ranked = rank_within(daily_shop_revenue(pay, shops), ["pay_date"],
                         [F.col("revenue").desc(), "shop_id"], k)
    return ranked.select("pay_date", F.col("rank").cast("int").alias("rank"),
                         "shop_id", "revenue")


def run_daily_top_shops(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return daily_top_shops(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"))


DAILY_TOP_SHOPS_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', p.pay_time) AS DATE) AS pay_date, s.shop_id,
         s.per_pay * count(*) AS revenue
  FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id
  GROUP BY 1, 2, s.per_pay)
SELECT pay_date, CAST(rk AS INTEGER) AS rank, shop_id, revenue FROM (
  SELECT *, row_number() OVER (PARTITION BY pay_date ORDER BY revenue DESC, shop_id) AS rk
  FROM r) WHERE rk <= 3
"""


# ---------------------------------------------------------------- streak retention

def streak_retention(views: DataFrame, pay: DataFrame, shops: DataFrame,
                     first_day: dt.date, last_day: dt.date, days: int = 7) -> DataFrame:
    """Share of viewers of day d's top three shops who view one of those shops on
    every day d+1 … d+n, for n = 0 … ``days``.

    Views are matched to the cohort days they can belong to (d ≤ view day ≤
    d + days) with an equi-join on (cohort day, shop) against the top-shop
    table, whose size is bounded by 3 × number of cohort days.  Each
    (cohort day, user) becomes a bit mask of offsets; streaks are read off the
    mask, so no per-user pairs are formed.
    """
    if days > 62:
        raise ValueError(f"a streak has at most 62 days, not {days}")
    first = F.lit(first_day).cast("date")
    last = F.lit(last_day).cast("date")
    top = (
        daily_top_shops(pay, shops, 3)
        .where((F.col("pay_date") >= first) & (F.col("pay_date") <= last))
        .select(F.col("pay_date").alias("cohort_day"), "shop_id")
    )
    # top has at most 3 rows per cohort day: a bounded table, safe to broadcast
    top_shops = F.broadcast(top.select("shop_id").distinct())
    hits = (
        views.select("user_id", "shop_id", F.to_date("view_time").alias("view_day"))
        .where((F.col("view_day") >= first) & (F.col("view_day") <= F.date_add(last, days)))
        .join(top_shops, "shop_id", "left_semi")
        .withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(days))))
        .withColumn("cohort_day", F.date_sub("view_day", F.col("k")))
        .join(F.broadcast(top), ["cohort_day", "shop_id"], "inner")
        .groupBy("cohort_day", "user_id")
        .agg(F.bit_or(F.expr("shiftleft(1L, k)")).alias("mask"))
        .where(F.col("mask").bitwiseAND(1) == 1)
    )
    full = [(1 << (n + 1)) - 2 for n in range(days + 1)]  # bits 1..n set
    per_day = hits.groupBy("cohort_day").agg(
        F.count(F.lit(1)).alias("cohort_size"),
        *[F.count_if(F.col("mask").bitwiseAND(m) == m).alias(f"r{n}") for n, m in enumerate(full)],
    )
    stacked = per_day.select(
        "cohort_day", "cohort_size",
        F.explode(F.array(*[F.struct(F.lit(n).alias("n"), F.col(f"r{n}").alias("r"))
                            for n in range(days + 1)])).alias("x"),
    ).select("cohort_day", "cohort_size", F.col("x.n").alias("streak_days"),
             F.col("x.r").alias("retained"))
    spine = (
        views.sparkSession.range(1)
        .select(F.explode(F.sequence(first, last)).alias("cohort_day"))
        .select("cohort_day", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("streak_days"))
    )
    out = spine.join(stacked, ["cohort_day", "streak_days"], "left").fillna(
        0, subset=["cohort_size", "retained"])
    return out.select(
        "cohort_day", F.col("streak_days").cast("int").alias("streak_days"),
        F.col("cohort_size").cast("long").alias("cohort_size"),
        F.col("retained").cast("long").alias("retained"),
        F.when(F.col("cohort_size") > 0, F.col("retained") / F.col("cohort_size"))
        .when(F.col("streak_days") == 0, F.lit(1.0)).otherwise(F.lit(0.0)).alias("rate"),
    )


def run_streak_retention(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return streak_retention(read_table(spark, base, "user_view"), read_table(spark, base, "user_pay"),
                            read_table(spark, base, "shop_info"),
                            dt.date(2016, 6, 1), dt.date(2016, 6, 23), 7)


STREAK_RETENTION_SQL = """
WITH r AS (
  SELECT CAST(timezone('UTC', p.pay_time) AS DATE) AS d, s.shop_id, s.per_pay * count(*) AS revenue
  FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id GROUP BY 1, 2, s.per_pay),
top AS (
  SELECT d, shop_id FROM (
    SELECT *, row_number() OVER (PARTITION BY d ORDER BY revenue DESC, shop_id) AS rk FROM r)
  WHERE rk <= 3 AND d BETWEEN DATE '2016-06-01' AND DATE '2016-06-23'),
vd AS (SELECT DISTINCT user_id, shop_id, CAST(timezone('UTC', view_time) AS DATE) AS d FROM user_view),
hits AS (
  SELECT DISTINCT t.d AS cohort_day, vd.user_id, CAST(vd.d - t.d AS INTEGER) AS k
  FROM top t JOIN vd ON vd.shop_id = t.shop_id AND vd.d BETWEEN t.d AND t.d + 7),
cohort AS (SELECT cohort_day, user_id FROM hits WHERE k = 0),
ns AS (SELECT CAST(range AS INTEGER) AS n FROM range(0, 8)),
days AS (SELECT CAST(g.d AS DATE) AS cohort_day
         FROM range(TIMESTAMP '2016-06-01', TIMESTAMP '2016-06-24', INTERVAL 1 DAY) g(d)),
sizes AS (SELECT cohort_day, count(*) AS n FROM cohort GROUP BY ALL),
ret AS (
  SELECT c.cohort_day, ns.n, count(*) AS retained
  FROM cohort c CROSS JOIN ns
  WHERE (SELECT count(*) FROM hits h
         WHERE h.cohort_day = c.cohort_day AND h.user_id = c.user_id
           AND h.k BETWEEN 1 AND ns.n) = ns.n
  GROUP BY ALL)
SELECT days.cohort_day, ns.n AS streak_days,
       CAST(coalesce(sizes.n, 0) AS BIGINT) AS cohort_size,
       CAST(coalesce(ret.retained, 0) AS BIGINT) AS retained,
       CASE WHEN coalesce(sizes.n, 0) > 0 THEN coalesce(ret.retained, 0)::DOUBLE / sizes.n
            WHEN ns.n = 0 THEN 1.0 ELSE 0.0 END AS rate
FROM days CROSS JOIN ns
LEFT JOIN sizes ON sizes.cohort_day = days.cohort_day
LEFT JOIN ret ON ret.cohort_day = days.cohort_day AND ret.n = ns.n
"""


# ---------------------------------------------------------------- most viewed

def most_viewed(views: DataFrame, shops: DataFrame, k: int = 50) -> DataFrame:
    """The k most viewed shop ids, then their shop details; unknown shops drop."""
    counts = views.groupBy("shop_id").agg(F.count(F.lit(1)).alias("views"))
    leaders = top_k(counts, [F.col("views").desc(), "shop_id"], k)
    return (
        leaders.join(shops.select("shop_id", "city_name", "per_pay"), "shop_id")
        .select("shop_id", "city_name", "per_pay", "views")
        .orderBy(F.col("views").desc(), "shop_id")
    )


def run_most_viewed(spark: SparkSession, base: str) -> DataFrame:
    return most_viewed(read_table(spark, base, "user_view"), read_table(spark, base, "shop_info"))


MOST_VIEWED_SQL = """
WITH c AS (
  SELECT shop_id, count(*) AS views FROM user_view GROUP BY shop_id
  ORDER BY views DESC, shop_id LIMIT 50)
SELECT c.shop_id, s.city_name, s.per_pay, c.views
FROM c JOIN shop_info s ON s.shop_id = c.shop_id
ORDER BY views DESC, shop_id
"""


# ---------------------------------------------------------------- one shop's views

def shop_views(views: DataFrame, shop_id: int, start: dt.date, end: dt.date,
               grains: tuple[str, ...] = ("day", "month")) -> DataFrame:
    """One shop's views per period for each grain (day, week from Monday, month).

    The shop filter is pushed into the scan; each grain is one aggregation over
    the same filtered rows.
    """
    v = (views.where(F.col("shop_id") == F.lit(shop_id))
         .select(F.to_date("view_time").alias("d"))
         .where((F.col("d") >= F.lit(start)) & (F.col("d") <= F.lit(end))))
    per_day = v.groupBy("d").agg(F.count(F.lit(1)).alias("views"))
    parts = []
    for grain in grains:
        if grain == "day":
            start_col = F.col("d")
        else:
            start_col = F.to_date(F.date_trunc(grain, F.col("d")))
        parts.append(per_day.groupBy(start_col.alias("period_start"))
                     .agg(F.sum("views").alias("views"))
                     .select(F.lit(grain).alias("grain"), "period_start",
                             F.col("views").cast("long").alias("views")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_shop_views(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return shop_views(read_table(spark, base, "user_view"), 17,
                      dt.date(2016, 1, 1), dt.date(2016, 6, 30))


def weekly_views(views: DataFrame) -> DataFrame:
    """Views of every shop per week; ``week_start`` is the Monday of the views' UTC dates."""
    week = F.to_date(F.date_trunc("week", "view_time")).alias("week_start")
    return views.groupBy("shop_id", week).agg(F.count("*").alias("views"))


def run_weekly_views(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return weekly_views(read_table(spark, base, "user_view"))


WEEKLY_VIEWS_SQL = """
SELECT shop_id, CAST(date_trunc('week', view_time) AS DATE) AS week_start, count(*) AS views
FROM user_view GROUP BY ALL
"""

SHOP_VIEWS_SQL = """
WITH v AS (
  SELECT CAST(timezone('UTC', view_time) AS DATE) AS d FROM user_view
  WHERE shop_id = 17
    AND CAST(timezone('UTC', view_time) AS DATE) BETWEEN DATE '2016-01-01' AND DATE '2016-06-30')
SELECT 'day' AS grain, d AS period_start, count(*) AS views FROM v GROUP BY d
UNION ALL
SELECT 'month', CAST(date_trunc('month', d) AS DATE), count(*) FROM v GROUP BY 2
"""


# ---------------------------------------------------------------- city and category spend

def city_spend(pay: DataFrame, shops: DataFrame) -> DataFrame:
    """Total spend per city name as stored."""
    return (
        payments_per_shop(pay).join(shops.select("shop_id", "city_name", "per_pay"), "shop_id")
        .groupBy("city_name")
        .agg(F.sum(F.col("per_pay").cast("long") * F.col("payments")).alias("spend"))
    )


def run_city_spend(spark: SparkSession, base: str) -> DataFrame:
    return city_spend(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"))


CITY_SPEND_SQL = """
SELECT s.city_name, CAST(sum(s.per_pay) AS BIGINT) AS spend
FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id
GROUP BY s.city_name
"""


def category_spend(pay: DataFrame, shops: DataFrame, k: int = 10) -> DataFrame:
    """Second-level categories by mean spend per payment, ``decimal(10,2)``."""
    per_cat = (
        payments_per_shop(pay).join(shops.select("shop_id", "cate_2_name", "per_pay"), "shop_id")
        .groupBy("cate_2_name")
        .agg(F.sum("payments").alias("payments"),
             F.sum(F.col("per_pay").cast("long") * F.col("payments")).alias("spend"))
        .select("cate_2_name", F.col("payments").cast("long").alias("payments"),
                ratio_half_up("spend", "payments").alias("mean_spend"))
    )
    return top_k(per_cat, [F.col("mean_spend").desc(), F.col("cate_2_name").asc_nulls_last()], k)


def run_category_spend(spark: SparkSession, base: str) -> DataFrame:
    return category_spend(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"))


CATEGORY_SPEND_SQL = """
WITH c AS (
  SELECT s.cate_2_name, count(*) AS payments, sum(s.per_pay) AS spend
  FROM user_pay p JOIN shop_info s ON s.shop_id = p.shop_id GROUP BY s.cate_2_name)
SELECT cate_2_name, payments,
       CAST(CAST((200 * spend + payments) // (2 * payments) AS DECIMAL(18,0))
            * CAST(0.01 AS DECIMAL(3,2)) AS DECIMAL(10,2)) AS mean_spend
FROM c ORDER BY mean_spend DESC, cate_2_name LIMIT 10
"""


# ---------------------------------------------------------------- daily pay and view

def daily_pay_view(pay: DataFrame, views: DataFrame) -> DataFrame:
    """Payments and views per date, for dates that have both."""
    p = pay.groupBy(F.to_date("pay_time").alias("day")).agg(F.count(F.lit(1)).alias("payments"))
    v = views.groupBy(F.to_date("view_time").alias("day")).agg(F.count(F.lit(1)).alias("views"))
    return p.join(v, "day").select("day", "payments", "views").orderBy(F.col("day").desc())


def run_daily_pay_view(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return daily_pay_view(read_table(spark, base, "user_pay"), read_table(spark, base, "user_view"))


DAILY_PAY_VIEW_SQL = """
WITH p AS (SELECT CAST(timezone('UTC', pay_time) AS DATE) AS day, count(*) AS payments
           FROM user_pay GROUP BY 1),
v AS (SELECT CAST(timezone('UTC', view_time) AS DATE) AS day, count(*) AS views
      FROM user_view GROUP BY 1)
SELECT p.day, p.payments, v.views FROM p JOIN v ON p.day = v.day ORDER BY p.day DESC
"""


# ---------------------------------------------------------------- calendar of payments

def daily_calendar(pay: DataFrame, shops: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Payments per shop and day for every calendar day, empty days as 0.

    The (shop, day) spine is generated per shop row with ``sequence``, so no
    cross join is planned; the counts are joined to it on (shop, day).
    """
    spine = shops.select(
        "shop_id", F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
    counts = payments_per_shop_day(pay).withColumnRenamed("pay_date", "day")
    return (
        spine.join(counts, ["shop_id", "day"], "left")
        .select("shop_id", "day", F.coalesce("payments", F.lit(0)).cast("long").alias("payments"))
    )


def run_daily_calendar(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return daily_calendar(read_table(spark, base, "user_pay"), read_table(spark, base, "shop_info"),
                          dt.date(2016, 1, 1), dt.date(2016, 6, 30))


DAILY_CALENDAR_SQL = """
WITH days AS (SELECT CAST(g.d AS DATE) AS day
              FROM range(TIMESTAMP '2016-01-01', TIMESTAMP '2016-07-01', INTERVAL 1 DAY) g(d)),
c AS (SELECT shop_id, CAST(timezone('UTC', pay_time) AS DATE) AS day, count(*) AS n
      FROM user_pay GROUP BY ALL)
SELECT s.shop_id, days.day, CAST(coalesce(c.n, 0) AS BIGINT) AS payments
FROM shop_info s CROSS JOIN days
LEFT JOIN c ON c.shop_id = s.shop_id AND c.day = days.day
"""


# ---------------------------------------------------------------- city to province

def city_province_lookup(cities: DataFrame) -> DataFrame:
    """One province per city name: the smallest province id wins duplicates."""
    return cities.groupBy("city_name").agg(
        F.min_by("province_name", "province_id").alias("province_name"))


def city_key(col: str = "city_name") -> F.Column:
    """The city name up to its first 市 (the whole name if none)."""
    return F.substring_index(F.col(col), "市", 1)


def shop_city_province(shops: DataFrame, cities: DataFrame) -> DataFrame:
    """Province of each shop's city; the lookup table has a fixed small size."""
    return (
        shops.select("shop_id", city_key().alias("city_key"))
        .join(F.broadcast(city_province_lookup(cities)
                          .withColumnRenamed("city_name", "city_key")), "city_key", "left")
        .select("shop_id", "city_key", "province_name")
    )


def run_shop_city_province(spark: SparkSession, base: str) -> DataFrame:
    return shop_city_province(read_table(spark, base, "shop_info"), read_table(spark, base, "geo_city"))


SHOP_CITY_PROVINCE_SQL = """
WITH g AS (SELECT city_name, arg_min(province_name, province_id) AS province_name
           FROM geo_city GROUP BY city_name),
s AS (SELECT shop_id,
             CASE WHEN strpos(city_name, '市') > 0
                  THEN substr(city_name, 1, strpos(city_name, '市') - 1)
                  ELSE city_name END AS city_key
      FROM shop_info)
SELECT s.shop_id, s.city_key, g.province_name FROM s LEFT JOIN g ON g.city_name = s.city_key
"""


# ---------------------------------------------------------------- scorecard

def shop_scorecard(pay: DataFrame, views: DataFrame, shops: DataFrame) -> DataFrame:
    """Every shop with its payments, revenue, views, and the share of viewers who went on to pay.

    A viewer converted if they paid at or after their first view of the shop.  Payments and
    views are first reduced to one row per shop and user, which spreads a very busy shop.
    """
    paid = pay.groupBy("shop_id", "user_id").agg(F.count(F.lit(1)).alias("payments"), F.max("pay_time").alias("last_paid"))
    viewed = views.groupBy("shop_id", "user_id").agg(F.count(F.lit(1)).alias("views"), F.min("view_time").alias("first_view"))
    p, v = paid.alias("p"), viewed.alias("v")
    both = p.join(v, (F.col("p.shop_id") == F.col("v.shop_id")) & F.col("p.user_id").eqNullSafe(F.col("v.user_id")), "full")
    known = F.coalesce("p.user_id", "v.user_id").isNotNull()
    users = both.groupBy(F.coalesce("p.shop_id", "v.shop_id").alias("shop_id")).agg(
        F.sum("payments").alias("payments"), F.sum("views").alias("views"),
        F.count_if(known & F.col("views").isNotNull()).alias("viewers"),
        F.count_if(known & F.col("payments").isNotNull()).alias("payers"),
        F.count_if(known & (F.col("last_paid") >= F.col("first_view"))).alias("converted"))
    days = payments_per_shop_day(pay).where("pay_date IS NOT NULL").groupBy("shop_id").agg(F.count(F.lit(1)).alias("active_days"))
    counts = ["payments", "active_days", "views", "viewers", "payers", "converted"]
    card = shops.select("shop_id", "city_name", "per_pay").join(users, "shop_id", "left").join(days, "shop_id", "left").fillna(0, counts)
    return card.select("shop_id", "city_name", "payments", (F.col("per_pay") * F.col("payments")).alias("revenue"),
                       "active_days", "views", "viewers", "payers", "converted",
                       F.when(F.col("viewers") > 0, F.col("converted") / F.col("viewers")).alias("conversion"))


def write_scorecard(card: DataFrame, output_dir: str) -> DataFrame:
    """Write the report as the newest version under ``output_dir`` and read it back through ``latest_report``."""
    card.write.mode("errorifexists").parquet(f"{output_dir.rstrip('/')}/version={time.time_ns():020d}")
    return latest_report(card.sparkSession, output_dir)


def run_shop_scorecard(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    card = shop_scorecard(*(read_table(spark, base, name) for name in ("user_pay", "user_view", "shop_info")))
    return write_scorecard(card, scratch_path(spark, "shop-scorecard"))


SHOP_SCORECARD_SQL = """
WITH p AS (SELECT shop_id, count(*) AS payments, count(DISTINCT CAST(timezone('UTC', pay_time) AS DATE)) AS active_days,
                  count(DISTINCT user_id) AS payers FROM user_pay GROUP BY shop_id),
v AS (SELECT shop_id, count(*) AS views, count(DISTINCT user_id) AS viewers FROM user_view GROUP BY shop_id),
f AS (SELECT shop_id, user_id, min(view_time) AS first_view FROM user_view GROUP BY shop_id, user_id),
c AS (SELECT f.shop_id, count(DISTINCT f.user_id) AS converted
      FROM f JOIN user_pay b ON b.shop_id = f.shop_id AND b.user_id = f.user_id AND b.pay_time >= f.first_view
      GROUP BY f.shop_id)
SELECT s.shop_id, s.city_name, coalesce(p.payments, 0) AS payments, s.per_pay * coalesce(p.payments, 0) AS revenue,
       coalesce(p.active_days, 0) AS active_days, coalesce(v.views, 0) AS views, coalesce(v.viewers, 0) AS viewers,
       coalesce(p.payers, 0) AS payers, coalesce(c.converted, 0) AS converted,
       CASE WHEN v.viewers > 0 THEN coalesce(c.converted, 0) / v.viewers END AS conversion
FROM shop_info s LEFT JOIN p ON p.shop_id = s.shop_id LEFT JOIN v ON v.shop_id = s.shop_id
LEFT JOIN c ON c.shop_id = s.shop_id
"""
