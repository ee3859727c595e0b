"""Storage jobs: format round trips, partitioned and external tables, nested text
and sparse labelled vectors.

All locations are folders under the session's shared checkpoint root (or
paths the caller passes); tables are external, so dropping one never deletes
data files.
"""

from __future__ import annotations

import uuid

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.session import scratch_path, use_utc
from marketlens.sources.tables import read_table

NULL_TEXT = r"\N"
FIELD_SEP, ITEM_SEP, KEY_SEP = "\u0001", "\u0002", "\u0003"


def _table_name(stem: str) -> str:
    return f"{stem}_{uuid.uuid4().hex[:8]}"


# ---------------------------------------------------------------- format round trip

def multiset_equal(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row frame: true when a and b hold the same rows with the same multiplicities."""
    diff = a.exceptAll(b).unionByName(b.exceptAll(a))
    return diff.agg((F.count(F.lit(1)) == 0).alias("equal"))


def format_roundtrip(df: DataFrame, root: str, formats=("json", "parquet", "orc")) -> DataFrame:
    """Write ``df`` in each format under ``root`` (a new folder), read it back
    (JSON with an inferred schema), cast to the original types and compare as
    a multiset."""
    spark = df.sparkSession
    results = []
    for fmt in formats:
        path = f"{root}/{fmt}"
        df.write.mode("errorifexists").format(fmt).save(path)
        back = spark.read.format(fmt).load(path)
        back = back.select(*[(F.col(f.name) if f.name in back.columns else F.lit(None))
                             .cast(f.dataType).alias(f.name) for f in df.schema.fields])
        rows = back.count()
        equal = multiset_equal(df, back).collect()[0].equal
        results.append((fmt, rows, equal))
    return spark.createDataFrame(results, "format string, rows long, equal boolean")


def run_format_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    return format_roundtrip(read_table(spark, base, "shop_info"), scratch_path(spark, "format-roundtrip"))


FORMAT_ROUNDTRIP_SQL = """
SELECT f AS format, (SELECT count(*) FROM shop_info) AS rows, true AS equal
FROM (VALUES ('json'), ('parquet'), ('orc')) t(f)
"""


# ---------------------------------------------------------------- columnar partitioned load

def load_partitioned(df: DataFrame, table: str, path: str, partition: str) -> DataFrame:
    """Load rows into a catalog table partitioned by ``partition``.

    The table is created (external, at ``path``) if missing; loading replaces
    only the partitions present in ``df``.
    """
    spark = df.sparkSession
    if not spark.catalog.tableExists(table):
        (df.limit(0).write.format("parquet").partitionBy(partition).option("path", path)
         .saveAsTable(table))
    cols = [c for c in df.columns if c != partition] + [partition]
    (df.select(*cols).write.option("partitionOverwriteMode", "dynamic")
     .insertInto(table, overwrite=True))
    return spark.table(table)


def run_columnar_load(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    pay = read_table(spark, base, "user_pay").withColumn("pay_date", F.to_date("pay_time"))
    return load_partitioned(pay, _table_name("payments_by_date"), scratch_path(spark, "payments-by-date"),
                            "pay_date")


COLUMNAR_LOAD_SQL = """
SELECT user_id, shop_id, pay_time, CAST(timezone('UTC', pay_time) AS DATE) AS pay_date FROM user_pay
"""


# ---------------------------------------------------------------- external monthly folders

def external_monthly_table(pay: DataFrame, root: str, table: str) -> DataFrame:
    """Write payments as CSV, one folder per UTC month, then attach each folder as a
    partition of an external table and count payments per month through it.

    Returns the counts; the table is dropped afterwards and the files stay.
    """
    spark = pay.sparkSession
    monthly = pay.withColumn("month", F.date_format("pay_time", "yyyy-MM"))
    (monthly.write.mode("errorifexists").partitionBy("month")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS").csv(root))
    spark.sql(f"""
        CREATE TABLE {table} (user_id BIGINT, shop_id BIGINT, pay_time TIMESTAMP, month STRING)
        USING csv OPTIONS (timestampFormat 'yyyy-MM-dd HH:mm:ss.SSSSSS')
        PARTITIONED BY (month) LOCATION '{root}'""")
    # the folder list is one entry per month of the time span: a small, bounded list
    months = [r.month for r in monthly.select("month").distinct().collect()]
    for m in months:
        spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS PARTITION (month='{m}') "
                  f"LOCATION '{root}/month={m}'")
    counts = spark.table(table).groupBy("month").agg(F.count(F.lit(1)).alias("payments"))
    result = spark.createDataFrame(counts.collect(), "month string, payments long")
    spark.sql(f"DROP TABLE {table}")
    return result


def run_external_partitions(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    return external_monthly_table(read_table(spark, base, "user_pay"),
                                  scratch_path(spark, "payments-by-month"), _table_name("payments_ext"))


EXTERNAL_PARTITIONS_SQL = """
SELECT strftime(timezone('UTC', pay_time), '%Y-%m') AS month, count(*) AS payments
FROM user_pay GROUP BY 1
"""


# ---------------------------------------------------------------- partition replace

def replace_partition_with_distinct(table: str, partition: str, value: str) -> None:
    """Overwrite one named partition with its own distinct rows.

    The distinct rows are checkpointed first, so the overwrite never reads the
    files it replaces.
    """
    spark = SparkSession.getActiveSession()
    t = spark.table(table)
    cols = [c for c in t.columns if c != partition]
    fresh = t.where(F.col(partition) == value).select(*cols).distinct().checkpoint()
    fresh.createOrReplaceTempView("__partition_rows")
    spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({partition}='{value}') "
              f"SELECT {', '.join(cols)} FROM __partition_rows")


def run_partition_replace(spark: SparkSession, base: str) -> DataFrame:
    use_utc(spark)
    views = read_table(spark, base, "user_view").withColumn("month", F.date_format("view_time", "yyyy-MM"))
    table = _table_name("views_by_month")
    load_partitioned(views, table, scratch_path(spark, "views-by-month"), "month")
    replace_partition_with_distinct(table, "month", "2016-06")
    listed = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    counts = spark.table(table).groupBy("month").agg(F.count(F.lit(1)).alias("views"))
    return counts.where(F.col("month").isin(listed) | F.col("month").isNull())


PARTITION_REPLACE_SQL = """
WITH v AS (SELECT *, strftime(timezone('UTC', view_time), '%Y-%m') AS month FROM user_view)
SELECT month, count(*) AS views FROM v WHERE month <> '2016-06' GROUP BY month
UNION ALL
SELECT '2016-06', count(*) FROM (SELECT DISTINCT user_id, shop_id, view_time FROM v WHERE month = '2016-06')
"""


# ---------------------------------------------------------------- delimited text

def shop_text_import(shops: DataFrame, path: str) -> DataFrame:
    """Export shops as comma-separated text, nulls as empty fields, and load them with their fixed schema.

    A blank score, comment count or level is 0.  Text keeps commas, quotes, line breaks and
    outer blanks; empty text is quoted, which tells it from a null.
    """
    (shops.write.mode("errorifexists").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    loaded = (shops.sparkSession.read.schema(shops.schema).option("escape", '"').option("multiLine", True)
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return loaded.fillna(0, ["score", "comment_cnt", "shop_level"])


def run_shop_text_import(spark: SparkSession, base: str) -> DataFrame:
    return shop_text_import(read_table(spark, base, "shop_info"), scratch_path(spark, "shop-text"))


SHOP_TEXT_IMPORT_SQL = """
SELECT * REPLACE (coalesce(score, 0) AS score, coalesce(comment_cnt, 0) AS comment_cnt, coalesce(shop_level, 0) AS shop_level)
FROM shop_info
"""


# ---------------------------------------------------------------- nested text

def customer_profiles(customers: DataFrame, orders: DataFrame, nations: DataFrame) -> DataFrame:
    """Per customer: sorted order keys, map status → total price, struct(nation, segment)."""
    keys = orders.groupBy("o_custkey").agg(F.sort_array(F.collect_list("o_orderkey")).alias("orders"))
    totals = (orders.groupBy("o_custkey", "o_orderstatus").agg(F.sum("o_totalprice").alias("t"))
              .where(F.col("o_orderstatus").isNotNull())
              .groupBy("o_custkey").agg(F.map_from_entries(F.collect_list(F.struct("o_orderstatus", "t")))
                                        .alias("totals")))
    base = customers.join(nations, F.col("c_nationkey") == F.col("n_nationkey"), "left")
    return (
        base.join(keys, F.col("c_custkey") == keys["o_custkey"], "left").drop("o_custkey")
        .join(totals, F.col("c_custkey") == totals["o_custkey"], "left")
        .select("c_custkey",
                F.coalesce("orders", F.array().cast("array<bigint>")).alias("orders"),
                F.coalesce("totals", F.create_map().cast("map<string,double>")).alias("totals"),
                F.struct(F.col("n_name").alias("nation"), F.col("c_mktsegment").alias("segment")).alias("home"))
    )


def _text(col) -> F.Column:
    return F.coalesce(col.cast("string"), F.lit(NULL_TEXT))


def to_nested_text(profiles: DataFrame) -> DataFrame:
    """Encode profiles as control-character text: fields by \\001, items by \\002,
    map key and value by \\003; null is ``\\N``."""
    orders = F.array_join(F.transform("orders", lambda x: x.cast("string")), ITEM_SEP)
    totals = F.array_join(F.transform(F.map_entries("totals"),
                                      lambda e: F.concat(e["key"], F.lit(KEY_SEP), _text(e["value"]))),
                          ITEM_SEP)
    home = F.concat(_text(F.col("home.nation")), F.lit(ITEM_SEP), _text(F.col("home.segment")))
    return profiles.select(F.concat_ws(FIELD_SEP, _text(F.col("c_custkey")), orders, totals, home).alias("value"))


def _nullable(col) -> F.Column:
    return F.when(col != NULL_TEXT, col)


def from_nested_text(lines: DataFrame) -> DataFrame:
    """Decode control-character text back into array, map and struct columns."""
    f = F.split("value", FIELD_SEP, -1)

    def items(i: int) -> F.Column:
        return F.filter(F.split(F.element_at(f, i), ITEM_SEP, -1), lambda x: x != "")

    home = F.split(F.element_at(f, 4), ITEM_SEP, -1)
    return lines.select(
        _nullable(F.element_at(f, 1)).cast("long").alias("c_custkey"),
        F.transform(items(2), lambda x: x.cast("long")).alias("orders"),
        F.map_from_entries(F.transform(items(3), lambda e: F.struct(
            F.split(e, KEY_SEP, 2)[0].alias("key"),
            _nullable(F.split(e, KEY_SEP, 2)[1]).cast("double").alias("value")))).alias("totals"),
        F.struct(_nullable(F.element_at(home, 1)).alias("nation"),
                 _nullable(F.element_at(home, 2)).alias("segment")).alias("home"))


def profile_fields(profiles: DataFrame) -> DataFrame:
    """Array item 0, array size, map value and struct field of each profile."""
    return profiles.select(
        "c_custkey", F.get(F.col("orders"), 0).alias("first_order"),
        F.size("orders").cast("int").alias("n_orders"),
        F.try_element_at("totals", F.lit("F")).alias("f_total"),
        F.col("home.nation").alias("nation"))


def run_nested_profile(spark: SparkSession, base: str) -> DataFrame:
    profiles = customer_profiles(read_table(spark, base, "customer"), read_table(spark, base, "orders"),
                                 read_table(spark, base, "nation"))
    path = scratch_path(spark, "customer-profiles")
    to_nested_text(profiles).write.mode("errorifexists").text(path)
    return profile_fields(from_nested_text(spark.read.text(path)))


NESTED_PROFILE_SQL = """
WITH o AS (SELECT o_custkey, min(o_orderkey) AS first_order, count(*) AS n
           FROM orders GROUP BY o_custkey),
f AS (SELECT o_custkey, sum(o_totalprice) AS t FROM orders WHERE o_orderstatus = 'F' GROUP BY o_custkey)
SELECT c.c_custkey, o.first_order, CAST(coalesce(o.n, 0) AS INTEGER) AS n_orders, f.t AS f_total,
       n.n_name AS nation
FROM customer c
LEFT JOIN o ON o.o_custkey = c.c_custkey
LEFT JOIN f ON f.o_custkey = c.c_custkey
LEFT JOIN nation n ON n.n_nationkey = c.c_nationkey
"""


# ---------------------------------------------------------------- sparse labelled vectors

def to_libsvm_lines(df: DataFrame, label: str, values: str) -> DataFrame:
    """``label index:value …`` with 1-based indexes of the nonzero values."""
    indexed = F.filter(F.transform(values, lambda v, i: F.struct((i + 1).alias("i"), v.cast("double").alias("v"))),
                       lambda e: e["v"] != 0)
    pairs = F.transform(indexed, lambda e: F.concat(e["i"].cast("string"), F.lit(":"), e["v"].cast("string")))
    return df.select(F.concat_ws(" ", F.col(label).cast("double").cast("string"), F.array_join(pairs, " "))
                     .alias("value"))


def libsvm_roundtrip(df: DataFrame, label: str, values: str, size: int, path: str) -> DataFrame:
    """Write sparse labelled text and read it back with Spark's LIBSVM reader.

    The text has no way to write a null label, a null vector or component, or a vector of
    another length than ``size``; such rows are kept in a table beside it and come back from there.
    """
    spark = df.sparkSession
    rows = df.select(F.col(label).cast("double").alias("label"), F.col(values).cast("array<double>").alias("features"))
    fits = F.coalesce(F.col("label").isNotNull() & (F.size("features") == size)
                      & ~F.exists("features", lambda x: x.isNull()), F.lit(False))
    to_libsvm_lines(rows.where(fits), "label", "features").write.mode("errorifexists").text(f"{path}/lines")
    rows.where(~fits).write.mode("errorifexists").parquet(f"{path}/others")
    back = spark.read.format("libsvm").option("numFeatures", size).load(f"{path}/lines")
    return back.select("label", vector_to_array("features").alias("features")).unionByName(
        spark.read.schema(rows.schema).parquet(f"{path}/others"))


def run_libsvm_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    return libsvm_roundtrip(read_table(spark, base, "embeddings"), "label", "embedding", 64,
                            scratch_path(spark, "embeddings-libsvm"))


LIBSVM_ROUNDTRIP_SQL = """
SELECT CAST(label AS DOUBLE) AS label, CAST(embedding AS DOUBLE[]) AS features FROM embeddings
"""
