"""Fixed schemas of the input tables and a reader that applies them.

Reading with a declared schema skips inference, fails fast on drift and lets
the Parquet scan prune columns and push filters (see ``ReadSchema`` and
``PushedFilters`` in ``explain``).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.session import use_utc

SCHEMAS: dict[str, str] = {
    # shop dimension
    "shop_info": (
        "shop_id long, city_name string, location_id int, per_pay int, score int, "
        "comment_cnt int, shop_level int, cate_1_name string, cate_2_name string, "
        "cate_3_name string"
    ),
    # payment and view facts
    "user_pay": "user_id long, shop_id long, pay_time timestamp",
    "user_view": "user_id long, shop_id long, view_time timestamp",
    # raw records of the live payment topic
    "pay_topic": (
        "key string, value string, topic string, partition int, offset long, "
        "timestamp timestamp"
    ),
    "geo_city": "city_name string, province_id long, province_name string",
    "traffic_dims": "dim_id long, type string, value string",
    "site_traffic": "dim_id long, second long, day date, pv long, uv long, ip long",
    "movies": "movie_id long, title string, genres string",
    "raters": "user_id long, gender string, age int, occupation int, zipcode string",
    "ratings": "user_id long, movie_id long, rating float, ts long",
    "request_log": "line string",
    "access_log": "line string",
    "region": "r_regionkey int, r_name string",
    "nation": "n_nationkey int, n_name string, n_regionkey int",
    "customer": (
        "c_custkey long, c_name string, c_nationkey int, c_acctbal double, "
        "c_mktsegment string"
    ),
    "supplier": "s_suppkey long, s_name string, s_nationkey int, s_acctbal double",
    "part": (
        "p_partkey long, p_name string, p_brand string, p_type string, p_size int, "
        "p_retailprice double"
    ),
    "orders": (
        "o_orderkey long, o_custkey long, o_orderstatus string, o_totalprice double, "
        "o_orderdate timestamp_ntz, o_orderpriority string"
    ),
    "lineitem": (
        "l_orderkey long, l_partkey long, l_suppkey long, l_linenumber int, "
        "l_quantity double, l_extendedprice double, l_discount double, l_tax double, "
        "l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz"
    ),
    "events": (
        "event_id long, ts timestamp_ntz, user_id long, event_type string, "
        "value double, props string"
    ),
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "embeddings": "vec_id long, embedding array<float>, label int",
    "labels": "doc_id long, quality int, toxic int",
    "conversations": "conv_id long, turn long, role string, text string",
}


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one table under ``base`` with its fixed schema.

    Times in these tables are UTC, and every report's dates and hours are UTC
    calendar values, so the session time zone is pinned to UTC here.
    """
    use_utc(spark)
    df = spark.read.schema(schema_of(name)).parquet(table_path(base, name))
    if name == "events":
        # event times are stored without a zone and mean UTC
        df = df.withColumn("ts", F.col("ts").cast("timestamp"))
    return df


def stream_table(spark: SparkSession, base: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table as a file stream with its fixed schema.

    A file stream watches a folder or a glob.  A table stored as a single file
    is addressed by a glob that matches only that file, so the same job runs on
    a landing folder that keeps receiving files.
    """
    use_utc(spark)
    path = table_path(base, name)
    local = path[5:] if path.startswith("file:") else path
    if os.path.isfile(local):
        path = path[:-1] + "[" + path[-1] + "]"
    reader = spark.readStream.schema(schema_of(name))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(path)
    if name == "events":
        df = df.withColumn("ts", F.col("ts").cast("timestamp"))
    return df


def shops_with_defaults(shops: DataFrame) -> DataFrame:
    """Blank score, comment count and level read as 0, as the report loader does."""
    return shops.fillna(0, subset=["score", "comment_cnt", "shop_level"])
