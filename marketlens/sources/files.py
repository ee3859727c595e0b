"""Readers for delimited text inputs: rating-style ``::`` files and season CSVs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, StructField, StructType


def read_delimited(spark: SparkSession, path: str, schema: str, sep: str = "::",
                   zero_defaults: Sequence[str] = ()) -> DataFrame:
    """Records split on ``sep`` (multi-character separators allowed), typed by
    ``schema``; blank fields in ``zero_defaults`` become 0."""
    df = spark.read.schema(schema).option("sep", sep).csv(path)
    return df.fillna(0, subset=list(zero_defaults)) if zero_defaults else df


def read_season_files(spark: SparkSession, path: str, schema: str,
                      year_pattern: str = r"(\d{4})") -> DataFrame:
    """Season CSV files, each row tagged with the year in its file name.

    Header lines, wherever they are, and blank lines are dropped, ``*`` is removed and
    blank numeric fields become 0.
    """
    fields = StructType.fromDDL(schema).fields
    lines = spark.read.schema(StructType([StructField(f.name, StringType()) for f in fields])).csv(path)
    rows = lines.where(F.coalesce(F.col(fields[0].name) != fields[0].name, F.lit(False))).select(
        *[F.replace(F.col(f.name), F.lit("*"), F.lit("")).cast(f.dataType).alias(f.name) for f in fields],
        F.regexp_extract(F.col("_metadata.file_name"), year_pattern, 1).cast("int").alias("year"))
    return rows.fillna(0, subset=[f.name for f in fields if isinstance(f.dataType, NumericType)])
