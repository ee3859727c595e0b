"""Functions registered for SQL users, defined in SQL so they run natively."""

from __future__ import annotations

from pyspark.sql import SparkSession


def register_add(spark: SparkSession) -> None:
    """``add(a, b)``: the sum of two numbers, null when either is null.

    A SQL function, so it stays inside whole-stage code generation and is
    callable both from SQL and from ``F.expr``.
    """
    spark.sql("CREATE OR REPLACE TEMPORARY FUNCTION add(a DOUBLE, b DOUBLE) RETURNS DOUBLE RETURN a + b")
