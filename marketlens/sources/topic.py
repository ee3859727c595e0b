"""Decoding and encoding of payment topic records.

A payment record carries the user id as its key and ``shop_id,yyyy-MM-dd
HH:mm:ss`` (event time, UTC) as its value.  Decoding is a pure column
expression, so it runs the same on a batch table, a file stream or a Kafka
source (``format("kafka")`` delivers the same key/value/partition/offset/
timestamp columns).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"
INTEGER_PATTERN = r"^-?[0-9]+$"


def _as_text(col: str) -> Column:
    return F.col(col).cast("string")


def with_decoded_payment(records: DataFrame, key: str = "key",
                         value: str = "value") -> DataFrame:
    """Add ``user_id``, ``shop_id``, ``pay_time`` and ``is_valid`` to topic records.

    The value is split at its first comma; both parts are trimmed of blanks.
    A record is valid when the shop part is a base-10 integer and the time part
    a real timestamp.  Invalid records keep null decoded fields.
    """
    text = _as_text(value)
    comma = F.instr(text, ",")
    shop_txt = F.trim(F.when(comma > 0, F.substring_index(text, ",", 1)))
    time_txt = F.trim(F.when(comma > 0, F.expr(f"substr(`{value}`, instr(`{value}`, ',') + 1)")))
    shop_id = F.when(shop_txt.rlike(INTEGER_PATTERN), shop_txt.try_cast("long"))
    pay_time = F.when(time_txt.rlike(TIME_PATTERN),
                      F.try_to_timestamp(time_txt, F.lit("yyyy-MM-dd HH:mm:ss")))
    user_id = F.trim(_as_text(key)).try_cast("long")
    return (
        records
        .withColumn("user_id", user_id)
        .withColumn("shop_id", shop_id)
        .withColumn("pay_time", pay_time)
        .withColumn("is_valid", F.col("shop_id").isNotNull() & F.col("pay_time").isNotNull())
    )


def valid_payments(records: DataFrame) -> DataFrame:
    """Decoded payments of the valid records, with their topic coordinates."""
    return (
        with_decoded_payment(records)
        .where("is_valid")
        .select("partition", "offset", "user_id", "shop_id", "pay_time", "timestamp")
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """The records that fail to decode, kept whole for quarantine."""
    return (
        with_decoded_payment(records)
        .where(~F.col("is_valid"))
        .select("key", "value", "topic", "partition", "offset", "timestamp")
    )


def encode_payment(df: DataFrame, user: str = "user_id", shop: str = "shop_id",
                   time: str = "pay_time") -> DataFrame:
    """Payments as topic key/value text, the inverse of ``with_decoded_payment``."""
    return df.select(
        F.col(user).cast("string").alias("key"),
        F.concat_ws(",", F.col(shop).cast("string"),
                    F.date_format(time, "yyyy-MM-dd HH:mm:ss")).alias("value"),
    )
