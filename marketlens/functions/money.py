"""Exact money arithmetic.

Ratios are rounded half up with integer arithmetic, so the result does not
depend on floating point or on the scale Spark picks for a decimal division.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: str, den: str, scale: int = 2, precision: int = 10) -> Column:
    """``num / den`` for non-negative integer columns, rounded half up.

    Returns ``decimal(precision, scale)``; null when ``den`` is 0 or null.
    Uses ``floor(x + 1/2) = (2·unit·num + den) div (2·den)`` on longs.
    """
    unit = 10 ** scale
    units = F.expr(
        f"CASE WHEN `{den}` <> 0 THEN "
        f"(2 * {unit} * CAST(`{num}` AS BIGINT) + `{den}`) div (2 * CAST(`{den}` AS BIGINT)) END"
    )
    return (units.cast("decimal(38,0)") / F.lit(unit)).cast(f"decimal({precision},{scale})")


def cents(value: Column) -> Column:
    """A money amount as a whole number of cents, rounded half up."""
    return F.round(value.cast("decimal(38,10)") * 100, 0).cast("long")


def percent_text(num: str, den: str) -> Column:
    """``num / den`` as percent text rounded half up to at most two decimals
    (``1.5%``, ``2%``); null when ``den`` is 0."""
    pct = ratio_half_up(f"{num}", f"{den}", scale=4, precision=18) * 100
    text = F.regexp_replace(F.regexp_replace(pct.cast("decimal(20,2)").cast("string"), r"0+$", ""), r"\.$", "")
    return F.concat(text, F.lit("%"))
