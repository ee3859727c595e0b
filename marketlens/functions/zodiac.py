"""Star sign of a birth date as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# first day of the sign that begins in each month, January to December
SIGN_CUTOFFS = (20, 19, 20, 20, 20, 21, 22, 23, 22, 24, 22, 22)

# the sign that begins in each month, January to December
SIGNS = (
    "Aquarius", "Pisces", "Aries", "Taurus", "Gemini", "Cancer",
    "Leo", "Virgo", "Libra", "Scorpio", "Sagittarius", "Capricorn",
)


def sign_of(month: Column, day: Column) -> Column:
    """Sign from month (1-12) and day; a day before the cut-off takes the previous sign."""
    cutoffs = F.array(*[F.lit(c) for c in SIGN_CUTOFFS])
    signs = F.array(*[F.lit(s) for s in SIGNS])
    current = F.element_at(signs, month)
    previous = F.element_at(signs, F.when(month == 1, F.lit(12)).otherwise(month - 1))
    valid = month.between(1, 12) & day.between(1, 31)
    return F.when(valid, F.when(day >= F.element_at(cutoffs, month), current).otherwise(previous))


def sign_of_date(birth: Column) -> Column:
    """Sign of a date, or of ``MM-dd-yyyy`` text; impossible dates give null."""
    as_date = birth if not isinstance(birth, str) else F.col(birth)
    return sign_of(F.month(as_date), F.dayofmonth(as_date))


def parse_birth_text(text: Column, fmt: str = "MM-dd-yyyy") -> Column:
    return F.to_date(F.try_to_timestamp(text, F.lit(fmt)))
